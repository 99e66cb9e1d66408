"""Conversations in one format, whatever layout they come in.

A record's layout is told by its fingerprint: a hash of its nested field paths,
without those that the layout doesn't use. Each known fingerprint selects a mapping
that says where turns, roles and texts are. Turns are then written with marks around them, and control strings inside
texts are escaped so that they can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN_SCHEMA = "conv_id long, turn long, part long, role string, formatted string, loss_start long, loss_end long"


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all fields with a value, list items as []."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items() if v is not None))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    turns names a list of turns whose fields are role and text; without it, the
    record is one turn, or, if fixed is given, has a field for each (role, field).
    Fields joined by + are joined by an empty line.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()

    def paths(self) -> Iterator[set[str]]:
        """The sets of field paths that records of this layout have; texts, and optional fields, may be missing."""
        if self.fixed:
            fields = [f for _, part in self.fixed for f in part.split("+")]
            for chosen in range(1 << len(fields)):
                yield {f".{f}" for i, f in enumerate(fields) if chosen >> i & 1}
        else:
            base = f".{self.turns}[]" if self.turns else ""
            yield {f"{base}.{self.role}", f"{base}.{self.text}"}
            yield {f"{base}.{self.role}"}
            yield {f"{base}.{self.text}"}

    def uses(self) -> set[str]:
        """All paths that tell this layout; a turn that isn't an object has the last one."""
        return set().union(*self.paths()) | ({f".{self.turns}[]"} if self.turns else set())

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.fixed:
            joined = [(role, "\n\n".join(str(record[f]) for f in part.split("+") if record.get(f) is not None)) for role, part in self.fixed]
            return [(role, text) for (role, text), (_, part) in zip(joined, self.fixed, strict=True) if any(record.get(f) is not None for f in part.split("+"))]
        turns = record[self.turns] if self.turns else [record]
        text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
        return [(ROLES.get(text(t.get(self.role)), text(t.get(self.role))), text(t.get(self.text))) for t in turns]


ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Mapping(role="role", text="text"),
    Mapping(turns="messages", role="role", text="content"),
    Mapping(turns="conversations", role="from", text="value"),
    Mapping(fixed=(("system", "system"), ("user", "instruction+input"), ("assistant", "output"))),
    Mapping(fixed=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(fixed=(("user", "prompt"), ("assistant", "response"))),
    Mapping(fixed=(("user", "question"), ("assistant", "answer"))),
)
_BY_FINGERPRINT = {fingerprint(p): m for m in reversed(LAYOUTS) for p in m.paths() if p}
_USED = [m.uses() for m in LAYOUTS]


@lru_cache(maxsize=4096)
def mapping_for(paths: frozenset[str]) -> Mapping | None:
    """The mapping of a record with these paths: the one that uses most of them, the earlier of equal ones."""
    for known in sorted((paths & used for used in _USED), key=len, reverse=True):
        if mapping := _BY_FINGERPRINT.get(fingerprint(known)):
            return mapping
    return None


def escape(text: str) -> str:
    """Put a backslash into <| and one more behind < where backslashes already stand between < and |."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and which part of it a model learns to write: an assistant's text."""
    head, body = f"{START}{escape(role)}\n", escape(text)
    learned = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return f"{head}{body}{END}\n", *learned


_TURN = re.compile(re.escape(START) + r"((?:(?!<\|)[^\n])*)\n((?:(?!<\|).)*)" + re.escape(END) + r"\n", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_conversations(records: DataFrame) -> DataFrame:
    """Write records of any known layout as marked turns, one row for each turn.

    records has conv_id, turn (the record's place in its conversation) and record
    (JSON text); other columns are ignored. Rows come with conv_id, turn, part
    (the turn's place in its record), role, formatted, and the characters
    [loss_start, loss_end) of formatted that a model is trained to write. A
    conversation's formatted text is that of its turns in order of turn and part.
    Line feeds in roles become spaces. Null texts count as empty. Fields that the
    layout doesn't use, such as an id, are passed over. A repeated row gives its
    turns again. A null record,
    or one that isn't a JSON object of a known layout, gives one row with a null
    role, so that it can be counted.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 2
        for batch in batches:
            rows = []
            for conv_id, turn, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                mapping = mapping_for(frozenset(field_paths(record))) if isinstance(record, dict) else None
                turns = mapping.read(record) if mapping else []
                rows += [(conv_id, turn, i, r, *format_turn(r.replace("\n", " "), t)) for i, (r, t) in enumerate(turns)] or [(conv_id, turn, 0, None, "", 0, 0)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=[x.split()[0] for x in TURN_SCHEMA.split(", ")])

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("record").cast("string")).mapInArrow(each, TURN_SCHEMA)


DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    A conversation's turns pass by in order, one after the other, so that even a
    very long one takes no memory. loss_sha256 covers what a model is trained to
    write, unescaped.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done, current, state = [], None, None
        close = lambda: done.append((current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])) if current else None
        for batch in batches:
            for conv_id, formatted, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv_id,):
                    close()
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[a:b])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], names=[x.split()[0] for x in DIGEST_SCHEMA.split(", ")])
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], names=[x.split()[0] for x in DIGEST_SCHEMA.split(", ")])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(each, DIGEST_SCHEMA)
