"""Personal data in texts: sure patterns, and candidates judged by boosted trees.

E-mail and IP addresses, card and phone numbers that match a strict pattern
always count. Loose patterns propose further spans: numbers written in other
ways, disguised addresses, and credentials. Boosted trees judge each candidate
by its format and the words before it. They are trained on strict matches that
are rewritten in those other ways, on named credentials, and on numbers that are
surely something else, such as dates. These come from a bounded sample for each
kind, drawn from the whole corpus, and from a few typical texts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.blocks import in_parts, release_memory
from cohortflow.llm.boosting import BoostedTrees
from cohortflow.llm.storage import read_table, small_batches

KINDS = ("email", "ip", "card", "phone", "secret")
#: Different examples of each kind and answer that the trees are trained on, at most.
TRAINING_ROWS = 1_000
#: The least calibrated probability at which a candidate of each kind counts.
THRESHOLDS = {"email": 0.9, "ip": 0.95, "card": 0.95, "phone": 0.95, "secret": 0.9}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
_DISGUISED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\] ]{1,2}[A-Za-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}")
_NAMED = re.compile(r"(?:password|passwd|token|secret|api[_-]?key)[\"']?\s?[:=]\s?[\"']?\Z", re.I)
#: Words and numbers joined by dashes or slashes, as in file names and addresses of pages; other tokens without a name may be credentials.
_WORDY = re.compile(r"/?(?:(?:[A-Za-z]{1,15}|[0-9]{1,8})[_/+-]+)+(?:[A-Za-z]{0,15}|[0-9]{1,8})")
_CONTEXT = ("phone tel call mobile fax", "card visa credit payment", "ip host server address", "mail contact write", "key password token secret login", "order invoice isbn version page")
_NUMBER = re.compile("[0-9]")
#: Years, dates, decimal fractions and ISBNs, and what is written before numbers that aren't for calling.
_OTHER_NUMBER = re.compile(
    r"(?:19|20)[0-9]{2}(?:[\x20./-]{1,2}(?:19|20)[0-9]{2})+|(?:19|20)[0-9]{2}([./-]?)[01][0-9]\1[0-3][0-9](?:[\x20-]?[0-9]{2}){0,3}"
    r"|[0-3]?[0-9]([./-])[01]?[0-9]\2(?:19|20)[0-9]{2}|[0-9]\.[0-9]{6,}|97[89](?:[\x20-]?[0-9]){10}"
)
_NAMED_NUMBER = re.compile(r"(?:\b(?:isbn|issn|doi|order|invoice|version|page|id)|[#$€£])[\s:=#]{0,3}\Z", re.I)
_DATES = re.compile(r"(?:[0-3]?[0-9]\.[01]?[0-9]\.?[\x20-]{0,2}){2}")


def luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts twice."""
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(twice[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # the name before @ is the whole run of allowed characters, so it is looked for backward
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what matches a strict pattern: leftmost and not overlapping within each kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if _NUMBER.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), m.end(), "card"))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data, of any kind that their form allows; they may overlap."""
    found = []
    if "(at" in text or "[at" in text:
        found += [(m.start(), m.end(), "email") for m in _DISGUISED.finditer(text)]
    if _NUMBER.search(text):
        for m in _DIGITS.finditer(text):
            digits, groups = sum(map(str.isdigit, m[0])), re.findall("[0-9]+", m[0])
            address = m[0].count(".") == 3 and len(groups) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in groups)
            kinds = ("ip",) if address else ("phone",) * (digits <= 15) + ("card",) * (13 <= digits <= 19)
            found += [(m.start(), m.end(), kind) for kind in kinds]
        for m in _TOKEN.finditer(text):
            if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])):
                found.append((m.start(), m.end(), "secret"))
    return found


class Taken:
    """Spans by their start, to tell quickly whether another one overlaps any of them."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.starts = sorted(a for a, *_ in spans)
        self.ends = list(accumulate((b for _, b, _ in sorted(spans)), max))

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def is_named(text: str, start: int) -> bool:
    """Whether a token is called a credential right before it, or begins like one of a known kind."""
    return bool(_NAMED.search(text[max(0, start - 20) : start])) or text.startswith("AKIA", start)


def features(text: str, span: tuple[int, int, str]) -> list[float]:
    """Format and context of a candidate, without the names that make credentials sure."""
    start, end, kind = span
    own, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits, letters = sum(map(str.isdigit, own)), sum(map(str.isalpha, own))
    groups = re.findall("[0-9]+", own)
    format_ = [len(own), digits, letters, own.count("."), own.count("-"), own.count(" "), own.count("/"), own.count("("), len(groups), max(map(len, groups), default=0), len(set(own.lower()))]
    context = [float(any(w in before for w in words.split())) for words in _CONTEXT] if kind != "secret" else [0.0] * len(_CONTEXT)
    checked = kind == "card" and luhn("".join(groups))
    return [*format_, float(own.isupper()), float(text[end : end + 1].isalnum()), float(checked), *context]


def _rewritten(own: str, kind: str) -> list[str]:
    """A strict match in the ways that only loose patterns find."""
    if kind == "email":
        name, host = own.split("@")
        return [f"{name} (at) {host}", f"{name}[at]{host}", f"{name} (at) {host.replace('.', ' (dot) ')}"]
    if kind == "ip":
        return [own.replace(".", ". "), own.replace(".", " .")]
    digits = re.sub("[^0-9]", "", own)
    if kind == "card":
        groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [own, ".".join(groups), "/".join(groups)]
    code = re.match(r"\+(?:[0-9]{1,3}(?![0-9])|[17]|[0-9]{2})", own)
    national = own[code.end() :].lstrip(" .-)")
    return [own[1:], national, re.sub("[^0-9]+", ".", national).strip("."), "0" + re.sub("[()]", "", national)]


def _examples(text: str) -> Iterator[tuple[str, list[float], int, int]]:
    """Kind, features, answer and hash of what surely is personal data or surely isn't; doubtful candidates are no examples."""

    def example(a: int, b: int, kind: str, own: str, label: int, context: bool = True) -> tuple[str, list[float], int, int]:
        before = text[max(0, a - 40) : a] if context else ""
        around = before + own + text[b : b + 1]
        place = hashlib.blake2b(around.encode(), digest_size=8).digest()
        return kind, features(around, (len(before), len(before) + len(own), kind)), label, int.from_bytes(place, signed=True)

    sure = strict_spans(text)
    taken = Taken(sure)
    for a, b, kind in sure:
        for own in _rewritten(text[a:b], kind):
            yield example(a, b, kind, own, 1)
    for a, b, kind in candidates(text):
        own = text[a:b]
        if kind == "secret":
            if is_named(text, a):
                yield example(a, b, kind, own, 1)
            elif _WORDY.fullmatch(own):
                yield example(a, b, kind, own, 0)
        elif taken.meets(a, b):
            continue
        elif kind == "card" and not luhn(re.sub("[^0-9]", "", own)):
            for other in _rewritten(own, kind):
                yield example(a, b, kind, other, 0)
        elif kind == "phone" and (_OTHER_NUMBER.fullmatch(own) or _NAMED_NUMBER.search(text[max(0, a - 12) : a])):
            yield example(a, b, kind, own, 0)
            yield example(a, b, kind, own, 0, context=False)
        elif (kind == "ip" and _DATES.fullmatch(own)) or (kind == "email" and own[-1].isdigit()):
            yield example(a, b, kind, own, 0)


def _typical() -> Iterator[str]:
    """Invented texts with examples of every kind, so that one that a corpus hardly holds is judged too."""
    for i in range(40):
        key = hashlib.sha256(str(i).encode()).hexdigest()
        d = str(int(key, 16))[1:40]
        word = ("", "", "call ", "phone: ")[i % 4]
        yield f"{word}+1 ({d[:3]}) {d[3:6]}-{d[6:10]}"
        yield f"{word}+49 {d[:3]} {d[3:10]}"
        yield f"{word}+33 {d[0]} {d[1:3]} {d[3:5]} {d[5:7]} {d[7:9]}"
        yield f"call +1{d[:10]}"
        card = next(x for x in (d[:15] + str(c) for c in range(10)) if luhn(x))
        yield " ".join(card[j : j + 4] for j in range(0, 16, 4))
        yield d[:15] + str((int(card[-1]) + 1 + i % 9) % 10)
        yield f"{'abcdefgh'[i % 8 :]}.{d[: i % 3]}x@mail.{('example', 'host')[i % 2]}.org"
        yield f"sold (at) {d[:2]}.{d[2:4]}"
        yield ".".join(str(int(d[j : j + 3]) % 156 + 100 * (i % 2)) for j in range(0, 12, 3))
        yield f"{10 + i % 19}.{10 + i % 3}. - {11 + i % 19}.{10 + i % 3}"
        yield f"token = {(key[:40], key[:32].upper())[i % 2]}"
        yield f"chapter-{i}-of-the-{('annual', 'last')[i % 2]}-report"
        yield (f"{1950 + i}-{1955 + i}", f"{1990 + i}-0{i % 9 + 1}-1{i % 10}", f"3.{d[:8]}", f"978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}")[i % 4]
        yield f"{('order', 'invoice', 'id')[i % 3]} {d[: 7 + i % 6]}"


@dataclass
class Detector:
    """A trained judge for each kind."""

    judges: dict[str, BoostedTrees] = field(default_factory=dict)

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """All strict spans and named credentials, and the likeliest candidates that overlap none of them nor one another."""
        found, proposed = strict_spans(text), candidates(text)
        found += [s for s in proposed if s[2] == "secret" and is_named(text, s[0])]
        taken, scored = Taken(found), []
        proposed = [s for s in proposed if s[2] in self.judges and not taken.meets(s[0], s[1])]
        for kind in {s[2] for s in proposed}:
            own = [s for s in proposed if s[2] == kind]
            scores = self.judges[kind].score(np.array([features(text, s) for s in own]))
            scored += [(-p, s) for p, s in zip(scores.tolist(), own, strict=True) if p >= THRESHOLDS[kind]]
        added: list[tuple[int, int, str]] = []  # in the order of the text; none overlaps another
        for _, s in sorted(scored):
            at = bisect_left(added, s)
            if (at == 0 or added[at - 1][1] <= s[0]) and (at == len(added) or added[at][0] >= s[1]):
                added.insert(at, s)
        return sorted(found + added, key=lambda s: (s[0], KINDS.index(s[2])))


def draw_examples(docs: DataFrame, rows: int) -> DataFrame:
    """At most `rows` different examples of each kind and answer, taken from all documents in the order of their hashes."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [x for text in batch.column(0).to_pylist() for x in _examples(text)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.string(), pa.list_(pa.float64()), pa.int64(), pa.int64()), strict=True)], names=["kind", "features", "label", "place"])

    found = docs.select(F.col("text").cast("string")).where("text is not null").mapInArrow(each, "kind string, features array<double>, label long, place long")
    different = found.groupBy("kind", "label", "place").agg(F.min("features").alias("features"))
    rank = F.row_number().over(Window.partitionBy("kind", "label").orderBy("place"))
    return different.withColumn("rank", rank).where(F.col("rank") <= rows).select("kind", "features", "label", "place")


def learn_personal_data(docs: DataFrame, rows: int = TRAINING_ROWS) -> Detector:
    """Train a judge for every kind on typical examples and those drawn from the documents."""
    typical = (x for text in _typical() for x in _examples(text))
    with small_batches(docs.sparkSession):
        drawn = draw_examples(docs, rows).collect()
    examples = sorted([*map(tuple, drawn), *typical], key=lambda r: hashlib.md5(repr(r).encode()).digest())
    judges = {}
    for kind in KINDS:
        own = [r for r in examples if r[0] == kind]
        judges[kind] = BoostedTrees().fit(np.array([r[1] for r in own], float), np.array([r[2] for r in own], float))
    return Detector(judges)


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace personal data in the column text by its kind in brackets; all other columns stay as they are.

    A null text stays null; rows are neither dropped nor merged.
    """
    sent = docs.sparkSession.sparkContext.broadcast(detector)

    def clean(text: str | None) -> str | None:
        parts, end = [], 0
        for a, b, kind in sent.value.spans(text) if text else ():
            if b > end:
                parts += [text[end:a], f"[{kind}]"] if a >= end else []
                end = b
        return "".join([*parts, text[end:]]) if parts else text

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(map(clean, batch.column(at).to_pylist()), pa.string()))
        release_memory()

    return docs.mapInArrow(each, docs.schema)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """The personal data in every text, one row for each row of docs, which has doc_id and text.

    strict and spans are lists of (start, end, kind), in characters with the end
    excluded: what matches strict patterns, and all. A null text has none; a null
    doc_id stays null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(detector)
    span = "array<struct<start: long, end: long, kind: string>>"
    type_ = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    listed = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            strict = pa.array([listed(strict_spans(x)) for x in texts], type_)
            yield pa.RecordBatch.from_arrays([batch.column(0), strict, pa.array([listed(sent.value.spans(x)) for x in texts], type_)], names=["doc_id", "strict", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, f"doc_id long, strict {span}, spans {span}")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the corpus: counts by kind, a digest of the strict spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))
