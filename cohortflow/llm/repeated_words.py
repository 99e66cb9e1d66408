"""Removal of word sequences that occur more than once in a corpus.

Every window of `window` words is assigned to the word group in it whose hash is
least (its anchor). Equal windows have equal anchors, so passages around equal
anchors meet in one shard, and only passages around anchors that repeat are
sent at all. Each shard builds a full-text index of its passages, and searching
the passages backward in it tells which of their windows occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.blocks import BIT_SCHEMA, KEY_SCHEMA, Answers, Block, blocks_of, bucket_count, compare_keys, distinct, key_rows, to_blocks, with_answers
from cohortflow.llm.fm_index import FMIndex, repeated_windows
from cohortflow.llm.hashing import find_words, mix, room, running_hash, span_hash, word_hashes
from cohortflow.llm.storage import read_table, stored

WINDOW = 35
#: Blocks that may send passages around one anchor to one shard; beyond it, they are dealt by their windows.
SHARD_BLOCKS = 1024
#: Bytes that stand for a word within a shard.
WORD_BYTES = 6
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
PASSAGE_SCHEMA = "bucket long, block long, n long, words binary, lengths binary, copied binary"
_PASSAGES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("words", pa.binary()), ("lengths", pa.binary()), ("copied", pa.binary())])
_FOUND = pa.schema([("kind", pa.string()), ("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("shared", pa.binary()), ("owned", pa.binary()), ("spread", pa.binary())])


class _Passages:
    """A block's words, and its windows grouped into passages [begin, end] of starts with one anchor."""

    def __init__(self, block: Block, window: int):
        self.window = window
        self.starts, self.ends, self.bounds = find_words(block.data, block.bounds)
        self.words = word_hashes(block.data, self.starts, self.ends)
        self.running = running_hash(self.words)
        self.lengths = np.diff(self.bounds)
        group = max(1, window * 4 // 7)
        at = np.flatnonzero(room(self.bounds) >= window) if len(self.words) else np.zeros(0, np.int64)
        grams = span_hash(self.running, np.arange(max(0, len(self.words) - group + 1)), np.arange(group, len(self.words) + 1))
        anchor = np.zeros(0, np.int64)
        if len(at):
            anchor = np.lib.stride_tricks.sliding_window_view(grams, window - group + 1).argmin(axis=1)[at] + at
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.begin = at[first]
        self.end = at[np.concatenate([first[1:], [len(at)]]) - 1] if len(first) else at
        self.keys = mix(grams[anchor[first]]) if len(first) else np.zeros(0, np.uint64)
        self.long = np.flatnonzero(self.lengths >= window)
        self.texts = span_hash(self.running, self.bounds[self.long], self.bounds[self.long + 1]) ^ self.lengths[self.long].astype(np.uint64)


class _ToSearch(_Passages):
    """The passages that a block sends: around shared anchors, one for equal ones, and none of a copied text but one."""

    def __init__(self, block: Block, answers: Answers, window: int, shards: int):
        super().__init__(block, window)
        _, first, where = np.unique(self.texts, return_index=True, return_inverse=True)
        copied = answers.get("text")[where]
        self.copies = self.long[copied]
        is_copy, skipped = np.zeros(len(self.lengths), bool), np.zeros(len(self.lengths), bool)
        is_copy[self.copies] = True
        stands_for_all = np.zeros(len(self.long), bool)
        stands_for_all[first] = answers.get("text", "owned")
        skipped[self.long[copied & ~stands_for_all]] = True
        _, where = np.unique(self.keys, return_inverse=True)
        document = np.searchsorted(self.bounds, self.begin, side="right") - 1
        sent = np.flatnonzero(answers.get("anchor")[where] & ~skipped[document])
        self.begin, self.end, keys = self.begin[sent], self.end[sent], self.keys[sent]
        parts = (1 << answers.spread("anchor")[where[sent]].astype(np.int64)) // SHARD_BLOCKS
        content = span_hash(self.running, self.begin, self.end + window)
        _, self.first, self.same = np.unique(content, return_index=True, return_inverse=True)
        self.copied = np.bincount(self.same, minlength=len(self.first)) > 1
        self.copied[self.same[is_copy[document[sent]]]] = True
        shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        shard, parts = shard[self.first].astype(np.int64), parts[self.first]
        once = np.flatnonzero(parts <= 1)
        self.passage, self.shard = [once], [shard[once]]
        for i in np.flatnonzero(parts > 1):
            a, b = self.begin[self.first[i]], self.end[self.first[i]] + 1
            part = span_hash(self.running, np.arange(a, b), np.arange(a, b) + window) % np.uint64(parts[i])
            dealt = np.unique((mix(part + keys[self.first[i]]) % np.uint64(shards)).astype(np.int64))
            self.passage.append(np.full(len(dealt), i))
            self.shard.append(dealt)
        self.passage, self.shard = np.concatenate(self.passage), np.concatenate(self.shard)
        order = np.lexsort((self.passage, self.shard))
        self.passage, self.shard = self.passage[order], self.shard[order]

    def positions(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of these passages one after the other, and each passage's length."""
        begin = self.begin[self.first[passages]]
        lengths = self.end[self.first[passages]] + self.window - begin
        ends = np.cumsum(lengths)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + lengths, lengths), lengths


def _first_keys(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of(batch):
            found = _Passages(block, window)
            yield from key_rows(block.number, "anchor", *distinct(found.keys), buckets, width=6)
            yield from key_rows(block.number, "text", *distinct(found.texts), buckets)


def _send(block: Block, answers: Answers, window: int, shards: int) -> Iterator[pa.RecordBatch]:
    todo = _ToSearch(block, answers, window, shards)
    rows, cuts = [], [*np.flatnonzero(np.diff(todo.shard, prepend=-1)), len(todo.shard)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at, lengths = todo.positions(todo.passage[a:b])
        words = todo.words[at].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
        copied = np.packbits(todo.copied[todo.passage[a:b]])
        rows.append((int(todo.shard[a]), block.number, int(b - a), words.tobytes(), lengths.astype(np.int32).tobytes(), copied.tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _PASSAGES, strict=True)], schema=_PASSAGES)


def _search(table: pa.Table, window: int) -> pa.Table:
    """Mark the windows of a shard's passages that the shard holds twice."""
    counts = table["n"].to_numpy()
    raw = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :WORD_BYTES] = raw
    words = wide.view(np.uint64).ravel()
    lengths = np.frombuffer(b"".join(table["lengths"].to_pylist()), np.int32).astype(np.int64)
    copied = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table["copied"].to_pylist(), counts, strict=True)]).astype(bool)
    ends = np.cumsum(lengths)
    content = span_hash(running_hash(words), ends - lengths, ends)
    _, first, same = np.unique(content, return_index=True, return_inverse=True)
    twice = np.bincount(same, minlength=len(first)) > 1
    twice[same[copied]] = True
    # the index holds each different passage once, with a 0 after it
    symbol = np.unique(words, return_inverse=True)[1] + 1
    size = lengths[first]
    end = np.cumsum(size + 1) - 1
    begin = end - size
    text = np.zeros(end[-1] + 1, np.int64)
    text[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)] = symbol[np.arange(size.sum()) + np.repeat((ends - lengths)[first] - (np.cumsum(size) - size), size)]
    todo = np.flatnonzero(~twice)
    found = repeated_windows(FMIndex(text, int(size.max()) + 1), text, begin[todo], end[todo], window)
    for i in np.flatnonzero(twice):
        found[begin[i] : end[i] - window + 1] = True
    marks = found[np.arange(lengths.sum()) + np.repeat(begin[same] - (ends - lengths), lengths)]
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    bits = pa.array([np.packbits(marks[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    nothing = pa.array([b""] * len(counts), pa.binary())
    return pa.table([pa.array(["window"] * len(counts)), table["bucket"], table["block"], pa.array(np.diff(cuts)), bits, nothing, nothing], schema=_FOUND)


def _documents(block: Block, answers: Answers, window: int, shards: int) -> Iterator[tuple]:
    todo = _ToSearch(block, answers, window, shards)
    at, _ = todo.positions(todo.passage)
    hit = np.zeros(len(todo.words) + 1, bool)
    hit[at[answers.get("window")]] = True
    # equal passages of the block share the answer
    for i in range(window if len(todo.same) != len(todo.first) else 0):
        inside = todo.begin + i <= todo.end
        hit[(todo.begin + i)[inside]] |= hit[(todo.begin[todo.first[todo.same]] + i)[inside]]
    change = np.zeros(len(todo.words) + window + 1, np.int32)
    starts = np.flatnonzero(hit)
    change[starts] += 1
    change[starts + window] -= 1
    gone = np.cumsum(change)[: len(todo.words)] > 0
    for i in todo.copies:
        gone[todo.bounds[i] : todo.bounds[i + 1]] = True
    # each kept word with one byte after it, which becomes a space
    stays = np.zeros(len(block.data) + 2, np.int32)
    stays[todo.starts[~gone]] += 1
    stays[todo.ends[~gone] + 1] -= 1
    stays = np.cumsum(stays)[: len(block.data)] > 0
    spaced = block.data.copy()
    after = todo.ends[todo.ends < len(spaced)]
    first = np.zeros(len(spaced) + 1, bool)
    first[block.bounds] = True
    after = after[~first[after]]
    spaced[after] = 32
    first_word = np.zeros(len(spaced) + 1, bool)
    first_word[todo.starts[~gone]] = True
    stays &= ~(first[:-1] & ~first_word[:-1])
    for i, doc_id in enumerate(block.ids):
        a, b = block.bounds[i], block.bounds[i + 1]
        kept = spaced[a:b][stays[a:b]].tobytes()
        words = gone[todo.bounds[i] : todo.bounds[i + 1]]
        yield doc_id, len(words), int(words.sum()), kept[:-1] if kept.endswith(b" ") else kept


def _kept(block: Block, answers: Answers, window: int, shards: int, digest: bool) -> Iterator[pa.RecordBatch]:
    ids, words, gone, kept = zip(*_documents(block, answers, window, shards), strict=True)
    texts = pa.array([hashlib.sha256(x).hexdigest() if digest else x.decode() for x in kept], pa.string())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.int64()), pa.array(gone, pa.int64()), texts], names=["doc_id", "n_words", "n_removed", "kept_sha256" if digest else "kept"])


def _apply(docs: DataFrame, window: int, digest: bool, schema: str) -> DataFrame:
    blocks = to_blocks(docs)
    buckets, shards = bucket_count(blocks, 0.02), bucket_count(blocks, 1.0)
    first = stored(compare_keys(blocks.mapInArrow(lambda batches: _first_keys(batches, window, buckets), KEY_SCHEMA)))
    passages = with_answers(blocks, first, lambda b, a: _send(b, a, window, shards), PASSAGE_SCHEMA)
    found = passages.groupBy("bucket").applyInArrow(lambda table: _search(table, window), BIT_SCHEMA)
    return with_answers(blocks, first.unionByName(found), lambda b, a: _kept(b, a, window, shards, digest), schema)


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts anywhere else.

    docs has doc_id and text; other columns are ignored. Each row gives one row:
    doc_id, n_words, n_removed, kept (the other words, one space apart). Words
    are runs of characters other than ASCII white space, compared as they are;
    a null text has none. Repeated rows are copies of one another, so those of
    `window` words or more lose all of them. A null doc_id stays null.
    """
    return _apply(docs, window, False, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document of the corpus loses to repeated sequences of 35 words, with a digest of what stays."""
    return _apply(read_table(spark, source_dir, "documents"), WINDOW, True, RESULT_SCHEMA)
