"""Search for test items inside documents.

An item is contained if a document has most of its word shingles. An item of n
shingles that may miss m of them is found by its m + 1 shingles of least hash,
since a document that contains it must have one of these. Items are partitioned
by size: each partition has its own sketches, and its greatest sketched hash
tells which of a document's shingles need to be looked up at all. What is found
is checked by the exact number of common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import Block, id_and_text, keep_documents, read_blocks
from cohortflow.llm.hashing import find_words, lower_ascii, mix, running_hash, span_hash, word_hashes
from cohortflow.llm.storage import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Bytes of item texts that are searched for at once; more items are searched for in further passes.
PASS_BYTES = 16 << 20
RESULT_SCHEMA = "doc_id long, item_id long, item_shingles long, shared_shingles long, containment double"


class _Shingles:
    """Hashes of all runs of n words in a block, and the documents they belong to."""

    def __init__(self, block: Block):
        data = lower_ascii(block.data)
        starts, ends, self.bounds = find_words(data, block.bounds)
        self.running = running_hash(word_hashes(data, starts, ends))
        self.document = np.repeat(np.arange(len(block.ids)), np.diff(self.bounds))

    def of(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(max(0, len(self.document) - words + 1))
        at = at[self.document[at] == self.document[at + words - 1]] if len(at) else at
        return mix(span_hash(self.running, at, at + words) + np.uint64(words)), self.document[at]


class Partition:
    """Items of similar size, with the hashes that each may be found by."""

    def __init__(self, words: int, items: list[tuple[int, np.ndarray]], percent: int):
        self.words, self.items = words, items
        found_by = [x[: len(x) - -(-percent * len(x) // 100) + 1] for _, x in items]
        hashes, owner = np.concatenate(found_by), np.repeat(np.arange(len(items)), [len(x) for x in found_by])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]

    def candidates(self, hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Pairs of a document and an item that share a sketched hash."""
        low = hashes <= self.hashes[-1]
        hashes, document = hashes[low], document[low]
        first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        hit = np.flatnonzero(last > first)
        count = (last - first)[hit]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[hit], count)
        return np.unique(np.stack([np.repeat(document[hit], count), self.owner[at]], axis=1), axis=0)


def partitions(items: Block, words: int, percent: int) -> list[Partition]:
    """Items by the number of words in a shingle, then by size, each at most twice the partition's least."""
    shingles, groups = _Shingles(items), {}
    sizes = np.diff(shingles.bounds)
    for n in {min(words, int(x)) for x in sizes if x}:
        hashes, document = shingles.of(n)
        for i in np.flatnonzero(np.minimum(sizes, words) == n):
            own = np.unique(hashes[np.searchsorted(document, i) : np.searchsorted(document, i, side="right")])
            groups.setdefault((n, len(own).bit_length()), []).append((items.ids[i], own))
    return [Partition(n, group, percent) for (n, _), group in sorted(groups.items())]


def _found(block: Block, sought: list[Partition], percent: int) -> Iterator[tuple]:
    """Each document's number in the block, with an item it contains and how much of it."""
    shingles, kept = _Shingles(block), {}
    for part in sought:
        if part.words not in kept:
            kept[part.words] = shingles.of(part.words)
        hashes, document = kept[part.words]
        for i, j in part.candidates(hashes, document).tolist():
            item_id, own = part.items[j]
            theirs = hashes[np.searchsorted(document, i) : np.searchsorted(document, i, side="right")]
            shared = int(np.isin(own, theirs).sum())
            if 100 * shared >= percent * len(own):
                yield i, item_id, len(own), shared, shared / len(own)


def _search(batches: Iterator[pa.RecordBatch], sought: list[Partition], percent: int) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        rows = [(block.ids[i], *found) for i, *found in _found(block, sought, percent)]
        if rows:
            types = [pa.int64()] * 4 + [pa.float64()]
            names = ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _passes(items: DataFrame, words: int, percent: int) -> Iterator[list[Partition]]:
    items = id_and_text(items, "item_id").toDF("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length(F.encode("text", "UTF-8")))).first()[0] or 0
    passes = 1 + 2 * size // PASS_BYTES if size > PASS_BYTES else 1
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        texts = [r.text.encode() for r in rows]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])
        yield partitions(Block(0, [r.item_id for r in rows], np.frombuffer(b"".join(texts), np.uint8), bounds), words, percent)


def without_items(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents that contain none of the items, with all their columns; see `contained_items`."""
    for sought in _passes(items, words, percent):
        sent = docs.sparkSession.sparkContext.broadcast(sought)

        def keep(block: Block, sent=sent) -> np.ndarray:
            clean = np.ones(len(block.ids), bool)
            clean[[i for i, *_ in _found(block, sent.value, percent)]] = False
            return clean

        docs = keep_documents(docs, keep)
    return docs


def contained_items(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Find each document that has at least `percent` in a hundred of a test item's shingles.

    docs has doc_id and text, items has item_id and text; other columns are
    ignored. Shingles are sequences of `words` words, A-Z in lower case; an item
    of fewer words is one shingle, searched for as such. Each pair found gives a
    row: doc_id, item_id, item_shingles, shared_shingles, containment. Items
    without words are in no document; a repeated row on either side repeats its
    pairs; null ids stay null. Items are the stated query set: as many as
    `PASS_BYTES` holds are sent to all executors at a time, and each pass reads
    the documents once.
    """
    found = []
    for sought in _passes(items, words, percent):
        sent = docs.sparkSession.sparkContext.broadcast(sought)
        found.append(id_and_text(docs).mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, percent), RESULT_SCHEMA))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def contained_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found inside the corpus's documents."""
    return contained_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
