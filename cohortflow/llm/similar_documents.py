"""Groups of documents whose sets of word shingles are nearly the same.

Each set is hashed into a row of pieces: every shingle belongs to one piece, and
a piece is the XOR of its shingles' hashes. A shingle that only one of two sets
has changes one piece, so the number of differing pieces is at most the size of
the sets' symmetric difference. That size is bounded by the similarity asked
for, and with one piece more than the bound, similar sets share a piece. There
are some more pieces, so that one of those shared has a shingle in it: pieces
that are empty in many sets aren't compared. Sets are compared in bands of
similar size, each with its own number of pieces.

Sets that share pieces meet in groups, where sketches of single bits (the parity
of the shingles that fall on each) rule out most pairs in the same way; what is
left is checked exactly, as long as it would join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import KEY_SCHEMA, Answers, Block, blocks_of, bucket_count, compare_keys, distinct, key_rows, to_blocks, with_answers
from cohortflow.llm.components import components
from cohortflow.llm.hashing import find_words, lower_ascii, mix, running_hash, span_hash, word_hashes
from cohortflow.llm.storage import read_table, stored

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles that a group compares at once; a larger group is split, and its parts meet in pairs.
GROUP_SHINGLES = 1_000_000
#: Bytes that stand for a shingle within a group.
SHINGLE_BYTES = 5

_SUMMARY = "doc_id long, n_shingles long, same_set long, row long, block long, keys array<long>"
_MEMBER = "leader long, low long, high long, doc_id long, shingles binary"


class ShingleSets:
    """The distinct shingles of each document of a block, ascending by hash; sizes and bounds by document."""

    def __init__(self, block: Block, words: int):
        data = lower_ascii(block.data)
        starts, ends, bounds = find_words(data, block.bounds)
        running = running_hash(word_hashes(data, starts, ends))
        counts = np.diff(bounds)
        n = np.where(counts > 0, np.maximum(1, counts - words + 1), 0)
        document = np.repeat(np.arange(len(n)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + bounds[document]
        hashes = span_hash(running, at, np.minimum(at + words, bounds[document + 1])) if len(at) else np.zeros(0, np.uint64)
        order = np.lexsort((hashes, document))
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
        self.hashes, self.document = hashes[new], document[new]
        self.sizes = np.bincount(self.document, minlength=len(n)).astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        full = np.flatnonzero(self.sizes)
        self.sets = np.zeros(len(n), np.uint64)
        if len(full):
            self.sets[full] = mix(np.bitwise_xor.reduceat(mix(self.hashes ^ np.uint64(77)), self.bounds[full]) + self.sizes[full].astype(np.uint64))


def size_bands(largest: int) -> np.ndarray:
    """Sizes at which bands begin: 1, 2, 3, ... then each a quarter above the last."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(max(bands[-1] + 1, bands[-1] * 5 // 4))
    return np.array(bands)


def piece_keys(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For every band that a document is compared in, its pieces' keys; and the documents they belong to.

    A document is compared in its own band and, with larger documents, in each
    band that holds a size to which its own may be similar.
    """
    bands = size_bands(int(sets.sizes.max(initial=0)) * 100 // percent + 1)
    own = np.searchsorted(bands, sets.sizes, side="right") - 1
    keys, owners = [], []
    for step in range(len(bands)):
        band = own + step
        fits = (sets.sizes > 0) & (band < len(bands) - 1)
        fits[fits] &= (step == 0) | (100 * sets.sizes[fits] >= percent * bands[band[fits]])
        docs = np.flatnonzero(fits)
        if not len(docs):
            break
        needed = (100 - percent) * 2 * (bands[band[docs] + 1] - 1) // (100 + percent) + 1
        spare = np.where(needed > 1, 2 + needed // 10, 0)
        pieces = needed + spare
        begin = np.zeros(len(sets.sizes), np.int64)
        begin[docs] = np.cumsum(pieces) - pieces
        count = np.zeros(len(sets.sizes), np.int64)
        count[docs] = pieces
        inside = fits[sets.document]
        hashes, document = sets.hashes[inside], sets.document[inside]
        piece = ((hashes >> np.uint64(32)) * count[document].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + begin[document]
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        values, filled = np.zeros(pieces.sum(), np.uint64), np.zeros(pieces.sum(), bool)
        values[piece[first]] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), first)
        filled[piece[first]] = True
        owner = np.repeat(docs, pieces)
        number = np.arange(len(values)) - begin[owner]
        # two sets that both have more empty pieces than there are spare ones may share nothing else
        empty = np.add.reduceat(~filled, begin[docs], dtype=np.int64)
        filled |= np.repeat(empty > spare, pieces)
        key = mix(values ^ mix((band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64) + np.uint64(1)))
        keys.append(key[filled])
        owners.append(owner[filled])
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])


def _has_id(block: Block) -> np.ndarray:
    return np.array([x is not None for x in block.ids], bool)


def _first_keys(batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of(batch):
            sets = ShingleSets(block, words)
            keys, owner = piece_keys(sets, percent)
            usable = _has_id(block)
            yield from key_rows(block.number, "piece", *distinct(keys[usable[owner]]), buckets, width=5)
            yield from key_rows(block.number, "set", *distinct(sets.sets[usable & (sets.sizes > 0)]), buckets)


def _summaries(block: Block, answers: Answers, words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size, its set's key if another has the same set, and the piece keys that others have too.

    Of equal sets, one keeps its pieces and stands for all.
    """
    sets, usable = ShingleSets(block, words), _has_id(block)
    rows = np.flatnonzero(usable & (sets.sizes > 0))
    _, first, where = np.unique(sets.sets[rows], return_index=True, return_inverse=True)
    equal, stands = np.zeros(len(usable), bool), np.zeros(len(usable), bool)
    equal[rows] = answers.get("set")[where]
    stands[rows[first]] = answers.get("set", "owned")
    keys, owner = piece_keys(sets, percent)
    keys, owner = keys[usable[owner]], owner[usable[owner]]
    _, where = np.unique(keys, return_inverse=True)
    keep = answers.get("piece")[where] & (stands | ~equal)[owner]
    order = np.argsort(owner[keep], kind="stable")
    keys, owner = keys[keep][order].view(np.int64), owner[keep][order]
    ends = np.searchsorted(owner, np.arange(len(usable) + 1))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.int64()))
    same = pa.array(sets.sets.view(np.int64), mask=~equal)
    columns = [pa.array(block.ids, pa.int64()), pa.array(sets.sizes), same, pa.array(np.arange(len(usable))), pa.array(np.full(len(usable), block.number)), lists]
    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "same_set", "row", "block", "keys"])


def _members(block: Block, groups: pa.Table, words: int) -> Iterator[pa.RecordBatch]:
    """The sets of the documents asked for, once for each group they belong to."""
    sets = ShingleSets(block, words)
    shingles = []
    for row in groups["row"].to_pylist():
        mine = sets.hashes[sets.bounds[row] : sets.bounds[row + 1]]
        shingles.append(mine.view(np.uint8).reshape(-1, 8)[:, 8 - SHINGLE_BYTES :].tobytes())
    yield pa.RecordBatch.from_arrays([*(groups[c].combine_chunks() for c in ("leader", "low", "high", "doc_id")), pa.array(shingles, pa.binary())], names=["leader", "low", "high", "doc_id", "shingles"])


def parity_sketches(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A row of bits for each set; each bit is the parity of the number of members that fall on it."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    odd = np.zeros(len(sets) * bits, np.uint8)
    at, counts = np.unique(owner * bits + (mix(np.concatenate(sets)) % np.uint64(bits)).astype(np.int64), return_counts=True)
    odd[at] = counts & 1
    return np.packbits(odd.reshape(len(sets), bits), axis=1).view(np.uint64)


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all similar members of a group into components, each to its component's first member."""
    ids = table["doc_id"].to_numpy()
    ids, first = np.unique(ids, return_index=True)
    blobs = table["shingles"].take(pa.array(first)).to_pylist()
    sets = []
    for x in blobs:
        wide = np.zeros((len(x) // SHINGLE_BYTES, 8), np.uint8)
        wide[:, 8 - SHINGLE_BYTES :] = np.frombuffer(x, np.uint8).reshape(-1, SHINGLE_BYTES)
        sets.append(wide.view(np.uint64).ravel())
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    bits = min(4096, max(256, 1 << int(2 * sizes[-1]).bit_length()))
    sketches = parity_sketches([sets[i] for i in order], bits)
    part = np.arange(len(sets))
    for i in range(1, len(sets)):
        low = np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100))
        bound = (100 - percent) * (sizes[i] + sizes[low:i]) // (100 + percent)
        near = low + np.flatnonzero(np.bitwise_count(sketches[low:i] ^ sketches[i]).sum(axis=1) <= bound)
        while len(near := near[part[near] != part[i]]):
            j, near = near[-1], near[:-1]
            common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                part[part == part[j]] = part[i]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids[order])
    a, b = ids[order], least[part]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _groups(summaries: DataFrame) -> DataFrame:
    """Which sets have to be compared: those that share a piece meet in the group of the piece's first document.

    Where that document belongs to the group of an earlier one, both groups become one.
    """
    pieces = summaries.select("doc_id", "n_shingles", "row", "block", F.explode("keys").alias("key"))
    leaders = pieces.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader != last")
    members = stored(pieces.join(leaders.drop("last"), "key").select("leader", "doc_id", "n_shingles", "row", "block").distinct())
    earlier = members.groupBy(F.col("doc_id").alias("leader")).agg(F.min("leader").alias("first"))
    merged = members.join(earlier, "leader", "left").withColumn("leader", F.coalesce("first", "leader")).drop("first")
    members = stored(merged.distinct())
    parts = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    return (
        members.join(parts, "leader")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "row", "block")
    )


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of shingles.

    docs has doc_id and text; other columns are ignored. A document's set holds
    its distinct sequences of `words` words, A-Z in lower case; one with fewer
    words has the whole sequence. Two documents are linked if the sets' common
    part is at least `percent` in a hundred of their union. Each row gives one
    row: doc_id, n_shingles (set size), component_id (the smallest doc_id that
    can be reached). Documents without words, or without a doc_id, are linked
    with nothing; the latter have no component_id. Rows with one doc_id count as
    one document.
    """
    blocks = to_blocks(docs)
    buckets = bucket_count(blocks, 0.3 * (100 - percent) / 100)
    first = compare_keys(blocks.mapInArrow(lambda batches: _first_keys(batches, words, percent, buckets), KEY_SCHEMA))
    summaries = stored(with_answers(blocks, first, lambda b, a: _summaries(b, a, words, percent), _SUMMARY))
    equal = summaries.where("same_set is not null").groupBy("same_set").agg(F.min("doc_id").alias("b"))
    copies = summaries.join(equal, "same_set").select(F.col("doc_id").alias("a"), "b")
    members = with_answers(blocks, _groups(summaries), lambda b, a: _members(b, a.table, words), _MEMBER)
    links = members.groupBy("leader", "low", "high").applyInArrow(lambda table: _link(table, percent), "a long, b long")
    found = components(copies.unionByName(links))
    return (
        summaries.join(found, summaries.doc_id == found.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of the corpus's documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, source_dir, "documents"), words=3, percent=90)
