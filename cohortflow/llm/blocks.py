"""Documents in blocks, and a way for blocks to learn which of their keys others hold too.

A table of blocks has a row for each few megabytes of text. To find what
repeats across the corpus, every block sends its distinct keys, dealt into
buckets by their leading bits; each bucket is compared on its own, and two bits
for each key return to the block. A key that is frequent everywhere therefore
costs one entry for each block, not one for each occurrence, and a bucket's size
depends on the number of buckets, which follows the corpus.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import stored

BLOCK_BYTES = 2 << 20
#: Keys that a bucket holds on average.
BUCKET_KEYS = 1_500_000

BLOCK_SCHEMA = "block long, size long, ids array<long>, lengths array<long>, text binary"
KEY_SCHEMA = "kind string, bucket long, block long, n long, keys binary, repeated binary"
BIT_SCHEMA = "kind string, bucket long, block long, n long, shared binary, owned binary, spread binary"
_BLOCKS = pa.schema(
    [("block", pa.int64()), ("size", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("text", pa.binary())]
)
_KEYS = pa.schema(
    [("kind", pa.string()), ("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("repeated", pa.binary())]
)
_BITS = pa.schema(
    [("kind", pa.string()), ("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("shared", pa.binary()), ("owned", pa.binary()), ("spread", pa.binary())]
)


def release_memory() -> None:
    """Give freed memory back to the system.

    The arrays of one block leave gaps that those of the next don't fit in, so that a worker would
    grow to twice what it needs. It also lives on after a task, next to those of the next one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@dataclass
class Block:
    """Some documents: their ids, all their bytes, and where each begins (then the end)."""

    number: int
    ids: list
    data: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Cut rows of (id, text) into blocks on the way; a null text becomes an empty one."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        text = batch.column(1)
        lengths = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(lengths) - lengths) // BLOCK_BYTES
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), len(lengths)] if len(lengths) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            data = np.frombuffer(b"".join(pc.fill_null(text[a:b], "").cast(pa.large_binary()).to_pylist()), np.uint8)
            yield Block(number, batch.column(0)[a:b].to_pylist(), data, np.concatenate([[0], np.cumsum(lengths[a:b])]))
            number += 1
        release_memory()


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many, for work that makes Python objects of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def keep_documents(docs: DataFrame, keep: Callable[[Block], np.ndarray]) -> DataFrame:
    """The rows of docs whose column text passes; keep gets blocks with the rows' numbers as ids."""
    text = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch.column(text)], names=["row", "text"])
            for block in read_blocks(iter([rows])):
                yield batch.slice(block.ids[0], len(block.ids)).filter(pa.array(keep(block)))

    return docs.mapInArrow(each, docs.schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=5).compress
    for block in read_blocks(batches):
        row = [[block.number], [len(block.data)], [block.ids], [block.lengths.tolist()], [pack(block.data)]]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))


def to_blocks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store documents as a table of blocks; a null text becomes an empty one."""
    return stored(id_and_text(docs, id_column, text_column).mapInArrow(_cut, BLOCK_SCHEMA))


def blocks_of(table: pa.Table | pa.RecordBatch) -> Iterator[Block]:
    for row in table.to_pylist():
        data = np.frombuffer(zstandard.decompress(row["text"], max_output_size=row["size"] or 1), np.uint8)
        yield Block(row["block"], row["ids"], data, np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)]))


def bucket_count(blocks: DataFrame, keys_per_byte: float) -> int:
    """How many buckets hold the keys of a corpus, given about how many keys a byte of text has."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return 1 + int(size * keys_per_byte / BUCKET_KEYS)


def key_rows(block: int, kind: str, keys: np.ndarray, repeated: np.ndarray, buckets: int, width: int = 8) -> Iterator[pa.RecordBatch]:
    """A block's distinct keys, ascending, as one row for each bucket.

    repeated marks keys that the block itself holds more than once. width is how
    many bytes of each key travel; the bucket stands for the leading bits.
    """
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = [*np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1)), len(keys)] if len(keys) else []
    short = keys.view(np.uint8).reshape(-1, 8)[:, :width]
    rows = [
        (kind, int(bucket[a]), block, int(b - a), short[a:b].tobytes(), np.packbits(repeated[a:b]).tobytes())
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _KEYS, strict=True)], schema=_KEYS)


def _compare(table: pa.Table) -> pa.Table:
    sizes = table["n"].to_numpy()
    raw = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(int(sizes.sum()), -1)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, : raw.shape[1]] = raw
    keys = keys.view(np.uint64).ravel()
    del raw
    more = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table["repeated"].to_pylist(), sizes, strict=True)]).astype(bool)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    last = np.roll(first, -1)
    shared, owned = np.empty(len(keys), bool), np.empty(len(keys), bool)
    shared[order], owned[order] = ~(first & last), first
    group = np.cumsum(first) - 1
    many = np.zeros(group[-1] + 1, bool)
    many[group[more[order]]] = True
    shared[order] |= many[group]
    spread = np.empty(len(keys), np.uint8)
    spread[order] = np.log2(np.bincount(group))[group]
    ends = np.cumsum(sizes)
    bits = [[np.packbits(x[e - n : e]).tobytes() for e, n in zip(ends, sizes, strict=True)] for x in (shared, owned)]
    bits.append([spread[e - n : e].tobytes() if spread[e - n : e].any() else b"" for e, n in zip(ends, sizes, strict=True)])
    columns = [table["kind"], table["bucket"], table["block"], table["n"], *(pa.array(x, pa.binary()) for x in bits)]
    del keys, more, order, group, first, last, shared, owned, spread
    release_memory()
    return pa.table(columns, schema=_BITS)


def compare_keys(keys: DataFrame) -> DataFrame:
    """For each key sent by `key_rows`: is it shared, does this block own it, how many blocks hold it?

    A key is shared if it occurs twice or more in all; one block owns each key.
    spread is the whole part of the binary logarithm of the number of blocks.
    """
    return keys.groupBy("kind", "bucket").applyInArrow(_compare, BIT_SCHEMA)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and which of them occur more than once."""
    found, counts = np.unique(keys, return_counts=True)
    return found, counts > 1


@dataclass
class Answers:
    """The bits that came back to a block, in the order in which its keys were sent."""

    table: pa.Table

    def __post_init__(self):
        self.rows = sorted(self.table.to_pylist(), key=lambda r: r["bucket"]) if "bucket" in self.table.column_names else []

    def get(self, kind: str, what: str = "shared") -> np.ndarray:
        parts = [np.unpackbits(np.frombuffer(r[what], np.uint8), count=r["n"]) for r in self.rows if r["kind"] == kind]
        return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)

    def spread(self, kind: str) -> np.ndarray:
        parts = [np.frombuffer(r["spread"] or bytes(r["n"]), np.uint8) for r in self.rows if r["kind"] == kind]
        return np.concatenate([np.zeros(0, np.uint8), *parts])


def with_answers(blocks: DataFrame, answers: DataFrame, f: Callable[[Block, Answers], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Hand each block its answers; f yields the rows that result."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    empty = to_arrow_schema(StructType.fromDDL(schema))

    def each(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [x for b in blocks_of(left) for x in f(b, Answers(right))]
        return pa.Table.from_batches(found) if found else empty.empty_table()

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(each, schema)
