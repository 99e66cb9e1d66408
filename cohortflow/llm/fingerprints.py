"""Fingerprints of documents that tell how much editing lies between two texts.

A text is taken as all its strings of `LETTERS` bytes, each with the number of
times it occurred before, so that repeats count. Each of `FUNCTIONS` orders of
these picks the two that come first in it. They are put back in the order of the
text and hashed together. Two texts agree on such a pair only if they share both
strings in the same order; texts with the same strings in another order don't.

All orders are by one hash, counted from different starting points around the
circle of its values. Each is as random as the hash, and one sort serves them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import read_blocks
from cohortflow.llm.hashing import mix
from cohortflow.llm.storage import read_table

#: Bytes of a string; what begins before the text counts as zero, so short texts have strings too.
LETTERS = 8
#: Pairs in a fingerprint, and how many hexadecimal digits each takes.
FUNCTIONS, DIGITS = 64, 4
#: Bytes worked on at a time, so that they stay in the processor's cache.
SLICE_BYTES = 128 << 10
#: Bits of the hash that strings are ordered by; what is equal in them keeps the order of the text.
ORDER_BITS = np.uint64(40)
_STARTS = np.arange(FUNCTIONS, dtype=np.uint64) * np.uint64(2 ** int(ORDER_BITS) // FUNCTIONS)


def strings_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte of a block, a hash of the string that ends there and lies in its document."""
    padded = np.zeros(len(data) + LETTERS * len(bounds), np.uint8)
    at = np.arange(len(data)) + (LETTERS - 1) * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded[at] = data
    windows = np.ndarray(len(padded) - LETTERS + 1, "<u8", padded, strides=(1,))
    return mix(windows[at - LETTERS + 1])


def times_before(strings: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How often each string occurred in its document before."""
    bits = np.uint64(max(1, len(strings)).bit_length())
    places = np.arange(len(strings), dtype=np.uint64)
    order = (np.sort(strings >> bits << bits | places) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if np.any((strings[order[1:]] != strings[order[:-1]]) & (strings[order[1:]] >> bits == strings[order[:-1]] >> bits)):
        order = np.argsort(strings, kind="stable")  # different strings that agree in the bits that were sorted by
    first = np.ones(len(order), bool)
    first[1:] = (strings[order[1:]] != strings[order[:-1]]) | (document[order[1:]] != document[order[:-1]])
    rank = np.arange(len(order))
    out = np.empty(len(order), np.uint64)
    out[order] = rank - np.maximum.accumulate(np.where(first, rank, 0))
    return out


def fingerprints_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of FUNCTIONS 16-bit values for each document of a block."""
    cuts = [*np.flatnonzero(np.diff(bounds[:-1] // SLICE_BYTES, prepend=-1)), len(bounds) - 1]
    slices = [_fingerprints(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate([np.zeros((0, FUNCTIONS), np.uint16), *slices])


def _fingerprints(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sizes, strings = np.diff(bounds), strings_of(data, bounds)
    document = np.repeat(np.arange(len(sizes)), sizes)
    numbered = mix(strings + times_before(strings, document) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64) - ORDER_BITS
    keys = document.astype(np.uint64) << ORDER_BITS | numbered
    order = np.argsort(keys)
    ordered = keys[order]
    if np.any(ordered[1:] == ordered[:-1]):
        order = np.argsort(keys, kind="stable")
    out, filled = np.zeros((len(sizes), FUNCTIONS), np.uint16), np.flatnonzero(sizes)
    first, end = bounds[filled, None], bounds[filled + 1, None]
    one = np.searchsorted(ordered, filled.astype(np.uint64)[:, None] << ORDER_BITS | _STARTS)
    one = np.where(one < end, one, first)
    two = np.where(one + 1 < end, one + 1, first)
    one, two = order[one], order[two]
    out[filled] = mix(strings[np.minimum(one, two)] * np.uint64(3) + strings[np.maximum(one, two)]) >> np.uint64(48)
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Add a fingerprint for each text column named: {text column: new column}, by default {text: fingerprint}.

    A fingerprint is a string of hexadecimal digits that depends on the text
    alone, so equal texts have equal ones. Null texts count as empty; an empty
    text is like no other but empty ones. All rows and columns stay as they are;
    a column of the new name is replaced.
    """
    columns = columns or {"text": "fingerprint"}
    names = [c for c in docs.columns if c not in columns.values()]
    schema = docs.select(*names, *[F.lit("").alias(c) for c in columns.values()]).schema
    places = [names.index(c) for c in columns]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for place in places:
                rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch.column(place)], names=["row", "text"])
                found = [row.astype(">u2").tobytes().hex() for block in read_blocks(iter([rows])) for row in fingerprints_of(block.data, block.bounds)]
                added.append(pa.array(found, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return docs.select(names).mapInArrow(each, schema)


def likeness(one: str, other: str) -> Column:
    """The share of pairs that two columns of fingerprints agree on, from 0 to 1; null if one is null."""
    same = [(F.substring(one, 1 + i, DIGITS) == F.substring(other, 1 + i, DIGITS)).cast("int") for i in range(0, FUNCTIONS * DIGITS, DIGITS)]
    return sum(same[1:], same[0]) / F.lit(float(FUNCTIONS))


def fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus's documents, each with its fingerprint."""
    return with_fingerprints(read_table(spark, source_dir, "documents"))
