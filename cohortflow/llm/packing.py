"""Packing of tokenized documents into sequences of fixed length.

Documents are placed best fit first, longest first. A local search then takes
the emptiest sequence and moves its documents to others, or exchanges one or two
of them for a shorter one elsewhere. Each step makes a fuller sequence fuller,
so the sum of squared fills grows until the sequence is empty or stuck.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import Block, id_and_text, read_blocks, release_memory
from cohortflow.llm.hashing import find_words, lower_ascii, word_hashes
from cohortflow.llm.storage import read_table, stored

CAPACITY = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
#: Pieces that are packed together; each such group ends with at most a few sequences that are not full.
GROUP_PIECES = 200_000
#: The local search ends after so many sequences in a row that it couldn't empty.
PATIENCE = 30
#: Words whose ids a worker remembers; beyond that it forgets those not seen for longest.
CACHED_WORDS = 400_000
#: Stands between words that are tokenized together, and how many of them are.
BETWEEN, TOGETHER = b"\x01", 100
PIECE_SCHEMA = "number long, doc_id long, piece int, start long, length long, ids_crc32 long"


class Tokens:
    """Token ids of whole blocks, tokenizing each different word once.

    The vocabulary drops white space and never joins what white space separates,
    nor an ASCII letter and a full stop or comma after it, so that the ids of a
    text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.encode(BETWEEN.decode(), add_special_tokens=False).ids[0]
        # the words' hashes, ascending, where in ids each one's begin, how many they are, and which block had the word last
        self.words = np.zeros(0, np.uint64)
        self.begin, self.size, self.seen = np.zeros((3, 0), np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.blocks = 0

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        found = {w: np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, np.uint32).tobytes() for w in words if BETWEEN in w}
        plain = [w for w in words if w not in found] if found else words
        groups = [plain[a : a + TOGETHER] for a in range(0, len(plain), TOGETHER)]
        for a in range(0, len(groups), 50):
            texts = [(b" %b " % BETWEEN).join([*g, b""]).decode() for g in groups[a : a + 50]]
            for group, encoded in zip(groups[a:], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=False):
                ids = np.array(encoded.ids, np.uint32)
                raw, ends = ids.tobytes(), np.flatnonzero(ids == self.between).tolist()
                for word, start, end in zip(group, [-1, *ends], ends, strict=False):
                    found[word] = raw[4 * start + 4 : 4 * end]
        return [found[w] for w in words]

    def _forget(self) -> None:
        """Drop the words that weren't seen for longest, at least half of those from earlier blocks."""
        keep = self.seen > np.median(self.seen)
        self.words, begin, self.size, self.seen = self.words[keep], self.begin[keep], self.size[keep], self.seen[keep]
        self.begin = np.cumsum(self.size) - self.size
        self.ids = self.ids[np.repeat(begin - self.begin, self.size) + np.arange(self.size.sum())]

    def _look_up(self, words: np.ndarray, spell: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """Where the words with these ascending hashes are kept; spell gives the words of some numbers, for those that are new."""
        self.blocks += 1
        if len(self.words) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.words, words)
        new = np.flatnonzero(np.searchsorted(self.words, words, side="right") == at)
        found = self._tokenize(spell(new))
        size = np.array([len(x) // 4 for x in found], np.int64)
        columns = [(self.words, words[new]), (self.begin, len(self.ids) + np.cumsum(size) - size), (self.size, size), (self.seen, 0)]
        self.words, self.begin, self.size, self.seen = (np.insert(old, at[new], more) for old, more in columns)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        at = np.searchsorted(self.words, words)
        self.seen[at] = self.blocks
        return at

    def of(self, block: Block, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's ids, each document's followed by `last`, and where each document begins."""
        data = block.data
        if b"<|" not in data.tobytes():  # the names of control tokens are the only text whose case matters
            data = lower_ascii(data)
        starts, ends, _ = find_words(data, block.bounds)
        letter = (data >= 97) & (data <= 122)
        stop = np.flatnonzero(letter[:-1] & ((data[1:] == 44) | (data[1:] == 46))) + 1
        stop = np.setdiff1d(stop, block.bounds)
        starts, ends = np.sort(np.concatenate([starts, stop])), np.sort(np.concatenate([ends, stop]))
        bounds = np.searchsorted(starts, block.bounds)
        words, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        spell = lambda new: [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        at = self._look_up(words, spell)[which]
        count = self.size[at]
        before = np.concatenate([[0], np.cumsum(count)])
        document = np.searchsorted(bounds, np.arange(len(which)), side="right") - 1
        out = np.full(before[-1] + len(block.ids), last, np.uint32)
        within = np.arange(before[-1]) - np.repeat(before[:-1], count)
        out[within + np.repeat(before[:-1] + document, count)] = self.ids[within + np.repeat(self.begin[at], count)]
        return out, before[bounds] + np.arange(len(bounds))


@cache
def _tokens(path: str) -> Tokens:
    return Tokens(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str | None, capacity: int) -> Iterator[pa.RecordBatch]:
    tokens, number = _tokens(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), 0
    for block in read_blocks(batches):
        number = max(number, block.number >> 32 << 40)
        ids, begin = tokens.of(block, END_OF_DOCUMENT)
        raw, rows = ids.astype("<u4").tobytes(), []
        for doc_id, a, b in zip(block.ids, begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            for piece, start in enumerate(range(a, b, capacity)):
                end = min(b, start + capacity)
                rows.append((number, doc_id, piece, start - a, end - start, zlib.crc32(raw[4 * start : 4 * end])))
                number += 1
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["number", "doc_id", "piece", "start", "length", "ids_crc32"]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
    release_memory()


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: the longest first, each into the fullest bin that has room for it."""
    bins, free, spaces, used = np.empty(len(lengths), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = spaces >> size << size
        if fits:
            space = (fits & -fits).bit_length() - 1
            at = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, at, used = capacity, used, used + 1
        bins[i], left = at, space - size
        if left:
            free[left].append(at)
            spaces |= 1 << left
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: empty bins one after the other by moves and exchanges that increase the squared fill."""
    bins, fill = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    least, stuck = -(-int(lengths.sum()) // capacity), 0
    for target in np.argsort(fill, kind="stable"):
        if np.count_nonzero(fill) <= least or stuck >= PATIENCE:
            break
        old_bins, old_fill = bins.copy(), fill.copy()
        while fill[target]:
            mine = np.flatnonzero(bins == target)
            others = np.flatnonzero((bins != target) & (fill[bins] < capacity) & (fill[bins] >= fill[target]))
            space = capacity - fill
            room = np.where((fill > 0) & (np.arange(len(fill)) != target), space, -1)
            moved = False
            for i in mine[np.argsort(-lengths[mine])]:
                fits = np.flatnonzero(room >= lengths[i])
                if len(fits):
                    to = fits[room[fits].argmin()]
                    bins[i], moved = to, True
                    fill[to] += lengths[i]
                    fill[target] -= lengths[i]
                    break
            if moved:
                continue
            # one or two of the target's for a shorter one elsewhere, as much longer as there is room
            best = (0, None, None)
            pairs = [(i,) for i in mine] + [(i, j) for n, i in enumerate(mine[:40]) for j in mine[n + 1 : 40]]
            for given in pairs:
                gain = lengths[list(given)].sum() - lengths[others]
                gain = np.where((gain > 0) & (gain <= space[bins[others]]), gain, 0)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), list(given), others[gain.argmax()])
            gain, given, taken = best
            if not gain:
                break
            to = bins[taken]
            bins[given], bins[taken] = to, target
            fill[to] += gain
            fill[target] -= gain
        if fill[target]:
            bins, fill, stuck = old_bins, old_fill, stuck + 1
        else:
            stuck = 0
    return bins


def _pack(table: pa.Table, capacity: int) -> pa.Table:
    lengths = table["length"].to_numpy()
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offset = np.empty(len(bins), np.int64)
    offset[order] = before - np.repeat(before[first], np.diff([*first, len(bins)]))
    sequence = bins + (table["group"].to_numpy() << 32)
    return table.drop_columns(["number", "group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and place them in as few sequences of at most `capacity` tokens as can be found.

    docs has doc_id and text; other columns are ignored. A document's ids end
    with `END_OF_DOCUMENT`, so an empty or null text has one. Only documents of
    more than capacity ids are cut, into full pieces and a rest. Each piece gives
    one row: doc_id, piece, start and length in the document's ids, ids_crc32,
    and its place, sequence_id and offset. Repeated rows are packed each, and a
    null doc_id stays null. tokenizer_file must be readable on every executor; by
    default it is `VOCABULARY` in the folder that TOKENIZER_DIR names there.
    """
    pieces = stored(id_and_text(docs).mapInArrow(lambda batches: _pieces(batches, tokenizer_file, capacity), PIECE_SCHEMA))
    groups = 1 + pieces.count() // GROUP_PIECES
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(lambda table: _pack(table, capacity), schema)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
