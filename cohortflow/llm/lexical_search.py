"""Ranked search for the documents that best match given texts by their words.

Documents are indexed in shards. A posting list holds, for one word, the
documents that have it and what it adds to their score; a sparse table over the
list gives the greatest such value between any two documents at once. The sum of
these over the words of a query bounds the score of every document in an
interval. The search always takes up the interval of the greatest bound, scores
the document that the bound mostly comes from, and splits the interval there. It
ends when no bound reaches the worst of the best documents found so far, so
nothing is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.blocks import id_and_text
from cohortflow.llm.storage import read_table, stored

TOP = 20
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of text in a shard, which is searched in one go.
SHARD_BYTES = 16 << 20
#: Bytes of query texts that are searched for at once; more are searched for in further passes.
PASS_BYTES = 4 << 20
#: Intervals that are split together.
STEP = 32
SHARD_SCHEMA = "ids array<long>, sizes array<long>, terms array<int>, held array<int>, docs array<int>, counts array<int>"
HIT_SCHEMA = "query int, item_id long, doc_id long, score long"


def count_terms(text: str | None) -> Counter:
    """How often each term occurs: runs of ASCII letters and digits and all other than ASCII, A-Z in lower case."""
    data = (text or "").encode().lower()
    # a list of all terms is faster to count, but takes many times the memory of a long text
    return Counter(TERM.findall(data) if len(data) < 1 << 20 else (m[0] for m in TERM.finditer(data)))


def _shards(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Postings of the numbered terms, document by document, in shards of about SHARD_BYTES."""
    ids, sizes, postings, room = [], [], [], SHARD_BYTES

    def shard() -> pa.RecordBatch:
        order = np.argsort(sizes, kind="stable")  # documents of like length have like scores, which makes for tight bounds
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        term, doc, count = np.array([x for row in postings for x in row], np.int32).reshape(-1, 3).T
        doc = place[doc]
        by_term = np.lexsort((doc, term))
        terms, held = np.unique(term, return_counts=True)
        values = [np.array(ids, object)[order].tolist(), np.array(sizes)[order], terms, held, doc[by_term], count[by_term]]
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        columns = [pa.array([pa.array(v, t).to_pylist()], pa.list_(t)) for v, t in zip(values, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "sizes", "terms", "held", "docs", "counts"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            counts = count_terms(text)
            postings.append([x for term in counts.keys() & numbers.keys() for x in (numbers[term], len(ids), counts[term])])
            ids.append(doc_id)
            sizes.append(counts.total())
            room -= len(text or "")
            if room < 0:
                yield shard()
                ids, sizes, postings, room = [], [], [], SHARD_BYTES
    if ids:
        yield shard()


@dataclass
class Query:
    """A text's terms with their weights, and the best documents so far as (-score, doc_id)."""

    number: int
    item_id: int
    terms: np.ndarray
    weights: np.ndarray
    best: list = field(default_factory=list)

    def least(self, top: int) -> int:
        """The score that a document needs to matter."""
        return -self.best[-1][0] if len(self.best) == top else 1

    def offer(self, found: Iterator[tuple[int, int]], top: int) -> None:
        self.best = sorted([*self.best, *found], key=lambda x: (x[0], x[1] is None, x[1]))[:top]


class Shard:
    """Posting lists, one after the other, under a sparse table of the places of their maxima."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids, self.docs = row["ids"], np.array(row["docs"], np.int64)
        held, self.terms = np.array(row["held"], np.int64), np.array(row["terms"], np.int64)
        length = 75 + 25 * np.array(row["sizes"], np.int64) * documents // max(terms, 1)
        count = np.array(row["counts"], np.int64)
        # a last posting that is never reached stands for lists without the document sought
        self.impact = np.append(10**9 * count // (1000 * count + 12 * length[self.docs]), 0)
        self.keys = np.append(np.repeat(self.terms, held) * len(self.ids) + self.docs, np.iinfo(np.int64).max)
        self.levels = [np.arange(len(self.impact), dtype=np.int32)]
        while (half := 1 << len(self.levels) - 1) * 2 <= max(held, default=0):
            left, right = self.levels[-1], np.append(self.levels[-1][half:], np.full(half, len(count), np.int32))
            self.levels.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.levels = np.array(self.levels)
        self.log = np.frexp(np.arange(max(held, default=0) + 1))[1] - 1

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the greatest impact lies from start to before end; the last posting if there is none."""
        level = self.log[end - start]
        some = end > start
        level = np.where(some, level, 0)
        a, b = self.levels[level, start], self.levels[level, np.where(some, end - (1 << level), start)]
        return np.where(some, np.where(self.impact[a] >= self.impact[b], a, b), len(self.docs))

    def search(self, query: Query, top: int) -> None:
        """Offer the query each document that can be among its best."""
        here = np.isin(query.terms, self.terms)
        first, weights = query.terms[here] * len(self.ids), query.weights[here]
        start, end = np.searchsorted(self.keys, first)[None], np.searchsorted(self.keys, first + len(self.ids))[None]
        peak = self.greatest(start, end)
        bound = (weights * self.impact[peak]).sum(axis=1)
        if bound[0] < query.least(top):
            return
        while len(bound):
            order = np.argsort(-bound)
            now, later = order[:STEP], order[STEP:]
            s, e, p = start[now], end[now], peak[now]
            doc = self.docs[p[np.arange(len(p)), (weights * self.impact[p]).argmax(axis=1)]]
            at = np.searchsorted(self.keys, first + doc[:, None])
            hit = self.keys[at] == first + doc[:, None]
            score = (weights * self.impact[at] * hit).sum(axis=1)
            good = np.flatnonzero(score >= query.least(top))
            if len(good):
                query.offer([(-int(score[i]), self.ids[doc[i]]) for i in good], top)
            new_start, new_end = np.concatenate([s, at + hit]), np.concatenate([at, e])
            new_peak = self.greatest(new_start, new_end)
            new_bound = (weights * self.impact[new_peak]).sum(axis=1)
            least = query.least(top)
            old, new = later[bound[later] >= least], new_bound >= least
            start, end, peak, bound = (
                np.concatenate([a[old], b[new]]) for a, b in ((start, new_start), (end, new_end), (peak, new_peak), (bound, new_bound))
            )


def _passes(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The items with their terms, as many at a time as PASS_BYTES holds."""
    items = id_and_text(items, "item_id").toDF("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + 2 * size // PASS_BYTES if size > PASS_BYTES else 1
    for i in range(passes):
        yield [(r.item_id, count_terms(r.text)) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()]


def _search_all(docs: DataFrame, items: list[tuple[int, Counter]], top: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for _, counts in items for t in counts))}
    sent = context.broadcast(numbers)
    shards = stored(id_and_text(docs).mapInArrow(lambda batches: _shards(batches, sent.value), SHARD_SCHEMA))
    filled = F.filter("sizes", lambda n: n > 0)
    documents, terms = shards.agg(F.sum(F.size(filled)), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    documents, terms, df = documents or 0, terms or 0, np.zeros(len(numbers))
    # one row for each term of this pass's queries
    held = shards.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).groupBy("x.terms").agg(F.sum("x.held").alias("df"))
    for term, count in held.collect():
        df[term] = count
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    queries = []
    for i, (item_id, counts) in enumerate(items):
        own = np.sort(np.array([numbers[t] for t in counts], np.int64))
        times = np.array([n for _, n in sorted((numbers[t], n) for t, n in counts.items())], np.int64)
        queries.append(Query(i, item_id, own, weight[own] * times))
    asked = context.broadcast(queries)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = [Query(q.number, q.item_id, q.terms, q.weights) for q in asked.value]
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard({c: batch.column(c)[row].as_py() for c in batch.schema.names}, documents, terms)
                for query in mine:
                    shard.search(query, top)
        found = [(q.number, q.item_id, doc_id, -less) for q in mine for less, doc_id in q.best]
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=["query", "item_id", "doc_id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    hits = shards.mapInArrow(each, HIT_SCHEMA).withColumn("rank", F.row_number().over(ranked))
    return hits.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Find for each item the `top` documents whose words match it best.

    docs has doc_id and text, items has item_id and text; other columns are
    ignored. A term counts more the fewer documents have it, and less the more
    often it occurs already and the longer the document is. Each item gives up to
    `top` rows of item_id, rank (from 1), doc_id and score, the highest first and
    ties by doc_id; documents that share no term with it are left out. Null and
    empty texts have no terms. A repeated document is ranked as often as it
    occurs, a repeated item once, and an item_id with several texts has a ranking
    for each. Items are the stated query set: as many as `PASS_BYTES` holds are
    sent to all executors at a time, and each pass reads the documents once.
    """
    found = [_search_all(docs, part, top) for part in _passes(items)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def search_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item by their words."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
