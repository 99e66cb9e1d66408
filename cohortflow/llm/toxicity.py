"""Toxicity of documents, scored by clause with a weighted pattern grammar.

Words are mapped to symbols: insults and threats with weights learned from
labelled documents, and small fixed lists for targets, negation and reported
speech. Four transducers read the symbols of a clause side by side. Each keeps a
small state and passes a factor on to every insult; their composition multiplies
the factors, so that an insult aimed at someone counts more, and a negated or
quoted one less. A threat weighs something by itself where it is aimed at someone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import Block, id_and_text, keep_documents, read_blocks
from cohortflow.llm.hashing import find_words, lower_ascii, mix, running_parts, span_hash
from cohortflow.llm.storage import read_table

#: Labelled documents of either label that the lexicon and the score are fitted on, at most.
TRAINING_ROWS = 4_000
#: Words and stems enter the lexicon if they are so much likelier in toxic documents...
LEAST_WEIGHT = np.log(5)
#: ...by a likelihood ratio that chance reaches for about one word in a million.
LEAST_RATIO = 24
STEM_BYTES = (5, 6, 8)
#: What a threat aimed at someone weighs, unless the learned insults weigh more.
THREAT_WEIGHT = 3.0
#: The score's coefficients as far as labels don't tell otherwise.
UNLEARNED = np.array([-3.0, 3.0, 0.0])
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
SYMBOLS = {
    THREAT: "kill hurt destroy beat punish crush töten schlagen tuer frapper matar golpear",
    TARGET: "you your yourself he she they them him her these those du dich ihr euch sie tu te toi vous ils ellos usted",
    NEGATION: "not never no neither nor isn't aren't don't nicht nie kein ne jamais pas nunca",
    REPORT: "said says wrote called quoted claimed reported sagte schrieb dit disait dijo",
}
RESULT_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[39, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ENDS_CLAUSE = np.zeros(256, bool)
_ENDS_CLAUSE[list(b".!?;\n")] = True


@dataclass(frozen=True)
class Transducer:
    """After `trigger`, the next `reach` symbols of a clause have their weight multiplied by `factor`."""

    trigger: int
    reach: int
    factor: float

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return (self.reach if symbol == self.trigger else max(0, state - 1)), self.factor if state else 1.0


GRAMMAR = (Transducer(TARGET, 8, 1.5), Transducer(THREAT, 3, 1.5), Transducer(NEGATION, 3, 0.6), Transducer(REPORT, 12, 0.7))


def clause_weight(symbols: list[int], weights: list[float]) -> float:
    """Read a clause with all transducers at once and add up what its insults and threats weigh."""
    states, total = [0] * len(GRAMMAR), 0.0
    for symbol, weight in zip(symbols, weights, strict=True):
        for i, machine in enumerate(GRAMMAR):
            states[i], factor = machine.step(states[i], symbol)
            weight *= factor
        total += weight
    return total


def aimed_threats(symbols: np.ndarray, clauses: np.ndarray) -> np.ndarray:
    """Which words are threats with a target among the next three words of their clause.

    Where the verb comes last, the target is the word before it.
    """
    threat, target = symbols == THREAT, symbols == TARGET
    out = np.zeros(len(symbols), bool)
    for n in (1, 2, 3):
        out[:-n] |= threat[:-n] & target[n:] & (clauses[:-n] == clauses[n:])
    last = np.append(clauses[1:] != clauses[:-1], True)[: len(clauses)]
    out[1:] |= threat[1:] & last[1:] & target[:-1] & (clauses[:-1] == clauses[1:])
    return out


class Words:
    """A block's words in ASCII lower case, with the keys of each one's stems and of the whole word."""

    def __init__(self, block: Block):
        data = lower_ascii(block.data)
        self.starts, self.ends, self.bounds = find_words(data, block.bounds, _IN_WORD)
        self.keys = list(np.zeros((1 + len(STEM_BYTES), len(self.starts)), np.uint64))
        for part, running, begin in running_parts(data, self.starts, self.ends):
            starts, ends = self.starts[part] - begin, self.ends[part] - begin
            self.keys[0][part] = mix(span_hash(running, starts, ends) + np.uint64(1))
            for n, keys in zip(STEM_BYTES, self.keys[1:], strict=True):
                keys[part] = np.where(ends - starts >= n, span_hash(running, starts, np.minimum(starts + n, ends)), 0)
        self.clause = np.searchsorted(np.flatnonzero(_ENDS_CLAUSE[data]), self.starts)
        self.document = np.repeat(np.arange(len(block.ids)), np.diff(self.bounds))


def _word_keys(words: str) -> np.ndarray:
    data = words.encode()
    return Words(Block(0, [0], np.frombuffer(data, np.uint8), np.array([0, len(data)]))).keys[0]


@dataclass
class Grammar:
    """The learned lexicon (sorted keys with weights), the fixed symbols, and the score's coefficients."""

    keys: np.ndarray
    weights: np.ndarray
    symbol_keys: np.ndarray
    symbols: np.ndarray
    coefficients: np.ndarray

    def features(self, block: Block) -> np.ndarray:
        """For each document: 1, and the logarithms of 1 + its heaviest clause's and all clauses' weight."""
        words = Words(block)
        weight = np.zeros(len(words.starts))
        for keys in words.keys:
            weight = np.maximum(weight, _look_up(self.keys, self.weights, keys))
        out = np.zeros((len(block.ids), 3))
        symbol = _look_up(self.symbol_keys, self.symbols, words.keys[0]).astype(np.int64)
        same = words.document * (len(block.data) + 1) + words.clause
        aimed = aimed_threats(symbol, same)
        symbol[(weight > 0) & (symbol != THREAT)] = INSULT
        weight[aimed] = np.maximum(weight[aimed], max(THREAT_WEIGHT, np.median(self.weights) if len(self.weights) else 0))
        hit = np.flatnonzero(weight)
        for clause in np.unique(same[hit]):
            a, b = np.searchsorted(same, clause), np.searchsorted(same, clause, side="right")
            value = clause_weight(symbol[a:b].tolist(), weight[a:b].tolist())
            row = out[words.document[a]]
            row[1], row[2] = max(row[1], value), row[2] + value
        out = np.log1p(out)
        out[:, 0] = 1
        return out

    def scores(self, block: Block) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(block) @ self.coefficients))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _different_documents(blocks: list[tuple[Block, np.ndarray]], label: int) -> Iterator[np.ndarray]:
    """The distinct keys of each document with the label, of copies only the first's.

    Copies are told by the least hash of their words' pairs, which most have in
    common, so that one text copied many times isn't taken for evidence.
    """
    seen = set()
    for block, labels in blocks:
        words = Words(block)
        for i in np.flatnonzero((labels == label) & (np.diff(words.bounds) > 1)):
            a, b = words.bounds[i], words.bounds[i + 1]
            whole = words.keys[0][a:b]
            family = int(mix(whole[1:] ^ mix(whole[:-1])).min())
            if family not in seen:
                seen.add(family)
                yield np.unique(np.concatenate([x[a:b] for x in words.keys]))


def learn(blocks: list[tuple[Block, np.ndarray]]) -> Grammar:
    """Fit the lexicon and the score to blocks of documents with their labels (0 or 1)."""
    toxic = list(_different_documents(blocks, 1))
    keys, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *toxic]), return_counts=True)
    keys, count = keys[(count > 2) & (keys > 0)], count[(count > 2) & (keys > 0)]
    known = np.ones(len(keys))
    clean = [x[_look_up(keys, known, x) > 0] for x in _different_documents(blocks, 0)]
    other = np.zeros(len(keys))
    found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *clean]), return_counts=True)
    other[np.searchsorted(keys, found)] = n
    toxic, clean = len(toxic) + 1, len(clean) + 1
    weight = np.log((count + 0.5) / toxic) - np.log((other + 0.5) / clean)
    share = (count + other) / (toxic + clean)
    ratio = 2 * (count * np.log(count / toxic / share) + other * np.log(np.maximum(other, 1) / clean / share))
    sure = (weight >= LEAST_WEIGHT) & (ratio >= LEAST_RATIO)
    fixed = sorted((int(k), s) for s, listed in SYMBOLS.items() for k in _word_keys(listed))
    out = Grammar(
        keys[sure], weight[sure],
        np.array([k for k, _ in fixed], np.uint64), np.array([s for _, s in fixed]), UNLEARNED,
    )
    if blocks:
        x, y = np.concatenate([out.features(b) for b, _ in blocks]), np.concatenate([labels for _, labels in blocks])
        out.coefficients = _logistic(x, y)
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a small penalty for leaving the unlearned coefficients."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (y - p) - 0.1 * (beta - UNLEARNED)
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Grammar:
    """Learn from at most `rows` documents of either label, taken in the order of their ids' hashes."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [r for x in (0, 1) for r in known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]
    if not picked:
        return learn([])
    sample = docs.sparkSession.createDataFrame(picked, known.schema).withColumnRenamed("doc_id", "picked")
    texts = id_and_text(docs).join(F.broadcast(sample), F.col("doc_id") == F.col("picked")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").orderBy("doc_id", "text")
    blocks = []
    for batch in texts.toArrow().to_batches(max_chunksize=1000):
        data = [x.encode() for x in batch.column("text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in data], dtype=np.int64)])
        blocks.append((Block(0, batch.column("doc_id").to_pylist(), np.frombuffer(b"".join(data), np.uint8), bounds), batch.column("toxic").to_numpy().astype(np.int64)))
    return learn(blocks)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The toxicity of every text: doc_id, score (0 to 1).

    docs has doc_id and text; other columns are ignored. A null or empty text
    scores like one without any insult. Repeated rows and null ids are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(grammar)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(block.ids, pa.int64()), pa.array(sent.value.scores(block))], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(each, "doc_id long, score double")


def without_toxic(docs: DataFrame, grammar: Grammar, limit: float = 0.5) -> DataFrame:
    """The documents that score less than limit, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(grammar)
    return keep_documents(docs, lambda block: sent.value.scores(block) < limit)


def held_out() -> Column:
    """A fifth of the documents, by id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of all documents of the corpus, learned from four fifths of its labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
