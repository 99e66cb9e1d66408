"""Spelling variants among a corpus's words, found by composing automata.

The vocabulary is held as minimised acceptors. Composing an acceptor with a
transducer that makes one edit, and that with the acceptor again, accepts just
the pairs of words that differ by one edit: both sides run through the same
states up to the edit, and from then on through two states that must agree on
what follows. What two states agree on is worked out once, however many words
lead to them.

Words that differ by one edit share their first or their last few letters. So
every word goes to two partitions, one for its beginning and one, read
backwards, for its end; each has an acceptor of its own, and no pair is missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.storage import read_table, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 200_000
#: Words in one acceptor; larger partitions are dealt into parts that meet in pairs.
PARTITION_WORDS = 50_000
PAIR_SCHEMA = "word string, near string, near_n long"


def lower_ascii(text: str) -> str:
    """Lower case for A-Z alone."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """How often each word of at least so many letters occurs in the column text: word, n."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        found = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(each, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts given words; they must come sorted, each once."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [False]
        self._agreed: dict[tuple[int, int], list[str]] = {}
        known, path, last = {}, [0], ""

        def settle(depth: int) -> None:
            """States beyond depth get no more arcs: those that equal an earlier one give way to it."""
            while len(path) > depth + 1:
                state = path.pop()
                same = known.setdefault((self.final[state], *self.arcs[state].items()), state)
                if same != state:
                    self.arcs[path[-1]][last[len(path) - 1]] = same
                    if state == len(self.arcs) - 1:
                        self.arcs.pop()
                        self.final.pop()

        for word in words:
            common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            settle(common)
            for letter in word[common:]:
                self.arcs[path[-1]][letter] = len(self.arcs)
                path.append(len(self.arcs))
                self.arcs.append({})
                self.final.append(False)
            self.final[path[-1]], last = True, word
        settle(0)

    def agreed(self, a: int, b: int) -> list[str]:
        """The endings that both states accept."""
        done, todo = self._agreed, [(min(a, b), max(a, b))]
        while todo:
            pair = todo[-1]
            if pair in done:
                todo.pop()
                continue
            left, right = self.arcs[pair[0]], self.arcs[pair[1]]
            after = [(c, (min(x, right[c]), max(x, right[c]))) for c, x in left.items() if c in right]
            missing = [p for _, p in after if p not in done]
            if missing:
                todo.extend(missing)
                continue
            done[pair] = [""] * (self.final[pair[0]] and self.final[pair[1]]) + [c + rest for c, p in after for rest in done[p]]
        return done[min(a, b), max(a, b)]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Each pair of accepted words that differ by one replaced or inserted letter, once."""
        todo = [("", 0)]
        while todo:
            before, state = todo.pop()
            arcs = list(self.arcs[state].items())
            for i, (a, x) in enumerate(arcs):
                todo.append((before + a, x))
                for b, y in arcs[:i]:
                    for rest in self.agreed(x, y):
                        yield before + a + rest, before + b + rest
                for rest in self.agreed(state, x):
                    if not rest.startswith(a):  # of a run of equal letters, the last is the inserted one
                        yield before + a + rest, before + rest


def _pairs(table: pa.Table, shared: int) -> pa.Table:
    """Near words of one partition, in both directions."""
    backwards, low, high = table["backwards"][0].as_py(), table["low"][0].as_py(), table["high"][0].as_py()
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    words = {turn(w): (w, n, part) for w, n, part in zip(*(table[c].to_pylist() for c in ("word", "n", "part")), strict=True)}
    start = next(iter(words))[:shared]
    found = []
    for a, b in Acceptor(sorted(w[shared:] for w in words)).one_edit_apart():
        (a, a_n, a_part), (b, b_n, b_part) = words[start + a], words[start + b]
        if (low == high or a_part != b_part) and not (backwards and a[:shared] == b[:shared]):
            found += (a, b, b_n), (b, a, a_n)
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["word", "near", "near_n"])


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: word, near, near_n.

    words has word and n, each word once and of at least so many letters.
    """
    shared = least_letters // 2
    begin, end = F.substring("word", 1, shared), F.expr(f"right(word, {shared})")
    sides = words.select("word", "n", F.explode(F.array(F.struct(F.lit(False).alias("backwards"), begin.alias("start")), F.struct(F.lit(True).alias("backwards"), end.alias("start")))).alias("side"))
    sides = sides.select("word", "n", "side.*")
    parts = sides.groupBy("backwards", "start").agg(F.ceil(F.count(F.lit(1)) / PARTITION_WORDS).cast("int").alias("parts"))
    dealt = sides.join(parts, ["backwards", "start"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return met.drop("other", "parts").groupBy("backwards", "start", "low", "high").applyInArrow(lambda table: _pairs(table, shared), PAIR_SCHEMA)


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow each word's form to the last one; no chain has more than so many steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group rare spellings with the far commoner word that they differ from by one letter.

    docs has text; other columns are ignored. Words are runs of letters (A-Z and
    U+00C0 to U+00FF, A-Z in lower case) of at least `least_letters` letters that
    occur `least_count` times or more. Each gives a row: word, n (how often it
    occurs), n_near (words that differ by one inserted, deleted or replaced
    letter), form (the commonest of these, ties to the first in code-point order,
    if it occurs `ratio` times as often; else null), form_n, and root, the last
    word reached by following forms. Null and empty texts have no words, repeated
    rows count each, and without words the result is empty.
    """
    if ratio < 2 or least_count < 1 or least_letters < 1:
        raise ValueError("ratio must be 2 or more, least_count and least_letters 1 or more")
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.less") >= F.col("n") * ratio
    out = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )
    out = stored(out)
    most = words.agg(F.max("n")).first()[0] or least_count
    roots = _roots(out.where("form is not null"), int(math.log(most / least_count, ratio)) + 1)
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of the corpus."""
    return spelling_variants(read_table(spark, source_dir, "documents"))
