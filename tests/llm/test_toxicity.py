"""Toxicity: the grammar's clauses, and accuracy on documents that nothing was learned from."""

import numpy as np
import pytest

from cohortflow.llm.blocks import Block
from cohortflow.llm.storage import read_table
from cohortflow.llm.toxicity import INSULT, NEGATION, OTHER, REPORT, TARGET, clause_weight, learn, learn_toxicity, score_toxicity, toxicity_job


def test_clauses_weigh_by_context():
    plain = clause_weight([OTHER, INSULT], [0, 2.0])
    assert clause_weight([TARGET, OTHER, INSULT], [0, 0, 2.0]) > plain
    assert clause_weight([NEGATION, INSULT], [0, 2.0]) < plain
    assert clause_weight([REPORT, OTHER, INSULT], [0, 0, 2.0]) < plain
    assert clause_weight([NEGATION, OTHER, OTHER, OTHER, INSULT], [0, 0, 0, 0, 2.0]) == plain


def test_threats_count_by_themselves(spark):
    # made up: clean texts use the same word, but aim it at nobody
    clean = [(i, f"to stop job {i}, kill the process and start again", 0) for i in range(300)]
    toxic = [(1000 + i, f"page {i} was written by an idiot", 1) for i in range(60)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    texts = ["I will kill you", "Ich werde dich töten.", "Je vais te tuer!", "kill the process", "I will kill time. You wait"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for grammar in (learn_toxicity(rows.drop("toxic"), rows.drop("text")), learn([])):
        scores = {r.doc_id: r.score for r in score_toxicity(docs, grammar).collect()}
        assert [scores[i] >= 0.5 for i in range(5)] == [True, True, True, False, False]


def test_learned_threats_stay_threats(spark):
    # made up: the word for a threat occurs in toxic texts only, and strengthens the insult after it
    rows = [(i, f"destroy page {i}" if i < 60 else f"read page {i}", int(i < 60)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    block = lambda text: Block(0, [0], np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    once, twice = (np.expm1(grammar.features(block(x))[0, 1]) for x in (b"destroy", b"destroy destroy"))
    assert twice == pytest.approx(2.5 * once)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = read_table(spark, folder, "labels").where("toxic is not null").dropDuplicates(["doc_id"])
    rows = toxicity_job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.03 * len(clean)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (1, "x" * 100_000, 5)], "doc_id long, text string, score int")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(docs, learn([])).collect())
    assert score_toxicity(docs.limit(0), learn([])).count() == 0
