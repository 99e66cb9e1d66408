"""Personal data: strict spans equal the patterns as written, and trees add likely ones. All data here are made up."""

import hashlib
import re
import time

import numpy as np
import pytest

from cohortflow.llm.boosting import BoostedTrees
from cohortflow.llm.personal_data import Detector, Taken, draw_examples, find_personal_data, learn_personal_data, luhn, personal_data_job, redact_personal_data, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    out = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if right:
                out.append((m.start(), i, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


@pytest.mark.parametrize("seed", range(40))
def test_strict_spans_equal_patterns(seed):
    rng = np.random.default_rng(seed)
    parts = ["@", ".", "a.b", "x-y", "%", "@c.de", "1.2.3.4", "255.0", "300", ".7", "+49 ", "(030)", " 123456", "4111 1111 1111 1111", "4111111111111111", "-", " ", "é", "\n", "0001.2.3.4", "+1 (555) 010-9999"]
    text = "".join(rng.choice(parts, 400))
    assert strict_spans(text) == by_patterns(text)


def made_up(spark):
    rng = np.random.default_rng(4)
    number = lambda: "".join(map(str, rng.integers(0, 10, 7)))
    rows = [(i, f"call me +1 555{number()} or see page {i}, password={number()}abcdef{number()}, mail a{i}@b.example") for i in range(60)]
    return spark.createDataFrame([*rows, (None, None), (100, ""), (100, "phone 1 555 0109999, nothing else")], "doc_id long, text string")


def test_finds_and_redacts(spark):
    docs = made_up(spark)
    detector = learn_personal_data(docs)
    found = find_personal_data(docs, detector).collect()
    assert len(found) == 63 and all({tuple(s) for s in r.strict} <= {tuple(s) for s in r.spans} for r in found)
    texts = {r.doc_id: r.text for r in redact_personal_data(docs.where("doc_id = 5 or doc_id is null"), detector).collect()}
    assert texts == {5: "call me [phone] or see page 5, password=[secret], mail [email]", None: None}
    assert redact_personal_data(docs.limit(0), detector).count() == 0


def test_redacts_what_is_written_in_other_ways(spark):
    # made up: every number and address here is invented
    loose = {
        "ring 1 (394) 555-4006 or (394) 555-4006": "ring [phone] or [phone]",
        "paid by 4111.1111.1111.1111 then": "paid by [card] then",
        "write to jane.doe (at) host.org now": "write to [email] now",
        "not 4111.1111.1111.1112, nor 1939-1945, nor order 123456789": None,
    }
    strict = ["ring +1 (394) 555-4006 or see", "paid by 4111 1111 1111 1111 then", "write to jane.doe@host.org now"]
    docs = spark.createDataFrame(list(enumerate([*loose, *strict] * 20)), "doc_id long, text string")
    done = {r.text for r in redact_personal_data(docs, learn_personal_data(docs)).collect()}
    assert {new or old for old, new in loose.items()} <= done


def test_judges_kinds_that_few_documents_hold(spark):
    # made up: three credentials and one phone number among 5,000 documents
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rare = {7: f"token = {token(1)}", 2500: f"token = {token(2)}", 4900: f"token = {token(3)}", 4000: "ring (394) 555-4006 now"}
    docs = spark.createDataFrame([(i, rare.get(i, "plain words")) for i in range(5000)], "doc_id long, text string")
    done = redact_personal_data(docs, learn_personal_data(docs)).where("text != 'plain words'").collect()
    assert {r.doc_id: r.text for r in done} == {7: "token = [secret]", 2500: "token = [secret]", 4900: "token = [secret]", 4000: "ring [phone] now"}


def test_named_credentials_always_go(spark):
    # made up: as many credentials with a name as without one, and ordinary long tokens
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    named = [(i, f"see token = {token(i)} here") for i in range(200)]
    bare = [(1000 + i, f"see {token(i + 500)} here") for i in range(200)]
    plain = [(2000 + i, f"see the-{i}-best-recipes-of-{1900 + i} here") for i in range(200)]
    docs = spark.createDataFrame(named + bare + plain, "doc_id long, text string")
    done = {r.doc_id: r.text for r in redact_personal_data(docs, learn_personal_data(docs)).collect()}
    assert all(done[i] == "see token = [secret] here" for i, _ in named)
    assert sum(done[i] == "see [secret] here" for i, _ in bare) >= 190
    assert all(done[i] == text for i, text in plain)


def test_time_grows_with_the_text():
    # a made-up log: twice the lines take about twice the time
    detector = Detector({k: BoostedTrees().fit(np.zeros((20, 20)), np.arange(20) % 2.0) for k in ("ip", "phone", "card")})
    line = lambda i: f"10.0.{i // 250 % 250}.{i % 250} call 555 010 {1000 + i % 9000}\n"
    took = []
    for lines in (20_000, 40_000):
        text, start = "".join(map(line, range(lines))), time.process_time()
        assert len(detector.spans(text)) >= lines
        took.append(time.process_time() - start)
    assert took[1] < 3 * took[0]


def test_overlaps_equal_comparing_all():
    rng = np.random.default_rng(7)
    for _ in range(300):
        spans = [(int(a), int(a + n), "ip") for a, n in zip(rng.integers(0, 60, 6), rng.integers(1, 20, 6), strict=True)]
        taken = Taken(spans[: rng.integers(0, 6)])
        few = spans[: len(taken.starts)]
        for a in range(70):
            assert taken.meets(a, a + 3) == any(s < a + 3 and a < e for s, e, _ in few)


def test_draws_examples_from_the_whole_corpus(spark):
    # made up: one document in 500 has a phone number, and one more is a copy
    rows = [(i, f"see +1{3945550000 + i} there" if i % 500 == 0 else "plain words") for i in range(10_001)]
    docs = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    drawn = draw_examples(docs, 1000).collect()
    assert {(r.kind, r.label) for r in drawn} == {("phone", 1)} and len(drawn) == 3 * 21
    assert draw_examples(docs, 5).count() == 5


def test_trees_learn_what_one_cut_cannot():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    scores = BoostedTrees(trees=60).fit(x, y).score(x)
    assert ((scores > 0.5) == y).mean() > 0.9


def test_corpus_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data_job(spark, folder).collect():
        want = by_patterns(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for *_, k in want) for kind in PATTERNS]
        joined = [f"{k}:{a}:{b}" for a, b, k in want]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest() and set(joined) <= {*r.spans.split(","), ""}
