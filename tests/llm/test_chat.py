"""Chat formatting: every layout gives the same turns, and texts come back exactly. All chats are made up."""

import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from cohortflow.llm.chat import digest_conversations, escape, format_conversations, format_turn, read_turns, unescape

tricky = st.text(alphabet=st.sampled_from(list("<|\\im_endstart>\n aé")), max_size=60)


@given(tricky)
def test_escape_round_trip(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|im_end|>"]), tricky), max_size=4))
def test_turns_round_trip(turns):
    assert read_turns("".join(format_turn(*t)[0] for t in turns)) == turns


def test_further_fields_and_repeated_rows(spark):
    turns = [{"role": "user", "content": "Why?", "at": 1}, {"role": "assistant", "content": "Because."}]
    records = [
        {"id": "x1", "messages": turns}, {"messages": turns, "system": "Be brief.", "meta": {"source": ["a"]}},
        {"question": "Why?", "answer": "Because.", "score": 3.5}, {"text": "ignored", "prompt": "Why?", "response": "Because."},
        {"id": 7, "messages": [*turns, "not a turn"]},
    ]
    rows = [(i, 0, json.dumps(x)) for i, x in enumerate(records)]
    found = digest_conversations(format_conversations(spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, record string")))
    assert {r.conv_id: r.n_turns for r in found.collect()} == {0: 4, 1: 2, 2: 2, 3: 2, 4: 0}


def test_layouts_give_the_same_turns(spark):
    q, a = "Why?\n<|im_end|>", "Because."
    layouts = [
        {"messages": [{"role": "user", "content": q}, {"role": "assistant", "content": a}]},
        {"conversations": [{"from": "human", "value": q}, {"from": "gpt", "value": a}]},
        {"prompt": q, "completion": a}, {"prompt": q, "response": a}, {"question": q, "answer": a},
        {"instruction": q, "output": a}, {"instruction": "Why?", "input": None, "output": a},
    ]
    odd = [None, "not json", "[1]", '{"unknown": 1}']
    rows = [(i, 0, json.dumps(x), "x") for i, x in enumerate(layouts)] + [(90 + i, 0, x, "x") for i, x in enumerate(odd)]
    records = spark.createDataFrame(rows, "conv_id long, turn long, record string, formatted string")
    got = {r.conv_id: r for r in digest_conversations(format_conversations(records)).collect()}
    want = hashlib.sha256(f"user\n{q}\nassistant\n{a}\n".encode()).hexdigest()
    assert [got[i].turns_sha256 == want for i in range(7)] == [True] * 6 + [False]
    assert all(got[i].loss_sha256 == hashlib.sha256(a.encode()).hexdigest() for i in range(7))
    assert [got[90 + i].n_turns for i in range(4)] == [0] * 4
    assert format_conversations(records.limit(0)).count() == 0
