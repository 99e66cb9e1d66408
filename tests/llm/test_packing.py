"""Packing: exact token ids, gapless sequences, and nearly no waste."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortflow.llm import packing
from cohortflow.llm.blocks import Block
from cohortflow.llm.packing import Tokens, best_fit, empty_bins, pack_documents


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def check(rows, texts, capacity):
    ids, total = expected_ids(texts), 0
    pieces, sequences = {}, {}
    for r in rows:
        pieces[r.doc_id, r.piece] = r
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, want in enumerate(ids):
        total += len(want)
        for piece, start in enumerate(range(0, len(want), capacity)):
            r, part = pieces.pop((i, piece)), want[start : start + capacity]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-total // capacity)


def test_odd_texts(spark):
    """Texts made up for the test, with everything that could change where words end."""
    texts = [
        "The end. A,B it's O'Neil's, don't...stop", "", None, "<|endoftext|> <|ENDOFTEXT|>", "Ünïcode é ΟΔΟΣ İstanbul ﬁ",
        "tab\tnew space x", "12.5,30 a.1 1.a", "漢字かな。テスト", "a ,b .c ., ,.", "x" * 3000, "word " * 900, "é.é,e.", "🙂🙂. ok🙂.", "a\x01b \x01 c\x01",
    ]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(3)
    check(pack_documents(docs, capacity=256).collect(), texts, 256)
    assert pack_documents(docs.limit(0)).count() == 0


def test_ids_are_right_after_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    tokens, rng = Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), np.random.default_rng(3)
    for _ in range(12):
        texts = [" ".join(f"word{x}" for x in rng.zipf(1.5, 40) % 500) for _ in range(2)]
        data = "".join(texts).encode()
        ids, begin = tokens.of(Block(0, [0, 1], np.frombuffer(data, np.uint8), np.array([0, len(texts[0]), len(data)])), 1)
        assert [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:], strict=True)] == expected_ids(texts)
        assert len(tokens.words) <= 50 + 80


def test_remembered_words_take_little_memory():
    tokens = Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    data = " ".join(f"w{i}" for i in range(50_000)).encode()
    block = Block(0, [0], np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    tokens.of(block, 1)  # so that what hashing keeps isn't counted
    tracemalloc.start()
    try:
        other = np.frombuffer(data.replace(b"w", b"v"), np.uint8)
        tokens.of(Block(1, [0], other, block.bounds), 1)
        assert tracemalloc.get_traced_memory()[0] < 75 * 100_000
    finally:
        tracemalloc.stop()


def test_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    used, least = check(pack_documents(docs).collect(), texts, 4096)
    assert used <= least + 1


@pytest.mark.parametrize("low, high", [(1, 100), (20, 60), (34, 66), (51, 60)])
def test_search_never_needs_more(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 300)
    start = best_fit(lengths, 100)
    found = empty_bins(lengths, start, 100)
    assert np.bincount(found, lengths).max() <= 100
    assert len(np.unique(found)) <= len(np.unique(start))


def test_search_exchanges():
    # 6+4 and 5+5 fill two bins; a poor start needs three
    lengths, start = np.array([6, 5, 4, 5]), np.array([0, 1, 1, 2])
    assert len(np.unique(empty_bins(lengths, start, 10))) == 2
