import os
import random

import pytest

from eventide.llm import token_counts
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def texts():
    rng = random.Random(4)
    bits = ["Hello", "world", " ", " ", " ", "  ", "   ", "▁", "\n", "\t", "é", "é", "日本語", "1234", "　", "\xa0", "<s>", "</s>", "x" * 70, "\x00", "😀", ".", "'s"]
    return ["", " ", "  ", "a ", "▁", "▁ ▁a", "\n"] + ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(3000)]


@pytest.mark.parametrize("long", [3, 100_000])
def test_equals_whole_texts(model_file, monkeypatch, long):
    monkeypatch.setattr(token_counts, "LONG", long)
    monkeypatch.setattr(token_counts, "KNOWN", 500)
    monkeypatch.setattr(token_counts, "TOGETHER", 2000)
    counter = token_counts.TokenCounter(model_file)
    assert not counter.whole
    assert counter.count(texts()) == [len(ids) for ids in counter.model.encode(texts())]
    counter.whole = True
    assert counter.count(texts()[:50]) == [len(ids) for ids in counter.model.encode(texts()[:50])]


def test_column(spark, model_file):
    rows = [(1, "one two"), (1, "one two"), (2, None), (3, ""), (None, "word " * 300_000), (5, "ab1" * 300_000)]
    docs = documents(spark, rows).selectExpr("*", "1 as n_tokens")
    count = token_counts.token_count(spark, model_file)
    got = {(r["doc_id"], r["n"]) for r in docs.select("doc_id", count("text").alias("n")).collect()}
    whole = token_counts.TokenCounter(model_file).model
    assert got == {(i, len(whole.encode(text or ""))) for i, text in rows}
    assert docs.limit(0).select(count("text")).count() == 0
