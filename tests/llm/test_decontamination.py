import random

import numpy as np
import pytest

from eventide.llm import decontamination, queries
from eventide.llm.words import hash_texts, hash_words
from tests.llm.helpers import documents


def test_words_hash_by_content_and_position_free():
    texts = ["The cat, THE cat!", None, "", "  ", "x" * 3_000_000, "ab " * 900_000 + "cat", "Ünder 7 ünder"] + ["cat"] * 5000
    hashed = hash_texts(texts)
    assert [len(h) for h in hashed[:7]] == [4, 0, 0, 0, 1, 900_001, 3]
    assert hashed[0][0] == hashed[0][2] and hashed[0][1] == hashed[5][-1] == hashed[-1][0]
    assert all((a == hash_words(t)).all() for a, t in zip(hashed, texts))
    many = {f"w{i}" for i in range(200_000)}
    assert len(np.unique(hash_words(" ".join(many)))) == len(many)


@pytest.mark.parametrize("seed", range(20))
def test_common_subsequence_matches_table(seed):
    rng = random.Random(seed)
    a, b = [[rng.randrange(6) for _ in range(rng.randint(1, 90))] for _ in range(2)]
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert decontamination.common_words(decontamination._masks(a), len(a), b) == table[-1][-1]


def test_finds_copies_and_rewordings_only(spark):
    rng = random.Random(2)
    common = "the of and a to in is it that for".split()
    rare = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(4))
    text = lambda n: [rng.choice(common) if rng.random() < 0.5 else rare() for _ in range(n)]
    items = [text(rng.choice([12, 35, 70, 150])) for _ in range(40)]
    rows, want = [], set()
    for d in range(240):
        words = text(rng.randint(5, 900))
        if d % 3 == 0:
            item = list(items[d % 40])
            if d % 2:  # reworded: every ninth word replaced
                item[::9] = [rare() for _ in item[::9]]
            at = rng.randrange(len(words))
            words[at:at] = item
            want.add((d, d % 40))
        rows.append((d, " ".join(words)))
    want |= {(d, 99) for d, t in rows if " the of " in f" {t} "}
    docs = documents(spark, rows + [(900, None), (901, "")])
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "the of")], "item_id long, text string")
    found = docs.select("doc_id", decontamination.found_items(docs, bench).alias("f")).selectExpr("doc_id", "inline(f)")
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
    for d, b in ((docs.limit(0), bench), (docs, bench.limit(0))):
        assert d.select(decontamination.found_items(d, b).alias("f")).selectExpr("inline(f)").count() == 0


def test_short_last_sentences_do_not_decide_but_named_answers_do(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(4))
    span = lambda n: " ".join(word() for _ in range(n))
    items = [(i, span(30), span(1 + i % 2)) for i in range(12)]
    docs, want = [], set()
    for i, body, end in items:
        for k, close in enumerate((f". {end}.", f". {span(2)}.", "")):  # copied, reworded, left out
            docs.append((10 * i + k, f"{span(60)} {body}{close} {span(60)}"))
            want.add((10 * i + k, i))
    docs = documents(spark, docs)

    def found(bench):
        rows = docs.select("doc_id", decontamination.found_items(docs, bench).alias("f")).selectExpr("doc_id", "inline(f)")
        return {(r["doc_id"], r["item_id"]) for r in rows.collect()}

    assert found(spark.createDataFrame([(i, f"{b}. {e}.") for i, b, e in items], "item_id long, text string")) == want
    named = spark.createDataFrame([(i, b, e) for i, b, e in items], "item_id long, text string, answer string")
    assert found(named) == {(d, i) for d, i in want if d % 10 == 0}


def test_short_items_are_found_word_for_word(spark):
    far = "so " * 300
    docs = documents(spark, [(1, "Who wrote Emma? Jane Austen."), (2, f"Who wrote Emma? {far} Jane Austen"), (3, "who wrote, emma"),
                             (4, "Who then wrote Emma? Jane Austen"), (5, "Jane Austen: who wrote Emma"), (6, "Emma"), (7, None)])
    items = [(1, "Who wrote Emma?", "Jane Austen"), (2, "Who wrote Emma?", None), (3, "?!", None), (4, "Emma", " ")]
    bench = spark.createDataFrame(items, "item_id long, text string, answer string")
    rows = docs.select("doc_id", decontamination.found_items(docs, bench).alias("f")).selectExpr("doc_id", "inline(f)")
    want = {(d, 1) for d in (1, 5)} | {(d, 2) for d in (1, 2, 3, 5)} | {(d, 4) for d in range(1, 7)}
    assert {(r["doc_id"], r["item_id"]) for r in rows.collect()} == want


def test_every_verbatim_item_in_the_tables_is_found(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] and i["text"] in (d["text"] or "")}
    got = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_leaks(spark, small_dir).collect()}
    assert got == want
