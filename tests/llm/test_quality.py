import random

import numpy as np

from eventide.llm import quality, queries
from tests.llm.helpers import documents


def test_distinct_features_match_sets():
    trigrams = quality.Trigrams()
    for text in (None, "", "ab", "abc", "abcabcabd", "é" * 50, "x y z " * 1000, "y x x"):
        raw = (text or "").encode()
        codes = {raw[i] << 16 | raw[i + 1] << 8 | raw[i + 2] for i in range(len(raw) - 2)}
        assert sorted(trigrams.of(text).tolist()) == sorted(
            {max((c * 2654435761 % 2**32) >> 14, 1) for c in codes} | ({0} if "x x" in (text or "") else set())
        )


def test_learns_and_generalises(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(300)]
    # Junk made up for this test: every word carries a run of marks.
    junk = [" ".join(word() + rng.choice(["***", "!!"]) for _ in range(rng.randint(5, 80))) for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(good + junk)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400) if i % 2] + [(None, 1), (3, None)], "doc_id long, label int")
    model = quality.train(docs, labels)
    got = docs.select("doc_id", quality.score_column(spark, model)("text").alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in got)
    assert np.mean([(r["p"] >= 0.7) == (r["doc_id"] < 300) for r in got if r["doc_id"] % 2 == 0]) > 0.98


def test_odd_tables(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "abc def"), (4, "long " * 200_000), (4, "again")])
    none = spark.createDataFrame([], "doc_id long, label int")
    one = spark.createDataFrame([(4, 1)], "doc_id long, label int")
    both = spark.createDataFrame([(4, 1), (1, 0), (4, 0)], "doc_id long, label int")
    for labels in (none, one, both):
        score = quality.score_column(spark, quality.train(docs, labels))
        assert all(0 <= r["p"] <= 1 for r in docs.select(score("text").alias("p")).collect())
    assert docs.limit(0).select(score("text")).count() == 0


def test_held_out_accuracy_on_documents(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, small_dir).collect()
    held = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([p == t for p, t in held]) > 0.9
