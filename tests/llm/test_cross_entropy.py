import math
import random
from collections import Counter

import pytest

from eventide.llm import cross_entropy


@pytest.mark.parametrize("frequent", [2, 7, 2048])
def test_scores_match_counts_of_all_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(cross_entropy, "FREQUENT", frequent)
    monkeypatch.setattr(cross_entropy, "CHUNK_TEXTS", 20)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefghij", weights=[20, 15, 11, 8, 6, 1, 1, 1, 1, 1], k=rng.randint(0, 50))), i % 3 == 0, i % 10 != 7) for i in range(90)]
    rows.append((90, "a new word b new", False, False))
    known = {w for _, t, _, counted in rows if counted for w in t.split()}
    words = lambda t: [None, *t.split()]
    pairs = [Counter(p for _, t, target, counted in rows if counted and (target or not only) for p in zip(words(t), words(t)[1:])) for only in (False, True)]
    single = [Counter({w: 1 for w in [*known, None]}) + Counter(b for p, n in c.items() for b in [p[1]] * n) for c in pairs]
    total = [sum(s.values()) for s in single]
    scale = [total[1] / total[0], 1.0]

    common = Counter(w for _, t, _, counted in rows if counted for w in t.split()).most_common(frequent - 2)
    common = {w for w, _ in common}

    def loss(k, a, b, own):
        """``own``: the pairs that the scored text itself added to the model."""
        context = sum(n for p, n in (pairs[k] - own).items() if p[0] == a) * scale[k]
        alone = max(1, single[k][b] - (0 if b in common else sum(n for p, n in own.items() if p[1] == b)))
        return -math.log(((pairs[k] - own)[a, b] * scale[k] + 20 * alone / total[k]) / (context + 20))

    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean, counted boolean")
    got = {r["doc_id"]: r["score"] for r in cross_entropy.scores(marked).collect()}
    assert len(got) == len(rows)
    for i, t, target, counted in rows:
        w = words(t)
        own = [Counter(zip(w, w[1:])) if counted and (target or k == 0) else Counter() for k in (0, 1)]
        want = sum(loss(0, a, b, own[0]) - loss(1, a, b, own[1]) for a, b in zip(w, w[1:])) / max(1, len(w) - 1)
        assert got[i] == pytest.approx(want, abs=1e-5)


def test_rare_words_tell_texts_apart(spark):
    """More words than the table of frequent ones holds, each in one target or other text pair."""
    topic = lambda i: " ".join(f"t{i}x{j}" for j in range(20))
    rows = [(i, topic(i // 2), i // 2 % 2 == 0) for i in range(600)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    got = {r["doc_id"]: r["score"] for r in cross_entropy.scores(marked).collect()}
    assert min(got[i] for i, _, target in rows if target) > 0 > max(got[i] for i, _, target in rows if not target)


def test_texts_inside_and_outside_the_models_score_alike(spark):
    rng = random.Random(9)
    good, other = ([f"{kind}{'x' * rng.randint(1, 4)}{i}" for i in range(3000)] for kind in "go")
    text = lambda i: " ".join(rng.choices(good if i % 3 == 0 else other, k=60) + rng.choices(["the", "of", "and"], k=20))
    rows = [(i, text(i), i % 3 == 0 and i % 2 == 0, i % 3 > 0 or i % 2 == 0) for i in range(1200)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean, counted boolean").selectExpr("*", "7 as score", "8 as marks")
    scored = cross_entropy.scores(marked)
    assert sorted(scored.columns) == ["doc_id", "marks", "score"]
    got = {r["doc_id"]: r["score"] for r in scored.where("marks = 8").collect()}
    mean = lambda some: sum(got[i] for i in some) / len(some)
    inside, outside, others = (mean([i for i in got if i % 3 == a and (a or i % 2 == b)]) for a, b in ((0, 0), (0, 1), (1, 0)))
    assert abs(inside - outside) < 0.1 * (outside - others) and outside > others + 0.5


def test_odd_rows(spark):
    rows = [(1, None, True), (2, "", None), (None, "a b", None), (4, "word " * 300_000, True), (4, "a b", False)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    got = [(r["doc_id"], r["score"]) for r in cross_entropy.scores(marked).collect()]
    assert len(got) == 5 and {(1, 0.0), (2, 0.0)} <= set(got)
    assert min(s for d, s in got if d == 4) < 0 < max(s for d, s in got if d == 4)
    assert [s for d, s in got if d is None][0] < 0
    assert {r["score"] for r in cross_entropy.scores(marked.where("target is null")).collect()} == {0.0}
    assert {r["score"] for r in cross_entropy.scores(marked.selectExpr("*", "false as counted")).collect()} == {0.0}
    assert cross_entropy.scores(marked.limit(0)).count() == 0
