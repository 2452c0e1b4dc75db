import random
from collections import Counter, defaultdict

from eventide.llm import mixing
from tests.llm.helpers import documents

LEVELS = {"domain": "substr(source, 1, 1)", "lang": "lang", "source": "source"}
NAMES = list(LEVELS)


def plain_quotas(supply, weights, budget, path=()):
    """Share ``budget`` below ``path`` by filling children again until nothing is left over."""
    if len(path) == 3:
        return {path: budget}
    children = sorted({k[: len(path) + 1] for k in supply if k[: len(path)] == path})
    limit = {c: sum(s for k, s in supply.items() if k[: len(c)] == c) for c in children}
    weight = {c: weights.get(c, 1.0) for c in children}
    open_, quota, left = {c for c in children if weight[c]}, dict.fromkeys(children, 0.0), budget
    while open_ and left > 1e-9:
        level = left / sum(weight[c] for c in open_)
        full = {c for c in open_ if limit[c] <= level * weight[c]}
        for c in full or open_:
            quota[c] = limit[c] if full else level * weight[c]
            left -= quota[c]
        open_ = open_ - full if full else set()
    return {k: q for c in children if weight[c] for k, q in plain_quotas(supply, weights, quota[c], c).items()}


def test_quotas_match_repeated_filling(spark):
    rng = random.Random(3)
    for budget in (0.3, 0.9, 1.7, 5.0):
        supply = {(d, lang, d + s): rng.randint(1, 3000) for d in "ab" for lang in ("en", "de", "fr") for s in "123"}
        weights = {("a",): 3.0, ("a", "en"): 5.0, ("b", "de"): 0.0, ("b", "fr", "b2"): 9.0}
        rows = spark.createDataFrame([(*k, v) for k, v in supply.items()], "domain string, lang string, source string, tokens long")
        got = mixing.leaf_quotas(rows, NAMES, weights, budget, epochs=2)
        want = plain_quotas({k: 2.0 * v for k, v in supply.items()}, weights, budget * sum(supply.values()))
        got = {tuple(r[:3]): r["quota"] for r in got.select(*NAMES, "quota").collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-3 for k in want)


def test_leaves_meet_their_quotas(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["en", "de"]), rng.choice(["a1", "a2", "b1", "b1", "b1"])) for i in range(3000)]
    docs = documents(spark, rows)
    mixed = mixing.mix(docs, LEVELS, {("a",): 40.0}, 1.5, epochs=3, seed=1)
    taken = mixed.select("doc_id", "epoch").collect()
    size, leaf = {r[0]: r[1].count("w") for r in rows}, {r[0]: (r[3][0], r[2], r[3]) for r in rows}
    supply, got = Counter(), defaultdict(int)
    for i, n in size.items():
        supply[leaf[i]] += n
    for i, _ in taken:
        got[leaf[i]] += size[i]
    want = plain_quotas({k: 3.0 * v for k, v in supply.items()}, {("a",): 40.0}, 1.5 * sum(supply.values()))
    assert all(-1 <= got[k] - want[k] <= 40 for k in want)
    epochs = defaultdict(set)
    for i, e in taken:
        assert e not in epochs[i]
        epochs[i].add(e)
    assert all(s == set(range(len(s))) for s in epochs.values())
    assert max(map(len, epochs.values())) == 3
    assert sorted(map(tuple, taken)) == sorted(map(tuple, mixing.mix(docs.repartition(5), LEVELS, {("a",): 40.0}, 1.5, 3, 1).select("doc_id", "epoch").collect()))


def test_odd_rows(spark):
    docs = documents(spark, [(1, "a b", None, None), (1, "a b", None, None), (None, None, "en", "x"), (3, "", "en", "x")])
    docs = docs.selectExpr("*", "9 as epoch", "1 as tokens", "2 as passes")
    got = mixing.mix(docs, LEVELS, {}, 1.0)
    assert got.columns == [*[c for c in docs.columns if c != "epoch"], "epoch"]
    assert got.count() == 4
    assert mixing.mix(docs.limit(0), LEVELS, {}, 1.0).count() == 0
