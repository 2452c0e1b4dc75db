import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import divergence
from tests.llm.helpers import documents


def brute_force(rows):
    """The audit, term by term."""
    docs, times = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        times[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= 10] for lang, found in docs.items()}
    whole = defaultdict(Counter)
    for (lang, _), found in times.items():
        whole[lang] += found

    def share(lang, found, term):
        return 1 + 1_000_000_000 * (found[term] + 2) // (sum(found[t] for t in kept[lang]) + 2 * len(kept[lang]))

    def differ(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for (lang, source), found in times.items():
        pairs = [(-sum(differ(share(lang, found, t), share(lang, other, t)) for t in kept[lang]), name) for (at, name), other in times.items() if at == lang and name != source]
        terms = []
        for t in kept[lang]:
            p, q = share(lang, found, t), share(lang, whole[lang], t)
            if found[t] and p > q:
                terms.append((-differ(p, q), t))
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 500_000])
def test_equals_comparing_term_by_term(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    monkeypatch.setattr(divergence, "ORDERED_BY", 2)
    monkeypatch.setattr(divergence, "COUNTED_TOGETHER", 50)
    rng = random.Random(2)
    terms = ["The", "the", "é", "É", "ab", "ß", "日本", "x\x80y", "z"] + [f"w{'a' * i}" for i in range(30)]
    rows = []
    for i in range(300):
        source = rng.choice(["a", "b", "c", "d", None])
        some = rng.choices(terms, weights=[1 + (len(t) + ord((source or "e")[0])) % 5 * 3 for t in terms], k=rng.randint(0, 30))
        rows.append((i, rng.choice([" ", ", ", "1"]).join(some), rng.choice(["en", "en", "fr", None]), source))
    rows += [(400, None, "en", "silent"), (401, "", "de", "alone"), (402, "few", "it", "a"), (403, None, "it", "b"), (None, "the", "en", "a")]
    # Small tables would otherwise meet in one partition, wherever their rows belong.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        got = sorted(tuple(r) for r in divergence.audit(documents(spark, rows)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    want = brute_force(rows)
    assert {r[2] for r in want} == {"pair", "term"} and got == want


def test_runs_bring_equal_counts_together():
    rng = np.random.default_rng(1)
    present = rng.random((4, 5000)) < 0.3
    source, term = np.nonzero(present)
    share = rng.integers(2, 5, len(term))
    columns = divergence.run_columns(term, source, share, np.ones(4, np.int64))
    assert len(columns[int(np.argmax(present.sum(axis=1)))][0]) == 4
    dense = np.ones((4, 5000), np.int64)
    dense[source, term] = share
    want = int(((dense[0] - dense[3]) ** 2 // (dense[0] + dense[3])).sum())
    assert divergence.compare_runs(columns[0], columns[3], 5000) == want
    assert sum(len(starts) for starts, _ in columns) < 5000


def test_odd_tables(spark):
    docs = documents(spark, [(1, "word " * 400_000, "en", "a")] * 12 + [(1, None, None, None)])
    clashing = docs.selectExpr("*", "1 as term", "2 as value", "3 as n", "4 as rank")
    assert [tuple(r) for r in divergence.audit(clashing).collect()] == []
    assert divergence.audit(docs.limit(0)).count() == 0
