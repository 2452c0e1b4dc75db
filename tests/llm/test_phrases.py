import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import phrases
from tests.llm.helpers import documents


def brute_force(rows, least, first):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        total[lang] += 0
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(a, inside[p[i : i + n]])
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def found(df):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect())


@pytest.mark.parametrize("chunk", [40, 1 << 20])
def test_equals_counting_every_phrase(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    monkeypatch.setattr(phrases, "ROOM", 1)
    rng = random.Random(3)
    vocabulary = ["New", "York", "city", "of", "é", "x\x00", "\x85", "a'b", "　", "ff"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", " ! "]
    rows = [
        (i, "".join(w for _ in range(rng.randint(0, 60)) for w in (rng.choice(vocabulary), rng.choice(gaps))), rng.choice(["en", "en", "de", None, ""]))
        for i in range(150)
    ]
    rows += [(i, "the same old story, told again", "en") for i in range(40)] + [(200, None, "en"), (201, "", "fr"), (None, "New York", "en")]
    want = brute_force(rows, 8, 25)
    assert len(want) > 50
    assert found(phrases.collocations(documents(spark, rows), least=8, first=25)) == want


def test_no_frequent_run_is_lost():
    """Whatever is left out of a summary occurs less often than its guarantee says."""
    rng = np.random.default_rng(5)
    runs = (rng.pareto(0.8, 60_000) * 20).astype(np.uint32) % 30_000
    least, parts = 30, np.array_split(runs, 23)
    capacity = len(runs) // least + 1
    merged = phrases.Summary(capacity)
    for some in np.array_split(np.arange(23), 4):
        summary = phrases.Summary(capacity)
        for i in some:
            summary.add(*np.unique(parts[i], return_counts=True))
        merged.add(summary.names, summary.counts)
        merged.lost += summary.lost
    assert len(merged.names) <= capacity and 0 < merged.lost < least
    names, counts = np.unique(runs, return_counts=True)
    held = dict(zip(merged.names.tolist(), merged.counts.tolist()))
    assert all(n - merged.lost <= held.get(name, 0) <= n for name, n in zip(names.tolist(), counts.tolist()))


def test_odd_tables(spark):
    empty = documents(spark, [(1, None), (2, "")])
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(empty.limit(0)).count() == 0
    repeated = documents(spark, [(1, "one two " * 200_000, "en"), (1, "one two " * 200_000, "en")])
    clashing = repeated.selectExpr("*", "1 as phrase", "2 as rank", "3 as f")
    got = {r.phrase: (r.a, r.n) for r in phrases.collocations(clashing).collect()}
    assert got == {"one two one two": (399_998, 800_000), "two one two one": (399_996, 800_000)}
