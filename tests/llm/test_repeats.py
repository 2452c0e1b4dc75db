import random
from collections import Counter

import pytest

from eventide.llm import repeats
from tests.llm.helpers import documents


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = [i for i in range(len(r) + 1) if (gone[i] if i < len(r) else 0) != (gone[i - 1] if i else 0)]
        out.append((bytes(b for b, g in zip(r, gone) if not g), list(zip(spans[::2], spans[1::2]))))
    return out


@pytest.mark.parametrize("length,gram,piece", [(50, 40, 1 << 20), (30, 10, 64), (60, 8, 500)])
def test_matches_all_strings(spark, monkeypatch, length, gram, piece):
    monkeypatch.setattr(repeats, "GRAM", gram)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [text(rng.randint(length // 2, 4 * length)) for _ in range(8)]
    texts = [None, "", "x" * (length - 1), "y" * (3 * length), "ab" * length, shared[0], shared[0]]
    for _ in range(120):
        parts = [text(rng.randint(0, 2 * length))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) // 3)
            parts += [s[a : len(s) - rng.randint(0, len(s) // 3)], text(rng.randint(0, length))]
        texts.append("".join(parts))
    docs = documents(spark, list(enumerate(texts))).selectExpr("*", "1 as mark", "2 as start")
    got = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["spans"]]) for r in repeats.remove_repeats(docs, length).collect()}
    assert got == dict(enumerate(brute(texts, length)))


def test_repeated_and_null_ids(spark):
    rng = random.Random(0)
    a, b, c = ("".join(rng.choice("abcdefgh") for _ in range(300)) for _ in range(3))
    docs = documents(spark, [(None, a), (None, b), (1, a), (1, a), (1, c), (2, "short")])
    got = sorted(((r["doc_id"] or 0), len(r["kept"])) for r in repeats.remove_repeats(docs, 200).collect())
    assert got == [(0, 0), (0, 300), (1, 0), (1, 0), (1, 300), (2, 5)]
    assert repeats.remove_repeats(docs.limit(0), 200).count() == 0
