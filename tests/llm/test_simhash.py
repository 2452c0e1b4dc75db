import random
import re

import pytest
import xxhash

from eventide.llm import simhash
from eventide.llm.components import connected_components
from tests.llm.helpers import components, documents


def plain_fingerprint(text, k=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text", [None, "", " \t\n", "One", "two Words", "a b c", "a b c d a b c", "Ä  x y\x1cz \U0001f600 q " * 9, "B c " * 5000]
)
def test_fingerprint_matches_plain_rules(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_within_radius_shares_a_table(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(3000):
        bits = rng.sample(range(64), radius)
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_match_all_pairs(spark, radius):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for p in list(prints)[:25]:
        for _ in range(6):
            for b in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    rows = [(simhash._signed(p), i) for i, p in enumerate(prints)]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "fp long, node long"), radius)
    got = {r["node"]: r["root"] for r in connected_components(links, "node", "hub").collect()}
    close = [(i, j) for i, a in enumerate(prints) for j in range(i) if ((b := prints[j]) ^ a).bit_count() <= radius]
    want = components(range(len(prints)), close)
    assert {i: got.get(i, i) for i in want} == want


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base.upper()), (4, None), (8, " "), (7, "other words here"), (7, "other words here"), (None, base), (None, "x")]
    docs = documents(spark, rows).selectExpr("*", "1 as fp", "2 as node", "3 as component_id")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (8, 4), (9, 3)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, -1, 3, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7}
