"""Brute-force pieces shared by the tests."""

from __future__ import annotations


def components(nodes, pairs):
    """node -> smallest node reachable over ``pairs``."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def documents(spark, rows):
    """A documents table from (doc_id, text[, lang, source]) tuples."""
    full = [(*r, *["en", "a"][len(r) - 2 :], len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
