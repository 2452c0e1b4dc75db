"""SimHash near-duplicate detection with covering locality-sensitive hashing.

A fingerprint has one bit per majority vote over the hashes of a document's word
shingles. To find all fingerprints within ``radius`` differing bits, bit ``i`` gets a
non-zero vector of ``radius + 1`` bits; every non-zero vector ``v`` gives one table whose
mask keeps the bits with an odd number of ones in common with ``v``. Any ``radius`` bits
span too few dimensions to meet every ``v``, so some mask leaves all of them out and the
pair collides there: no pair is missed.

Fingerprints that share a table key are then compared through the fingerprints half way
between them, which cover exactly the pairs within the radius. All that share a half-way
point hang on one hub, so a bucket with thousands of different near copies costs rows in
proportion to its size, never pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.components import connected_components

BITS = 64
_OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text as an unsigned 64-bit integer; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype=np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _OCTET_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_column(shingle_words: int):
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return column


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """The ``2^(radius+1) - 1`` table masks, as unsigned integers."""
    vectors = (1 << (radius + 1)) - 1
    marks = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(marks) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` holds distinct ``fp`` with an integer ``node``. Returns links ``node``,
    ``hub`` whose components are those of all pairs within ``radius`` bits."""
    tables = F.array(
        *[
            F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for t, m in enumerate(covering_masks(radius))
        ]
    )
    keyed = prints.select("fp", "node", F.inline(tables).alias("t", "key"))
    shared = keyed.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi")
    candidates = keyed.join(shared.select("t", "key"), ["t", "key"]).select("fp", "node").distinct()

    near, far = radius // 2, (radius + 1) // 2
    flips = F.array(
        *[
            F.struct(F.lit(n).alias("flipped"), F.lit(_signed(sum(1 << i for i in bits))).alias("flip"))
            for n in range(far + 1)
            for bits in combinations(range(BITS), n)
        ]
    )
    half_way = candidates.select("fp", "node", F.inline(flips)).select(
        "node", "flipped", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
    )
    hubs = (
        half_way.groupBy("point")
        .agg(F.min(F.when(F.col("flipped") <= near, F.col("node"))).alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and hub is not null")
    )
    return half_way.join(hubs, "point").where("node <> hub").select("node", "hub").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` (signed 64-bit fingerprint) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most ``radius``
    differing bits.

    Null texts count as empty; texts without words have fingerprint zero and link like
    any other. Repeated rows keep one output row each. Rows with a null ``doc_id`` join the
    component of their fingerprint but never name one; among themselves they have none.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    staging.prepare(docs.sparkSession)
    marked = staging.stage(
        docs.select("doc_id", _fingerprint_column(shingle_words)(F.col("text")).alias("fp")), "fingerprints"
    )
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = connected_components(linked_fingerprints(prints.where("node is not null"), radius), "node", "hub")
    named = prints.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document per component: the one that names it. Of several rows
    with that ``doc_id`` one stays. Rows with a null ``doc_id`` cannot be named as copies
    and stay.

    Texts are shuffled once, at every size: the join leaves them dealt and sorted by
    ``doc_id``, which is also what telling repeated rows apart needs."""
    named = near_duplicates(docs, shingle_words, radius).where("doc_id is not null")
    roots = named.groupBy("doc_id").agg(F.min("component_id").alias("_root"))
    repeat = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        docs.join(roots.hint("merge"), "doc_id", "left")
        .withColumn("_repeat", repeat)
        .where("doc_id is null or (doc_id = _root and _repeat = 1)")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
