"""Connected components of a link table, as alternating star contractions.

Each round re-hangs every node's larger neighbours on its smallest one, then its smaller
neighbours likewise. Links never outnumber the input, a node's neighbour list is never
gathered in one place, and the number of rounds grows with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.xxhash64("u", "v") % F.lit(1 << 31)), F.lit(0)).alias("h")
    ).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``links`` joins integer nodes ``a`` and ``b``. Returns ``node``, ``root`` for every
    node that has a link to another node; the root is the smallest node reachable and is
    itself listed. Rows with a null end and links of a node to itself say nothing."""
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where("_a is not null and _b is not null and u <> v")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        edges = small.checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
