"""Mix documents to target weights over a tree of groups, such as domain, language, source.

The token budget runs down the tree. Under each parent it is shared by weight, except that
no child gets more than its subtree can supply; what a short child leaves over is offered
to its siblings, and reaches the parent's own siblings only when the whole subtree is
short. Each leaf then takes whole passes over its documents, and the rest of its quota as
a prefix of one more pass in a seeded order.

All steps are DataFrame operations. A leaf that holds most documents is never gathered:
its seeded order is cut into ranges, only range totals are summed up, and single documents
are looked at only inside the range where the quota ends.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging

#: Ranges of the seeded order per leaf.
RANGES = 4096
MISSING = "(none)"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _shares(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``quota``: the parent's ``budget`` shared by ``weight`` under ``supply`` limits.

    Children are ordered by supply per weight. ``_level`` is what each unit of weight gets
    if all earlier children are exhausted; the first child that this does not exhaust sets
    the level for the rest. If there is none, every child gives all it has."""
    order = Window.partitionBy(*parent).orderBy("_fill", "_node")
    earlier = F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1))
    later_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = children.withColumn("_fill", F.col("supply") / F.col("weight")).withColumn(
        "_level", F.greatest(F.col("budget") - F.coalesce(earlier, F.lit(0.0)), F.lit(0.0)) / later_weight
    )
    common = F.max(F.when(F.col("_level") < F.col("_fill"), F.col("_level"))).over(Window.partitionBy(*parent))
    return levels.withColumn("quota", F.least("supply", F.coalesce(F.col("weight") * common, F.col("supply"))))


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    column = F.lit(1.0)
    for key, value in weights.items():
        if len(key) == len(path):
            here = reduce(and_, [F.col(c) == v for c, v in zip(path, key, strict=True)])
            column = F.when(here, F.lit(float(value))).otherwise(column)
    return column


def leaf_quotas(
    supply: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget_share: float, epochs: int
) -> DataFrame:
    """``supply`` has one row per leaf (columns ``levels``) with its ``tokens``. Returns it
    with ``quota``; leaves below a weight of zero are left out.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its weight among
    its siblings; paths not listed weigh 1."""
    leaves = supply.withColumn("_root", F.lit(0)).withColumn("supply", F.col("tokens").cast("double") * epochs)
    above = leaves.groupBy("_root").agg((F.sum("tokens") * F.lit(float(budget_share))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], ["_root", *levels[: depth - 1]]
        children = (
            leaves.groupBy("_root", *path)
            .agg(F.sum("supply").alias("supply"))
            .withColumn("weight", _weight(path, weights))
            .where("weight > 0")
            .withColumn("_node", F.col(path[-1]))
        )
        above = _shares(children.join(above, parent), parent).select("_root", *path, F.col("quota").alias("budget"))
    return supply.join(above.select(*levels, F.col("budget").alias("quota")), levels)


def mix(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[tuple[str, ...], float],
    budget_share: float,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, once per pass that takes them, with
    ``epoch`` (the number of the pass, from 0) added.

    ``levels`` names the levels of the tree from the top and gives each one's value as a
    SQL expression over ``docs``; null values form the group ``(none)``. The budget is a share of
    all words in ``docs``, and no document is taken more than ``epochs`` times. The document
    in which a leaf's quota ends is taken whole. Rows of one leaf with equal ``doc_id`` are
    taken or left together, and so are those with a null one. Texts without words cost
    nothing and are taken where the order reaches them. An ``epoch`` column of ``docs`` is
    replaced. An empty table gives an empty result.
    """
    staging.prepare(docs.sparkSession)
    docs = docs.drop("epoch")
    names = [f"_{i}" for i in range(len(levels))]
    leaf = {n: F.coalesce(F.expr(c).cast("string"), F.lit(MISSING)) for n, c in zip(names, levels.values(), strict=True)}
    sizes = staging.stage(docs.select("doc_id", word_count(F.col("text")).alias("tokens"), *[c.alias(n) for n, c in leaf.items()]), "sizes")

    supply = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    quotas = staging.stage(
        leaf_quotas(supply, names, weights, budget_share, epochs)
        .withColumn("passes", F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"))
        .withColumn("rest", F.greatest(F.round(F.col("quota") - F.col("passes") * F.col("tokens")), F.lit(0.0)).cast("long"))
        .select(*names, "passes", "rest"),
        "quotas",
    )

    def place(pass_number: Column) -> Column:
        return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), pass_number, F.lit(seed))

    partial = sizes.join(quotas.where("rest > 0"), names).select(*names, "tokens", "rest", place(F.col("passes")).alias("at"))
    ranged = partial.withColumn("range", F.floor(F.col("at") / (2.0**64 / RANGES)).cast("int"))
    totals = ranged.groupBy(*names, "range").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    before = F.coalesce(
        F.sum("size").over(Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    last_range = (
        totals.withColumn("start", before).where("start < rest and start + size >= rest").select(*names, "range", "start")
    )
    inside = ranged.join(last_range, [*names, "range"]).groupBy(*names, "at").agg(
        F.sum("tokens").alias("size"), F.first("start").alias("start"), F.first("rest").alias("rest")
    )
    before = F.coalesce(
        F.sum("size").over(Window.partitionBy(*names).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ends = inside.where("size > 0").withColumn("start", F.col("start") + before).where("start < rest").groupBy(*names).agg(F.max("at").alias("end"))

    plan = quotas.join(ends, names, "left").select(F.struct(*names, "passes", "end").alias("_plan"))
    same_leaf = reduce(and_, [c == F.col(f"_plan.{n}") for n, c in leaf.items()])
    copies = F.col("_plan.passes") + F.when(place(F.col("_plan.passes")) <= F.col("_plan.end"), 1).otherwise(0)
    return (
        docs.join(plan, same_leaf)
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "epoch")
    )
