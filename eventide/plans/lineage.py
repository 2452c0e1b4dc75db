"""Fork lineage: the root repository and depth of every forked repository.

Each fork event gives an edge ``forkee_id -> repo_id`` (the repository forked). The
tree is resolved by pointer jumping: every round joins each node's current ancestor
to that ancestor's own pointer, so the remaining path halves per round and a chain of
length d needs about log2(d) joins. Each round's state is checkpointed to the shared
checkpoint folder, which cuts the lineage and survives lost executors.

Many forks may point at one popular repository; that join key is skewed on the
streamed side only (the pointer side has one row per node), which adaptive skew-join
handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session

#: Upper bound on rounds: pointer jumping covers chains of length 2**64.
MAX_ROUNDS = 64


def fork_edges(forks: DataFrame) -> DataFrame:
    """One parent per fork: the repository of its earliest fork event."""
    usable = forks.where(F.col("forkee_id").isNotNull() & F.col("repo_id").isNotNull())
    return usable.groupBy("forkee_id").agg(
        F.min_by("repo_id", F.struct("created_at", "event_id")).alias("parent_id")
    )


def fork_lineage(forks: DataFrame) -> DataFrame:
    spark = forks.sparkSession
    session.checkpoint_root(spark)
    state = fork_edges(forks).select(
        F.col("forkee_id").alias("node"),
        F.col("parent_id").alias("anc"),
        F.lit(1).alias("depth"),
    ).checkpoint()
    for _ in range(MAX_ROUNDS):
        pointer = state.select(
            F.col("node").alias("anc"), F.col("anc").alias("next_anc"), F.col("depth").alias("next_depth")
        )
        stepped = state.join(pointer, "anc", "left").select(
            "node",
            F.coalesce("next_anc", "anc").alias("anc"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.col("next_anc").isNotNull().alias("moved"),
        ).checkpoint()
        state = stepped.drop("moved")
        if stepped.where("moved").limit(1).count() == 0:
            break
    else:
        stuck = stepped.where("moved").agg(F.min("node")).first()[0]
        raise ValueError(f"repository {stuck} is on or below a cycle of forks, so it has no root")
    return state.select(
        F.col("node").alias("forkee_id"), F.col("anc").alias("root_repo_id"), F.col("depth").cast("int")
    )
