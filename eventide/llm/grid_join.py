"""Similarity join of vectors in epsilon grid order.

Unit vectors are rotated to their leading principal dimensions and sorted by the cells of a
grid as wide as the search distance. The sorted sequence is cut into blocks, each with the
box its vectors span. Starting from whole sequences, pairs of intervals are split again and
again, and a pair is dropped as soon as its boxes lie farther apart than the distance.
Only the blocks of the remaining pairs are compared, by exact cosines in double precision.

Equal vectors are compared once and counted with their number. What a block pair returns is
a link count per vector and one link per vector to its group, never the linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.components import connected_components

#: Leading dimensions of the grid, vectors in a block, and intervals an interval is split into.
DIMENSIONS, BLOCK, SPLIT = 8, 1024, 8
#: Block pairs handed to a Python worker at once.
PAIRS_PER_BATCH = 32


def principal_dimensions(vectors: DataFrame) -> np.ndarray:
    """Orthonormal directions (dimension x ``DIMENSIONS``) of largest spread among the
    vectors of the most common length; each task sends one matrix of products."""
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = common["n"] if common else 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n + 1, n))
        for batch in batches:
            x = np.stack(batch["vector"]).astype(np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total[:n] += x.T @ x
            total[n] += x.sum(axis=0)
        cells = total.ravel()
        yield pd.DataFrame({"cell": np.arange(len(cells)), "value": cells})

    chosen = vectors.where(F.size("vector") == n)
    cells = chosen.select("vector").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((n + 1) * n)
    for r in cells.collect():
        total[r["cell"]] = r["value"]
    total = total.reshape(n + 1, n)
    count = max(np.trace(total[:n]), 1.0)
    spread = total[:n] / count - np.outer(total[n], total[n]) / count**2
    return np.linalg.eigh(spread)[1][:, ::-1][:, :DIMENSIONS]


def _place(directions: np.ndarray):
    """Coordinates of a vector's direction; vectors of other lengths use their first values."""

    @F.pandas_udf("array<double>")
    def place(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            v = np.asarray(v, np.float64)
            unit = v / np.linalg.norm(v)
            at = unit @ directions if len(v) == len(directions) else unit[:DIMENSIONS]
            out.append(np.pad(at, (0, DIMENSIONS - len(at))))
        return pd.Series(out)

    return place


def _pack(size: int):
    """Sorted rows to blocks of one label and length; ``at`` numbers them within the task."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        number = 0

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            places = np.stack(rows["place"])
            return pd.DataFrame(
                {
                    "label": [rows["label"].iloc[0]],
                    "length": [rows["length"].iloc[0]],
                    "part": [rows["part"].iloc[0]],
                    "at": [number],
                    "ids": [rows["node"].to_numpy(np.int64).tobytes()],
                    "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
                    "vectors": [np.stack(rows["vector"]).astype(np.float64).tobytes()],
                    "lo": [places.min(axis=0)],
                    "hi": [places.max(axis=0)],
                }
            )

        for batch in batches:
            starts = (batch[["label", "length"]].diff().fillna(0) != 0).any(axis=1).cumsum()
            for _, run in batch.groupby(starts):
                if waiting and (waiting[0]["label"].iloc[0], waiting[0]["length"].iloc[0]) != (run["label"].iloc[0], run["length"].iloc[0]):
                    yield block(pd.concat(waiting))
                    number, waiting = number + 1, []
                waiting.append(run)
                rows = pd.concat(waiting)
                while len(rows) >= size:
                    yield block(rows.iloc[:size])
                    number, rows = number + 1, rows.iloc[size:]
                waiting = [rows] if len(rows) else []
        if waiting:
            yield block(pd.concat(waiting))

    return pack


def _close_blocks(boxes: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks of one ``label`` and ``length`` whose boxes are within ``distance``.
    ``boxes`` has ``node``, the block's position in its sequence, with ``lo`` and ``hi``."""
    group = ["label", "length"]
    last = boxes.agg(F.max("node")).first()[0] or 0
    levels = [boxes]
    while last:
        last //= SPLIT
        corner = [F.array(*[f(F.col(c)[i]) for i in range(DIMENSIONS)]).alias(c) for c, f in (("lo", F.min), ("hi", F.max))]
        levels.append(levels[-1].groupBy(*group, F.floor(F.col("node") / SPLIT).alias("node")).agg(*corner))
    pairs = levels[-1].select(*group, F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels[:-1]):
        side = {
            x: level.select(*group, F.floor(F.col("node") / SPLIT).alias(x), F.col("node").alias(f"{x}_child"), F.col("lo").alias(f"{x}_lo"), F.col("hi").alias(f"{x}_hi"))
            for x in "ab"
        }
        gap = sum(
            F.pow(F.greatest(F.col("a_lo")[i] - F.col("b_hi")[i], F.col("b_lo")[i] - F.col("a_hi")[i], F.lit(0.0)), 2)
            for i in range(DIMENSIONS)
        )
        pairs = (
            pairs.join(side["a"], [*group, "a"])
            .join(side["b"], [*group, "b"])
            .where((F.col("a_child") <= F.col("b_child")) & (gap <= distance**2 + 1e-9))
            .select(*group, F.col("a_child").alias("a"), F.col("b_child").alias("b"))
        )
    return pairs


def _linked(x: np.ndarray, y: np.ndarray, limit: float) -> np.ndarray:
    norms = np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
    return x @ y.T >= limit * norms


def _compare(limit: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                ids = [np.frombuffer(b, np.int64) for b in (r.a_ids, r.b_ids)]
                copies = [np.frombuffer(b, np.int64) for b in (r.a_copies, r.b_copies)]
                x, y = (np.frombuffer(b).reshape(len(i), -1) for b, i in zip((r.a_vectors, r.b_vectors), ids, strict=True))
                near = _linked(x, y, limit)
                if r.a == r.b:
                    np.fill_diagonal(near, True)
                # The smallest id in reach over this pair's links, for every vector.
                roots, far = [ids[0].copy(), ids[1].copy()], np.iinfo(np.int64).max
                rows, columns = near.any(axis=1), near.any(axis=0)
                some = near[rows][:, columns]
                while some.size:
                    left = np.minimum(roots[0][rows], np.where(some, roots[1][columns], far).min(axis=1))
                    right = np.minimum(roots[1][columns], np.where(some, left[:, None], far).min(axis=0))
                    done = (left == roots[0][rows]).all() and (right == roots[1][columns]).all()
                    roots[0][rows], roots[1][columns] = left, right
                    if done:
                        break
                yield pd.DataFrame({"node": ids[0], "links": near @ copies[1], "root": roots[0]})[rows]
                if r.a != r.b:
                    yield pd.DataFrame({"node": ids[1], "links": near.T @ copies[0], "root": roots[1]})[columns]

    return compare


def similar_vectors(embeddings: DataFrame, cosine: float) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links`` (other rows with the same label and a cosine of at least ``cosine``) and
    ``component_id``, the smallest ``vec_id`` reachable over such links.

    Rows link with nothing if their id, label or vector is null, or if the vector is empty,
    zero or holds null or non-finite values; vectors of different lengths never link.
    Repeated rows link with each other. Rows that share a ``vec_id`` but not the vector share
    one node: its component joins theirs, and its links are added up. Other columns are
    ignored. An empty table gives an empty result.
    """
    spark = staging.prepare(embeddings.sparkSession)
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    valid = rows.where("vec_id is not null and label is not null and size(vector) > 0").where(finite & F.exists("vector", lambda v: v != 0))
    distinct = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    distinct = staging.stage(distinct, "distinct-vectors")

    directions = principal_dimensions(distinct)
    distance = float(np.sqrt(max(2 - 2 * cosine, 0)))
    cells = [F.floor(F.col("place")[i] / max(distance, 1e-6)).alias(f"cell{i}") for i in range(DIMENSIONS)]
    names = ["label", "length", *[f"cell{i}" for i in range(DIMENSIONS)]]
    ordered = (
        distinct.withColumn("place", _place(directions)("vector"))
        .select("*", F.size("vector").alias("length"), *cells)
        .withColumn("first", F.col("place")[0])
        .repartitionByRange(*names, "first", "node")
        .sortWithinPartitions(*names, "first", "node")
        .select("label", "length", "node", "copies", "vector", "place", F.spark_partition_id().alias("part"))
    )
    packed = (
        "label long, length int, part int, at int, ids binary, copies binary, vectors binary, lo array<double>, hi array<double>"
    )
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    blocks = staging.stage(ordered.mapInPandas(_pack(BLOCK), packed), "vector-blocks")
    place = Window.partitionBy("label", "length").orderBy("part", "at")
    boxes = blocks.select("label", "length", "part", "at", "lo", "hi").withColumn("node", F.row_number().over(place) - 1)
    boxes = staging.stage(boxes, "vector-boxes")
    numbered = blocks.drop("lo", "hi").join(boxes.select("label", "length", "part", "at", "node"), ["label", "length", "part", "at"])
    sides = [numbered.select("label", "length", F.col("node").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("ids", "copies", "vectors")]) for x in "ab"]
    pairs = _close_blocks(boxes, distance).join(sides[0], ["label", "length", "a"]).join(sides[1], ["label", "length", "b"])
    usual = spark.conf.get(batch)
    spark.conf.set(batch, str(PAIRS_PER_BATCH))
    try:
        found = staging.stage(pairs.mapInPandas(_compare(cosine), "node long, links long, root long"), "vector-links")
    finally:
        spark.conf.set(batch, usual)

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "node", "root")
    reach = links.join(roots, "node", "left").select("node", (F.col("links") - 1).alias("links"), F.coalesce("root", "node").alias("root"))
    named = distinct.join(reach, "node").select("label", "vector", "links", "root")
    known = F.col("vec_id").isNotNull()
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.when(known & F.col("links").isNotNull(), F.col("links")).otherwise(0).alias("n_links"),
        F.when(known, F.coalesce("root", "vec_id")).alias("component_id"),
    )
