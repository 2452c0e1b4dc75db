"""Shards along a Hilbert curve, so that files cover small boxes in several dimensions.

Each dimension is cut into ranges of about equal row counts; the cells are numbered along
a Hilbert curve, rows are sorted by that number, and the sorted run is cut into shards of
equal row counts. Neighbouring cells stay together, so a filter on any of the dimensions
skips most files by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging

#: Bits per dimension: each is cut into at most 2^BITS ranges.
BITS = 8
ADDED = ("curve", "shard", "slot")


def hilbert_index(cells: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Position of each grid cell on the Hilbert curve; ``cells`` has one array of
    coordinates below ``2**bits`` per dimension."""
    x = [np.array(c, dtype=np.int64) for c in cells]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ flip) >> level & 1)
    return index


def _string_ranges(df: DataFrame, names: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Greatest value and first cell of each range of a string column, in order.

    Spark sorts the distinct values into at most ``2**BITS`` ranges for all columns together. A range
    starts at the share of rows before it, so frequent values take as much of the axis as of the rows."""
    if not names:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value")) for n in names]))
    values = df.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("name", "value").count()
    ranges = values.repartitionByRange(1 << BITS, "name", "value").withColumn("range", F.spark_partition_id())
    found = ranges.groupBy("name", "range").agg(F.max("value").alias("last"), F.sum("count").alias("n")).collect()
    out = {}
    for name in names:
        mine = sorted((r["range"], r["last"], r["n"]) for r in found if r["name"] == name)
        n = np.array([m[2] for m in mine], np.int64)
        cells = (np.cumsum(n) - n) * ((1 << BITS) - 2) // max(n.sum(), 1)
        out[name] = np.array([m[1] for m in mine], object), cells
    return out


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``df`` with ``curve`` (cell number), ``shard`` (0 to ``shards`` - 1) and ``slot``
    (position in the shard, without gaps). Shards hold equally many rows, or one more.

    Null dimension values form a range of their own. Rows of one cell are ordered by a hash
    of all their columns, so a cell that holds most rows is still cut anywhere; repeated rows
    get slots of their own. Columns of ``df`` named like the added ones are replaced. An
    empty table gives an empty result.
    """
    staging.prepare(df.sparkSession)
    df = df.drop(*ADDED)
    strings = _string_ranges(df, [d for d in dimensions if dict(df.dtypes)[d] == "string"])
    numbers = [d for d in dimensions if d not in strings]
    steps = [(i + 1) / (1 << BITS) for i in range((1 << BITS) - 2)]
    cuts = df.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(f"`{d}`").cast("double"), steps, 10_000) for d in numbers]).first()
    # Repeated cuts stay: a frequent value then takes as much of the axis as of the rows.
    edges = {d: np.array(c or [], dtype=float) for d, c in zip(numbers, cuts[1:], strict=True)}

    def cells(name: str, values: pd.Series) -> np.ndarray:
        if name in edges:
            found = np.searchsorted(edges[name], values.to_numpy(float), side="left")
        else:
            last, first_cells = strings[name]
            codes, distinct = pd.factorize(values)
            places = np.searchsorted(last, np.asarray(distinct, object), side="left")
            found = np.append(first_cells[places], 0)[codes]
        return np.where(values.isna(), 0, 1 + found)

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index([cells(d, values[f"d{i}"]) for i, d in enumerate(dimensions)]))

    axes = [(F.col(f"`{d}`") if d in strings else F.col(f"`{d}`").cast("double")).alias(f"d{i}") for i, d in enumerate(dimensions)]
    placed = df.withColumn("curve", curve(F.struct(*axes)))
    hashed = [F.col(f"`{c}`") for c, t in df.dtypes if "map" not in t and "variant" not in t]
    parts = max(shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        placed.withColumn("_tie", F.xxhash64(*hashed))
        .repartitionByRange(parts, "curve", "_tie")
        .sortWithinPartitions("curve", "_tie")
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_tie")
    )
    ordered = staging.stage(ordered, "curve-order")
    # Row numbers count up from the partition's number times 2^33. One row per partition
    # gives each partition's place in the whole order.
    counts = ordered.groupBy(F.shiftright("_row", 33).alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"), F.sum("n").over(Window.partitionBy()).alias("_all")
    )
    position = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_part", F.shiftright("_row", 33))
        .join(F.broadcast(starts), "_part")
        .withColumn("_at", position)
        .withColumn("shard", F.expr(f"cast(_at * {shards} div _all as int)"))
        .withColumn("slot", F.expr(f"_at - (shard * _all + {shards - 1}) div {shards}"))
        .select(*[F.col(f"`{c}`") for c in df.columns], "curve", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`hilbert_shards` as one folder per shard, rows in curve
    order, so that Parquet statistics cover small boxes."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
