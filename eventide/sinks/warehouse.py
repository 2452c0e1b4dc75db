"""The warehouse: Parquet tables under one root folder, and the only code that writes.

Tables and their partitioning:

* ``raw_events`` by ``archive_date`` and ``events`` (the fact table) by ``event_date``,
  so time-window reports prune to a few days;
* five detail tables by ``event_date``;
* ``ingest_log``: append-only, one row per load attempt; readers see the latest
  attempt per hour, which is what "replace the log row" means without ``MERGE``;
* ``quarantine`` by ``archive_date``; daily rollups by ``event_date``;
* ``changed_events`` by ``load_id``: the ids that each load stored or replaced, with their
  dates, and ``refreshed_loads``: the loads whose changes details and rollups already show.

Writes go through Spark's file commit protocol, so a lost executor only retries its
tasks and a failed job leaves no partial files visible. Keyed writes are anti-joins
(first write wins) or dynamic partition overwrites (last write wins).
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import schemas, session

ROLLUP_DAILY_REPO = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("developer_count", T.LongType()),
        T.StructField("push_count", T.LongType()),
        T.StructField("star_count", T.LongType()),
        T.StructField("fork_count", T.LongType()),
    ]
)
ROLLUP_DAILY_DEVELOPER = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("repo_count", T.LongType()),
        T.StructField("type_count", T.LongType()),
    ]
)

CHANGED_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("archive_date", T.DateType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("load_id", T.StringType()),
    ]
)
REFRESHED_LOADS = T.StructType([T.StructField("load_id", T.StringType()), T.StructField("refreshed_at", T.TimestampType())])

#: Commit ids fill much of the documents and details. Their hex digits repeat nothing, so only a codec
#: that also packs single characters makes them smaller.
COMPRESSION = "zstd"

#: name -> sort key inside each file. Files ordered by key keep Parquet min/max
#: statistics narrow, so a range predicate on the key (the stored-id check of a load)
#: skips row groups.
SORT_KEYS: dict[str, list[str]] = {
    "raw_events": ["id"],
    "events": ["id"],
    "ingest_log": ["archive_hour"],
    "quarantine": ["archive_file", "line_no"],
    "daily_repo_activity": ["repo_id"],
    "daily_developer_activity": ["actor_id"],
    "changed_events": ["id"],
}

#: name -> (schema, partition columns)
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "raw_events": (schemas.RAW_EVENTS, ["archive_date"]),
    "events": (schemas.EVENTS, ["event_date"]),
    "ingest_log": (schemas.INGEST_LOG, []),
    "quarantine": (schemas.QUARANTINE, ["archive_date"]),
    "daily_repo_activity": (ROLLUP_DAILY_REPO, ["event_date"]),
    "daily_developer_activity": (ROLLUP_DAILY_DEVELOPER, ["event_date"]),
    "changed_events": (CHANGED_EVENTS, ["load_id"]),
    "refreshed_loads": (REFRESHED_LOADS, []),
}
for _type, (_name, _schema) in schemas.DETAIL_TABLES.items():
    TABLES[_name] = (_schema, ["event_date"])
    SORT_KEYS[_name] = ["event_id"]


class Warehouse:
    """Locations and write rules of the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")
        self._staged: list[tuple[DataFrame, str]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return fs.exists(p)

    def stored_columns(self, name: str) -> list[str]:
        """Columns of the table's files; an empty table has all its columns."""
        try:
            return self.spark.read.parquet(self.path(name)).columns
        except AnalysisException:
            return [f.name for f in TABLES[name][0].fields]

    def create(self, name: str) -> None:
        """Create an empty table if it is missing; an existing table is left alone.

        A table is its folder; an empty folder reads as an empty table because every
        read passes the table's schema.
        """
        fs, p = self._fs_path(self.path(name))
        if not fs.exists(p):
            fs.mkdirs(p)

    def _view(self, name: str) -> str:
        """The name that all sessions of this application know the table by."""
        return f"global_temp.eventide_{zlib.crc32(self.root.encode()):08x}_{name}"

    def live(self, name: str) -> DataFrame:
        """The table for views that outlive later writes.

        A view keeps the list of files it was made with. All views on this table share one
        list, and every write through any warehouse object on this folder renews it."""
        view = self._view(name)
        if not self.spark.catalog.tableExists(view):
            schema, parts = TABLES[name]
            if parts and not self.spark.read.schema(schema).parquet(self.path(name)).inputFiles():
                # Without any file, the table would be taken for one without partitions.
                self._empty_partition(name, "__HIVE_DEFAULT_PARTITION__")
            self.spark.read.schema(schema).parquet(self.path(name)).createOrReplaceGlobalTempView(view.partition(".")[2])
        return self._readable(name, self.spark.table(view))

    def _written(self, name: str) -> None:
        if self.spark.catalog.tableExists(self._view(name)):
            self.spark.catalog.refreshTable(self._view(name))

    def _empty_partition(self, name: str, value: object) -> None:
        schema, [part] = TABLES[name]
        nothing = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part]))
        nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={value}")

    def read(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        return self._readable(name, self.spark.read.schema(schema).parquet(self.path(name)))

    @staticmethod
    def _readable(name: str, df: DataFrame) -> DataFrame:
        if name == "ingest_log":
            df = df.select(
                *[
                    F.coalesce(F.col(c), F.lit(0)).alias(c) if c in schemas.LOG_COUNTERS else F.col(c)
                    for c in df.columns
                ]
            )
        return df

    def _shaped(self, name: str, df: DataFrame) -> DataFrame:
        """Rows in the table's column order and types, sorted inside each task by
        partition columns and then the table's key (one open file at a time, and
        narrow statistics on the key)."""
        schema, parts = TABLES[name]
        out = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        order = [*parts, *SORT_KEYS.get(name, [])]
        return out.sortWithinPartitions(*order) if order else out

    def append(self, name: str, df: DataFrame) -> None:
        schema, parts = TABLES[name]
        out = self._shaped(name, df)
        writer = out.write.mode("append").option("compression", COMPRESSION)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))
        self._written(name)

    def replace_partitions(self, name: str, df: DataFrame, dates: DataFrame | None = None) -> None:
        """Overwrite exactly the partitions present in ``df`` (dynamic overwrite).

        With ``dates``, a table of partition values, those without a row in ``df`` are emptied.
        """
        schema, parts = TABLES[name]
        out = self._shaped(name, df)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        writer.partitionBy(*parts).parquet(self.path(name))
        if dates is not None:
            [part] = parts
            left = dates.select(part).distinct().join(df.select(part).distinct(), part, "left_anti")
            for row in left.where(F.col(part).isNotNull()).collect():
                self._empty_partition(name, row[part])
        self._written(name)

    def replace_rows(self, name: str, new: DataFrame, key: str) -> None:
        """Store ``new`` in place of all rows with the same keys, whatever date those have.

        Only partitions that hold an old or a new version are rewritten, and none if there is no old
        version: they get further files. Doing it again after
        a stop at any point gives the same table. ``new`` is read several times, mostly its keys
        and dates only: stage it first if it is costly or depends on this table.
        """
        low, high = new.agg(F.min(key), F.max(key)).first()
        if low is None:
            return
        [part] = TABLES[name][1]
        stored, keys = self.read(name), new.select(key)
        old = stored.where(F.col(key).between(low, high)).join(keys, key, "left_semi")
        if old.isEmpty():
            self.append(name, new)
            return
        dates = self.stage(old.select(part).union(new.select(part)).distinct(), f"dates-{name}")
        others = stored.join(F.broadcast(dates), part, "left_semi").join(keys, key, "left_anti")
        others = self.stage(others.select(new.columns), f"kept-{name}")
        self.replace_partitions(name, others.unionByName(new), dates)

    def add_rows(self, name: str, new: DataFrame, key: str) -> None:
        """Store ``new`` rows, in place of stored ones with the same keys. Partitions that hold
        none of these keys only get further files."""
        new = self.stage(new, f"added-{name}")
        low, high = new.agg(F.min(key), F.max(key)).first()
        if low is None:
            return
        stored = self.stage(self.read(name).where(F.col(key).between(low, high)).join(new, key, "left_semi").select(key), f"known-{name}")
        if stored.isEmpty():
            self.append(name, new)
            return
        self.append(name, new.join(stored, key, "left_anti"))
        self.replace_rows(name, self.stage(new.join(stored, key, "left_semi"), f"new-{name}"), key)

    def overwrite(self, name: str, df: DataFrame) -> None:
        schema, parts = TABLES[name]
        out = self._shaped(name, df)
        writer = out.write.mode("overwrite").option("compression", COMPRESSION)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))
        self._written(name)

    def staging(self, label: str) -> str:
        """A fresh folder for one step's materialised intermediate result."""
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once and read it back: cuts lineage, so later steps neither
        recompute it nor see rows written after it was taken."""
        path = self.staging(label)
        df.write.option("compression", COMPRESSION).parquet(path)
        staged = self.spark.read.parquet(path)
        self._staged.append((staged, path))
        return staged

    def release_staging(self, keep: tuple[DataFrame | None, ...] = ()) -> None:
        """Delete the staging folders this warehouse object wrote, except those behind
        the DataFrames in ``keep`` (results still to be read)."""
        left = []
        for df, path in self._staged:
            if any(df is k for k in keep):
                left.append((df, path))
                continue
            fs, p = self._fs_path(path)
            fs.delete(p, True)
        self._staged = left

    def latest_log(self, live: bool = False) -> DataFrame:
        """One row per hour: its latest load attempt."""
        log = self.live("ingest_log") if live else self.read("ingest_log")
        order = F.struct(F.col("started_at"), F.coalesce(F.col("finished_at"), F.col("started_at")))
        latest = log.groupBy("archive_hour").agg(F.max_by(F.struct(*schemas.INGEST_LOG_COLUMNS), order).alias("r"))
        return latest.select("r.*")
