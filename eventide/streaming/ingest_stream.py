"""Continuous load: hour files are loaded as they land, with Structured Streaming.

The landing folder is a file stream; each micro-batch holds whole files (a file is
complete when it arrives) and is loaded by the batch load job through
``foreachBatch``. The stream keeps no state of its own beyond the file log in its
checkpoint: de-duplication is against the warehouse tables, so a restart at any point
loads nothing twice, and a file for an old hour is loaded whenever it arrives (no
watermark drops it).

Files may arrive out of hour order. The load therefore merges with "earliest line
wins" (smallest ``(archive_hour, line_no)`` per id), which makes the result
independent of arrival order and of restarts.

After each load three report tables are brought up to date from the fact table. Days whose
events the batch may have changed are recounted, never added to, so a batch that stopped
half-way and runs again counts nothing twice and leaves nothing out:

* ``hourly_trend``: events, pushes and stars per UTC hour;
* ``repo_stars``: stars and latest star time per day and repository; :func:`star_totals`
  sums them;
* ``live_feed``: the 200 latest events, read from the latest days that hold as many.

``stream_batches`` keeps the time at which each batch was first begun. A batch that runs again is
logged under that time, so it adds no second log row for the same outcome and no rejected line twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import schemas
from eventide.functions import json_fields as J
from eventide.jobs import ingest as ingest_job
from eventide.plans.common import FEED_SIZE
from eventide.plans.metrics import FEED_COLUMNS
from eventide.sinks.warehouse import SORT_KEYS, TABLES, Warehouse

HOURLY_TREND = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("push_count", T.LongType()),
        T.StructField("watch_count", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)
REPO_STARS = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("star_count", T.LongType()),
        T.StructField("latest_star_at", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
LIVE_FEED = T.StructType([f for f in schemas.EVENTS.fields if f.name in FEED_COLUMNS])
STREAM_BATCHES = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("begun_at", T.TimestampType()),
    ]
)

SORT_KEYS.setdefault("hourly_trend", ["event_hour"])
SORT_KEYS.setdefault("repo_stars", ["repo_id"])
TABLES.setdefault("hourly_trend", (HOURLY_TREND, ["event_date"]))
TABLES.setdefault("repo_stars", (REPO_STARS, ["event_date"]))
TABLES.setdefault("live_feed", (LIVE_FEED, []))
TABLES.setdefault("stream_batches", (STREAM_BATCHES, []))


def landing_table_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing files holding rows shaped like the landing table, oldest first.

    Files may sit in ``archive_file=<name>`` folders; the name then comes from the
    folder (partition discovery). A batch takes all files present, because an hour may be
    spread over several of them and is judged as a whole.
    """
    reader = spark.readStream.schema(schemas.ARCHIVE_LINES).option("latestFirst", "false")
    return reader.parquet(landing_dir)


def hour_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gzip JSON-lines hour files as they land, oldest first.

    Line numbers are taken per micro-batch (see :func:`load_batch`), where the batch
    is a plain scan of whole files.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_dir)
    return raw.select(
        F.col("_metadata.file_name").alias("archive_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def init_stream_tables(wh: Warehouse) -> None:
    for name in ("hourly_trend", "repo_stars", "live_feed", "stream_batches"):
        wh.create(name)


def _update_hourly_trend(wh: Warehouse, dates: DataFrame) -> None:
    events = wh.read("events").join(F.broadcast(dates), "event_date", "left_semi")
    trend = events.groupBy(F.date_trunc("hour", "created_at").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("type") == "PushEvent").alias("push_count"),
        F.count_if(F.col("type") == "WatchEvent").alias("watch_count"),
    ).withColumn("event_date", F.to_date("event_hour"))
    wh.replace_partitions("hourly_trend", wh.stage(trend, "hourly-trend"), dates)


def _update_repo_stars(wh: Warehouse, dates: DataFrame) -> None:
    is_star = (F.col("type") == "WatchEvent") & (F.col("action") == "started") & F.col("repo_id").isNotNull()
    stars = wh.read("events").where(is_star).join(F.broadcast(dates), "event_date", "left_semi")
    counts = stars.groupBy("event_date", "repo_id").agg(
        F.count(F.lit(1)).alias("star_count"), F.max("created_at").alias("latest_star_at")
    )
    wh.replace_partitions("repo_stars", wh.stage(counts, "repo-stars"), dates)


def star_totals(wh: Warehouse) -> DataFrame:
    """Stars and latest star time per repository."""
    return wh.read("repo_stars").groupBy("repo_id").agg(
        F.sum("star_count").alias("star_count"), F.max("latest_star_at").alias("latest_star_at")
    )


def _update_live_feed(wh: Warehouse, k: int = FEED_SIZE) -> None:
    per_day = wh.read("hourly_trend").groupBy("event_date").agg(F.sum("event_count").alias("n"))
    since = per_day.withColumn("n", F.sum("n").over(Window.orderBy(F.desc("event_date"))))
    first_day = since.where(F.col("n") >= k).agg(F.max("event_date")).first()[0]
    events = wh.read("events")
    if first_day is not None:
        events = events.where(F.col("event_date") >= F.lit(first_day))
    top = events.select(FEED_COLUMNS).orderBy(F.desc("created_at"), F.desc("id")).limit(k)
    wh.overwrite("live_feed", wh.stage(top, "live-feed"))


def _first_begun(spark: SparkSession, wh: Warehouse, stream_id: str, batch_id: int) -> datetime:
    """When this batch was begun for the first time; noted now if it never was."""
    known = wh.read("stream_batches").where((F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id))
    micros = known.agg(F.unix_micros(F.min("begun_at"))).first()[0]
    if micros is not None:
        return datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)
    begun = datetime.now(timezone.utc)
    wh.append("stream_batches", spark.createDataFrame([(stream_id, batch_id, begun)], STREAM_BATCHES))
    return begun


def load_batch(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, stream_id: str | None = None, batch_id: int | None = None
) -> None:
    """Load one micro-batch of landing lines and update the report tables.

    ``stream_id`` and ``batch_id`` name the batch, so that a repeated run of it is known as one.

    Batches of raw hour files carry no line numbers yet; they are taken directly on
    the batch's scan, where they increase down each file.
    """
    if "line_no" not in batch.columns:
        batch = batch.select("archive_file", F.monotonically_increasing_id().alias("line_no"), "line", "landed_at")
    hours = batch.select(J.archive_hour(F.col("archive_file")).alias("archive_hour")).distinct()
    begun = None if stream_id is None or batch_id is None else _first_begun(spark, wh, stream_id, batch_id)
    result = ingest_job.load(spark, wh, batch, hours, raise_on_failure=False, earliest_line_wins=True, logged_at=begun)
    _update_hourly_trend(wh, result.event_dates)
    _update_repo_stars(wh, result.event_dates)
    _update_live_feed(wh)
    ingest_job.replace_raw_rows(wh, result.earlier_lines)
    wh.release_staging()


def start_ingest_stream(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the continuous load of a landing stream into ``wh``.

    ``available_now`` processes every file present and stops (for scheduled runs);
    otherwise the query keeps running with ``processing_time`` triggers.
    """
    init_stream_tables(wh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The id is kept in the checkpoint: restarts have the same, a new checkpoint has another.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_batch(spark, wh, batch, stream_id, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
