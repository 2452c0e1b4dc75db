"""Tables of one warehouse snapshot, read from a folder and derived as Spark plans.

A snapshot folder holds the landing lines not yet loaded (``archive_lines``), the raw
events stored by earlier loads (``raw_events``), the load log (``ingest_log``) and the
push details of an earlier parser (``push_details``). From them this module derives,
without writing anything, the tables a load would leave behind: the raw table R, the
fact table E and the five detail tables.

Report parameters: the reporting instant defaults to :data:`REPORT_AS_OF` and can be
set per session with ``spark.eventide.asOf`` (an ISO timestamp in UTC).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas, session
from eventide.operators.first_write import arrivals_after_load, details_after_load, facts_after_load, raw_after_load
from eventide.sources import tables

#: Reporting instant of the bundled archive snapshot (the metrics' "now").
REPORT_AS_OF = datetime(2025, 3, 14, 12, 0, 0, tzinfo=timezone.utc)
#: First and last hour of the archive span the snapshot covers.
SPAN_FIRST_HOUR = datetime(2025, 3, 1, 0, 0, 0, tzinfo=timezone.utc)
SPAN_LAST_HOUR = datetime(2025, 3, 14, 23, 0, 0, tzinfo=timezone.utc)

AS_OF_SETTING = "spark.eventide.asOf"


def as_of(spark: SparkSession) -> datetime | str:
    configured = spark.conf.get(AS_OF_SETTING, None)
    return configured if configured else REPORT_AS_OF


class Snapshot:
    """Input tables of a snapshot folder and the plans derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir

    @property
    def lines(self) -> DataFrame:
        return tables.archive_lines(self.spark, self.data_dir)

    @property
    def stored_raw(self) -> DataFrame:
        return tables.raw_events(self.spark, self.data_dir)

    @property
    def log(self) -> DataFrame:
        return tables.ingest_log(self.spark, self.data_dir)

    @property
    def given_push_details(self) -> DataFrame:
        return tables.push_details(self.spark, self.data_dir)

    @property
    def as_of(self) -> datetime | str:
        return as_of(self.spark)

    def raw(self) -> DataFrame:
        """R: stored raw rows plus the first line of every unseen id."""
        return raw_after_load(self.lines, self.stored_raw)

    def events(self) -> DataFrame:
        """E: the fact table, every row of R flattened."""
        return facts_after_load(self.lines, self.stored_raw)

    def arrivals(self) -> DataFrame:
        """When each event of R came in."""
        return arrivals_after_load(self.lines, self.stored_raw)

    def details(self, event_type: str) -> DataFrame:
        """Detail rows extracted from R for one supported event type."""
        return details_after_load(self.lines, self.stored_raw, event_type)

    def push_details_after_upsert(self) -> DataFrame:
        """The given push detail table with every event of R re-extracted (last write wins)."""
        new = self.details("PushEvent").drop("event_date")
        return last_write_wins(self.given_push_details, new, "event_id")

    def detail_tables_before_backfill(self) -> dict[str, DataFrame]:
        """Detail tables as they stand before any backfill: push as given, others empty."""
        out = {}
        for event_type, (_, schema) in schemas.DETAIL_TABLES.items():
            if event_type == "PushEvent":
                out[event_type] = self.given_push_details
            else:
                out[event_type] = self.spark.createDataFrame([], schema)
        return out


def last_write_wins(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; other rows stay.

    One union and one aggregate on the key: each input is read once, and the
    aggregate keeps, per key, the row of the newest write.
    """
    tagged = old.withColumn("_write", F.lit(0)).unionByName(new.withColumn("_write", F.lit(1)))
    cols = [c for c in new.columns]
    picked = tagged.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), "_write").alias("r"))
    return picked.select(key, "r.*").select(cols)


def drop_partition_column(df: DataFrame) -> DataFrame:
    return df.drop("event_date") if "event_date" in df.columns else df
