"""Readers for the input tables: landing lines, raw events, load log, push details.

Each reader takes the folder that holds the tables as ``<name>.parquet`` and reads it
with an explicit schema, so no schema is inferred and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the hour files in the landing folder."""
    return spark.read.schema(schemas.ARCHIVE_LINES).parquet(table_path(data_dir, "archive_lines"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events stored by earlier loads, with the document as JSON text."""
    return spark.read.schema(schemas.RAW_EVENTS_TEXT).parquet(table_path(data_dir, "raw_events"))


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log. Counter columns missing from older logs read as zero."""
    df = spark.read.parquet(table_path(data_dir, "ingest_log"))
    present = set(df.columns)
    cols = []
    for f in schemas.INGEST_LOG.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in schemas.LOG_COUNTERS:
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(f.name))
    return df.select(cols)


def push_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push detail rows written by an earlier parser version."""
    return spark.read.schema(schemas.PUSH_DETAILS_GIVEN).parquet(
        table_path(data_dir, "push_details")
    )
