"""The archive scan: landing lines with the hour their file names.

Two inputs give the same shape, ``archive_file, line_no, archive_hour, landed_at, line``:

* a landing table with one row per line (:func:`scan_lines`);
* gzip JSON-lines hour files in storage (:func:`read_hour_files`). Gzip is not
  splittable, so each file is one task; line numbers come from
  ``monotonically_increasing_id`` taken directly on the scan, which follows line
  order inside a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json_fields as J

SCAN_COLUMNS = ["archive_file", "line_no", "archive_hour", "landed_at", "line"]


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over the cluster before they are parsed, which is the costly step.

    Scans may be uneven: one small file is one task, and so is a compressed hour file, however
    large."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Non-blank landing lines with their archive hour; text is kept unchanged."""
    return spread(lines).where(~J.blank(F.col("line"))).select(
        "archive_file",
        "line_no",
        J.archive_hour(F.col("archive_file")).alias("archive_hour"),
        "landed_at",
        "line",
    )


def archive_scan(lines: DataFrame) -> DataFrame:
    """One row per non-blank line, keyed by (archive_file, line_no).

    Rows equal in (archive_file, line_no) are copies of one line, so one is kept.
    """
    return scan_lines(lines).dropDuplicates(["archive_file", "line_no"])


def read_hour_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read gzip JSON-lines hour files as landing lines.

    ``landed_at`` is the file's modification time, the moment it arrived in storage. Gzip
    cannot be split, so each file is decompressed by one task. Line numbers are taken there and
    follow line order inside a file; :func:`scan_lines` then spreads the lines.
    """
    return spark.read.format("text").load(paths).select(
        F.col("_metadata.file_name").alias("archive_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
