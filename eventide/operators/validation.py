"""Line validation, hour validity and the quarantine of rejected lines.

A line is valid when it is one JSON object with a usable ``id`` and a complete
ISO-8601 ``created_at``. One bad line makes its whole hour invalid: the hour is the
unit of load and retry, so a half-loaded hour is never reported as loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_fields as J
from eventide.sources.archive import scan_lines

BAD_JSON = "bad_json"
BAD_ID = "bad_id"
BAD_CREATED_AT = "bad_created_at"


def validate(lines: DataFrame) -> DataFrame:
    """Scan, scrub and parse landing lines.

    Adds ``doc`` (the scrubbed document as a variant), ``event_id``, ``created_at``,
    ``reject_reason`` (NULL when valid) and ``nul_count``.

    Filter on the parsed columns only after an aggregate (a de-duplication, say):
    Catalyst pushes a filter below a projection by inlining its expressions, which
    would parse the document again for every reference in the predicate.
    """
    scanned = scan_lines(lines)
    parsed = scanned.select("*", J.parse_document(F.col("line")).alias("_doc"))
    texts = parsed.select("*", J.values_with_nul(F.col("line"), F.col("_doc")).alias("_text"))
    scrubbed = texts.select("*", J.scrub_nul(F.col("_text")).alias("_scrubbed"))
    parsed = scrubbed.select(
        *scanned.columns,
        J.nul_count(F.col("_text"), F.col("_scrubbed")).alias("nul_count"),
        F.when(F.col("_scrubbed").isNull(), F.col("_doc")).otherwise(F.try_parse_json("_scrubbed")).alias("doc"),
    )
    with_fields = parsed.select(
        "*",
        J.event_id(F.col("doc")).alias("event_id"),
        J.created_at(F.col("doc")).alias("created_at"),
    )
    reason = (
        F.when(F.col("doc").isNull(), F.lit(BAD_JSON))
        .when(F.col("event_id").isNull(), F.lit(BAD_ID))
        .when(F.col("created_at").isNull(), F.lit(BAD_CREATED_AT))
    )
    return with_fields.withColumn("reject_reason", reason)


def hour_status(validated: DataFrame) -> DataFrame:
    """Per archive hour: non-blank lines, rejected lines and whether it is valid.

    Only narrow columns are shuffled. The first aggregation collapses copies of one
    line (equal archive_file and line_no); both aggregations combine map-side, so a
    file holding a large share of all lines does not load one task.
    """
    per_line = validated.groupBy("archive_hour", "archive_file", "line_no").agg(
        F.max(F.col("reject_reason").isNotNull().cast("int")).alias("rejected")
    )
    return per_line.groupBy("archive_hour").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("rejected").alias("rejected_count"),
        F.first("archive_file").alias("archive_file"),
    ).withColumn("hour_valid", F.col("rejected_count") == 0)


def per_hour(table: DataFrame) -> DataFrame:
    """Mark a table keyed by archive hour for broadcast.

    Such a table has at most one row per hour of the archive span (24 per day), so
    its size is bounded by the span, not by the number of events. Broadcasting it
    keeps the line-level side from being shuffled on the hour, which would put a
    hot hour file in a single task.
    """
    return F.broadcast(table)


def line_validation(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its verdict and its hour's verdict."""
    validated = validate(lines)
    hours = per_hour(hour_status(validated).select("archive_hour", "hour_valid"))
    per_line = validated.dropDuplicates(["archive_file", "line_no"])
    return per_line.join(hours, "archive_hour", "left").select(
        "archive_file",
        "line_no",
        "archive_hour",
        "event_id",
        "created_at",
        "reject_reason",
        "hour_valid",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the number of non-blank lines of the file."""
    validated = validate(lines)
    hours = per_hour(hour_status(validated).select("archive_hour", F.col("line_count").alias("lines_in_hour")))
    bad = validated.dropDuplicates(["archive_file", "line_no"]).where(F.col("reject_reason").isNotNull())
    return bad.join(hours, "archive_hour", "left").select(
        "archive_file",
        "line_no",
        "archive_hour",
        "reject_reason",
        "lines_in_hour",
        "line",
    )


def nul_report(lines: DataFrame) -> DataFrame:
    """Valid lines whose string values held NUL characters, and how many were removed."""
    validated = validate(lines)
    return (
        validated.select("archive_file", "line_no", "event_id", "nul_count", "reject_reason")
        .dropDuplicates(["archive_file", "line_no"])
        .where(F.col("reject_reason").isNull() & (F.col("nul_count") > 0))
        .select("archive_file", "line_no", "event_id", "nul_count")
    )
