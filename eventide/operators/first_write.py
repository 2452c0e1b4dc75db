"""First write wins: one raw row per event id.

Among valid lines of valid hours, the line with the smallest ``(archive_hour,
line_no)`` wins for its id, and ids already stored are never written again. The
winner is picked with ``min_by`` in a hash aggregate on ``id``: it combines map-side,
so repeated deliveries shrink before the shuffle, and ids are spread evenly even
when one file or one repository holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.projection import detail_columns, event_type, fact_columns, facts, shaped_details
from eventide.operators.validation import hour_status, per_hour, validate
from eventide.sources.archive import spread

def with_hour_verdict(validated: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Validated lines with ``loadable``: the line is valid and so is its whole hour."""
    status = hours if hours is not None else hour_status(validated)
    flagged = validated.join(per_hour(status.select("archive_hour", "hour_valid")), "archive_hour", "left")
    loadable = F.col("reject_reason").isNull() & F.coalesce(F.col("hour_valid"), F.lit(False))
    return flagged.withColumn("loadable", loadable)


def first_lines(flagged: DataFrame, columns: list[Column] | None = None) -> DataFrame:
    """The earliest loadable line of each event id, by ``(archive_hour, line_no)``: ``id`` and
    ``columns``, by default the line's place, type, time and document.

    The columns are computed before the choice, so only they are shuffled, not the documents
    they are read from. Validity gates the ordering of ``min_by`` (NULL orderings are skipped) rather
    than filtering the lines first. A filter on a parsed field would be pushed below the
    parsing projection by inlining it, parsing each document once per reference; an
    aggregate is a barrier, so each line is parsed exactly once.
    """
    row = F.struct(*(columns or ["archive_hour", "line_no", "archive_file", event_type().alias("type"), "created_at", "doc"]))
    order = F.when(F.col("loadable"), F.struct(F.col("archive_hour"), F.col("line_no")))
    first = flagged.groupBy(F.col("event_id").alias("id")).agg(F.min_by(row, order).alias("r"))
    return first.where(F.col("r").isNotNull()).select("id", "r.*")


def unseen(first: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """First lines whose id is not stored yet."""
    return first.join(stored_ids.select("id"), "id", "left_anti")


def stored_raw_documents(raw_text: DataFrame) -> DataFrame:
    """Stored raw rows with their JSON text parsed into a variant ``doc``."""
    return spread(raw_text).select(
        "id",
        "archive_hour",
        "type",
        "created_at",
        "raw_event",
        "ingested_at",
        F.lit(None).cast("bigint").alias("line_no"),
        F.try_parse_json("raw_event").alias("doc"),
    )


def _landed(lines: DataFrame) -> DataFrame:
    return with_hour_verdict(validate(lines)).withColumn("id", F.col("event_id"))


def raw_after_load(lines: DataFrame, stored_text: DataFrame) -> DataFrame:
    """The raw table after loading every landing hour, as a plan (nothing is written).

    Stored rows are kept unchanged; each unseen id adds its first line. Columns:
    ``id, archive_hour, type, created_at, raw_event, ingested_at, line_no, doc``.
    """
    stored = stored_raw_documents(stored_text)
    new = unseen(first_lines(_landed(lines)), stored_text).select(
        "id",
        "archive_hour",
        "type",
        "created_at",
        F.to_json("doc").alias("raw_event"),
        F.current_timestamp().alias("ingested_at"),
        "line_no",
        "doc",
    )
    return stored.unionByName(new)


def facts_after_load(lines: DataFrame, stored_text: DataFrame) -> DataFrame:
    """The fact rows of :func:`raw_after_load`. Documents stay where they are parsed."""
    new = first_lines(_landed(lines), fact_columns()[1:])
    return facts(stored_raw_documents(stored_text)).unionByName(unseen(new, stored_text))


def details_after_load(lines: DataFrame, stored_text: DataFrame, event_type_name: str) -> DataFrame:
    """The detail rows of one event type from :func:`raw_after_load`, read likewise."""
    # The choice is between all lines of an id, since its first one decides on its type.
    own = F.when(event_type() == event_type_name, F.struct(*detail_columns(event_type_name)))
    new = unseen(first_lines(_landed(lines), [own.alias("detail")]), stored_text).where("detail is not null").select("detail.*")
    old = stored_raw_documents(stored_text).where(F.col("type") == event_type_name).select(detail_columns(event_type_name))
    return shaped_details(old.unionByName(new), event_type_name)


def arrivals_after_load(lines: DataFrame, stored_text: DataFrame) -> DataFrame:
    """When each event of :func:`raw_after_load` came in: a stored row when it was stored, a new
    one when its file landed."""
    new = unseen(first_lines(_landed(lines), [F.col("created_at"), F.col("landed_at").alias("arrived_at")]), stored_text)
    return stored_text.select("id", "created_at", F.col("ingested_at").alias("arrived_at")).unionByName(new)
