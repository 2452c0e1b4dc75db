"""Shared pieces of the report plans: the reporting clock and leaderboard ordering."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The zone whose midnight starts "today" in the daily summaries.
REPORT_ZONE = "Asia/Shanghai"
#: Size of the repository and developer leaderboards.
LEADERBOARD_SIZE = 100
#: Size of the live feed.
FEED_SIZE = 200


def instant(as_of: datetime | str | None) -> Column:
    """The reporting instant as a timestamp literal; the current time when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of)


def trailing(as_of: datetime | str | None, hours: int = 24) -> Column:
    """Predicate of the trailing window: inclusive start and no upper bound."""
    return F.col("created_at") >= instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")


def since_local_midnight(as_of: datetime | str | None, zone: str = REPORT_ZONE) -> Column:
    """Predicate ``created_at >=`` midnight in ``zone`` of the day holding ``as_of``."""
    local = F.from_utc_timestamp(instant(as_of), zone)
    start = F.to_utc_timestamp(F.date_trunc("day", local), zone)
    return F.col("created_at") >= start


def whole_seconds(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, from the exact microsecond difference,
    truncated toward zero."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("bigint")


def distinct_count(name: str) -> Column:
    """Exact distinct count of non-null values."""
    return F.count_distinct(F.col(name))


def top(df: DataFrame, order: list[Column], keys: list[str], k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The first ``k`` rows by ``order``, ties broken by the group keys, nulls last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and only
    those reach the final merge, so the cut never gathers a whole table.
    """
    tie_break = [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order, *tie_break).limit(k)
