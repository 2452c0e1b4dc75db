"""DuckDB statements, by report name, that state results independently of Spark."""

from eventide.plans.duckdb_sql import ORACLES

__all__ = ["ORACLES"]
