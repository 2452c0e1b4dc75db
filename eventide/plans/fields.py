"""A data dictionary of the stored event documents.

SQL functions open a document one level at a time, so fields at any depth are listed by a small
Python walk over batches of documents. What leaves a batch is one row per type, path
and kind of value, however many events it holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def fields(document: dict) -> set[tuple[str, str]]:
    """Every path of a document with its kind of value, the document itself left out."""
    found, waiting = set(), [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, KINDS.get(type(v), "number")) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, dict | list)]
    return found


def payload_field_catalog(raw: DataFrame) -> DataFrame:
    """Per event type and field: its kinds of value, how many events have it, and since when."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, list[int]] = {}
            for event_type, at, text in zip(batch["type"], batch["at"], batch["text"], strict=True):
                for field in fields(json.loads(text)):
                    entry = seen.setdefault((event_type, *field), [0, at, at])
                    entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
            rows = [(*key, *entry) for key, entry in seen.items()]
            yield pd.DataFrame(rows, columns=["type", "path", "value_kind", "n", "first", "last"])

    documents = raw.select("type", F.unix_micros("created_at").alias("at"), F.to_json("doc").alias("text"))
    found = documents.mapInPandas(listed, "type string, path string, value_kind string, n long, first long, last long")
    return found.groupBy("type", "path", "value_kind").agg(
        F.sum("n").alias("event_count"),
        F.timestamp_micros(F.min("first")).alias("first_seen_at"),
        F.timestamp_micros(F.max("last")).alias("last_seen_at"),
    )
