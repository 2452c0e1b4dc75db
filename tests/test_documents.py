"""What counts as one JSON object, NUL characters, and details whose event changed its date."""

from pyspark.sql import functions as F

from eventide.functions import json_fields as J
from eventide.jobs import backfill, ingest

# Made-up lines, most of them damaged on purpose.
LINES = {
    '{"a":1}\r': '{"a":1}',
    '\t{"a":1}': '{"a":1}',
    '{"a":1} {"a":1}': None,
    '{"a":1} junk }': None,
    '{"a":1},{"b":2}': None,
    '{"a":1}],[{"b":2}': None,
    '[{"a":1}]': None,
    '"text"': None,
    '{"a":': None,
    "{}": "{}",
}


def test_exactly_one_object(spark):
    rows = spark.createDataFrame([(line,) for line in LINES], "line string")
    docs = rows.select("line", F.to_json(J.parse_document(F.col("line"))).alias("doc"))
    assert {r["line"]: r["doc"] for r in docs.collect()} == LINES


def test_nul_characters_go_from_values_only(spark):
    nul = "\\u0000"
    lines = {
        f'{{"k{nul}":"v{nul}w{nul}"}}': (f'{{"k{nul}":"vw"}}', 2),
        f'{{"k":"{nul}{nul}","k":"x"}}': ('{"k":"x"}', 0),
        f'{{"k":"a\\\\u0000 {nul}b: \\"c\\": {nul}"}}': ('{"k":"a\\\\u0000 b: \\"c\\": "}', 2),
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = rows.withColumn("text", J.values_with_nul(F.col("line"), J.parse_document(F.col("line"))))
    rows = rows.withColumn("scrubbed", J.scrub_nul(F.col("text")))
    got = {r["line"]: (r["scrubbed"], r["n"]) for r in rows.withColumn("n", J.nul_count(F.col("text"), F.col("scrubbed"))).collect()}
    assert got == lines


def test_a_detail_row_moves_with_its_date(spark, tmp_path):
    wh = ingest.init_warehouse(spark, str(tmp_path / "wh"))
    table = "watch_event_details" if "watch_event_details" in _detail_tables() else _detail_tables()[1]
    schema = wh.read(table).schema

    def row(event_id, day):
        return spark.createDataFrame([(event_id, day)], "event_id long, day string").select(
            *[F.col("event_id") if f.name == "event_id" else F.to_date("day").alias("event_date") if f.name == "event_date" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )

    for new in (row(1, "2025-03-01"), row(2, "2025-03-02"), row(1, "2025-03-02"), row(2, "2025-03-05")):
        backfill.upsert_by_event_id(wh, table, new)
    assert sorted((r["event_id"], r["event_date"].day) for r in wh.read(table).collect()) == [(1, 2), (2, 5)]


def _detail_tables():
    from eventide import schemas

    return [t for t, _ in schemas.DETAIL_TABLES.values()]
