"""Physical plans: pushdown, no cartesian products, no Python in the hot path."""

import datetime as dt

import pytest

from basketflow import schemas
from basketflow.operators import audiences, baskets, catalog, cleaning, reports
from basketflow.plans import history, replay
from basketflow.sources import inputs
from basketflow.sources.tables import TableStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_purchase_filter_reaches_the_scan(spark, sf_small, full_metadata):
    text = plan(baskets.purchase_baskets(cleaning.clean_logs(inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet"))))
    assert "EqualTo(event_type,purchase)" in text


def test_scan_reads_only_needed_columns(spark, sf_small, full_metadata):
    text = plan(reports.event_type_counts(cleaning.clean_logs(inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet"))))
    assert "ReadSchema: struct<session_id:string,user_id:string,event_type:string,product_id:string>" in text


def test_latest_stock_parses_a_cell_once(spark, sf_small, full_metadata):
    raw = inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet")
    assert plan(catalog.latest_stock(cleaning.clean_logs(raw))).count("from_json") == 1


def test_conditions_on_stock_parse_a_cell_once(spark, sf_small, full_metadata):
    raw = inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet")
    text = plan(cleaning.clean_logs(raw).where("coalesce(stock, 0) > 5").select("item_id"))
    assert text.split("FileScan")[0].count("from_json") == 1  # the scan only lists the condition again


def test_repeated_rows_are_counted_after_they_are_dealt_out(spark, sf_small, full_metadata):
    text = plan(cleaning.duplicate_event_report(inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet")))
    assert text.count("Exchange") == 1 and "Aggregate" not in text[text.index("Exchange"):]


def test_publication_dates_are_compared_with_a_day_computed_once(spark, full_metadata):
    dates = [dt.date(2025, 10, day) for day in range(1, 4)]
    times = spark.createDataFrame([(dt.datetime(2025, 10, 1, 12),), (dt.datetime(2025, 10, 3),), (None,)], "t timestamp")
    found = times.select(replay.first_version_after("t", dates).alias("on"))
    assert [r.on for r in found.collect()] == [dates[1], None, None]
    compared = found._jdf.queryExecution().analyzed().toString().rsplit("lambdafunction", 1)[1]
    assert "utc" not in compared


@pytest.fixture
def written(monkeypatch):
    """Plans of the tables that are written, by name."""
    plans, write = {}, TableStore.write

    def noted(self, df, name, *args, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df, name, *args, **options)

    monkeypatch.setattr(TableStore, "write", noted)
    return plans


def test_history_is_shuffled_once(spark, tmp_path, written):
    cells = [f"2025-10-0{day} 10:00:00" for day in (1, 2, 2)]
    rows = [(at, "s", "u", "view", "i", "5", None, None, None) for at in cells]
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMA)
    found = history.build_history(TableStore(spark, str(tmp_path)), [raw]).select("event_date", "copies").collect()
    assert sorted((row.event_date.day, row.copies) for row in found) == [(1, 1), (2, 2)]
    assert written["event_history"].count("Exchange") == 1


def test_audiences_are_sketched_once(spark):
    clean = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u2", "b"), ("u3", None)], "user_id string, category string")
    overlap = audiences.category_overlap(clean)
    assert [tuple(row) for row in overlap.collect()] == [("a", "b", 1.0, 2.0)]
    assert "theta_sketch_agg" not in plan(overlap)


def test_catalog_parses_a_cell_once(spark, sf_small, full_metadata):
    raw = inputs.read_raw_log(spark, f"{sf_small}/raw_events.parquet")
    assert plan(catalog.product_catalog(cleaning.clean_logs(raw))).count("from_json") == 1


def test_audit_looks_a_field_up_once(spark):
    cells = [None, "", "null", "{}", '{"tier":null}', '{"tier":"gold"}', '{"tier":"gold"}']
    raw = spark.createDataFrame([(None,) * 7 + (cell, None) for cell in cells], schemas.RAW_SCHEMA)
    audit = cleaning.metadata_field_audit(raw)
    assert plan(audit).count("map_keys") == len(cleaning.METADATA_FIELDS)
    found = {row.field: tuple(row)[1:] for row in audit.collect()}
    assert found["user_metadata.tier"] == (1, 2, 1, 1, 2) and found["user_metadata.loc"] == (1, 2, 4, 0, 0)
    assert found["product_metadata.brand"] == (7, 0, 0, 0, 0)
