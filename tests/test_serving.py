"""Stored tables, serving publication, lookups and verification."""

import os

import pytest

from basketflow import schemas
from basketflow.operators import  catalog
from basketflow.plans import serving
from basketflow.sources.tables import KEEP_SECONDS, MissingTable, TableStore


def test_versions_replace_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(MissingTable):
        store.read("t")
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    # An interrupted write (no _SUCCESS marker) stays invisible to readers.
    os.makedirs(tmp_path / "s" / "t" / "v=99999999999999999999-deadbeef")
    assert store.read("t").count() == 5


def test_empty_and_all_null_tables_keep_types(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    empty = spark.createDataFrame([], schemas.PRODUCT_CATALOG_SCHEMA)
    store.write(empty, "catalog", fmt="json")
    back = store.read("catalog", schemas.PRODUCT_CATALOG_SCHEMA, fmt="json")
    assert back.schema == schemas.PRODUCT_CATALOG_SCHEMA and back.count() == 0
    nulls = spark.createDataFrame([("ITEM_1", "Home", None)], schemas.PRODUCT_CATALOG_SCHEMA)
    store.write(nulls, "catalog", fmt="json")
    assert store.read("catalog", schemas.PRODUCT_CATALOG_SCHEMA, fmt="json").first().brand is None


def test_replaced_versions_go_after_a_while(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    kept = store.write(spark.range(1), "t")
    store.record("run", {"tables": {"t": kept}})
    first = store.write(spark.range(2), "t")
    reader = store.read("t")
    store.write(spark.range(3), "t")
    assert reader.count() == 2  # the grace period has not passed
    assert store.drop_superseded("t", keep_seconds=0) == [first]
    assert store.read_recorded(store.last_record("run"), "t").count() == 1 and store.read("t").count() == 3
    # Versions that another process wrote are left alone.
    other = tmp_path / "s" / "t" / "v=00000000000000000001-0badcafe"
    spark.range(1).write.parquet(str(other))
    assert store.drop_superseded("t", keep_seconds=0) == [] and other.exists()


def test_disk_use_stays_level(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    spark.conf.set(KEEP_SECONDS, "0")
    try:
        for k in range(4):
            store.write(spark.range(k), "t")
            assert len(store.versions("t")) == 1
    finally:
        spark.conf.unset(KEEP_SECONDS)


def rows_scanned(df):
    """Rows that the plan's file scans handed on after skipping row groups."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            node = node.executedPlan()
        if node.nodeName().startswith("Scan") or node.nodeName().startswith("FileScan"):
            total += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(k) for k in range(node.children().size())]
    return total
