"""Joins with heavy keys and large selections, against plain ones."""

import random

import pytest
from pyspark.sql import functions as F

from basketflow.operators import skew


def test_heavy_keys_are_dealt_to_many_tasks(spark):
    carts = spark.range(20_000).selectExpr("if(id % 10 < 4, 'kiosk', if(id % 10 = 4, null, concat('u', id % 3000))) as user", "id as cart")
    names = spark.range(3_000).selectExpr("concat('u', id) as user", "id as profile").union(spark.sql("select 'kiosk', -1"))
    heavy = skew.heavy_keys(carts, "user", 64)
    assert [(r.user, r._slices) for r in heavy.collect()] == [("kiosk", 26)]
    for how in ("left", "inner"):
        joined = skew.join_sliced(carts, names, "user", heavy, how)
        assert joined.columns == carts.join(names, "user", how).columns
        assert joined.exceptAll(carts.join(names, "user", how)).count() == 0 and joined.count() == carts.join(names, "user", how).count()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = skew.join_sliced(carts, names, "user", heavy)
        tasks = [r["count"] for r in joined.where("user = 'kiosk'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(tasks) == 8_000 and max(tasks) < 4_000


def test_even_keys_join_as_usual(spark):
    rows = spark.range(1000).withColumnRenamed("id", "k")
    assert skew.heavy_keys(rows, "k") is None and skew.heavy_keys(rows.limit(0), "k") is None
    assert skew.join_sliced(rows, rows, "k", None).count() == 1000
    with pytest.raises(ValueError, match="full"):
        skew.join_sliced(rows, rows, "k", None, "full")
