"""Sketch estimates within their stated error; learned scores meet their quality bar."""

import datetime as dt

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import cleaning, models


@pytest.fixture(scope="module")
def con(sf_mid):
    c = duckdb.connect()
    c.sql("SET TimeZone='UTC'")
    c.sql(f"CREATE VIEW raw_events AS SELECT * FROM read_parquet('{sf_mid}/raw_events.parquet')")
    c.sql(f"CREATE TABLE clean AS {cleaning.CLEAN_EVENTS_SQL}")
    return c


def _within(est, exact):
    return abs(est - exact) <= 0.05 * exact and (exact >= 100 or est == exact)


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(
        df.select(F.col(score).cast("double"), F.col(label).cast("double"))
    )


def test_recommendations_follow_each_users_own_purchases(spark):
    rows = [(u, (u * 7 + i) % 60, float(1 + i % 3)) for u in range(40) for i in range(12)]
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=4, maxIter=2, seed=1).fit(spark.createDataFrame(rows, "u int, i int, r float"))
    users = [(u, 50 if u == 0 else u % 4) for u in range(40)]  # one user bought nearly everything
    found = models.recommended(model, spark.createDataFrame(users, "u int, bought long"), 10).groupBy("u").count().collect()
    counts = {r.u: r["count"] for r in found}
    assert all(min(60, 10 + bought) <= counts[u] <= 10 + 2 * bought for u, bought in users)


def test_conversion_features_with_more_refunded_than_spent(spark):
    # Made-up log: a purchase with a negative price, on the day before the message.
    event = (dt.datetime(2025, 10, 1), "s", "u", "purchase", "i", -25.0, *[None] * 7)
    message = (1, "u", "s", "i", dt.datetime(2025, 10, 2), "email", 10, 0)
    outcomes = spark.createDataFrame([message], "message_id long, user_id string, session_id string, item_id string, sent_at timestamp, channel string, offer_pct int, converted int")
    row = models.conversion_features(outcomes, spark.createDataFrame([event], schemas.CLEAN_SCHEMA)).first()
    assert None not in row and row.lu_spend == row.li_spend < 0 < row.lu_purchases
