"""Who comes back, and which audiences overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.baskets import basket_pairs
from basketflow.operators.reports import utc_date
from basketflow.sources.tables import shared_dir

SKETCH_SIZE = 14  # log2 of the users a sketch keeps: exact up to 16,384 users, then a standard error of 0.8% of the union


def weekly_retention(clean: DataFrame) -> DataFrame:
    """Users of each first week who have events so many weeks later, and their share of that first week's users.

    A user's rows shrink to the set of weeks with events before any shuffle, so
    neither repeated rows nor a busy account matter. Events without a time don't count.
    """
    monday = F.trunc(utc_date("event_timestamp"), "week")
    weeks = clean.where(F.col("event_timestamp").isNotNull()).groupBy("user_id").agg(F.collect_set(monday).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    counts = visits.groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("users"))
    starters = counts.where("week = first_week").select("first_week", F.col("users").alias("starters"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    return counts.join(starters, "first_week").select("first_week", later, "users", (F.col("users") / F.col("starters")).alias("share"))


def category_overlap(clean: DataFrame) -> DataFrame:
    """Estimated users in both of two categories and in at least one of them, for every pair of categories.

    Each category's users are kept as a Theta sketch of bounded size, made
    where the events are; only the sketches are paired, as items of one basket.
    They are stored first: pairing reads them several times, the events are read
    once. Events without a category go after that, as a condition before it would
    parse every cell of an unstored log twice.
    """
    shared_dir(clean.sparkSession)
    marked = F.concat(F.lit("u"), "user_id")  # sketches leave out empty strings, but an empty id is an id
    users = clean.groupBy(F.col("category").alias("item_id")).agg(F.theta_sketch_agg(marked, SKETCH_SIZE).alias("users"))
    sketches = users.checkpoint().where(F.col("item_id").isNotNull()).withColumn("session_id", F.lit(0))
    pairs = basket_pairs(sketches, carry="users")
    return pairs.select(
        F.col("item_1").alias("category_1"),
        F.col("item_2").alias("category_2"),
        F.theta_sketch_estimate(F.theta_intersection("users_1", "users_2")).cast("double").alias("users_both"),
        F.theta_sketch_estimate(F.theta_union("users_1", "users_2", SKETCH_SIZE)).cast("double").alias("users_either"),
    )


WEEKLY_RETENTION_SQL = """
, visits AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week FROM clean WHERE event_timestamp IS NOT NULL)
, firsts AS (SELECT user_id, min(week) AS first_week FROM visits GROUP BY 1)
, starters AS (SELECT first_week, count(*) AS n FROM firsts GROUP BY 1)
SELECT first_week, CAST((week - first_week) / 7 AS INT) AS weeks_later, count(*) AS users, count(*) / any_value(n) AS share
FROM visits JOIN firsts USING (user_id) JOIN starters USING (first_week) GROUP BY 1, 2
"""

# Exact numbers; sketches of up to 16,384 users give the same.
CATEGORY_OVERLAP_SQL = """
, members AS (SELECT DISTINCT category, user_id FROM clean WHERE category IS NOT NULL)
, sizes AS (SELECT category, count(*) AS n FROM members GROUP BY 1)
, common AS (SELECT a.category AS c1, b.category AS c2, count(*) AS n
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.category < b.category GROUP BY 1, 2)
SELECT a.category AS category_1, b.category AS category_2, CAST(coalesce(c.n, 0) AS DOUBLE) AS users_both,
  CAST(a.n + b.n - coalesce(c.n, 0) AS DOUBLE) AS users_either
FROM sizes a JOIN sizes b ON a.category < b.category LEFT JOIN common c ON c.c1 = a.category AND c.c2 = b.category
"""
