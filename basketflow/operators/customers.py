"""One profile per customer, from the several ids under which a customer is logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators import affinity

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GUEST_PREFIX = "guest_"


def id_form(user_id: str) -> Column:
    """The id without outer spaces and with A-Z in lower case."""
    return F.translate(F.trim(F.col(user_id)), UPPER, LOWER)


def guest_owners(clean: DataFrame) -> DataFrame:
    """The account that shares most sessions with each guest, as ``form, owner``.

    Guests that share no session are absent. Ties go to the smallest account.
    A guest is compared only with accounts of its own sessions, which are few:
    a session belongs to one browser.
    """
    seen = clean.where(F.trim("session_id") != "").select("session_id", id_form("user_id").alias("form")).distinct()
    guest = F.startswith("form", F.lit(GUEST_PREFIX))
    accounts = seen.where(~guest & (F.col("form") != "")).withColumnRenamed("form", "owner")
    shared = seen.where(guest).join(accounts, "session_id").groupBy("form", "owner").agg(F.count(F.lit(1)).alias("sessions"))
    best = F.min(F.struct((-F.col("sessions")).alias("fewest"), F.col("owner")))
    return shared.groupBy("form").agg(best.alias("best")).select("form", F.col("best.owner").alias("owner"))


def unified_profiles(clean: DataFrame, n: int = 3) -> DataFrame:
    """Per customer: all ids it was logged under and its n favourite categories.

    Spellings of an account id that differ in outer spaces or case are one
    customer, together with the guests that :func:`guest_owners` gives it. A
    guest of no account is a customer of its own. Empty ids are left out.
    """
    ids = clean.select("user_id").distinct().withColumn("form", id_form("user_id")).where(F.col("form") != "")
    owned = ids.join(guest_owners(clean), "form", "left").select("user_id", F.coalesce("owner", "form").alias("customer_id"))
    scores = affinity.interest_scores(clean).join(owned, "user_id").groupBy("customer_id", "category").agg(F.sum("score").alias("score"))
    favourites = affinity.profiles_from_scores(scores.withColumnRenamed("customer_id", "user_id"), "category", n, "top_categories")
    customers = owned.groupBy("customer_id").agg(F.array_sort(F.collect_list("user_id")).alias("user_ids"))
    return customers.join(favourites.withColumnRenamed("user_id", "customer_id"), "customer_id", "left").select(
        "customer_id", "user_ids", "top_categories"
    )


# DuckDB statement, following ``WITH clean AS (...)``.
UNIFIED_PROFILES_SQL = """
, f AS (
  SELECT *, translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form FROM clean)
, s AS (SELECT DISTINCT form, session_id FROM f WHERE form <> '' AND trim(session_id, ' ') <> '')
, best AS (
  SELECT g.form, a.form AS owner FROM s g JOIN s a USING (session_id)
  WHERE starts_with(g.form, 'guest_') AND NOT starts_with(a.form, 'guest_') GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY g.form ORDER BY count(*) DESC, a.form) = 1)
, o AS (SELECT f.*, coalesce(best.owner, f.form) AS customer_id FROM f LEFT JOIN best ON best.form = f.form WHERE f.form <> '')
, scores AS (
  SELECT customer_id, category, CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 ELSE 5 END) AS BIGINT) AS score
  FROM o WHERE category IS NOT NULL GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, category) AS rank FROM scores)
, top AS (
  SELECT customer_id, list({'category': category, 'score': score} ORDER BY rank) AS top_categories
  FROM ranked WHERE rank <= 3 GROUP BY 1)
SELECT i.customer_id, i.user_ids, top.top_categories
FROM (SELECT customer_id, list_sort(list(DISTINCT user_id)) AS user_ids FROM o GROUP BY 1) i LEFT JOIN top USING (customer_id)
"""
