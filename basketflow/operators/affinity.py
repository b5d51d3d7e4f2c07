"""Weighted interest scores and top-n profiles of users.

Scores are a map-side-combined sum per (user, value), so even a kiosk
account holding a large share of the log reduces to a handful of rows per
task before the shuffle. Ranking is a row_number window that Catalyst turns
into a WindowGroupLimit on both sides of the shuffle; the following
collect_list groups by the window's own partitioning and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.scoring import event_weight, favourite_names
from basketflow.schemas import DEFAULT_WEIGHTS


def interest_scores(
    clean: DataFrame, field: str = "category", weights: Mapping[str, int] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Sum of event weights per (user_id, field) over rows with a non-NULL field."""
    return (
        clean.where(F.col(field).isNotNull())
        .groupBy("user_id", field)
        .agg(F.sum(event_weight("event_type", weights)).cast("long").alias("score"))
    )


def user_category_scores(clean: DataFrame, weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    return interest_scores(clean, "category", weights)


def added_scores(scores: DataFrame) -> DataFrame:
    """Scores per (user, category) summed up over several sets of events."""
    return scores.groupBy("user_id", "category").agg(F.sum("score").alias("score"))


def rank_within_user(scores: DataFrame, field: str = "category") -> DataFrame:
    """Position of each value within its user: score desc, then value asc; ties differ."""
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc(field))
    return scores.withColumn("rank", F.row_number().over(w))


def ranked_categories(clean: DataFrame, weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    return rank_within_user(user_category_scores(clean, weights)).select("user_id", "category", "score", "rank")


def profiles_from_scores(scores: DataFrame, field: str, n: int, out: str) -> DataFrame:
    """One row per user: array of up to n (field, score) structs in rank order."""
    ranked = rank_within_user(scores, field).where(F.col("rank") <= n)
    grouped = ranked.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", field, "score"))).alias("ranked")
    )
    return grouped.select(
        "user_id",
        F.transform("ranked", lambda e: F.struct(e[field].alias(field), e["score"].alias("score"))).alias(out),
    )


def profiles_of_scores(scores: DataFrame, n: int = 3) -> DataFrame:
    """Each user's n favourite categories, from scores per (user, category)."""
    return profiles_from_scores(scores, "category", n, "top_categories")


def top_n_profiles(
    clean: DataFrame,
    field: str,
    n: int,
    weights: Mapping[str, int],
    out: str,
) -> DataFrame:
    """Each user's n favourite values of ``field`` by weighted score."""
    return profiles_from_scores(interest_scores(clean, field, weights), field, n, out)


def user_profiles(clean: DataFrame, n: int = 3, weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """Each user's n favourite categories by weighted score."""
    return top_n_profiles(clean, "category", n, weights, out="top_categories")


def brand_profiles(clean: DataFrame, n: int = 3, weights: Mapping[str, int] = DEFAULT_WEIGHTS) -> DataFrame:
    """Each user's n favourite brands by weighted score."""
    return top_n_profiles(clean, "brand", n, weights, out="top_brands")


def profile_rows(profiles: DataFrame) -> DataFrame:
    """Profiles flattened to (user_id, rank, category, score)."""
    return profiles.select("user_id", F.posexplode("top_categories").alias("pos", "e")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.category").alias("category"),
        F.col("e.score").alias("score"),
    )


def profile_names(profiles: DataFrame) -> DataFrame:
    """Favourite category names per user as the campaign rules consume them."""
    return profiles.select(
        F.col("user_id").alias("profile_user_id"),
        favourite_names("top_categories").alias("top_category_names"),
    )


def lookup_profiles(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Profiles of the users named in ``keys`` (exact match, NULL matches nothing)."""
    return profiles.join(keys.select("user_id").where(F.col("user_id").isNotNull()), "user_id", "left_semi")


USER_CATEGORY_SCORES_SQL = """
SELECT user_id, category, CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3
       WHEN 'purchase' THEN 5 ELSE 0 END) AS BIGINT) AS score
FROM clean WHERE category IS NOT NULL GROUP BY 1, 2
"""

RANKED_CATEGORIES_SQL = f"""
, scores AS ({USER_CATEGORY_SCORES_SQL})
SELECT user_id, category, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category) AS INTEGER) AS rank
FROM scores
"""

PROFILE_ROWS_SQL = f"""
, scores AS ({USER_CATEGORY_SCORES_SQL})
SELECT user_id, rank, category, score FROM (
  SELECT user_id, category, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 3
"""

USER_PROFILES_SQL = f"""
, scores AS ({USER_CATEGORY_SCORES_SQL})
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category) AS rank FROM scores)
SELECT user_id, list({{'category': category, 'score': score}} ORDER BY rank) AS top_categories
FROM ranked WHERE rank <= 3 GROUP BY user_id
"""

BRAND_AFFINITY_PROFILES_SQL = """
, scores AS (
  SELECT user_id, brand, CAST(sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3
         WHEN 'purchase' THEN 5 ELSE 0 END) AS BIGINT) AS score
  FROM clean WHERE brand IS NOT NULL GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, brand) AS rank FROM scores)
SELECT user_id, list({'brand': brand, 'score': score} ORDER BY rank) AS top_brands
FROM ranked WHERE rank <= 3 GROUP BY user_id
"""

PROFILE_NAMES_CTE = f"""
, scores AS ({USER_CATEGORY_SCORES_SQL})
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category) AS rank FROM scores)
, names AS (
  SELECT user_id, coalesce(list(category ORDER BY rank) FILTER (WHERE category IS NOT NULL AND category <> ''),
                           []::VARCHAR[]) AS top_category_names
  FROM ranked WHERE rank <= 3 GROUP BY user_id)
"""

PROFILE_NAME_EXPORT_SQL = PROFILE_NAMES_CTE + "SELECT user_id AS profile_user_id, top_category_names FROM names"

PROFILE_LOOKUP_SQL = USER_PROFILES_SQL.replace(
    "GROUP BY user_id", "AND user_id IN (SELECT user_id FROM decision_requests WHERE user_id IS NOT NULL) GROUP BY user_id"
)
