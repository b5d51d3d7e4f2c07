"""Checks on past data: does a recommendation rule pay off?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.scoring import campaign_label, event_weight
from basketflow.operators import baskets
from basketflow.operators.carts import CART_KEYS, distinct_carts
from basketflow.schemas import DEFAULT_WEIGHTS

HOUR_US = 3600 * 1000000


def scores_before(clean: DataFrame, moments: DataFrame) -> DataFrame:
    """Each user's score per category as it stood just before given moments.

    ``moments`` has the columns ``moment_id, user_id, at_us``. Returns
    ``moment_id, category, score`` for the categories with an earlier event.

    Events and moments are put on one time line per user and category. Whole
    hours are summed first and only their totals are added up over time; single
    events are ordered within their hour. So no task orders all events of an
    account, however many it has.
    """
    events = clean.where(F.col("category").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id",
        "category",
        F.unix_micros("event_timestamp").alias("us"),
        event_weight("event_type", DEFAULT_WEIGHTS).cast("long").alias("weight"),
        F.lit(None).cast("long").alias("moment_id"),
    )
    asked = moments.join(events.select("user_id", "category").distinct(), "user_id").select(
        "user_id", "category", F.col("at_us").alias("us"), F.lit(0).cast("long").alias("weight"), "moment_id"
    )
    line = events.unionByName(asked).withColumn("hour", F.col("us") - F.pmod("us", F.lit(HOUR_US)))

    earlier = Window.partitionBy("user_id", "category").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        line.groupBy("user_id", "category", "hour")
        .agg(F.sum("weight").alias("weight"), F.count("moment_id").alias("moments"))
        .withColumn("before_hour", F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .where(F.col("moments") > 0)
        .select("user_id", "category", "hour", "before_hour")
    )
    # At equal times moments come first, since only earlier events count.
    in_hour = Window.partitionBy("user_id", "category", "hour").orderBy("us", F.col("moment_id").isNull())
    return (
        line.join(hours, ["user_id", "category", "hour"])
        .withColumn("score", F.col("before_hour") + F.sum("weight").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("moment_id").isNotNull() & (F.col("score") > 0))
        .select("moment_id", "category", "score")
    )


def favourite_rule(clean: DataFrame, outcomes: DataFrame, n: int = 3) -> DataFrame:
    """Recovery per discount of past messages, by the label their cart would have got.

    A message is labelled with what was known when it was sent: the category of
    its earliest cart row, and the user's n favourite categories so far. Messages
    without such a cart row have no label.
    """
    messages = outcomes.dropDuplicates(["message_id"]).select("message_id", "sent_at", *CART_KEYS, "offer_pct", "converted")
    known = messages.join(distinct_carts(clean), list(CART_KEYS)).where(F.col("event_timestamp") < F.col("sent_at"))
    known = known.select("message_id", "user_id", F.unix_micros("sent_at").alias("at_us"), F.col("category").alias("cart_category"))

    scores = scores_before(clean, known.select(F.col("message_id").alias("moment_id"), "user_id", "at_us"))
    by_score = Window.partitionBy("moment_id").orderBy(F.desc("score"), "category")
    favourites = scores.withColumn("rank", F.row_number().over(by_score)).where((F.col("rank") <= n) & (F.col("category") != ""))
    favourites = favourites.select(F.col("moment_id").alias("message_id"), F.col("category").alias("cart_category"), F.lit(True).alias("favourite"))
    labels = known.join(favourites, ["message_id", "cart_category"], "left").select(
        "message_id", campaign_label(F.coalesce("favourite", F.lit(False))).alias("campaign_type")
    )
    counted = messages.join(labels, "message_id", "left").groupBy("campaign_type", "offer_pct").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("converted") == 1).alias("conversions")
    )
    return counted.withColumn("rate", F.col("conversions") / F.col("messages"))


def pair_recommendations(clean: DataFrame, split_at: Column, n: int = 5) -> DataFrame:
    """How often n named items include another item of the same later basket.

    Baskets before ``split_at`` teach two methods: 'also_bought' names the items
    most often bought together with the given one, 'best_sellers' the items in
    most baskets. Every item of a later basket of two or more is one trial for
    each.
    """
    bought = clean.where(F.col("event_timestamp").isNotNull())
    history = bought.where(F.col("event_timestamp") < split_at)
    later = baskets.purchase_baskets(bought.where(F.col("event_timestamp") >= split_at))

    # The n best sellers other than a given item are among the first n + 1.
    sellers = baskets.purchase_baskets(history).groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets"))
    sellers = sellers.orderBy(F.desc("baskets"), "item_id").limit(n + 1)
    place = F.row_number().over(Window.orderBy(F.desc("baskets"), "item_id"))
    placed = later.join(F.broadcast(sellers.select("item_id", place.alias("place"))), "item_id", "left")
    sizes = placed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("place") <= n).alias("first"), F.count("place").alias("named")
    )
    # One of the first n hits if the basket holds another of the n + 1; any other item, if it holds one of the n.
    hits = F.when(F.col("named") > 1, F.col("first")).otherwise(0) + F.when(F.col("first") > 0, F.col("items") - F.col("first")).otherwise(0)
    total = sizes.where(F.col("items") > 1).agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("trials"), F.coalesce(F.sum(hits), F.lit(0)).alias("hits")
    )
    rows = [F.struct(F.lit(m).alias("method"), F.col("trials"), h.alias("hits")) for m, h in (("also_bought", F.lit(0).cast("long")), ("best_sellers", F.col("hits")))]
    both = total.select(F.inline(F.array(*rows)))

    named = baskets.also_bought(baskets.item_pairs(history), n).select("item_id", "other_item_id")
    partner = later.withColumnRenamed("item_id", "other_item_id")
    found = later.join(named, "item_id").join(partner, ["session_id", "other_item_id"], "left_semi")
    found = found.select("session_id", "item_id").distinct()
    also = found.agg(F.lit("also_bought").alias("method"), F.lit(0).cast("long").alias("trials"), F.count(F.lit(1)).alias("hits"))
    summed = both.unionByName(also).groupBy("method").agg(F.sum("trials").alias("trials"), F.sum("hits").alias("hits"))
    return summed.withColumn("rate", F.when(F.col("trials") > 0, F.col("hits") / F.nullif("trials", F.lit(0))))


# --- DuckDB statements, following ``WITH clean AS (...)`` ---------------------

FAVOURITE_RULE_SQL = """
, m AS (SELECT DISTINCT ON (message_id) * FROM recovery_outcomes)
, cart AS (
  SELECT m.message_id, arg_min(c.category, (c.event_timestamp, c.category)) AS category
  FROM m JOIN clean c ON c.user_id = m.user_id AND c.session_id = m.session_id AND c.item_id = m.item_id
  WHERE c.event_type = 'cart' AND c.category IS NOT NULL AND c.event_timestamp < m.sent_at GROUP BY 1)
, scored AS (
  SELECT m.message_id, c.category, sum(CASE c.event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 3 ELSE 5 END) AS score
  FROM m JOIN clean c ON c.user_id = m.user_id
  WHERE c.category IS NOT NULL AND c.event_timestamp < m.sent_at GROUP BY 1, 2)
, favourite AS (
  SELECT message_id, category FROM scored
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY score DESC, category) <= 3)
, labelled AS (
  SELECT m.offer_pct, m.converted, CASE WHEN k.message_id IS NULL THEN NULL
    WHEN k.category <> '' AND EXISTS (SELECT 1 FROM favourite f WHERE f.message_id = m.message_id AND f.category = k.category)
    THEN 'High_Discount' ELSE 'Standard_Reminder' END AS campaign_type
  FROM m LEFT JOIN cart k ON k.message_id = m.message_id)
SELECT campaign_type, offer_pct, count(*) AS messages, count(*) FILTER (WHERE converted = 1) AS conversions,
  count(*) FILTER (WHERE converted = 1) / count(*) AS rate
FROM labelled GROUP BY 1, 2
"""

PAIR_RECOMMENDATIONS_SQL = """
, p AS (SELECT * FROM clean WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL)
, old AS (SELECT DISTINCT session_id, item_id FROM p WHERE event_timestamp < TIMESTAMP '2025-10-25')
, new AS (SELECT DISTINCT session_id, item_id FROM p WHERE event_timestamp >= TIMESTAMP '2025-10-25')
, trial AS (SELECT session_id, item_id FROM new QUALIFY count(*) OVER (PARTITION BY session_id) > 1)
, pair AS (
  SELECT a.item_id, b.item_id AS other, count(*) AS n
  FROM old a JOIN old b ON a.session_id = b.session_id AND a.item_id <> b.item_id GROUP BY 1, 2)
, seller AS (SELECT item_id AS other, count(*) AS n FROM old GROUP BY 1)
, named AS (
  SELECT 'also_bought' AS method, item_id, other FROM pair
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other) <= 5
  UNION ALL
  SELECT 'best_sellers', t.item_id, s.other FROM (SELECT DISTINCT item_id FROM trial) t JOIN seller s ON s.other <> t.item_id
  QUALIFY row_number() OVER (PARTITION BY t.item_id ORDER BY s.n DESC, s.other) <= 5)
, hit AS (
  SELECT DISTINCT n.method, t.session_id, t.item_id
  FROM trial t JOIN named n ON n.item_id = t.item_id JOIN new b ON b.session_id = t.session_id AND b.item_id = n.other)
SELECT method, trials, hits, CASE WHEN trials > 0 THEN hits / trials END AS rate FROM (
  SELECT method, (SELECT count(*) FROM trial) AS trials, (SELECT count(*) FROM hit WHERE hit.method = k.method) AS hits
  FROM (VALUES ('also_bought'), ('best_sellers')) k(method))
"""
