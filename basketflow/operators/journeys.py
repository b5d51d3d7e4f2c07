"""What happens before a purchase: category paths, and the time a cart stays unbought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.sources.tables import shared_dir

MIN_SHARE = 0.02  # of the buying sessions that must follow a path
PATH_COLUMNS = ("event_timestamp", "session_id", "event_type", "category")  # of the clean events


def category_paths(clean: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Ordered category paths to a purchase that at least min_share of the buying sessions follow, two at least.

    A session follows a path if it has events in these categories, each later
    than the one before, the last a purchase; other events may lie between.

    Paths grow from their purchase backwards. Of every path that a session
    follows, only the latest time at which its first event can lie is kept, as
    that leaves the most room for what comes before. A path is frequent only if
    it is so without its first category, so a step extends frequent paths alone.
    """
    shared_dir(clean.sparkSession)
    events = clean.where(F.col("event_timestamp").isNotNull() & F.col("category").isNotNull())
    buys = events.where("event_type = 'purchase'").groupBy("session_id", "category").agg(F.max("event_timestamp").alias("at"))
    buys = buys.checkpoint()
    buyers = buys.select("session_id").distinct().checkpoint()
    sessions = buyers.count()
    least = max(2, -(-sessions * round(min_share * 1_000_000) // 1_000_000))
    times = (
        events.join(buyers, "session_id", "left_semi").groupBy("session_id", "category")
        .agg(F.array_sort(F.collect_set("event_timestamp")).alias("times")).checkpoint()
    )
    followed = buys.select("session_id", F.array("category").alias("path"), "at")
    levels = []
    while True:
        frequent = followed.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least).checkpoint()
        if frequent.isEmpty():
            break
        levels.append(frequent)
        # However many sessions there are, few paths are followed by a share of them: no need to deal sessions out by path.
        followed = followed.join(F.broadcast(frequent), "path", "left_semi")
        before = F.array_max(F.filter("times", lambda t: t < F.col("at")))
        longer = followed.join(times, "session_id").select(
            "session_id", F.concat(F.array("category"), "path").alias("path"), before.alias("at")
        )
        followed = longer.where(F.col("at").isNotNull()).checkpoint()
    found = reduce(DataFrame.unionByName, levels, clean.sparkSession.createDataFrame([], "path array<string>, sessions bigint"))
    return found.select("path", F.size("path").alias("length"), "sessions", (F.col("sessions") / sessions).alias("share"))


def cart_to_purchase_time(clean: DataFrame) -> DataFrame:
    """Share of carted items still unbought after so many minutes, per category (Kaplan-Meier estimate).

    A case is an item that a user carted, from its first cart event with a
    category on. It ends with the user's next purchase of the item. Without one
    it is open: it counts among those at risk up to the end of the log, but not
    as bought. Cases shrink to counts per minute before they are put in order.
    """
    keys = ["user_id", "item_id"]
    timed = clean.where(F.col("event_timestamp").isNotNull())
    end = timed.agg(F.max("event_timestamp").alias("end"))
    carted = timed.where((F.col("event_type") == "cart") & F.col("category").isNotNull())
    starts = carted.groupBy(*keys).agg(F.min(F.struct("event_timestamp", "category")).alias("start"))
    buys = timed.where("event_type = 'purchase'").groupBy(*keys).agg(F.array_sort(F.collect_set("event_timestamp")).alias("buys"))
    bought_at = F.array_min(F.filter("buys", lambda t: t >= F.col("start.event_timestamp")))
    ended = starts.join(buys, keys, "left").withColumn("bought_at", bought_at)
    last = F.lit(end.scalar()).cast("timestamp")
    micros = F.unix_micros(F.coalesce("bought_at", last)) - F.unix_micros("start.event_timestamp")
    cases = ended.select(F.col("start.category").alias("category"), F.floor(micros / 60_000_000).alias("minutes"), "bought_at")
    counts = cases.groupBy("category", "minutes").agg(F.count(F.lit(1)).alias("cases"), F.count("bought_at").alias("bought"))
    onwards = Window.partitionBy("category").orderBy(F.desc("minutes"))
    so_far = Window.partitionBy("category").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.withColumn("at_risk", F.sum("cases").over(onwards)).where("bought > 0")
    share = F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far)
    return risk.select("category", "minutes", "at_risk", "bought", share.alias("unbought_share"))


CART_TO_PURCHASE_TIME_SQL = """
, timed AS (SELECT * FROM clean WHERE event_timestamp IS NOT NULL)
, starts AS (
  SELECT user_id, item_id, min((event_timestamp, category)) AS s
  FROM timed WHERE event_type = 'cart' AND category IS NOT NULL GROUP BY 1, 2)
, ends AS (
  SELECT s.user_id, s.item_id, any_value(s.s[2]) AS category, any_value(s.s[1]) AS started, min(p.event_timestamp) AS bought_at
  FROM starts s LEFT JOIN timed p ON p.event_type = 'purchase' AND p.user_id = s.user_id AND p.item_id = s.item_id
    AND p.event_timestamp >= s.s[1] GROUP BY 1, 2)
, cases AS (
  SELECT category, bought_at IS NOT NULL AS done,
    (epoch_us(coalesce(bought_at, (SELECT max(event_timestamp) FROM timed))) - epoch_us(started)) // 60000000 AS minutes FROM ends)
, risk AS (
  SELECT category, minutes, count(*) FILTER (done) AS bought,
    CAST(sum(count(*)) OVER (PARTITION BY category ORDER BY minutes DESC) AS BIGINT) AS at_risk FROM cases GROUP BY 1, 2)
SELECT category, minutes, at_risk, bought,
  product(1 - bought / at_risk) OVER (PARTITION BY category ORDER BY minutes) AS unbought_share
FROM risk WHERE bought > 0
"""
