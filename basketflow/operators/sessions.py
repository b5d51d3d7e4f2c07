"""Visits derived from event time: a new visit after 30 minutes of inactivity.

Events are first grouped into time slots as long as the allowed gap. Two events
of one slot are never further apart than the gap, so a visit is a run of whole
slots and only the slots' summaries are ordered per user. Their number is
bounded by the time the log covers, so an account that holds a large share of
the log costs no more to order than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def inactivity_sessions(clean: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    gap = gap_seconds * 1000000
    micros = F.unix_micros("event_timestamp")
    slots = (
        clean.where(F.col("event_timestamp").isNotNull())
        .groupBy("user_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot"))
        .agg(
            F.min(micros).alias("first_us"),
            F.max(micros).alias("last_us"),
            F.count(F.lit(1)).alias("events"),
            F.collect_set("session_id").alias("session_ids"),
        )
    )
    by_time = Window.partitionBy("user_id").orderBy("first_us")
    previous = F.lag("last_us").over(by_time)
    starts = slots.withColumn("starts", (previous.isNull() | (F.col("first_us") - previous > gap)).cast("int"))
    return (
        starts.withColumn("visit_no", F.sum("starts").over(by_time).cast("int"))
        .groupBy("user_id", "visit_no")
        .agg(
            F.timestamp_micros(F.min("first_us")).alias("started_at"),
            F.timestamp_micros(F.max("last_us")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("session_ids")))).alias("session_ids"),
        )
    )


INACTIVITY_SESSIONS_SQL = """
, ev AS (
  SELECT user_id, session_id, event_timestamp AS ts,
    CASE WHEN lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) IS NULL
      OR event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) > INTERVAL 30 MINUTE
      THEN 1 ELSE 0 END AS start
  FROM clean WHERE event_timestamp IS NOT NULL)
, numbered AS (
  SELECT *, CAST(sum(start) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS INTEGER) AS visit_no FROM ev)
SELECT user_id, visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
  list_sort(list(DISTINCT session_id)) AS session_ids
FROM numbered GROUP BY 1, 2
"""
