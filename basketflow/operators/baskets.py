"""Market baskets, co-purchase pairs and what is derived from them.

A basket is the set of distinct items purchased in one session. Pairs are
formed by a salted self-join: sessions are sized first, and a large session
is split into k item buckets whose bucket pairs are joined as separate keys,
so even a bot session with thousands of items spreads its n(n-1)/2 pairs
over k(k+1)/2 tasks instead of one. Small sessions keep k = 1 and join as a
plain self-join on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of basket items per bucket when a large session is split.
BUCKET_ITEMS = 1024


def purchase_baskets(clean: DataFrame) -> DataFrame:
    """Distinct (session_id, item_id) of purchase events, any user or category."""
    return clean.where(F.col("event_type") == "purchase").select("session_id", "item_id").distinct()


def basket_pairs(baskets: DataFrame, bucket_items: int = BUCKET_ITEMS, carry: str | None = None) -> DataFrame:
    """One row per (session, item_1, item_2) with item_1 < item_2 in one basket.

    The session size comes from a map-side-combined count, so a hot session
    never gathers in one task; each basket row is then replicated to the k
    bucket cells it takes part in and joined on (session, cell).
    """
    sizes = baskets.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    k = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(bucket_items))).cast("int")
    sized = baskets.join(sizes.select("session_id", k.alias("k")), "session_id")
    bucket = F.pmod(F.xxhash64("item_id"), F.col("k")).cast("int")
    extra = [carry] if carry else []
    rows = sized.select("session_id", "item_id", "k", bucket.alias("b"), *extra)
    # Each row goes to cells (min(b, j), max(b, j)) for j in 0..k-1.
    cells = rows.select(
        "session_id",
        "item_id",
        "b",
        *extra,
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("j"),
    ).select(
        "session_id",
        "item_id",
        "b",
        *extra,
        F.least("b", "j").alias("c1"),
        F.greatest("b", "j").alias("c2"),
    )
    # Both sides are the same plan, so the shuffle of ``cells`` is computed once and reused.
    left, right = cells.alias("l"), cells.alias("r")
    joined = left.join(
        right,
        (F.col("l.session_id") == F.col("r.session_id")) & (F.col("l.c1") == F.col("r.c1")) & (F.col("l.c2") == F.col("r.c2")),
    ).select(
        F.col("l.session_id").alias("session_id"),
        F.col("l.c1").alias("c1"),
        F.col("l.c2").alias("c2"),
        F.col("l.item_id").alias("item_1"),
        F.col("l.b").alias("b1"),
        F.col("r.item_id").alias("item_2"),
        F.col("r.b").alias("b2"),
        *([F.col(f"l.{carry}").alias(f"{carry}_1"), F.col(f"r.{carry}").alias(f"{carry}_2")] if carry else []),
    )
    # On the diagonal cell both items come from the same bucket; off it, from
    # the two different buckets (same-bucket pairs belong to the diagonal).
    keep = (F.col("item_1") < F.col("item_2")) & (
        ((F.col("c1") == F.col("c2")) & (F.col("b1") == F.col("b2")))
        | ((F.col("c1") != F.col("c2")) & (F.col("b1") != F.col("b2")))
    )
    carried = [f"{carry}_1", f"{carry}_2"] if carry else []
    return joined.where(keep).select("session_id", "item_1", "item_2", *carried)


def item_pairs(clean: DataFrame, bucket_items: int = BUCKET_ITEMS) -> DataFrame:
    """Sessions in which both items of an unordered pair were purchased.

    item_1 < item_2 in binary string order; no minimum count.
    """
    pairs = basket_pairs(purchase_baskets(clean), bucket_items)
    return pairs.groupBy("item_1", "item_2").agg(F.count(F.lit(1)).alias("pair_count"))


def top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The k most frequent pairs, ties by item_1 then item_2 (a top-k report)."""
    return pairs.orderBy(F.desc("pair_count"), "item_1", "item_2").limit(k)


def top_item_pairs(pairs: DataFrame, k: int = 20) -> DataFrame:
    """Top-k pairs with their rank 1..k."""
    top = top_pairs(pairs, k)
    w = Window.orderBy(F.desc("pair_count"), "item_1", "item_2")
    return top.select(F.row_number().over(w).alias("rank"), "item_1", "item_2", "pair_count")


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair read from both sides: (item_id, other_item_id, pair_count)."""
    a = pairs.select(F.col("item_1").alias("item_id"), F.col("item_2").alias("other_item_id"), "pair_count")
    b = pairs.select(F.col("item_2").alias("item_id"), F.col("item_1").alias("other_item_id"), "pair_count")
    return a.unionByName(b)


def also_bought(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Per item, its n most frequent partners, ranked by count desc then partner id."""
    w = Window.partitionBy("item_id").orderBy(F.desc("pair_count"), "other_item_id")
    ranked = both_directions(pairs).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("item_id", "rank", "other_item_id", "pair_count")


def association_rules(clean: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Support, confidence and lift of every rule A -> B with n(A, B) >= 1."""
    baskets = purchase_baskets(clean)
    if pairs is None:
        pairs = item_pairs(clean)
    total = baskets.select(F.count_distinct("session_id")).scalar()
    item_n = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    rules = both_directions(pairs)
    na = item_n.select(F.col("item_id"), F.col("n").alias("n_a"))
    nb = item_n.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_b"))
    joined = rules.join(na, "item_id").join(nb, "other_item_id")
    both = F.col("pair_count").cast("double")
    confidence = both / F.col("n_a")
    return joined.select(
        F.col("item_id").alias("antecedent"),
        F.col("other_item_id").alias("consequent"),
        F.col("pair_count").alias("sessions_both"),
        (both / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / total)).alias("lift"),
    )


def lookup_partners(partners: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a pair table read from both sides (:func:`both_directions`) whose item is named in ``keys``."""
    return partners.join(keys.select("item_id").where(F.col("item_id").isNotNull()), "item_id", "left_semi")


PURCHASE_BASKETS_SQL = "SELECT DISTINCT session_id, item_id FROM clean WHERE event_type = 'purchase'"

# CTEs that follow ``WITH clean AS (...)``: the baskets and the full pair table.
PAIRS_CTES = f"""
, baskets AS ({PURCHASE_BASKETS_SQL})
, pairs AS (
  SELECT a.item_id AS item_1, b.item_id AS item_2, count(*) AS pair_count
  FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.item_id < b.item_id
  GROUP BY 1, 2)
"""

ITEM_PAIRS_SQL = PAIRS_CTES + "SELECT item_1, item_2, pair_count FROM pairs"

TOP_ITEM_PAIRS_SQL = f"""
{PAIRS_CTES}
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, item_1, item_2) AS INTEGER) AS rank, item_1, item_2, pair_count
FROM pairs ORDER BY pair_count DESC, item_1, item_2 LIMIT 20
"""

ALSO_BOUGHT_TOP5_SQL = f"""
{PAIRS_CTES}
, both_ways AS (
  SELECT item_1 AS item_id, item_2 AS other_item_id, pair_count FROM pairs
  UNION ALL SELECT item_2, item_1, pair_count FROM pairs)
SELECT item_id, rank, other_item_id, pair_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY pair_count DESC, other_item_id) AS INTEGER) AS rank
  FROM both_ways) WHERE rank <= 5
"""

ITEM_ASSOCIATION_RULES_SQL = f"""
{PAIRS_CTES}
, both_ways AS (
  SELECT item_1 AS a, item_2 AS b, pair_count FROM pairs
  UNION ALL SELECT item_2, item_1, pair_count FROM pairs)
, n AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY 1)
, t AS (SELECT count(DISTINCT session_id) AS total FROM baskets)
SELECT a AS antecedent, b AS consequent, pair_count AS sessions_both,
       pair_count / total AS support, pair_count / na.n AS confidence,
       (pair_count / na.n) / (nb.n / total) AS lift
FROM both_ways JOIN n na ON na.item_id = a JOIN n nb ON nb.item_id = b, t
"""

PAIR_LOOKUP_SQL = f"""
{PAIRS_CTES}
, both_ways AS (
  SELECT item_1 AS item_id, item_2 AS other_item_id, pair_count FROM pairs
  UNION ALL SELECT item_2, item_1, pair_count FROM pairs)
SELECT * FROM both_ways WHERE item_id IN (SELECT item_id FROM decision_requests WHERE item_id IS NOT NULL)
"""
