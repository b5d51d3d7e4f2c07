"""Learned scores and choices: conversion, purchase propensity, offers,
collaborative-filtering recommendations and user segments.

Features are built with DataFrame aggregations before any model sees them.
History features are as-of joins against small per-(key, day) or
per-(key, hour) aggregates, so a heavy account or a bot session contributes
at most one row per day or hour to any join, never its raw events. Models are
Spark ML estimators trained on executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.scoring import event_weight
from basketflow.operators.carts import abandoned_carts
from basketflow.operators.reports import utc_date

SEED = 42


def _is(t: str):
    return F.col("event_type") == t


def _constant_if_unlearnable(train: DataFrame, rows: DataFrame, key: str, out: str) -> DataFrame | None:
    """When the training rows hold fewer than two label values no classifier can
    be fitted; every row then gets the training base rate (0.5 without rows)."""
    n, classes, rate = train.agg(F.count(F.lit(1)), F.count_distinct("label"), F.avg("label")).first()
    if classes >= 2:
        return None
    return rows.select(key, F.lit(float(rate) if n else 0.5).alias(out))


def _daily(clean: DataFrame, key: str) -> DataFrame:
    """Per (key, UTC day): event counts by type and purchase value."""
    return (
        clean.where(F.col("event_timestamp").isNotNull())
        .groupBy(key, utc_date("event_timestamp").alias("day"))
        .agg(
            F.count_if(_is("view")).alias("views"),
            F.count_if(_is("cart")).alias("carts"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.coalesce(F.sum(F.when(_is("purchase"), F.col("price"))), F.lit(0.0)).alias("spend"),
        )
    )


def _history(messages: DataFrame, daily: DataFrame, key: str, prefix: str) -> DataFrame:
    """Sums of a key's daily aggregates over the days before each message's day."""
    j = messages.select("message_id", key, "msg_day").join(daily, key).where(F.col("day") < F.col("msg_day"))
    return j.groupBy("message_id").agg(
        *[F.sum(c).alias(f"{prefix}_{c}") for c in ("views", "carts", "purchases", "spend")]
    )


def _signed_log(c: str):
    """Logarithm of 1 + the size of a value, with the value's sign: prices, and so their sums, may be negative."""
    return F.signum(c) * F.log1p(F.abs(c))


def conversion_features(outcomes: DataFrame, clean: DataFrame) -> DataFrame:
    """One feature row per distinct message, using only events before its day."""
    msgs = outcomes.dropDuplicates(["message_id"]).withColumn("msg_day", utc_date("sent_at"))
    user_hist = _history(msgs, _daily(clean, "user_id"), "user_id", "u")
    item_hist = _history(msgs, _daily(clean, "item_id"), "item_id", "i")
    feats = msgs.join(user_hist, "message_id", "left").join(item_hist, "message_id", "left").fillna(0)
    return feats.select(
        "message_id",
        "channel",
        F.col("offer_pct").cast("double").alias("offer"),
        F.col("converted").cast("double").alias("label"),
        (F.col("message_id") % 5 == 0).alias("is_eval"),
        *[_signed_log(f"u_{c}").alias(f"lu_{c}") for c in ("views", "carts", "purchases", "spend")],
        *[_signed_log(f"i_{c}").alias(f"li_{c}") for c in ("views", "carts", "purchases", "spend")],
        ((F.col("u_purchases") + 1) / (F.col("u_carts") + 2)).alias("u_buy_rate"),
        ((F.col("i_purchases") + 1) / (F.col("i_carts") + 2)).alias("i_buy_rate"),
    )


def recovery_conversion_model(outcomes: DataFrame, clean: DataFrame) -> DataFrame:
    """p_convert for every distinct message; trained on messages whose id is not divisible by 5."""
    feats = conversion_features(outcomes, clean)
    numeric = [c for c in feats.columns if c.startswith(("lu_", "li_", "u_", "i_"))] + ["offer"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["channel_ix", "offer_ix"], outputCols=["channel_oh", "offer_oh"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["channel_oh", "offer_oh"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30),
        ]
    )
    # Iterative training re-reads its input every pass: cut the lineage first.
    feats = feats.withColumn("offer_ix", F.col("offer")).checkpoint()
    train = feats.where(~F.col("is_eval"))
    fallback = _constant_if_unlearnable(train, feats, "message_id", "p_convert")
    if fallback is not None:
        return fallback
    model = pipe.fit(train)
    scored = model.transform(feats)
    return scored.select("message_id", vector_to_array("probability")[1].alias("p_convert"))


# -- purchase propensity ------------------------------------------------------------

PROPENSITY_SPLIT = "2025-10-25T00:00:00Z"


# Named traffic sources; any other referrer is a URL or unknown text.
REFERRER_SOURCES = ("search", "direct", "email", "social", "ads", "affiliate")


def _referrer_kind():
    r = F.lower(F.trim(F.col("referrer")))
    return (
        F.when(r.isin(*REFERRER_SOURCES), r)
        .when(r.startswith("http"), F.lit("url"))
        .when(r.isNotNull(), F.lit("other"))
    )


def session_features(clean: DataFrame) -> DataFrame:
    """Per session with a view or cart: features of its view and cart rows, label and split."""
    browse = clean.where(_is("view") | _is("cart"))
    ts = F.col("event_timestamp")
    feats = browse.groupBy("session_id").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("cart")).alias("carts"),
        # Sets rather than distinct counts, which would repeat every row once for each of them.
        F.size(F.collect_set("item_id")).alias("items"),
        F.size(F.collect_set("category")).alias("categories"),
        F.coalesce(F.sum(F.when(_is("cart"), F.col("price"))), F.lit(0.0)).alias("cart_value"),
        F.coalesce(F.avg("price"), F.lit(0.0)).alias("mean_price"),
        F.coalesce(F.max(ts).cast("double") - F.min(ts).cast("double"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.hour(F.min(ts)), F.lit(-1)).cast("double").alias("start_hour"),
        F.size(F.collect_set("user_id")).alias("users"),
        F.mode("device", deterministic=True).alias("device"),
        F.mode("user_tier", deterministic=True).alias("tier"),
        F.mode(_referrer_kind(), deterministic=True).alias("referrer"),
    )
    label = clean.groupBy("session_id").agg(
        F.max(_is("purchase").cast("double")).alias("label"), F.min(ts).alias("started_at")
    )
    return feats.join(label, "session_id").withColumn(
        "is_eval", F.coalesce(F.col("started_at") >= F.to_timestamp(F.lit(PROPENSITY_SPLIT)), F.lit(False))
    )


def purchase_propensity(clean: DataFrame) -> DataFrame:
    feats = session_features(clean)
    for c in ("device", "tier", "referrer"):
        feats = feats.withColumn(c, F.coalesce(F.col(c), F.lit("(none)")))
    numeric = ["views", "carts", "items", "categories", "cart_value", "mean_price", "duration", "start_hour", "users"]
    feats = feats.select(
        "session_id", "label", "is_eval", "device", "tier", "referrer", *[F.col(c).cast("double") for c in numeric]
    ).checkpoint()
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["device", "tier", "referrer"], outputCols=["d_ix", "t_ix", "r_ix"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["d_ix", "t_ix", "r_ix"], outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=SEED, maxBins=64),
        ]
    )
    train = feats.where(~F.col("is_eval"))
    fallback = _constant_if_unlearnable(train, feats, "session_id", "p_purchase")
    if fallback is not None:
        return fallback
    model = pipe.fit(train)
    return model.transform(feats).select("session_id", vector_to_array("probability")[1].alias("p_purchase"))


# -- offer choice ---------------------------------------------------------------------

def offer_uplift_choice(clean: DataFrame, outcomes: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Per abandoned cart, the offer with the highest expected value: recovery rate * (1 - offer / 100) * price.

    The rate is that of the cart's category for the offer in the randomised
    test. With few messages it is drawn towards the offer's rate over all
    categories, and that towards the overall rate. A cart without a positive
    price gets an offer too, but no expected value.
    """
    known = clean.where(_is("cart")).groupBy("user_id", "session_id", "item_id").agg(F.min("category").alias("category"))
    msgs = outcomes.where(F.col("offer_pct").isNotNull()).dropDuplicates(["message_id"])
    msgs = msgs.join(known, ["user_id", "session_id", "item_id"], "left").groupBy("category", "offer_pct").agg(
        F.sum("converted").alias("won"), F.count(F.lit(1)).alias("sent")
    ).checkpoint()
    overall = msgs.select(F.sum("won") / F.sum("sent")).scalar()
    offers = msgs.groupBy("offer_pct").agg(
        ((F.sum("won") + prior_weight * overall) / (F.sum("sent") + prior_weight)).alias("rate")
    )
    offers = offers.agg(F.collect_list(F.struct("offer_pct", "rate"))).scalar()  # the arms of the test
    own = msgs.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("offer_pct", F.struct("won", "sent")))).alias("own")
    )

    def option(offer):
        seen = F.coalesce(F.col("own"), F.create_map().cast("map<int,struct<won:bigint,sent:bigint>>"))[offer["offer_pct"]]
        won, sent = (F.coalesce(seen[c], F.lit(0)) for c in ("won", "sent"))
        rate = (won + prior_weight * offer["rate"]) / (sent + prior_weight)
        return F.struct(
            (rate * (1 - offer["offer_pct"] / 100)).alias("value"), (-offer["offer_pct"]).alias("smaller_first"),
            offer["offer_pct"].alias("offer_pct"), rate.alias("rate"),
        )

    carts = abandoned_carts(clean).join(own, "category", "left").withColumn("offers", offers)
    carts = carts.withColumn("best", F.array_max(F.transform("offers", option)))
    return carts.select(
        "user_id", "session_id", "item_id", "category", "cart_price",
        F.col("best.offer_pct").cast("int").alias("offer_pct"), F.col("best.rate").alias("recovery_rate"),
        F.when(F.col("cart_price") > 0, F.col("best.value") * F.col("cart_price")).alias("expected_value"),
    )


# -- collaborative filtering ----------------------------------------------------

def _dense_ids(keys: DataFrame, col: str, out: str) -> DataFrame:
    """Dense integer ids 0..n-1 for the distinct keys, computed on executors.

    Keys are numbered within each partition of the distinct set; each
    partition's offset is the running total of the partition sizes, a table
    with one row per partition.
    """
    distinct = keys.select(col).distinct().withColumn("_pid", F.spark_partition_id())
    numbered = distinct.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(col)))
    sizes = distinct.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        col, (F.col("_offset") + F.col("_rn") - 1).cast("int").alias(out)
    )


def recommended(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """u, i and score of so many best items for each user that k are left when those the user bought are taken out.

    Users (u, bought) are grouped by the power of two of what they bought, so
    nobody gets more than k plus twice as many items as they bought.
    """
    users = users.withColumn("_size", F.ceil(F.log2(F.col("bought") + 1)).cast("int")).checkpoint()
    parts = []
    for (size,) in sorted(users.select("_size").distinct().collect()):  # one row a power of two
        group = users.where(F.col("_size") == size).select("u")
        parts.append(model.recommendForUserSubset(group, k + 2**size - 1).select("u", F.explode("recommendations").alias("r")))
    return reduce(DataFrame.unionByName, parts).select("u", F.col("r.i").alias("i"), F.col("r.rating").cast("double").alias("score"))


def implicit_item_recommendations(clean: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10) -> DataFrame:
    """Top-k items per user by implicit-feedback ALS over weighted interactions.

    Confidence is the weighted event count (view 1, cart 3, purchase 5) per
    (user, item); items the user already purchased are not recommended.
    """
    # Stored once, so that the log is read once, and numbering again after training can't give other numbers.
    inter = clean.groupBy("user_id", "item_id").agg(
        F.sum(event_weight("event_type")).cast("float").alias("strength"), F.max(_is("purchase")).alias("bought")
    ).checkpoint()
    users = _dense_ids(inter, "user_id", "u").checkpoint()
    items = _dense_ids(inter, "item_id", "i").checkpoint()
    data = inter.join(users, "user_id").join(items, "item_id").select("u", "i", "strength").checkpoint()
    if data.isEmpty():
        return clean.sparkSession.createDataFrame([], "user_id string, rank int, item_id string, score double")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=max_iter,
        regParam=0.05, alpha=1.0, seed=SEED, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(data)
    bought = inter.where("bought").select("user_id", "item_id")
    recs = recommended(model, bought.join(users, "user_id", "right").groupBy("u").agg(F.count("item_id").alias("bought")), k)
    named = recs.join(users, "u").join(items, "i").join(bought, ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (
        named.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "item_id", "score")
    )


# -- segments ----------------------------------------------------------------------------

def user_segments(scores: DataFrame, k: int = 5, slots: int = 64) -> DataFrame:
    """K-means segments of users by the share of their interest score per category and their total score.

    Every category counts, however rare: it is hashed to one of `slots`
    shares, so that the features stay few whatever the log holds.
    """
    slot = F.pmod(F.xxhash64("category"), F.lit(slots))
    per_user = scores.groupBy("user_id").agg(
        F.sum("score").alias("total"),
        *[F.sum(F.when(slot == i, F.col("score")).otherwise(0)).alias(f"c{i}") for i in range(slots)],
        F.max_by("category", F.struct("score", F.col("category"))).alias("top_category"),
    )
    shares = [(F.col(f"c{i}") / F.col("total")).alias(f"s{i}") for i in range(slots)]
    feats = per_user.select("user_id", "total", "top_category", *shares, F.log1p("total").alias("log_total")).checkpoint()
    inputs = [f"s{i}" for i in range(slots)] + ["log_total"]
    users = feats.count()
    if users == 0:
        return feats.select("user_id", F.lit(0).alias("segment"), F.col("total").cast("long").alias("total_score"), "top_category")
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=min(k, users), seed=SEED, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "user_id", F.col("segment").cast("int"), F.col("total").cast("long").alias("total_score"), "top_category"
    )
