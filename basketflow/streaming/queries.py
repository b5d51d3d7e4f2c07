"""Streaming queries and their exactly-once commit functions.

Each ``start_*`` function takes a streaming DataFrame of raw events (or of
decision requests), a :class:`TableStore` for the results and a checkpoint
folder, and returns the started :class:`StreamingQuery`. Results are
committed in ``foreachBatch`` under the batch id, so replaying a batch is a
no-op and a restart from the checkpoint neither loses nor repeats rows. A batch
writes only its own rows, also for tables by key: readers take the newest row of
each key, or add up the counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketflow import schemas
from basketflow.operators import affinity, baskets, carts, cleaning
from basketflow.operators.catalog import earliest
from basketflow.sources.tables import TableStore

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("score", T.LongType(), True),
    ]
)
BASKET_SCHEMA = T.StructType(
    [T.StructField("session_id", T.StringType(), True), T.StructField("item_id", T.StringType(), True)]
)
EVENT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType(), True), T.StructField("count", T.LongType(), True)]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
    ]
)
ABANDONED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("event_timestamp", T.TimestampType(), True),
    ]
)
STREAM_CAMPAIGNS_SCHEMA = T.StructType(ABANDONED_SCHEMA.fields + [T.StructField("campaign_type", T.StringType(), True)])
DECISIONS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("item_category", T.StringType(), True),
        T.StructField("item_brand", T.StringType(), True),
        T.StructField("user_top_categories", T.ArrayType(T.StringType(), True), True),
        T.StructField("campaign_type", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

FOLD_EVERY = 64  # batches after which the newest rows of a keyed table are brought together

# Stored table names of the streaming results.
CLEAN = "stream/clean_logs"
REJECTS = "stream/cleaning_rejects"
EVENT_COUNTS = "stream/event_counts"
SCORES = "stream/category_scores"
PROFILES = "stream/user_profiles"
CATALOG = "stream/product_catalog"
BASKETS = "stream/baskets"
PAIRS = "stream/item_pairs"
HOURLY = "stream/hourly_counts"
CAMPAIGNS = "stream/campaigns"
DECISIONS = "stream/decisions"


def _key(batch_id: int) -> str:
    return f"{batch_id:020d}"


def _start(writer, checkpoint: str, trigger: Mapping | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _put(store: TableStore, name: str, batch_id: int, updates: DataFrame, keys: list[str], schema: T.StructType) -> None:
    """Let the rows of ``updates`` replace those of ``name`` with the same keys, as of this batch.

    Only the new rows are written. Every FOLD_EVERY batches the newest rows are
    brought together, so that a reader never has many batches to go through.
    """
    store.append_batch(updates.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias("_batch")), f"{name}/updates", _key(batch_id))
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        store.write(current(store, name, keys, schema, batch_id), f"{name}/whole", version=batch_id)


def current(store: TableStore, name: str, keys: list[str], schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The newest row of each key, as of a batch or of the last one."""
    wholes = [(v, path) for v, path in store.versions(f"{name}/whole") if batch_id is None or v < batch_id]
    upto = None if batch_id is None else _key(batch_id + 1)
    updates = store.read_batches(f"{name}/updates", T.StructType([*schema, T.StructField("_batch", T.LongType())]), upto)
    values = [c for c in schema.fieldNames() if c not in keys]
    if wholes:
        whole = store.read_version(f"{name}/whole", wholes[-1][0], schema).withColumn("_batch", F.lit(wholes[-1][0]).cast("long"))
        updates = whole.unionByName(updates.where(F.col("_batch") > wholes[-1][0]))
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return newest.select(*keys, "_row.*").select(*schema.fieldNames())


def current_profiles(store: TableStore) -> DataFrame:
    return current(store, PROFILES, ["user_id"], schemas.USER_PROFILES_SCHEMA)


def current_catalog(store: TableStore) -> DataFrame:
    return current(store, CATALOG, ["item_id"], schemas.PRODUCT_CATALOG_SCHEMA)


def current_pairs(store: TableStore) -> DataFrame:
    """Pair counts, added up over all batches."""
    increments = store.read_batches(PAIRS, schemas.ITEM_PAIRS_SCHEMA)
    return increments.groupBy("item_1", "item_2").agg(F.sum("pair_count").alias("pair_count"))


# -- clean events -------------------------------------------------------------

def start_clean_logs(raw: DataFrame, store: TableStore, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Append the clean rows and the rejected rows of every micro-batch, exactly once.

    Both read the arrived files, which are far smaller than their rows held in memory.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(cleaning.cleaning_rejects(batch), REJECTS, _key(batch_id))
        store.append_batch(cleaning.clean_logs(batch), CLEAN, _key(batch_id))

    return _start(raw.writeStream.foreachBatch(commit), checkpoint, trigger)


def start_event_counts(raw: DataFrame, store: TableStore, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Running clean-event counts per type (complete output, one small version per batch)."""
    counts = reports_counts(cleaning.clean_logs(raw))

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, EVENT_COUNTS, version=batch_id)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(commit), checkpoint, trigger)


def reports_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


# -- profiles and catalog -------------------------------------------------------

def start_user_profiles(
    raw: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: Mapping | None = None,
    n: int = 3,
    weights: Mapping[str, int] = schemas.DEFAULT_WEIGHTS,
) -> StreamingQuery:
    """Keep (user, category) scores in the state store; refresh the touched users' top n."""
    scores = affinity.interest_scores(cleaning.clean_logs(raw), "category", weights)

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _put(store, SCORES, batch_id, batch, ["user_id", "category"], SCORES_SCHEMA)
        touched = batch.select("user_id").distinct()
        scores = current(store, SCORES, ["user_id", "category"], SCORES_SCHEMA, batch_id).join(touched, "user_id", "left_semi")
        fresh = affinity.profiles_from_scores(scores, "category", n, "top_categories")
        _put(store, PROFILES, batch_id, fresh, ["user_id"], schemas.USER_PROFILES_SCHEMA)
        batch.unpersist()

    return _start(scores.writeStream.outputMode("update").foreachBatch(commit), checkpoint, trigger)


def start_catalog(raw: DataFrame, store: TableStore, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep each item's earliest category and earliest brand in state; replace changed items."""
    picked = (
        cleaning.clean_logs(raw)
        .where(F.col("category").isNotNull())
        .groupBy("item_id")
        .agg(
            F.min(earliest("category")).getField("v").alias("category"),
            F.min(F.when(F.col("brand").isNotNull(), earliest("brand"))).getField("v").alias("brand"),
        )
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        _put(store, CATALOG, batch_id, batch, ["item_id"], schemas.PRODUCT_CATALOG_SCHEMA)

    return _start(picked.writeStream.outputMode("update").foreachBatch(commit), checkpoint, trigger)


# -- pairs ----------------------------------------------------------------------

def start_item_pairs(raw: DataFrame, store: TableStore, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Count pairs incrementally from basket items seen for the first time.

    The state store deduplicates (session, item) purchases however late they
    arrive. Each batch pairs its new items with the stored basket items of the
    same sessions (and with each other), appends those counts to the stored
    ones, which readers add up, then appends the new basket items.
    """
    fresh = (
        cleaning.clean_logs(raw)
        .where(F.col("event_type") == "purchase")
        .select("session_id", "item_id")
        .dropDuplicates(["session_id", "item_id"])
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        batch = batch.persist()
        old = store.read_batches(BASKETS, BASKET_SCHEMA, before=key)
        touched = batch.select("session_id").distinct()
        rows = (
            old.join(touched, "session_id", "left_semi")
            .withColumn("is_new", F.lit(False))
            .unionByName(batch.withColumn("is_new", F.lit(True)))
        )
        increments = (
            baskets.basket_pairs(rows, carry="is_new")
            .where(F.col("is_new_1") | F.col("is_new_2"))
            .groupBy("item_1", "item_2")
            .agg(F.count(F.lit(1)).alias("pair_count"))
        )
        store.append_batch(increments, PAIRS, key)
        store.append_batch(batch, BASKETS, key)
        batch.unpersist()

    return _start(fresh.writeStream.outputMode("append").foreachBatch(commit), checkpoint, trigger)


# -- event-time queries ---------------------------------------------------------

def start_hourly_counts(
    raw: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: Mapping | None = None,
    lateness: str = "72 hours",
) -> StreamingQuery:
    """Event counts per UTC hour and type, emitted once an hour is closed.

    An hour closes when the watermark (latest event time minus ``lateness``)
    passes its end; rows arriving later than that are not counted.
    """
    rows = cleaning.clean_logs(raw).where(F.col("event_timestamp").isNotNull()).withWatermark("event_timestamp", lateness)
    counts = rows.groupBy(F.window("event_timestamp", "1 hour"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    out = counts.select(F.col("window.start").alias("hour_start"), "event_type", "events")

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch, HOURLY, _key(batch_id))

    return _start(out.writeStream.outputMode("append").foreachBatch(commit), checkpoint, trigger)


def start_abandoned_carts(
    raw: DataFrame,
    profiles: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: Mapping | None = None,
    abandon_after_minutes: int = 60,
    lateness: str = "72 hours",
) -> StreamingQuery:
    """Emit a campaign for a cart once it has gone unbought for a while in event time.

    Cart and purchase events of one user, session and item belong together while
    less than ``abandon_after_minutes`` lie between them. Once the watermark has
    passed the last one by that time, the group is closed: it is emitted with its
    earliest cart if it holds no purchase, and forgotten either way. Events that
    arrive for a closed group are late and are not counted, so a repeated row
    doesn't emit its cart again.
    """
    rows = (
        cleaning.clean_logs(raw)
        .where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin("cart", "purchase"))
        .select("user_id", "session_id", "item_id", "event_type", "category", "event_timestamp")
        .withWatermark("event_timestamp", lateness)
    )
    carted = (F.col("event_type") == "cart") & F.col("category").isNotNull()
    groups = rows.groupBy("user_id", "session_id", "item_id", F.session_window("event_timestamp", f"{abandon_after_minutes} minutes")).agg(
        F.min(F.when(carted, F.struct("event_timestamp", "category"))).alias("cart"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    emitted = groups.where(F.col("cart").isNotNull() & (F.col("purchases") == 0)).select(
        "user_id", "session_id", "item_id", F.col("cart.category").alias("category"), F.col("cart.event_timestamp").alias("event_timestamp")
    )
    labelled = carts.label_carts(emitted, profiles)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch.select(*STREAM_CAMPAIGNS_SCHEMA.fieldNames()), CAMPAIGNS, _key(batch_id))

    return _start(labelled.writeStream.outputMode("append").foreachBatch(commit), checkpoint, trigger)


def start_recommend(
    requests: DataFrame,
    profiles: DataFrame,
    catalog: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Answer arriving decision requests against fixed profile and catalog tables."""
    answers = carts.recommend(requests, profiles, catalog)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch, DECISIONS, _key(batch_id))

    return _start(answers.writeStream.outputMode("append").foreachBatch(commit), checkpoint, trigger)
