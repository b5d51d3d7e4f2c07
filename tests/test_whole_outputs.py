"""Jobs cover every row and every file, and keep out of each other's stored tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import graph, models
from basketflow.plans import ingest
from basketflow.sources import inputs
from basketflow.sources.tables import TableStore


@pytest.fixture
def folder_tables(tmp_path, sf_small):
    """The input tables as folders of three part files each."""
    for name in ("raw_events", "decision_requests", "incoming_lines"):
        table, folder = pq.read_table(f"{sf_small}/{name}.parquet"), tmp_path / f"{name}.parquet"
        folder.mkdir()
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), folder / f"part-{i:05d}.parquet")
    return str(tmp_path)


def test_stopped_ingest_is_completed_once(spark, sf_small, tmp_path, monkeypatch):
    store, lines = TableStore(spark, str(tmp_path / "s")), inputs.incoming_lines(spark, sf_small)
    append = TableStore.append_batch

    def stop_before_records(self, df, name, batch):
        if name == ingest.APPENDED:
            raise RuntimeError("stopped")
        return append(self, df, name, batch)

    monkeypatch.setattr(TableStore, "append_batch", stop_before_records)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.ingest(store, lines)
    monkeypatch.undo()
    rejected = store.read_batches(ingest.QUARANTINE, ingest.QUARANTINE_SCHEMA)
    counts = []
    for _ in range(2):
        counts.append((ingest.ingest(store, lines).count(), store.read_batches(ingest.QUARANTINE, ingest.QUARANTINE_SCHEMA).count()))
    assert counts[0] == counts[1] and counts[0][0] > 0 and counts[0][1] == rejected.count() > 0


def test_offers_follow_the_response_of_each_category(spark):
    rows, sent = [], []
    for k in range(800):  # made-up test: buyers of Toys take any offer, buyers of Books only the highest discount
        category, offer = ("Toys", "Books")[k % 2], (0, 20)[k // 2 % 2]
        rows.append((f"s{k}", f"u{k}", "cart", f"i{k}", None if k % 10 == 0 else 10.0, category))
        sent.append((k, f"u{k}", f"s{k}", f"i{k}", offer, int(category == "Toys" or offer == 20)))
    clean = spark.createDataFrame(rows, "session_id string, user_id string, event_type string, item_id string, price double, category string")
    clean = clean.select(*[F.col(f.name) if f.name in clean.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_SCHEMA])
    outcomes = spark.createDataFrame(sent, "message_id long, user_id string, session_id string, item_id string, offer_pct int, converted int")
    chosen = models.offer_uplift_choice(clean, outcomes)
    assert {tuple(r) for r in chosen.select("category", "offer_pct").distinct().collect()} == {("Toys", 0), ("Books", 20)}
    assert chosen.count() == 800 and chosen.where("expected_value is null").count() == 80


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = graph.component_labels(chain.unionByName(spark.createDataFrame([(900, 901), (902, 901), (7, 7)], "src long, dst long")))
    assert {(r.node, r.label) for r in labels.collect()} == {(i, 0) for i in range(301)} | {(i, 900) for i in (900, 901, 902)}


def test_recommendations_read_the_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    # Made-up interactions.
    rows = [(None, "s", f"u{k % 7}", ("view", "purchase")[k % 5 == 0], f"i{k % 11}", *[None] * 8) for k in range(60)]
    clean = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), schemas.CLEAN_SCHEMA)
    assert models.implicit_item_recommendations(clean, k=2, rank=2, max_iter=1).count() > 0
    assert read.value == len(rows)
