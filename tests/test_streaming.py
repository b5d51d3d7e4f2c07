"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketflow import schemas
from basketflow.operators import affinity, baskets, catalog, cleaning
from basketflow.sources import inputs
from basketflow.sources.tables import TableStore
from basketflow.streaming import queries as sq
from basketflow.streaming.sources import raw_event_stream
from tests.helpers import bag


@pytest.fixture(scope="module")
def arriving(tmp_path_factory, sf_small):
    """The small raw log cut into five files that arrive one per micro-batch."""
    folder = tmp_path_factory.mktemp("arrivals")
    table = pq.read_table(f"{sf_small}/raw_events.parquet")
    step = -(-table.num_rows // 5)
    for i in range(5):
        pq.write_table(table.slice(i * step, step), folder / f"raw_events-{i:03d}.parquet")
    return str(folder)


def _run(spark, folder, start, store, ck, files):
    q = start(raw_event_stream(spark, folder, max_files_per_trigger=files), store, ck)
    q.awaitTermination()


def _batch_clean(spark, sf_small):
    return cleaning.clean_logs(inputs.raw_events(spark, sf_small))


@pytest.mark.parametrize(
    "start,read,expect",
    [
        (sq.start_clean_logs, lambda s: s.read_batches(sq.CLEAN, schemas.CLEAN_SCHEMA), lambda c: c),
        (sq.start_user_profiles, sq.current_profiles, affinity.user_profiles),
        (sq.start_item_pairs, sq.current_pairs, baskets.item_pairs),
        (sq.start_catalog, sq.current_catalog, catalog.product_catalog),
        (sq.start_event_counts, lambda s: s.read(sq.EVENT_COUNTS, sq.EVENT_COUNTS_SCHEMA),
         lambda c: c.groupBy("event_type").count()),
    ],
)
def test_restart_keeps_results_exact(spark, sf_small, arriving, tmp_path, monkeypatch, start, read, expect):
    monkeypatch.setattr(sq, "FOLD_EVERY", 2)
    store = TableStore(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "checkpoint")
    # First run: two files only (availableNow with a limit of one file per batch, stopped early).
    q = start(raw_event_stream(spark, arriving, max_files_per_trigger=1), store, ck, {"processingTime": "0 seconds"})
    for _ in range(240):
        if q.lastProgress is not None and q.lastProgress["batchId"] >= 1:
            break
        q.awaitTermination(0.5)
    q.stop()
    # Restart from the checkpoint and finish everything.
    _run(spark, arriving, start, store, ck, 1)
    assert bag(read(store).collect()) == bag(expect(_batch_clean(spark, sf_small)).collect())


def test_replayed_batch_changes_nothing(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    clean = _batch_clean(spark, sf_small)
    scores = affinity.interest_scores(clean, "category")
    store.write(scores, sq.SCORES, version=0)
    store.write(scores.limit(1), sq.SCORES, version=0)
    assert store.read(sq.SCORES, sq.SCORES_SCHEMA).count() == scores.count()


def test_a_cart_row_that_comes_again_is_not_emitted_again(spark, tmp_path):
    def deliver(number, *events):
        rows = [(f"2025-10-{time}", "s", user, kind, "i", None, None, None, '{"category":"Toys"}') for user, time, kind in events]
        columns = list(zip(*rows))
        pq.write_table(pa.table({c: pa.array(v, pa.string()) for c, v in zip(schemas.RAW_COLUMNS, columns)}), folder / f"raw_events-{number}.parquet")

    folder, store = tmp_path / "arrivals", TableStore(spark, str(tmp_path / "store"))
    folder.mkdir()
    profiles = spark.createDataFrame([], schemas.USER_PROFILES_SCHEMA)
    # Made-up events: one user leaves a cart, another buys it; much later both cart rows are delivered again.
    carts = [("left", "01 10:00:00", "cart"), ("buyer", "01 10:00:00", "cart")]
    later = [("other", f"{day} 10:00:00", "view") for day in ("09", "10", "11")]
    batches = [[*carts, ("buyer", "01 10:20:00", "purchase")], later[:1] + [("other", "09 11:00:00", "cart")], [*carts, later[1]], [later[2], ("other", "11 11:00:00", "purchase")]]
    for number, events in enumerate(batches):
        deliver(number, *events)
        _run(spark, str(folder), lambda s, st, ck: sq.start_abandoned_carts(s, profiles, st, ck), store, str(tmp_path / "ck"), 1)
    out = store.read_batches(sq.CAMPAIGNS, sq.STREAM_CAMPAIGNS_SCHEMA)
    assert [r.user_id for r in out.where("user_id <> 'other'").collect()] == ["left"]


def test_arrived_rows_are_not_held_in_memory(spark, arriving, tmp_path, monkeypatch):
    held = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda self, *_: held.append(self) or self)
    store = TableStore(spark, str(tmp_path / "s"))
    _run(spark, arriving, sq.start_clean_logs, store, str(tmp_path / "ck"), 5)
    assert not held and store.read_batches(sq.CLEAN, schemas.CLEAN_SCHEMA).count() > 0
