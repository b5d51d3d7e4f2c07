"""Refreshes from new files alone, the event history, and decisions replayed from daily versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import affinity, carts, catalog
from basketflow.plans import history, ingest, refresh, replay
from basketflow.sources.tables import TableStore
from tests.helpers import norm
from tests.test_audiences_and_journeys import as_clean, made_log


def listed(df):
    return sorted(repr(norm(tuple(r))) for r in df.collect())


@pytest.mark.parametrize("fold_after", [2, 32])
@pytest.mark.parametrize("table, whole", [(refresh.PROFILES, affinity.user_profiles), (refresh.CATALOG, catalog.product_catalog)])
def test_refresh_needs_only_new_files(spark, tmp_path, monkeypatch, table, whole, fold_after):
    monkeypatch.setattr(refresh, "FOLD_AFTER", fold_after)
    store = TableStore(spark, str(tmp_path / "s"))
    base, events = as_clean(spark, made_log(11, 300)), as_clean(spark, made_log(11, 300))
    assert listed(refresh.refresh(store, table, base, "log 1")) == listed(whole(base))
    for night in range(4):
        new = as_clean(spark, made_log(20 + night, 40, users=14 + night))
        rows = new.select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"), "*")
        store.append_batch(rows, ingest.APPENDED, f"night{night}")
        events = events.unionByName(new)
        # The base log is known by now: a refresh that read it would miss its events here.
        got = refresh.refresh(store, table, base.limit(0), "log 1")
        assert listed(got) == listed(whole(events))
        assert listed(refresh.refresh(store, table, base.limit(0), "log 1")) == listed(got)
    assert listed(refresh.refresh(store, table, base.limit(0), "log 2")) == listed(whole(events.exceptAll(base)))


def test_history_has_every_event_once(spark, tmp_path):
    # Made-up records; some are repeated within or between sources, some differ in spelling or in NULL and ''.
    cells = ("2025-10-03 10:00:00", "s1", "u1", "view", "i1", "5", None, "{}", '{"category":"Home"}')
    other = cells[:5] + ("5.0",) + cells[6:]
    empty = cells[:6] + ("",) + cells[7:]
    untimed = ("soon",) + cells[1:]
    dropped = cells[:3] + ("VIEW",) + cells[4:]
    sources = [[cells, cells, other, dropped], [cells, untimed], [empty, untimed, (None, None) + cells[2:]]]
    frames = [spark.createDataFrame(rows, schemas.RAW_SCHEMA) for rows in sources]
    store = TableStore(spark, str(tmp_path / "s"))
    for _ in range(2):
        built = history.build_history(store, frames)
        day = dt.date(2025, 10, 3)
        assert Counter((r.event_date, r.referrer, r.copies) for r in built.collect()) == {(day, None, 3): 1, (day, None, 1): 1, (day, "", 1): 1, (None, None, 2): 1}
    one_day = spark.read.parquet(f"{store.current_path('event_history')}/event_date=2025-10-03")
    assert one_day.count() == 3


def test_replay_equals_tables_made_for_each_day(spark, tmp_path):
    events = as_clean(spark, made_log(31, 700, users=8))
    days = [dt.date(2025, 10, d) for d in (3, 4, 6, 7, 12, 30)]
    rows = [(k, dt.datetime.combine(days[k % 6], dt.time(k % 24), dt.timezone.utc), [None, "", "u1", "u7", "nobody"][k % 5], [None, "i0", "i3", "i9"][k % 4]) for k in range(240)]
    requests = spark.createDataFrame(rows + rows[:7], schemas.DECISION_REQUESTS_SCHEMA)
    store = TableStore(spark, str(tmp_path / "s"))
    replay.publish_daily(store, events, days)
    got = replay.replay_decisions(store, requests)
    expected = []
    for day in days:
        before = events.where(F.col("event_timestamp") < F.lit(dt.datetime.combine(day, dt.time(0), dt.timezone.utc)))
        asked = requests.where(F.to_date("requested_at") == F.lit(day))
        answers = carts.recommend(asked, affinity.user_profiles(before), catalog.product_catalog(before))
        expected += listed(answers.select("request_id", F.lit(day).alias("published_on"), *answers.columns[1:]))
    assert listed(got) == sorted(expected)
    assert got.where("campaign_type IS NOT NULL").count() > 20
