"""Retention, audience overlap, category paths, cart times and price drops against plain loops over small logs."""

import datetime as dt
import itertools
import math
import random

import pytest

from basketflow import schemas
from basketflow.operators import audiences, carts, journeys, reminders
from tests.helpers import norm

START = dt.datetime(2025, 10, 3, 22, 0, tzinfo=dt.timezone.utc)
CATEGORIES = ["Home", "Books", "Toys", "", None]


def made_log(seed, n=600, users=12, items=6):
    """Random events with odd ones among them: no time, no category, equal times, empty ids, repeated rows."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        user = rng.choice(["", *[f"u{k}" for k in range(users)]])
        time = None if rng.random() < 0.03 else START + dt.timedelta(minutes=rng.choice([1, 1, 60, 1440]) * rng.randrange(20), seconds=rng.choice([0, 0, 30]))
        kind = rng.choices(["view", "cart", "purchase"], [5, 3, 2])[0]
        rows.append((time, f"s{rng.randrange(40)}", user, kind, f"i{rng.randrange(items)}", rng.choice([None, 5.0, 7.5]), rng.choice(CATEGORIES)))
    return rows + rows[:20]


def as_clean(spark, rows):
    full = [(t, s, u, e, i, p, None, None, None, None, c, None, None) for t, s, u, e, i, p, c in rows]
    return spark.createDataFrame(full, schemas.CLEAN_SCHEMA)


def found(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def listed(rows):
    return sorted(map(norm, rows), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_retention(spark, seed):
    rows = made_log(seed)
    weeks = {}
    for time, _, user, *_ in rows:
        if time:
            weeks.setdefault(user, set()).add(time.date() - dt.timedelta(days=time.weekday()))
    expected = []
    for first in {min(w) for w in weeks.values()}:
        cohort = [w for w in weeks.values() if min(w) == first]
        for later in range(10):
            back = sum(first + dt.timedelta(weeks=later) in w for w in cohort)
            if back:
                expected.append((first, later, back, back / len(cohort)))
    assert found(audiences.weekly_retention(as_clean(spark, rows))) == listed(expected)


def test_overlap_is_exact_for_small_audiences(spark):
    rows = made_log(3)
    users = {c: {u for *_, u, _, _, _, x in rows if x == c} for c in CATEGORIES if c is not None}
    expected = [(a, b, float(len(users[a] & users[b])), float(len(users[a] | users[b]))) for a, b in itertools.combinations(sorted(users), 2)]
    assert found(audiences.category_overlap(as_clean(spark, rows))) == listed(expected)


def test_overlap_of_large_audiences_is_close(spark):
    ids = spark.range(120_000).selectExpr("cast(id as string) as user_id", "id % 3 as a", "id % 4 as b")
    events = ids.where("a = 0").selectExpr("user_id", "'A' as category").union(ids.where("b = 0").selectExpr("user_id", "'B' as category"))
    row = audiences.category_overlap(events).first()
    assert abs(row.users_both - 10_000) < 3000 and abs(row.users_either - 60_000) < 3000


def follows(events, path):
    """Whether events (time, category, purchase) hold the path, by trying every purchase and going back greedily."""
    for last, category, bought in events:
        if bought and category == path[-1]:
            at = last
            for wanted in reversed(path[:-1]):
                at = max((t for t, c, _ in events if c == wanted and t < at), default=None)
                if at is None:
                    break
            else:
                return True
    return False


@pytest.mark.parametrize("seed, share", [(4, 0.12), (5, 0.02)])
def test_category_paths(spark, seed, share):
    rows = made_log(seed, 160 if share < 0.1 else 400)
    sessions = {}
    for time, session, _, kind, _, _, category in rows:
        if time and category is not None:
            sessions.setdefault(session, set()).add((time, category, kind == "purchase"))
    buyers = [events for events in sessions.values() if any(bought for *_, bought in events)]
    least = max(2, math.ceil(len(buyers) * share))
    expected, level = [], [()]
    while level:
        longer = [(c, *path) for path in level for c in CATEGORIES if c is not None]
        counted = [(path, sum(follows(events, path) for events in buyers)) for path in longer]
        level = [path for path, n in counted if n >= least]
        expected += [(list(path), len(path), n, n / len(buyers)) for path, n in counted if n >= least]
    assert found(journeys.category_paths(as_clean(spark, rows), share)) == listed(expected)
    assert max(length for _, length, *_ in expected) >= 3


def test_cart_to_purchase_time(spark):
    rows = [r for r in made_log(6, 900, users=40, items=9) if r[0]]
    end, cases = max(r[0] for r in rows), []
    for key in {(r[2], r[4]) for r in rows}:
        own = [r for r in rows if (r[2], r[4]) == key]
        starts = [(r[0], r[6]) for r in own if r[3] == "cart" and r[6] is not None]
        if starts:
            start, category = min(starts)
            buys = [r[0] for r in own if r[3] == "purchase" and r[0] >= start]
            cases.append((category, int((min(buys, default=end) - start).total_seconds() // 60), bool(buys)))
    expected = []
    for category in {c for c, *_ in cases}:
        share = 1.0
        for minutes in sorted({m for c, m, done in cases if done and c == category}):
            at_risk = sum(c == category and m >= minutes for c, m, _ in cases)
            bought = sum(c == category and m == minutes and done for c, m, done in cases)
            share *= 1 - bought / at_risk
            expected.append((category, minutes, at_risk, bought, share))
    assert len(expected) > 20
    assert found(journeys.cart_to_purchase_time(as_clean(spark, rows))) == listed(expected)


def test_price_drops(spark):
    rows = made_log(7, 500, users=30)
    clean = as_clean(spark, rows)
    rng = random.Random(8)
    feed = [(START + dt.timedelta(minutes=rng.randrange(30)), f"i{rng.randrange(7)}", rng.choice([None, 0.0, 4.0, 6.0, 9.0])) for _ in range(60)]
    prices = {}
    for arrived, item, price in feed:
        if price:
            prices.setdefault(item, []).append((-arrived.timestamp(), price))
    bought = {(r[2], r[4]) for r in rows if r[3] == "purchase"} | {("u1", "i1")}
    open_carts = {}
    for r in carts.abandoned_carts(clean).collect():
        order = (r.event_timestamp is None, -r.event_timestamp.timestamp() if r.event_timestamp else 0, r.session_id)
        open_carts.setdefault((r.user_id, r.item_id), []).append((order, r.session_id, r.cart_price))
    expected = []
    for (user, item), options in open_carts.items():
        _, session, price = min(options)
        current = min(prices.get(item, [(0, math.inf)]))[1]
        if (user, item) not in bought and price is not None and current < price:
            expected.append((user, item, session, price, current))
    purchases = spark.createDataFrame(sorted(bought), "user_id string, item_id string")
    got = reminders.price_drop_reminders(carts.abandoned_carts(clean), spark.createDataFrame(feed, "arrived_at timestamp, item_id string, price double"), purchases)
    assert found(got) == listed(expected) != []


def test_empty_log(spark):
    clean = as_clean(spark, [])
    for job in (audiences.weekly_retention, audiences.category_overlap, journeys.category_paths, journeys.cart_to_purchase_time):
        assert job(clean).collect() == []


def test_paths_are_compared_without_dealing_sessions_out_by_path(spark, monkeypatch):
    clean, plans = as_clean(spark, made_log(5)), []
    checkpoint = type(clean).checkpoint

    def noted(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(type(clean), "checkpoint", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        assert journeys.category_paths(clean).count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = [text for text in plans if "Join" in text and "path#" in text]
    assert steps and not any("SortMergeJoin [path" in text for text in steps)
