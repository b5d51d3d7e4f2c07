"""Inactivity visits checked against a plain per-user loop."""

import datetime as dt
import random

from basketflow.operators.sessions import inactivity_sessions
from basketflow.schemas import CLEAN_SCHEMA


def naive_visits(rows, gap=dt.timedelta(minutes=30)):
    by_user = {}
    for user, session, ts in rows:
        if ts is not None:
            by_user.setdefault(user, []).append((ts, session))
    out = set()
    for user, evs in by_user.items():
        evs.sort()
        visits = []
        for ts, session in evs:
            if not visits or ts - visits[-1][-1][0] > gap:
                visits.append([])
            visits[-1].append((ts, session))
        for i, v in enumerate(visits, 1):
            out.add((user, i, v[0][0], v[-1][0], len(v), tuple(sorted({s for _, s in v}))))
    return out


def _clean_rows(events):
    return [(ts, s, u, "view", "ITEM_1", None, None, None, None, None, None, None, None) for u, s, ts in events]


def test_hour_boundaries_gaps_and_ties(spark):
    base = dt.datetime(2025, 10, 1, 9, 0, 0)
    # Made-up events: a gap of exactly 30 minutes (same visit), 30 minutes and one
    # second (new visit), visits crossing hour boundaries, tied times, a NULL time.
    events = [
        ("U1", "S1", base + dt.timedelta(minutes=50)),
        ("U1", "S1", base + dt.timedelta(minutes=80)),
        ("U1", "S2", base + dt.timedelta(minutes=110, seconds=1)),
        ("U1", "S2", base + dt.timedelta(minutes=110, seconds=1)),
        ("U1", "S3", base + dt.timedelta(hours=5)),
        ("U1", "S3", None),
        ("U2", "S9", base + dt.timedelta(minutes=59, seconds=59)),
        ("U2", "S9", base + dt.timedelta(minutes=60)),
        ("U2", "S8", base + dt.timedelta(hours=3, minutes=29)),
    ]
    rng = random.Random(7)
    for i in range(400):
        events.append((f"R{i % 5}", f"X{i % 11}", base + dt.timedelta(seconds=rng.randrange(0, 12 * 3600))))
    df = spark.createDataFrame(_clean_rows(events), CLEAN_SCHEMA)
    got = {
        (r.user_id, r.visit_no, r.started_at, r.ended_at, r.events, tuple(r.session_ids))
        for r in inactivity_sessions(df).collect()
    }
    assert got == naive_visits(events)
