"""Visits, active and returning visitors on small invented views, against plain Python."""

import datetime as dt
import random

from viewlake.operators.visitors import active_visitors, visitor_retention, visitor_sessions
from viewlake.schemas import RAW_SCHEMA

START = dt.datetime(2026, 1, 30, 22)


def raw(spark, views):
    """Raw rows of (minutes after START, user, page), each at a position of its own."""
    rows = []
    for k, (minutes, user, page) in enumerate(views):
        at = START + dt.timedelta(minutes=minutes)
        rows.append((at.date(), at, page, user, 10, "", "::", "", 0, k, 0, at))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def invented(seed, n, span):
    rng = random.Random(seed)
    return [(rng.randint(0, span), rng.choice(["", "0", "0", "0", "u1", "u2", "U1"]), rng.choice(["a", "A", "é", "b "])) for _ in range(n)]


def test_sessions_match_a_walk_through_each_visitor(spark):
    views = invented(1, 400, 20_000) + [(k * 30, "steady", "a") for k in range(200)] + [(31, "gone", "a"), (0, "gone", "b")]
    table = raw(spark, views)
    want = []
    for user in {u for _, u, _ in views}:
        visits = []
        for at, page in sorted({(m, p.encode()) for m, u, p in views if u == user}):  # equal views are copies
            if not visits or at - visits[-1][-1][0] > 30:
                visits.append([])
            visits[-1].append((at, page))
        time = lambda m: START + dt.timedelta(minutes=m)
        want += [(user, time(v[0][0]), time(v[-1][0]), len(v), len({p for _, p in v}), 10 * len(v), v[0][1].decode()) for v in visits]
    assert sorted(map(tuple, visitor_sessions(table.union(table)).collect())) == sorted(want)


def test_active_visitors_match_a_count_per_day(spark):
    views = invented(2, 60, 200_000)
    seen = {((START + dt.timedelta(minutes=m)).date(), page, user) for m, user, page in views}
    newest, want = max(d for d, _, _ in seen), set()
    for page in ["a", "A", "é", "b ", None]:
        own = {(d, u) for d, p, u in seen if page in (p, None)}
        day = min(d for d, _ in own)
        while day <= newest:
            counts = [len({u for d, u in own if 0 <= (day - d).days < n}) for n in (1, 7, 30)]
            want |= {(day, page, *counts)} if counts[-1] else set()
            day += dt.timedelta(days=1)
    got = [tuple(r) for r in active_visitors(raw(spark, views)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_returning_visitors(spark):
    week = 7 * 24 * 60
    views = [(0, "a", "x"), (0, "b", "x"), (2 * week, "a", "x"), (week, "c", "x"), (week, "c", "y")]
    monday = dt.date(2026, 1, 26)
    assert sorted(map(tuple, visitor_retention(raw(spark, views)).collect())) == [
        (monday, 0, 2, 2, 1.0), (monday, 1, 2, 0, 0.0), (monday, 2, 2, 1, 0.5),
        (monday + dt.timedelta(days=7), 0, 1, 1, 1.0), (monday + dt.timedelta(days=7), 1, 1, 0, 0.0)]
