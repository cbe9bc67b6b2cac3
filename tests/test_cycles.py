"""Jobs of several writes, stopped after every step and run again, on invented rows."""

import datetime as dt

import pytest

from viewlake.plans import cycles, loads
from viewlake.plans.warehouse import Warehouse, latest_commits, read_commits
from viewlake.schemas import DEAD_LETTER_SCHEMA, RAW_SCHEMA, TOPIC_SCHEMA

SENT = dt.datetime(2026, 3, 1)
NOW, NEXT = "2026-03-03T00:00:00Z", "2026-03-04T00:00:00Z"
COMMITS = "group_id string, partition int, next_offset long, committed_at timestamp"


def message(user, day):
    return f'{{"page_id":"a","user_id":"{user}","view_duration_ms":5,"timestamp":"2026-{day}T10:00:00Z"}}'


def topic(spark, payloads):
    return spark.createDataFrame([(0, k, "k", p, SENT) for k, p in enumerate(payloads)], TOPIC_SCHEMA)


def stored(spark, n):
    rows = [(dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, k), "a", f"u{k}", 5, "", "::", "", 1, k, 0, SENT) for k in range(n)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def stop_after(monkeypatch, steps):
    """Every finished step beyond ``steps`` fails once it is done."""
    once, left = cycles.Journal.once, [steps]

    def stopping(self, step, write):
        folder = once(self, step, write)
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError(f"stopped after {step}")
        return folder

    monkeypatch.setattr(cycles.Journal, "once", stopping)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


FIRST = [message("x", "01-05")] * 3 + [message("u1", "01-05"), message("y", "03-02"), "broken"]
HISTORY = [(dt.date(2026, 1, 5), "a", 4, 20, 3, 3, True), (dt.date(2026, 3, 2), "a", 1, 5, 1, 0, False)]


@pytest.mark.parametrize("steps", [0, 1])
def test_a_refresh_can_stop_after_each_step(spark, monkeypatch, steps):
    wh = Warehouse.fresh(spark, "test-refresh")
    commits = spark.createDataFrame([("raw-loader", 0, 3, SENT)], COMMITS)
    run = lambda: cycles.nightly_refresh(spark, topic(spark, FIRST), stored(spark, 3), commits, wh, NOW)
    stop_after(monkeypatch, steps)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.undo()
    assert rows_of(run()) == HISTORY == rows_of(run())
    assert loads.committed(spark, wh, wh.dead_letters).count() == 1


def test_the_next_night_goes_on_from_the_last(spark):
    wh = Warehouse.fresh(spark, "test-nights")
    commits = spark.createDataFrame([("raw-loader", 0, 3, SENT)], COMMITS)
    run = lambda messages, now: rows_of(cycles.nightly_refresh(spark, topic(spark, messages), stored(spark, 3), commits, wh, now))
    assert run(FIRST, NOW) == HISTORY
    # A known visitor's message of an expired day comes late; its day has no detail any more.
    late = [message("u2", "01-05"), message("z", "03-02")]
    assert run(FIRST + late, NEXT) == [(dt.date(2026, 1, 5), "a", 5, 25, 3, 3, True), (dt.date(2026, 3, 2), "a", 2, 10, 2, 0, False)]
    assert run(FIRST + late, NEXT)[0][2] == 5


@pytest.mark.parametrize("steps", [0, 2, 4])
def test_loads_are_taken_back(spark, monkeypatch, steps):
    wh = Warehouse.fresh(spark, "test-undo")
    day = lambda d: dt.datetime(2026, 2, d)
    commits = spark.createDataFrame([("raw-loader", 0, 4, day(1)), ("raw-loader", 0, 2, day(2)), ("raw-loader", 0, 3, day(2)),
                                     ("raw-loader", 0, 9, day(9)), ("other", 0, 5, day(2))], COMMITS)
    letters = spark.createDataFrame([(SENT, "x", "malformed_json", k, p) for k, p in ((1, 0), (7, 0), (4, 1))], DEAD_LETTER_SCHEMA)
    run = lambda: cycles.undo_loads(spark, stored(spark, 6), letters, commits, wh, "2026-02-03T00:00:00Z")
    if steps < 4:
        stop_after(monkeypatch, steps)
        with pytest.raises(RuntimeError):
            run()
        monkeypatch.undo()
    assert [r[2] for r in rows_of(run())] == [1, 1] == [r[2] for r in rows_of(run())]
    assert rows_of(latest_commits(read_commits(spark, wh)).select("partition", "next_offset")) == [(0, 2), (1, 4)]


def test_a_second_bounded_read_returns_nothing(spark):
    wh = Warehouse.fresh(spark, "test-read")
    commits = spark.createDataFrame([("raw-loader", 0, 5, SENT), ("raw-loader", 0, 2, SENT), ("raw-loader", 0, 9, dt.datetime(2026, 1, 1))], COMMITS)
    read = lambda messages: [r.offset for r in loads.read_from_commit(spark, messages, commits, wh, NOW).orderBy("offset").collect()]
    first = topic(spark, [None, "", "x", "x", "y"])
    assert read(first.union(first)) == [2, 3, 4]
    assert read(first) == []
    assert read(topic(spark, list("abcdefg"))) == [5, 6]
