"""Jobs on a topic of six invented messages whose results can be told by hand.

Partition 0 holds a view, a replayed row of it and a re-sent copy; partition 1 another
view, an empty message and a copy that arrives a day later.
"""

import datetime as dt

import pytest

from viewlake.plans import runs

FIRST = '{"page_id":"a","user_id":"u","view_duration_ms":10,"timestamp":"2026-03-01T10:00:00Z"}'
SECOND = '{"page_id":"a","user_id":"v","view_duration_ms":30,"timestamp":"2026-03-01T10:00:59Z"}'


def _at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    rows = [(0, 0, "k", FIRST, _at(1, 10, 0, 30)), (0, 0, "k", FIRST, _at(1, 10, 0, 30)), (0, 1, "k", FIRST, _at(1, 10, 5)),
            (1, 0, "k", SECOND, _at(1, 10)), (1, 1, "k", "", _at(1, 11)), (1, 2, "k", FIRST, _at(2, 10))]
    spark.createDataFrame(rows, "partition int, offset long, msg_key string, payload string, broker_time timestamp").write.parquet(
        root + "/topic_messages.parquet")
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_copies_in_arrival_order(spark, tables):
    assert _rows(runs.run_dedup_messages(spark, tables)) == [(0, 0, FIRST), (1, 0, SECOND)]


def test_copies_count_on_the_day_they_arrive(spark, tables):
    assert _rows(runs.run_duplicate_rate(spark, tables)) == [
        (dt.date(2026, 3, 1), 3, 1, 1 / 3), (dt.date(2026, 3, 2), 1, 1, 1.0)]


def test_late_and_future_messages(spark, tables):
    assert _rows(runs.run_late_event_report(spark, tables)) == [(_at(1, 10), 3, 1, 1, 300.0), (_at(2, 10), 1, 1, 0, 86400.0)]


def test_rejects_as_a_share_of_the_day(spark, tables):
    assert _rows(runs.run_reject_summary(spark, tables)) == [(dt.date(2026, 3, 1), "malformed_json", 1, 0.25)]


def test_bytes_and_empty_payloads_per_partition(spark, tables):
    size = len(FIRST)
    assert _rows(runs.run_partition_throughput(spark, tables)) == [
        (0, _at(1, 10), 2, 2 * size, 0), (1, _at(1, 10), 1, size, 0), (1, _at(1, 11), 1, 0, 1), (1, _at(2, 10), 1, size, 0)]


def test_page_reports_count_each_payload_once(spark, tables):
    assert _rows(runs.run_minute_page_report(spark, tables)) == [(_at(1, 10), "a", 2, 40, 2, 0)]
    assert _rows(runs.run_hourly_page_report(spark, tables)) == [(_at(1, 10), "a", 2, 20.0, 2, 0.0)]
