"""Seeded synthetic data and receipt metrics on hand-made rows (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from viewlake.operators import metrics, synthetic


def test_inject_duplicates_exact_count_and_seeded(spark):
    msgs = spark.range(12345).select(F.col("id").alias("offset"), F.lit(0).alias("partition"),
                                     F.col("id").cast("string").alias("msg_key"),
                                     F.concat(F.lit("p"), F.col("id")).alias("payload"))
    out = synthetic.inject_duplicates(msgs, ["partition", "offset"], 0.01, 3)
    copies = out.filter("is_copy")
    assert copies.count() == 123
    assert copies.join(msgs, ["msg_key", "payload"], "left_anti").count() == 0
    again = synthetic.inject_duplicates(msgs.repartition(5), ["partition", "offset"], 0.01, 3).filter("is_copy")
    assert copies.exceptAll(again).count() == 0


def test_inject_defects_share_and_labels(spark):
    events = spark.range(20000).select(
        F.col("id").alias("kafka_offset"), F.lit(0).alias("kafka_partition"), F.lit("home").alias("page_id"),
        F.lit(3000).cast("long").alias("duration_ms"), F.lit("agent").alias("user_agent"), F.lit(1).alias("is_bounce"))
    out = synthetic.inject_defects(events, ["kafka_partition", "kafka_offset"], 0.05, 11)
    share = out.filter("is_invalid").count() / 20000
    assert abs(share - 0.05) < 0.01
    bad = out.filter("is_invalid")
    assert bad.filter(F.col("is_bounce") != 0).count() == 0
    assert out.filter(~F.col("is_invalid") & F.col("defect").isNotNull()).count() == 0
    kinds = {r["defect"]: r["count"] for r in bad.groupBy("defect").count().collect()}
    assert set(kinds) == set(synthetic.DEFECT_KINDS)
    assert bad.filter((F.col("defect") == "empty_page") & (F.col("page_id") != "")).count() == 0
    assert bad.filter((F.col("defect") == "negative_duration") & (F.col("duration_ms") >= 0)).count() == 0
    assert bad.filter((F.col("defect") == "bad_encoding") & ~F.col("user_agent").contains("�" * 3)).count() == 0


def test_traffic_profile_rates_and_rejects(spark):
    t0 = dt.datetime(2024, 1, 1)
    periods = spark.createDataFrame([
        (1, t0, t0 + dt.timedelta(seconds=60), "regular"),
        (2, t0, t0 + dt.timedelta(seconds=10), "pick"),
        (3, t0, t0 + dt.timedelta(seconds=600), "night"),
        (4, t0, t0 + dt.timedelta(seconds=60), "Regular"),
        (5, t0, t0 - dt.timedelta(seconds=5), "regular"),
        (6, t0, None, "night"),
    ], "period_id long, starts_at timestamp, ends_at timestamp, mode string")
    events = synthetic.gen_traffic_profile(periods, 42)
    counts = {r["period_id"]: r["count"] for r in events.groupBy("period_id").count().collect()}
    assert set(counts) <= {1, 2, 3}
    assert abs(counts[1] - 540) <= 4 * (600 * 0.9 * 0.1) ** 0.5
    assert abs(counts[2] - 2750) <= 4 * (100 * 13.28 ** 2) ** 0.5
    assert counts.get(3, 0) <= 60 + 4 * (6000 * 0.01 * 0.99) ** 0.5
    rejected = {r["period_id"] for r in synthetic.period_problems(periods).collect()}
    assert rejected == {4, 5, 6}
    on_tick = events.filter(F.unix_micros("event_time") % 100000 != 0).count()
    assert on_tick == 0
    assert sorted(events.collect()) == sorted(synthetic.gen_traffic_profile(periods.repartition(3), 42).collect())


def test_send_outcomes_and_delivery(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 0, 1, False, "timeout", None, t), (2, 1, 0, 2, True, None, 10, t + dt.timedelta(seconds=1)),
            (2, 1, 0, 2, True, None, 10, t + dt.timedelta(seconds=1)),
            (3, 2, 1, 1, False, "timeout", 5, t), (4, 2, 1, 2, False, "leader_not_available", None, t)]
    receipts = spark.createDataFrame(rows, "receipt_id long, msg_seq long, partition int, attempt int, ok boolean, "
                                           "error string, latency_ms long, sent_at timestamp")
    out = {r["msg_seq"]: r for r in metrics.send_outcomes(receipts).collect()}
    assert out[1]["delivered"] and out[1]["last_error"] is None and out[1]["attempts"] == 2
    assert not out[2]["delivered"] and out[2]["last_error"] == "leader_not_available"
    d = {r["partition"]: r for r in metrics.delivery_metrics(receipts).collect()}
    assert d[0]["attempts"] == 2 and d[0]["delivered"] == 1 and d[0]["errors"] == 1
    assert d[1]["delivered"] == 0 and d[1]["p95_latency_ms"] == 5


def test_gen_page_views_fields(spark):
    t0 = dt.datetime(2024, 1, 1)
    periods = spark.createDataFrame([(1, t0, t0 + dt.timedelta(seconds=120), "pick")],
                                    "period_id long, starts_at timestamp, ends_at timestamp, mode string")
    events = synthetic.traffic_events(periods, 5)
    views = synthetic.gen_page_views(events, ["period_id", "tick", "event_index"], 5, pages=20, users=500)
    n = views.count()
    assert n == events.count() > 0
    assert views.select("page_id").distinct().count() <= 20
    assert views.filter(F.col("is_bounce") != (F.col("view_duration_ms") < 5000)).count() == 0
    assert views.filter((F.col("view_duration_ms") < 1) | (F.col("view_duration_ms") > 600000)).count() == 0
    share = views.filter("is_bounce").count() / n
    assert abs(share - 0.1) < 0.03
    assert set(r[0] for r in views.select("region").distinct().collect()) <= set(synthetic.REGIONS)
    again = synthetic.gen_page_views(synthetic.traffic_events(periods.repartition(4), 5),
                                     ["period_id", "tick", "event_index"], 5, pages=20, users=500)
    assert views.exceptAll(again).count() == 0


def test_topic_sink_routes_and_numbers(spark, tmp_path):
    from viewlake.operators.routing import partition_by_key
    from viewlake.sources.sinks import write_topic
    msgs = spark.range(500).select((F.col("id") % 37).cast("string").alias("msg_key"),
                                   F.concat(F.lit("m"), F.col("id")).alias("payload"), F.col("id").alias("seq"))
    out = write_topic(msgs, str(tmp_path / "topic"), 5, "2024-01-01T00:00:00Z", ["seq"])
    assert out.count() == 500
    per = out.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                       F.count("*").alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per)
    want = partition_by_key(msgs, "msg_key", 5).select("payload", F.col("target").alias("partition"))
    assert out.select("payload", "partition").exceptAll(want).count() == 0


def test_generated_count_blocked_running_total_matches_cumulative_sum(spark, sf0001):
    topic = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    pdf = topic.select("partition", "offset", "broker_time").dropDuplicates(["partition", "offset"]).toPandas()
    per = pdf.groupby(pdf["broker_time"].dt.floor("1min")).size().sort_index()
    expected = list(zip(per.index.to_pydatetime(), per.tolist(), per.cumsum().tolist()))
    for block in (1, 7, 1024):
        got = sorted((r["window_start"], r["generated"], r["running_total"])
                     for r in metrics.generated_count(topic.select("partition", "offset", "broker_time").distinct(),
                                                      "1 minute", block).collect())
        assert got == expected, block
