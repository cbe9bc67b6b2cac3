"""Schemas of the topic, the stored tables and the rollups."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

# Fields of a page-view message, in the producer's order.
EVENT_FIELDS = [
    ("page_id", T.StringType()),
    ("user_id", T.StringType()),
    ("view_duration_ms", T.LongType()),
    ("timestamp", T.StringType()),
    ("user_agent", T.StringType()),
    ("ip_address", T.StringType()),
    ("region", T.StringType()),
    ("is_bounce", T.BooleanType()),
]

RAW_COLUMNS = [
    "event_date", "event_time", "page_id", "user_id", "duration_ms", "user_agent",
    "ip_address", "region", "is_bounce", "kafka_offset", "kafka_partition", "processed_time",
]

RAW_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_bounce", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("processed_time", T.TimestampType()),
])

# The stored raw table: raw rows plus the month folder of event_date.
RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("event_month", T.IntegerType())])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("error_time", T.TimestampType()),
    T.StructField("raw_message", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
])
DEAD_LETTER_COLUMNS = DEAD_LETTER_SCHEMA.names

# Dead letters that were loaded after all.
REPLAYED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("replayed_at", T.TimestampType()),
])

# Fingerprints of counted payloads, with the hour and the day of their event time counted from 1970.
SEEN_SCHEMA = T.StructType([
    T.StructField("fingerprint", T.BinaryType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("event_day", T.IntegerType()),
])

MINUTE_STATE_COLUMNS = ["window_start", "page_id", "view_count", "total_duration", "unique_users", "bounce_count"]

# A stored minute or hour state.
MINUTE_STATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("total_duration", T.LongType()),
    T.StructField("unique_users", T.BinaryType()),
    T.StructField("bounce_count", T.LongType()),
])

# The stored minute-state table: states plus the UTC month folder of window_start.
MINUTE_STATE_TABLE_SCHEMA = T.StructType(MINUTE_STATE_SCHEMA.fields + [T.StructField("event_month", T.IntegerType())])

HOUR_COLUMNS = ["window_start", "page_id", "view_count", "avg_duration", "unique_users", "bounce_rate"]

# Views, view time and bounces per minute, page and user: exact user counts follow from these rows.
MINUTE_USER_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("total_duration", T.LongType()),
    T.StructField("bounce_count", T.LongType()),
])

# Aggregates that replace expired detail.
DAILY_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("total_duration", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("bounce_count", T.LongType()),
])

COMMIT_COLUMNS = ["group_id", "partition", "next_offset", "committed_at"]

# The commit log of a deployment. ``seq`` rises by one with every commit, whatever clock the loads are given.
COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])

DECODED_COLUMNS = [
    "partition", "offset", "raw_message", "malformed", "page_id", "user_id", "view_duration_ms",
    "event_time", "user_agent", "ip_address", "region", "is_bounce",
]
