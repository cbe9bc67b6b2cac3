"""Writing the stored tables with their layouts.

Raw rows and minute states are stored in one folder per month
(``event_month = year * 100 + month``) and range-partitioned on their sort key,
so files hold disjoint, sorted key ranges and Parquet statistics prune well.
The kafka offset ends every raw sort key so that even one hot
(date, page, user) can be split across files.

Loads that must be replay-safe write under a ``load_id`` sub-partition with
dynamic partition overwrite: rerunning the same load replaces its own folders
and never adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import month_key, ts_literal, utc_date, utc_month_key
from ..operators.routing import partition_by_key
from ..schemas import DEAD_LETTER_COLUMNS, MINUTE_STATE_COLUMNS, MINUTE_USER_SCHEMA, RAW_COLUMNS, RAW_TABLE_SCHEMA
from .lanes import publish, read_published

RAW_SORT = ["event_date", "page_id", "user_id", "kafka_offset"]
STATE_SORT = ["window_start", "page_id"]


def _writer(df: DataFrame, partition_by: list[str], load_id: str | None):
    if load_id is not None:
        df = df.withColumn("load_id", F.lit(load_id))
        partition_by = partition_by + ["load_id"]
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = df.write.mode("append")
    return w.partitionBy(*partition_by) if partition_by else w


def write_raw_table(raw: DataFrame, path: str, load_id: str | None = None, once: bool = False) -> None:
    """Store raw rows by month, range-partitioned and sorted by date, page, user.

    ``once`` stores one of the rows that are copies of one topic position. They meet in one range and are neighbours in
    its order, so this takes no further shuffle or sort.
    """
    order = ["event_month", *RAW_SORT]
    out = raw.select(*RAW_COLUMNS).withColumn("event_month", month_key("event_date")).repartitionByRange(*order)
    if once:
        copies = Window.partitionBy(*order, "kafka_partition").orderBy("processed_time")
        out = out.withColumn("__copy", F.row_number().over(copies)).filter("__copy = 1").drop("__copy")
    out = out.sortWithinPartitions(*order)
    _writer(out, ["event_month"], load_id).parquet(path)


def write_minute_states(states: DataFrame, path: str, load_id: str | None = None) -> None:
    """Store minute states by month of window_start, sorted by window and page."""
    out = states.select(*MINUTE_STATE_COLUMNS).withColumn("event_month", utc_month_key("window_start"))
    out = out.repartitionByRange("event_month", *STATE_SORT).sortWithinPartitions("event_month", *STATE_SORT)
    _writer(out, ["event_month"], load_id).parquet(path)


def write_minute_users(rows: DataFrame, path: str, load_id: str) -> None:
    """Store one load's rows per minute, page and user, sorted by minute and page."""
    out = rows.select(*MINUTE_USER_SCHEMA.names).repartitionByRange(*STATE_SORT, "user_id").sortWithinPartitions(*STATE_SORT)
    _writer(out, [], load_id).parquet(path)


def write_hour_table(hours: DataFrame, path: str, load_id: str | None = None) -> None:
    """Store hour rows or states unpartitioned, sorted by window and page."""
    out = hours.repartitionByRange(*STATE_SORT).sortWithinPartitions(*STATE_SORT)
    _writer(out, [], load_id).parquet(path)


def write_hour_states(states: DataFrame, path: str) -> None:
    """Store hour states by UTC day (``event_day = yyyymmdd``), sorted by window and page."""
    day = F.date_format(utc_date("window_start"), "yyyyMMdd").cast("int")
    out = states.select(*MINUTE_STATE_COLUMNS).withColumn("event_day", day)
    out = out.repartitionByRange("event_day", *STATE_SORT).sortWithinPartitions("event_day", *STATE_SORT)
    _writer(out, ["event_day"], None).parquet(path)


def write_dead_letters(letters: DataFrame, path: str, load_id: str | None = None) -> None:
    """Append rejected messages in the dead-letter schema, sorted by error_time."""
    out = letters.select(*DEAD_LETTER_COLUMNS).sortWithinPartitions("error_time")
    _writer(out, [], load_id).parquet(path)


def write_topic(messages: DataFrame, path: str, partitions: int, sent_at, order: list[str]) -> DataFrame:
    """Publish keyed messages to a file-backed topic, one folder per partition.

    Each message is routed by the FNV-1a hash of its key. Offsets are dense per
    partition in ``order`` and go on where the publish before ended;
    ``broker_time`` is ``sent_at``. Returns the topic as it reads back.
    """
    routed = partition_by_key(messages, "msg_key", partitions, "partition").withColumn("broker_time", ts_literal(sent_at))
    publish(routed, path, order)
    return read_published(messages.sparkSession, path)


def read_load(spark: SparkSession, path: str, schema: T.StructType, load_id: str) -> DataFrame:
    """The rows one load wrote to the table at ``path`` (empty when it wrote none)."""
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])).parquet(path)
    return df.filter(F.col("load_id") == load_id).drop("load_id")


def read_raw_load(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """The raw rows one load wrote."""
    return read_load(spark, path, RAW_TABLE_SCHEMA, load_id).select(*RAW_COLUMNS)


def read_raw_table(spark: SparkSession, path: str, months: list[int] | None = None) -> DataFrame:
    """Raw rows, optionally only some months (pruned at the folder level)."""
    df = spark.read.schema(RAW_TABLE_SCHEMA).parquet(path)
    if months:
        df = df.filter(F.col("event_month").isin([int(m) for m in months]))
    return df


# Reference SQL (DuckDB): what reading the stored raw table back gives.
RAW_TABLE_SINK_SQL = """
SELECT event_date, timezone('UTC', event_time) AS event_time, page_id, user_id, duration_ms, user_agent,
       ip_address, region, is_bounce, kafka_offset, kafka_partition, timezone('UTC', processed_time) AS processed_time,
       CAST(year(event_date) * 100 + month(event_date) AS INTEGER) AS event_month
FROM raw_views"""
