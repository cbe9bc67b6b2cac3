"""Locating and reading tables.

A table is a Parquet dataset named ``<name>.parquet`` under a root folder (a
single file or a folder of files). Readers never infer types for the topic:
its schema is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TOPIC_SCHEMA

TOPIC = "topic_messages"
RAW_VIEWS = "raw_views"
DEAD_LETTERS = "dead_letters"
COMMITTED_OFFSETS = "committed_offsets"
PRODUCE_RECEIPTS = "produce_receipts"
TRAFFIC_PERIODS = "traffic_periods"

TRIGGER_BYTES = 4 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic landing table as a batch DataFrame with the fixed message schema."""
    df = spark.read.parquet(table_path(root, TOPIC))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])


def topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic landing folder as a stream of messages.

    New Parquet files dropped into ``folder`` become new micro-batches.
    ``file_glob`` selects the topic's files when the folder holds other tables.
    A micro-batch takes at most ``max_files_per_trigger`` files or, where that is
    not given, about ``TRIGGER_BYTES``, so a backlog never arrives as one batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES)
    return reader.parquet(folder)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same message schema from a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().selectExpr(
        "partition", "offset", "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS payload", "timestamp AS broker_time")
