"""Background publishing: a stream of messages copied into another topic, each message once and at a lasting position."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField

from ..operators.decode import TOPIC_POSITIONS_CTE
from ..operators.routing import partition_by_key
from ..sources import lanes
from .common import batch_load_id, new_positions, retry, run_available

SOURCE_FIELDS = (StructField("source_partition", IntegerType()), StructField("source_offset", LongType()))
SOURCE = tuple(f.name for f in SOURCE_FIELDS)


def stream_publish(spark: SparkSession, messages: DataFrame, topic: str, partitions: int = 5,
                   listener: Callable[[int], None] | None = None, attempts: int = 5,
                   sleep: Callable[[float], None] | None = None) -> DataFrame:
    """Publish all available ``messages`` to the topic at ``topic``, routed by key; returns what it holds.

    Each source position is published once, however the input is cut and wherever a run stops: positions that other
    micro-batches published are looked up in the topic, and a micro-batch counts once its record is written. Messages
    of a source partition keep their order within a lane. A failed write is tried again with a growing wait.
    ``listener`` gets the number of messages published so far, when the stream starts and after each micro-batch.
    """
    def report() -> None:
        if listener is not None:
            listener(sum(lanes.lane_ends(spark, topic).values()))

    def each(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(batch_id)
        if not lanes.is_published(spark, topic, load_id):
            fresh = new_positions(batch, batch_id, [(topic, *SOURCE)])
            fresh = fresh.withColumnsRenamed(dict(zip(("partition", "offset"), SOURCE)))
            routed = partition_by_key(fresh, "msg_key", partitions, "partition")
            waits = {} if sleep is None else {"sleep": sleep}
            retry(lambda: lanes.publish(routed, topic, ["source_offset", "source_partition"], load_id, SOURCE), attempts, **waits)
        report()

    report()
    run_available(messages.writeStream.foreachBatch(each), f"{topic}_checkpoint")
    return lanes.read_published(spark, topic, SOURCE_FIELDS).drop("broker_time")


# Reference SQL (DuckDB): what is published; the target partition and the offset follow from the key and the arrival.
PUBLISHED_MESSAGES_SQL = "WITH " + TOPIC_POSITIONS_CTE + """
SELECT msg_key, payload, partition AS source_partition, "offset" AS source_offset FROM positions"""
