"""A file-backed topic that grows by publishes, each lane keeping its next offset from one publish to the next.

A publish writes its messages first and its record last: the next offset of every lane it wrote to. Readers see only
recorded publishes, and the next one starts from the recorded offsets. So offsets are dense, a position is never given
twice, and a publish that stopped on the way leaves neither rows nor a gap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators.ordinal import with_ordinal
from ..plans.warehouse import read_table_or_empty
from ..schemas import TOPIC_SCHEMA

RECORD_SCHEMA = StructType([StructField("load_id", StringType()), StructField("partition", IntegerType()),
                            StructField("next_offset", LongType())])


def _records(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, f"{path}_publishes", RECORD_SCHEMA)


def _record(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_publishes")


def lane_ends(spark: SparkSession, path: str) -> dict[int, int]:
    """The next offset of every lane of the topic at ``path`` (one row per lane reaches the driver)."""
    return {r[0]: r[1] for r in _records(spark, path).groupBy("partition").agg(F.max("next_offset")).collect()
            if r[0] is not None}


def is_published(spark: SparkSession, path: str, load_id: str) -> bool:
    return _records(spark, path).filter(F.col("load_id") == load_id).limit(1).count() > 0


def publish(routed: DataFrame, path: str, order: list[str], load_id: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Append ``routed`` (partition, msg_key, payload, broker_time and more) to the topic at ``path``.

    Offsets follow the lane's last one in ``order``, which must be a total order within a lane. Stored are the message
    and the columns in ``keep``. Returns all rows with their offsets, so that a caller can store labels beside the
    topic. A rerun under the same ``load_id`` replaces what a stopped attempt wrote.
    """
    spark = routed.sparkSession
    ends = lane_ends(spark, path)
    numbered = with_ordinal(routed, ["partition", *order], "__g")
    lanes = numbered.groupBy("partition").agg(F.min("__g"), F.count(F.lit(1))).collect()  # one row per lane
    shifts = [(p, ends.get(p, 0) - first) for p, first, _ in lanes]
    shift = F.broadcast(spark.createDataFrame(shifts, "partition int, __shift long"))
    placed = (numbered.join(shift, "partition").withColumn("offset", F.col("__g") + F.col("__shift"))
              .drop("__g", "__shift"))
    load_id = load_id or "P" + uuid.uuid4().hex
    (placed.select(*TOPIC_SCHEMA.names, *keep).withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("partition", "load_id").parquet(path))
    _record(spark, path, [(load_id, p, ends.get(p, 0) + n) for p, _, n in lanes] or [(load_id, None, None)])
    return placed


def read_published(spark: SparkSession, path: str, keep: tuple[StructField, ...] = ()) -> DataFrame:
    """The topic's published messages, with the further stored columns in ``keep``."""
    schema = StructType([*TOPIC_SCHEMA.fields, *keep, StructField("load_id", StringType())])
    loads = _records(spark, path).select("load_id").distinct()
    return (read_table_or_empty(spark, path, schema).join(loads, "load_id", "left_semi")
            .select(*TOPIC_SCHEMA.names, *[f.name for f in keep]))


__all__ = ["is_published", "lane_ends", "publish", "read_published"]
