"""Where a deployment keeps its tables, and fresh run folders.

All outputs live under a shared folder: by default the cluster's
``spark.checkpoint.dir``, which every executor can reach. A run never writes to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.timefmt import ts_literal
from ..schemas import (COMMIT_SCHEMA, DEAD_LETTER_SCHEMA, MINUTE_STATE_TABLE_SCHEMA, MINUTE_USER_SCHEMA, RAW_TABLE_SCHEMA,
                       REPLAYED_SCHEMA, SEEN_SCHEMA)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's outputs and checkpoints."""
    return f"{shared_root(spark)}/viewlake/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored tables of one deployment."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/page_views_raw"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/processing_errors"

    @property
    def minute_states(self) -> str:
        return f"{self.root}/page_views_agg_minute"

    @property
    def hour_table(self) -> str:
        return f"{self.root}/page_views_agg_hour"

    @property
    def hour_states(self) -> str:
        return f"{self.root}/page_views_hour_states"

    @property
    def commits(self) -> str:
        return f"{self.root}/committed_offsets"

    @property
    def replayed_letters(self) -> str:
        return f"{self.root}/replayed_dead_letters"

    @property
    def rollups(self) -> str:
        return f"{self.root}/page_views_expired_daily"

    @property
    def minute_users(self) -> str:
        return f"{self.root}/page_views_minute_users"

    @property
    def versions(self) -> str:
        return f"{self.root}/table_versions"

    @property
    def seen_payloads(self) -> str:
        return f"{self.root}/seen_payloads"

    @property
    def live_minutes(self) -> str:
        return f"{self.root}/live_minute_users"

    @property
    def live_hours(self) -> str:
        return f"{self.root}/live_hour_states"

    @property
    def live_positions(self) -> str:
        return f"{self.root}/live_positions"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        return cls(run_folder(spark, label))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns in ``schema`` of the Parquet table at ``path``; empty when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_commits(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table_or_empty(spark, wh.commits, COMMIT_SCHEMA)


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """The commit that counts per (group_id, partition): the last in the log's sequence.

    Logs of other loaders have no sequence; there the greatest committed_at counts.
    """
    commits = commits.filter(F.col("partition").isNotNull())
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    order = "seq" if "seq" in commits.columns else "committed_at"
    last = F.max_by(F.struct("next_offset", "committed_at"), F.struct(F.col(order), F.col("next_offset"))).alias("last")
    return commits.groupBy("group_id", "partition").agg(last).select("group_id", "partition", "last.*")


def commit_offsets(next_offsets: DataFrame | None, wh: Warehouse, group_id: str, committed_at, load_id: str,
                   spark: SparkSession | None = None) -> None:
    """Append the record of one load: a row that names it, and one per partition of ``next_offsets`` (partition, next_offset).

    The record makes the load's rows count, so it is written last, in one file. Loads that read no topic have no offsets.
    """
    spark = spark or next_offsets.sparkSession
    last = read_commits(spark, wh).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    rows = spark.createDataFrame([(None, None)], "partition int, next_offset long")
    if next_offsets is not None:
        rows = rows.union(next_offsets.select(F.col("partition").cast("int"), F.col("next_offset").cast("long")))
    (rows.select(F.lit(group_id).alias("group_id"), "partition", "next_offset", ts_literal(committed_at).alias("committed_at"),
                 F.lit(load_id).alias("load_id"), F.lit(last + 1).cast("long").alias("seq"))
     .coalesce(1).write.mode("append").parquet(wh.commits))


def is_committed(spark: SparkSession, wh: Warehouse, load_id: str) -> bool:
    return read_commits(spark, wh).filter(F.col("load_id") == load_id).limit(1).count() > 0


def committed(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    """The rows at ``path``, a table of ``wh`` that loads write, of committed loads."""
    schema = {wh.raw: RAW_TABLE_SCHEMA, wh.dead_letters: DEAD_LETTER_SCHEMA, wh.minute_states: MINUTE_STATE_TABLE_SCHEMA,
              wh.minute_users: MINUTE_USER_SCHEMA, wh.seen_payloads: SEEN_SCHEMA, wh.replayed_letters: REPLAYED_SCHEMA}[path]
    rows = read_table_or_empty(spark, path, StructType([*schema.fields, StructField("load_id", StringType())]))
    loads = read_commits(spark, wh).select("load_id").distinct()
    return rows.join(loads, "load_id", "left_semi").drop("load_id")


__all__ = ["Warehouse", "shared_root", "run_folder", "read_if_exists", "read_table_or_empty", "read_commits", "is_committed", "committed", "latest_commits", "commit_offsets"]
