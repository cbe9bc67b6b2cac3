"""A dense ordinal over a total order, computed without a single-task window.

Rows are range-partitioned and sorted on the order, tagged with their Spark
partition and position inside it, and checkpointed so that the layout is fixed
even if executors are lost. Per-partition row counts (one row per partition,
a bounded table) are prefix-summed and broadcast back. The ordinal of a row is
the count of all rows before its partition plus its position inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal") -> DataFrame:
    """Add a 0-based ordinal of each row in ``order`` (which must be a total order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__base"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select("__pid", "__base",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    # One row per Spark partition of ``tagged``: bounded by the partition count.
    return (tagged.join(F.broadcast(prefix), "__pid")
            .withColumn(name, (F.col("__before") + F.col("__mono") - F.col("__base")).cast("long"))
            .drop("__pid", "__mono", "__base", "__before"))
