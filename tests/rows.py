"""Small invented rows for the tests."""

from pyspark.sql import functions as F

from viewlake.schemas import RAW_COLUMNS


def raw_rows(spark, views):
    """Raw rows of (event time, page, user, duration), all loads of offset 1 in partition 0."""
    rows = [(t, page, user, ms) for t, page, user, ms in views]
    df = spark.createDataFrame(rows, "event_time timestamp, page_id string, user_id string, duration_ms long")
    return df.select(F.to_date("event_time").alias("event_date"), "*", F.lit("").alias("user_agent"), F.lit("").alias("ip_address"),
                     F.lit("").alias("region"), F.lit(0).alias("is_bounce"), F.lit(1).cast("long").alias("kafka_offset"),
                     F.lit(0).alias("kafka_partition"), F.col("event_time").alias("processed_time")).select(*RAW_COLUMNS)
