"""The producer's job: synthetic page views from a load profile, some spoiled and some repeated, published to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_int, seeded_unit
from ..functions.network import to_stored_ip
from ..operators.ordinal import with_ordinal
from ..operators.project import event_payload
from ..operators.synthetic import VIEW_MAX_MS, gen_page_views, period_problems, traffic_events
from ..sources.lanes import publish

EVENT = ["period_id", "tick", "event_index"]
DEFECTS = ["empty_page", "negative_duration", "broken_json"]
DEFECT_RATE = 0.05
#: One event of each run of so many is sent twice.
COPY_EVERY = 100


def spoiled_views(events: DataFrame, seed: int, duration_max: int = VIEW_MAX_MS) -> DataFrame:
    """A keyed message per event, and its ``defect``: none, an empty page, a negative duration, or JSON cut short."""
    hit = seeded_unit(seed, "defect", *EVENT) < F.lit(DEFECT_RATE)
    kind = F.element_at(F.array(*map(F.lit, DEFECTS)), (seeded_int(seed, "defect_kind", len(DEFECTS), *EVENT) + 1).cast("int"))
    views = gen_page_views(events, EVENT, seed, duration_max=duration_max).withColumn("defect", F.when(hit, kind))
    defect = F.coalesce("defect", F.lit(""))
    views = views.withColumns({
        "page_id": F.when(defect == "empty_page", "").otherwise(F.col("page_id")),
        "duration_ms": F.when(defect == "negative_duration", -F.col("view_duration_ms")).otherwise(F.col("view_duration_ms")),
        "ip_address": to_stored_ip(F.col("ip_address")),
        "is_bounce": (F.col("is_bounce") & F.col("defect").isNull()).cast("int")})
    text = event_payload()
    payload = F.when(defect == "broken_json", F.left(text, F.floor(F.length(text) / 2).cast("int"))).otherwise(text)
    return views.select(*EVENT, "event_time", F.col("user_id").alias("msg_key"), payload.alias("payload"), "defect")


def with_copies(messages: DataFrame, order: list[str], seed: int, every: int = COPY_EVERY) -> DataFrame:
    """``messages`` and a copy (``is_copy``) of one in each run of ``every``, with their ``place`` in the order of sending.

    The copy of a run follows its last message, so places are arithmetic on the messages' ordinal.
    """
    ranked = with_ordinal(messages, order, "__i")
    run, last = F.floor(F.col("__i") / every), ranked.agg(F.max("__i")).first()[0] or 0
    sent = ranked.withColumn("__run", run.cast("long"))
    chosen = F.col("__i") % every == F.pmod(seeded_int(seed, "copy", every, "__run"), F.lit(every))
    end = F.least((F.col("__run") + 1) * every, F.lit(last + 1))
    twice = F.when(chosen, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (sent.withColumn("is_copy", F.explode(twice))
            .withColumn("place", F.when(F.col("is_copy"), end).otherwise(F.col("__i")) + F.col("__run"))
            .drop("__i", "__run"))


def produce_traffic(spark: SparkSession, periods: DataFrame, topic: str, seed: int, partitions: int = 5,
                    duration_max: int = VIEW_MAX_MS) -> DataFrame:
    """Publish the load profile's page views to the topic at ``topic``, to each partition in turn.

    A share of 5% has a defect that validation rejects, and 1% are sent twice. Returns the messages with their
    positions and labels. The topic holds no labels: they are stored beside it, as are periods that yield nothing.
    """
    period_problems(periods).write.mode("overwrite").parquet(f"{topic}_period_problems")
    messages = with_copies(spoiled_views(traffic_events(periods, seed), seed, duration_max), ["event_time", *EVENT], seed)
    routed = messages.withColumns({"partition": F.pmod("place", F.lit(partitions)).cast("int"), "broker_time": F.col("event_time")})
    sent = publish(routed, topic, ["place"])
    labels = ["partition", "offset", "period_id", "event_time", "defect", "is_copy"]
    sent.select(*labels).write.mode("append").parquet(f"{topic}_labels")
    return sent.select("partition", "offset", "msg_key", "payload", *labels[2:])
