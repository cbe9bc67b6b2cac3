"""Seeded synthetic data: defects, re-sent copies and traffic from a load profile.

Every draw is a hash of (seed, field, row id), so output is the same for any
partitioning and on task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, seeded_int, seeded_unit

# The three ways the producer corrupts an event, equally likely.
DEFECT_KINDS = ["empty_page", "negative_duration", "bad_encoding"]
BAD_BYTES = "\ufffd\ufffd\ufffd"

# Per 100 ms tick: regular mode emits one event with probability 0.9, peak
# ("pick") mode emits 5 to 50 events, night mode one event with probability 0.01.
TICK_MICROS = 100_000
REGULAR_P = 0.9
PEAK_MIN, PEAK_MAX = 5, 50
NIGHT_P = 0.01
MODES = ["regular", "pick", "night"]
TICKS_PER_CHUNK = 600


def inject_defects(events: DataFrame, ids: list[str], rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Corrupt each row with probability ``rate`` in one of the three ways and label it."""
    hit = seeded_unit(seed, "defect", *ids) < F.lit(float(rate))
    kind = F.element_at(F.array(*[F.lit(k) for k in DEFECT_KINDS]),
                        (seeded_int(seed, "defect_kind", len(DEFECT_KINDS), *ids) + 1).cast("int"))
    ua = F.col("user_agent")
    half = F.floor(F.length(ua) / 2).cast("int")
    spoiled_ua = F.concat(F.substr(ua, F.lit(1), half), F.lit(BAD_BYTES), F.substr(ua, half + 1))
    staged = events.withColumn("is_invalid", hit).withColumn("defect", F.when(hit, kind))
    d = F.col("defect")
    return staged.withColumns({
        "page_id": F.when(d == "empty_page", F.lit("")).otherwise(F.col("page_id")),
        "duration_ms": F.when(d == "negative_duration", -F.col("duration_ms")).otherwise(F.col("duration_ms")),
        "user_agent": F.when(d == "bad_encoding", spoiled_ua).otherwise(ua),
        "is_bounce": F.when(F.col("is_invalid"), F.lit(0)).otherwise(F.col("is_bounce")).cast("int"),
    })


#: Draws are 32-bit numbers; their halves are counted one after the other.
DRAW_HALF = 1 << 16


def share_limit(draws: DataFrame, rate: float) -> int:
    """The bound below which ``floor(n * rate)`` of the n values in ``draws`` (``draw``: 32-bit numbers) lie.

    Values are counted by their upper half, then those at the bound by their lower half: 65,536 counts reach the
    driver each time, and nothing is sorted. Equal draws at the bound may leave the number off by one or two.
    """
    def bound(column: "F.Column", rows: DataFrame, wanted: int) -> tuple[int, int]:
        for half, n in sorted(rows.groupBy(column.alias("half")).count().collect()):
            if n > wanted:
                return half, wanted
            wanted -= n
        return DRAW_HALF, 0

    upper = F.floor(F.col("draw") / DRAW_HALF)
    high, left = bound(upper, draws, int(draws.count() * rate))
    low, _ = bound(F.col("draw") % DRAW_HALF, draws.filter(upper == high), left) if left else (0, 0)
    return high * DRAW_HALF + low


def inject_duplicates(messages: DataFrame, ids: list[str], rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row with ``is_copy`` false, plus re-sent copies of a seeded ``rate`` share of rows.

    The rows with the lowest draws are copied, as many as the share asks for. Only draws are counted; payloads are
    neither sorted nor shuffled.
    """
    draw = seeded_int(seed, "duplicate", DRAW_HALF * DRAW_HALF, *ids)
    limit = share_limit(messages.select(draw.alias("draw")), rate)
    copies = messages.filter(draw < limit).select("msg_key", "payload", F.lit(True).alias("is_copy"))
    originals = messages.select("msg_key", "payload", F.lit(False).alias("is_copy"))
    return originals.unionByName(copies)


def period_problems(periods: DataFrame) -> DataFrame:
    """Periods that yield nothing, with why: unknown mode, open end, or end not after start."""
    reason = (F.when(~F.col("mode").isin(MODES), F.lit("unknown_mode"))
              .when(F.col("ends_at").isNull(), F.lit("open_period"))
              .when(F.col("ends_at") <= F.col("starts_at"), F.lit("ends_before_start")))
    return periods.withColumn("problem", reason).filter(F.col("problem").isNotNull())


def gen_traffic_profile(periods: DataFrame, seed: int = 42) -> DataFrame:
    """Synthetic event times: ticks every 100 ms of each usable period, events per tick by mode."""
    return traffic_events(periods, seed).select("period_id", "event_time")


def traffic_events(periods: DataFrame, seed: int = 42) -> DataFrame:
    """One row per synthetic event: period_id, tick, event index within the tick, event_time.

    Periods are first cut into chunks of 600 ticks and redistributed, so a long
    period is expanded by many tasks; each tick's count is a seeded draw.
    """
    ok = periods.filter(F.col("mode").isin(MODES) & F.col("ends_at").isNotNull()
                        & (F.col("ends_at") > F.col("starts_at")))
    start = F.unix_micros("starts_at")
    n_ticks = F.ceil((F.unix_micros("ends_at") - start) / F.lit(TICK_MICROS)).cast("long")
    chunks = (ok.select("period_id", "mode", start.alias("__start"), n_ticks.alias("__n"))
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((F.col("__n") - 1) / TICKS_PER_CHUNK).cast("long"))))
              .repartition("period_id", "__chunk"))
    first = F.col("__chunk") * TICKS_PER_CHUNK
    last = F.least(first + TICKS_PER_CHUNK, F.col("__n")) - 1
    ticks = chunks.withColumn("__tick", F.explode(F.sequence(first, last)))
    u = seeded_unit(seed, "tick", "period_id", "__tick")
    count = (F.when(F.col("mode") == "regular", F.when(u < REGULAR_P, 1).otherwise(0))
             .when(F.col("mode") == "pick", seeded_int(seed, "burst", PEAK_MAX - PEAK_MIN + 1,
                                                       "period_id", "__tick") + PEAK_MIN)
             .otherwise(F.when(u < NIGHT_P, 1).otherwise(0))).cast("int")
    events = ticks.withColumn("__k", count).filter(F.col("__k") > 0)
    events = events.select("*", F.posexplode(F.array_repeat(F.lit(1), F.col("__k"))).alias("event_index", "__one"))
    return events.select(
        "period_id", F.col("__tick").alias("tick"), F.col("event_index").cast("int"),
        F.timestamp_micros(F.col("__start") + F.col("__tick") * F.lit(TICK_MICROS)).alias("event_time"))


# The four user agents and four regions the producer draws from, in its order.
USER_AGENTS = [
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7)",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64)",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X)",
    "Mozilla/5.0 (Linux; Android 14)",
]
REGIONS = ["EU", "US", "APAC", "LATAM"]
BOUNCE_MAX_MS = 4999
VIEW_MIN_MS, VIEW_MAX_MS = 10_000, 600_000


def _uuid_text(h: "F.Column") -> "F.Column":
    """A UUID-shaped string from an md5 hex digest."""
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def gen_page_views(events: DataFrame, ids: list[str], seed: int = 42, pages: int | None = 1000,
                   users: int | None = 100_000, bounce_rate: float = 0.1, duration_max: int = VIEW_MAX_MS) -> DataFrame:
    """Fill each synthetic event (with an ``event_time``) with seeded page-view fields.

    ``pages`` and ``users`` bound the id cardinality (None: a fresh id per event,
    as the producer does). A share ``bounce_rate`` of views last 1 to 4,999 ms and
    are bounces; the rest last from 10 s to ``duration_max`` ms.
    """
    def pick_id(field: str, n: int | None) -> "F.Column":
        draw = seeded_hash(seed, field, *ids) if n is None else seeded_int(seed, field, n, *ids)
        return _uuid_text(F.md5(F.concat_ws(":", F.lit(seed), F.lit(field), draw.cast("string"))))

    bounce = seeded_unit(seed, "bounce", *ids) < F.lit(float(bounce_rate))
    short = seeded_int(seed, "short", BOUNCE_MAX_MS, *ids) + 1
    long_ = seeded_int(seed, "long", duration_max - VIEW_MIN_MS + 1, *ids) + VIEW_MIN_MS
    ip_parts = [seeded_int(seed, f"ip{i}", 256, *ids).cast("string") for i in range(4)]
    agents = F.array(*[F.lit(a) for a in USER_AGENTS])
    regions = F.array(*[F.lit(r) for r in REGIONS])
    return events.select(
        *ids,
        pick_id("page", pages).alias("page_id"),
        pick_id("user", users).alias("user_id"),
        F.when(bounce, short).otherwise(long_).cast("long").alias("view_duration_ms"),
        F.col("event_time"),
        F.element_at(agents, (seeded_int(seed, "agent", len(USER_AGENTS), *ids) + 1).cast("int")).alias("user_agent"),
        F.concat_ws(".", *ip_parts).alias("ip_address"),
        F.element_at(regions, (seeded_int(seed, "region", len(REGIONS), *ids) + 1).cast("int")).alias("region"),
        bounce.alias("is_bounce"),
    )
