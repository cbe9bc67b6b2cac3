"""Decoding topic payloads into typed event fields.

A payload is parsed once, into a variant, together with its hash: ``[payload, hash]``.
That catches bad syntax, single quotes and text behind the value. Then the JSON types
of the event's own fields are checked and their values taken. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import parse_rfc3339
from ..schemas import EVENT_FIELDS

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS]
                             + [T.StructField(_CORRUPT, T.StringType())])
_SHAPE_SCHEMA = T.ArrayType(T.StructType([]))
_STRICT = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
           "allowNonNumericNumbers": "false"}
_INSIDE_SCHEMA = T.StructType([T.StructField("v", T.StructType([]))])
_JSON_SPACE = " \t\n\r"

EVENT_OUTPUT = ["page_id", "user_id", "view_duration_ms", "event_time", "user_agent", "ip_address",
                "region", "is_bounce"]


def _by_variant(payload: Column, parsed: Column) -> Column:
    """The event fields of a payload that parsed as ``[payload, its hash]``; null where it is no event.

    The array ends with the hash only if nothing follows the payload's first value. Only the event's own fields are
    checked for their JSON types, not fields of that name further inside.
    """
    good = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(payload)) & F.ltrim(payload, F.lit(_JSON_SPACE)).startswith("{")
    fields = []
    for name, kind in EVENT_FIELDS:
        path, text = f"$[0].{name}", kind.simpleString()
        found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
        good = good & F.coalesce(found.isin(text.upper(), "VOID"), F.lit(True))
        fields.append(F.try_variant_get(parsed, path, text).alias(name))
    return F.when(F.coalesce(good, F.lit(False)), F.struct(*fields))


def _by_schema(payload: Column) -> Column:
    """The event fields of a payload that has no variant: names given twice (the last one counts) or a huge text.

    It has to be one value both inside an array and inside an object, which no text behind the value can fake.
    """
    parsed = F.from_json(payload, _PARSE_SCHEMA, _STRICT)
    alone = F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), _SHAPE_SCHEMA, {"allowSingleQuotes": "false"})) == 1
    inside = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), _INSIDE_SCHEMA, {"allowSingleQuotes": "false"})
    trimmed = F.btrim(payload, F.lit(_JSON_SPACE))
    # Most of these payloads were cut short, which the first checks see without parsing.
    good = trimmed.startswith("{") & trimmed.endswith("}") & parsed[_CORRUPT].isNull() & alone & inside["v"].isNotNull()
    return F.when(F.coalesce(good, F.lit(False)), F.struct(*[parsed[n].alias(n) for n, _ in EVENT_FIELDS]))


def decode_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``raw_message``, ``malformed`` and the typed event fields to ``df``.

    Event fields are null for malformed payloads. ``event_time`` is the RFC 3339
    timestamp in UTC truncated to microseconds, null when absent or not RFC 3339.

    Each step runs inside a one-row ``inline`` generator: filters on decoded
    fields (such as validation rules) cannot be pushed below a generator, so the
    JSON is parsed once per row instead of once per rule that reads a field.
    """
    p = F.col(payload)
    array = F.concat(F.lit("["), p, F.lit(","), F.xxhash64(p).cast("string"), F.lit("]"))
    staged = df.select("*", F.inline(F.array(F.struct(F.try_parse_json(array).alias("__parsed")))))
    event = F.when(F.col("__parsed").isNotNull(), _by_variant(p, F.col("__parsed"))).otherwise(_by_schema(p))
    staged = staged.select("*", F.inline(F.array(F.struct(event.alias("__event")))))
    fields = [parse_rfc3339(F.col("__event")[n]).alias("event_time") if n == "timestamp" else F.col("__event")[n].alias(n)
              for n, _ in EVENT_FIELDS]
    return (staged.select("*", p.alias("raw_message"), F.col("__event").isNull().alias("malformed"), *fields)
            .drop("__parsed", "__event"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with typed event fields; keeps position, key, payload and broker time."""
    return decode_payload(messages, "payload")


# Reference SQL (DuckDB) for the decoder: one row per topic position with the
# same fields. Timestamps are UTC without zone. It is the head of a WITH list;
# queries continue it with ", name AS (...)".
TOPIC_POSITIONS_CTE = r"""positions AS (
    SELECT partition, "offset", any_value(msg_key) AS msg_key, any_value(payload) AS payload,
           timezone('UTC', any_value(broker_time)) AS broker_time
    FROM topic_messages GROUP BY partition, "offset"
)"""

# Decodes the ``payload`` of a CTE named ``positions`` (partition, offset, msg_key, payload, broker_time).
PAYLOAD_DECODE_CTES = r"""parsed AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                   THEN payload::JSON END AS j
    FROM positions
), typed AS (
    SELECT *, (j IS NULL
               OR coalesce(json_type(j, '$.view_duration_ms') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
               OR coalesce(json_type(j, '$.view_duration_ms') = 'UBIGINT'
                           AND TRY_CAST(j ->> '$.view_duration_ms' AS BIGINT) IS NULL, false)
               OR coalesce(json_type(j, '$.is_bounce') NOT IN ('BOOLEAN', 'NULL'), false)) AS malformed
    FROM parsed
), fields AS (
    SELECT partition, "offset", msg_key, broker_time, payload, payload AS raw_message, malformed,
           CASE WHEN NOT malformed THEN j ->> '$.page_id' END AS page_id,
           CASE WHEN NOT malformed THEN j ->> '$.user_id' END AS user_id,
           CASE WHEN NOT malformed THEN TRY_CAST(j ->> '$.view_duration_ms' AS BIGINT) END AS view_duration_ms,
           CASE WHEN NOT malformed THEN j ->> '$.timestamp' END AS ts_text,
           CASE WHEN NOT malformed THEN j ->> '$.user_agent' END AS user_agent,
           CASE WHEN NOT malformed THEN j ->> '$.ip_address' END AS ip_address,
           CASE WHEN NOT malformed THEN j ->> '$.region' END AS region,
           CASE WHEN NOT malformed THEN TRY_CAST(j ->> '$.is_bounce' AS BOOLEAN) END AS is_bounce
    FROM typed
), decoded AS (
    SELECT * EXCLUDE (ts_text),
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
           THEN TRY_STRPTIME(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
                + to_microseconds(CAST(left(rpad(regexp_extract(ts_text, '\.(\d+)', 1), 9, '0'), 6) AS BIGINT))
                - to_minutes(CASE WHEN ts_text LIKE '%Z' THEN 0
                             ELSE (CASE WHEN substr(ts_text, -6, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(ts_text, -5, 2) AS BIGINT) * 60 + CAST(substr(ts_text, -2, 2) AS BIGINT))
                             END)
           END AS event_time
    FROM fields
)"""

TOPIC_DECODE_SQL = "\nWITH " + TOPIC_POSITIONS_CTE + ", " + PAYLOAD_DECODE_CTES

DECODE_MESSAGES_SQL = TOPIC_DECODE_SQL + """
SELECT partition, "offset", raw_message, malformed, page_id, user_id, view_duration_ms, event_time,
       user_agent, ip_address, region, is_bounce
FROM decoded"""
