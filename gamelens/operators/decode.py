"""Decoding of the raw event log into typed event rows.

The raw log has one row per broker message: ``msg_offset``, ``log_partition``,
``broker_ts`` and the payload bytes in ``value``. :func:`with_payload` parses
each payload once; the ``parse_*`` operators then project the typed fields that
the metric jobs read. The same functions serve batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.functions import json_fields as jf
from gamelens.functions.time import event_date, event_time

DOC = "_doc"
FIELDS = "_fields"

INIT_COLUMNS = ["event_type", "time", "user_id", "country", "platform"]
MIXED_COLUMNS = INIT_COLUMNS + ["purchase_value", "product_id"]
POSTMATCH_STRUCT = ("struct<coin_balance_after_match:bigint,level_after_match:bigint,"
                    "device:string,platform:string>")


def with_payload(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload (``_doc``) and its known fields (``_fields``).

    ``_doc`` is NULL for payloads that are not exactly one JSON value in valid
    UTF-8; ``_fields`` is NULL unless the payload is a usable JSON object.
    """
    if FIELDS in raw.columns:
        return raw
    # Each value is produced by a one-element generator rather than a plain
    # projection. The optimizer pushes filters through projections by
    # inlining their expressions, which would re-parse the payload once per
    # reference; it cannot push them below a generator, so the payload is
    # parsed exactly once per row. The parse stands alone in the first
    # generator: generated code does not share it between the end-mark checks.
    wrapped = raw.select("*", F.explode(F.array(jf.wrapped_payload(F.col(value_col)))).alias("_wrapped"))
    parsed = wrapped.select("*", F.explode(F.array(jf.payload_document(F.col("_wrapped")))).alias(DOC)).drop("_wrapped")
    return parsed.select("*", F.explode(F.array(jf.event_fields(F.col(DOC)))).alias(FIELDS))


def field(key: str) -> Column:
    """A top-level payload field as a VARIANT (NULL when missing or unusable)."""
    return F.col(FIELDS)[key]


def id_field(key: str) -> Column:
    """A top-level player id; integers of any width keep their digits."""
    return jf.json_id(field(key), jf.written_integer(F.col("value"), key))


def mixed_event_columns() -> list[Column]:
    """The seven mixed-event fields the per-minute KPIs read."""
    return [
        jf.json_string(field("event-type")).alias("event_type"),
        jf.epoch_seconds(field("time")).alias("time"),
        id_field("user-id").alias("user_id"),
        jf.json_string(field("country")).alias("country"),
        jf.json_string(field("platform")).alias("platform"),
        jf.json_number(field("purchase_value")).alias("purchase_value"),
        jf.json_string(field("product-id")).alias("product_id"),
    ]


def amount_column() -> Column:
    """The purchase amount rounded half-up to cents."""
    return jf.json_amount_cents(field("purchase_value")).alias("amount")


def postmatch_info(key: str) -> Column:
    """A post-match object as a typed struct; NULL when missing or not an object."""
    v = field(key)
    p = jf.postmatch_fields(v)
    info = F.struct(
        jf.json_integer(p["coin-balance-after-match"]).alias("coin_balance_after_match"),
        jf.json_integer(p["level-after-match"]).alias("level_after_match"),
        jf.json_string(p["device"]).alias("device"),
        jf.json_string(p["platform"]).alias("platform"),
    )
    return F.when(p.isNotNull(), info).cast(POSTMATCH_STRUCT)


def match_columns() -> list[Column]:
    """Typed match fields: both players, winner, tier, duration and post-match info."""
    return [
        id_field("user-a").alias("user_a"),
        id_field("user-b").alias("user_b"),
        id_field("winner").alias("winner"),
        jf.json_integer(field("game-tier")).alias("game_tier"),
        jf.json_integer(field("duration")).alias("duration"),
        postmatch_info("user-a-postmatch-info").alias("user_a_info"),
        postmatch_info("user-b-postmatch-info").alias("user_b_info"),
    ]


def parse_all_events(raw: DataFrame) -> DataFrame:
    """One row per raw message with the seven mixed-event fields.

    Bad payloads keep their row with all fields NULL.
    """
    return with_payload(raw).select("msg_offset", *mixed_event_columns())


def parse_init_events(raw: DataFrame) -> DataFrame:
    """One row per raw message with the five launch fields of the daily report."""
    return with_payload(raw).select("msg_offset", *mixed_event_columns()[:5])


def parse_match_events(raw: DataFrame) -> DataFrame:
    """Typed match rows for usable payloads whose ``event-type`` is exactly ``match``."""
    decoded = with_payload(raw)
    return (decoded
            .where(jf.json_string(field("event-type")) == "match")
            .select("msg_offset", jf.epoch_seconds(field("time")).alias("time"), *match_columns()))


def decode_event_rows(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """The wide typed event row: mixed fields, event time and date, match fields.

    Match fields are filled only for events whose type is exactly ``match``.
    Rows are not filtered; callers pick forwarded messages.
    """
    decoded = with_payload(raw)
    is_match = jf.json_string(field("event-type")) == "match"
    log_cols = [c for c in ("msg_offset", "log_partition", "broker_ts", "value") if c in raw.columns]
    base = decoded.select(
        *log_cols, DOC, FIELDS,
        *mixed_event_columns(), amount_column(),
        *[F.when(is_match, c).alias(name) for c, name in zip(match_columns()[:5], [
            "user_a", "user_b", "winner", "game_tier", "duration"])],
    )
    return (base.withColumn("event_time", event_time(F.col("time")))
                .withColumn("event_date", event_date(F.col("time"), zone)))


def filter_event_type(events: DataFrame, kinds: tuple[str, ...] = ("init", "in-app-purchase", "match")) -> DataFrame:
    """Keep events whose type equals one of ``kinds`` exactly (case and spaces count)."""
    return events.where(F.col("event_type").isin(*kinds))
