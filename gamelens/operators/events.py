"""Decoded event frames that the metric jobs start from.

* :func:`all_events` - every raw message decoded (bad ones with NULL fields);
  the daily report reads raw launches from it.
* :func:`forwarded_events` - messages that pass the quarantine, decoded from
  the raw payload.
* :func:`cleaned_events` - forwarded events with the cleaning applied to
  ``platform`` and ``country``, as the enriched log carries them.

Each frame has ``msg_offset, broker_ts, event_type, time, event_time,
event_date, user_id, country, platform, purchase_value, product_id, amount``
and the match fields ``user_a, user_b, winner, game_tier, duration``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.operators import quarantine
from gamelens.operators.decode import decode_event_rows, match_columns
from gamelens.operators.enrich import clean_typed_columns

EVENT_COLUMNS = [
    "msg_offset", "log_partition", "broker_ts", "event_type", "time", "event_time", "event_date",
    "user_id", "country", "platform", "purchase_value", "product_id", "amount",
    "user_a", "user_b", "winner", "game_tier", "duration",
]


def all_events(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every raw message decoded into the wide event row."""
    return decode_event_rows(raw, zone).select(*EVENT_COLUMNS)


def forwarded_events(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Decoded rows of the messages that pass the quarantine."""
    decoded = decode_event_rows(raw, zone).withColumn("reject_reason", quarantine.reject_reason())
    return decoded.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)


def forwarded_matches(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Matches that pass the quarantine, with both players' post-match objects."""
    decoded = decode_event_rows(raw, zone).withColumn("reject_reason", quarantine.reject_reason())
    return (decoded.where(F.col("reject_reason").isNull() & (F.col("event_type") == "match"))
            .select("msg_offset", "time", "event_date", *match_columns()))


def distinct_matches(raw: DataFrame) -> DataFrame:
    """Matches that pass the quarantine; a payload that was sent again is one match."""
    decoded = decode_event_rows(raw).where((F.col("event_type") == "match") & quarantine.reject_reason().isNull())
    match = F.struct("user_a", "user_b", "winner", "time", "duration")
    return (decoded.groupBy(F.unhex(F.sha2("value", 256)).alias("digest")).agg(F.any_value(match).alias("match"))
            .select("match.*"))


def cleaned_events(raw: DataFrame, mapping: dict[str, str] | None = None, zone: str = "UTC") -> DataFrame:
    """Forwarded rows with upper-cased ``platform`` and mapped ``country``."""
    return clean_typed_columns(forwarded_events(raw, zone), mapping)

