"""Quarantine of raw messages that the cleaner cannot handle.

Each message gets at most one ``reject_reason``; the first that applies wins:

1. ``malformed_json`` - NULL or empty payload, invalid UTF-8, not exactly one
   JSON value, or a key repeated in any object;
2. ``not_an_object`` - the top-level value is a scalar, ``null`` or an array;
3. ``bad_postmatch_info`` - a post-match key is present with a value that is
   not an object (``null`` included), on any event type;
4. ``bad_country`` - ``country`` is an array or an object.

Everything else is forwarded, including unknown event types and keys, and
NULL or numeric countries. Forwarded plus quarantined is always the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.functions import json_fields as jf
from gamelens.operators.decode import DOC, FIELDS, field, with_payload

REASONS = ("malformed_json", "not_an_object", "bad_postmatch_info", "bad_country")


def _present_but_not_object(v: Column) -> Column:
    return v.isNotNull() & ~jf.is_object(v)


def reject_reason() -> Column:
    """The first reject reason that applies to a parsed message, else NULL."""
    country = field("country")
    return (F.when(F.col(DOC).isNull(), F.lit("malformed_json"))
             .when(F.col(FIELDS).isNull(), F.lit("not_an_object"))
             .when(_present_but_not_object(field("user-a-postmatch-info"))
                   | _present_but_not_object(field("user-b-postmatch-info")),
                   F.lit("bad_postmatch_info"))
             .when(jf.is_array(country) | jf.is_object(country), F.lit("bad_country")))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for forwarded messages) to the parsed log."""
    decoded = with_payload(raw)
    if "reject_reason" in decoded.columns:
        return decoded
    return decoded.withColumn("reject_reason", reject_reason())


def quarantined(raw: DataFrame) -> DataFrame:
    """Messages set aside, with their reason: ``msg_offset, reject_reason``."""
    return (with_reject_reason(raw).where(F.col("reject_reason").isNotNull())
            .select("msg_offset", "reject_reason"))


def quarantined_messages(raw: DataFrame) -> DataFrame:
    """Quarantined messages with their original log columns and the reason."""
    cols = [c for c in ("msg_offset", "log_partition", "broker_ts", "value") if c in raw.columns]
    return (with_reject_reason(raw).where(F.col("reject_reason").isNotNull())
            .select(*cols, "reject_reason"))


def forwarded(raw: DataFrame) -> DataFrame:
    """Messages that flow on to cleaning, with the parsed payload kept."""
    return with_reject_reason(raw).where(F.col("reject_reason").isNull())


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Count of quarantined messages per reason that occurs."""
    return quarantined(raw).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))
