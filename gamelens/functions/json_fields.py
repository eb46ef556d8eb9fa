"""Decoding of raw JSON payloads into typed columns.

A payload is *usable* when it is non-null, valid UTF-8 and exactly one JSON
object with no key repeated in any object. Everything else decodes to NULL
fields. Fields are read with exact, case-sensitive keys, and each typed field
takes only the JSON type it is meant to have:

* a string field takes a JSON string as written, else NULL;
* an id field takes a JSON string, or the decimal text of a JSON integer;
* an integer field takes a JSON integer (no fraction, no exponent);
* a number field takes any JSON number.

The payload is parsed into a ``VARIANT`` with ``try_parse_json``, which
rejects duplicate keys at every level. The text is wrapped in an array after
which an end mark follows, so that trailing content after the first value is
detected (see :func:`payload_document`). The JSON type of a field is read with
``schema_of_variant``, which reports ``BIGINT`` for integers, ``DECIMAL`` or
``DOUBLE`` for other numbers, ``STRING``, ``BOOLEAN``, ``VOID`` for JSON null,
and ``OBJECT<...>`` / ``ARRAY<...>`` for containers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys read from an event payload, as they appear on the wire.
EVENT_KEYS = [
    "event-type", "time", "user-id", "country", "platform", "purchase_value",
    "product-id", "user-a", "user-b", "winner", "game-tier", "duration",
    "user-a-postmatch-info", "user-b-postmatch-info",
]

# Keys of the post-match object of each match player.
POSTMATCH_KEYS = ["coin-balance-after-match", "level-after-match", "device", "platform"]

# Largest epoch second that is still a valid calendar time (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799


def _struct_of_variants(keys: list[str]) -> str:
    return "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"


EVENT_FIELDS_TYPE = _struct_of_variants(EVENT_KEYS)
OBJECT_PROBE_TYPE = "struct<`_`:variant>"
POSTMATCH_FIELDS_TYPE = _struct_of_variants(POSTMATCH_KEYS)


def payload_text(value: Column) -> Column:
    """The payload bytes as a string, NULL unless they are valid UTF-8."""
    text = value.cast("string")
    return F.when(value.isNotNull() & F.is_valid_utf8(text), text)


# Drawn once per process: the same literal in every plan keeps Spark's cache
# of generated code warm, and no client can know it in advance.
END_MARK = f"end of payload {uuid.uuid4().hex}"


def wrapped_payload(value: Column) -> Column:
    """The payload parsed as ``[payload, mark]``, NULL where that is no JSON.

    This is the one expensive step; see :func:`payload_document` for the mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload_text(value), F.lit("," + json.dumps(END_MARK) + "]")))


def payload_document(wrapped: Column) -> Column:
    """The payload as a VARIANT, NULL unless it is exactly one JSON value.

    ``wrapped`` is a column holding :func:`wrapped_payload`. The parser stops
    after the first complete value and ignores what follows, so the payload is
    exactly one value only when the second element is the mark and there is no
    third: trailing text, a second value or a stray ``]`` in the payload all
    move or break the mark, and no client can know the mark in advance to forge
    it. The value may be any JSON type; use :func:`is_object` to require an
    object.
    """
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.variant_get(wrapped, "$[2]", "variant")
    return F.when((second == F.lit(END_MARK)) & third.isNull(), first)


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT value, NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object; NULL when absent.

    Probes a cast to a one-field struct, which looks up a single key in an
    object and fails for any other type, instead of rendering the type name
    of the whole (possibly nested) value.
    """
    return F.when(v.isNotNull(), F.try_variant_get(v, "$", OBJECT_PROBE_TYPE).isNotNull())


def is_array(v: Column) -> Column:
    """True when the VARIANT holds a JSON array; NULL when absent."""
    return F.when(v.isNotNull(), F.try_variant_get(v, "$", "array<variant>").isNotNull())


def event_fields(doc: Column) -> Column:
    """The known top-level fields of an object payload, each still a VARIANT.

    NULL when the document is not a JSON object. Missing keys are NULL.
    """
    return F.try_variant_get(doc, "$", EVENT_FIELDS_TYPE)


def postmatch_fields(v: Column) -> Column:
    """The known fields of a post-match object; NULL unless ``v`` is an object."""
    return F.try_variant_get(v, "$", POSTMATCH_FIELDS_TYPE)


def json_string(v: Column) -> Column:
    """A JSON string value as written; NULL for any other type."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """A JSON integer (no fraction, no exponent) as a bigint; NULL otherwise."""
    return F.when(json_type(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def may_be_wide_integer(json_type_name: Column) -> Column:
    """Whether a value of this type could be an integer beyond 64 bits."""
    return (json_type_name == "DOUBLE") | json_type_name.startswith("DECIMAL")


def written_integer(value: Column, *path: str) -> Column:
    """The digits of the JSON integer at ``path`` as written in a payload.

    A VARIANT keeps integers beyond 64 bits as decimals or doubles; the text
    tells whether a fraction or exponent was written. NULL for all else.
    """
    kind, at = "string", path[-1]
    for key in reversed(path):
        kind = f"struct<`{key}`:{kind}>"
    text = F.from_json(value.cast("string"), kind)
    for at in path:
        text = text[at]
    return F.when(text.rlike("^-?[0-9]+$"), text)


def json_id(v: Column, wide: Column | None = None) -> Column:
    """A player id: a JSON string, or the decimal text of a JSON integer.

    ``wide`` gives the digits of integers beyond 64 bits, see
    :func:`written_integer`; it is only computed for such values.
    """
    t = json_type(v)
    known = F.when(t == "STRING", F.variant_get(v, "$", "string")) \
        .when(t == "BIGINT", F.variant_get(v, "$", "bigint").cast("string"))
    return known if wide is None else known.when(may_be_wide_integer(t), wide)


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def json_number(v: Column) -> Column:
    """Any JSON number as a double; NULL for strings and other types."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


# Stands for amounts of 28 integer digits or more: no total that holds one fits
# the money type, so such a total is NULL instead of too small.
BEYOND_MONEY = 10 ** 28


def json_amount_cents(v: Column) -> Column:
    """A JSON number rounded half-up to cents from its written decimal value.

    Decimal literals keep their written digits in the VARIANT, so ``2.675``
    rounds to ``2.68``. Only the third decimal decides the rounding, so digits
    past it are cut off. The result is ``decimal(38,2)``; amounts beyond
    ``BEYOND_MONEY`` take its value.
    """
    t = json_type(v)
    plain = F.regexp_extract(F.variant_get(v, "$", "string"), r"^(-?[0-9]+(\.[0-9]{0,3})?)", 1)
    exact = F.when(t.startswith("DECIMAL"), F.round(plain.try_cast("decimal(38,3)"), 2).cast("decimal(38,2)")) \
        .otherwise(F.coalesce(F.round(F.try_variant_get(v, "$", "decimal(38,18)"), 2).cast("decimal(38,2)"),
                              F.try_variant_get(v, "$", "decimal(38,2)")))
    limit = F.lit(str(BEYOND_MONEY)).cast("decimal(38,2)")
    beyond = F.when(F.try_variant_get(v, "$", "double") < 0, -limit).otherwise(limit).cast("decimal(38,2)")
    return F.when(is_json_number(v), F.when(F.abs(exact) < limit, exact).otherwise(beyond))


def epoch_seconds(v: Column) -> Column:
    """An event time: a JSON integer from 0 to 9999-12-31 in epoch seconds."""
    t = json_integer(v)
    return F.when((t >= 0) & (t <= F.lit(MAX_EPOCH_SECONDS)), t)
