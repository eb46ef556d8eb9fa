"""Cleaning of forwarded events: platform upper case and country names.

The cleaner works on the open payload, so it keeps what it does not know:
unknown keys, explicit nulls, integer ids and non-string platforms survive
and no key is added. The payload is taken apart as ``map<string,variant>``,
the three known values are rewritten, and the map is written back as JSON.
Key order, spacing and number spelling of the output are not preserved.

Upper case is the full Unicode mapping (``"ß"`` becomes ``"SS"``), without
trimming. Country codes are matched exactly against the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.functions import json_fields as jf
from gamelens.functions.country import map_country
from gamelens.operators import quarantine
from gamelens.operators.decode import DOC, MIXED_COLUMNS, field, mixed_event_columns, with_payload

POSTMATCH_KEYS = ("user-a-postmatch-info", "user-b-postmatch-info")


def _upper_string_variant(x: Column) -> Column:
    return F.upper(F.variant_get(x, "$", "string")).cast("variant")


def _clean_nested(k: Column, x: Column) -> Column:
    return F.when((k == "platform") & (jf.json_type(x) == "STRING"), _upper_string_variant(x)).otherwise(x)


def _clean_top(mapping: dict[str, str] | None):
    def clean(k: Column, x: Column) -> Column:
        t = jf.json_type(x)
        nested = F.to_variant_object(
            F.transform_values(F.variant_get(x, "$", "map<string,variant>"), _clean_nested))
        country = map_country(F.variant_get(x, "$", "string"), mapping).cast("variant")
        return (F.when((k == "platform") & (t == "STRING"), _upper_string_variant(x))
                 .when(k.isin(*POSTMATCH_KEYS) & jf.is_object(x), nested)
                 .when((k == "country") & (t == "STRING"), country)
                 .otherwise(x))
    return clean


def cleaned_event_json(doc: Column, mapping: dict[str, str] | None = None,
                       replaced: dict[str, Column] | None = None) -> Column:
    """The cleaned payload of an object document, as JSON text.

    ``replaced`` gives new VARIANT values for top-level keys, where present.
    """
    def value(k: Column, x: Column) -> Column:
        new = _clean_top(mapping)(k, x)
        for key, replacement in (replaced or {}).items():
            new = F.when(k == key, replacement).otherwise(new)
        return new
    return F.to_json(F.transform_values(F.variant_get(doc, "$", "map<string,variant>"), value))


def enrich_events(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """One cleaned JSON event per forwarded message: ``msg_offset, event``."""
    return (quarantine.forwarded(raw)
            .select("msg_offset", cleaned_event_json(F.col(DOC), mapping).alias("event")))


def clean_typed_columns(events: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Apply the cleaning to decoded ``platform`` and ``country`` columns."""
    return (events.withColumn("platform", F.upper(F.col("platform")))
                  .withColumn("country", map_country(F.col("country"), mapping)))


def parse_enriched_events(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """The seven KPI fields of the cleaned log, one row per forwarded message.

    Equal to decoding the cleaned JSON, computed from the raw decode so that
    values the JSON round trip would respell (``7.0`` as ``7``) keep the
    meaning they had on the wire.
    """
    decoded = quarantine.forwarded(raw).select("msg_offset", *mixed_event_columns())
    return clean_typed_columns(decoded, mapping).select("msg_offset", *MIXED_COLUMNS)


def upper_platform(raw: DataFrame) -> DataFrame:
    """Messages with a string ``platform``: the value as sent and upper-cased."""
    platform = jf.json_string(field("platform"))
    return (with_payload(raw).where(platform.isNotNull())
            .select("msg_offset", platform.alias("platform"), F.upper(platform).alias("platform_upper")))


def _nested_platform(key: str) -> Column:
    return jf.json_string(jf.postmatch_fields(field(key))["platform"])


def upper_nested_platform(raw: DataFrame) -> DataFrame:
    """Upper-cased platforms of both post-match objects, for payloads holding one."""
    a = _nested_platform("user-a-postmatch-info")
    b = _nested_platform("user-b-postmatch-info")
    return (with_payload(raw).where(a.isNotNull() | b.isNotNull())
            .select("msg_offset", F.upper(a).alias("user_a_platform"), F.upper(b).alias("user_b_platform")))


def map_country_name(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Messages with a string ``country``: the code as sent and its mapped name."""
    code = jf.json_string(field("country"))
    return (with_payload(raw).where(code.isNotNull())
            .select("msg_offset", code.alias("country_code"), map_country(code, mapping).alias("country")))


def lookup_country_names(df: DataFrame, lookup: DataFrame, code_col: str = "country",
                         out_col: str = "country") -> DataFrame:
    """Replace ``code_col`` by ``country_name`` from a lookup table, exact match.

    Values with no match are kept. The lookup is reduced to one name per code
    first, so every input row keeps exactly one row. Spark broadcasts the
    lookup when its size is below the session's broadcast threshold.
    """
    names = (lookup.groupBy(F.col("code").alias("_code"))
             .agg(F.min("country_name").alias("_country_name")))
    joined = df.join(names, df[code_col] == names["_code"], "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_country_name"), F.col(code_col)))
            .drop("_code", "_country_name"))


def map_country_name_lookup(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Messages with a string ``country`` mapped through the lookup table."""
    code = jf.json_string(field("country"))
    coded = with_payload(raw).where(code.isNotNull()).select("msg_offset", code.alias("country_code"))
    return lookup_country_names(coded, lookup, "country_code", "country").select(
        "msg_offset", "country_code", "country")
