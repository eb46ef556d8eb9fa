"""Validation of raw events against the event contracts.

Each event kind has a contract: its required keys, the JSON type and bounds
of each value, and no other keys. Validation lists every violated rule as a
code ``RULE:KEY`` (nested keys as ``OBJECT.KEY``), sorted and distinct:

* ``required`` - a required key is missing;
* ``type`` - the value has the wrong JSON type (``null`` included);
* ``minimum`` / ``maximum`` - a number is out of bounds;
* ``minLength`` / ``maxLength`` - a string is too short or too long, counted
  in Unicode code points;
* ``additional`` - a key the contract does not list;
* ``enum`` - the event type is not one of the known kinds.

An integer is a JSON number written without fraction or exponent. Extra keys
may be tolerated through a parameter (the emitted purchases and matches carry
a ``country`` the contracts do not allow). Validation runs on raw payloads,
before cleaning, and works on batch and streaming frames alike.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.functions import json_fields as jf
from gamelens.operators.decode import DOC, FIELDS, field, with_payload

@dataclass(frozen=True)
class Rule:
    """One key of a contract: its JSON type and bounds."""
    key: str
    kind: str                      # "string", "integer", "number", "id", "object"
    required: bool = True
    min_length: int | None = None
    max_length: int | None = None
    minimum: int | float | None = None
    maximum: int | float | None = None
    nested: tuple["Rule", ...] = dc_field(default_factory=tuple)


POSTMATCH_RULES = (
    Rule("coin-balance-after-match", "integer", minimum=0),
    Rule("level-after-match", "integer", minimum=0),
    Rule("device", "string", min_length=1, max_length=200),
    Rule("platform", "string", min_length=1, max_length=10),
)


def init_rules() -> tuple[Rule, ...]:
    return (
        Rule("event-type", "string"),
        Rule("time", "integer", minimum=0),
        Rule("user-id", "id", min_length=1, max_length=50, minimum=0),
        Rule("country", "string", min_length=1, max_length=100),
        Rule("platform", "string", min_length=1, max_length=100),
    )


def purchase_rules() -> tuple[Rule, ...]:
    return (
        Rule("event-type", "string"),
        Rule("time", "integer", minimum=0),
        Rule("purchase_value", "number", minimum=0),
        Rule("user-id", "id", min_length=1, max_length=50, minimum=0),
        Rule("product-id", "string", min_length=1, max_length=100),
    )


def match_rules(tier_minimum: int | None = 5, tier_maximum: int | None = None) -> tuple[Rule, ...]:
    """Match contract. The tier bounds are parameters: the contract file states
    its minimum twice (1, then 5); a last-key-wins reading gives 5."""
    return (
        Rule("event-type", "string"),
        Rule("time", "integer", minimum=0),
        Rule("user-a", "string", min_length=1, max_length=50),
        Rule("user-b", "string", min_length=1, max_length=50),
        Rule("user-a-postmatch-info", "object", nested=POSTMATCH_RULES),
        Rule("user-b-postmatch-info", "object", required=False, nested=POSTMATCH_RULES),
        Rule("winner", "string", min_length=1, max_length=50),
        Rule("game-tier", "integer", minimum=tier_minimum, maximum=tier_maximum),
        Rule("duration", "integer", minimum=0),
    )


def _code(rule: str, label: str) -> Column:
    return F.lit(f"{rule}:{label}")


def _value_checks(rule: Rule, v: Column, t: Column, label: str) -> list[Column]:
    """Checks of one value ``v`` whose JSON type name is ``t``; ``label`` is its path."""
    checks: list[Column] = []
    if rule.required:
        checks.append(F.when(v.isNull(), _code("required", label)))
    is_string = t == "STRING"
    wide = jf.written_integer(F.col("value"), *label.split("."))
    is_integer = F.when(jf.may_be_wide_integer(t), wide.isNotNull()).otherwise(t == "BIGINT")
    is_number = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    text_len = F.length(F.variant_get(v, "$", "string"))
    if rule.kind in ("string", "id"):
        ok = is_string | is_integer if rule.kind == "id" else is_string
        checks.append(F.when(v.isNotNull() & ~ok, _code("type", label)))
        if rule.min_length is not None:
            checks.append(F.when(is_string & (text_len < rule.min_length), _code("minLength", label)))
        if rule.max_length is not None:
            checks.append(F.when(is_string & (text_len > rule.max_length), _code("maxLength", label)))
    exact = approx = gate = None
    if rule.kind in ("integer", "id"):
        if rule.kind == "integer":
            checks.append(F.when(v.isNotNull() & ~is_integer, _code("type", label)))
        exact = F.try_variant_get(v, "$", "bigint")
        approx = F.try_variant_get(v, "$", "double")
        gate = is_integer
    elif rule.kind == "number":
        checks.append(F.when(v.isNotNull() & ~is_number, _code("type", label)))
        # Compared exactly as a decimal where the value fits, as a double beyond.
        exact = F.try_variant_get(v, "$", "decimal(38,18)")
        approx = F.try_variant_get(v, "$", "double")
        gate = is_number
    if exact is not None:
        for bound, code, op in ((rule.minimum, "minimum", operator.lt), (rule.maximum, "maximum", operator.gt)):
            if bound is not None:
                outside = F.when(exact.isNotNull(), op(exact, F.lit(bound))).otherwise(op(approx, F.lit(bound)))
                checks.append(F.when(gate & outside, _code(code, label)))
    if rule.kind == "object":
        checks.append(F.when(v.isNotNull() & ~t.startswith("OBJECT"), _code("type", label)))
    return checks


def _struct_type(keys) -> str:
    return "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"


def _object_values(obj: Column, keys: list[str]) -> Column:
    """An object's known values and all its keys."""
    all_keys = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    return F.struct(F.try_variant_get(obj, "$", _struct_type(keys)).alias("v"), all_keys.alias("keys"))


def _value_types(values: Column, keys: list[str]) -> Column:
    """The JSON type names of an object's known values."""
    return F.struct(*[jf.json_type(values[k]).alias(k) for k in keys])


def _additional(keys: Column, allowed: list[str], prefix: str) -> Column:
    extra = F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))
    return F.transform(extra, lambda k: F.concat(F.lit(f"additional:{prefix}"), k))


NESTED = ("user-a-postmatch-info", "user-b-postmatch-info")


def with_contract_parts(raw: DataFrame) -> DataFrame:
    """Parse usable payloads and materialise, once per row, the values, type
    names and key lists that every contract reads (top level and both
    post-match objects)."""
    top_keys = list(dict.fromkeys(r.key for rules in (init_rules(), purchase_rules(), match_rules())
                                  for r in rules))
    nested_keys = [r.key for r in POSTMATCH_RULES]
    usable = with_payload(raw).where(F.col(FIELDS).isNotNull())
    once = lambda df, value, name: df.select("*", F.explode(F.array(value)).alias(name))
    top = once(once(usable, _object_values(F.col(DOC), top_keys), "_c"), _value_types(F.col("_c.v"), top_keys), "_c_types")
    nested = [F.when(F.col("_c_types")[k].startswith("OBJECT"), _object_values(F.col("_c.v")[k], nested_keys))
              .alias(k) for k in NESTED]
    types = [_value_types(F.col("_n")[k]["v"], nested_keys).alias(k) for k in NESTED]
    return once(once(top, F.struct(*nested), "_n"), F.struct(*types), "_n_types")


def _violations(rules: tuple[Rule, ...], tolerated: tuple[str, ...], parts: str, types: str, prefix: str) -> Column:
    allowed = [r.key for r in rules] + list(tolerated)
    checks: list[Column] = []
    nested_lists: list[Column] = []
    for rule in rules:
        v = F.col(f"{parts}.v")[rule.key]
        t = F.col(types)[rule.key]
        label = prefix + rule.key
        checks.extend(_value_checks(rule, v, t, label))
        if rule.kind == "object" and rule.nested:
            inner = _violations(rule.nested, (), f"_n.`{rule.key}`", f"_n_types.`{rule.key}`", label + ".")
            nested_lists.append(F.coalesce(inner, F.array().cast("array<string>")))
    scalar = F.array_except(F.array(*checks), F.array(F.lit(None).cast("string")))
    keys = F.col(f"{parts}.keys")
    return F.when(keys.isNotNull(), F.concat(scalar, _additional(keys, allowed, prefix), *nested_lists))


def violations_for(rules: tuple[Rule, ...], tolerated: tuple[str, ...] = ()) -> Column:
    """Sorted, distinct violation codes over :func:`with_contract_parts` rows.

    Spark compiles no argument of a function that takes a lambda, ``array_sort`` and
    ``array_compact`` included, so the checks stand in none.
    """
    return F.sort_array(F.array_distinct(_violations(rules, tolerated, "_c", "_c_types", "")))


def validate_kind(raw: DataFrame, kind: str, rules: tuple[Rule, ...],
                  tolerated: tuple[str, ...] = ()) -> DataFrame:
    """``msg_offset, violations`` for usable payloads whose event type is exactly ``kind``."""
    return (with_contract_parts(raw).where(jf.json_string(field("event-type")) == kind)
            .select("msg_offset", violations_for(rules, tolerated).alias("violations")))


def validate_init(raw: DataFrame, tolerated: tuple[str, ...] = ()) -> DataFrame:
    return validate_kind(raw, "init", init_rules(), tolerated)


def validate_purchase(raw: DataFrame, tolerated: tuple[str, ...] = ()) -> DataFrame:
    return validate_kind(raw, "in-app-purchase", purchase_rules(), tolerated)


def validate_match(raw: DataFrame, tolerated: tuple[str, ...] = (), tier_minimum: int | None = 5,
                   tier_maximum: int | None = None) -> DataFrame:
    return validate_kind(raw, "match", match_rules(tier_minimum, tier_maximum), tolerated)


def validate_raw_events(raw: DataFrame, tolerated: tuple[str, ...] = (), tier_minimum: int | None = 5,
                        tier_maximum: int | None = None) -> DataFrame:
    """``msg_offset, event_type, violations`` for every usable payload.

    The contract is chosen by the exact event type; a missing, non-string or
    unknown event type gives a single ``required``, ``type`` or ``enum`` code.
    """
    v = field("event-type")
    event_type = jf.json_string(v)
    by_kind = {"init": init_rules(), "in-app-purchase": purchase_rules(),
               "match": match_rules(tier_minimum, tier_maximum)}
    violations = F.when(v.isNull(), F.array(F.lit("required:event-type"))) \
        .when(event_type.isNull(), F.array(F.lit("type:event-type")))
    for kind, rules in by_kind.items():
        violations = violations.when(event_type == kind, violations_for(rules, tolerated))
    violations = violations.otherwise(F.array(F.lit("enum:event-type")))
    return with_contract_parts(raw).select("msg_offset", event_type.alias("event_type"),
                                           violations.alias("violations"))


def contract_violation_summary(validated: DataFrame) -> DataFrame:
    """Messages per (event type, violation code); valid messages add nothing.

    A plain ``explode`` would first filter for messages with violations, and so
    check each message twice.
    """
    return (validated.select("event_type", F.explode_outer("violations").alias("violation"))
            .where(F.col("violation").isNotNull()).groupBy("event_type", "violation").agg(F.count(F.lit(1)).alias("messages")))
