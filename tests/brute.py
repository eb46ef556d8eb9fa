"""Plain-Python statements of the decoding and cleaning rules, for tests.

Slow and single-threaded on purpose: each rule is written as directly as
possible so the Spark operators can be checked against it row by row.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

MAX_EPOCH_SECONDS = 253402300799
COUNTRY_NAMES = {"US": "United States", "PT": "Portugal", "GB": "United Kingdom", "BR": "Brazil",
                 "FR": "France", "DE": "Germany", "IT": "Italy", "ES": "Spain"}
POSTMATCH = ("user-a-postmatch-info", "user-b-postmatch-info")


class Malformed(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise Malformed(name)


def parse(value: bytes | None):
    """The payload as a Python value, or raise Malformed."""
    if value is None:
        raise Malformed("null")
    try:
        text = bytes(value).decode("utf-8")
        return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant,
                          parse_float=Decimal)
    except (UnicodeDecodeError, ValueError) as exc:
        raise Malformed(str(exc)) from exc


def reject_reason(value):
    try:
        doc = parse(value)
    except Malformed:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "not_an_object"
    for key in POSTMATCH:
        if key in doc and not isinstance(doc[key], dict):
            return "bad_postmatch_info"
    if isinstance(doc.get("country"), (list, dict)):
        return "bad_country"
    return None


def usable(value):
    try:
        doc = parse(value)
    except Malformed:
        return None
    return doc if isinstance(doc, dict) else None


def is_int(x):
    return type(x) is int


def is_number(x):
    return type(x) in (int, Decimal, float)


def string(x):
    return x if type(x) is str else None


def ident(x):
    if type(x) is str:
        return x
    if is_int(x):
        return str(x)
    return None


def epoch(x):
    return x if is_int(x) and 0 <= x <= MAX_EPOCH_SECONDS else None


def mixed_fields(value):
    doc = usable(value)
    if doc is None:
        return dict(event_type=None, time=None, user_id=None, country=None, platform=None,
                    purchase_value=None, product_id=None)
    pv = doc.get("purchase_value")
    return dict(
        event_type=string(doc.get("event-type")), time=epoch(doc.get("time")),
        user_id=ident(doc.get("user-id")), country=string(doc.get("country")),
        platform=string(doc.get("platform")),
        purchase_value=float(pv) if is_number(pv) else None,
        product_id=string(doc.get("product-id")))


def cents(x):
    if not is_number(x):
        return None
    return Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def clean(doc: dict) -> dict:
    out = dict(doc)
    if type(out.get("platform")) is str:
        out["platform"] = out["platform"].upper()
    for key in POSTMATCH:
        if key in out and isinstance(out[key], dict):
            inner = dict(out[key])
            if type(inner.get("platform")) is str:
                inner["platform"] = inner["platform"].upper()
            out[key] = inner
    if type(out.get("country")) is str:
        out["country"] = COUNTRY_NAMES.get(out["country"], out["country"])
    return out


def _check(rules, obj, prefix, tolerated=()):
    """The violation codes of one object against ``rules``."""
    out = set()
    for key, kind, required, lo, hi, minimum, maximum, nested in rules:
        label = prefix + key
        if key not in obj:
            if required:
                out.add(f"required:{label}")
            continue
        v = obj[key]
        if kind in ("string", "id"):
            ok = type(v) is str or (kind == "id" and is_int(v))
            if not ok:
                out.add(f"type:{label}")
            if type(v) is str:
                if lo is not None and len(v) < lo:
                    out.add(f"minLength:{label}")
                if hi is not None and len(v) > hi:
                    out.add(f"maxLength:{label}")
        if kind == "integer" and not is_int(v):
            out.add(f"type:{label}")
        if kind == "number" and not is_number(v):
            out.add(f"type:{label}")
        numeric = is_int(v) if kind in ("integer", "id") else is_number(v) if kind == "number" else False
        if numeric:
            if minimum is not None and v < minimum:
                out.add(f"minimum:{label}")
            if maximum is not None and v > maximum:
                out.add(f"maximum:{label}")
        if kind == "object":
            if not isinstance(v, dict):
                out.add(f"type:{label}")
            else:
                out |= _check(nested, v, label + ".")
    allowed = {r[0] for r in rules} | set(tolerated)
    out |= {f"additional:{prefix}{k}" for k in obj if k not in allowed}
    return out


POSTMATCH_RULES = [("coin-balance-after-match", "integer", True, None, None, 0, None, []),
                   ("level-after-match", "integer", True, None, None, 0, None, []),
                   ("device", "string", True, 1, 200, None, None, []),
                   ("platform", "string", True, 1, 10, None, None, [])]
CONTRACTS = {
    "init": [("event-type", "string", True, None, None, None, None, []),
             ("time", "integer", True, None, None, 0, None, []),
             ("user-id", "id", True, 1, 50, 0, None, []),
             ("country", "string", True, 1, 100, None, None, []),
             ("platform", "string", True, 1, 100, None, None, [])],
    "in-app-purchase": [("event-type", "string", True, None, None, None, None, []),
                        ("time", "integer", True, None, None, 0, None, []),
                        ("purchase_value", "number", True, None, None, 0, None, []),
                        ("user-id", "id", True, 1, 50, 0, None, []),
                        ("product-id", "string", True, 1, 100, None, None, [])],
    "match": [("event-type", "string", True, None, None, None, None, []),
              ("time", "integer", True, None, None, 0, None, []),
              ("user-a", "string", True, 1, 50, None, None, []),
              ("user-b", "string", True, 1, 50, None, None, []),
              ("user-a-postmatch-info", "object", True, None, None, None, None, POSTMATCH_RULES),
              ("user-b-postmatch-info", "object", False, None, None, None, None, POSTMATCH_RULES),
              ("winner", "string", True, 1, 50, None, None, []),
              ("game-tier", "integer", True, None, None, 5, None, []),
              ("duration", "integer", True, None, None, 0, None, [])],
}


def violations(doc: dict) -> list[str]:
    if "event-type" not in doc:
        return ["required:event-type"]
    kind = doc["event-type"]
    if type(kind) is not str:
        return ["type:event-type"]
    if kind not in CONTRACTS:
        return ["enum:event-type"]
    return sorted(_check(CONTRACTS[kind], doc, ""))
