"""Column expressions shared by the operators."""

from gamelens.functions.country import COUNTRY_NAMES, map_country
from gamelens.functions.json_fields import (
    epoch_seconds, event_fields, is_object, json_amount_cents, json_id,
    json_integer, json_number, json_string, json_type, payload_document, wrapped_payload, written_integer,
    payload_text, postmatch_fields,
)
from gamelens.functions.time import event_date, event_time, window_bounds

__all__ = [
    "COUNTRY_NAMES", "map_country", "epoch_seconds", "event_fields", "is_object",
    "json_amount_cents", "json_id", "json_integer", "json_number", "json_string",
    "json_type", "payload_document", "wrapped_payload", "written_integer", "payload_text", "postmatch_fields",
    "event_date", "event_time", "window_bounds",
]
