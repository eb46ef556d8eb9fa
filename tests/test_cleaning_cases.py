"""Cleaning and quarantine on one message per case, including broken ones.

Payloads are made up for the test; some are deliberately corrupted.
"""

import json

import pytest

from helpers import raw_log
from gamelens.operators import enrich, quarantine

FORWARDED = [
    ('{"platform":"ios","country":"GB"}', {"platform": "IOS", "country": "United Kingdom"}),
    ('{"platform":" straße","country":"us"}', {"platform": " STRASSE", "country": "us"}),
    ('{"platform":"ﬁre"}', {"platform": "FIRE"}),
    ('{"platform":7,"country":null,"extra":[1,"x"]}', {"platform": 7, "country": None, "extra": [1, "x"]}),
    ('{"user-a-postmatch-info":{"platform":"ps5","device":"ps5-1"}}',
     {"user-a-postmatch-info": {"platform": "PS5", "device": "ps5-1"}}),
    ('{}', {}),
    ('{"user-id":42,"country":5,"store":"play"}', {"user-id": 42, "country": 5, "store": "play"}),
    ('{"country":"JP","platform":"Android ","time":7.0}', {"country": "JP", "platform": "ANDROID ", "time": 7}),
    ('{"event-type":"session-end","country":"DE"}', {"event-type": "session-end", "country": "Germany"}),
]

QUARANTINED = [
    (b'{bad', "malformed_json"),
    (b'{"a":1,"a":2}', "malformed_json"),
    (b'{"a":{"b":1,"b":2}}', "malformed_json"),
    (b'{"a":1} trailing', "malformed_json"),
    (b'{"a":1}{"b":2}', "malformed_json"),
    (b'{"a":1},{"b":2}', "malformed_json"),
    (b'{"a":1}]', "malformed_json"),
    (b'{"a":1}],[2', "malformed_json"),
    (b'{"a":1}] trailing [0', "malformed_json"),
    (b' {"a":1}\n', None),
    (b'', "malformed_json"),
    (b'   ', "malformed_json"),
    (None, "malformed_json"),
    (b'{"event-type"\xff\xfe: "init"}', "malformed_json"),
    (b'{"platform":"\xc3"}', "malformed_json"),
    (b'5', "not_an_object"),
    (b'null', "not_an_object"),
    (b'"heartbeat"', "not_an_object"),
    (b'[{"platform":"ios"}]', "not_an_object"),
    (b'{"user-b-postmatch-info":null}', "bad_postmatch_info"),
    (b'{"user-a-postmatch-info":"x"}', "bad_postmatch_info"),
    (b'{"user-a-postmatch-info":[1]}', "bad_postmatch_info"),
    (b'{"user-a-postmatch-info":"x","country":["US"]}', "bad_postmatch_info"),
    (b'{"country":["US"]}', "bad_country"),
    (b'{"country":{"code":"US"}}', "bad_country"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = raw_log(spark, [p for p, _ in FORWARDED] + [p for p, _ in QUARANTINED])
    events = {r["msg_offset"]: json.loads(r["event"]) for r in enrich.enrich_events(raw).collect()}
    reasons = {r["msg_offset"]: r["reject_reason"] for r in quarantine.quarantined(raw).collect()}
    return events, reasons


def test_forwarded_messages_are_cleaned(cleaned):
    events, _ = cleaned
    for i, (_, want) in enumerate(FORWARDED):
        assert events[i] == want, FORWARDED[i][0]


def test_bad_messages_get_their_reason(cleaned):
    events, reasons = cleaned
    for j, (payload, reason) in enumerate(QUARANTINED):
        offset = len(FORWARDED) + j
        assert reasons.get(offset) == reason, payload
        assert (offset in events) == (reason is None)


def test_cleaning_twice_equals_once(spark):
    raw = raw_log(spark, [p for p, _ in FORWARDED])
    once = {r["msg_offset"]: r["event"] for r in enrich.enrich_events(raw).collect()}
    again = raw_log(spark, [once[i] for i in range(len(FORWARDED))])
    twice = {r["msg_offset"]: r["event"] for r in enrich.enrich_events(again).collect()}
    assert {k: json.loads(v) for k, v in once.items()} == {k: json.loads(v) for k, v in twice.items()}


def test_amounts_round_half_up_from_the_written_digits(spark):
    from gamelens.operators import events
    amounts = ["0.0049999999999999999999", "2.6749999999999999999", "2.675", "-2.675", "1e3", "0.10"]
    raw = raw_log(spark, ['{"event-type":"in-app-purchase","time":1,"purchase_value":%s}' % a for a in amounts])
    got = [str(r["amount"]) for r in events.forwarded_events(raw).orderBy("msg_offset").collect()]
    assert got == ["0.00", "2.67", "2.68", "-2.68", "1000.00", "0.10"]


def test_a_forged_end_of_payload_is_still_malformed(spark):
    # Made up for the test: a payload that tries to close the parser's wrapper early.
    raw = raw_log(spark, ['{"a":1},"end of payload 0"] garbage {'])
    assert [r["reject_reason"] for r in quarantine.quarantined(raw).collect()] == ["malformed_json"]
