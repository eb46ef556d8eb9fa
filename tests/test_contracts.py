"""Each contract rule fires on a message built to break it (made up for the test)."""

import pytest

from helpers import raw_log
from gamelens.operators import contracts

INIT_OK = '"event-type":"init","time":1,"user-id":"u","country":"US","platform":"ios"'
PURCHASE_OK = '"event-type":"in-app-purchase","time":1,"purchase_value":0.99,"user-id":7,"product-id":"p"'
PM = '{"coin-balance-after-match":1,"level-after-match":2,"device":"d","platform":"ios"}'
MATCH_OK = (f'"event-type":"match","time":1,"user-a":"a","user-b":"b","user-a-postmatch-info":{PM},'
            '"winner":"a","game-tier":5,"duration":10')

CASES = [
    ("{" + INIT_OK + "}", []),
    ('{"event-type":"init","time":1,"user-id":"u","country":"US"}', ["required:platform"]),
    ('{"event-type":"init","time":-1,"user-id":-2,"country":"","platform":"' + "p" * 101 + '"}',
     ["maxLength:platform", "minLength:country", "minimum:time", "minimum:user-id"]),
    ('{"event-type":"init","time":1.5,"user-id":1.0,"country":null,"platform":7}',
     ["type:country", "type:platform", "type:time", "type:user-id"]),
    ('{"event-type":"init","time":"1","user-id":"' + "u" * 51 + '","country":"ß","platform":"x","app-version":"1"}',
     ["additional:app-version", "maxLength:user-id", "type:time"]),
    ("{" + PURCHASE_OK + "}", []),
    ('{"event-type":"in-app-purchase","time":1,"purchase_value":"0.99","user-id":"u","product-id":"p","country":"US"}',
     ["additional:country", "type:purchase_value"]),
    ('{"event-type":"in-app-purchase","time":1,"purchase_value":-1,"user-id":"u"}',
     ["minimum:purchase_value", "required:product-id"]),
    ('{"event-type":"in-app-purchase","time":1,"purchase_value":-1e25,"user-id":"u","product-id":"p"}',
     ["minimum:purchase_value"]),
    ('{"event-type":"in-app-purchase","time":1,"purchase_value":-123456789012345678901,"user-id":"u",'
     '"product-id":"p"}', ["minimum:purchase_value"]),
    ("{" + MATCH_OK + "}", []),
    ("{" + MATCH_OK.replace('"game-tier":5', '"game-tier":4') + "}", ["minimum:game-tier"]),
    ("{" + MATCH_OK.replace('"user-a":"a"', '"user-a":1') + "}", ["type:user-a"]),
    ("{" + MATCH_OK + ',"user-b-postmatch-info":null}', ["type:user-b-postmatch-info"]),
    ("{" + MATCH_OK + ',"user-b-postmatch-info":{"device":"' + "d" * 201 + '","platform":"consolexbox","x":1}}',
     ["additional:user-b-postmatch-info.x", "maxLength:user-b-postmatch-info.device",
      "maxLength:user-b-postmatch-info.platform", "required:user-b-postmatch-info.coin-balance-after-match",
      "required:user-b-postmatch-info.level-after-match"]),
    ('{"event-type":"match","time":1}',
     ["required:duration", "required:game-tier", "required:user-a", "required:user-a-postmatch-info",
      "required:user-b", "required:winner"]),
    ('{"time":1}', ["required:event-type"]),
    ('{"event-type":5}', ["type:event-type"]),
    ('{"event-type":"INIT"}', ["enum:event-type"]),
    ('{"event-type":" match"}', ["enum:event-type"]),
]


@pytest.fixture(scope="module")
def validated(spark):
    raw = raw_log(spark, [p for p, _ in CASES] + ["{bad", "[1]"])
    return {r["msg_offset"]: (r["event_type"], r["violations"]) for r in contracts.validate_raw_events(raw).collect()}


def test_every_rule_fires(validated):
    for i, (payload, want) in enumerate(CASES):
        assert validated[i][1] == want, payload


def test_unusable_payloads_are_not_validated(validated):
    assert len(validated) == len(CASES)


def test_tier_bounds_are_parameters(spark):
    raw = raw_log(spark, ["{" + MATCH_OK.replace('"game-tier":5', '"game-tier":21') + "}"])
    got = contracts.validate_match(raw, tier_minimum=1, tier_maximum=20).collect()
    assert got[0]["violations"] == ["maximum:game-tier"]


def test_summary_counts_messages_per_rule(spark):
    raw = raw_log(spark, ['{"event-type":"init"}', '{"event-type":"init"}', '{"event-type":"INIT"}'])
    summary = {(r["event_type"], r["violation"]): r["messages"]
               for r in contracts.contract_violation_summary(contracts.validate_raw_events(raw)).collect()}
    assert summary[("init", "required:time")] == 2
    assert summary[("INIT", "enum:event-type")] == 1


def test_summary_checks_each_message_once(spark):
    raw = raw_log(spark, ['{"event-type":"init"}'])
    summary = contracts.contract_violation_summary(contracts.validate_raw_events(raw))
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert sum("enum:event-type" in line for line in plan.splitlines()) == 1
    assert "array_sort" not in plan and "arraysort" not in plan.lower()
