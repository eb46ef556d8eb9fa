"""Twelve hand-written messages with their expected results for each metric.

The messages are made up for the test. 1765329600 is 2025-12-10 01:20:00 UTC.
"""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import raw_log
from gamelens.operators import attribution, contracts, decode, events, metrics, quarantine

GOLDEN = [
    '{"event-type":"init","time":1765329600,"user-id":"1","country":"US","platform":"ios"}',
    '{"event-type":"init","time":1765329605,"user-id":1,"country":"US","platform":"ios"}',
    '{"event-type":"init","time":1765329610,"user-id":"2","country":"US","platform":"ios"}',
    '{"event-type":"init","time":1765329620,"user-id":"3","country":"JP","platform":"android"}',
    '{"event-type":"in-app-purchase","time":1765329630,"user-id":"1","country":"US","purchase_value":0.10,"product-id":"prod_1"}',
    '{"event-type":"in-app-purchase","time":1765329659,"user-id":"2","country":"US","purchase_value":0.20,"product-id":"prod_1"}',
    '{"event-type":"in-app-purchase","time":1765329660,"user-id":"3","country":"JP","purchase_value":5,"product-id":"prod_2"}',
    '{"event-type":"in-app-purchase","time":1765329661,"user-id":"1","purchase_value":1.50,"product-id":"prod_3"}',
    '{"event-type":"match","time":1765329720,"country":"US","user-a":"1","user-b":"3","user-a-postmatch-info":'
    '{"coin-balance-after-match":600,"level-after-match":4,"device":"phone","platform":"ios"},"user-b-postmatch-info":'
    '{"coin-balance-after-match":0,"level-after-match":9,"device":"tablet","platform":"android"},"winner":"1",'
    '"game-tier":5,"duration":60}',
    '{"event-type":"match","time":1765329721,"user-a":"3","user-b":"2","user-a-postmatch-info":'
    '{"coin-balance-after-match":100,"level-after-match":9,"device":"tablet","platform":"android"},"winner":"3",'
    '"game-tier":3,"duration":45}',
    '{"event-type":"init","time":1765411200,"user-id":"1","country":"PT","platform":"web"}',
    '{bad',
]


def ts(h, m, day=10):
    return dt.datetime(2025, 12, day, h, m)


@pytest.fixture(scope="module")
def raw(spark):
    return raw_log(spark, GOLDEN, start_offset=1)


def test_daily_distinct_users_raw(raw):
    got = {tuple(r) for r in metrics.daily_distinct_users(decode.parse_init_events(raw)).collect()}
    assert got == {(dt.date(2025, 12, 10), "JP", "android", 1), (dt.date(2025, 12, 10), "US", "ios", 2),
                   (dt.date(2025, 12, 11), "PT", "web", 1)}


def test_purchases_per_minute(raw):
    got = {tuple(r) for r in metrics.purchases_per_window(events.forwarded_events(raw)).collect()}
    assert got == {(ts(1, 20), ts(1, 21), 2, Decimal("0.30")), (ts(1, 21), ts(1, 22), 2, Decimal("6.50"))}


def test_distinct_users_per_minute_exact_and_sketch(raw):
    want = {(ts(1, 20), ts(1, 21), 3), (ts(1, 21), ts(1, 22), 2), (ts(1, 22), ts(1, 23), 0),
            (ts(0, 0, 11), ts(0, 1, 11), 1)}
    fwd = events.forwarded_events(raw)
    assert {tuple(r) for r in metrics.distinct_users_per_window(fwd, exact=True).collect()} == want
    assert {tuple(r) for r in metrics.distinct_users_per_window(fwd).collect()} == want


def test_revenue_by_country_enriched(raw):
    got = {tuple(r) for r in metrics.revenue_by_country(events.cleaned_events(raw)).collect()}
    assert got == {(ts(1, 20), ts(1, 21), "United States", Decimal("0.30")),
                   (ts(1, 21), ts(1, 22), "JP", Decimal("5.00")),
                   (ts(1, 21), ts(1, 22), None, Decimal("1.50"))}


def test_matches_by_country_enriched(raw):
    got = {tuple(r) for r in metrics.matches_by_country(events.cleaned_events(raw)).collect()}
    assert got == {(ts(1, 22), ts(1, 23), "United States", 1), (ts(1, 22), ts(1, 23), None, 1)}


def test_attribute_country_uses_earlier_launch_only(raw):
    got = {r["msg_offset"]: r["country"] for r in attribution.attribute_country(events.all_events(raw)).collect()}
    assert got[8] == "US"       # record 8: the later PT launch does not count
    assert got[10] == "JP"      # record 10: user a is player 3
    assert got[5] == "US" and got[7] == "JP"


def test_only_the_broken_record_is_quarantined(raw):
    assert [tuple(r) for r in quarantine.quarantined(raw).collect()] == [(12, "malformed_json")]


def test_contract_validation(raw):
    got = {r["msg_offset"]: r["violations"] for r in contracts.validate_raw_events(raw).collect()}
    assert {o for o, v in got.items() if not v} == {1, 2, 3, 4, 8, 11}
    for offset in (5, 6, 7, 9):
        assert got[offset] == ["additional:country"]
    assert got[10] == ["minimum:game-tier"]
    tolerated = {r["msg_offset"]: r["violations"]
                 for r in contracts.validate_raw_events(raw, tolerated=("country",)).collect()}
    assert {o for o, v in tolerated.items() if not v} == {1, 2, 3, 4, 5, 6, 7, 8, 9, 11}


def test_huge_amounts_leave_no_smaller_total(spark):
    purchase = '{"event-type":"in-app-purchase","time":%d,"purchase_value":%s}'
    huge = raw_log(spark, [purchase % (60, "100000000000000000"), purchase % (61, "1.25"),
                           purchase % (120, "9000000000000000.005"), purchase % (121, "-1.005"),
                           purchase % (180, "1e300"), purchase % (181, "2")])
    got = {tuple(r)[2:] for r in metrics.purchases_per_window(events.forwarded_events(huge)).collect()}
    assert got == {(2, None), (2, Decimal("8999999999999999.00"))}


def test_ids_and_contract_integers_have_any_width(spark):
    wide = "123456789012345678901234567890123456789012345"
    template = '{"event-type":"init","time":60,"user-id":%s,"country":"US","platform":"ios"}'
    raw = raw_log(spark, [template % v for v in (wide, "12345678901234567890", "1.0", "1e3", "12345678901234567890.0", "7")])
    got = [r["user_id"] for r in decode.parse_all_events(raw).orderBy("msg_offset").collect()]
    assert got == [wide, "12345678901234567890", None, None, None, "7"]
    rules = [r["violations"] for r in contracts.validate_init(raw).orderBy("msg_offset").collect()]
    assert rules == [[], [], ["type:user-id"], ["type:user-id"], ["type:user-id"], []]


def test_generated_code_parses_each_payload_once(spark, raw):
    plan = decode.parse_all_events(raw)._jdf.queryExecution()
    code = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package$").__getattr__("MODULE$").codegenString(plan.executedPlan())
    assert code.partition("Generated code:")[2].count("parseJson(") == 1
