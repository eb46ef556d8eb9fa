"""Funnel, clashing matches, baskets, payload fields and pseudonyms on small made-up logs."""

import hashlib
import hmac
import json
import os
from collections import Counter

import brute
from gamelens.operators import behaviour, events
from helpers import raw_log

DAY = 1_765_929_600  # 2025-12-17 00:00 UTC


def event(kind, time, **fields):
    return json.dumps({"event-type": kind, "time": time} | {k.replace("_", "-"): v for k, v in fields.items()})


def test_only_a_match_after_the_launch_and_a_purchase_after_the_match_count(spark):
    log = raw_log(spark, [
        event("match", DAY - 5, user_a="early", user_b="a"), event("init", DAY, user_id="early", platform="ios"),
        event("init", DAY, user_id="a", platform="ios"), event("init", DAY + 9, user_id="a", platform="web"),
        event("in-app-purchase", DAY + 1, user_id="a"), event("match", DAY + 2, user_a="b", user_b="a"),
        event("in-app-purchase", DAY + 7200, user_id="a"), event("in-app-purchase", DAY + 7300, user_id="a"),
        event("init", DAY + 2, user_id="b", platform="ios"), event("in-app-purchase", DAY + 2, user_id="b"),
        event("init", DAY, user_id="c"), event("in-app-purchase", DAY, user_id="stranger")])
    rows = {tuple(r) for r in behaviour.purchase_funnel(events.forwarded_events(log)).collect()}
    assert rows == {("IOS", 3, 2, 2, 0), (None, 1, 0, 0, None)}


def test_matches_overlap_across_midnight_but_not_at_their_ends(spark):
    play = lambda end, duration, a, b=None: event("match", end, user_a=a, user_b=b, duration=duration)
    log = raw_log(spark, [
        play(DAY + 100, 3 * 86400, "a", "a"), play(DAY - 86400, 10, "a"), play(DAY + 50, 10, "a", "b"), play(DAY + 60, 10, "b"),
        play(DAY + 45, 3, "a"), play(DAY + 999, 5, "a"),
        play(DAY, 10, "retry"), play(DAY, 10, "retry"), play(DAY, 0, "retry")])
    rows = [tuple(r) for r in behaviour.overlapping_matches(events.distinct_matches(log)).collect()]
    assert rows == [("a", 5, 4, 3)]


def test_baskets_count_each_buyer_once(spark):
    buy = lambda user, product: event("in-app-purchase", None, user_id=user, product_id=product)
    log = raw_log(spark, [buy("1", "x"), buy("1", "y"), buy(1, "y"), buy("2", "x"), buy("3", "z"), buy("4", None)])
    rows = [tuple(r) for r in behaviour.products_bought_together(events.forwarded_events(log)).collect()]
    assert rows == [("x", "y", 1, 2, 1, 1.5)]


def json_type(value):
    return {dict: "object", list: "array", str: "string", int: "integer", bool: "boolean", type(None): "null"}.get(type(value), "number")


def fields(value, path=()):
    for key, item in value.items():
        yield (*path, key), json_type(item)
        if isinstance(item, dict):
            yield from fields(item, (*path, key))
