"""Countries attributed as events arrive, against a scan of every earlier message.

All players and events are made up for the test.
"""

import json
import random

import pytest
from helpers import raw_log
from gamelens.plans import batch, jobs


def random_log(seed, size=400):
    """Launches, purchases and matches of few players in an order unlike that of their times."""
    draw = random.Random(seed)
    log = []
    for _ in range(size):
        kind = draw.choice(["init", "init", "in-app-purchase", "match"])
        event = {"event-type": kind, "time": draw.choice([draw.randint(0, 500), draw.randint(0, 30), None]),
                 "user-a" if kind == "match" else "user-id": draw.choice(["hot", "hot", "hot", "b", "c", None])}
        if draw.random() < (0.8 if kind == "init" else 0.2):
            event["country"] = draw.choice(["DE", "FR", "US"])
        log.append(event)
    return log


def scan_of_earlier_messages(log):
    result = {}
    for offset, event in enumerate(log):
        if event["event-type"] == "init" or event["time"] is None:
            continue
        player = event.get("user-a", event.get("user-id"))
        launches = [(e["time"], e["country"]) for e in log[:offset]
                    if e["event-type"] == "init" and e["time"] is not None and e["time"] <= event["time"]
                    and player is not None and e["user-id"] == player and e.get("country")]
        result[offset] = event.get("country") or max(launches, default=(0, None))[1]
    return result


@pytest.mark.parametrize("cuts", [[], [1, 130, 131, 250]])
def test_only_launches_that_arrived_before_count(spark, scratch, cuts):
    log = random_log(len(cuts))
    payloads = [json.dumps(event) for event in log]
    found = None
    # Each part is delivered, and the job stopped and resumed, before the next one arrives.
    for first, last in zip([0, *cuts], [*cuts, len(log)]):
        raw_log(spark, payloads[first:last], start_offset=first).coalesce(1).write.mode("append").parquet(
            f"{scratch}/log/raw_events.parquet")
        found = jobs.attribute_country_stream(spark, f"{scratch}/log", output=f"{scratch}/out")
    rows = found.collect()
    assert len(rows) == len({row.msg_offset for row in rows})
    assert {row.msg_offset: row.country for row in rows} == scan_of_earlier_messages(log)


def test_events_in_order_get_the_batch_result(spark, scratch):
    log = sorted((e for e in random_log(7) if e["time"] is not None), key=lambda e: (e["time"], e["event-type"] != "init"))
    raw_log(spark, [json.dumps(event) for event in log]).write.parquet(f"{scratch}/log/raw_events.parquet")
    streamed = jobs.attribute_country_stream(spark, f"{scratch}/log")
    assert {tuple(r) for r in streamed.collect()} == {tuple(r) for r in batch.attribute_country(spark, f"{scratch}/log").collect()}
