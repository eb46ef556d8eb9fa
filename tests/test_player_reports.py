"""Player reports on small made-up logs, with expected values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import events, metrics
from gamelens.plans import jobs
from helpers import raw_log, write_raw_log

DAY = 1_765_929_600  # 2025-12-17 00:00 UTC


def match(time, duration=60, **more):
    return json.dumps({"event-type": "match", "time": time, "user-a": "a", "user-b": "b", "duration": duration} | more)


def launch(user, time):
    return json.dumps({"event-type": "init", "time": time, "user-id": user})


def test_peak_counts_matches_over_midnight_and_not_those_that_just_ended(spark):
    log = raw_log(spark, [match(DAY + 100, 200), match(DAY + 50, 10), match(DAY + 60, 10), match(DAY, 5)])
    rows = (metrics.peak_concurrent_matches(events.forwarded_events(log)).orderBy("event_date")
            .select(F.col("event_date").cast("string"), "peak_matches", F.unix_seconds("peak_time")).collect())
    assert [tuple(r) for r in rows] == [("2025-12-16", 2, DAY - 5), ("2025-12-17", 2, DAY + 40)]


def test_duration_quartiles_stay_within_one_percent(spark):
    log = raw_log(spark, [match(DAY + k, k, **{"game-tier": 1}) for k in range(1000)] + [match(DAY, None)])
    rows = metrics.match_duration_quantiles(events.forwarded_events(log)).orderBy("game_tier").collect()
    assert tuple(rows[0])[1:] == (None, 1, None, None, None)
    assert rows[1]["matches"] == 1000
    for value, share in zip(tuple(rows[1])[3:], (250, 500, 750), strict=True):
        assert abs(value - share) <= 10


def test_lifetime_totals_continue_after_a_stop(spark, scratch):
    write_raw_log(spark, f"{scratch}/log", [launch("a", DAY), match(DAY + 60, winner="a")])
    jobs.player_lifetime_totals(spark, f"{scratch}/log", output=f"{scratch}/totals")
    (raw_log(spark, [match(DAY - 60, winner="b"), launch("c", DAY)], start_offset=10)
     .write.mode("append").parquet(f"{scratch}/log/raw_events.parquet"))
    totals = jobs.player_lifetime_totals(spark, f"{scratch}/log", output=f"{scratch}/totals")
    got = totals.select("player_id", F.unix_seconds("first_seen"), "launches", "matches", "wins", "revenue").collect()
    assert {tuple(r) for r in got} == {("a", DAY - 60, 1, 2, 1, None), ("b", DAY - 60, 0, 2, 1, None), ("c", DAY, 1, 0, 0, None)}
