"""Both stages of the KPI chain, saved scans and stored sketches, with values worked out by hand.

All messages are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import raw_log
from gamelens.plans import jobs
from gamelens.sources.raw_log import stream_log_files
from gamelens.sources.tables import read_raw_events

FIRST = ['{"event-type":"in-app-purchase","time":65,"user-id":"1","purchase_value":1.25,"country":"GB"}',
         '{"event-type":"in-app-purchase","time":119,"user-id":"2","purchase_value":2,"country":"GB"}',
         '{"event-type":"match","time":70,"user-a":"1","user-b":"2","country":"US"}', '{bad']
SECOND = ['{"event-type":"in-app-purchase","time":125,"user-id":"2","purchase_value":-0.5}',
          '{"event-type":"init","time":126,"user-id":7,"country":"FR"}',
          '{"event-type":"match","time":71,"user-a":"3","user-b":"1","country":"US"}']
minute = lambda number: dt.datetime(1970, 1, 1) + dt.timedelta(minutes=number)
# KPI, metric, minute, country and value.
EXPECTED = {
    ("purchases_per_minute", "total_purchases", minute(1), None, Decimal(2)),
    ("purchases_per_minute", "total_revenue", minute(1), None, Decimal("3.25")),
    ("purchases_per_minute", "total_purchases", minute(2), None, Decimal(1)),
    ("purchases_per_minute", "total_revenue", minute(2), None, Decimal("-0.50")),
    ("distinct_users_per_minute", "distinct_users", minute(1), None, Decimal(2)),
    ("distinct_users_per_minute", "distinct_users", minute(2), None, Decimal(2)),
    ("revenue_by_country", "country_revenue", minute(1), "United Kingdom", Decimal("3.25")),
    ("revenue_by_country", "country_revenue", minute(2), None, Decimal("-0.50")),
    ("matches_by_country", "total_matches", minute(1), "United States", Decimal(2)),
}


def values(table):
    return {(r["kpi"], r["metric"], r["window_start"], r["country"], r["value"]) for r in table.collect()}


def test_kpi_streams_over_the_enriched_log(spark, scratch):
    raw_log(spark, FIRST + SECOND).write.parquet(f"{scratch}/log/raw_events.parquet")
    assert values(jobs.minute_kpi_streams(spark, f"{scratch}/log")) == EXPECTED
    assert values(jobs.end_to_end_kpis(spark, f"{scratch}/log")) == EXPECTED


def test_console_prints_each_batch_with_whole_cells(spark, scratch, capsys):
    country = "a country name longer than twenty characters"
    raw_log(spark, ['{"event-type":"match","time":60,"user-a":"1","country":"%s"}' % country]).write.parquet(f"{scratch}/log/raw_events.parquet")
    stored = jobs.sink_stream_console(spark, f"{scratch}/log", "matches_by_country")
    printed = capsys.readouterr().out
    assert "Batch 0 of matches_by_country" in printed and f"|{country}|1 " in printed
    assert [(r.country, r.total_matches) for r in stored.collect()] == [(country, 1)]


def test_chain_starts_on_an_empty_log_and_goes_on_after_a_stop(spark, scratch):
    os.mkdir(f"{scratch}/inbox")
    source = stream_log_files(spark, f"{scratch}/inbox")
    chain = jobs.start_kpi_chain(source, f"{scratch}/run", trigger={"processingTime": "1 second"})
    assert all(query.isActive for query in chain) and len(chain) == 5
    raw_log(spark, FIRST).write.mode("append").parquet(f"{scratch}/inbox")
    jobs.drain(chain)
    raw_log(spark, SECOND, start_offset=10).write.mode("append").parquet(f"{scratch}/inbox")
    jobs.drain(jobs.start_kpi_chain(source, f"{scratch}/run", trigger={"processingTime": "1 second"}))
    assert values(jobs.kpi_long_table(spark, f"{scratch}/run/out")) == EXPECTED


def test_scans_of_a_group_lose_nothing_when_one_stops(spark, scratch):
    def deliver(first, count, partition=0):
        raw_log(spark, ["{}"] * count, partition=partition, start_offset=first).write.mode("append").parquet(
            f"{scratch}/log/raw_events.parquet")

    scan = lambda: sorted(r.msg_offset for r in jobs.scan_topic_resumable(spark, f"{scratch}/log", group=f"{scratch}/group").collect())
    deliver(0, 3)
    assert scan() == []
    deliver(3, 2)
    deliver(100, 2, partition=1)
    # A scan that stopped before its write was finished.
    (read_raw_events(spark, f"{scratch}/log").withColumn("is_position", F.lit(True))
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("is_position")
     .parquet(f"{scratch}/group/scan=9"))
    deliver(5, 1)
    assert scan() == [3, 4, 5]
    assert scan() == []
    deliver(102, 1, partition=1)
    assert scan() == [102]
    started = jobs.scan_topic_resumable(spark, f"{scratch}/log", positions={0: 4, 1: -1})
    assert sorted(r.msg_offset for r in started.collect()) == [5, 100, 101, 102]


def test_rolling_players_from_stored_sketches(spark, scratch):
    day = 86_400
    launch = lambda time, player: '{"event-type":"init","time":%d,"user-id":"%s"}' % (time, player)
    first = [launch(5, "a"), launch(6, "a"), launch(7, "b"), launch(8 * day, "c")]
    second = ['{"event-type":"match","time":%d,"user-a":"b","user-b":"d"}' % (6 * day), launch(40 * day, "a"), launch(9, "late")]
    for offset, part in ((0, first), (10, second)):
        raw_log(spark, part, start_offset=offset).coalesce(1).write.mode("append").parquet(f"{scratch}/log/raw_events.parquet")
        found = jobs.rolling_active_players(spark, f"{scratch}/log", output=f"{scratch}/run")
    date = lambda number: dt.date(1970, 1, 1) + dt.timedelta(days=number)
    assert {tuple(r) for r in found.collect()} == {(date(0), 3, 3, 3), (date(6), 2, 4, 4), (date(8), 1, 3, 5), (date(40), 1, 1, 1)}
    hours = jobs.distinct_users_per_hour(spark, f"{scratch}/log", output=f"{scratch}/run").collect()
    hour = dt.timedelta(hours=1)
    assert {(r.window_start, r.distinct_users) for r in hours} == {
        (minute(0), 3), (minute(0) + 8 * 24 * hour, 1), (minute(0) + 6 * 24 * hour, 0), (minute(0) + 40 * 24 * hour, 1)}
