"""Tables that streams keep current: daily bitmaps, merged profiles, and messages sent twice.

All players and messages are made up for the test.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import raw_log
from gamelens.operators.events import all_events
from gamelens.plans import jobs
from gamelens.sources import raw_log as log
from gamelens.streaming import kpis


def test_daily_bitmaps_count_each_player_once(spark, scratch):
    draw = random.Random(1)
    launches = [(draw.choice([5, 90_000]), draw.choice(["DE", None]), draw.choice([*range(40), None])) for _ in range(300)]
    text = lambda value: "null" if value is None else f'"{value}"'
    payloads = ['{"event-type":"init","time":%d,"country":%s,"user-id":%s}' % (time, text(country), text(player))
                for time, country, player in launches] + ['{"event-type":"init","time":200000,"user-id":null}']
    for first in range(0, 301, 101):
        raw_log(spark, payloads[first:first + 101], start_offset=first).coalesce(1).write.mode("append").parquet(
            f"{scratch}/log/raw_events.parquet")
        found = jobs.daily_users_stream(spark, f"{scratch}/log", output=f"{scratch}/run")
    expected = {(dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400), c): set() for t, c, _ in launches}
    for time, country, player in launches:
        expected[dt.date(1970, 1, 1) + dt.timedelta(days=time // 86_400), country] |= {player} - {None}
    assert {(r.event_date, r.country): r.distinct_users for r in found.collect()} == {
        **{key: len(names) for key, names in expected.items()}, (dt.date(1970, 1, 3), None): 0}
    numbers = [r.number for r in spark.read.parquet(f"{scratch}/run/numbers/group=*/batch=*/attempt=*").collect()]
    assert len(numbers) == len(set(numbers)) == 40


def test_account_exports_are_merged_into_the_players_table(spark, scratch):
    day = lambda number: dt.datetime(2026, 1, number)
    schema = ("change_id long, player_id string, valid_from timestamp, updated_at timestamp, country string, platform string, "
              "device string, coin_balance long, player_level long")
    version = lambda change, player, start, exported, country: (change, player, day(start), day(exported), country, None, None, 1, 1)
    exports = [[version(1, "a", 1, 1, "DE"), version(2, "b", 5, 5, "FR"), version(2, "b", 5, 5, "FR")],
               [version(3, "b", 2, 9, "US"), version(4, "c", 3, 3, " us")],
               [version(5, "a", 4, 9, None)]]
    for export in exports:
        spark.createDataFrame(export, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/data/player_accounts.parquet")
        found = jobs.current_player_accounts(spark, f"{scratch}/data", output=f"{scratch}/run")
    assert {(r.player_id, r.change_id, r.country) for r in found.collect()} == {("a", 5, None), ("b", 2, "FR"), ("c", 4, " us")}


def test_messages_sent_twice_do_not_change_a_kpi(spark, scratch):
    payloads = ['{"event-type":"in-app-purchase","time":%d,"user-id":"1","purchase_value":1}' % time for time in (60, 61, 61, 130)]
    sent = log.kafka_messages(raw_log(spark, payloads))
    # As on a topic, each copy has a place of its own; two equal purchases are both real.
    topic = (sent.union(sent.limit(3)).withColumn("offset", F.monotonically_increasing_id()).withColumn("partition", F.lit(9))
             .withColumn("timestamp", F.current_timestamp()))
    topic.write.parquet(f"{scratch}/topic")
    source = all_events(log.from_kafka(spark.readStream.schema(topic.schema).parquet(f"{scratch}/topic")))
    for drop_repeats, first_minute in ((True, 3), (False, 6)):
        out = f"{scratch}/out-{drop_repeats}"
        kpis.await_all([kpis.start_kpi(source, "purchases_per_minute", out, f"{out}/_checkpoint", trigger={"availableNow": True},
                                       drop_repeats=drop_repeats)])
        found = [r.total_purchases for r in kpis.kpi_result(spark, out, "purchases_per_minute").orderBy("window_start").collect()]
        assert found == [first_minute, 1]


def test_quarantined_messages_are_stored_as_sent(spark, scratch):
    raw_log(spark, ['{"a":1}', "{bad", "5", None]).write.parquet(f"{scratch}/log/raw_events.parquet")
    found = jobs.quarantine_bad_events(spark, f"{scratch}/log", output=f"{scratch}/apart")
    assert {tuple(r) for r in found.collect()} == {(1, "malformed_json"), (2, "not_an_object"), (3, "malformed_json")}
    assert {r.value and bytes(r.value) for r in spark.read.parquet(f"{scratch}/apart").collect()} == {b"{bad", b"5", None}
