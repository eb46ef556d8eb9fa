"""Streaming behaviour: late data, restart from checkpoints, and equality with batch.

The match and cleaning messages below are made up for the test.
"""

import datetime as dt
import json
import os

from helpers import raw_log, write_raw_log
from gamelens.operators import events
from gamelens.sources.raw_log import stream_log_files, stream_table
from gamelens.streaming import cleaner, kpis

STEPS = [[10, 59, 60], [20, 150], [30, 70, None], [400]]


def _match(t):
    time = "null" if t is None else str(t)
    return '{"event-type":"match","time":%s,"user-a":"a","user-b":"b"}' % time


def _window(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_late_rows_are_dropped_once_the_watermark_passes_their_window(spark, scratch):
    inbox = f"{scratch}/inbox"
    offset = 0
    query = None
    try:
        for times in STEPS:
            raw_log(spark, [_match(t) for t in times], start_offset=offset).write.mode("append").parquet(inbox)
            offset += len(times)
            if query is None:
                source = events.cleaned_events(stream_log_files(spark, inbox))
                query = kpis.start_kpi(source, "matches_by_country", f"{scratch}/out", f"{scratch}/ckpt",
                                       trigger={"processingTime": "1 second"},
                                       query_name=f"late_replay_{os.path.basename(scratch)}")
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    final = {(r["window_start"], r["total_matches"]) for r in kpis.kpi_result(spark, f"{scratch}/out",
                                                                                "matches_by_country").collect()}
    assert final == {(_window(0), 3), (_window(60), 2), (_window(120), 1), (_window(360), 1)}


def test_late_rows_are_the_delivered_minus_the_counted_events(spark, scratch):
    # After the second part the watermark stands at 340, so the event at 30 of
    # the last part finds its window closed in every stream.
    payloads = [[_match(30), _match(70)], [_match(400)], [_match(401)], [_match(31), _match(402)]]
    from gamelens.streaming import late_rows
    for part, batch in enumerate(payloads):
        raw_log(spark, batch, start_offset=10 * part).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        source = events.cleaned_events(stream_log_files(spark, f"{scratch}/inbox"))
        kpis.await_all([kpis.start_kpi(source, "matches_by_country", f"{scratch}/out", f"{scratch}/ckpt",
                                       trigger={"availableNow": True})], 300)
    delivered = events.cleaned_events(spark.read.parquet(f"{scratch}/inbox"))
    got = {(r["window_start"], r["accepted"], r["dropped"]) for r in late_rows.accepted_and_dropped(
        spark, delivered, f"{scratch}/out", "matches_by_country").collect()}
    assert got == {(_window(0), 1, 1), (_window(60), 1, 0), (_window(360), 3, 0)}


def test_streams_resume_between_deliveries(spark, scratch):
    """A stop between two deliveries gives the result of an uninterrupted run."""
    from gamelens.plans import batch, jobs
    from helpers import write_raw_log
    first = ['{"event-type":"init","time":60,"user-id":"1","country":"US","platform":"ios"}',
             '{"event-type":"init","time":61,"user-id":"2","country":"US","platform":"ios"}', _match(62)]
    second = ['{"event-type":"init","time":63,"user-id":"1","country":"US","platform":"ios"}',
              '{"event-type":"init","time":86461,"user-id":"1","country":"US","platform":"ios"}']
    write_raw_log(spark, f"{scratch}/log", first)
    jobs.daily_users_stream(spark, f"{scratch}/log", output=f"{scratch}/daily", max_files_per_trigger=1)
    jobs.distinct_users_per_minute_stream_exact(spark, f"{scratch}/log", output=f"{scratch}/users", max_files_per_trigger=1)
    raw_log(spark, second, start_offset=10).write.mode("append").parquet(f"{scratch}/log/raw_events.parquet")
    daily = jobs.daily_users_stream(spark, f"{scratch}/log", output=f"{scratch}/daily", max_files_per_trigger=1)
    assert {(str(r["event_date"]), r["distinct_users"]) for r in daily.collect()} == {("1970-01-01", 2), ("1970-01-02", 1)}
    users = jobs.distinct_users_per_minute_stream_exact(spark, f"{scratch}/log", output=f"{scratch}/users", max_files_per_trigger=1)
    assert {tuple(r) for r in users.collect()} == {tuple(r) for r in batch.distinct_users_per_minute_exact(
        spark, f"{scratch}/log").collect()}


def test_cleaner_restart_loses_and_repeats_nothing(spark, scratch):
    inbox = f"{scratch}/inbox"
    first = ['{"platform":"ios","country":"GB"}', '{bad', '{"country":"US"}']
    second = ['{"platform":"web"}', '5', '{"country":"PT"}']
    raw_log(spark, first).write.mode("append").parquet(inbox)
    for part in (None, second):
        if part is not None:
            raw_log(spark, part, start_offset=len(first)).write.mode("append").parquet(inbox)
        q = cleaner.start_cleaner(stream_log_files(spark, inbox), f"{scratch}/enriched", f"{scratch}/ckpt",
                                  trigger={"availableNow": True})
        kpis.await_all([q], 600)
    enriched = {r["msg_offset"]: json.loads(r["event"]) for r in cleaner.read_enriched(spark, f"{scratch}/enriched").collect()}
    quarantined = {r["msg_offset"]: r["reject_reason"]
                   for r in cleaner.read_quarantine(spark, f"{scratch}/enriched").collect()}
    assert enriched == {0: {"platform": "IOS", "country": "United Kingdom"}, 2: {"country": "United States"},
                        3: {"platform": "WEB"}, 5: {"country": "Portugal"}}
    assert quarantined == {1: "malformed_json", 4: "not_an_object"}
    assert cleaner.read_enriched(spark, f"{scratch}/enriched").count() == 4


def test_stream_equals_batch_over_whole_table(spark, data_root):
    from gamelens.plans import batch, jobs
    folder = os.path.join(data_root, "odd")
    for stream_name, batch_name in [("daily_users_stream", "daily_distinct_users"),
                                    ("revenue_by_country_stream", "revenue_by_country"),
                                    ("distinct_users_per_minute_stream_exact", "distinct_users_per_minute_exact")]:
        got = {tuple(r) for r in getattr(jobs, stream_name)(spark, folder).collect()}
        want = {tuple(r) for r in getattr(batch, batch_name)(spark, folder).collect()}
        assert got == want, stream_name


def test_table_stream_reads_a_folder_table(spark, scratch):
    write_raw_log(spark, scratch, ['{"a":1}', '{"b":2}'])
    q = (stream_table(spark, scratch).writeStream.format("memory")
         .queryName(f"glob_{os.path.basename(scratch).replace('-', '_')}").trigger(availableNow=True).start())
    kpis.await_all([q], 600)
    assert spark.table(q.name).count() == 2


def test_table_stream_reads_a_single_file_table(spark, data_root):
    q = (stream_table(spark, os.path.join(data_root, "sf0.001")).writeStream.format("memory")
         .queryName("single_file_table").trigger(availableNow=True).start())
    kpis.await_all([q], 600)
    assert spark.table(q.name).count() == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "raw_events.parquet")).count()


def test_back_to_back_batches_apply_the_watermark_one_batch_late(spark, scratch):
    inbox = f"{scratch}/inbox"
    offset = 0
    for times in STEPS:
        raw_log(spark, [_match(t) for t in times], start_offset=offset).coalesce(1) \
            .write.mode("append").parquet(inbox)
        offset += len(times)
    source = events.cleaned_events(stream_log_files(spark, inbox, max_files_per_trigger=1))
    query = kpis.start_kpi(source, "matches_by_country", f"{scratch}/out", f"{scratch}/ckpt",
                           trigger={"availableNow": True}, query_name=f"back_to_back_{os.path.basename(scratch)}")
    kpis.await_all([query], 600)
    final = {(r["window_start"], r["total_matches"]) for r in kpis.kpi_result(spark, f"{scratch}/out",
                                                                                "matches_by_country").collect()}
    assert (_window(0), 4) in final


def test_metrics_over_the_decoded_table_equal_metrics_over_the_raw_log(spark, data_root, scratch):
    from gamelens.operators import metrics
    from gamelens.plans import batch, jobs
    folder = os.path.join(data_root, "odd")
    jobs.decode_events_table(spark, folder, output=f"{scratch}/decoded")
    decoded = jobs.read_decoded_events(spark, f"{scratch}/decoded")
    got = {tuple(r) for r in metrics.purchases_per_window(decoded).collect()}
    want = {tuple(r) for r in batch.purchases_per_minute(spark, folder).collect()}
    assert got == want


def test_backfill_then_stream_from_saved_positions_covers_each_message_once(spark, scratch):
    from gamelens.plans import jobs
    from gamelens.sources.raw_log import load_positions
    from helpers import write_raw_log
    history = ['{"platform":"ios"}', '{bad', '{"country":"FR"}']
    write_raw_log(spark, f"{scratch}/history", history, partition=0)
    backfilled = {r["msg_offset"] for r in jobs.clean_events_backfill(spark, f"{scratch}/history",
                                                                      output=f"{scratch}/backfill").collect()}
    positions = load_positions(spark, f"{scratch}/backfill/positions")
    assert positions == {0: 2}
    newer = history + ['{"platform":"web"}', '{"country":"DE"}']
    write_raw_log(spark, f"{scratch}/live", newer, partition=0)
    streamed = {r["msg_offset"] for r in jobs.clean_event_stream(spark, f"{scratch}/live", output=f"{scratch}/stream",
                                                                 positions=positions).collect()}
    assert backfilled == {0, 2} and streamed == {3, 4}


def test_serving_stops_every_query_when_one_ends(spark, scratch):
    inbox = f"{scratch}/inbox"
    raw_log(spark, [_match(60), _match(61)]).write.mode("append").parquet(inbox)
    source = events.cleaned_events(stream_log_files(spark, inbox))
    bounded = kpis.start_kpi(source, "matches_by_country", f"{scratch}/out", f"{scratch}/ckpt",
                             trigger={"availableNow": True}, query_name=f"bounded_{os.path.basename(scratch)}")
    endless = kpis.start_kpi(source, "purchases_per_minute", f"{scratch}/out", f"{scratch}/ckpt",
                             trigger={"processingTime": "1 second"}, query_name=f"endless_{os.path.basename(scratch)}")
    kpis.run_until_any_stops([bounded, endless], timeout_seconds=300)
    assert not bounded.isActive and not endless.isActive
