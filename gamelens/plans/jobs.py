"""Named jobs that write tables or run streams, over a folder of tables.

Streaming jobs read the raw log as a file stream and run with an
``availableNow`` trigger, so a run processes everything present and stops;
deployed, the same queries run with a processing-time trigger over the
Kafka transport. A run writes under ``output`` and returns its stored result;
another run with the same ``output`` continues from its checkpoint. Without one
a run starts in a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import secrets
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamelens.operators import attribution, contracts, decode, events, metrics, payloads, players, quarantine
from gamelens.sources import raw_log
from gamelens.sources.tables import PLAYER_ACCOUNTS_SCHEMA, read_player_accounts, read_raw_events
from gamelens.sources.workspace import run_folder
from gamelens.streaming import cleaner, daily_bitmaps, kpis
from gamelens.streaming.sinks import KeyedUpdateLog, read_batch_folders, write_batch_folder

BOUNDED = {"availableNow": True}

# Files of the raw log that one micro-batch takes at most, so that a backlog of
# any size is worked off in steps of bounded size.
FILES_PER_BATCH = 1000


def _raw_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return raw_log.stream_table(spark, data_dir, "raw_events", max_files_per_trigger=max_files_per_trigger)


def _stream_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Forwarded, cleaned events decoded inline from the raw log stream."""
    return events.cleaned_events(_raw_stream(spark, data_dir, max_files_per_trigger))


# Batch jobs ---------------------------------------------------------------------

def daily_users_report(spark: SparkSession, data_dir: str, output: str | None = None,
                       show_rows: int = 50) -> DataFrame:
    """The daily batch job: full history in, sorted report written and shown.

    Reads the whole retained log, decodes launches with the fixed five-field
    schema, writes the full sorted report as a table and prints its first
    ``show_rows`` rows with untruncated cells. Returns the stored report.
    """
    output = output or run_folder(spark, "daily_users_report")
    report = metrics.ordered_daily_report(metrics.daily_distinct_users(
        decode.parse_init_events(read_raw_events(spark, data_dir))))
    report.write.parquet(output)
    stored = metrics.ordered_daily_report(spark.read.parquet(output))
    stored.show(show_rows, truncate=False)
    return stored


def run_daily_users_report(spark: SparkSession, data_dir: str) -> int:
    """Run the daily report as a process would: exit status 0, or 1 on failure."""
    try:
        daily_users_report(spark, data_dir)
        return 0
    except Exception as exc:
        print(f"daily report failed: {exc}", file=sys.stderr)
        return 1


def clean_events_backfill(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the whole retained history into the enriched log.

    Parses the log once and writes JSON lines, the enriched events and the
    quarantined payloads (base64, with reasons) to folders of their own; then
    the last offset per partition, from which the streaming cleaner continues. Returns ``msg_offset, event`` of the written events.
    """
    output = output or run_folder(spark, "clean_events_backfill")
    raw = read_raw_events(spark, data_dir)
    log = cleaner.clean_log(raw)
    clean = F.col("outcome") == cleaner.CLEAN
    (log.select("msg_offset", "log_partition", "broker_ts", "outcome", "reject_reason",
                F.when(clean, F.col("value").cast("string")).alias("event"), F.when(~clean, F.col("value")).alias("value"))
     .write.partitionBy("outcome").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{output}/log"))
    raw_log.save_positions(raw, f"{output}/positions")
    return spark.read.schema("msg_offset bigint, event string, outcome string").json(f"{output}/log") \
        .where(clean).select("msg_offset", "event")


def quarantine_bad_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the messages that cleaning cannot handle, as sent and with the reason, to a table of their own.

    Returns ``msg_offset, reject_reason`` of the stored messages.
    """
    output = output or run_folder(spark, "quarantine_bad_events")
    quarantine.quarantined_messages(read_raw_events(spark, data_dir)).write.parquet(output)
    return spark.read.parquet(output).select("msg_offset", "reject_reason")


def pseudonymised_events(spark: SparkSession, data_dir: str, secret: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Write the cleaned log with pseudonyms for player ids to a table of its own.

    The same ``secret`` gives the same pseudonyms in every run. Without one, a new
    secret is drawn and forgotten, so that no later run can be linked to this one.
    """
    output = output or run_folder(spark, "pseudonymised_events")
    payloads.pseudonymised_events(read_raw_events(spark, data_dir), secret or secrets.token_hex(32)).write.parquet(output)
    return spark.read.parquet(output)


def scan_topic_resumable(spark: SparkSession, data_dir: str, positions: dict[int, int] | None = None,
                         group: str | None = None) -> DataFrame:
    """The raw log after a consumer group's saved positions.

    ``group`` is the folder that keeps the group's scans and positions; pass the
    same one to go on after the last scan (see :func:`raw_log.scan_group`). A new
    group starts at ``positions``, or else at the end of the log: its first scan
    is empty.
    """
    group = group or run_folder(spark, "scan_topic_resumable")
    return raw_log.scan_group(read_raw_events(spark, data_dir), group, positions)


def validate_raw_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Check every new raw message against its event contract and store the result.

    Runs as a checkpointed stream, so each run with the same ``output`` only
    checks messages that arrived since. Returns ``msg_offset, event_type,
    violations`` of all messages checked so far.
    """
    run = output or run_folder(spark, "validate_raw_events")
    query = (contracts.validate_raw_events(_raw_stream(spark, data_dir)).writeStream.format("parquet")
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start(f"{run}/violations"))
    kpis.await_all([query])
    return spark.read.schema("msg_offset bigint, event_type string, violations array<string>").parquet(f"{run}/violations")


# Streaming jobs -----------------------------------------------------------------

def land_raw_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land the raw log as read from the broker into a table partitioned by UTC date.

    Every message is kept exactly once, bad and repeated payloads included;
    the checkpoint makes a restart continue after the last landed message.
    Pass the same ``output`` to resume; without one each call starts a new
    table in a fresh folder.
    """
    run = output or run_folder(spark, "land_raw_log")
    broker_day = F.floor(F.unix_micros("broker_ts") / F.lit(86_400_000_000)).cast("int")
    stream = _raw_stream(spark, data_dir).withColumn("broker_date", F.date_from_unix_date(broker_day))
    query = (stream.writeStream.format("parquet").partitionBy("broker_date")
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED)
             .start(f"{run}/table"))
    kpis.await_all([query])
    return spark.read.parquet(f"{run}/table").select(*raw_log.LOG_COLUMNS)


def decode_events_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode the raw log once into a typed event table partitioned by event date.

    Runs as a checkpointed stream, so a rerun appends only new messages;
    quarantined messages go to a partition of their own. Each micro-batch attempt goes to
    its own folder and readers take the latest attempt of each batch. Pass the
    same ``output`` to append to an existing table; without one each call
    starts a new table in a fresh folder.
    """
    run = output or run_folder(spark, "decode_events_table")
    typed_cols = ["msg_offset", "broker_ts", "event_type", "time", "event_time", "event_date", "user_id",
                  "country", "platform", "purchase_value", "product_id", "user_a", "user_b", "winner",
                  "game_tier", "duration"]

    stored_cols = typed_cols + ["log_partition", "amount"]

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_event_rows(batch).withColumn("reject_reason", quarantine.reject_reason())
        rejected = F.col("reject_reason").isNotNull()
        write_batch_folder(
            decoded.select(*stored_cols, "reject_reason", F.when(rejected, F.col("value")).alias("value"),
                           rejected.alias("quarantined")),
            f"{run}/events", batch_id, partition_by=["quarantined", "event_date"])

    query = (_raw_stream(spark, data_dir).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return read_batch_folders(spark, f"{run}/events").where("NOT quarantined").select(*typed_cols)


def read_decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event table written by :func:`decode_events_table`, as the
    forwarded-event frame the metric operators take (see
    :mod:`gamelens.operators.events`). Filters on ``event_date`` prune
    partitions."""
    return read_batch_folders(spark, f"{folder}/events").where("NOT quarantined").select(*events.EVENT_COLUMNS)


def clean_event_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       positions: dict[int, int] | None = None) -> DataFrame:
    """The continuous cleaner over the raw log; returns the enriched log it wrote.

    With saved ``positions`` (from a backfill) the stream continues after
    them. A partition without a saved position had nothing to backfill, so
    it is read in full. Restarts with the same ``output`` resume from the
    checkpoint.
    """
    run = output or run_folder(spark, "clean_event_stream")
    query = cleaner.start_cleaner(_raw_stream(spark, data_dir), f"{run}/enriched", f"{run}/_checkpoint",
                                  trigger=BOUNDED, positions=positions)
    kpis.await_all([query])
    return cleaner.read_enriched(spark, f"{run}/enriched")


def _single_kpi_stream(spark: SparkSession, data_dir: str, name: str, output: str | None,
                       max_files_per_trigger: int) -> DataFrame:
    run = output or run_folder(spark, f"{name}_stream")
    query = kpis.start_kpi(_stream_events(spark, data_dir, max_files_per_trigger), name, f"{run}/out", f"{run}/_checkpoint",
                           trigger=BOUNDED, query_name=f"{name}_{uuid.uuid4().hex[:8]}")
    kpis.await_all([query])
    return kpis.kpi_result(spark, f"{run}/out", name)


def purchases_per_minute_stream(spark: SparkSession, data_dir: str, output: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming purchase count and revenue per minute, one minute of lateness."""
    return _single_kpi_stream(spark, data_dir, "purchases_per_minute", output, max_files_per_trigger)


def distinct_users_per_minute_stream(spark: SparkSession, data_dir: str, output: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming approximate distinct users per minute, one minute of lateness."""
    return _single_kpi_stream(spark, data_dir, "distinct_users_per_minute", output, max_files_per_trigger)


def distinct_users_per_minute_stream_exact(spark: SparkSession, data_dir: str, output: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming exact distinct users per minute, one minute of lateness."""
    return _single_kpi_stream(spark, data_dir, "distinct_users_per_minute_exact", output, max_files_per_trigger)


def revenue_by_country_stream(spark: SparkSession, data_dir: str, output: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming revenue per minute and cleaned country, one minute of lateness."""
    return _single_kpi_stream(spark, data_dir, "revenue_by_country", output, max_files_per_trigger)


def matches_by_country_stream(spark: SparkSession, data_dir: str, output: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming matches per minute and cleaned country, one minute of lateness."""
    return _single_kpi_stream(spark, data_dir, "matches_by_country", output, max_files_per_trigger)


def kpi_long_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The four KPI results in one long table: kpi, metric, window, country, value."""
    parts = []
    for name in kpis.KPI_NAMES:
        result = kpis.kpi_result(spark, out_root, name)
        metric_cols = [c for c in result.columns if c not in kpis.KPI_KEYS[name]]
        country = F.col("country") if "country" in result.columns else F.lit(None).cast("string")
        for m in metric_cols:
            parts.append(result.select(F.lit(name).alias("kpi"), F.lit(m).alias("metric"), "window_start",
                                       "window_end", country.alias("country"),
                                       F.col(m).cast("decimal(28,2)").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def minute_kpi_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four concurrent per-minute KPI queries over the enriched log.

    The cleaner first writes the enriched log; the four queries then run
    side by side over it and the result lists every KPI value.
    """
    run = run_folder(spark, "minute_kpi_streams")
    clean = cleaner.start_cleaner(_raw_stream(spark, data_dir), f"{run}/enriched", f"{run}/_checkpoint/clean",
                                  trigger=BOUNDED)
    kpis.await_all([clean])
    source = cleaner.stream_enriched_events(spark, f"{run}/enriched")
    queries = kpis.start_kpi_streams(source, f"{run}/out", f"{run}/_checkpoint", trigger=BOUNDED,
                                     name_suffix="_" + run.rsplit("-", 1)[-1])
    kpis.await_all(queries)
    return kpi_long_table(spark, f"{run}/out")


def end_to_end_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaner and KPI streams running together, chained through the cleaned messages.

    All queries start at once; the KPIs decode the cleaned JSON as it is written
    and so see country names and upper-case platforms. The chain is stopped when
    each query has worked off what the log holds.
    """
    run = run_folder(spark, "end_to_end_kpis")
    chain = start_kpi_chain(_raw_stream(spark, data_dir), run, trigger={"processingTime": "2 seconds"})
    drain(chain)
    return kpi_long_table(spark, f"{run}/out")


def sink_stream_console(spark: SparkSession, data_dir: str, name: str = "purchases_per_minute",
                        trigger: dict | None = None) -> DataFrame:
    """Print each micro-batch of a per-minute KPI stream, with whole cells, and store its result.

    By default one run prints what the log holds; ``trigger`` sets another pace,
    such as a refresh every minute.
    """
    run = run_folder(spark, "sink_stream_console")
    sink = kpis.stored_updates(f"{run}/out", name)

    def show(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id)
        print(f"Batch {batch_id} of {name}")
        batch.sparkSession.read.parquet(sink.folders(batch.sparkSession)[-1]).drop("batch_id", "attempt").show(truncate=False)

    query = (kpis.kpi_frame(_stream_events(spark, data_dir), name).writeStream.outputMode("update").foreachBatch(show)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**(trigger or BOUNDED)).start())
    kpis.await_all([query])
    return kpis.kpi_result(spark, f"{run}/out", name)


def start_kpi_chain(raw_stream: DataFrame, run: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the cleaner and the KPI streams over what it writes; the log may still be empty.

    Starting the cleaner creates the enriched log, so its readers need not wait
    for a first message. A restart with the same ``run`` folder continues.
    """
    suffix = f"_{uuid.uuid4().hex[:8]}"
    clean = cleaner.start_cleaner(raw_stream, f"{run}/enriched", f"{run}/_checkpoint/clean", trigger=trigger,
                                  query_name=f"cleaner{suffix}")
    try:
        source = cleaner.stream_cleaned_messages(raw_stream.sparkSession, f"{run}/enriched")
        return [clean, *kpis.start_kpi_streams(source, f"{run}/out", f"{run}/_checkpoint", trigger=trigger, name_suffix=suffix)]
    except Exception:
        clean.stop()
        raise


def drain(chain: list[StreamingQuery]) -> None:
    """Let each query, in order, finish what is available to it; then stop all."""
    try:
        for query in chain:
            query.processAllAvailable()
    finally:
        for query in chain:
            query.stop()


def daily_users_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The daily distinct-launching-players report kept current from the raw log stream.

    Players are numbered, and a group's players are kept as bitmaps of their
    numbers: exact, with one bit a player instead of a row of streaming state.
    """
    run = output or run_folder(spark, "daily_users_stream")
    numbers = KeyedUpdateLog(f"{run}/numbers", ("user_id",))
    bitmaps = KeyedUpdateLog(f"{run}/bitmaps", daily_bitmaps.KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        launches = attribution.stored(daily_bitmaps.daily_launchers(decode.parse_init_events(batch)))
        known = numbers.before(spark, batch_id)
        added = attribution.stored(daily_bitmaps.number_new_players(launches, known))
        numbers.write_batch(added, batch_id)
        bitmaps.write_batch(daily_bitmaps.add_launchers(
            launches, added if known is None else known.unionByName(added), bitmaps.before(spark, batch_id)), batch_id)

    query = (_raw_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return daily_bitmaps.count_launchers(bitmaps.latest(spark))


def current_player_accounts(spark: SparkSession, data_dir: str, output: str | None = None,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """One current profile per player, with each new account export merged into the stored players table.

    A version that is exported late never replaces one that took effect later.
    Pass the same ``output`` to merge only exports that are new.
    """
    run = output or run_folder(spark, "current_player_accounts")
    current = KeyedUpdateLog(f"{run}/players", ("player_id",))

    def merge(export: DataFrame, batch_id: int) -> None:
        newest = attribution.current_player_accounts(export)
        known = current.before(spark, batch_id)
        if known is not None:
            touched = known.join(export.select("player_id").distinct(), "player_id", "left_semi")
            newest = attribution.current_player_accounts(newest.unionByName(touched))
        current.write_batch(newest, batch_id)

    exports = raw_log.stream_table(spark, data_dir, "player_accounts", max_files_per_trigger, PLAYER_ACCOUNTS_SCHEMA)
    query = (exports.writeStream.foreachBatch(merge).option("checkpointLocation", f"{run}/_checkpoint")
             .trigger(**BOUNDED).start())
    kpis.await_all([query])
    return current.latest(spark).select("player_id", "change_id", "valid_from", "updated_at", "country", "platform",
                                        "device", "coin_balance", "player_level")


def players_latest_launch_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The players table of latest launches, upserted from the raw log stream."""
    run = output or run_folder(spark, "players_latest_launch")
    sink = KeyedUpdateLog(f"{run}/out", ("user_id",))
    launches = events.all_events(_raw_stream(spark, data_dir, max_files_per_trigger))
    query = (kpis.players_latest_launch_frame(launches).writeStream.outputMode("update")
             .foreachBatch(sink.write_batch).option("checkpointLocation", f"{run}/_checkpoint")
             .trigger(**BOUNDED).start())
    kpis.await_all([query])
    return sink.latest(spark).select("user_id", "last_launch", "country", "platform")


def player_lifetime_totals(spark: SparkSession, data_dir: str, output: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Every player's lifetime activity, wins and spending, kept current from the raw log stream."""
    run = output or run_folder(spark, "player_lifetime_totals")
    sink = KeyedUpdateLog(f"{run}/out", ("player_id",))
    totals = players.player_lifetime_totals(events.forwarded_events(_raw_stream(spark, data_dir, max_files_per_trigger)))
    query = (totals.writeStream.outputMode("update").foreachBatch(sink.write_batch)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return sink.latest(spark)


def activity_summaries(spark: SparkSession, data_dir: str, output: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct players and users per minute as stored sketches, kept current from the raw log.

    Each micro-batch adds the sketches of its own messages, however late they are;
    readers merge them. Pass the same ``output`` to add only new messages.
    """
    run = output or run_folder(spark, "activity_summaries")
    query = (_raw_stream(spark, data_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: write_batch_folder(
                 players.minute_sketches(events.forwarded_events(batch)), f"{run}/sketches", batch_id))
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return read_batch_folders(spark, f"{run}/sketches")


def rolling_active_players(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct players of each day and of the 7 and 28 days up to it, from the stored sketches."""
    return players.rolling_active_players(activity_summaries(spark, data_dir, output))


def distinct_users_per_hour(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Approximate distinct users per hour, merged from the stored minute sketches."""
    return players.distinct_users_from_sketches(activity_summaries(spark, data_dir, output), 3600)


def attribute_country_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Purchases and matches with a country as they arrive, from launches that arrived before.

    Launch countries are kept in a stored table that never expires, so a very
    late event still finds the launch before it. Each event is written once, with
    its own country or that of its player's latest launch so far; a launch that
    arrives later never changes it. The result does not depend on how the log is
    cut into batches. Pass the same ``output`` to resume.
    """
    run = output or run_folder(spark, "attribute_country_stream")
    launches = KeyedUpdateLog(f"{run}/launches", ("player_id", "time", "country"))

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = attribution.stored(events.all_events(batch).select(
            "msg_offset", "event_type", "time", "country", "user_id", "user_a"))
        arrived = attribution.launch_countries(decoded)
        launches.write_batch(arrived, batch_id)
        write_batch_folder(attribution.attribute_country_on_arrival(decoded, arrived, launches.before(spark, batch_id)),
                           f"{run}/events", batch_id)

    query = (_raw_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return read_batch_folders(spark, f"{run}/events")


def attribute_country_from_accounts_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Account-based country attribution run as a stream joined to the account table.

    Each micro-batch of decoded events is looked up, as of each event's time,
    in the account export as it stands when the batch runs; only versions of the
    batch's players are shuffled. Results go to one folder per batch id, so a
    retried batch replaces its own output. Pass the same ``output`` to resume.
    """
    run = output or run_folder(spark, "attribute_country_from_accounts_stream")

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = attribution.stored(events.all_events(batch))
        players = attribution.attributable_events(decoded).where("own_country IS NULL").select("player_id").distinct()
        accounts = read_player_accounts(spark, data_dir).join(players, "player_id", "left_semi")
        write_batch_folder(attribution.attribute_country_from_accounts(decoded, accounts), f"{run}/out", batch_id)

    query = (_raw_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{run}/_checkpoint").trigger(**BOUNDED).start())
    kpis.await_all([query])
    return read_batch_folders(spark, f"{run}/out")
