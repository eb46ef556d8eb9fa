"""Daily and per-window player and revenue metrics.

Each metric is a ``DataFrame -> DataFrame`` function over decoded event rows
(see :mod:`gamelens.operators.events`), so the same code runs in batch jobs
and in streaming queries. Windows are epoch-aligned tumbling windows
``[window_start, window_end)`` on event time; windows without input produce
no row; NULL grouping keys form their own group.

Revenue is summed as ``decimal(18,2)`` after rounding each amount half-up to
cents, so totals do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.time import micros_window_bounds

PURCHASE = "in-app-purchase"
MATCH = "match"
INIT = "init"

# Size of the distinct-count sketch: 2**9 buckets, a relative standard error
# of about 1.04 / sqrt(512) = 4.6%, close to the 5% the KPI targets.
SKETCH_LG_K = 9


def _window(width_seconds: int) -> Column:
    return F.window(F.col("event_time"), f"{int(width_seconds)} seconds")


def _flatten_window(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *cols)


def _timed(events: DataFrame, kind: str | None = None) -> DataFrame:
    if "event_time" not in events.columns:
        events = events.withColumn("event_time", F.timestamp_seconds(F.col("time")))
    timed = events.where(F.col("time").isNotNull())
    return timed if kind is None else timed.where(F.col("event_type") == kind)


def daily_distinct_users(events: DataFrame) -> DataFrame:
    """Exact distinct launching players per UTC day, country and platform.

    Counts distinct non-NULL ``user_id`` among events whose type is exactly
    ``init``. Rows do not sum to a daily total: a player on two platforms
    counts in both groups. The distinct count is planned as a partial
    aggregation on (day, country, platform, user) before the shuffle, so a
    player sending a large share of all launches is deduplicated map-side.
    """
    if "event_date" not in events.columns:
        events = events.withColumn(
            "event_date", F.date_from_unix_date(F.floor(F.col("time") / 86400).cast("int")))
    return (events.where(F.col("event_type") == INIT)
            .groupBy("event_date", "country", "platform")
            .agg(F.count_distinct("user_id").alias("distinct_users")))


def ordered_daily_report(report: DataFrame) -> DataFrame:
    """The daily report sorted by date, country, platform; ascending, NULLs first."""
    return report.orderBy(F.asc_nulls_first("event_date"), F.asc_nulls_first("country"),
                          F.asc_nulls_first("platform"))


def daily_report_head(report: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the sorted report (a top-n sort, no global sort)."""
    return ordered_daily_report(report).limit(n)


def purchases_per_window(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Purchase count and revenue per window of purchases with a valid time.

    ``total_revenue`` is NULL when every amount in the window is NULL, or when
    the total does not fit ``decimal(18,2)``; no amount is ever left out.
    """
    agg = (_timed(events, PURCHASE).groupBy(_window(width_seconds))
           .agg(F.count(F.lit(1)).alias("total_purchases"),
                F.try_sum("amount").try_cast("decimal(18,2)").alias("total_revenue")))
    return _flatten_window(agg, "total_purchases", "total_revenue")


def distinct_users_per_window(events: DataFrame, width_seconds: int = 60, exact: bool = False,
                              lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct ``user_id`` per window over timed events of any type.

    Matches carry no ``user_id``, so a window with only matches gives 0. By
    default the count is a HyperLogLog sketch of ``2**lg_k`` buckets, whose
    state per window stays bounded and which merges across partitions. The
    sketch keeps small windows as exact coupon lists before it switches to
    buckets, so windows of a handful of players are counted without the
    collisions a bucket-only sketch makes. ``exact=True`` counts exactly.
    """
    # The sketch skips empty strings, so ids are prefixed to keep "" a player.
    tagged_id = F.concat(F.lit("u:"), F.col("user_id"))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(tagged_id, lg_k))
    count = F.count_distinct("user_id") if exact else sketch
    agg = _timed(events).groupBy(_window(width_seconds)).agg(count.alias("distinct_users"))
    return _flatten_window(agg, "distinct_users")


def revenue_by_country(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Purchase revenue per window and ``country`` (as given in the rows)."""
    agg = (_timed(events, PURCHASE).groupBy(_window(width_seconds), "country")
           .agg(F.try_sum("amount").try_cast("decimal(18,2)").alias("country_revenue")))
    return _flatten_window(agg, "country", "country_revenue")


def matches_by_country(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Match count per window and ``country`` (user a's, as given in the rows)."""
    agg = (_timed(events, MATCH).groupBy(_window(width_seconds), "country")
           .agg(F.count(F.lit(1)).alias("total_matches")))
    return _flatten_window(agg, "country", "total_matches")


def _player_ids(events: DataFrame, *keep: str) -> DataFrame:
    is_match = F.col("event_type") == MATCH
    ids = F.array(F.col("user_id"), F.when(is_match, F.col("user_a")), F.when(is_match, F.col("user_b")))
    return events.select(*keep, F.explode(ids).alias("player_id"))


def daily_players_all_roles(events: DataFrame) -> DataFrame:
    """Exact distinct players per UTC day, counting launchers, buyers and both match players."""
    players = _player_ids(events.where(F.col("time").isNotNull()), "event_date")
    return players.groupBy("event_date").agg(F.count_distinct("player_id").alias("distinct_players"))


def distinct_players_all_roles(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Exact distinct players per window, counting launchers, buyers and both match players.

    Each event contributes its ``user_id`` and, for matches, ``user_a`` and
    ``user_b``; the ids are unpivoted into one column before the distinct
    count, so no per-window id list is ever built.
    """
    players = _player_ids(_timed(events), "event_time")
    agg = players.groupBy(_window(width_seconds)).agg(F.count_distinct("player_id").alias("distinct_players"))
    return _flatten_window(agg, "distinct_players")


def late_arrivals_per_window(events: DataFrame, width_seconds: int = 60,
                             late_after_seconds: int = 60) -> DataFrame:
    """Per broker-time window: events, events arriving late, and the largest delay.

    An event is late when ``broker_ts`` is more than ``late_after_seconds``
    after its event time. The delay is ``floor(broker_ts) - time`` in whole
    seconds, negative when the client clock runs ahead.
    """
    timed = events.where(F.col("time").isNotNull())
    broker_seconds = F.floor(F.unix_micros("broker_ts") / F.lit(1_000_000)).cast("bigint")
    late = F.unix_micros("broker_ts") > (F.col("time") + F.lit(late_after_seconds)) * F.lit(1_000_000)
    return (timed.select(*micros_window_bounds(F.col("broker_ts"), width_seconds),
                         late.alias("late"), (broker_seconds - F.col("time")).alias("delay"))
            .groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("late"), F.lit(1))).alias("late_events"),
                 F.max("delay").alias("max_delay_seconds")))


def revenue_by_product(events: DataFrame, width_seconds: int = 86400) -> DataFrame:
    """Purchase count and revenue per window and product id (refunds subtract)."""
    agg = (_timed(events, PURCHASE).groupBy(_window(width_seconds), "product_id")
           .agg(F.count(F.lit(1)).alias("purchases"),
                F.try_sum("amount").try_cast("decimal(18,2)").alias("revenue")))
    return _flatten_window(agg, "product_id", "purchases", "revenue")


def match_outcomes_per_tier(events: DataFrame) -> DataFrame:
    """Per UTC day and game tier: matches, self-matches, matches without a winner,
    and the mean and longest duration (all partial aggregations)."""
    matches = _timed(events, MATCH)
    return (matches.groupBy("event_date", "game_tier")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count(F.when(F.col("user_a") == F.col("user_b"), F.lit(1))).alias("self_matches"),
                 F.count(F.when(F.col("winner").isNull(), F.lit(1))).alias("matches_without_winner"),
                 F.avg("duration").alias("mean_duration"),
                 F.max("duration").alias("max_duration")))


def match_duration_quantiles(events: DataFrame) -> DataFrame:
    """Matches and approximate duration quartiles per UTC day and game tier.

    The quartiles come from mergeable summaries of bounded size, whose rank
    error is far below one percent.
    """
    quartile = lambda k: F.get("quartiles", F.lit(k))
    return (_timed(events, MATCH).groupBy("event_date", "game_tier")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.percentile_approx("duration", [0.25, 0.5, 0.75], 2000).alias("quartiles"))
            .select("event_date", "game_tier", "matches", quartile(0).alias("duration_q1"),
                    quartile(1).alias("duration_median"), quartile(2).alias("duration_q3")))


def peak_concurrent_matches(events: DataFrame) -> DataFrame:
    """The greatest number of matches running in one second of each UTC day.

    A match runs for ``duration`` seconds up to its ``time``. Starts and ends
    are summed per second, then per day; what runs at midnight is carried into
    the day, so that each day is looked at by itself.
    """
    day_seconds = 86400
    # No reported day lies before the one that ends at second 0.
    begin = F.greatest(F.col("time") - F.col("duration"), F.lit(-day_seconds))
    last_day = F.floor((F.col("time") - 1) / day_seconds) * day_seconds
    moment = lambda at, change, reported: F.struct(at.cast("bigint").alias("at"), F.lit(change).cast("bigint").alias("change"),
                                                   F.lit(reported).alias("reported"))
    steps = (_timed(events, MATCH).where("duration > 0")
             .select(F.explode(F.array(moment(begin, 1, False), moment(F.col("time"), -1, False),
                                       moment(last_day, 0, True))).alias("m"))
             .groupBy("m.at").agg(F.sum("m.change").alias("change"), F.bool_or("m.reported").alias("reported"))
             .withColumn("day", F.floor(F.col("at") / day_seconds)))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (steps.groupBy("day").agg(F.sum("change").alias("change"), F.bool_or("reported").alias("reported"))
            .select("day", "reported", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
            .where("reported").drop("reported"))
    running = F.col("carried") + F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (steps.join(days, "day").select("day", "at", running.alias("running"))
            .groupBy("day").agg(F.max(F.struct("running", (-F.col("at")).alias("earlier"))).alias("peak"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
                    F.col("peak.running").alias("peak_matches"),
                    F.timestamp_seconds(-F.col("peak.earlier")).alias("peak_time")))


def repeated_payloads_per_window(raw: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Per broker-time window: messages, and messages whose payload bytes repeat
    an earlier message of the log (client retries; they are reported, never
    dropped, since two identical purchases may both be real).

    Messages are ordered by (broker time, log partition, offset), which holds
    across partitions. Each distinct payload, known by its digest, is new in the
    minute of its first message; all other messages are repeats. Both counts
    combine before they shuffle, and no payload leaves the scan.
    """
    present = raw.where(F.col("value").isNotNull())
    bounds = micros_window_bounds(F.col("broker_ts"), width_seconds)
    first = (present.groupBy(F.unhex(F.sha2("value", 256)).alias("digest")).agg(F.min("broker_ts").alias("broker_ts"))
             .select(*bounds, F.lit(0).cast("bigint").alias("messages"), F.lit(1).cast("bigint").alias("new")))
    every = present.select(*bounds, F.lit(1).cast("bigint").alias("messages"), F.lit(0).cast("bigint").alias("new"))
    return (every.union(first).groupBy("window_start", "window_end")
            .agg(F.sum("messages").alias("messages"), (F.sum("messages") - F.sum("new")).alias("repeated_messages")))
