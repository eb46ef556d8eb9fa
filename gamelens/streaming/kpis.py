"""The four per-minute KPI streams and the players table of latest launches.

Each KPI is the batch metric of :mod:`gamelens.operators.metrics` over a
stream of decoded, cleaned events with a watermark on event time:

* ``purchases_per_minute`` - purchase count and revenue;
* ``distinct_users_per_minute`` - approximate distinct users (a bounded
  HyperLogLog sketch per window); ``distinct_users_per_minute_exact`` keeps
  each window's users, which are counted exactly when read;
* ``revenue_by_country`` - revenue per window and country;
* ``matches_by_country`` - matches per window and country.

The event-type filter is applied before the watermark, so only purchases
advance the purchase KPIs and only matches the match KPI. A window accepts
rows until the watermark (latest event time seen minus the allowed lateness)
passes its end; then its state is dropped along with later rows for it.
Queries run in update mode and write through :class:`KeyedUpdateLog`, so the
stored result keeps the latest running total per key.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from gamelens.operators import metrics
from gamelens.streaming.sinks import KeyedUpdateLog

KPI_NAMES = ("purchases_per_minute", "distinct_users_per_minute", "revenue_by_country", "matches_by_country")
KPI_KEYS = {
    "purchases_per_minute": ("window_start", "window_end"),
    "distinct_users_per_minute": ("window_start", "window_end"),
    "distinct_users_per_minute_exact": ("window_start", "window_end", "user_id"),
    "revenue_by_country": ("window_start", "window_end", "country"),
    "matches_by_country": ("window_start", "window_end", "country"),
}


def _watermarked(events: DataFrame, kind: str | None, lateness: str, drop_repeats: bool) -> DataFrame:
    timed = events.where(F.col("time").isNotNull())
    if kind is not None:
        timed = timed.where(F.col("event_type") == kind)
    timed = timed.withColumn("event_time", F.timestamp_seconds("time")).withWatermark("event_time", lateness)
    return timed.dropDuplicatesWithinWatermark(["log_partition", "msg_offset"]) if drop_repeats else timed


def window_users_frame(events: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Each user of each window, with their number of events.

    Streams cannot run a distinct count, so the stored result keeps one row per
    (window, user) and is counted when read. The aggregation combines before
    the shuffle: the many matches of a window, which have no ``user_id``, arrive
    as one row per task and keep windows without users in the result.
    """
    agg = (events.groupBy(F.window("event_time", f"{int(width_seconds)} seconds").alias("window"), "user_id")
           .agg(F.count(F.lit(1)).alias("events")))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "user_id", "events")


def kpi_frame(events: DataFrame, name: str, lateness: str = "1 minute", width_seconds: int = 60,
              drop_repeats: bool = False) -> DataFrame:
    """The streaming (or batch) frame of one KPI over cleaned events.

    With ``drop_repeats`` each log position counts once, for logs whose writer may
    send a message again. An event older than the watermark is then dropped even
    if its window is still open.
    """
    kinds = {"purchases_per_minute": metrics.PURCHASE, "revenue_by_country": metrics.PURCHASE,
             "matches_by_country": metrics.MATCH}
    measures = {"purchases_per_minute": metrics.purchases_per_window,
                "distinct_users_per_minute": metrics.distinct_users_per_window,
                "distinct_users_per_minute_exact": window_users_frame,
                "revenue_by_country": metrics.revenue_by_country, "matches_by_country": metrics.matches_by_country}
    if name not in measures:
        raise ValueError(f"unknown KPI {name!r}")
    return measures[name](_watermarked(events, kinds.get(name), lateness, drop_repeats), width_seconds)


def start_kpi(events: DataFrame, name: str, output_root: str, checkpoint_root: str,
              trigger: dict | None = None, lateness: str = "1 minute", query_name: str | None = None,
              drop_repeats: bool = False) -> StreamingQuery:
    """Start one KPI query in update mode, refreshed every minute by default."""
    sink = stored_updates(output_root, name)
    return (kpi_frame(events, name, lateness, drop_repeats=drop_repeats).writeStream.outputMode("update")
            .foreachBatch(sink.write_batch)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .queryName(query_name or name)
            .start())


def start_kpi_streams(events: DataFrame, output_root: str, checkpoint_root: str,
                      names: Iterable[str] = KPI_NAMES, trigger: dict | None = None,
                      lateness: str = "1 minute", name_suffix: str = "", drop_repeats: bool = False
                      ) -> list[StreamingQuery]:
    """Start the KPI queries as independent concurrent queries."""
    return [start_kpi(events, n, output_root, checkpoint_root, trigger, lateness, f"{n}{name_suffix}", drop_repeats)
            for n in names]


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for bounded queries (``availableNow``) to finish, within one overall timeout.

    If any query fails or does not finish in time, every query is stopped
    and a ``RuntimeError`` names the first failure (or a ``TimeoutError`` the
    first unfinished query).
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    failures: list[str] = []
    try:
        for q in queries:
            remaining = None if deadline is None else max(0.0, deadline - time.monotonic())
            try:
                q.awaitTermination(remaining)
            except StreamingQueryException as exc:
                failures.append(f"query {q.name} failed: {exc}")
                break
    finally:
        unfinished = [q.name for q in queries if q.isActive]
        for q in queries:
            if q.isActive:
                q.stop()
    if failures:
        raise RuntimeError(failures[0])
    if unfinished:
        raise TimeoutError(f"query {unfinished[0]} did not finish")


def stored_updates(output_root: str, name: str) -> KeyedUpdateLog:
    """The stored output of one KPI."""
    return KeyedUpdateLog(f"{output_root}/{name}", KPI_KEYS[name])


def kpi_result(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """The latest value of every key of one KPI's stored output."""
    latest = stored_updates(output_root, name).latest(spark)
    if name == "distinct_users_per_minute_exact":
        return latest.groupBy("window_start", "window_end").agg(F.count("user_id").alias("distinct_users"))
    return latest


def players_latest_launch_frame(events: DataFrame) -> DataFrame:
    """Streaming latest launch per player: a running ``max`` over (time, offset)."""
    launches = events.where((F.col("event_type") == metrics.INIT) & F.col("time").isNotNull()
                            & F.col("user_id").isNotNull())
    latest = launches.groupBy("user_id").agg(F.max(F.struct("time", "msg_offset", "country", "platform")).alias("_l"))
    return latest.select("user_id", F.col("_l.time").alias("last_launch"),
                         F.col("_l.country").alias("country"), F.col("_l.platform").alias("platform"),
                         F.col("_l.msg_offset").alias("launch_offset"))


def run_until_any_stops(queries: list[StreamingQuery], timeout_seconds: float | None = None,
                        poll_seconds: float = 1.0) -> None:
    """Serve concurrent queries until one of them ends, then stop the rest.

    A failure of any query is raised after the others are stopped, so a
    supervisor restarts the whole set from their checkpoints.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while all(q.isActive for q in queries):
            if deadline is not None and time.monotonic() >= deadline:
                break
            queries[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    failed = [q for q in queries if q.exception() is not None]
    if failed:
        raise RuntimeError(f"query {failed[0].name} failed: {failed[0].exception()}")
