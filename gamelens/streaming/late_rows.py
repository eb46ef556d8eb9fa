"""Events that a windowed stream dropped as too late.

A streaming query reports late rows only as one total per micro-batch. Per
window they are the events that the stored log holds minus those that the
stream counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import metrics
from gamelens.streaming import kpis

# The KPI streams whose results hold a number of events, and its column.
COUNTED = {"purchases_per_minute": "total_purchases", "matches_by_country": "total_matches",
           "distinct_users_per_minute_exact": "events"}


def _per_window(counts: DataFrame, column: str) -> DataFrame:
    return counts.groupBy("window_start", "window_end").agg(F.sum(column).alias("events"))


def accepted_and_dropped(spark: SparkSession, events: DataFrame, output_root: str, name: str) -> DataFrame:
    """``window_start, window_end, accepted, dropped`` of one finished KPI stream.

    ``events`` are all events that were delivered to the stream, and
    ``output_root`` is the folder it wrote to.
    """
    batch = {"purchases_per_minute": metrics.purchases_per_window, "matches_by_country": metrics.matches_by_country,
             "distinct_users_per_minute_exact": lambda rows: kpis.window_users_frame(
                 rows.where("time IS NOT NULL").withColumn("event_time", F.timestamp_seconds("time")))}[name](events)
    stored = kpis.stored_updates(output_root, name).latest(spark)
    column = COUNTED[name]
    streamed = _per_window(stored, column).withColumnRenamed("events", "counted")
    return (_per_window(batch, column).join(streamed, ["window_start", "window_end"], "left")
            .select("window_start", "window_end", F.coalesce("counted", F.lit(0)).alias("accepted"),
                    (F.col("events") - F.coalesce("counted", F.lit(0))).alias("dropped")))
