"""Exact distinct players per day as bitmaps that grow with each micro-batch.

Each player gets a number once. A day's players in a country and on a platform
are then a set of bits, cut into bitmaps of 32,768 numbers each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.metrics import INIT

GROUP = ("event_date", "country", "platform")
KEYS = (*GROUP, "bucket")

# New players are numbered in so many lanes at once, each with numbers of its own.
LANES = 256


def daily_launchers(launches: DataFrame) -> DataFrame:
    """``event_date, country, platform, user_id``, once each, of parsed launches."""
    day = F.date_from_unix_date(F.floor(F.col("time") / 86400).cast("int")).alias("event_date")
    return launches.where(F.col("event_type") == INIT).select(day, *GROUP[1:], "user_id").distinct()


def number_new_players(launchers: DataFrame, known: DataFrame | None) -> DataFrame:
    """``user_id, lane, number`` of players who have no number yet.

    A lane goes on from the numbers it has given, so numbers stay dense and no
    single task numbers everyone.
    """
    found = launchers.where("user_id IS NOT NULL").select("user_id").distinct()
    lane = F.pmod(F.xxhash64("user_id"), F.lit(LANES)).cast("int")
    if known is None:
        fresh = found.withColumn("lane", lane).withColumn("given", F.lit(0).cast("bigint"))
    else:
        given = known.groupBy("lane").agg(F.count("*").alias("given"))
        fresh = (found.join(known, "user_id", "left_anti").withColumn("lane", lane).join(given, "lane", "left")
                 .fillna(0, "given"))
    place = F.row_number().over(Window.partitionBy("lane").orderBy("user_id")) - 1
    return fresh.select("user_id", "lane", ((F.col("given") + place) * LANES + F.col("lane")).alias("number"))


def add_launchers(launchers: DataFrame, numbers: DataFrame, before: DataFrame | None) -> DataFrame:
    """The changed bitmaps: what they held ``before`` and the new launchers.

    A group whose launches name no player keeps an empty bitmap.
    """
    bits = (launchers.join(numbers, "user_id", "left")
            .groupBy(*GROUP, F.coalesce(F.bitmap_bucket_number("number"), F.lit(0)).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("players")))
    if before is None:
        return bits
    changed = bits.select(*(F.col(key).alias(f"new_{key}") for key in KEYS))
    same = reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in KEYS))
    return (bits.unionByName(before.join(changed, same, "left_semi")).groupBy(*KEYS)
            .agg(F.bitmap_or_agg("players").alias("players")))


def count_launchers(bitmaps: DataFrame) -> DataFrame:
    """Distinct players per day, country and platform."""
    return bitmaps.groupBy(*GROUP).agg(F.sum(F.bitmap_count("players")).alias("distinct_users"))
