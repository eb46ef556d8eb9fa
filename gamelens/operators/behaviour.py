"""Reports about what players do: the way to a purchase, clashing matches, baskets.

A player who sends a large share of all events is first combined into few rows
(hours or days), or is looked at one day at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.metrics import INIT, MATCH, PURCHASE

DAY_SECONDS = 86400


def purchase_funnel(events: DataFrame) -> DataFrame:
    """How many launching players reach a match and then a purchase, per platform.

    A player counts for the platform of their first launch. Only a match at or
    after that launch, and a purchase at or after that match, count. The median
    time from launch to purchase is a value that occurred.
    """
    kind = F.col("event_type")
    roles = F.when(kind == MATCH, F.array("user_a", "user_b")).when(kind.isin(INIT, PURCHASE), F.array("user_id"))
    launch = F.when(kind == INIT, F.struct("time", "msg_offset", F.upper("platform").alias("platform")))
    # At most one entry for each second of an hour, however many events there were.
    seconds = lambda wanted: F.collect_set(F.when(kind == wanted, F.col("time")))
    hours = (events.where(F.col("time").isNotNull())
             .select(F.explode(F.array_distinct(F.array_compact(roles))).alias("player_id"),
                     "event_type", "time", launch.alias("launch"))
             .groupBy("player_id", F.floor(F.col("time") / 3600).alias("hour"))
             .agg(F.min("launch").alias("launch"), seconds(MATCH).alias("matches"), seconds(PURCHASE).alias("purchases")))
    own = Window.partitionBy("player_id")
    first_since = lambda times, start: F.min(F.array_min(F.filter(times, lambda t: t >= F.col(start)))).over(own)
    players = (hours.withColumn("launch", F.min("launch").over(own)).where(F.col("launch").isNotNull())
               .withColumn("match", first_since("matches", "launch.time"))
               .withColumn("purchase", first_since("purchases", "match"))
               .groupBy("player_id").agg(*(F.min(c).alias(c) for c in ("launch", "match", "purchase"))))
    waits = (players.groupBy(F.col("launch.platform").alias("platform"),
                             (F.col("purchase") - F.col("launch.time")).alias("wait"))
             .agg(F.count("*").alias("players"), F.count("match").alias("matched_players"),
                  F.count("purchase").alias("buying_players")))
    platform = Window.partitionBy("platform")
    half_bought = 2 * F.sum("buying_players").over(platform.orderBy("wait")) >= F.sum("buying_players").over(platform)
    return (waits.withColumn("half_bought", half_bought).groupBy("platform")
            .agg(*(F.sum(c).alias(c) for c in ("players", "matched_players", "buying_players")),
                 F.min(F.when(F.col("half_bought"), F.col("wait"))).alias("median_seconds_to_purchase")))


def _day(second: Column) -> Column:
    return F.floor(second / DAY_SECONDS)


def overlapping_matches(matches: DataFrame) -> DataFrame:
    """Players who were in two matches at once, and how many matches that concerns.

    ``matches`` has ``user_a, user_b, time, duration``, one row per match (see
    :func:`gamelens.operators.events.distinct_matches`). A match runs for
    ``duration`` seconds up to, but not including, ``time``. Each day of a player
    is looked at by itself, with what other days contribute carried into it.
    """
    runs = (matches.where("time IS NOT NULL AND duration > 0")
            .select(F.explode(F.array_distinct(F.array_compact(F.array("user_a", "user_b")))).alias("player_id"),
                    (F.col("time") - F.col("duration")).alias("begin"), F.col("time").alias("end"))
            .withColumn("day", _day(F.col("begin"))))
    over_days = Window.partitionBy("player_id").orderBy("day")
    days_before = over_days.rowsBetween(Window.unboundedPreceding, -1)
    around = (runs.groupBy("player_id", "day").agg(F.max("end").alias("end"), F.min("begin").alias("begin"))
              .select("player_id", "day", F.max("end").over(days_before).alias("end_before"),
                      F.lead("begin").over(over_days).alias("begin_after")))
    in_day = Window.partitionBy("player_id", "day").orderBy("begin")
    last_end = F.greatest("end_before", F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    next_begin = F.coalesce(F.lead("begin").over(in_day), "begin_after")
    clashes = (runs.join(around, ["player_id", "day"])
               .withColumn("clashes", (last_end > F.col("begin")) | (next_begin < F.col("end")))
               .groupBy("player_id").agg(F.count("*").alias("matches"), F.count_if("clashes").alias("overlapping_matches"))
               .where("overlapping_matches > 0"))

    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    steps = (runs.select("player_id", F.inline(F.array(step("begin", 1), step("end", -1))))
             .groupBy("player_id", "at").agg(F.sum("change").alias("change")).withColumn("day", _day(F.col("at"))))
    carried = (steps.groupBy("player_id", "day").agg(F.sum("change").alias("change"))
               .select("player_id", "day", F.coalesce(F.sum("change").over(days_before), F.lit(0)).alias("carried")))
    running = F.col("carried") + F.sum("change").over(Window.partitionBy("player_id", "day").orderBy("at"))
    most = (steps.join(carried, ["player_id", "day"]).select("player_id", running.alias("running"))
            .groupBy("player_id").agg(F.max("running").alias("most_at_once")))
    return clashes.join(most, "player_id")


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer, and how far that exceeds chance.

    ``lift`` is the number of common buyers over the number expected if players
    chose the two products independently.
    """
    bought = (events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    side = lambda table, name: table.withColumnsRenamed({"product_id": f"product_{name}", "buyers": f"buyers_{name}"})
    # Every pair of a player's products is a row of the result, so none is made in vain.
    pairs = (side(bought, "a").join(side(bought, "b"), "user_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both")))
    players = bought.agg(F.count_distinct("user_id").cast("double")).scalar()
    return (pairs.join(side(buyers, "a"), "product_a").join(side(buyers, "b"), "product_b")
            .select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b",
                    (F.col("buyers_both") * players / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))
