"""Player strengths from who beat whom.

Player i beats player j with chance ``s_i / (s_i + s_j)``. The strengths are the
most likely ones under a prior that draws the logarithm of each towards 0.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.operators.metrics import MATCH
from gamelens.sources.workspace import run_folder


def player_strengths(events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """``player_id, matches, wins, strength`` of all players with a decided match.

    Each step moves all players at once: by their slope (wins minus expected wins
    minus the pull of the prior) over a bound of its change, plus some momentum.
    The prior makes the largest slope a bound of the largest error in a log
    strength, so the steps end when it is below ``tolerance``, with that accuracy.
    Matches between the same two players are one row, however many there were.

    Each step is a written table: a checkpoint would hand on the size estimates of
    its joins, which multiply with every step until planning never ends. Players are
    numbered, so that each step shuffles short rows, and no step broadcasts its
    players: their number grows with the log.
    """
    spark = events.sparkSession
    folder = run_folder(spark, "player_strengths")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    results = stored(events.where(F.col("event_type") == MATCH).groupBy("user_a", "user_b", "winner")
                     .agg(F.count("*").alias("times")), "results")
    side = lambda player, opponent: F.struct(F.col(player).alias("player_id"), F.col(opponent).alias("opponent"), "times",
                                             F.when(F.col("winner") == F.col(player), F.col("times")).otherwise(0).alias("won"))
    rivals = stored(results.where("user_a <> user_b AND winner IN (user_a, user_b)")
                    .select(F.inline(F.array(side("user_a", "user_b"), side("user_b", "user_a"))))
                    .groupBy("player_id", "opponent").agg(F.sum("times").alias("matches"), F.sum("won").alias("wins")), "rivals")
    names = stored(rivals.groupBy("player_id").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
                   .withColumn("player", F.monotonically_increasing_id()), "players")
    number = lambda name, column: names.select(F.col("player_id").alias(name), F.col("player").alias(column)).hint("merge")
    pairs = stored(rivals.select("player_id", F.col("opponent").alias("opponent_id"), F.col("matches").alias("times"))
                   .join(number("player_id", "player"), "player_id").join(number("opponent_id", "opponent"), "opponent_id")
                   .select("player", "opponent", "times"), "pairs")
    zero = F.lit(0.0)
    players = names.select("player", "matches", "wins", zero.alias("reached"), zero.alias("level"))
    pace = 1.0
    for count in itertools.count():
        levels = players.select("player", "level").hint("shuffle_hash")
        chance = 1 / (1 + F.exp(F.col("other_level") - F.col("level")))
        rated = pairs.join(players.select(F.col("player").alias("opponent"), F.col("level").alias("other_level"))
                           .hint("shuffle_hash"), "opponent")
        expected = rated.join(levels, "player").groupBy("player").agg(F.sum(F.col("times") * chance).alias("expected"))
        step = stored(players.join(expected.hint("merge"), "player")
                      .withColumn("slope", F.col("wins") - F.col("expected") - F.col("level"))
                      .withColumn("next", F.col("level") + F.col("slope") / (1 + F.col("matches") / 2)), f"step={count}")
        gain = F.col("slope") * (F.col("next") - F.col("reached"))
        steepest, forward = step.agg(F.max(F.abs("slope")), F.sum(gain)).first()
        if steepest is None or steepest <= tolerance:
            return (step.select("player", F.exp("level").alias("strength")).join(names.hint("merge"), "player")
                    .select("player_id", "matches", "wins", "strength"))
        # Momentum starts anew when it carries the players uphill.
        pace, before = (1.0, 1.0) if forward < 0 else ((1 + math.sqrt(1 + 4 * pace * pace)) / 2, pace)
        players = step.select("player", "matches", "wins", F.col("next").alias("reached"),
                              (F.col("next") + (before - 1) / pace * (F.col("next") - F.col("reached"))).alias("level"))
