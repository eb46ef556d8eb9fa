"""Skew-proof as-of lookup: the latest keyed fact at or before each row's time.

``asof_latest`` gives every left row, for each value column, the greatest
value among right rows with the same key and a time at or before the left
row's time. Values are structs whose first field is the fact's time, so the
greatest value is the latest fact; further fields break ties.

A plain window partitioned by key would put every row of a hot key (one
player may send a third of all events) into one task. Instead time is cut
into buckets and the work is keyed by (key, bucket):

1. left and right rows are tagged and unioned; a running ``max`` over a window
   partitioned by (key, bucket) and ordered by time, with facts sorted before
   rows at equal times, gives the latest fact *within* the bucket;
2. a per-(key, bucket) summary, combined before it is shuffled, holds each
   bucket's latest fact; a running ``max`` over earlier buckets of the key gives
   the latest fact *before* the bucket - that window holds one row per active
   bucket of a key, so it stays small however hot the key is;
3. the two are joined on (key, bucket) and the greater value wins. The summary
   grows with the log, so it is shuffled and never broadcast: Spark takes rows that
   were cut out of wide parsed payloads for far smaller than they are.

Both steps read the input. Pass stored tables (a checkpoint), so that it is
not computed twice.

The result is exact for any bucket width; the width only moves work between
the two windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets that rows without a key or time are spread over.
UNKEYED_SPREAD = 4096


def _bucket(t: Column, bucket_width: int) -> Column:
    return F.floor(t / F.lit(bucket_width)).cast("bigint")


def _join_key(key: Column) -> Column:
    """The key as text that is never empty; rows without a key take the empty text."""
    return F.concat(F.lit("="), key.cast("string"))


def _left_tags(key: Column, time: Column, row: Column, bucket_width: int) -> list[Column]:
    # Left rows without a key or time match nothing. They stay in the same
    # pass, spread over negative buckets by a hash of the row so that they
    # neither meet real facts nor pile up in one task.
    unkeyed = key.isNull() | time.isNull()
    spread = F.lit(-1) - F.pmod(F.xxhash64(row), F.lit(UNKEYED_SPREAD))
    return [F.when(unkeyed, F.lit("")).otherwise(_join_key(key)).alias("_k"),
            F.when(unkeyed, spread).otherwise(_bucket(time, bucket_width)).cast("bigint").alias("_b"),
            time.cast("bigint").alias("_t"), F.lit(1).alias("_kind")]


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                values: dict[str, Column], bucket_width: int) -> DataFrame:
    """Add one column per entry of ``values`` to ``left``.

    ``key``, ``left_time`` and ``right_time`` are column names; both times
    must be integers in the same unit, and ``bucket_width`` is in that unit.
    ``values`` maps output names to struct expressions over ``right``. Left
    rows with a NULL key or time get NULL values; right rows with a NULL key
    or time are ignored. Left rows are kept one for one.
    """
    names = list(values)
    left_cols = left.columns
    value_types = {n: right.select(c).schema.fields[0].dataType.simpleString() for n, c in values.items()}
    row = F.struct(*[F.col(c) for c in left_cols])
    lrows = left.select(
        *_left_tags(F.col(key), F.col(left_time), row, bucket_width),
        *[F.lit(None).cast(value_types[n]).alias(f"_v_{n}") for n in names], row.alias("_row"))
    rrows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        _join_key(F.col(key)).alias("_k"), _bucket(F.col(right_time), bucket_width).alias("_b"),
        F.col(right_time).cast("bigint").alias("_t"),
        F.lit(0).alias("_kind"), *[values[n].alias(f"_v_{n}") for n in names],
        F.lit(None).cast(lrows.schema["_row"].dataType).alias("_row"))
    return _resolve(lrows.unionByName(rrows), names, left_cols)


def asof_latest_one_pass(df: DataFrame, key: Column, time: Column, is_fact: Column, is_row: Column,
                         values: dict[str, Column], row_cols: list[str], bucket_width: int) -> DataFrame:
    """As :func:`asof_latest`, when facts and rows come from the same frame.

    Each input row is a fact (``is_fact``), a row to look up (``is_row``) or
    neither; the two must not overlap.
    Returns ``row_cols`` of the looked-up rows plus one column per value.
    """
    names = list(values)
    row = F.struct(*[F.col(c) for c in row_cols])
    left_tags = _left_tags(key, time, row, bucket_width)
    fact_ok = is_fact & key.isNotNull() & time.isNotNull()
    tagged = df.where(fact_ok | is_row).select(
        F.when(is_row, left_tags[0]).otherwise(_join_key(key)).alias("_k"),
        F.when(is_row, left_tags[1]).otherwise(_bucket(time, bucket_width)).alias("_b"),
        time.cast("bigint").alias("_t"),
        F.when(is_row, F.lit(1)).otherwise(F.lit(0)).alias("_kind"),
        *[F.when(~is_row, values[n]).alias(f"_v_{n}") for n in names],
        F.when(is_row, row).alias("_row"))
    return _resolve(tagged, names, row_cols)


def asof_latest_arrived(rows: DataFrame, facts: DataFrame, key: str, time: str, arrival: str, values: list[str],
                        bucket_width: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``latest`` to ``rows``: the latest fact that had also arrived before the row.

    Of the facts with the row's ``key``, a ``time`` at or before the row's and a
    smaller ``arrival`` (a number that grows from 0 as rows and facts arrive), the
    latest wins, and among ties the greatest ``values``. ``store`` writes a table
    that is read more than once.

    Mostly the latest fact of all had arrived before. Only where it came after the
    row are earlier arrivals searched. Two arrival numbers differ first at one
    binary digit, where the smaller has a 0: so for each digit that is 1 in a
    row's number, the facts that agree on the higher digits and have a 0 there are
    looked up by time, and the best of these few answers is the result.
    """
    fact = lambda: {"latest": F.struct(F.col(time), *values, (-F.col(arrival)).alias("_before"))}
    lookup = lambda left, right, by: asof_latest(left, right, by, time, time, fact(), bucket_width)
    found = store(lookup(rows, facts, key))
    too_new = F.coalesce(-F.col("latest._before") >= F.col(arrival), F.lit(False))
    open_rows = found.where(too_new).drop("latest")
    highest = open_rows.agg(F.max(arrival)).first()[0]
    if highest is None:
        return found
    digits = F.explode(F.sequence(F.lit(0), F.lit(int(highest).bit_length() - 1)))

    def by_digit(side: DataFrame, digit: int) -> DataFrame:
        spread = side.withColumn("_digit", digits)
        higher = F.expr(f"shiftright({arrival}, _digit + 1)")
        return (spread.where(F.expr(f"shiftright({arrival}, _digit) & 1") == digit)
                .withColumn("_group", F.concat_ws(":", "_digit", higher, key)).drop("_digit"))

    needed = facts.join(open_rows.select(key).distinct(), key, "left_semi")
    searched = lookup(by_digit(open_rows, 1), by_digit(needed, 0), "_group")
    best = searched.groupBy(*rows.columns).agg(F.max("latest").alias("latest"))
    return found.where(~too_new).unionByName(best)


def _resolve(tagged: DataFrame, names: list[str], left_cols: list[str]) -> DataFrame:
    """The latest fact for each tagged row: within its bucket, else carried in."""
    within = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = tagged.select(
        "_k", "_b", "_kind", "_row", *[F.max(f"_v_{n}").over(within).alias(f"_in_{n}") for n in names]).where("_kind = 1")
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (tagged.groupBy("_k", "_b").agg(*[F.max(f"_v_{n}").alias(f"_last_{n}") for n in names])
             .select("_k", "_b", *[F.max(f"_last_{n}").over(earlier).alias(f"_prior_{n}") for n in names]))
    return (in_bucket.join(prior.hint("merge"), ["_k", "_b"])
            .select(*[F.col("_row")[c].alias(c) for c in left_cols],
                    *[F.greatest(F.col(f"_in_{n}"), F.col(f"_prior_{n}")).alias(n) for n in names]))
