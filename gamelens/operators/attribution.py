"""Country attribution for purchases and matches, and player profile tables.

Purchases and matches often carry no ``country``. The attribution fills it
from what the player announced earlier:

* :func:`attribute_country` - the country of the player's latest launch at or
  before the event (ties at one time go to the greatest country);
* :func:`attribute_country_from_accounts` - the country of the player's
  account version in effect at the event's time.

A later launch or account version never changes an earlier event. The player
of a purchase is its ``user_id``, of a match its ``user_a``. Both lookups run
on :func:`gamelens.operators.asof.asof_latest`, which stays balanced when one
player sends a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.asof import asof_latest, asof_latest_arrived, asof_latest_one_pass
from gamelens.operators.metrics import INIT, MATCH, PURCHASE
from gamelens.sources.workspace import shared_root

# Width of the time buckets the as-of lookup is keyed by, in seconds.
ATTRIBUTION_BUCKET_SECONDS = 60


def attributable_events(events: DataFrame) -> DataFrame:
    """Purchases and matches with a valid time: ``msg_offset, event_type, player_id, time, own_country``."""
    player = F.when(F.col("event_type") == PURCHASE, F.col("user_id")).otherwise(F.col("user_a"))
    extra = [c for c in ("amount",) if c in events.columns]
    return (events.where(F.col("event_type").isin(PURCHASE, MATCH) & F.col("time").isNotNull())
            .select("msg_offset", "event_type", player.alias("player_id"), "time",
                    F.col("country").alias("own_country"), *extra))


def stored(df: DataFrame) -> DataFrame:
    """``df`` in the shared checkpoint folder, so that its branches decode the log once."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def attribute_country(events: DataFrame, bucket_seconds: int = ATTRIBUTION_BUCKET_SECONDS,
                      with_launches: bool = False) -> DataFrame:
    """Each purchase and match with its own country, else its player's launch country.

    Only events without a country are looked up. ``with_launches`` looks up all
    and adds ``has_launch``: whether the player had any launch (whatever its
    country) at or before the event. Output columns: ``msg_offset, event_type,
    player_id, time, country`` and ``amount`` when the input carries it.
    """
    columns = ["msg_offset", "event_type", "player_id", "time", "country", *(c for c in ("amount",) if c in events.columns)]
    is_launch = F.col("event_type") == INIT
    player = F.when(F.col("event_type") == MATCH, F.col("user_a")).otherwise(F.col("user_id"))
    prepared = stored(events.where(F.col("event_type").isin(INIT, PURCHASE, MATCH) & F.col("time").isNotNull())
                       .withColumn("player_id", player).select(*columns))
    missing = ~is_launch & (F.lit(with_launches) | F.col("country").isNull())
    launch = F.struct(F.col("time").alias("launch_time"), "country")
    values = {"_launch": F.when(F.col("country").isNotNull(), launch)}
    if with_launches:
        values["_any_launch"] = F.struct(F.col("time").alias("launch_time"))
    looked_up = asof_latest_one_pass(prepared, key=F.col("player_id"), time=F.col("time"), is_fact=is_launch,
                                     is_row=missing, values=values, row_cols=columns, bucket_width=bucket_seconds)
    filled = looked_up.withColumn("country", F.coalesce("country", "_launch.country"))
    if with_launches:
        return filled.select(*columns, F.col("_any_launch").isNotNull().alias("has_launch"))
    return filled.select(*columns).union(prepared.where(~is_launch & F.col("country").isNotNull()))


def launch_countries(events: DataFrame) -> DataFrame:
    """Launches that can give a country: ``player_id, time, country, msg_offset``, repeats counted once."""
    launches = events.where((F.col("event_type") == INIT) & F.col("time").isNotNull() & F.col("user_id").isNotNull()
                            & F.col("country").isNotNull())
    return (launches.groupBy(F.col("user_id").alias("player_id"), "time", "country")
            .agg(F.min("msg_offset").alias("msg_offset")))


def attribute_country_on_arrival(events: DataFrame, launches: DataFrame, earlier: DataFrame | None,
                                 bucket_seconds: int = ATTRIBUTION_BUCKET_SECONDS) -> DataFrame:
    """As :func:`attribute_country`, from launches that arrived before the event only.

    ``events`` are newly arrived ones, ``launches`` those among them (see
    :func:`launch_countries`) and ``earlier`` the launches that arrived before
    all of them (``player_id, time, country``). Pass stored tables.
    """
    columns = ["msg_offset", "event_type", "player_id", "time"]
    targets = attributable_events(events)
    first = events.agg(F.min("msg_offset")).first()[0]
    if first is None:
        return targets.select(*columns, F.col("own_country").alias("country"))
    arrival = (F.col("msg_offset") - F.lit(first) + 1).alias("arrival")
    missing = targets.where("own_country IS NULL").select(*columns, arrival)
    known = launches.select("player_id", "time", "country", arrival)
    if earlier is not None:
        players = missing.select("player_id").distinct()
        known = known.union(earlier.join(players, "player_id", "left_semi")
                            .select("player_id", "time", "country", F.lit(0).cast("bigint")))
    found = asof_latest_arrived(missing, known, "player_id", "time", "arrival", ["country"], bucket_seconds, stored)
    return (found.select(*columns, F.col("latest.country").alias("country"))
            .union(targets.where("own_country IS NOT NULL").select(*columns, "own_country")))


def unattributed_events(attributed: DataFrame) -> DataFrame:
    """Per event type: all events, and those whose player had not launched yet."""
    return (attributed.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(~F.col("has_launch"), F.lit(1))).alias("events_without_init")))


def attribute_country_from_accounts(events: DataFrame, accounts: DataFrame,
                                    bucket_seconds: int = ATTRIBUTION_BUCKET_SECONDS) -> DataFrame:
    """Each purchase and match with its own country, else the account version's country.

    The version in effect is the one with the latest ``valid_from`` at or
    before the event time; ties go to the later ``updated_at``, then the
    larger ``change_id``. Its country is used as stored, even NULL.
    """
    targets = stored(attributable_events(events).withColumn("_t_us", F.col("time") * F.lit(1_000_000)))
    versions = accounts.select("player_id", F.unix_micros("valid_from").alias("_from_us"),
                               "valid_from", "updated_at", "change_id", "country")
    version = F.struct("valid_from", "updated_at", "change_id", "country")
    looked_up = asof_latest(targets.where("own_country IS NULL"), versions, key="player_id", left_time="_t_us", right_time="_from_us",
                            values={"_version": version}, bucket_width=bucket_seconds * 1_000_000)
    columns = ["msg_offset", "event_type", "player_id", "time"]
    return (looked_up.select(*columns, F.col("_version.country").alias("country"))
            .union(targets.where("own_country IS NOT NULL").select(*columns, "own_country")))


def current_player_accounts(accounts: DataFrame) -> DataFrame:
    """One current profile row per player from the account change export.

    The current version has the latest ``valid_from``, then ``updated_at``,
    then ``change_id``; all columns come from that row as stored. A ``max``
    over a struct is a partial aggregation, so a player with many versions
    never gathers in one task.
    """
    version = F.struct("valid_from", "updated_at", "change_id", "country", "platform", "device",
                       "coin_balance", "player_level")
    latest = accounts.groupBy("player_id").agg(F.max(version).alias("_v"))
    return latest.select("player_id", "_v.change_id", "_v.valid_from", "_v.updated_at", "_v.country",
                         "_v.platform", "_v.device", "_v.coin_balance", "_v.player_level")


def player_account_history(accounts: DataFrame) -> DataFrame:
    """Profile versions with start and end (null: still in effect).

    Exports of one player and ``valid_from`` count once: the latest
    ``updated_at`` wins, then the largest ``change_id``. The next start is
    looked up within the month, and for a month's last version in the months
    after it, so that a player with very many versions is spread over tasks.
    """
    versions = (accounts.groupBy("player_id", "valid_from")
                .agg(F.max(F.struct("updated_at", "change_id", "country", "platform", "device",
                                    "coin_balance", "player_level")).alias("v"))
                .withColumn("month", F.trunc("valid_from", "month")))
    later = Window.partitionBy("player_id").orderBy("month")
    months = (versions.groupBy("player_id", "month").agg(F.min("valid_from").alias("first"))
              .select("player_id", "month", F.lead("first").over(later).alias("next_month_start")))
    within = Window.partitionBy("player_id", "month").orderBy("valid_from")
    return (versions.withColumn("next_start", F.lead("valid_from").over(within)).join(months, ["player_id", "month"])
            .select("player_id", "valid_from", F.coalesce("next_start", "next_month_start").alias("valid_to"),
                    "v.change_id", "v.updated_at", "v.country", "v.platform", "v.device", "v.coin_balance",
                    "v.player_level"))


def players_latest_launch(events: DataFrame) -> DataFrame:
    """Each player's latest launch: time, then the greatest offset at that time."""
    launches = events.where((F.col("event_type") == INIT) & F.col("time").isNotNull()
                            & F.col("user_id").isNotNull())
    latest = launches.groupBy("user_id").agg(
        F.max(F.struct("time", "msg_offset", "country", "platform")).alias("_l"))
    return latest.select("user_id", F.col("_l.time").alias("last_launch"),
                         F.col("_l.country").alias("country"), F.col("_l.platform").alias("platform"))
