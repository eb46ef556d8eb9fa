"""Named batch queries over a data folder.

Each function takes a session and the folder that holds the tables, reads
what it needs and returns the result as a DataFrame. Most run nothing until
the caller acts; the as-of attributions, the churn model, the payload profile and
the player strengths first checkpoint their shared input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions.country import map_country
from gamelens.operators import (attribution, behaviour, churn, contracts, decode, enrich, events, metrics, payloads, players,
                                quarantine, strengths)
from gamelens.sources.tables import read_country_codes, read_player_accounts, read_raw_events


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, data_dir)


# Decoding ---------------------------------------------------------------------

def parse_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into the seven mixed-event KPI fields."""
    return decode.parse_all_events(_raw(spark, data_dir))


def parse_init_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into the five launch fields."""
    return decode.parse_init_events(_raw(spark, data_dir))


def parse_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages decoded into typed columns with both post-match objects."""
    return decode.parse_match_events(_raw(spark, data_dir))


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the three known kinds, by exact event type."""
    parsed = decode.parse_all_events(_raw(spark, data_dir))
    return decode.filter_event_type(parsed).select("msg_offset", "event_type")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event time as a timestamp (NULL when the time is unusable)."""
    parsed = decode.parse_all_events(_raw(spark, data_dir))
    return parsed.select("msg_offset", F.timestamp_seconds("time").alias("event_time"))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event time as a UTC calendar date."""
    from gamelens.functions.time import event_date as to_date
    parsed = decode.parse_all_events(_raw(spark, data_dir))
    return parsed.select("msg_offset", to_date(F.col("time")).alias("event_date"))


def tumbling_window(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """The epoch-aligned window of every timed message."""
    from gamelens.functions.time import window_bounds
    parsed = decode.parse_all_events(_raw(spark, data_dir)).where(F.col("time").isNotNull())
    return parsed.select("msg_offset", *window_bounds(F.col("time"), width_seconds))


# Quarantine and cleaning ------------------------------------------------------

def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages the cleaner sets aside, with the first reason that applies."""
    return quarantine.quarantined(_raw(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages counted per reject reason."""
    return quarantine.quarantine_summary(_raw(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned JSON event of every forwarded message."""
    return enrich.enrich_events(_raw(spark, data_dir))


def upper_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level string platforms, as sent and upper-cased."""
    return enrich.upper_platform(_raw(spark, data_dir))


def upper_nested_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased platforms inside both post-match objects."""
    return enrich.upper_nested_platform(_raw(spark, data_dir))


def map_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """String countries mapped through the fixed eight-code mapping."""
    return enrich.map_country_name(_raw(spark, data_dir))


def map_country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """String countries mapped through the country lookup table."""
    return enrich.map_country_name_lookup(_raw(spark, data_dir), read_country_codes(spark, data_dir))


def parse_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven KPI fields of the cleaned log."""
    return enrich.parse_enriched_events(_raw(spark, data_dir))


# Daily report -----------------------------------------------------------------

def daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct launching players per UTC day, raw country and platform."""
    launches = decode.parse_init_events(_raw(spark, data_dir))
    return metrics.daily_distinct_users(launches)


def ordered_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report in date, country, platform order, NULLs first."""
    return metrics.ordered_daily_report(daily_distinct_users(spark, data_dir))


def daily_report_head(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the sorted daily report."""
    return metrics.daily_report_head(daily_distinct_users(spark, data_dir), n)


def daily_distinct_users_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct launching players by cleaned country and platform."""
    return metrics.daily_distinct_users(events.cleaned_events(_raw(spark, data_dir)))


# Window metrics -----------------------------------------------------------------

def purchases_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and revenue per one-minute window."""
    return metrics.purchases_per_window(events.forwarded_events(_raw(spark, data_dir)), 60)


def purchases_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and revenue per one-hour window."""
    return metrics.purchases_per_window(events.forwarded_events(_raw(spark, data_dir)), 3600)


def distinct_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per one-minute window."""
    return metrics.distinct_users_per_window(events.forwarded_events(_raw(spark, data_dir)), 60)


def distinct_users_per_minute_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per one-minute window."""
    return metrics.distinct_users_per_window(events.forwarded_events(_raw(spark, data_dir)), 60, exact=True)


def distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day."""
    return metrics.distinct_users_per_window(events.forwarded_events(_raw(spark, data_dir)), 86400)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per one-minute window and cleaned country."""
    return metrics.revenue_by_country(events.cleaned_events(_raw(spark, data_dir)), 60)


def revenue_by_country_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per UTC day and cleaned country."""
    return metrics.revenue_by_country(events.cleaned_events(_raw(spark, data_dir)), 86400)


def revenue_by_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute purchase revenue by country name from the lookup table."""
    purchases = events.forwarded_events(_raw(spark, data_dir)).where(
        F.col("event_type") == metrics.PURCHASE)
    named = enrich.lookup_country_names(purchases, read_country_codes(spark, data_dir))
    return metrics.revenue_by_country(named, 60)


def matches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match count per one-minute window and cleaned country of user a."""
    return metrics.matches_by_country(events.cleaned_events(_raw(spark, data_dir)), 60)


def distinct_players_per_minute_all_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct players per minute counting launchers, buyers and match players."""
    return metrics.distinct_players_all_roles(events.forwarded_events(_raw(spark, data_dir)), 60)


def late_arrivals_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker minute: events, late events and the largest delay."""
    return metrics.late_arrivals_per_window(events.forwarded_events(_raw(spark, data_dir)), 60, 60)


# Attribution and player tables --------------------------------------------------

def attribute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and matches with their own country, else the player's latest earlier launch country."""
    attributed = attribution.attribute_country(events.all_events(_raw(spark, data_dir)))
    return attributed.select("msg_offset", "event_type", "player_id", "time", "country")


def unattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and matches counted with those whose player had not launched yet."""
    return attribution.unattributed_events(
        attribution.attribute_country(events.all_events(_raw(spark, data_dir)), with_launches=True))


def revenue_by_country_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute revenue by country after filling missing countries from launches."""
    needed = events.forwarded_events(_raw(spark, data_dir)).where(F.col("event_type").isin(metrics.INIT, metrics.PURCHASE))
    purchases = attribution.attribute_country(needed).withColumn("country", map_country(F.col("country")))
    return metrics.revenue_by_country(purchases, 60)


def matches_by_country_attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute match counts by country after filling missing countries from launches."""
    needed = events.forwarded_events(_raw(spark, data_dir)).where(F.col("event_type").isin(metrics.INIT, metrics.MATCH))
    matches = attribution.attribute_country(needed).withColumn("country", map_country(F.col("country")))
    return metrics.matches_by_country(matches, 60)


def attribute_country_from_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and matches with their own country, else the account version's country."""
    return attribution.attribute_country_from_accounts(
        events.all_events(_raw(spark, data_dir)), read_player_accounts(spark, data_dir))


def current_player_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per player from the account change export."""
    return attribution.current_player_accounts(read_player_accounts(spark, data_dir))


def players_latest_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's latest raw launch country and platform."""
    return attribution.players_latest_launch(events.all_events(_raw(spark, data_dir)))


# Contract validation ------------------------------------------------------------

def validate_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch events checked against the init contract."""
    return contracts.validate_init(_raw(spark, data_dir))


def validate_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events checked against the in-app purchase contract."""
    return contracts.validate_purchase(_raw(spark, data_dir))


def validate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events checked against the match contract, nested objects included."""
    return contracts.validate_match(_raw(spark, data_dir))


def validate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable raw event checked against its kind's contract."""
    return contracts.validate_raw_events(_raw(spark, data_dir))


def contract_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per event type and violated contract rule."""
    return contracts.contract_violation_summary(contracts.validate_raw_events(_raw(spark, data_dir)))


# Further reports ----------------------------------------------------------------

def revenue_by_product_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per UTC day and product over forwarded purchases."""
    return metrics.revenue_by_product(events.forwarded_events(_raw(spark, data_dir)), 86400)


def daily_active_players_all_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct players per UTC day, counting launchers, buyers and both match players."""
    return metrics.daily_players_all_roles(events.forwarded_events(_raw(spark, data_dir)))


def match_outcomes_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and game tier: matches, self-matches, missing winners, durations."""
    return metrics.match_outcomes_per_tier(events.forwarded_events(_raw(spark, data_dir)))


def repeated_payloads_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker minute: messages, and those repeating an earlier payload byte for byte."""
    return metrics.repeated_payloads_per_window(_raw(spark, data_dir), 60)


def match_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and game tier: matches and approximate duration quartiles."""
    return metrics.match_duration_quantiles(events.forwarded_events(_raw(spark, data_dir)))


def peak_concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: the most matches running at once, and the first second of that peak."""
    return metrics.peak_concurrent_matches(events.forwarded_events(_raw(spark, data_dir)))


# Reports about players ------------------------------------------------------------

def player_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each player's play sessions, separated by half an hour without activity."""
    return players.player_sessions(events.forwarded_events(_raw(spark, data_dir)), gap_seconds)


def player_level_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and UTC day: first and last post-match level and coin balance."""
    return players.player_level_progress(events.forwarded_matches(_raw(spark, data_dir)))


def launch_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue by the day of a player's first launch and the days since."""
    return players.launch_cohort_report(events.forwarded_events(_raw(spark, data_dir)))


def weekly_tier_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The players with the most wins in each game tier and week."""
    return players.weekly_tier_leaderboard(events.forwarded_events(_raw(spark, data_dir)), places)


def player_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account change export as profile versions with start and end."""
    return attribution.player_account_history(read_player_accounts(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of each player active a week ago not to have returned since.

    The cutoff is six days before the date of the log's latest message.
    """
    raw = _raw(spark, data_dir)
    latest = raw.agg(F.floor(F.unix_micros(F.max("broker_ts")) / 86_400_000_000).alias("day")).first()["day"]
    cutoff = dt.date(1970, 1, 1) + dt.timedelta(days=(latest or 0) - churn.HORIZON_DAYS + 1)
    return churn.churn_risk(events.forwarded_events(raw), cutoff)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launching players who go on to a match and then to a purchase, per platform."""
    return behaviour.purchase_funnel(events.forwarded_events(_raw(spark, data_dir)))


def overlapping_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who were in two matches at once."""
    return behaviour.overlapping_matches(events.distinct_matches(_raw(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same players buy."""
    return behaviour.products_bought_together(events.forwarded_events(_raw(spark, data_dir)))


def client_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that clients send, with their JSON types."""
    return payloads.client_payload_profile(_raw(spark, data_dir))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's strength, from the results of all decided matches."""
    return strengths.player_strengths(events.forwarded_events(_raw(spark, data_dir)))
