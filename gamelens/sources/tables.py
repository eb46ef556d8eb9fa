"""Readers for the tables the jobs consume.

A data folder holds one Parquet dataset per table: ``raw_events`` (the raw
event log as landed from the broker), ``player_accounts`` (the export of
player-profile changes) and ``country_codes`` (code to name lookup). Each
reader takes the folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_EVENTS_SCHEMA = "msg_offset bigint, log_partition int, broker_ts timestamp, value binary"
PLAYER_ACCOUNTS_SCHEMA = (
    "change_id bigint, player_id string, valid_from timestamp, updated_at timestamp, "
    "country string, platform string, device string, coin_balance bigint, player_level bigint")
COUNTRY_CODES_SCHEMA = "code string, country_name string"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log: ``msg_offset, log_partition, broker_ts, value``."""
    return read_table(spark, data_dir, "raw_events")


def read_player_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_accounts")


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes")
