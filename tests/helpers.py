"""Builders of small raw-log tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from gamelens.sources.tables import RAW_EVENTS_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def raw_log(spark: SparkSession, payloads: list, partition: int = 0, start_offset: int = 0,
            broker_seconds: list[int] | None = None):
    """A raw log with one message per payload; str payloads are UTF-8 encoded."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        seconds = broker_seconds[i] if broker_seconds else 1_765_000_000 + i
        rows.append((start_offset + i, partition, EPOCH + dt.timedelta(seconds=seconds), value))
    return spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)


def write_raw_log(spark: SparkSession, folder: str, payloads: list, **kwargs) -> str:
    """Write a raw log table as ``raw_events.parquet`` in ``folder``; returns the folder."""
    raw_log(spark, payloads, **kwargs).coalesce(1).write.mode("overwrite").parquet(f"{folder}/raw_events.parquet")
    return folder
