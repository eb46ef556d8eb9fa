"""Shared helpers: reading a table and writing an intermediate one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.sources.workspace import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    The written table survives the loss of any executor, is computed once
    however often it is read, and has a known size, so that the optimizer can
    decide by itself whether a join may broadcast it.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
