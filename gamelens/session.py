"""Spark session defaults for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days and windows, adaptive query execution
# for shuffle sizing and skewed joins, no web UI, and streaming state kept in
# RocksDB (off the JVM heap, with changelog checkpoints) so large state scales.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "gamelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied.

    ``master`` is left to ``spark-submit`` when not given; ``conf`` overrides
    or extends the defaults (for example shuffle partitions sized to the
    cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", (conf or {}).get("spark.sql.session.timeZone", "UTC"))
    return spark
