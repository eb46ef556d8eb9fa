"""The raw and enriched event logs, read and written over two transports.

Both transports expose the same columns, ``msg_offset, log_partition,
broker_ts, value``:

* ``kafka`` - a topic on a broker. Needs the ``spark-sql-kafka-0-10``
  package matching the Spark version on the classpath.
* ``files`` - a folder of Parquet files in the shape above (the landed log).

Reading can start at the earliest retained message, at the end of the log,
or at saved consumer positions (the last processed offset per partition).
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.sources.tables import RAW_EVENTS_SCHEMA, table_path
from gamelens.sources.workspace import committed_folders

POSITION_HEADER = "log-position"
LOG_COLUMNS = ["msg_offset", "log_partition", "broker_ts", "value"]


def kafka_options(bootstrap_servers: str, topic: str, starting: str | dict[int, int] = "earliest",
                  extra: dict[str, str] | None = None, partitions: list[int] | None = None) -> dict[str, str]:
    """Options for the Kafka source.

    ``starting`` is ``"earliest"``, ``"latest"`` or saved positions
    ``{partition: last processed offset}``; with saved positions reading
    resumes after each saved offset, and the other ``partitions`` of the
    topic start at the end of the log (offset ``-1``). Offsets of ``-1`` are
    for streams only; a batch read starts at ``"earliest"`` and applies
    :func:`after_positions`.
    """
    if isinstance(starting, dict):
        offsets = {str(p): -1 for p in (partitions or [])}
        offsets.update({str(p): int(o) + 1 for p, o in starting.items()})
        start = {topic: offsets}
        starting_value = json.dumps(start)
    else:
        starting_value = starting
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
               "startingOffsets": starting_value}
    options.update(extra or {})
    return options


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka's columns as the log's.

    A message that carries the log position it was made from (see
    :func:`kafka_messages`) keeps it instead of its own, so that a message sent
    twice can be told.
    """
    offset, partition = F.col("offset"), F.col("partition")
    if "headers" in df.columns:
        sent = F.filter(F.coalesce("headers", F.array()), lambda header: header["key"] == POSITION_HEADER)
        position = F.split(F.get(sent, F.lit(0))["value"].cast("string"), ":")
        partition = F.coalesce(F.get(position, F.lit(0)).try_cast("int"), partition)
        offset = F.coalesce(F.get(position, F.lit(1)).try_cast("bigint"), offset)
    return df.select(offset.alias("msg_offset"), partition.alias("log_partition"), F.col("timestamp").alias("broker_ts"), "value")


def read_log_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The whole retained range of a topic as a table."""
    return from_kafka(spark.read.format("kafka").options(**options).load())


def stream_log_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A topic as a stream; a checkpointed query resumes from its own offsets."""
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def stream_log_files(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None, schema: str = RAW_EVENTS_SCHEMA) -> DataFrame:
    """A folder of log Parquet files as a stream; new files are picked up as they land.

    ``glob`` restricts the files read (for example one table's file in a
    folder holding several tables).
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str = "raw_events",
                 max_files_per_trigger: int | None = None, schema: str = RAW_EVENTS_SCHEMA) -> DataFrame:
    """Stream a table of a data folder, by default the raw log.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from the data folder, restricted to that
    file's name.
    """
    path = table_path(data_dir, name)
    local = path.split(":", 1)[1] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return stream_log_files(spark, data_dir, os.path.basename(local), max_files_per_trigger, schema)
    return stream_log_files(spark, path, None, max_files_per_trigger, schema)


def after_positions(log: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Messages after saved positions; partitions without one contribute nothing.

    Reading without a saved position starts at the end of the log, so such
    partitions yield no history.
    """
    if not positions:
        return log.where(F.lit(False))
    cond = None
    for partition, offset in positions.items():
        c = (F.col("log_partition") == F.lit(int(partition))) & (F.col("msg_offset") > F.lit(int(offset)))
        cond = c if cond is None else cond | c
    return log.where(cond)


def resume_from(log: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Messages after ``positions``; partitions not named (new ones) are read in full.

    Unlike :func:`after_positions` this suits a stream: messages that arrive
    later in any partition keep flowing.
    """
    if not positions:
        return log
    named = F.col("log_partition").isin(*[int(p) for p in positions])
    cond = ~named
    for partition, offset in positions.items():
        cond = cond | ((F.col("log_partition") == F.lit(int(partition))) & (F.col("msg_offset") > F.lit(int(offset))))
    return log.where(cond)


def last_positions(log: DataFrame) -> DataFrame:
    """The last offset per log partition: ``log_partition, msg_offset``."""
    return log.groupBy("log_partition").agg(F.max("msg_offset").alias("msg_offset"))


def new_version() -> str:
    """A new name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_positions(log: DataFrame, folder: str) -> dict[int, int]:
    """Record the last processed offset per partition, merged with earlier saves.

    Each save adds a new version under ``folder``; positions only move
    forward, so the saved map is the maximum over all versions. The table has
    one row per log partition, small enough to read back on the driver.
    """
    spark = log.sparkSession
    version = new_version()
    last_positions(log).coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_positions(spark, folder)


def load_positions(spark: SparkSession, folder: str) -> dict[int, int]:
    """Saved positions, or an empty map when none were saved."""
    try:
        saved = spark.read.option("basePath", folder).parquet(f"{folder}/version=*")
    except AnalysisException:
        return {}
    rows = saved.groupBy("log_partition").agg(F.max("msg_offset").alias("msg_offset")).collect()
    return {int(r["log_partition"]): int(r["msg_offset"]) for r in rows}


def scan_group(log: DataFrame, group: str, start: dict[int, int] | None = None) -> DataFrame:
    """The messages that are new to a consumer group; the next scan goes on after them.

    ``group`` is the folder that keeps the group's scans. A scan's messages and
    the positions that they reach are one write, which counts only once it has
    finished: a stop at any point repeats the scan and loses nothing. A log
    partition without a saved position yields nothing at first and is read from
    its present end on. ``start`` gives the positions of a group's first scan.
    """
    spark = log.sparkSession
    stored = lambda scan: spark.read.schema(f"{RAW_EVENTS_SCHEMA}, is_position boolean").parquet(scan)
    scans = committed_folders(spark, f"{group}/scan=*")
    saved = dict(start or {})
    if scans:
        rows = stored(scans[-1]).where("is_position").select("log_partition", "msg_offset").collect()
        saved = {row["log_partition"]: row["msg_offset"] for row in rows}
    known = spark.createDataFrame(list(saved.items()), "log_partition int, msg_offset bigint")
    reached = last_positions(log.select("log_partition", "msg_offset").unionByName(known))
    folder = f"{group}/scan={new_version()}"
    (after_positions(log, saved).select(*LOG_COLUMNS, F.lit(False).alias("is_position"))
     .unionByName(reached.withColumn("is_position", F.lit(True)), allowMissingColumns=True)
     .write.partitionBy("is_position").parquet(folder))
    return stored(folder).where("NOT is_position").select(*LOG_COLUMNS)


def kafka_messages(log: DataFrame) -> DataFrame:
    """``value, headers`` for the Kafka sink: unkeyed messages with the log position of each.

    The sink may send a message again after a failure; read with
    ``includeHeaders``, both copies have the same position.
    """
    position = F.encode(F.concat_ws(":", "log_partition", "msg_offset"), "UTF-8")
    return log.select("value", F.array(F.struct(F.lit(POSITION_HEADER).alias("key"), position.alias("value"))).alias("headers"))


def kafka_sink_options(bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing unkeyed messages to a Kafka topic."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    options.update(extra or {})
    return options


def write_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Write ``value`` and optional ``headers`` (batch frame) to Kafka, one message per row."""
    messages.write.format("kafka").options(**options).save()
