"""The continuous cleaner: raw log in, enriched log and quarantine out.

One stateless query reads the raw log, parses each payload once, and writes
one row per message, clean and quarantined ones to folders of their own
(``outcome=clean`` and ``outcome=quarantine``) in one commit. Clean messages
carry the cleaned JSON in ``value`` plus the decoded, cleaned KPI fields (so the
KPI streams never parse JSON again); quarantined messages carry the raw payload
and their ``reject_reason``. The file sink commits each micro-batch
atomically through its metadata log, and the checkpoint records the source
position, so a stop and restart at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamelens.operators import quarantine
from gamelens.operators.decode import DOC, decode_event_rows
from gamelens.operators.enrich import clean_typed_columns, cleaned_event_json
from gamelens.operators.events import all_events
from gamelens.sources.raw_log import LOG_COLUMNS, kafka_messages, resume_from, write_kafka

ENRICHED_SCHEMA = (
    "msg_offset bigint, log_partition int, broker_ts timestamp, value binary, reject_reason string, "
    "event_type string, time bigint, user_id string, country string, platform string, "
    "purchase_value double, product_id string, amount decimal(38,2), user_a string, user_b string, outcome string")

CLEAN, QUARANTINE = "clean", "quarantine"


def clean_log(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Every raw message as an enriched-log row (batch or stream)."""
    decoded = decode_event_rows(raw).withColumn("reject_reason", quarantine.reject_reason())
    forwarded = F.col("reject_reason").isNull()
    cleaned = clean_typed_columns(decoded, mapping)
    value = F.when(forwarded, F.encode(cleaned_event_json(F.col(DOC), mapping), "UTF-8")).otherwise(F.col("value"))
    typed = ["event_type", "time", "user_id", "country", "platform", "purchase_value", "product_id",
             "amount", "user_a", "user_b"]
    return cleaned.select("msg_offset", "log_partition", "broker_ts", value.alias("value"), "reject_reason",
                          *[F.when(forwarded, F.col(c)).alias(c) for c in typed],
                          F.when(forwarded, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("outcome"))


def start_cleaner(raw_stream: DataFrame, enriched_path: str, checkpoint: str,
                  trigger: dict | None = None, positions: dict[int, int] | None = None,
                  mapping: dict[str, str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the cleaning query; ``positions`` sets where a first start begins.

    ``positions`` maps log partitions to the last offset already cleaned (for
    example a backfill's saved positions); partitions it does not name are
    read in full. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: every minute). A restart with the
    same checkpoint continues where it stopped.
    """
    source = resume_from(raw_stream, positions) if positions is not None else raw_stream
    writer = (clean_log(source, mapping).writeStream.format("parquet").partitionBy("outcome")
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(**(trigger or {"processingTime": "1 minute"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(enriched_path)


def read_enriched(spark: SparkSession, enriched_path: str) -> DataFrame:
    """Forwarded messages of the enriched log: ``msg_offset, event`` (JSON text)."""
    log = spark.read.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    return log.where(F.col("outcome") == CLEAN).select(
        "msg_offset", F.col("value").cast("string").alias("event"))


def read_quarantine(spark: SparkSession, enriched_path: str) -> DataFrame:
    """Quarantined messages of the enriched log, with their reason."""
    log = spark.read.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    return log.where(F.col("outcome") == QUARANTINE).select(
        "msg_offset", "log_partition", "broker_ts", "value", "reject_reason")


def stream_enriched_events(spark: SparkSession, enriched_path: str) -> DataFrame:
    """The forwarded, decoded rows of the enriched log as a stream."""
    log = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    return log.where(F.col("outcome") == CLEAN)


def stream_cleaned_messages(spark: SparkSession, enriched_path: str) -> DataFrame:
    """The cleaned JSON messages as a stream of decoded events.

    Reads no more than a consumer of the enriched topic gets, so the KPI streams
    run alike over either.
    """
    log = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    return all_events(log.where(F.col("outcome") == CLEAN).select(*LOG_COLUMNS))


def start_cleaner_kafka(raw_stream: DataFrame, enriched: dict[str, str], quarantine_options: dict[str, str],
                        checkpoint: str, trigger: dict | None = None,
                        mapping: dict[str, str] | None = None) -> StreamingQuery:
    """The cleaner over the Kafka transport: cleaned events as unkeyed UTF-8 JSON
    messages to the enriched topic, quarantined payloads (with the reason in
    a header-free JSON envelope) to the quarantine topic.

    ``enriched`` and ``quarantine_options`` are sink options from
    :func:`gamelens.sources.raw_log.kafka_sink_options`. Kafka writes are
    at-least-once: a retried micro-batch may send its messages again. Cleaned
    messages carry their log position, so readers can drop the repeats
    (``drop_repeats`` of :func:`gamelens.streaming.kpis.start_kpi`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        log = clean_log(batch, mapping).persist()
        try:
            write_kafka(kafka_messages(log.where(F.col("reject_reason").isNull())), enriched)
            envelope = F.to_json(F.struct("msg_offset", "log_partition", "reject_reason",
                                          F.base64("value").alias("payload_base64")))
            write_kafka(log.where(F.col("reject_reason").isNotNull()).select(
                F.encode(envelope, "UTF-8").alias("value")), quarantine_options)
        finally:
            log.unpersist()

    return (raw_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
