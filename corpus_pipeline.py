"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last one returns the encoded texts. Stages decide on
rows, not on ids: rows that repeat an id or have none are judged by their own
texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import decontamination, language, near_duplicates, personal_data, pieces
from gamelens.llm.queries import tokenizer_file
from gamelens.llm.tables import read_table, write_once


def with_row_keys(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a column ``row_key`` of its own, and the same rows with that key as ``doc_id``.

    The numbered rows are written once, so that both have the same keys.
    """
    keyed = write_once(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")), name)
    return keyed, keyed.select(F.col("row_key").alias("doc_id"), F.col("row.text").alias("text"))


def without(keyed: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The original rows but for those whose key is in the one column of ``keys``."""
    gone = write_once(keys.toDF("gone_key").distinct(), name)
    return keyed.join(gone, keyed["row_key"] == gone["gone_key"], "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or whose language cannot be told.

    Without any labelled text no language can be learned, and all documents stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    keyed, texts = with_row_keys(docs, "language-rows")
    found = language.detect_language(texts, model)
    return without(keyed, found.where("NOT accepted").select("doc_id"), "unknown-language")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate class."""
    keyed, texts = with_row_keys(docs, "near-duplicate-rows")
    classes = near_duplicates.near_duplicate_classes(texts)
    return without(keyed, classes.where("doc_id != class_id").select("doc_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed, texts = with_row_keys(docs, "decontamination-rows")
    leaks = decontamination.find_leaks(texts, read_table(spark, data_dir, "benchmark"))
    return without(keyed, leaks.select("doc_id"), "benchmark-leaks")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the text."""
    model = personal_data.fit_span_model(docs)
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), model))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The subword pieces of every document: ``doc_id, piece_ids, n_pieces``."""
    return (pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
            .select("doc_id", "piece_ids", "n_pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
