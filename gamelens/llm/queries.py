"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import (centroids, decontamination, html_text, language, near_duplicates, personal_data, pieces,
                          prefix_trie, quality_rules, sharding, token_counts, vector_search, warc)
from gamelens.llm.tables import read_table
from gamelens.llm.vectors import integer_vectors


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    return decontamination.mark_contaminated(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from newly written web archives."""
    page_number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return (warc.archive_pages(read_table(spark, data_dir, "pages")).where("gap IS NULL")
            .select(page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page_number("refers_to").alias("refers_to")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, with documents of like metadata together."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subword pieces of every document, and a digest of the text decoded from them."""
    encoded = pieces.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "piece_ids", "n_pieces",
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = language.detect_language(docs, language.fit(docs))
    return found.select("doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("bigint")
    base = F.filter("found", lambda s: s["kind"] < personal_data.KINDS.index("number"))
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
                        F.sha2(personal_data.write_spans(base).cast("binary"), 256).alias("base_sha256"),
                        personal_data.write_spans(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors with the greatest inner products, for every fiftieth vector."""
    return vector_search.top_matches(integer_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector around one of 40 centroids."""
    return centroids.cluster_vectors(integer_vectors(read_table(spark, data_dir, "embeddings")))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of first turns that conversations share, and the tokens that sharing it saves."""
    paths = prefix_trie.conversation_paths(read_table(spark, data_dir, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.with_shared_openings(paths))
