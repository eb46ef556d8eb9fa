"""Documents that contain benchmark items, found by SimHash fingerprints.

A benchmark item of n words is compared with windows of n words. Only windows
that share a five-word shingle with some item of that length can be similar
enough, so only these are built. Windows and items get 64-bit SimHashes of their
shingles, cut into one block more than the search radius: two fingerprints
within the radius differ in fewer bits than there are blocks, so at least one
block is equal, and joining on blocks finds them all. Candidates are verified by
the exact weighted Jaccard similarity of their shingles. All steps are SQL
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.llm.words import let, window_hashes, words_of

SHINGLE_WORDS = 5
ITEM_SHINGLES_PER_PASS = 500_000

# Of fingerprints of texts at a similarity of 0.8, about 5 in a million differ in
# more than 24 bits; at a radius of 15 it would be 1 in 50.
RADIUS = 24
BITS = 64


def weighted_similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard of two shingle lists; a shingle weighs as often as it occurs."""
    times = lambda items, item: F.size(F.filter(items, lambda other: other == item))
    common = F.aggregate(F.array_intersect(left, right), F.lit(0),
                         lambda total, item: total + F.least(times(left, item), times(right, item)))
    return let(common, lambda common: common / (F.size(left) + F.size(right) - common))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, n_words, shingles, item`` (a number for each row), ``fingerprint`` of items with five words or more."""
    return (benchmark.select("item_id", words_of(F.lower("text")).alias("words"))
            .where(F.size("words") >= SHINGLE_WORDS)
            .select("item_id", F.size("words").alias("n_words"), window_hashes(F.col("words"), SHINGLE_WORDS).alias("shingles"))
            .distinct().withColumn("item", F.monotonically_increasing_id())
            .withColumn("fingerprint", fingerprint(F.col("shingles"))))


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` of documents that consist of an item under five words."""
    short = lambda side, key: (side.select(key, words_of(F.lower("text")).alias("words"))
                               .where(F.size("words").between(1, SHINGLE_WORDS - 1)).distinct())
    items = write_once(short(benchmark, "item_id"), "short-items")
    if items.isEmpty():
        return items.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.lit(1.0).alias("similarity"))
    return short(docs, "doc_id").join(items, "words").select("doc_id", "item_id", F.lit(1.0).alias("similarity"))


def fingerprint(shingles: Column) -> Column:
    """The SimHash: each bit as most shingles have it, repeats counted."""
    shift = lambda name, value, by: F.call_function(name, value, by)
    ones = lambda bit: F.aggregate(shingles, F.lit(0).cast("bigint"), lambda total, shingle: total + (
        shift("shiftright", shingle, bit).bitwiseAND(F.lit(1))))
    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"), lambda found, bit: F.when(
        2 * ones(bit) > F.size(shingles), found.bitwiseOR(shift("shiftleft", F.lit(1).cast("bigint"), bit))).otherwise(found))


def fingerprint_blocks(found: Column) -> Column:
    """``RADIUS + 1`` blocks of bits, each with its number."""
    edges = [block * BITS // (RADIUS + 1) for block in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(block).alias("block"), F.shiftrightunsigned(found, first).bitwiseAND(
        F.lit((1 << (last - first)) - 1)).alias("bits")) for block, (first, last) in enumerate(zip(edges, edges[1:]))))


def near_pairs(windows: DataFrame, items: DataFrame) -> DataFrame:
    """``window, item`` with the same number of words and fingerprints within the radius."""
    blocks = lambda side, key: side.select(key, "n_words", F.col("fingerprint").alias(f"{key}_print"),
                                           F.inline(fingerprint_blocks(F.col("fingerprint"))))
    return (blocks(windows, "window").join(blocks(items, "item"), ["n_words", "block", "bits"])
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("window", "item").distinct())


def matching_places(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """``doc_id, begin, n_words`` of windows that share a shingle with an item.

    ``anchors`` (``shingle, at, n_words``) says how many words of an item come
    before the shingle, so each match gives the place where the item would lie.
    """
    hashed = docs.select("doc_id", F.posexplode_outer(
        window_hashes(words_of(F.lower("text")), SHINGLE_WORDS)).alias("place", "shingle"))
    return (hashed.join(F.broadcast(anchors), "shingle")
            .select("doc_id", (F.col("place") - F.col("at")).alias("begin"), "n_words").distinct())


def window_shingles(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, n_words, shingles`` at ``places``, cut off at the text's ends."""
    found = places.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "n_words")).alias("places"))

    def cut(hashes: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p["n_words"].alias("n_words"),
            F.slice(hashes, F.greatest(p["begin"], F.lit(0)) + 1,
                    p["begin"] + p["n_words"] - SHINGLE_WORDS + 1 - F.greatest(p["begin"], F.lit(0))).alias("shingles")))

    return (docs.join(write_once(found, "places"), "doc_id")
            .select("doc_id", F.inline_outer(let(window_hashes(words_of(F.lower("text")), SHINGLE_WORDS), cut)))
            .distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity`` for each document that contains an item.

    Words are separated by white space and compared in lower case. Items under
    five words turn up in clean texts by chance, so they only match a document
    that has no other words. Null texts match nothing. Repeated documents or items
    give one row for each pair of ids, and null ids are ids like others. Other
    columns are not read. Items are meant to be questions and passages: one of
    thousands of words costs its length at each place where it might begin.
    """
    items = write_once(benchmark_items(benchmark), "items")
    # Where an item repeats a shingle, the first place is enough to align a copy.
    anchors = (items.select("item_id", "n_words", F.posexplode("shingles").alias("at", "shingle"))
               .groupBy("item_id", "n_words", "shingle").agg(F.min("at").alias("at"))
               .select("n_words", "at", "shingle").distinct())
    anchors = write_once(anchors, "anchors")
    # Each pass over the documents broadcasts a bounded part of the items.
    passes = max(1, -(-anchors.count() // ITEM_SHINGLES_PER_PASS))
    texts = docs.select("doc_id", "text")
    places = [matching_places(texts, anchors.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == part))
              for part in range(passes)]
    windows = window_shingles(texts, reduce(DataFrame.union, places).distinct())
    windows = write_once(windows.withColumn("window", F.monotonically_increasing_id())
                         .withColumn("fingerprint", fingerprint(F.col("shingles"))), "windows")
    near = (near_pairs(windows, items).join(windows.select("window", "doc_id", "shingles"), "window")
            .join(items.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item"))
    return (near.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= similarity).select("doc_id", "item_id", "similarity")
            .unionByName(short_leaks(docs, benchmark)).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, contaminated, item_ids`` for every document."""
    leaks = write_once(find_leaks(docs, benchmark, similarity).where("doc_id IS NOT NULL")
                       .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")), "leaks")
    return (docs.select("doc_id").join(leaks, "doc_id", "left")
            .select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                    F.coalesce("item_ids", F.array().cast(leaks.schema["item_ids"].dataType)).alias("item_ids")))
