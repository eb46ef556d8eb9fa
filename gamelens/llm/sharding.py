"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits all documents in two at the byte-weighted median of the widest
metadata dimension, then each half again, until the leaves reach the target
size. Documents that are alike in metadata thus share a shard. A median is
found by narrowing a histogram: each pass adds up bytes per bin, and the next
pass looks into the bin that holds the median. Equal values are ordered by a
hash of the id, so one frequent value can be split like any other range. All
steps are SQL functions on a narrow table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once

BINS = 1024
TOLERANCE = 1e-4
SLOT_ROWS = 100_000
VALUE_STEPS = 1 << 30


def coordinate(value: Column, id_column: Column) -> Column:
    """A value from 0 to 1 as an integer, with an id hash in the low half."""
    high = F.least(F.floor(F.coalesce(value, F.lit(0.0)) * VALUE_STEPS), F.lit(VALUE_STEPS - 1)).cast("bigint")
    return F.shiftleft(high, 32) + F.pmod(F.xxhash64(id_column), F.lit(1 << 32))


def name_position(name: Column) -> Column:
    """A name's place between 0 and 1; equal names share it."""
    return F.pmod(F.xxhash64(F.coalesce(name.cast("string"), F.lit(""))), F.lit(VALUE_STEPS)) / VALUE_STEPS


def split_values(points: DataFrame) -> DataFrame:
    """``node, axis, cut``: the weighted median of each node's widest dimension."""
    dimensions = len(points.schema["place"].dataType.names)
    axes = [f"place.d{k}" for k in range(dimensions)]
    spans = points.groupBy("node").agg(
        F.sum("size").alias("total"),
        *(F.min(axis).alias(f"low{k}") for k, axis in enumerate(axes)),
        *(F.max(axis).alias(f"high{k}") for k, axis in enumerate(axes)))
    ranges = F.array(*(F.struct((F.shiftright(f"high{k}", 32) - F.shiftright(f"low{k}", 32)).alias("width"),
                                F.lit(-k).alias("order"), F.lit(k).alias("axis"), F.col(f"low{k}").alias("low"),
                                (F.col(f"high{k}") + 1).alias("high")) for k in range(dimensions)))
    cuts = write_once(spans.select("node", "total", F.array_max(ranges).alias("r"))
                      .select("node", "total", "r.axis", "r.low", "r.high", F.lit(0).cast("bigint").alias("below"),
                              F.lit(False).alias("done")), "medians")
    value = F.element_at(F.array(*axes), F.col("axis") + 1)
    while not cuts.where("NOT done").isEmpty():
        step = F.greatest(F.lit(1), F.ceil((F.col("high") - F.col("low")) / BINS)).cast("bigint")
        located = (points.join(cuts.where("NOT done"), "node").where((value >= F.col("low")) & (value < F.col("high")))
                   .withColumn("bin", F.floor((value - F.col("low")) / step)))
        bins = located.groupBy("node", "bin").agg(F.sum("size").alias("bytes"))
        order = Window.partitionBy("node").orderBy("bin")
        median = (bins.join(cuts, "node").withColumn("reached", F.col("below") + F.sum("bytes").over(order))
                  .where(F.col("reached") * 2 >= F.col("total"))
                  .groupBy("node").agg(F.min_by(F.struct("bin", "bytes", "reached"), "bin").alias("m")))
        low = F.col("low") + F.col("m.bin") * step
        before = F.col("m.reached") - F.col("m.bytes")
        narrow = (step == 1) | (F.col("m.bytes") <= F.col("total") * TOLERANCE)
        # The nearer end of the last bin becomes the cut.
        upper = narrow & (F.col("m.reached") * 2 - F.col("total") < F.col("total") - before * 2)
        found = (cuts.join(median, "node").select(
            "node", "total", "axis", F.when(upper, low + step).otherwise(low).alias("low"), (low + step).alias("high"),
            before.alias("below"), narrow.alias("done")))
        cuts = write_once(found.union(cuts.where("done")), "medians")
    return cuts.select("node", "axis", F.col("low").alias("cut"))


def assign_slots(points: DataFrame, rows: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is numbered in parts of about ``SLOT_ROWS`` rows, so that no
    task sorts a whole shard; a part's first number is the sum of those before.
    """
    parts = max(1, rows // SLOT_ROWS)
    dealt = points.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id")
    return (dealt.withColumn("number", F.row_number().over(within)).join(firsts, ["shard", "part"])
            .withColumn("slot", (F.col("first") + F.col("number") - 1).cast("bigint")))


def shard_documents(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
                    id_column: str = "doc_id", text_column: str = "text",
                    names: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``id_column, size, text_crc32, shard, slot`` for every document.

    A document's size is the UTF-8 bytes of its text plus one. Give either
    ``target_bytes``, which leaves will not exceed by more than the tolerance
    and one document, or ``shards``, a power of two. The dimensions are the
    text's length and the columns in ``names``. Null texts have size 1, null
    names are a name of their own; repeated rows and null ids are placed like
    others. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = (F.octet_length(text) + 1).cast("bigint")
    places = [F.log2(size) / 32, *(name_position(F.col(name)) for name in names)]
    points = docs.select(
        F.col(id_column).alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(*(coordinate(place, F.col(id_column)).alias(f"d{k}") for k, place in enumerate(places))).alias("place"),
        F.lit(0).cast("bigint").alias("node"))
    points = write_once(points, "shard-points")
    total, rows = points.agg(F.sum("size"), F.count("*")).first()
    if shards is None:
        shards = 1 << max(0, math.ceil(math.log2(max(total or 1, 1) / target_bytes)))
    elif shards & (shards - 1):
        raise ValueError("a binary tree has a power of two of leaves")
    for _ in range(shards.bit_length() - 1):
        cuts = split_values(points)
        value = F.element_at(F.array(*(f"place.d{k}" for k in range(len(places)))), F.col("axis") + 1)
        points = write_once(points.join(cuts, "node").select(
            "doc_id", "size", "text_crc32", "place",
            (F.col("node") * 2 + (value >= F.col("cut")).cast("bigint")).alias("node")), "shard-points")
    placed = assign_slots(points.withColumn("shard", F.col("node").cast("int")), rows)
    return placed.select(F.col("doc_id").alias(id_column), "size", "text_crc32", "shard", "slot")
