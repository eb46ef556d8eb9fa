"""Near-duplicate documents by weighted min-hashing of TF-IDF shingles.

A document is the weighted set of its five-word shingles. Consistent weighted
sampling draws samples from each set such that two documents agree on a sample
with a chance equal to their weighted Jaccard similarity. Documents that agree
on all samples of a band are compared: first by their samples, then, where
these are close enough, by the exact weighted Jaccard similarity of their
shingles. Verified links join documents into classes.

Large bands never meet in one task. Every band names a few pivots, the members
that share bands with the most documents, found by an aggregation that combines
before the shuffle; members are compared with these pivots. In a second round
only links between different classes are left to verify. At last the members of
a band that are still in different classes are compared with each other, in
parts of bounded size. So every pair that shares a band is compared, unless its
documents are known to be in one class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.components import connected_components
from gamelens.llm.tables import write_once
from gamelens.llm.text_arrays import mix, row_blocks, shingle_hashes, utf8_bytes, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 14, 4
SAMPLES = BANDS * BAND_SAMPLES
PIVOTS = 4
BLOCK_BYTES = 1 << 18
PART_BYTES = 1 << 22
MEMBERS_PER_TASK = 1000
DOCUMENT_BUCKETS = 1 << 16

# Shingles in under a fifth of all documents weigh the same; more common ones
# (licence lines, shared passages) weigh less.
COMMON_SHARE = 0.2


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequency by hashed shingle."""
    idf: np.ndarray

    def weigh(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Damped term frequency times inverse document frequency."""
        return (1 + np.log(counts)) * self.idf[hashes % np.uint64(DOCUMENT_BUCKETS)]


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes, their row, and their number there."""
    hashes, rows = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
    if not len(hashes):
        return hashes, rows, np.zeros(0, np.int64)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
    return hashes[first], rows[first], np.diff(np.r_[first, len(hashes)])


def shingle_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row ranges of a batch with the distinct shingles of their rows."""
    data, offsets = utf8_bytes(texts)
    for first, last in row_blocks(offsets, BLOCK_BYTES):
        part = offsets[first:last + 1]
        yield first, last, *distinct_shingles(data[part[0]:part[-1]], part - part[0])


def measure_weights(texts: DataFrame) -> ShingleWeights:
    """Document frequencies over all texts, in a fixed number of buckets.

    The driver receives at most ``DOCUMENT_BUCKETS`` counts, whatever the
    input's size. Rare shingles that share a bucket stay far below the share
    from which the frequency matters.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(DOCUMENT_BUCKETS + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for _, _, hashes, _, _ in shingle_blocks(batch.column(0)):
                totals[:-1] += np.bincount((hashes % np.uint64(DOCUMENT_BUCKETS)).astype(np.int64),
                                           minlength=DOCUMENT_BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(DOCUMENT_BUCKETS + 1)
    totals[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    share = np.clip(totals[:-1] / max(totals[-1], 1), COMMON_SHARE, 1)
    return ShingleWeights(1 - np.log(share))


def gamma_quantiles(size: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middle of equal steps."""
    x = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1.0001, 40, 200_000)])
    return np.interp((np.arange(size) + 0.5) / size, -np.expm1(-x) - x * np.exp(-x), x)


class WeightedSampler:
    """Improved consistent weighted sampling with tabulated random variables.

    For each sample and shingle, the bits of one hash pick r and c from
    Gamma(2, 1) and b from (0, 1). The shingle's weight S gives
    t = floor(ln S / r + b) and the key ln c - r (t - b + 1); the smallest key
    of a document is its sample. Equal keys mean the same shingle and t.
    """

    def __init__(self, seed: int = 11) -> None:
        self.spread = gamma_quantiles(1 << 14).astype(np.float32)
        self.inverse = (1 / self.spread).astype(np.float32)
        self.log_choice = np.log(gamma_quantiles(1 << 18)).astype(np.float32)
        self.seeds = np.random.default_rng(seed).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)

    def sample(self, hashes: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of samples for each document that begins at ``starts``."""
        samples = np.empty((len(starts), SAMPLES), np.int32)
        log_weights = log_weights.astype(np.float32)
        for k, seed in enumerate(self.seeds):
            bits = hashes * seed
            bits ^= bits >> np.uint64(31)
            bits *= seed
            r = (bits >> np.uint64(50)).astype(np.intp)
            b = (bits >> np.uint64(32) & np.uint64(0x3FFFF)).astype(np.float32) * np.float32(2**-18)
            keys = self.log_choice[(bits >> np.uint64(14) & np.uint64(0x3FFFF)).astype(np.intp)]
            t = np.floor(log_weights * self.inverse[r] + b)
            keys -= self.spread[r] * (t - b + np.float32(1))
            samples[:, k] = np.minimum.reduceat(keys, starts).view(np.int32)
        return samples


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One hash for the samples of each band, different from band to band."""
    parts = samples.view(np.uint32).reshape(len(samples), BANDS, BAND_SAMPLES).astype(np.uint64)
    keys = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(samples), 1))
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def list_array(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel()))


def sign_documents(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``id, copy_key, bands, samples``; a text without words has no bands."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            for first, last, hashes, rows, counts in shingle_blocks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first)
                keys = [hashlib.blake2b(t, digest_size=16).digest() for t in texts.cast(pa.binary()).to_pylist()]
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
                signed = np.zeros(last - first, bool)
                signed[rows[starts]] = True
                samples = sampler.sample(hashes, np.log(shared.value.weigh(hashes, counts)), starts)
                ids = batch.column(0).slice(first, last - first)
                with_words = pa.array(signed)
                for mask, bands, kept in ((with_words, band_keys(samples), samples),
                                          (pa.array(~signed), np.zeros((int((~signed).sum()), 0), np.int64),
                                           np.zeros((int((~signed).sum()), 0), np.int32))):
                    yield pa.RecordBatch.from_arrays(
                        [ids.filter(mask), pa.array(keys, pa.binary()).filter(mask), list_array(bands), list_array(kept)],
                        names=["id", "copy_key", "bands", "samples"])

    return texts.mapInArrow(sign, "id bigint, copy_key binary, bands array<bigint>, samples array<int>")


def shared_bands(signed: DataFrame) -> DataFrame:
    """``id, place, band, size``: the bands that a document shares with others."""
    members = signed.select("id", F.posexplode("bands").alias("place", "band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "band")


def choose_pivots(shared: DataFrame) -> DataFrame:
    """``band, size, pivots``: up to ``PIVOTS`` members that share bands with the most documents."""
    central = shared.groupBy("id").agg(F.sum("size").alias("partners"))
    rank = F.struct("partners", "id")
    slot = F.pmod(F.xxhash64("id", "band"), F.lit(PIVOTS))
    return (shared.join(central, "id").groupBy("band", "size")
            .agg(*(F.max(F.when(slot == k, rank)).alias(f"p{k}") for k in range(PIVOTS)))
            .select("band", "size", F.array_compact(F.array(*(F.col(f"p{k}.id") for k in range(PIVOTS)))).alias("pivots")))


def candidate_links(signed: DataFrame, shared: DataFrame, pivots: DataFrame, least_agreement: int) -> DataFrame:
    """``a, b, agreement``: documents that share a band with one of its pivots.

    ``agreement`` is the number of equal samples; pairs below
    ``least_agreement`` are left out. A large band is dealt out in parts, and its
    few pivots are copied to each.
    """
    parts = F.ceil(F.col("size") / MEMBERS_PER_TASK).cast("int")
    dealt = shared.select("band", "id", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    copied = pivots.select("band", "pivots", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    pairs = (dealt.join(copied, ["band", "part"]).select("id", F.explode("pivots").alias("pivot")).where("id != pivot")
             .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
    samples = signed.select("id", "samples")
    agreement = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda same: same))
    return (pairs.join(samples.select(F.col("id").alias("a"), F.col("samples").alias("left")), "a")
            .join(samples.select(F.col("id").alias("b"), F.col("samples").alias("right")), "b")
            .select("a", "b", agreement.alias("agreement")).where(F.col("agreement") >= least_agreement))


def unsettled_members(shared: DataFrame, pivots: DataFrame, classes: DataFrame) -> DataFrame:
    """``band, place, id, class, outside`` where a band's members are in several classes.

    Pivots are left out, as they were compared with all others. ``outside``
    tells the members that are not in the band's largest class.
    """
    members = (shared.where("size > 2").join(pivots.drop("size"), "band").where(~F.array_contains("pivots", F.col("id")))
               .join(classes, F.col("id") == F.col("node"), "left")
               .select("band", "place", "id", F.coalesce("component", "id").alias("class")))
    largest = (members.groupBy("band", "class").agg(F.count("*").alias("n"))
               .groupBy("band").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
               .where("classes > 1"))
    return members.join(largest, "band").select("band", "place", "id", "class", (F.col("class") != F.col("largest")).alias("outside"))


def shingle_table(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """``id, hashes, weights``: each document's shingles in order of their hash."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, rows, counts in shingle_blocks(batch.column(1)):
                bounds = np.searchsorted(rows, np.arange(last - first + 1))
                values = shared.value.weigh(hashes, counts).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["id", "hashes", "weights"])

    return texts.mapInArrow(weigh, "id bigint, hashes binary, weights binary")


def weighted_jaccard(left: tuple[bytes, bytes], right: tuple[bytes, bytes]) -> float:
    """Summed smaller weights over summed larger weights."""
    hashes, weights = np.frombuffer(left[0], np.uint64), np.frombuffer(left[1], np.float32)
    others, other_weights = np.frombuffer(right[0], np.uint64), np.frombuffer(right[1], np.float32)
    _, here, there = np.intersect1d(hashes, others, assume_unique=True, return_indices=True)
    common = np.minimum(weights[here], other_weights[there]).sum(dtype=np.float64)
    total = weights.sum(dtype=np.float64) + other_weights.sum(dtype=np.float64) - common
    return float(common / total) if total else 1.0


def verify_links(links: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The links ``a, b`` whose documents reach ``similarity``."""
    side = lambda end: shingles.select(F.col("id").alias(end), F.col("hashes").alias(f"{end}_hashes"),
                                       F.col("weights").alias(f"{end}_weights"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in
                       ("a_hashes", "a_weights", "b_hashes", "b_weights")]
            # A hair below the limit, so that rounding never parts equal cases.
            close = [weighted_jaccard((h, w), (i, x)) >= similarity - 1e-6
                     for h, w, i, x in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(close))

    return (links.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(verify, "a bigint, b bigint"))


def link_classes(group: pa.Table, least_agreement: int, similarity: float) -> pa.Table:
    """The links ``a, b`` that join classes among the members of one part of a band.

    Rows with ``asks`` are compared with those without. A pair that shares
    several bands is compared in the first of them, and a pair whose classes
    were joined by an earlier link is not compared again.
    """
    ids, classes = group["id"].to_numpy(), group["class"].to_numpy().copy()
    asks, outside = (group[name].to_numpy() for name in ("asks", "outside"))
    samples = group["samples"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
    place = group["place"][0].as_py()
    others = np.flatnonzero(~asks)
    codes = weights = bounds = totals = known = None
    links = []
    for one in np.flatnonzero(asks):
        # Two outside members meet in both roles; the smaller id asks.
        rest = others[(classes[others] != classes[one]) & (~outside[others] | (ids[others] > ids[one]))]
        same = samples[rest] == samples[one]
        rest, same = rest[near := same.sum(1) >= least_agreement], same[near]
        rest = rest[same.reshape(-1, BANDS, BAND_SAMPLES).all(2).argmax(1) == place]
        if not len(rest):
            continue
        if codes is None:
            hashes = group["hashes"].to_pylist()
            bounds = np.cumsum([0, *(len(h) // 8 for h in hashes)])
            distinct, codes = np.unique(np.frombuffer(b"".join(hashes), np.uint64), return_inverse=True)
            weights = np.frombuffer(b"".join(group["weights"].to_pylist()), np.float32)
            totals = np.add.reduceat(weights, bounds[:-1], dtype=np.float64)
            known = np.zeros(len(distinct), np.float32)
        own = slice(bounds[one], bounds[one + 1])
        known[codes[own]] = weights[own]
        lengths = bounds[rest + 1] - bounds[rest]
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(bounds[rest] - starts, lengths)
        common = np.add.reduceat(np.minimum(known[codes[at]], weights[at]), starts, dtype=np.float64)
        known[codes[own]] = 0
        # The same hair below the limit as for single links.
        linked = rest[common / (totals[one] + totals[rest] - common) >= similarity - 1e-6]
        joined, firsts = np.unique(classes[linked], return_index=True)
        links += [(ids[one], ids[other]) for other in linked[firsts]]
        classes[np.isin(classes, joined)] = classes[one]
    return pa.table({"a": pa.array([min(link) for link in links], pa.int64()),
                     "b": pa.array([max(link) for link in links], pa.int64())})


def settle_members(unsettled: DataFrame, documents: DataFrame, least_agreement: int, similarity: float) -> DataFrame:
    """The links ``a, b`` between the classes of each band's members.

    Members outside the band's largest class are compared with all members.
    Both sides are split into parts of about ``PART_BYTES``, and each pair of
    parts is a group of its own, so a large band is shared among many tasks.
    ``documents`` has ``id, samples, hashes, weights``.
    """
    sized = unsettled.join(documents.select("id", F.octet_length("hashes").alias("bytes")), "id")
    parts = lambda size: F.greatest(F.ceil(F.sum(size) / PART_BYTES), F.lit(1)).cast("int")
    bands = sized.groupBy("band").agg(parts(F.col("bytes")).alias("parts"),
                                      parts(F.when(F.col("outside"), F.col("bytes")).otherwise(0)).alias("outside_parts"))
    members = unsettled.join(bands, "band")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["band", "place", "id", "class", "outside"]
    asking = members.where("outside").select(*columns, F.lit(True).alias("asks"), own("outside_parts").alias("i"),
                                             every("parts").alias("j"))
    asked = members.select(*columns, F.lit(False).alias("asks"), every("outside_parts").alias("i"), own("parts").alias("j"))
    return (asking.union(asked).join(documents, "id").groupBy("band", "i", "j")
            .applyInArrow(lambda group: link_classes(group, least_agreement, similarity), "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``id_column, class_id`` for every document.

    ``class_id`` is the smallest id of the documents linked to it. Words are
    separated by white space and compared in lower case. Equal texts, empty
    ones included, share a class; a text under five words is one shingle. A
    document with a null text is alone in its class. Rows that repeat an id
    repeat its class; rows with a null id have a null class. Ids are integers;
    other columns are not read.
    """
    every = docs.select(F.col(id_column).cast("bigint").alias("id"), F.lower(text_column).alias("text"))
    texts = every.where("id IS NOT NULL AND text IS NOT NULL")
    weights = measure_weights(texts)
    signed = write_once(sign_documents(texts, weights), "signatures")
    copies = signed.groupBy("copy_key").agg(F.min("id").alias("first_id"))
    heads = signed.join(copies, (signed["id"] == copies["first_id"]) & (signed["copy_key"] == copies["copy_key"]))
    heads = write_once(heads.select("id", "bands", "samples").dropDuplicates(["id"]), "distinct-texts")
    # Chance takes fewer than one in 100,000 pairs at the limit below this agreement.
    deviation = (SAMPLES * similarity * (1 - similarity)) ** 0.5
    least_agreement = int(SAMPLES * similarity - 5 * deviation)
    shared = write_once(shared_bands(heads), "bands")
    pivots = write_once(choose_pivots(shared), "pivots")
    links = write_once(candidate_links(heads, shared, pivots, least_agreement), "candidates")
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    compared = write_once(ends, "compared")
    shingles = write_once(shingle_table(texts.join(compared, "id", "left_semi"), weights).dropDuplicates(["id"]),
                          "shingles")
    closest = (links.groupBy("a").agg(F.max_by("b", "agreement").alias("b"))
               .union(links.groupBy("b").agg(F.max_by("a", "agreement").alias("a")).select("a", "b")).distinct())
    first = write_once(verify_links(closest, shingles, similarity), "verified")
    classes = connected_components(first)
    parts = [classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class")) for end in ("a", "b")]
    between = (links.join(parts[0], "a", "left").join(parts[1], "b", "left")
               .where(~F.coalesce(F.col("a_class") == F.col("b_class"), F.lit(False)))
               .select("a", "b").join(closest, ["a", "b"], "left_anti"))
    second = write_once(verify_links(between, shingles, similarity), "verified")
    classes = connected_components(first.union(second))
    unsettled = write_once(unsettled_members(shared, pivots, classes), "unsettled")
    if not unsettled.isEmpty():
        ids = write_once(unsettled.select("id").distinct(), "unsettled-ids")
        documents = write_once(shingle_table(texts.join(ids, "id", "left_semi"), weights).dropDuplicates(["id"])
                               .join(heads.select("id", "samples"), "id"), "unsettled-shingles")
        third = write_once(settle_members(unsettled, documents, least_agreement, similarity), "verified")
        if not third.isEmpty():
            classes = connected_components(first.union(second).union(third))
    members = signed.select("id", "copy_key").join(copies, "copy_key").select("id", "first_id")
    found = (members.join(classes, members["first_id"] == classes["node"], "left")
             .groupBy("id").agg(F.min(F.coalesce("component", "first_id")).alias("class_id")))
    return (every.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")))
