"""Embeddings as exact integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest vector, so that doubles hold every inner product and squared distance exactly.
MAX_LENGTH = 2.0 ** 25


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: every component x as floor(scale * x), exactly.

    Rows whose ``embedding`` is null or holds a null or non-finite component
    are left out. A vector too long for exact sums (``MAX_LENGTH``) is an error,
    never a wrong number.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    odd = F.exists("scaled", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    whole = F.transform("scaled", lambda x: F.floor(x))
    return (embeddings.select("vec_id", scaled.alias("scaled")).where(F.col("scaled").isNotNull() & ~odd)
            .select("vec_id", F.when(length < MAX_LENGTH, whole)
                    .otherwise(F.raise_error(F.lit("an embedding is too long for exact sums"))).alias("vector")))


def columns_of(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """List values in vertical layout: one row of doubles for each dimension.

    Shorter vectors are filled with zeros up to ``width`` (default: the longest).
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    columns = np.zeros((max([width or 0, *sizes[:1], sizes.max(initial=0)]), len(sizes)))
    vector = np.repeat(np.arange(len(sizes)), sizes)
    columns[np.arange(len(values)) - (np.cumsum(sizes) - sizes)[vector], vector] = values
    return columns
