"""Word columns built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression that is named several times inside array functions would be
    computed again for every element; an array of one holds its result.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, separated by ASCII white space (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def window_hashes(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, in order."""
    return let(words, lambda words: F.when(
        F.size(words) >= size,
        F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                    lambda at: F.xxhash64(F.slice(words, at, size)))
    ).otherwise(F.array().cast("array<bigint>")))


def count_characters(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs."""
    return (F.octet_length(text) - F.octet_length(F.translate(text, characters, ""))).cast("bigint")
