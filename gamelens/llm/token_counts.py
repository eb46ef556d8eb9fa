"""Token counts of whole texts by rank-synchronous merging of ragged arrays.

A byte-pair vocabulary with word ends splits a text into pre-tokens and merges
the symbols of each one, always the pair that was learned first. Here the new
pre-tokens of a block of texts are held as one ragged numpy array; in each
round every pre-token merges its own lowest-ranked pair at the same time, until
none has a pair left. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_PAIR = np.int32(2**31 - 1)
BLOCK_CHARS = 4_000_000
KEPT_COUNTS = 400_000

# The split pattern and special tokens of the vocabulary file's format.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary's merges as sorted arrays, and the symbol of each byte."""
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    last: np.ndarray
    symbols: int
    special: tuple[str, ...]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def load_merges(path: str) -> MergeTable:
    """Read a ``.json`` vocabulary of byte pairs with an end-of-word suffix."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, suffix = stored["model"], stored["model"]["end_of_word_suffix"] or ""
    ids, symbols = model["vocab"], max(model["vocab"].values()) + 1
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    keys = np.array([ids[a] * symbols + ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    characters = byte_characters()
    return MergeTable(
        keys=keys[order], ranks=order.astype(np.int32),
        merged=np.array([ids[a + b] for a, b in pairs], np.int32),
        inner=np.array([ids[c] for c in characters], np.int32),
        last=np.array([ids[c + suffix] for c in characters], np.int32),
        symbols=symbols,
        special=tuple(t["content"] for t in stored["added_tokens"]))


def pair_ranks(table: MergeTable, symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The merge rank of each symbol with its right neighbour in one pre-token."""
    keys = symbols[:-1].astype(np.int64) * table.symbols + symbols[1:]
    at = np.searchsorted(table.keys, keys)
    at[at == len(table.keys)] = 0
    ranks = np.full(len(symbols), NO_PAIR, np.int32)
    found = (table.keys[at] == keys) & (owners[:-1] == owners[1:])
    ranks[:-1][found] = table.ranks[at[found]]
    return ranks


def surviving_symbols(table: MergeTable, pre_tokens: list[bytes]) -> np.ndarray:
    """The number of tokens of each non-empty pre-token."""
    lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
    data = np.frombuffer(b"".join(pre_tokens), np.uint8)
    ends = np.cumsum(lengths)
    symbols = table.inner[data]
    symbols[ends - 1] = table.last[data[ends - 1]]
    owners = np.repeat(np.arange(len(pre_tokens)), lengths)
    counts = np.zeros(len(pre_tokens), np.int64)
    while len(symbols):
        ranks = pair_ranks(table, symbols, owners)
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        finished = best == NO_PAIR
        counts += np.bincount(owners[finished], minlength=len(counts))
        merge = (ranks == best) & ~finished
        # In a run such as "aaa" the pairs overlap: every other one merges.
        places = np.arange(len(symbols))
        run_start = np.maximum.accumulate(np.where(merge, -1, places))
        merge &= (places - run_start) % 2 == 1
        at = np.flatnonzero(merge)
        symbols[at] = table.merged[ranks[at]]
        kept = ~finished
        kept[at + 1] = False
        symbols, owners = symbols[kept], owners[kept]
    return counts


def normalised(text: str) -> str:
    """Composed and in lower case, each letter by itself (no final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class TokenCounter:
    """Counts tokens; remembers recent pre-tokens up to a fixed number."""

    def __init__(self, table: MergeTable) -> None:
        self.table = table
        self.known: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def split(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and its number of special tokens."""
        if not self.special or "<" not in text:
            return PRE_TOKENS.findall(normalised(text)), 0
        parts = self.special.split(text)
        return [w for part in parts for w in PRE_TOKENS.findall(normalised(part))], len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        split = [self.split(text) for text in texts]
        fresh = set().union(*(words for words, _ in split)) - self.known.keys()
        if len(self.known) + len(fresh) > KEPT_COUNTS:
            self.known = {}
            fresh = set().union(*(words for words, _ in split))
        if fresh:
            fresh = list(fresh)
            sizes = surviving_symbols(self.table, [w.encode("utf-8", "replace") for w in fresh])
            self.known.update(zip(fresh, sizes.tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) + special for words, special in split]


def text_blocks(texts: Iterable[str | None], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters (nulls: empty)."""
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 2048) -> DataFrame:
    """Tokens of every whole text: ``id_column, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is read on the driver and sent to the executors (a fixed
    table of merges). A null or empty text has no bytes and no tokens; repeated
    rows and null ids give one row each; other columns are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(load_merges(vocabulary))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(table.value)
        for batch in batches:
            texts = batch.column(1)
            tokens = [n for block in text_blocks(texts.to_pylist()) for n in counter.count(block)]
            sizes = texts.cast(pa.large_binary()).fill_null(b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sizes.to_pylist()], pa.int64()),
                 pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return (source.mapInArrow(count, schema)
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
