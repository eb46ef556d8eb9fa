"""Subword pieces of whole texts by suffix-array matching, and back to text.

A piece model lists pieces with scores; a text is encoded by merging adjacent
symbols, always the pair whose joined piece scores best. Here the distinct
chunks of a block of texts are concatenated and indexed by a suffix array.
A binary search for every piece gives the range of suffixes that begin with it,
so all places where any piece fits. These places, sorted by position, are the
edges over the text. Relaxation then removes boundaries: in each round every
chunk takes its best edge that joins exactly two current symbols, until no
chunk has such an edge.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.token_counts import text_blocks

SPACE = "▁"
NORMAL, BYTE = 1, 6
BLOCK_CHARS = 500_000
INDEXED_CHARS = 200_000
KEPT_CHUNKS = 300_000
LONGEST_INDEXED = 64


@dataclass
class PieceModel:
    """A piece vocabulary: the text of each id and what encoding needs."""
    ids: dict[str, int]
    texts: list[bytes]
    ranks: np.ndarray
    first_byte: int
    alphabet: dict[str, int] = field(init=False)
    longest: int = field(init=False)
    chunks: re.Pattern[str] = field(init=False)

    def __post_init__(self) -> None:
        self.alphabet = {c: i + 1 for i, c in enumerate(sorted(set("".join(self.ids))))}
        self.longest = max(map(len, self.ids))
        self.chunks = chunk_pattern(self.ids)


def load_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file of byte-pair pieces with byte fallback."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = [p.type for p in model.pieces]
    if kinds.count(BYTE) != 256:
        raise ValueError(f"{path}: the model has no piece for some bytes")
    first = kinds.index(BYTE)
    # Equal scores share a rank; the leftmost pair then merges first.
    ranks = np.unique([-p.score for p in model.pieces], return_inverse=True)[1]
    texts = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
             else bytes([i - first]) if p.type == BYTE else b"" for i, p in enumerate(model.pieces)]
    return PieceModel({p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}, texts, ranks, first)


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """A pattern that cuts a text where no piece of the vocabulary can lie.

    No piece holds a space after another character, or a line end. Most pieces
    hold either letters or other characters; letters that some piece joins to
    another kind count as other characters.
    """
    pairs = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:])}
    if any(b == SPACE != a or "\n" in (a, b) for a, b in pairs):
        raise ValueError("pieces with inner spaces or line ends are not supported")
    letter = re.compile(r"[^\W\d_]")
    mixed: set[str] = set()
    while True:
        is_letter = lambda c: c not in mixed and bool(letter.match(c))
        found = {c for a, b in pairs if a != SPACE and is_letter(a) != is_letter(b) for c in (a, b) if is_letter(c)}
        if not found:
            break
        mixed |= found
    letters = rf"[^\W\d_{re.escape(''.join(sorted(mixed)))}]"
    others = rf"(?:(?!{letters})[^{SPACE}\n])"
    return re.compile(rf"\n|{SPACE}*{letters}+|{SPACE}*{others}+|{SPACE}+")


class PieceEncoder:
    """Encodes texts; remembers recent chunks up to a fixed number.

    The piece ids of a chunk are kept as the bytes of 32-bit integers, so that
    a text's ids are one joined string.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.known: dict[str, bytes] = {}
        self.numbers = np.zeros(0x110000, np.uint16)
        for character, number in model.alphabet.items():
            self.numbers[ord(character)] = number
        pieces = list(model.ids)
        self.piece_ids = np.fromiter(model.ids.values(), np.int32, len(pieces))
        self.piece_sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
        self.sizes_by_id = np.zeros(len(model.texts), np.int32)
        self.sizes_by_id[self.piece_ids] = self.piece_sizes
        self.spelled = np.zeros((len(pieces), model.longest), np.uint16)
        for row, piece in enumerate(pieces):
            self.spelled[row, :len(piece)] = [model.alphabet[c] for c in piece]
        self.single = np.full(len(model.alphabet) + 1, -1, np.int32)
        for character, number in model.alphabet.items():
            self.single[number] = model.ids.get(character, -1)

    def edges(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places where a piece of two or more characters fits, by position.

        Suffixes are compared as byte strings as long as the longest piece. A
        block with few different characters numbers them in one byte each.
        """
        present = np.zeros(len(self.single), bool)
        present[numbers] = present[0] = True
        unit = ">u1" if present.sum() < 255 else ">u2"
        short = np.cumsum(present) - 1 if unit == ">u1" else np.arange(len(present))
        usable = np.flatnonzero(present[self.spelled].all(axis=1) & (self.piece_sizes > 1))
        width = -(-self.model.longest // 8) * 8
        text = np.concatenate([short[numbers], np.zeros(width, np.int64)]).astype(unit)
        keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, width)[:len(numbers)])
        suffixes = np.lexsort(keys.view(">u8").astype(np.uint64).T[::-1])
        as_bytes = f"S{width * text.itemsize}"
        ordered = keys.view(as_bytes).ravel()[suffixes]
        low = np.zeros((len(usable), width), unit)
        low[:, :self.model.longest] = short[self.spelled[usable]]
        high = np.where(np.arange(width) < self.piece_sizes[usable][:, None], low, np.iinfo(unit).max).astype(unit)
        begin = np.searchsorted(ordered, low.view(as_bytes).ravel(), "left")
        count = np.searchsorted(ordered, high.view(as_bytes).ravel(), "right") - begin
        which = np.repeat(np.arange(len(count)), count)
        starts = suffixes[np.arange(len(which)) - (np.cumsum(count) - count)[which] + begin[which]]
        placed = np.sort(starts << 32 | usable[which])
        starts, which = placed >> 32, placed & 0xFFFFFFFF
        return starts, starts + self.piece_sizes[which], self.piece_ids[which]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Piece ids of each chunk, all chunks relaxed together."""
        # A gap between chunks keeps every piece inside one of them.
        joined = "\n".join(chunks) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        numbers = self.numbers[points]
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
        chunk_of = np.repeat(np.arange(len(chunks)), sizes)
        starts, ends, ids = self.edges(numbers)
        piece = self.single[numbers]
        boundary = np.ones(len(points) + 1, bool)
        while len(starts):
            # An edge joins two symbols if one boundary lies strictly inside it.
            before = np.cumsum(boundary)
            inner = before[ends - 1] - before[starts]
            ready = inner == 1
            owner = chunk_of[starts[ready]]
            if not len(owner):
                break
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            order = self.model.ranks[ids[ready]].astype(np.int64) << 32 | starts[ready]
            best = np.minimum.reduceat(order, first)
            taken = order == np.repeat(best, np.diff(np.r_[first, len(owner)]))
            at, chosen = starts[ready][taken], ids[ready][taken]
            piece[at] = chosen
            size = self.sizes_by_id[chosen]
            for step in range(1, self.model.longest):
                longer = size > step
                boundary[at[longer] + step] = False
            # Boundaries never come back, so edges that lost an end are dropped,
            # and so are edges that no longer have a boundary inside.
            live = boundary[starts] & boundary[ends]
            live[np.flatnonzero(ready)[taken]] = False
            starts, ends, ids = starts[live], ends[live], ids[live]
        return self._collect(points, piece, boundary, chunk_of, len(chunks))

    def _collect(self, points: np.ndarray, piece: np.ndarray, boundary: np.ndarray,
                 chunk_of: np.ndarray, chunks: int) -> list[bytes]:
        """The ids at the remaining boundaries; unknown characters as bytes."""
        gap = np.r_[chunk_of[1:] != chunk_of[:-1], True]
        at = np.flatnonzero(boundary[:-1] & ~gap)
        ids, owner = piece[at], chunk_of[at]
        if (ids < 0).any():
            spelled = [[i] if i >= 0 else self._bytes(chr(points[p])) for i, p in zip(ids.tolist(), at.tolist(), strict=True)]
            owner = np.repeat(owner, np.fromiter(map(len, spelled), np.int64, len(spelled)))
            ids = np.array([i for part in spelled for i in part], np.int32)
        bounds = (4 * np.searchsorted(owner, np.arange(chunks + 1))).tolist()
        ids = ids.astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _bytes(self, character: str) -> list[int]:
        return [self.model.first_byte + b for b in character.encode("utf-8", "replace")]

    def encode_long(self, chunk: str) -> list[int]:
        """One very long chunk by a heap of joinable neighbours.

        Rounds over all chunks would repeat once for each of its merges.
        """
        symbols: list[str | None] = list(chunk)
        after = list(range(1, len(symbols) + 1))
        prior = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                joined = symbols[left] + symbols[after[left]]
                if joined in self.model.ids:
                    heapq.heappush(heap, (int(self.model.ranks[self.model.ids[joined]]), left, joined))

        for left in range(len(symbols) - 1):
            offer(left)
        while heap:
            _, left, joined = heapq.heappop(heap)
            if symbols[left] is None or after[left] >= len(symbols) or symbols[left] + symbols[after[left]] != joined:
                continue
            right = after[left]
            symbols[left], symbols[right], after[left] = joined, None, after[right]
            if after[left] < len(symbols):
                prior[after[left]] = left
            offer(prior[left])
            offer(left)
        return [i for s in symbols if s is not None
                for i in ([self.model.ids[s]] if s in self.model.ids else self._bytes(s))]

    def learn(self, chunks: set[str]) -> None:
        """Encode new chunks, a bounded number of characters at a time."""
        short = []
        size = 0
        for chunk in chunks:
            if len(chunk) > LONGEST_INDEXED:
                self.known[chunk] = np.array(self.encode_long(chunk), np.int32).tobytes()
                continue
            short.append(chunk)
            size += len(chunk) + 1
            if size >= INDEXED_CHARS:
                self.known.update(zip(short, self.encode_chunks(short), strict=True))
                short, size = [], 0
        if short:
            self.known.update(zip(short, self.encode_chunks(short), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, without begin and end markers."""
        split = [self.model.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        wanted = set().union(*split) if split else set()
        fresh = wanted - self.known.keys()
        if len(self.known) + len(fresh) > KEPT_CHUNKS:
            self.known, fresh = {}, wanted
        self.learn(fresh)
        known = self.known
        return [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32) for chunks in split]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a piece sequence, without the space put before it."""
    return b"".join(map(model.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_batches(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    """``id, piece_ids, n_pieces, decoded`` for batches of ids and texts.

    About ``BLOCK_CHARS`` characters are split into chunks at a time, as the
    chunks take many times the memory of their text.
    """
    encoder = PieceEncoder(model)
    for batch in batches:
        first = 0
        for block in text_blocks((text.as_py() for text in batch.column(1)), BLOCK_CHARS):
            pieces = encoder.encode(block)
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(block)), pa.ListArray.from_arrays(ends, np.concatenate(pieces)),
                 pa.array(sizes),
                 pa.array([decode(model, p) for p in pieces], pa.string())],
                names=["id", "piece_ids", "n_pieces", "decoded"])
            first += len(block)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_column, piece_ids, n_pieces, decoded``. ``model_file`` is
    read on the driver and sent to the executors (a fixed vocabulary). A null
    or empty text has no pieces and decodes to an empty text; repeated rows
    and null ids give one row each; other columns are not read. The text's own
    U+2581 characters decode to spaces, as the model writes spaces so.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(lambda batches: encode_batches(batches, model.value),
                              f"id {kind}, piece_ids array<int>, n_pieces bigint, decoded string")
            .withColumnRenamed("id", id_column))
