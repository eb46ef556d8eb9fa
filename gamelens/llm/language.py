"""Language of whole texts from averaged hashed subword embeddings.

Every three-byte window over the letters of a text (other characters count as
word ends) is a subword; its hash picks an embedding. The mean embedding of a
text passes through a linear softmax. Training runs stochastic gradient descent
in numpy on a bounded sample of labelled texts, then calibrates the scores by a
temperature on a part of the sample that training did not see, so that a score
is the chance of a right prediction. Predictions more likely wrong than right
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.text_arrays import mix, row_blocks, utf8_bytes

UNKNOWN = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
BLOCK_BYTES = 1 << 17

LETTER_BYTES = np.array([b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps a subword bucket straight to calibrated language scores."""
    languages: list[str]
    weights: np.ndarray


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of each row, and the row of each subword."""
    rows = len(offsets) - 1
    # A space between rows keeps subwords inside their text.
    spaced = np.full(len(data) + rows + 2, 32, np.uint8)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    at = np.arange(len(data)) + row + 1
    letters = LETTER_BYTES[data]
    spaced[at] = letters
    centre = at[letters != 32]
    window = (spaced[centre - 1].astype(np.uint64) << np.uint64(16)
              | spaced[centre].astype(np.uint64) << np.uint64(8) | spaced[centre + 1])
    return (mix(window * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(BUCKETS)).astype(np.int32), row[letters != 32]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def mean_scores(weights: np.ndarray, buckets: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The mean of the weights over each row's subwords (none: zeros)."""
    number = np.maximum(np.bincount(rows, minlength=count), 1)
    return np.stack([np.bincount(rows, weights=w[buckets], minlength=count) / number
                     for w in np.ascontiguousarray(weights.T)], axis=1)


def train(texts: list[str], labels: list[str], epochs: int = 6,
          rate: float = 6.0, batch: int = 16, seed: int = 7) -> LanguageModel:
    """Fit the embeddings and the softmax; every fifth text only calibrates."""
    languages = sorted(set(labels))
    classes = {language: number for number, language in enumerate(languages)}
    counts = []
    for text in texts:
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        buckets, _ = subwords(data, np.array([0, len(data)]))
        counts.append(np.unique(buckets, return_counts=True))
    target = np.array([classes[label] for label in labels])
    usable = [i for i, (found, _) in enumerate(counts) if len(found)]
    fitted = [i for i in usable if i % 5 or len(usable) < 50]
    held = [i for i in usable if i % 5 == 0] or fitted
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = np.zeros((DIMENSIONS, len(languages)))
    output[:] = draw.normal(0, 0.1, output.shape)
    steps = epochs * -(-len(fitted) // batch) if fitted else 0
    done = 0
    for _ in range(epochs if fitted else 0):
        for part in np.array_split(draw.permutation(fitted), -(-len(fitted) // batch)):
            pace = rate * (1 - done / steps)
            found = np.concatenate([counts[i][0] for i in part])
            shares = np.concatenate([counts[i][1] / counts[i][1].sum() for i in part])
            owner = np.repeat(np.arange(len(part)), [len(counts[i][0]) for i in part])
            means = np.zeros((len(part), DIMENSIONS))
            np.add.at(means, owner, embeddings[found] * shares[:, None])
            error = softmax(means @ output)
            error[np.arange(len(part)), target[part]] -= 1
            step = error @ output.T
            output -= pace / len(part) * means.T @ error
            np.subtract.at(embeddings, found, pace * step[owner] * shares[:, None])
            done += 1
    weights = embeddings @ output
    scores = np.array([(weights[counts[i][0]] * (counts[i][1] / counts[i][1].sum())[:, None]).sum(0) for i in held])
    if not len(scores):
        return LanguageModel(languages, weights.astype(np.float32))
    truth = target[held]
    loss = {scale: -np.log(softmax(scores * scale)[np.arange(len(held)), truth] + 1e-12).mean()
            for scale in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    return LanguageModel(languages, (weights * min(loss, key=loss.get)).astype(np.float32))


def is_held_out(id_column: Column) -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, sample_size: int = 2000,
        id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Train on ``sample_size`` labelled texts outside the held-out quarter.

    The sample holds the rows with the smallest hashes of their ids, so it is
    the same on every run; it is the only data sent to the driver. Only texts
    with a label and a letter count. Without any, the model has no language.
    """
    sample = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                          F.col(label_column).alias("label"))
              .where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
                     & ~F.coalesce(is_held_out(F.col("id")), F.lit(True))))
    ids = sample.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_size)
    rows = sample.join(F.broadcast(ids), "id").orderBy("id", "text").collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def detect_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                    text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """``id_column, lang_pred, score, accepted`` for every whole text.

    A null text or one without letters is ``und`` with score 0. ``accepted``
    is false for these and for scores below ``least_score``. Repeated
    rows and null ids give one row each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"),
                         F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            best = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            for first, last in row_blocks(offsets, BLOCK_BYTES) if model.languages else ():
                part = offsets[first:last + 1]
                buckets, rows = subwords(data[part[0]:part[-1]], part - part[0])
                chances = softmax(mean_scores(model.weights, buckets, rows, last - first))
                best[first:last] = chances.argmax(1)
                score[first:last] = chances.max(1)
            known = batch.column(2).to_numpy(zero_copy_only=False) & (best < len(model.languages))
            best[~known], score[~known] = len(model.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(known & (score >= least_score))],
                names=["id", "lang_pred", "score", "accepted"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_column))
