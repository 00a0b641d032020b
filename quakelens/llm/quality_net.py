"""Score the quality of texts with a small convolutional network over their bytes.

Each byte becomes a few numbers: its class (lower or upper case letter, digit, white
space, punctuation, part of a multi-byte character), fixed waves over its value, and
whether its word repeats the one before.  Learned filters eight bytes wide slide over
these numbers; their rectified answers are averaged over chunks of 256 bytes that overlap
by half and together cover the whole text.  The strongest chunk for each filter is kept,
and a logistic unit combines these maxima into one probability.

The network is fitted in numpy on a bounded sample of labelled documents.  Scoring needs
one pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quakelens.session import read_table

STEP = 4  # bytes from one filter position to the next; filters are two steps wide
BLOCK = 128  # bytes; a chunk is two neighbouring blocks
ROWS = BLOCK // STEP  # filter positions in a block
FILTERS = 16
SLICE_BLOCKS = 4096  # blocks scored at once, which bounds the memory for long texts

#: Labelled documents used for the fit, at most, and the longest text among them in characters.
TRAINING_DOCUMENTS = 2000
TRAINING_CHARACTERS = 12_000
ACCEPTED_SCORE = 0.3


def _byte_numbers() -> np.ndarray:
    """One row of input numbers per byte value; the last column is left for repeated words."""
    b = np.arange(256)
    lower, upper = (b >= 97) & (b <= 122), (b >= 65) & (b <= 90)
    digit, space, high = (b >= 48) & (b <= 57), np.isin(b, [9, 10, 11, 12, 13, 32]), b >= 128
    punctuation = (b > 32) & (b < 127) & ~(lower | upper | digit)
    waves = [np.sin(b * f) for f in (0.37, 0.91, 1.73, 2.63)]
    table = np.stack([lower, upper, digit, space, high, punctuation, *waves, np.zeros(256)], axis=1)
    table[0] = 0  # padding
    return table.astype(np.float32)


BYTE_NUMBERS = _byte_numbers()
CHANNELS = BYTE_NUMBERS.shape[1]


def repeated_words(data: np.ndarray) -> np.ndarray:
    """1 for the bytes of each word that equals the word before it, else 0."""
    marks = np.zeros(len(data), dtype=np.float32)
    inside = data > 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < 2:
        return marks
    # A word's hash: its bytes weighted by their place in the word.
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    weighted = (data.astype(np.uint64) + np.uint64(1)) * ((place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
                                                          * np.uint64(0x9E3779B97F4A7C15))
    weighted ^= weighted >> np.uint64(31)
    weighted[~inside] = 0
    hashes = np.add.reduceat(weighted, starts)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (np.diff(ends - starts) == 0)) + 1
    steps = np.zeros(len(data) + 1, dtype=np.float32)
    steps[starts[same]] += 1
    steps[ends[same]] -= 1
    return np.cumsum(steps[:-1], dtype=np.float32)


def padded_numbers(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """A text's bytes and repeat marks, padded to whole blocks (two at least), and its length in bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    blocks = max(2, -(-len(data) // BLOCK))
    padded = np.zeros((blocks * BLOCK + STEP,), dtype=np.uint8)
    padded[: len(data)] = data
    marks = np.zeros(len(padded), dtype=np.float32)
    marks[: len(data)] = repeated_words(data)
    return padded, marks, len(data)


@dataclass
class QualityNet:
    """Filters (two steps x channels, filters), their biases, and the logistic unit."""

    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def rows(self, data: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input numbers by step, and the filters' rectified answers at each position but the last."""
        x = BYTE_NUMBERS[data]
        x[:, -1] = marks
        x = x.reshape(-1, STEP * CHANNELS)
        return x, np.maximum((x @ self.first)[:-1] + (x @ self.second)[1:] + self.bias, 0)

    def chunks(self, data: np.ndarray, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean answer of each filter in each chunk, with the inputs and answers behind them."""
        x, answers = self.rows(data, marks)
        blocks = answers.reshape(-1, ROWS, answers.shape[1]).sum(axis=1)
        filled = np.clip((length - np.arange(len(blocks)) * BLOCK) / STEP, 0, ROWS)
        # A short last chunk counts as half full at least, so that a few bytes don't outweigh a text.
        return x, answers, (blocks[:-1] + blocks[1:]) / np.maximum(filled[:-1] + filled[1:], ROWS / 2)[:, None]

    def maxima(self, text: str | None) -> np.ndarray:
        data, marks, length = padded_numbers(text)
        best = None
        for start in range(0, (len(data) - STEP) // BLOCK - 1, SLICE_BLOCKS):
            a, b = start * BLOCK, (start + SLICE_BLOCKS + 1) * BLOCK + STEP
            top = self.chunks(data[a:b], marks[a:b], length - a)[2].max(axis=0)
            best = top if best is None else np.maximum(best, top)
        return best

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.maxima(text) @ self.weights + self.offset, -30, 30))))


def fit(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 10, batch: int = 50,
        rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Fit the network with Adam; only the strongest chunk of each filter passes gradients back.

    With labels of one kind only (or none) the score is constant: their share of ones (or a half).
    """
    random = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=np.float32)
    shape = (STEP * CHANNELS, FILTERS)
    net = QualityNet(*(random.normal(0, 0.3, shape).astype(np.float32) for _ in range(2)),
                     np.zeros(FILTERS, np.float32), random.normal(0, 0.1, FILTERS).astype(np.float32), 0.0)
    share = float(y.mean()) if len(y) else 0.5
    net.offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if share in (0.0, 1.0) or not len(y):
        net.weights[:] = 0
        return net
    inputs = [padded_numbers(t) for t in texts]
    state = [np.array(p, dtype=np.float64) for p in (net.first, net.second, net.bias, net.weights, net.offset)]
    means, squares, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    for epoch in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in state]
            for i in order[at : at + batch]:
                x, answers, chunks = net.chunks(*inputs[i])
                top = chunks.argmax(axis=0)
                best = chunks[top, np.arange(FILTERS)]
                error = 1 / (1 + np.exp(-np.clip(best @ net.weights + net.offset, -30, 30))) - y[i]
                grads[3] += error * best
                grads[4] += error
                rows = top[:, None] * ROWS + np.arange(2 * ROWS)
                live = (answers[rows, np.arange(FILTERS)[:, None]] > 0) * (error * net.weights / (2 * ROWS))[:, None]
                grads[0] += np.einsum("fr,frc->cf", live, x[rows])
                grads[1] += np.einsum("fr,frc->cf", live, x[rows + 1])
                grads[2] += live.sum(axis=1)
            step += 1
            slow = rate * (1 - epoch / epochs) + 1e-4
            for k, g in enumerate(grads):
                g = g / batch
                means[k] = 0.9 * means[k] + 0.1 * g
                squares[k] = 0.99 * squares[k] + 0.01 * g * g
                state[k] = state[k] - slow * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
            net = QualityNet(*(p.astype(np.float32) for p in state[:4]), float(state[4]))
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from every fit: a fifth of all, by the CRC of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCUMENTS) -> list[tuple]:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents, chosen by the hash of their ids.

    Null labels and texts over TRAINING_CHARACTERS are left out; of several labels the largest counts.
    """
    sample = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARACTERS)
            .join(F.broadcast(sample), "doc_id")  # `most` rows of two values
            .select("doc_id", "text", "_label").collect())
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1] or ""))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  most: int = TRAINING_DOCUMENTS) -> QualityNet:
    """Fit on a bounded sample of the labelled documents, held-out ones left aside."""
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int"))
    rows = labelled_texts(docs, usable, label, most)
    return fit([r[1] for r in rows], [r[2] for r in rows])


def with_quality(docs: DataFrame, net: QualityNet, score: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good, as ``score``; null and empty texts get one too."""
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])
    place = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.score(t.as_py()) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score])

    return docs.mapInArrow(add, schema)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = with_quality(docs, net, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
