"""Rounds of k-means and of Gaussian mixture fits over blocks of feature rows.

A fit reads all its rows in every round.  They are kept as blocks, each one matrix of some
thousand rows, so that a round is a few matrix products per block instead of a call per row,
and one round serves every k of a sweep.  Each partition hands back its sums alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = float(np.finfo(float).eps)


#: Rows of a block: few enough that its intermediate results stay in the processor's cache.
BLOCK_ROWS = 2048


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The arrays of each batch's first column, all of one length, as blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.column(0).slice(start, BLOCK_ROWS)
            yield part.flatten().to_numpy().reshape(len(part), -1).T


@contextmanager
def feature_blocks(vectors: DataFrame) -> Iterator[RDD[np.ndarray]]:
    """The ``features`` vectors as persisted matrices with a line per feature and a column per row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([len(lines)], pa.int32()), pa.array([lines.tobytes()], pa.binary())],
                                             names=["width", "block"])

    rows = vectors.select(vector_to_array("features")).mapInArrow(pack, "width int, block binary").rdd
    # Every round starts all tasks anew, so there is one for each core, or more where a task would hold very many rows.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, rows.getNumPartitions() // 8)
    blocks = rows.coalesce(tasks).map(lambda r: np.frombuffer(r["block"]).reshape(r["width"], -1))
    # Kept as plain byte arrays: every round reads them all, and would have to decode the serialised form each time.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def block_sums(blocks: RDD[np.ndarray], measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(block)``, a flat array, over all blocks."""

    def add(part: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        total = None
        for block in part:
            total = measure(block) if total is None else total + measure(block)
        if total is not None:
            yield total

    return np.sum(blocks.mapPartitions(add).collect(), axis=0)  # one array per partition


# ---------------------------------------------------------------- k-means

def nearest_centres(centres: dict[int, np.ndarray]) -> Callable[[np.ndarray], list[np.ndarray]]:
    """A function marking, for each k, the centre nearest to each column of a block; the smaller id on a tie.

    A k's marks have a line per centre, with a one where it is the nearest and zeros elsewhere.
    """
    # A k's distances within a block are one product.  They leave out the row's own length, which is the same for
    # every centre, and are counted from amid the centres, so that no digits are lost to a far origin.
    origin = np.vstack(list(centres.values())).mean(axis=0)
    factors = [np.hstack([((c - origin) ** 2).sum(axis=1, keepdims=True), -2 * (c - origin)]) for c in centres.values()]

    def mark(x: np.ndarray) -> list[np.ndarray]:
        placed = np.vstack([np.ones(x.shape[1]), x - origin[:, None]])
        marks = []
        for factor in factors:
            distance = factor @ placed
            own = distance == distance.min(axis=0)
            if np.count_nonzero(own) > own.shape[1]:
                own &= own.cumsum(axis=0) == 1
            marks.append(own.astype(float))
        return marks

    return mark


def centre_means(blocks: RDD[np.ndarray], centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each k, the mean of the rows nearest to each centre; a centre without rows stays where it is."""
    mark = nearest_centres(centres)

    def measure(x: np.ndarray) -> np.ndarray:
        terms = np.vstack([np.ones(x.shape[1]), x]).T
        return np.vstack([own @ terms for own in mark(x)]).ravel()

    sums = block_sums(blocks, measure).reshape(sum(map(len, centres.values())), -1)
    means = {}
    for k, c in centres.items():
        own, sums = sums[:len(c)], sums[len(c):]
        means[k] = np.where(own[:, :1] > 0, own[:, 1:] / np.maximum(own[:, :1], 1), c)
    return means


def centre_costs(features: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, float]:
    """For each k, the sum of squared distances from the rows to their nearest centres.

    ``features`` has one column, the rows as ``array<double>``.
    """
    mark = nearest_centres(centres)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(len(centres))
        for x in matrices(batches):
            costs += [((x - c.T @ own) ** 2).sum() for c, own in zip(centres.values(), mark(x))]
        yield pa.RecordBatch.from_arrays([pa.array(list(centres), pa.int32()), pa.array(costs)], names=["k", "cost"])

    costs = features.mapInArrow(measure, "k int, cost double").groupBy("k").agg(F.sum("cost"))
    return dict.fromkeys(centres, 0.0) | {k: cost for k, cost in costs.collect()}


def kmeans_rounds(blocks: RDD[np.ndarray], starts: dict[int, np.ndarray], max_iter: int, tol: float) -> dict[int, np.ndarray]:
    """The centres of each k after ``max_iter`` rounds, or once none of them moves further than ``tol``."""
    centres, moving = dict(starts), dict(starts)
    for _ in range(max_iter):
        if not moving:
            break
        means = centre_means(blocks, moving)
        centres |= means
        moving = {k: m for k, m in means.items() if np.linalg.norm(m - moving[k], axis=1).max() > tol}
    return centres


# ---------------------------------------------------------------- Gaussian mixtures

@dataclass(frozen=True)
class Mixture:
    """Weights (k), means (k, d) and covariances (k, d, d) of a Gaussian mixture."""
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def densities(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function giving each component's weighted density at each column of a block.

        The block has a first line of ones.  As in MLlib, directions in which a component has no
        spread do not count, and a tiny share of every component keeps rows that are far from all
        of them defined.
        """
        d = self.means.shape[1]
        peaks, scales = [], []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
            spread, axes = np.linalg.eigh(covariance)
            kept = spread > EPSILON * spread.max() * d
            peaks.append(np.log(weight) - 0.5 * (d * np.log(2 * np.pi) + np.log(spread[kept]).sum()))
            scale = (axes * np.where(kept, 1 / np.sqrt(np.where(kept, 2 * spread, 1)), 0)).T
            scales.append(np.column_stack([-scale @ mean, scale]))
        peak, scale = np.array(peaks)[:, None], np.vstack(scales)

        def at(x: np.ndarray) -> np.ndarray:
            gap = (scale @ x).reshape(len(peak), d, -1)
            shares = peak - np.einsum("kdn,kdn->kn", gap, gap)
            np.exp(shares, out=shares)
            shares += EPSILON
            return shares

        return at


def second_powers(x: np.ndarray, origin: np.ndarray, room: dict[int, np.ndarray]) -> np.ndarray:
    """Lines of a block for sums of second order: ones, ``x - origin``, and the products of each pair of its lines.

    They are written into ``room``, which has one array per length of block: fresh memory for each
    block would take as long as the products.
    """
    d, n = x.shape
    if n not in room:
        room[n] = np.ones((1 + d + d * (d + 1) // 2, n))
    terms = room[n]
    own = np.subtract(x, origin[:, None], out=terms[1:1 + d])
    at = 1 + d
    for i in range(d):
        np.multiply(own[i:], own[i], out=terms[at:at + d - i])
        at += d - i
    return terms


def mixture_rounds(blocks: RDD[np.ndarray], starts: dict[int, Mixture], max_iter: int, tol: float) -> dict[int, Mixture]:
    """The mixtures after ``max_iter`` rounds of expectation and maximisation over all rows.

    A mixture rests earlier once its log-likelihood changes by no more than ``tol``.
    """
    first = next(iter(starts.values()))
    # All rounds count from amid the rows, so that no digits are lost to a far origin.
    origin, d = first.weights @ first.means, first.means.shape[1]
    fitted, moving = {k: replace(m, means=m.means - origin) for k, m in starts.items()}, dict.fromkeys(starts, -np.inf)
    one, two = np.triu_indices(d)
    for _ in range(max_iter):
        if not moving:
            break
        densities = [fitted[k].densities() for k in moving]
        room: dict[int, np.ndarray] = {}

        def measure(x: np.ndarray) -> np.ndarray:
            terms = second_powers(x, origin, room)
            out = []
            for at in densities:
                shares = at(terms[:1 + d])
                total = shares.sum(axis=0)
                shares /= total
                out += [[np.log(total).sum()], (shares @ terms.T).ravel()]
            return np.concatenate(out)

        sums = block_sums(blocks, measure)
        for k, before in list(moving.items()):
            size = 1 + len(fitted[k].weights) * (1 + d + len(one))
            likelihood, own, sums = sums[0], sums[1:size].reshape(len(fitted[k].weights), -1), sums[size:]
            means, squares = own[:, 1:1 + d] / own[:, :1], own[:, 1 + d:] / own[:, :1]
            covariances = np.empty((len(own), d, d))
            covariances[:, one, two] = covariances[:, two, one] = squares - means[:, one] * means[:, two]
            fitted[k] = Mixture(own[:, 0] / own[:, 0].sum(), means, covariances)
            moving[k] = likelihood
            if abs(likelihood - before) <= tol:
                del moving[k]
    return {k: replace(m, means=m.means + origin) for k, m in fitted.items()}
