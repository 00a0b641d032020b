"""Choose how often to use each document so that domains get the token totals they should.

A classifier fitted on a labelled table gives every document a probability for each domain
instead of one hard label.  A document's tokens then count for all domains in these
proportions.  Projected gradient descent finds a rate for every document, not negative and
not above a stated maximum, such that the expected tokens of each domain match its target
in the least-squares sense.  Rates start at 1 and move only as far as needed.

A step needs one pass over a small table of token counts and probabilities.  Each pass
returns one total per domain; rates are never stored between passes, since a document's
rate follows from the totals of the earlier steps.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm.quality_net import TRAINING_DOCUMENTS, labelled_texts
from quakelens.llm.word_shingles import word_hashes
from quakelens.session import cut_lineage, read_table

WORD_CLASSES = 4096
STEPS = 20
CLOSE_ENOUGH = 1e-4  # of all tokens, for the largest gap between a domain's total and its target

#: Shares of the tokens that the training mix should have.
TARGET_SHARES = {"clean": 0.93, "junk": 0.05, "toxic": 0.02}


def text_numbers(text: str | None) -> tuple[int, np.ndarray]:
    """A text's number of words, and its features: hashed words and byte values, each part of length 1."""
    words = word_hashes(text)
    features = np.zeros(WORD_CLASSES + 256, dtype=np.float32)
    for part, values in ((features[:WORD_CLASSES], (words >> np.uint64(40)).astype(np.int64) % WORD_CLASSES),
                         (features[WORD_CLASSES:], np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))):
        if len(values):
            part += np.sqrt(np.bincount(values, minlength=len(part)))
            part /= np.sqrt(part @ part)
    return len(words), features


@dataclass
class DomainClassifier:
    """Multinomial logistic regression over hashed features."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        values = features @ self.weights[:-1] + self.weights[-1]
        values = np.exp(values - values.max(axis=-1, keepdims=True))
        return values / values.sum(axis=-1, keepdims=True)


def fit_domains(texts: Sequence[str | None], labels: Sequence[str], domains: Sequence[str], steps: int = 300,
                decay: float = 1e-5) -> DomainClassifier:
    """Fit by accelerated gradient descent; without labelled texts all domains are equally likely."""
    weights = np.zeros((WORD_CLASSES + 257, len(domains)), dtype=np.float32)
    if len(texts):
        x = np.stack([np.append(text_numbers(t)[1], np.float32(1)) for t in texts])
        y = np.stack([np.array([name == d for d in domains], dtype=np.float32) for name in labels])
        last = weights
        for step in range(steps):
            ahead = weights + step / (step + 3) * (weights - last)
            error = DomainClassifier(tuple(domains), ahead).posteriors(x[:, :-1]) - y
            last, weights = weights, ahead - 1.0 * (x.T @ error / len(x) + decay * ahead)
    return DomainClassifier(tuple(domains), weights)


def token_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``doc_id, n_tokens, posteriors`` of every document; a text's tokens are its words."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                count, features = text_numbers(text.as_py())
                counts.append(count)
                found.append(classifier.posteriors(features).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                                             names=["doc_id", "n_tokens", "posteriors"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id long, n_tokens long, posteriors array<double>"))


def rates_after(steps: Sequence[np.ndarray], posteriors: np.ndarray, most: float) -> np.ndarray:
    """Each document's rate after the given steps (one number per domain each)."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.clip(rates - posteriors @ step, 0, most)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def domain_totals(rows: DataFrame, steps: Sequence[np.ndarray], domains: int, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain at the rates that these steps lead to.

    The second result is how these totals answer to a step: the tokens that each pair of
    domains has in common, over the documents that are still in use.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((domains + 1, domains))
        for batch in batches:
            if batch.num_rows:
                posteriors = _matrix(batch.column(1), domains)
                tokens, rates = batch.column(0).to_numpy(), rates_after(steps, posteriors, most)
                sums[0] += (tokens * rates) @ posteriors
                sums[1:] += (posteriors * (tokens * (rates > 0))[:, None]).T @ posteriors
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["place", "tokens"])

    found = (rows.select("n_tokens", "posteriors").mapInArrow(total, "place int, tokens double")
             .groupBy("place").agg(F.sum("tokens").alias("tokens")).collect())  # a few rows per domain
    totals = np.zeros((domains + 1) * domains)
    for row in found:
        totals[row["place"]] = row["tokens"]
    totals = totals.reshape(-1, domains)
    return totals[0], totals[1:]


def fit_rates(rows: DataFrame, shares: Sequence[float], most: float, limits: Sequence[float] | None = None) -> list[np.ndarray]:
    """The gradient steps that bring the domains' expected tokens to their shares.

    The overall total stays as it is, or becomes the largest at which no domain needs more
    than ``most`` times what it has.  A domain whose share is below its entry in ``limits``
    keeps that share, and the others divide the rest.  Each gradient is scaled by the inverse of how the
    totals answer to it, so that a handful of passes suffices.  The fit ends when all totals
    are close enough, or when a step no longer brings them closer (rates at their limits).
    """
    totals, response = domain_totals(rows, [], len(shares), most)
    overall = totals.sum()
    if not overall:
        return []
    wanted = np.asarray(shares, dtype=float) / sum(shares)
    if limits is not None and (low := totals < np.asarray(limits) * overall).any():
        wanted[~low] *= totals[~low].sum() / overall / (wanted[~low].sum() or 1)
        wanted[low] = totals[low] / overall
    target = wanted * min([overall, *(most * p / w for p, w in zip(totals, wanted) if w > 0 and p > 0)])
    steps: list[np.ndarray] = []
    gap = np.linalg.norm(totals - target)
    while len(steps) < STEPS and np.abs(totals - target).max() > CLOSE_ENOUGH * overall:
        step = np.linalg.lstsq(response, totals - target, rcond=1e-9)[0]
        totals, response = domain_totals(rows, [*steps, step], len(shares), most)
        if np.linalg.norm(totals - target) > 0.99 * gap:
            break
        gap = np.linalg.norm(totals - target)
        steps.append(step)
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], most: float = 4.0,
                 training: int = TRAINING_DOCUMENTS, at_most: Collection[str] = ()) -> DataFrame:
    """``doc_id, n_tokens, posteriors, rate, copies`` for every document.

    ``labelled`` has ``doc_id, domain``; labels outside ``shares`` are not used.  ``copies``
    rounds the rate up or down by the hash of the id, so that it is right on average and the
    same in every run.  Texts without words have no tokens and follow their domain's rate.
    For domains in ``at_most`` the share is an upper limit: one that holds less stays as it is,
    and so does one that no labelled text belongs to.
    """
    domains = sorted(shares)
    rows = labelled_texts(docs, labelled.where(F.col("domain").isin(domains)), "domain", training)
    classifier = fit_domains([r[1] for r in rows], [r[2] for r in rows], domains)
    known = cut_lineage(token_posteriors(docs, classifier))
    labels = {r[2] for r in rows}
    limits = [(shares[d] / sum(shares.values()) if d in labels else 1.0) if d in at_most else 0.0 for d in domains]
    steps = fit_rates(known, [shares[d] for d in domains], most, limits)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = rates_after(steps, _matrix(batch.column(2), len(domains)), most)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], names=[*batch.schema.names, "rate"])

    rated = known.mapInArrow(rate, "doc_id long, n_tokens long, posteriors array<double>, rate double")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    names = F.array(*map(F.lit, domains))
    return rated.select("doc_id", "n_tokens", F.map_from_arrays(names, "posteriors").alias("posteriors"), "rate",
                        F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def label_domain() -> Column:
    """The domain that a row of the ``labels`` table names: junk before toxic before clean."""
    return F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring the whole ``documents`` table to the target shares of clean, toxic and junk text."""
    labelled = read_table(spark, tables_dir, "labels").select("doc_id", label_domain().alias("domain"))
    return mixing_rates(read_table(spark, tables_dir, "documents"), labelled, TARGET_SHARES)
