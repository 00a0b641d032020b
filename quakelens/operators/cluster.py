"""Regime models: k-means and Gaussian mixtures on grouped features.

A regime model is one MLlib ``PipelineModel``: the fitted grouped-feature
stage (a ``SQLTransformer`` holding the deviations and axes as literals), a
``VectorAssembler`` and the fitted clustering.  It saves and reloads as one
unit and scores batch and streaming DataFrames alike.

Costs, nearest centres and mixture likelihoods are computed from the fitted
parameters as column expressions: one pass, in generated code, with no
dependence on training summaries that a saved model does not keep.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.mllib.common import _py2java as _py2java_mllib
from pyspark.mllib.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from quakelens.operators.features import (
    REGIME_GROUPS,
    REGIME_INDEPENDENT,
    FeatureGroup,
    GroupedFeatures,
    fit_grouped_features,
)
from quakelens.operators.rounds import Mixture, centre_costs, centre_means, feature_blocks, kmeans_rounds, mixture_rounds
from quakelens.schema import KEY
from quakelens.session import persisted

log = logging.getLogger(__name__)

# A fixed seed, so that refits of the same data start from the same centres.
DEFAULT_SEED = 42


@dataclass
class RegimeModel:
    """A fitted regime model and the feature transform inside it."""
    pipeline: PipelineModel
    features: GroupedFeatures

    @property
    def clustering(self):
        return self.pipeline.stages[-1]

    def centres(self) -> list[list[float]]:
        return [[float(x) for x in c] for c in self.clustering.clusterCenters()]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


# Layout of the rows an iterative fit reads: small tables get up to this many
# partitions of at least MIN_ROWS, large ones partitions of at most MAX_ROWS.
SPREAD_PARTITIONS = 64
MIN_ROWS = 16_384
MAX_ROWS = 1_000_000

# A fit that need not settle ends after so many rounds, or once no centre moves further than this.
MAX_ITER = 20
TOLERANCE = 1e-4

# Passes in which a parallel k-means++ start draws its candidates.
INIT_STEPS = 2

# A fit that has to settle starts from one on so many sampled rows; a few random starts are tried on the first of them.
SAMPLED_ROWS = 200_000
START_ROWS = 10_000
SAMPLE_STARTS = 8
SAMPLE_ROUNDS = 500
# Rounds over all rows that follow at most; a handful is usual.
ROUNDS = 20

# A fit is settled when every centre is the mean of its rows within this relative gap.
SETTLED_GAP = 1e-3

# The number of regimes whose model other jobs share, so its fit must settle.
SHARED_K = 4

# Fits of a sweep submitted at once: each fit is a chain of small jobs, so a few
# running side by side keep the executors busy between one fit's iterations.
DEFAULT_SWEEP_PARALLELISM = 4


def fit_each(spark: SparkSession, fit: Callable[[int], object], ks: Sequence[int],
             parallelism: int | None = None) -> dict:
    """``{k: fit(k)}``, running up to ``parallelism`` fits at a time.

    Fits are submitted from separate threads, as MLlib's cross-validator does
    with its ``parallelism`` setting; each fit is deterministic for its seed,
    so results do not depend on how they overlap.
    """
    ks = list(ks)
    workers = min(parallelism or DEFAULT_SWEEP_PARALLELISM, len(ks))
    if workers <= 1:
        return {k: fit(k) for k in ks}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        # The session's job properties and tags follow each fit into its thread.
        target = inheritable_thread_target(spark)(fit)
        futures = {k: pool.submit(target, k) for k in ks}
        return {k: futures[k].result() for k in ks}


@contextmanager
def iteration_rows(vectors: DataFrame, key: str = KEY) -> Iterator[DataFrame]:
    """``features`` rows persisted for an iterative fit, laid out by the data alone.

    A random start draws rows by partition and position, so the same data must
    always lie the same way for refits to agree: rows are hashed on their key
    into a partition count that follows from the row count, and sorted by key
    inside each partition.  Neither the cluster's size nor its shuffle settings
    matter.  The shuffle carries the key and a few doubles per row.
    """
    n = vectors.count()
    parts = max(min(-(-n // MIN_ROWS), SPREAD_PARTITIONS), -(-n // MAX_ROWS), 1)
    laid_out = vectors.select(key, "features").repartition(parts, key).sortWithinPartitions(key)
    with persisted(laid_out.select("features")) as rows:
        yield rows


def kmeans_estimator(k: int, seed: int = DEFAULT_SEED, max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                     init_steps: int = INIT_STEPS) -> KMeans:
    """Euclidean k-means with a parallel k-means++ start."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", initSteps=init_steps,
                  featuresCol="features", predictionCol="prediction")


def feature_vectors(df: DataFrame, features: GroupedFeatures) -> DataFrame:
    """The input plus ``features`` as an MLlib vector (no model stage fitted yet)."""
    stages = features.stages()
    out = df
    for s in stages:
        out = s.transform(out)
    return out


def fit_kmeans_sweep(clean: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED,
                     groups: Sequence[FeatureGroup] = REGIME_GROUPS,
                     independent: Sequence[str] = REGIME_INDEPENDENT,
                     parallelism: int | None = None, settle: Collection[int] = (SHARED_K,)) -> dict[int, RegimeModel]:
    """Fit the grouped features once, then one k-means model per k.

    The feature rows are persisted for the sweep (memory, spilling to disk) so
    each fit iterates over them instead of re-reading and de-duplicating the
    input; they are released when the sweep ends.  Up to ``parallelism`` fits
    run at a time over the same persisted rows.  A k in ``settle`` is fitted
    until its centres rest (see ``fit_settled``), the others for 20 iterations.
    """
    features = fit_grouped_features(clean, groups, independent)
    with iteration_rows(feature_vectors(clean, features)) as vectors, feature_blocks(vectors) as blocks:
        spark = vectors.sparkSession
        # MLlib draws the starts; the rounds over all rows then serve every k at once.
        starts = kmeans_starts(vectors, [k for k in ks if k not in settle], seed, parallelism)
        once = kmeans_rounds(blocks, starts, MAX_ITER, TOLERANCE)
        fitted = {k: fit_settled(vectors, blocks, k, seed) if k in settle else kmeans_model(spark, once[k]) for k in ks}
    return {k: RegimeModel(PipelineModel(stages=[*features.stages(), m]), features) for k, m in fitted.items()}


def kmeans_starts(vectors: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED,
                  parallelism: int | None = None) -> dict[int, np.ndarray]:
    """For each k, the centres that MLlib's parallel k-means++ draws from all rows.

    Each k reads the rows several times, so they are kept as the vectors MLlib
    works on: unpacking them from the table again costs far more than the draws.
    """
    if not ks:
        return {}
    sc = vectors.sparkSession.sparkContext
    spark = sc._jvm.org.apache.spark
    rows = spark.ml.util.DatasetUtils.columnToOldVector(vectors._jdf, "features")
    rows.persist(sc._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK_DESER))

    def start(k: int) -> np.ndarray:
        drawn = spark.mllib.clustering.KMeans().setK(k).setSeed(seed).setInitializationSteps(INIT_STEPS).setMaxIterations(0).run(rows)
        return np.array([list(c.toArray()) for c in drawn.clusterCenters()])

    try:
        rows.count()  # unpacked once, before several draws ask for them side by side
        return fit_each(vectors.sparkSession, start, ks, parallelism)
    finally:
        rows.unpersist(False)


def fit_settled(vectors: DataFrame, blocks: RDD[np.ndarray], k: int, seed: int = DEFAULT_SEED) -> KMeansModel:
    """A k-means fit whose centres are the means of their rows within ``SETTLED_GAP``.

    The centres settle on a bounded sample first, on the driver, and then take
    a few rounds over all rows, each one a small aggregate.  When they still
    move after ``ROUNDS`` rounds, the fit is returned with a warning.
    """
    rows = vectors.count()
    few = vectors if rows <= SAMPLED_ROWS else vectors.sample(SAMPLED_ROWS / rows, seed=seed)
    values = few.select(vector_to_array("features").alias("features")).toArrow().column("features").combine_chunks()
    sample = values.flatten().to_numpy().reshape(len(values), -1)
    centres = settled_centres(sample, k, seed)
    gap = math.inf
    for _ in range(ROUNDS):
        means = centre_means(blocks, {k: centres})[k]
        gap = float((np.abs(means - centres) / np.maximum(np.abs(means), np.finfo(float).tiny)).max())
        if gap <= SETTLED_GAP:
            break
        centres = means
    else:
        log.warning("k=%d did not settle: a centre is still %.1e away from its mean", k, gap)
    # As many rows as clusters: every row becomes a centre.
    points = vectors.sparkSession.createDataFrame([(DenseVector(c),) for c in centres], vectors.schema).coalesce(1)
    return kmeans_estimator(max(len(centres), 2), seed).setInitMode("random").fit(points)


def kmeans_model(spark: SparkSession, centres: np.ndarray) -> KMeansModel:
    """The MLlib model with these centres in their order, to score and save with."""
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm.org.apache.spark
    parent = jvm.mllib.clustering.KMeansModel(_py2java_mllib(sc, [Vectors.dense(c) for c in centres]))
    model = KMeansModel(jvm.ml.clustering.KMeansModel(f"KMeans_{uuid.uuid4().hex[:12]}", parent))
    return model._set(k=max(len(centres), 2), featuresCol="features", predictionCol="prediction")


def settled_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """A k-means fit in memory, run until no point changes its cluster, from the cheapest of several starts."""
    random = np.random.default_rng(seed)
    points = points[np.lexsort(points.T)]  # the result must not depend on the order of rows
    few = points[random.permutation(len(points))[:START_ROWS]]
    fits = []
    for _ in range(SAMPLE_STARTS):
        centres = few[[random.integers(len(few))]]
        nearest = ((few - centres[0]) ** 2).sum(axis=1)
        while len(centres) < k and nearest.max() > 0:  # further centres are drawn by squared distance
            new = few[random.choice(len(few), p=nearest / nearest.sum())]
            centres, nearest = np.vstack([centres, new]), np.minimum(nearest, ((few - new) ** 2).sum(axis=1))
        fits.append(_settle(few, centres))
    return _settle(points, min(fits, key=lambda fit: fit[0])[1])[1]


def _settle(points: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """The cost and the centres once no point changes its cluster."""
    own = None
    for _ in range(SAMPLE_ROUNDS):
        distance = (centres**2).sum(axis=1) - 2 * points @ centres.T  # less the points' own lengths
        before, own = own, distance.argmin(axis=1)
        if before is not None and (own == before).all():
            break
        size = np.bincount(own, minlength=len(centres))
        sums = np.column_stack([np.bincount(own, column, len(centres)) for column in points.T])
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return float(distance.min(axis=1).sum()), centres


def fit_kmeans(clean: DataFrame, k: int = SHARED_K,
               groups: Sequence[FeatureGroup] = REGIME_GROUPS,
               independent: Sequence[str] = REGIME_INDEPENDENT) -> RegimeModel:
    """One regime model, fitted until its centres rest."""
    return fit_kmeans_sweep(clean, [k], groups=groups, independent=independent, settle=[k])[k]


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(sqdist, cluster)`` of the nearest centre; the smaller id on a tie.

    ``features`` is an ``array<double>`` column.
    """
    cands = []
    for j, c in enumerate(centres):
        total = None
        for i, x in enumerate(c):
            d = features[i] - F.lit(float(x))
            total = d * d if total is None else total + d * d
        cands.append(F.struct(total.alias("sqdist"), F.lit(j).alias("cluster")))
    return F.array_min(F.array(*cands))


def assign(model: RegimeModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (nearest centre) and ``sqdist``."""
    feats = model.features.transform(df, keep)
    best = nearest_centre(F.col("features"), model.centres())
    return feats.select(*keep, "features", best.alias("_b")).select(
        *keep, "features", F.col("_b.cluster").cast("int").alias("prediction"), F.col("_b.sqdist").alias("sqdist"))


def sweep_costs(clean: DataFrame, models: dict[int, RegimeModel]) -> dict[int, float]:
    """Total within-cluster cost of every model in one pass over the features."""
    first = next(iter(models.values()))
    feats = first.features.transform(clean, [])
    return centre_costs(feats, {k: np.array(m.centres()) for k, m in models.items()})


def choose_event(stats: Sequence[dict], id_col: str, signal: str = "mean_signal", wind: str = "mean_wind") -> int:
    """The event group: highest mean signal, then highest signal-to-wind ratio, then smallest id."""
    def ratio(r):
        w = r.get(wind)
        s = r.get(signal)
        if s is None or w is None:
            return -math.inf
        if w == 0:  # signal that no wind explains
            return math.inf
        return s / w

    def key(r):
        s = r.get(signal)
        return (-(s if s is not None else -math.inf), -ratio(r), r[id_col])
    if not stats:
        raise ValueError("no groups to choose an event group from")
    return int(sorted(stats, key=key)[0][id_col])


# ---------------------------------------------------------------- Gaussian mixtures

def fit_mixture_sweep(rows: DataFrame, features: GroupedFeatures, ks: Sequence[int], seed: int = DEFAULT_SEED,
                      max_iter: int = 100, tol: float = 0.01,
                      parallelism: int | None = None) -> dict[int, PipelineModel]:
    """Full-covariance Gaussian mixtures over persisted feature vectors, one per k.

    MLlib draws each k's random start, up to ``parallelism`` at a time; the rounds over all
    rows then serve every k at once.
    """
    with iteration_rows(feature_vectors(rows, features)) as vectors, feature_blocks(vectors) as blocks:
        def start(k: int) -> GaussianMixtureModel:
            return GaussianMixture(k=k, seed=seed, maxIter=0, featuresCol="features").fit(vectors)

        starts = {k: Mixture(np.array(m.weights), np.array([g.mean.toArray() for g in m.gaussians]),
                             np.array([g.cov.toArray() for g in m.gaussians]))
                  for k, m in fit_each(vectors.sparkSession, start, ks, parallelism).items()}
        fitted = mixture_rounds(blocks, starts, max_iter, tol)
        return {k: PipelineModel(stages=[*features.stages(), mixture_model(vectors.sparkSession, m)]) for k, m in fitted.items()}


def mixture_model(spark: SparkSession, mixture: Mixture) -> GaussianMixtureModel:
    """The MLlib model with these parameters, to score and save with."""
    sc, ml = spark.sparkContext, spark.sparkContext._jvm.org.apache.spark.ml
    k, d = mixture.means.shape
    weights = sc._gateway.new_array(sc._jvm.double, k)
    gaussians = sc._gateway.new_array(ml.stat.distribution.MultivariateGaussian, k)
    for j in range(k):
        weights[j] = float(mixture.weights[j])
        gaussians[j] = ml.stat.distribution.MultivariateGaussian(
            _py2java(sc, DenseVector(mixture.means[j])), _py2java(sc, DenseMatrix(d, d, mixture.covariances[j].ravel())))
    model = GaussianMixtureModel(ml.clustering.GaussianMixtureModel(f"GaussianMixture_{uuid.uuid4().hex[:12]}", weights, gaussians))
    return model.setFeaturesCol("features").setPredictionCol("component").setProbabilityCol("probability")


def mixture_log_density(features: Column, mixture) -> Column:
    """log of the fitted mixture density at ``features`` (an ``array<double>``).

    Each component's log density is a quadratic form with the fitted inverse
    covariance as literals; the sum over components uses log-sum-exp.
    """
    weights = list(mixture.weights)
    gaussians = mixture.gaussians
    terms = []
    for w, g in zip(weights, gaussians):
        mu = np.array(g.mean.toArray())
        cov = np.array(g.cov.toArray())
        d = len(mu)
        prec = np.linalg.inv(cov)
        _, logdet = np.linalg.slogdet(cov)
        const = math.log(w) - 0.5 * (d * math.log(2 * math.pi) + logdet)
        centred = [features[i] - F.lit(float(mu[i])) for i in range(d)]
        quad = F.lit(0.0)
        for i in range(d):
            quad = quad + centred[i] * centred[i] * F.lit(float(prec[i, i]))
            for j in range(i + 1, d):
                quad = quad + centred[i] * centred[j] * F.lit(float(2 * prec[i, j]))
        terms.append(F.lit(const) - quad * 0.5)
    top = F.greatest(*terms) if len(terms) > 1 else terms[0]
    total = None
    for t in terms:
        e = F.exp(t - top)
        total = e if total is None else total + e
    return top + F.log(total)


def mixture_log_likelihood(rows: DataFrame, model: PipelineModel, features: GroupedFeatures) -> float:
    feats = features.transform(rows, [])
    return float(feats.agg(F.sum(mixture_log_density(F.col("features"), model.stages[-1]))).first()[0])
