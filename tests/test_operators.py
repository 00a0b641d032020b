"""Joins, orderings, classifiers and synthesis checked against brute force and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from quakelens.operators import rounds
from quakelens.operators.cluster import kmeans_model, kmeans_starts, mixture_model
from quakelens.operators.features import sample_covariances
from quakelens.operators.timeline import asof_join
from quakelens.plans.synthetic import synthesize


def _brute_knn(q, t, k):
    out = {}
    for qi, qv in q.items():
        d = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(qv, tv))), ti) for ti, tv in t.items())
        out[qi] = [ti for _, ti in d[:k]]
    return out


def _brute_knn_filtered(q, t, k, eligible):
    out = {}
    for qi, qv in q.items():
        d = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(qv, tv))), ti) for ti, tv in t.items()
                   if eligible(qi, ti))
        out[qi] = [ti for _, ti in d[:k]]
    return out


def test_asof_join_backward_and_nearest(spark):
    left = spark.createDataFrame([(1, 5.0), (2, 0.5), (3, 10.0), (4, 7.5)], "k long, t double")
    right = spark.createDataFrame([(10, 1.0, 0.1), (11, 5.0, 0.2), (12, 5.0, 0.3), (13, 7.0, 0.4), (14, 8.0, 0.5)],
                                  "rid long, rt double, v double")
    back = {r["k"]: r for r in asof_join(left, right, "t", "rt", "rid", ["v"], partitions=3).collect()}
    assert back[1]["rid"] == 11          # equal times: the smaller id
    assert back[2]["rid"] is None and back[2]["v"] is None
    assert back[3]["rid"] == 14 and back[4]["rid"] == 13
    near = {r["k"]: r for r in asof_join(left, right, "t", "rt", "rid", ["v"], direction="nearest",
                                         partitions=3).collect()}
    assert near[2]["rid"] == 10          # only a later reading
    assert near[4]["rid"] == 13          # 7.0 and 8.0 are equally close: the earlier one


def _classes(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for c, centre in enumerate([(0, 0, 0, 0), (4, 1, 0, 2), (0, 5, 3, 1)]):
        x = rng.normal(centre, [1.0, 2.0, 0.5, 1.5], size=(n, 4))
        rows += [(len(rows) + i, *map(float, v), c) for i, v in enumerate(x)]
    return rows, spark.createDataFrame(rows, "archived_record_number long, a double, b double, c double, "
                                             "d double, regime int")


def test_synthetic_rows_are_reproducible_and_faithful(spark):
    moments = {"a": (10.0, 2.0), "b": (-3.0, 0.5), "c": (100.0, 30.0)}
    n = 20_000
    one = synthesize(spark, moments, n, seed=9)
    two = synthesize(spark, moments, n, seed=9).repartition(5)
    assert sorted(one.collect()) == sorted(two.collect())
    pdf = one.toPandas()
    for col, (mean, sd) in moments.items():
        assert abs(pdf[col].mean() - mean) <= 4 * sd / math.sqrt(n)
        assert abs(pdf[col].std() / sd - 1) <= 0.05
    corr = pdf[["a", "b", "c"]].corr().to_numpy()
    assert np.abs(corr[np.triu_indices(3, 1)]).max() <= 4 / math.sqrt(n)
    clamped = synthesize(spark, moments, 2000, seed=9, clamp=True)
    assert clamped.where("b < 0").count() == 0


def test_rounds_over_blocks_give_the_fits_of_mllib(spark):
    """Three made-up clouds, one of them flat: every k of a sweep ends where MLlib's own fit ends, with one job per round."""
    random = np.random.default_rng(3)
    points = np.vstack([random.normal(c, s, size=(1500, 3)) for c, s in ((0, 1), (6, 2), ([3, -9, 4], [1, 3, 1e-9]))])
    vectors = spark.createDataFrame([(DenseVector(p),) for p in points], ["features"]).coalesce(2).persist()
    with rounds.feature_blocks(vectors) as blocks:
        starts, mixtures = {}, {}
        for k in (2, 3, 4):
            starts[k] = np.array(KMeans(k=k, seed=1, maxIter=0).fit(vectors).clusterCenters())
            m = GaussianMixture(k=k, seed=1, maxIter=0).fit(vectors)
            mixtures[k] = rounds.Mixture(np.array(m.weights), *[np.array([getattr(g, part).toArray() for g in m.gaussians]) for part in ("mean", "cov")])
        centres = rounds.kmeans_rounds(blocks, starts, 20, 1e-4)
        fitted = rounds.mixture_rounds(blocks, mixtures, 12, 0.01)
    for k in (2, 3, 4):
        assert np.allclose(centres[k], KMeans(k=k, seed=1, maxIter=20, tol=1e-4).fit(vectors).clusterCenters(), atol=1e-9)
        assert np.array_equal(kmeans_model(spark, centres[k]).clusterCenters(), centres[k])
        own = GaussianMixture(k=k, seed=1, maxIter=12, tol=0.01).fit(vectors)
        assert np.allclose(fitted[k].weights, own.weights, atol=1e-6)
        model = mixture_model(spark, fitted[k])
        assert np.allclose([g.mean.toArray() for g in model.gaussians], [g.mean.toArray() for g in own.gaussians], atol=1e-5)
        assert np.allclose([g.cov.toArray() for g in model.gaussians], [g.cov.toArray() for g in own.gaussians], atol=1e-5)
    vectors.unpersist()


def test_sample_covariances_far_from_zero(spark):
    """Made-up rows in several partitions, one column far from zero and one of equal values, which has no spread at all."""
    random = np.random.default_rng(8)
    points = np.column_stack([random.normal(1e8, 1, 5000), random.normal(size=5000), np.full(5000, 0.1)])
    df = spark.createDataFrame(points.tolist(), "a double, b double, c double").repartition(3)
    found = sample_covariances(df, ["a", "b", "c"])
    assert np.allclose(found[:2, :2], np.cov(points[:, :2].T), rtol=1e-6, atol=1e-9) and not found[2].any()
    assert not sample_covariances(df.limit(1), ["a", "b"]).any() and not sample_covariances(df.where("a < 0"), ["a", "b"]).any()


def test_starts_of_a_sweep_unpack_the_rows_once(spark):
    """Every k gets the centres MLlib draws for it, and all of them together compute the feature rows a single time."""
    random = np.random.default_rng(5)
    points = [(i, [float(v) for v in p]) for i, p in enumerate(random.normal(size=(900, 2)) + random.integers(0, 5, (900, 1)) * 9)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def read(values):
        reads.add(1)
        return values

    rows = spark.createDataFrame(points, "id int, point array<double>").coalesce(3)
    starts = kmeans_starts(rows.select(array_to_vector(read("point")).alias("features")), [2, 4, 6], seed=7)
    assert reads.value == len(points)
    vectors = rows.select(array_to_vector("point").alias("features"))
    for k in (2, 4, 6):
        own = KMeans(k=k, seed=7, maxIter=0, initSteps=2).fit(vectors).clusterCenters()
        assert np.array_equal(starts[k], own)


def test_costs_of_every_k_are_exact_for_ties_and_far_origins(spark):
    points = np.array([[1e6, 0.0], [1e6 + 2, 0.0], [1e6 + 1, 0.0], [1e6 + 2, 3.0]])
    centres = {1: np.array([[1e6 + 1, 0.0]]), 2: points[:2], 4: points}
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>").coalesce(2)
    assert rounds.centre_costs(rows, centres) == {1: 12.0, 2: 10.0, 4: 0.0}
    mark = rounds.nearest_centres({2: points[:2]})
    assert mark(points.T)[0].tolist() == [[1, 0, 1, 0], [0, 1, 0, 1]]  # the row between both belongs to the first


def test_a_round_starts_one_task_per_core(spark):
    """A fit takes up to a hundred rounds, so tasks beyond the cores would cost more than their sums."""
    cores = spark.sparkContext.defaultParallelism
    vectors = spark.range(0, 40 * cores, 1, 8 * cores).select(array_to_vector(F.array(F.col("id").cast("double"))).alias("features"))
    with rounds.feature_blocks(vectors) as blocks:
        assert blocks.getNumPartitions() == cores
        assert rounds.block_sums(blocks, lambda x: x.sum(axis=1)) == [sum(range(40 * cores))]
