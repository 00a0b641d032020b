"""Jobs without a fixed answer, checked by their laws on the smallest tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quakelens.operators.cluster import fit_each, fit_kmeans, fit_kmeans_sweep
from quakelens.operators.features import REGIME_GROUPS, REGIME_INDEPENDENT, fit_grouped_features
from quakelens.plans import  common, models, synthetic, waveforms


def test_regime_overview_laws(spark, small):
    rows = models.regime_overview(spark, small).collect()
    assert len(rows) == 4
    assert sum(r["rows"] for r in rows) == common.clean(spark, small).count()
    flagged = [r for r in rows if r["meaning"] == "Posible sismo"]
    assert len(flagged) == 1
    assert flagged[0]["mean_rms_x_axis_x100"] == max(r["mean_rms_x_axis_x100"] for r in rows)


def test_kmeans_training_writes_models_and_profiles(spark, small, scratch):
    out = models.regime_kmeans_training(spark, small, ks=(3, 4), out_dir=scratch).collect()
    n = common.clean(spark, small).count()
    for k in (3, 4):
        part = [r for r in out if r["k"] == k]
        assert len(part) == k and sum(r["rows"] for r in part) == n
        assert len({r["cost"] for r in part}) == 1
        reloaded = PipelineModel.load(os.path.join(scratch, "models", f"k={k}"))
        scored = reloaded.transform(common.clean(spark, small)).select("prediction", "meaning").distinct().collect()
        assert {r["meaning"] for r in scored} <= {"Posible sismo", "Datos normales"}
    profiles = spark.read.option("header", True).csv(os.path.join(scratch, "profiles"))
    assert profiles.select("k", "cluster").distinct().count() == 7
    # A rerun of one k leaves the other k's profiles in place.
    models.regime_kmeans_training(spark, small, ks=(4,), out_dir=scratch)
    again = spark.read.option("header", True).csv(os.path.join(scratch, "profiles"))
    assert again.where("k = 3").count() == profiles.where("k = 3").count()


def test_kmeans_finds_planted_clusters(spark):
    rng = np.random.default_rng(11)
    centres = [(0, 0), (10, 0), (0, 10)]
    rows = []
    for c in centres:
        for x in rng.normal(c, 0.5, size=(100, 2)):
            rows.append((len(rows), float(x[0]), float(x[1]), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "archived_record_number long, rms_x_axis_x100 double, pressure double, "
                                     "windspeed double, air_temperature double, mean_x_axis_crossings double, "
                                     "mean_y_axis_crossings double, mean_z_axis_crossings double, wind_direction double")
    model = fit_kmeans(df, 3)
    pred = model.transform(df).select("archived_record_number", "prediction").collect()
    groups = {}
    for r in pred:
        groups.setdefault(r["archived_record_number"] // 100, set()).add(r["prediction"])
    assert all(len(v) == 1 for v in groups.values()) and len(set.union(*groups.values())) == 3


def test_sweep_does_not_depend_on_parallel_fits(spark, small):
    rows = common.clean(spark, small)
    one_at_a_time = fit_kmeans_sweep(rows, [3, 4, 5], parallelism=1)
    side_by_side = fit_kmeans_sweep(rows, [3, 4, 5], parallelism=3)
    for k in (3, 4, 5):
        assert np.allclose(one_at_a_time[k].centres(), side_by_side[k].centres(), rtol=1e-12, atol=1e-12)


def test_side_by_side_fits_keep_order_and_pass_on_failures(spark):
    assert list(fit_each(spark, lambda k: k * k, [5, 3, 4], parallelism=3).items()) == [(5, 25), (3, 9), (4, 16)]

    def fit(k):
        if k == 4:
            raise ValueError("no fit for k=4")
        return k

    with pytest.raises(ValueError, match="k=4"):
        fit_each(spark, fit, [3, 4, 5], parallelism=3)


def test_model_save_reload_agrees(spark, small, scratch):
    rows = models.model_save_reload(spark, small, path=os.path.join(scratch, "m")).collect()
    assert rows and all(r["prediction_fitted"] == r["prediction_reloaded"] for r in rows)


def test_cluster_centres_are_means_of_their_records(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        tables = os.path.join(data_root, scale)
        rows = {r["cluster"]: r for r in models.cluster_centres(spark, tables).collect()}
        clean = common.clean(spark, tables)
        assert sum(r["rows"] for r in rows.values()) == clean.count()
        features = fit_grouped_features(clean, REGIME_GROUPS, REGIME_INDEPENDENT).transform(clean, [])
        points = np.array([r["features"] for r in features.collect()])
        centres = np.array([rows[c]["centre"] for c in range(4)])
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([points[nearest == c].mean(axis=0) for c in range(4)])
        assert np.allclose(centres, means, rtol=1e-3, atol=0)


def test_regime_model_is_shared_and_independent_of_the_session(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    fits = []
    try:
        for partitions, scattered in (("8", 1), ("3", 13)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            fits.append(fit_kmeans(common.clean(spark, tables).repartition(scattered), 4).centres())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    centres = models.cluster_centres(spark, tables).orderBy("cluster").collect()
    assert np.allclose(fits[0], fits[1], rtol=1e-9)
    assert np.allclose(fits[0], [r["centre"] for r in centres], rtol=1e-9)
    saved = PipelineModel.load(models.trained_model(spark, tables))
    assert np.allclose(fits[0], saved.stages[-2].clusterCenters(), rtol=1e-9)
    overview = models.regime_overview(spark, tables).orderBy("cluster").collect()
    assert [r["rows"] for r in overview] == [r["rows"] for r in centres]


def test_elbow_sweep_laws(spark, small):
    rows = models.kmeans_elbow_sweep(spark, small, ks=(2, 3, 4)).collect()
    assert len({r["records"] for r in rows}) == 1
    assert all(r["cost"] >= 0 for r in rows)


def test_mixture_probabilities(spark, small, scratch):
    rows = models.regime_mixture_training(spark, small, out_dir=os.path.join(scratch, "gmm")).collect()
    for r in rows:
        assert math.isclose(sum(r["probabilities"]), 1.0, rel_tol=1e-9)
        assert r["component"] == int(np.argmax(r["probabilities"]))
    assert spark.read.json(os.path.join(scratch, "gmm")).count() == len(rows)
    sweep = models.mixture_sweep(spark, small, ks=(3, 4)).collect()
    assert all(math.isfinite(r["log_likelihood"]) for r in sweep)


def test_reclustering_laws(spark, small):
    rows = models.anomalous_cluster_reclustering(spark, small).collect()
    overview = models.regime_overview(spark, small).collect()
    flagged = [r for r in overview if r["meaning"] == "Posible sismo"][0]
    assert len(rows) == flagged["rows"]
    assert len({r["subcluster"] for r in rows if r["is_event"]}) == 1


def test_waveform_csv_roundtrip_is_lossless(spark, small, scratch):
    back = waveforms.waveform_csv_roundtrip(spark, small, out_dir=os.path.join(scratch, "csv"))
    source = waveforms.complete_records(spark, small).where(F.size("samples") == 51).select(back.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, source.collect()))


def test_waveform_statistics_writes_csv_once(spark, small, scratch):
    target = os.path.join(scratch, "stats")
    waveforms.waveform_statistics(spark, small, out_dir=target)
    assert spark.read.option("header", True).csv(target).count() > 0
    with pytest.raises(Exception):
        waveforms.waveform_statistics(spark, small, out_dir=target)


def test_label_agreement_laws(spark, small, monkeypatch):
    scans = []
    for name in ("clean", "summary"):
        read = getattr(models, name)
        monkeypatch.setattr(models, name, lambda *a, read=read, **kw: scans.append(a) or read(*a, **kw))
    rows = models.regime_label_agreement(spark, small).collect()
    assert len(scans) == 1  # both fits and the labelled records share one pass of cleaning
    regimes = {r["regime"]: r["count"] for r in common.labelled_clean(spark, small).groupBy("regime").count().collect()}
    for model in ("kmeans", "mixture"):
        part = [r for r in rows if r["model"] == model]
        for regime, n in regimes.items():
            assert sum(r["records"] for r in part if r["regime"] == regime) == n
        for cluster in {r["cluster"] for r in part}:
            assert math.isclose(sum(r["share"] for r in part if r["cluster"] == cluster), 1.0)
        assert max(regimes.values()) / sum(regimes.values()) <= part[0]["purity"] <= 1


def test_real_vs_synthetic(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for r in synthetic.real_vs_synthetic_comparison(spark, tables).collect():
        assert r["synthetic_count"] == r["real_count"]
        assert abs(r["synthetic_mean"] - r["real_mean"]) <= 4 * r["real_stddev"] / math.sqrt(r["real_count"])
        assert abs(r["synthetic_stddev"] / r["real_stddev"] - 1) <= 0.05
