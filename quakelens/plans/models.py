"""Regime model jobs: k-means training and sweeps, the regime overview, saved
model checks, mixtures and re-clustering of the event regime.

The regime model is the grouped-feature k-means: every model column divided
by its sample deviation (not centred), the first principal component of
scaled (RMS, wind) and of scaled (pressure, temperature), then the four
scaled independent columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelens.functions.columns import cluster_meaning
from quakelens.operators import profile
from quakelens.operators.clean import all_finite, clean_records
from quakelens.operators.cluster import (
    SHARED_K,
    RegimeModel,
    assign,
    choose_event,
    fit_kmeans,
    fit_each,
    fit_kmeans_sweep,
    fit_mixture_sweep,
    mixture_log_likelihood,
    nearest_centre,
    sweep_costs,
)
from quakelens.operators.features import MIXTURE_COLUMNS, MIXTURE_GROUPS, MIXTURE_INDEPENDENT, fit_grouped_features
from quakelens.plans.common import clean, saved_clean, summary, with_regime
from quakelens.schema import EVENT_MEANING, KEY, MEASURED_COLUMNS, MODEL_COLUMNS, NORMAL_MEANING, SUMMARY_COLUMNS
from quakelens.session import content_version, cut_lineage, is_complete, job_folder, mark_complete, persisted, source_id
from quakelens.sources.files import write_json, write_partitioned_csv

ORIGINAL_MEANS = ["rms_x_axis_x100", "windspeed", "pressure", "air_temperature"]
_MIXTURE_SCHEMA = f"{KEY} bigint, component int, probabilities array<double>"
_MEANS_SCHEMA = "cluster int, rows bigint, " + ", ".join(f"mean_{c} double" for c in ORIGINAL_MEANS)


def _cluster_means(assigned: DataFrame, cols: Sequence[str] = ORIGINAL_MEANS) -> DataFrame:
    return assigned.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"mean_{c}") for c in cols])


def meaning_stage(event_cluster: int, prediction: str = "prediction") -> SQLTransformer:
    """A pipeline stage that labels the event cluster a possible quake."""
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN `{prediction}` = {int(event_cluster)} THEN '{EVENT_MEANING}' "
        f"ELSE '{NORMAL_MEANING}' END AS meaning FROM __THIS__"))


def with_meaning(model: RegimeModel, event_cluster: int) -> PipelineModel:
    """The regime pipeline plus its meaning stage: one unit to save and score with."""
    return PipelineModel(stages=[*model.pipeline.stages, meaning_stage(event_cluster)])


def _event_cluster(means: DataFrame) -> int:
    """Highest mean RMS; on a tie the smaller cluster id."""
    stats = means.select("cluster", "mean_rms_x_axis_x100").collect()
    return int(sorted(stats, key=lambda r: (-r["mean_rms_x_axis_x100"], r["cluster"]))[0]["cluster"])


def save_scoring_model(spark: SparkSession, model: RegimeModel, event_cluster: int, path: str) -> None:
    """Save a model with its meaning stage, replacing an earlier save; the completion marker comes last."""
    with_meaning(model, event_cluster).write().overwrite().save(path)
    mark_complete(spark, path)


def training_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where training on these tables keeps its models and profiles.

    Every state of the table has a folder of its own: once files are added,
    replaced or rewritten, the next job that needs a model trains a new one.
    """
    table = f"{tables_dir.rstrip('/')}/event_summary.parquet"
    return job_folder(spark, "regime_kmeans", hashlib.sha1(table.encode()).hexdigest()[:12], content_version(spark, table))


def trained_model(spark: SparkSession, tables_dir: str, k: int = SHARED_K, records: DataFrame | None = None) -> str:
    """Path of the model that training saved for ``k``; trains that k first when there is none.

    A save that was cut short has no completion marker and is trained again.
    ``records`` are the persisted ``training_records``, where the caller has them.
    """
    target = training_folder(spark, tables_dir)
    path = f"{target}/models/k={k}"
    if not is_complete(spark, path):
        if records is None:
            regime_kmeans_training(spark, tables_dir, (k,), target)
        else:
            train_regimes(records, (k,), target)
    return path


def score_records(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with the regime and its meaning under a saved model; both are null where a model value is missing."""
    complete = all_finite(MODEL_COLUMNS)
    filled = rows.select(F.struct("*").alias("_row"), complete.alias("_complete"),
                         *[F.when(complete, F.col(c)).otherwise(0.0).alias(c) for c in MODEL_COLUMNS])
    scored = PipelineModel.load(model_path).transform(filled)
    return scored.select("_row.*", F.when(F.col("_complete"), F.col("prediction").cast("int")).alias("prediction"),
                         F.when(F.col("_complete"), F.col("meaning")).alias("meaning"))


def training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records with every column of the event summary."""
    return clean(spark, tables_dir, extra=[c for c in SUMMARY_COLUMNS if c not in MODEL_COLUMNS and c != KEY])


def regime_kmeans_training(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (3, 4, 5, 6, 7),
                           out_dir: str | None = None) -> DataFrame:
    """Fit and save one regime model per k; profile every (k, cluster).

    Writes each k's model as one reloadable pipeline under ``models/k=<k>`` and
    the per-cluster describe tables of all 24 columns as headed CSV
    partitioned by k and cluster (a rerun replaces only the k it writes).
    Returns one row per (k, cluster) with its size, the k's total cost and
    the cluster's means in original units.

    After the fits, one pass assigns every record under every k (the rows are
    exploded per k) and one grouped aggregate profiles all (k, cluster) pairs;
    only that small profile table is gathered.
    """
    target = out_dir or training_folder(spark, tables_dir)
    # The clean records feed the fits and then the profile pass: de-duplicated once.
    with persisted(training_records(spark, tables_dir)) as records:
        return train_regimes(records, ks, target)


def train_regimes(records: DataFrame, ks: Sequence[int], target: str) -> DataFrame:
    """The work of ``regime_kmeans_training`` over persisted ``training_records``, saved under ``target``."""
    spark = records.sparkSession
    models = fit_kmeans_sweep(records, ks)
    features = next(iter(models.values())).features
    feats = features.transform(records, SUMMARY_COLUMNS)
    per_k = F.explode(F.array(*[
        F.struct(F.lit(int(k)).alias("k"), nearest_centre(F.col("features"), m.centres()).alias("best"))
        for k, m in models.items()])).alias("fit")
    long = feats.select(*SUMMARY_COLUMNS, per_k).select(
        *SUMMARY_COLUMNS, F.col("fit.k").alias("k"), F.col("fit.best.cluster").cast("int").alias("cluster"),
        F.col("fit.best.sqdist").alias("sqdist"))
    cols = MEASURED_COLUMNS + [KEY]
    # The squared distances ride along in the same aggregate: count x mean is the cost.
    all_rows = profile.describe(long, cols + ["sqdist"], by=["k", "cluster"]).collect()
    costs: dict[int, float] = {}
    for r in all_rows:
        if r["column"] == "sqdist":
            costs[r["k"]] = costs.get(r["k"], 0.0) + float(r["mean"] or 0.0) * r["count"]
    prof_rows = [r for r in all_rows if r["column"] != "sqdist"]
    prof = spark.createDataFrame(prof_rows, "k int, cluster int, column string, count bigint, mean double, "
                                            "stddev double, min double, max double")
    write_partitioned_csv(prof, f"{target}/profiles", ["k", "cluster"])
    out, events = [], {}
    for k in models:
        stats = {(r["cluster"], r["column"]): r for r in prof_rows if r["k"] == k}
        clusters = sorted({c for c, _ in stats})
        means = {c: stats[(c, "rms_x_axis_x100")]["mean"] for c in clusters}
        events[k] = sorted(clusters, key=lambda c: (-means[c], c))[0]
        for c in clusters:
            out.append((int(k), int(c), int(stats[(c, KEY)]["count"]), costs[k],
                        *[stats[(c, m)]["mean"] for m in ORIGINAL_MEANS]))

    def save(k: int) -> None:
        save_scoring_model(spark, models[k], events[k], f"{target}/models/k={k}")

    # Each save is a few small metadata and parameter writes; the saves overlap.
    fit_each(spark, save, list(models))
    return spark.createDataFrame(out, "k int, cluster int, rows bigint, cost double, " +
                                 ", ".join(f"mean_{c} double" for c in ORIGINAL_MEANS))


def regime_model(spark: SparkSession, tables_dir: str, k: int = 4) -> tuple[DataFrame, RegimeModel]:
    """Clean records and the k-regime model fitted on them.

    The records are saved once: callers read them again after the fit
    (assignment, profiles, a second scoring) and return lazy results.
    """
    rows = saved_clean(spark, tables_dir)
    return rows, fit_kmeans(rows, k)


def regime_overview(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four regimes of clean records: size, mean signals and meaning.

    The regime with the highest mean RMS is the possible quake.
    """
    # The clean records feed the fit and the assignment: de-duplicated once.
    with persisted(clean(spark, tables_dir)) as rows:
        model = fit_kmeans(rows, k)
        # k rows: gathered once, so the flag and the output come from one pass.
        means = spark.createDataFrame(_cluster_means(assign(model, rows, [KEY, *MODEL_COLUMNS])).collect(),
                                      _MEANS_SCHEMA)
    event = _event_cluster(means)
    return means.select(F.col("cluster").cast("int"), "rows", *[f"mean_{c}" for c in ORIGINAL_MEANS],
                        cluster_meaning("cluster", event).alias("meaning"))


def model_save_reload(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit, save (overwriting), reload and score every clean record with both models."""
    rows, model = regime_model(spark, tables_dir, 4)
    target = path or job_folder(spark, "regime_model", source_id(spark, f"{tables_dir.rstrip('/')}/event_summary.parquet"))
    model.pipeline.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    first = model.pipeline.transform(rows).select(KEY, *MODEL_COLUMNS, F.col("prediction").alias("prediction_fitted"))
    both = reloaded.transform(first)
    return both.select(KEY, F.col("prediction_fitted").cast("int"), F.col("prediction").cast("int").alias("prediction_reloaded"))


def cluster_centres(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Centres of the four-regime model in feature space, with sizes and original-unit means."""
    rows, model = regime_model(spark, tables_dir, k)
    assigned = assign(model, rows, [KEY, *MODEL_COLUMNS])
    stats = assigned.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("rms_x_axis_x100").alias("mean_rms_x_axis_x100"),
        F.avg("windspeed").alias("mean_windspeed"))
    centres = spark.createDataFrame([(j, c) for j, c in enumerate(model.centres())], "cluster int, centre array<double>")
    return centres.join(stats, "cluster", "left").select(
        "cluster", "centre", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "mean_rms_x_axis_x100", "mean_windspeed")


def kmeans_elbow_sweep(spark: SparkSession, tables_dir: str, ks: Sequence[int] = tuple(range(2, 13))) -> DataFrame:
    """Clustering cost of the regime model for each k, features computed once."""
    with persisted(clean(spark, tables_dir)) as rows:
        models = fit_kmeans_sweep(rows, ks)
        costs = sweep_costs(rows, models)
        n = rows.count()
    return spark.createDataFrame([(int(k), int(n), float(costs[k])) for k in ks], "k int, records bigint, cost double")


def mixture_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose twelve mixture-preset columns are all finite."""
    return clean_records(summary(spark, tables_dir), MIXTURE_COLUMNS)


def regime_mixture_training(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Four-component mixture on the seven-value preset; each record's likeliest component.

    Writes the assignments with their probabilities as JSON and returns what
    was written, so the scoring runs once; the records feed the fit and the
    scoring, so they are de-duplicated once.
    """
    target = out_dir or job_folder(spark, "regime_mixture", fresh=True)
    with persisted(mixture_rows(spark, tables_dir)) as rows:
        features = fit_grouped_features(rows, MIXTURE_GROUPS, MIXTURE_INDEPENDENT)
        model = fit_mixture_sweep(rows, features, [k])[k]
        scored = model.transform(rows).select(KEY, F.col("component").cast("int"),
                                              vector_to_array("probability").alias("probabilities"))
        write_json(scored, target)
    return spark.read.schema(_MIXTURE_SCHEMA).json(target)


def regime_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far k-means clusters and mixture components match the analysts' regime labels.

    Both models are trained on all their records; the table counts labelled
    clean records per (model, cluster, regime), with each regime's share of
    its cluster and the model's purity: the share of records that carry the
    commonest label of their cluster.
    """
    # Both fits and the labelled records read the same clean records: scanned and de-duplicated once.
    with persisted(training_records(spark, tables_dir)) as records:
        kmeans = PipelineModel.load(trained_model(spark, tables_dir, records=records))
        labelled = cut_lineage(with_regime(spark, tables_dir, records.select(KEY, *MIXTURE_COLUMNS)))
        rows = records.where(all_finite(MIXTURE_COLUMNS))
        features = fit_grouped_features(rows, MIXTURE_GROUPS, MIXTURE_INDEPENDENT)
        mixture = fit_mixture_sweep(rows, features, [SHARED_K])[SHARED_K]
    counts = None
    for name, model, column in (("kmeans", kmeans, "prediction"), ("mixture", mixture, "component")):
        part = model.transform(labelled).groupBy(F.lit(name).alias("model"), F.col(column).cast("int").alias("cluster"),
                                                 "regime").agg(F.count(F.lit(1)).alias("records"))
        counts = part if counts is None else counts.unionByName(part)
    # A handful of rows per model from here on.
    per_cluster = counts.withColumn("_in_cluster", F.sum("records").over(Window.partitionBy("model", "cluster"))) \
        .withColumn("_rank", F.row_number().over(Window.partitionBy("model", "cluster").orderBy(F.desc("records"))))
    whole = Window.partitionBy("model")
    matched = F.sum(F.when(F.col("_rank") == 1, F.col("records"))).over(whole)
    return per_cluster.select("model", "cluster", "regime", "records", (F.col("records") / F.col("_in_cluster")).alias("share"),
                              (matched / F.sum("records").over(whole)).alias("purity"))


def mixture_sweep(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (3, 4, 5, 6, 7)) -> DataFrame:
    """Log-likelihood of a fitted mixture for each number of components."""
    with persisted(mixture_rows(spark, tables_dir)) as rows:
        features = fit_grouped_features(rows, MIXTURE_GROUPS, MIXTURE_INDEPENDENT)
        models = fit_mixture_sweep(rows, features, ks)
        n = rows.count()
        out = [(int(k), int(n), mixture_log_likelihood(rows, models[k], features)) for k in ks]
    return spark.createDataFrame(out, "k int, records bigint, log_likelihood double")


def anomalous_cluster_reclustering(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Re-cluster the high-signal regime on its own scaling and components.

    The sub-regime with the highest mean RMS (then the highest RMS-to-wind
    ratio, then the smaller id) is the possible quake.
    """
    with persisted(clean(spark, tables_dir)) as rows:
        model = fit_kmeans(rows, 4)
        assigned = assign(model, rows, [KEY, *MODEL_COLUMNS])
        event = _event_cluster(_cluster_means(assigned))
        # The event regime's records are saved once: the refit reads them several times.
        inner = cut_lineage(assigned.where(F.col("prediction") == event).select(KEY, *MODEL_COLUMNS))
    sub = fit_kmeans(inner, k)
    sub_assigned = assign(sub, inner, [KEY, *MODEL_COLUMNS])
    stats = sub_assigned.groupBy(F.col("prediction").alias("sub")).agg(
        F.avg("rms_x_axis_x100").alias("mean_signal"), F.avg("windspeed").alias("mean_wind")).collect()
    flagged = choose_event([r.asDict() for r in stats], "sub")
    return sub_assigned.select(KEY, F.lit(event).cast("int").alias("cluster"),
                               F.col("prediction").cast("int").alias("subcluster"),
                               (F.col("prediction") == flagged).alias("is_event"))
