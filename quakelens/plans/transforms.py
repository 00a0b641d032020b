"""Feature jobs: the three scalings, the group components and their loadings,
and the regime model's six-value feature vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.operators.features import (
    REGIME_GROUPS,
    REGIME_INDEPENDENT,
    apply_scaling,
    fit_grouped_features,
    fit_scaling,
)
from quakelens.plans.common import clean, saved_clean
from quakelens.plans.regimes import FEATURES_CTE
from quakelens.plans.sqlparts import CLEAN_CTE
from quakelens.schema import KEY, MODEL_COLUMNS


def _scaled(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    rows = clean(spark, tables_dir)
    return apply_scaling(rows, fit_scaling(rows, MODEL_COLUMNS, method), method)


def scale_without_centring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model column divided by its sample deviation over clean records (0 if constant)."""
    return _scaled(spark, tables_dir, "std")


def zscore_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model column centred and divided by its population deviation (0 if constant)."""
    return _scaled(spark, tables_dir, "zscore")


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model column rescaled to [0, 1] over clean records (0.5 if constant)."""
    return _scaled(spark, tables_dir, "minmax")


def _grouped(spark: SparkSession, tables_dir: str):
    rows = clean(spark, tables_dir)
    return rows, fit_grouped_features(rows, REGIME_GROUPS, REGIME_INDEPENDENT)


def first_principal_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both correlated pairs reduced to their first principal component."""
    rows, features = _grouped(spark, tables_dir)
    cols = features.feature_columns()[: len(REGIME_GROUPS)]
    return rows.select(KEY, *cols)


def principal_component_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings and explained variance share of each group's first component."""
    _, features = _grouped(spark, tables_dir)
    out = []
    for g in features.groups:
        name = g.name.removeprefix("pc_")
        for c, w in zip(g.columns, features.loadings[g.name]):
            out.append((name, c, float(w), float(features.explained[g.name])))
    return spark.createDataFrame(out, "group_name string, column string, loading double, explained double")


def grouped_feature_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regime model's six-value feature vector of each clean record."""
    rows, features = _grouped(spark, tables_dir)
    return features.transform(rows, [KEY]).select(KEY, F.col("features").cast("array<double>"))


def centred_feature_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six centred features per clean record: the independent columns, then a component per correlated pair."""
    rows = saved_clean(spark, tables_dir)
    scaled = apply_scaling(rows, fit_scaling(rows, MODEL_COLUMNS, "zscore"), "zscore")
    fitted = fit_grouped_features(scaled, REGIME_GROUPS, REGIME_INDEPENDENT)
    components = [sum(F.col(c) * F.lit(w) for c, w in zip(g.columns, fitted.loadings[g.name])) for g in REGIME_GROUPS]
    return scaled.select(KEY, F.array(*REGIME_INDEPENDENT, *components).alias("features"))


# Reference SQL (DuckDB) stating what the jobs above return.

def _scaled_sql(stats: str, expr: str) -> str:
    cols = ", ".join(expr.format(c=c) for c in MODEL_COLUMNS)
    return f"""WITH {CLEAN_CTE},
stats AS (SELECT {", ".join(stats.format(c=c) for c in MODEL_COLUMNS)} FROM clean)
SELECT archived_record_number, {cols} FROM clean, stats"""


SAMPLE_SCALED_SQL = _scaled_sql("stddev_samp({c}) AS s_{c}",
                                "CASE WHEN s_{c} > 0 THEN {c} / s_{c} ELSE 0.0 END AS {c}")

ZSCORE_SQL = _scaled_sql("avg({c}) AS m_{c}, stddev_pop({c}) AS p_{c}",
                         "CASE WHEN p_{c} > 0 THEN ({c} - m_{c}) / p_{c} ELSE 0.0 END AS {c}")

MINMAX_SQL = _scaled_sql("min({c}) AS lo_{c}, max({c}) AS hi_{c}",
                         "CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) ELSE 0.5 END AS {c}")

FIRST_COMPONENTS_SQL = f"""WITH {FEATURES_CTE}
SELECT archived_record_number, f1 AS pc_seismic_wind, f2 AS pc_pressure_temperature FROM features"""

# For two scaled columns the axis is (1, sign r) / sqrt 2 and the explained
# share (1 + |r|) / 2.
LOADINGS_SQL = f"""WITH {CLEAN_CTE},
r AS (SELECT corr(rms_x_axis_x100, windspeed) AS r1, corr(pressure, air_temperature) AS r2 FROM clean)
SELECT 'seismic_wind' AS group_name, 'rms_x_axis_x100' AS "column", sqrt(0.5) AS loading, (1 + abs(r1)) / 2 AS explained FROM r
UNION ALL SELECT 'seismic_wind', 'windspeed', sign(r1) * sqrt(0.5), (1 + abs(r1)) / 2 FROM r
UNION ALL SELECT 'pressure_temperature', 'pressure', sqrt(0.5), (1 + abs(r2)) / 2 FROM r
UNION ALL SELECT 'pressure_temperature', 'air_temperature', sign(r2) * sqrt(0.5), (1 + abs(r2)) / 2 FROM r"""

GROUPED_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT archived_record_number, [f1, f2, f3, f4, f5, f6] AS features FROM features"""

CENTRED_FEATURES_SQL = f"""WITH z AS ({ZSCORE_SQL}),
r AS (SELECT sign(corr(rms_x_axis_x100, windspeed)) AS r1, sign(corr(pressure, air_temperature)) AS r2 FROM z)
SELECT archived_record_number, [mean_x_axis_crossings, mean_y_axis_crossings, mean_z_axis_crossings, wind_direction,
  (rms_x_axis_x100 + r1 * windspeed) * sqrt(0.5), (pressure + r2 * air_temperature) * sqrt(0.5)] AS features FROM z, r"""
