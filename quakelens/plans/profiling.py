"""Profiling jobs over the event summary: describe, quantiles, missing values,
validity, correlations and activity over the mission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.functions.columns import finite_or_null, pearson, to_nanometres
from quakelens.operators import profile
from quakelens.operators.clean import validity_flags
from quakelens.plans.common import clean, records, summary
from quakelens.plans.sqlparts import CLEAN_CTE, RECORDS_CTE, describe_union, finite
from quakelens.schema import KEY, MEASURED_COLUMNS, MODEL_COLUMNS, SUMMARY_COLUMNS
from quakelens.session import saved_table


def clean_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records usable by the models: one per record, eight finite double model values."""
    return clean(spark, tables_dir)


def summary_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every measured column."""
    return profile.describe(records(spark, tables_dir), MEASURED_COLUMNS)


def summary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """summary_describe plus exact, linearly interpolated quartiles."""
    # Read in several passes: de-duplicated and saved once.
    return profile.describe(saved_table(records(spark, tables_dir)), MEASURED_COLUMNS, quartiles=True)


def approximate_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every measured column from a bounded-memory sketch, exact counts."""
    return profile.approximate_quartiles(records(spark, tables_dir), MEASURED_COLUMNS, accuracy)


def column_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each model column over clean records."""
    return profile.column_moments(clean(spark, tables_dir), MODEL_COLUMNS)


def missing_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN and infinities of every column, per distinct record."""
    return profile.missing_counts(records(spark, tables_dir), SUMMARY_COLUMNS)


def validity_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record flagged against the archive's validity rules."""
    recs = records(spark, tables_dir)
    bounds = summary(spark, tables_dir).agg(F.min("data_acquisition_sol").alias("lo"), F.max("data_acquisition_sol").alias("hi")).first()
    return validity_flags(recs, bounds["lo"], bounds["hi"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of model columns over clean records."""
    return profile.correlation_matrix(clean(spark, tables_dir), MODEL_COLUMNS)


def correlation_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model-column correlation graded strong / weak / none and direct / inverse."""
    return profile.correlation_bands(correlation_matrix(spark, tables_dir))


def correlated_column_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Model columns split into groups: connected where |r| >= threshold."""
    pairs = correlation_matrix(spark, tables_dir).where(F.abs(F.col("r")) >= threshold).collect()
    rows = profile.connected_groups(MODEL_COLUMNS, [(p["a"], p["b"]) for p in pairs])
    return spark.createDataFrame(rows, "column string, position int, group_id int, group_size int")


def sol_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sol: records, mean and peak RMS, and mean finite wind speed.

    A grouped aggregate with map-side combine, so a very active sol costs one
    partial row per task rather than all of its records in one task.
    """
    wind = finite_or_null("windspeed")
    return records(spark, tables_dir).groupBy(F.col("data_acquisition_sol").alias("sol")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("rms_x_axis_x100").cast("double")).alias("mean_rms_x_axis_x100"),
        F.max("rms_x_axis_x100").cast("int").alias("max_rms_x_axis_x100"),
        F.count(wind).alias("wind_values"),
        F.avg(wind).alias("mean_windspeed"),
    )


def wind_noise_correlation_by_sol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sol, Pearson r of RMS and wind speed over clean records (null below 3)."""
    rows = clean(spark, tables_dir, extra=["data_acquisition_sol"])
    agg = rows.groupBy(F.col("data_acquisition_sol").alias("sol")).agg(
        F.count(F.lit(1)).alias("n"), pearson("rms_x_axis_x100", "windspeed").alias("r"))
    return agg.select("sol", "n", F.when(F.col("n") >= 3, F.col("r")).alias("r"))


def ground_motion_nanometres(spark: SparkSession, tables_dir: str, per_unit: float = 2.0) -> DataFrame:
    """RMS amplitudes of each record as approximate ground motion in nanometres."""
    return records(spark, tables_dir).select(
        KEY,
        *[to_nanometres(f"rms_{a}_axis_x100", per_unit).alias(f"rms_{a}_nm") for a in "xyz"],
    )



# Reference SQL (DuckDB) stating what the jobs above return.

CLEAN_RECORDS_SQL = f"""WITH {CLEAN_CTE}
SELECT archived_record_number, {", ".join(MODEL_COLUMNS)} FROM clean"""

DESCRIBE_SQL = f"""WITH {RECORDS_CTE}
{describe_union("records")}"""

QUARTILES_SQL = f"""WITH {RECORDS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({finite(c)}) AS count, avg({finite(c)}) AS mean, "
    f"stddev_samp({finite(c)}) AS stddev, min({finite(c)}) AS min, quantile_cont({finite(c)}, 0.25) AS q25, "
    f"quantile_cont({finite(c)}, 0.5) AS q50, quantile_cont({finite(c)}, 0.75) AS q75, max({finite(c)}) AS max "
    f"FROM records" for c in MEASURED_COLUMNS)

MOMENTS_SQL = f"""WITH {CLEAN_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev "
    f"FROM clean" for i, c in enumerate(MODEL_COLUMNS))

MISSING_SQL = f"""WITH {RECORDS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS records, count_if({c} IS NULL) AS nulls, "
    f"count_if(isnan(CAST({c} AS DOUBLE))) AS nans, count_if(isinf(CAST({c} AS DOUBLE))) AS infinities, "
    f"count_if({c} IS NULL) + count_if(isnan(CAST({c} AS DOUBLE))) + count_if(isinf(CAST({c} AS DOUBLE))) AS missing "
    f"FROM records" for c in SUMMARY_COLUMNS)

VALIDITY_SQL = f"""WITH {RECORDS_CTE},
bounds AS (SELECT min(data_acquisition_sol) AS lo, max(data_acquisition_sol) AS hi FROM records),
flags AS (
  SELECT archived_record_number,
         coalesce(wind_seismic_interval > 0, false) AS interval_ok,
         coalesce(data_acquisition_sol <> lo AND data_acquisition_sol <> hi, false) AS inner_sol,
         coalesce(NOT isnan(windspeed) AND windspeed <= 50, false) AS wind_ok,
         coalesce(rms_x_axis_x100 <= 350, false) AS rms_ok
  FROM records, bounds
)
SELECT *, interval_ok AND inner_sol AND wind_ok AS passes FROM flags"""

_PAIRS = [(a, b) for i, a in enumerate(MODEL_COLUMNS) for b in MODEL_COLUMNS[i + 1:]]


def _pearson(a: str, b: str) -> str:
    return (f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END")


CORRELATION_SQL = f"""WITH {CLEAN_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) AS n, {_pearson(a, b)} AS r FROM clean" for a, b in _PAIRS)

CORRELATION_BANDS_SQL = f"""WITH m AS ({CORRELATION_SQL.replace(chr(10), chr(10) + '  ')})
SELECT a, b, r,
       CASE WHEN abs(r) >= 0.5 THEN 'strong' WHEN abs(r) >= 0.3 THEN 'weak' ELSE 'none' END AS strength,
       CASE WHEN r > 0 THEN 'direct' WHEN r < 0 THEN 'inverse' END AS direction
FROM m"""

SOL_ACTIVITY_SQL = f"""WITH {RECORDS_CTE}
SELECT data_acquisition_sol AS sol, count(*) AS records,
       avg(CAST(rms_x_axis_x100 AS DOUBLE)) AS mean_rms_x_axis_x100,
       max(rms_x_axis_x100) AS max_rms_x_axis_x100,
       count({finite("windspeed")}) AS wind_values, avg({finite("windspeed")}) AS mean_windspeed
FROM records GROUP BY data_acquisition_sol"""

WIND_NOISE_BY_SOL_SQL = f"""WITH {CLEAN_CTE}
SELECT data_acquisition_sol AS sol, count(*) AS n,
       CASE WHEN count(*) >= 3 THEN {_pearson("rms_x_axis_x100", "windspeed")} END AS r
FROM clean GROUP BY data_acquisition_sol"""

NANOMETRES_SQL = f"""WITH {RECORDS_CTE}
SELECT archived_record_number,
       CAST(rms_x_axis_x100 AS DOUBLE) / 100 * 2.0 AS rms_x_nm,
       CAST(rms_y_axis_x100 AS DOUBLE) / 100 * 2.0 AS rms_y_nm,
       CAST(rms_z_axis_x100 AS DOUBLE) / 100 * 2.0 AS rms_z_nm
FROM records"""
