"""Waveform jobs: per-record statistics, moments and zero crossings, the
summary rebuilt from raw products, product alignment, linking to the summary,
nearest weather readings and the archive's CSV product layout.

Per-record statistics are higher-order expressions over each row's sample
array: no shuffle beyond the de-duplication of re-delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.functions.arrays import (
    is_complete,
    row_max,
    row_mean,
    row_median,
    row_min,
    row_moments,
    row_rms,
    waveform_columns,
    zero_crossings,
)
from quakelens.functions.columns import decimal_sols
from quakelens.operators.clean import distinct_records
from quakelens.operators.joins import attach_keys
from quakelens.operators.timeline import asof_join, last_values
from quakelens.plans.common import summary
from quakelens.plans.models import score_records, trained_model
from quakelens.schema import AMPLITUDE_PRODUCTS, CROSSING_PRODUCTS, KEY, MODEL_COLUMNS, SOL_SECONDS
from quakelens.session import job_folder, read_table, saved_table
from quakelens.sources.files import read_csv, read_waveform_products, write_csv, write_waveform_products

WAVE_KEY = [KEY, "product"]


def waveforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "waveform_records")


def complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (record, product) whose samples are present with no null item."""
    return distinct_records(waveforms(spark, tables_dir).where(is_complete("samples")), WAVE_KEY)


def waveform_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, median, min, max and RMS of each complete record.

    Also writes every input column plus the statistics as headed CSV to a new
    folder (the write fails if the folder exists).
    """
    target = out_dir or job_folder(spark, "waveform_statistics", fresh=True)
    stats = waveform_columns("samples")
    full = complete_records(spark, tables_dir).select("*", *[c.alias(name) for name, c in stats.items()])
    write_csv(full, target)
    columns = [f"{f.name} {'string' if f.name == 'samples' else f.dataType.simpleString()}" for f in full.schema.fields]
    written = read_csv(spark, target, header=True, schema=", ".join(columns))
    return written.select(KEY, "product", "seismic_sol", F.size(F.split("samples", " ")).alias("n"), *stats)


def _complete_measures(spark: SparkSession, tables_dir: str, *measures: Column) -> DataFrame:
    """``measures`` of each complete record; the samples are reduced before copies of a record are dropped."""
    rows = waveforms(spark, tables_dir).where(is_complete("samples"))
    return distinct_records(rows.select(KEY, "product", F.size("samples").alias("n"), *measures), WAVE_KEY)


def waveform_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population mean, variance, skewness and excess kurtosis of each record."""
    rows = waveforms(spark, tables_dir).where(is_complete("samples")).select(KEY, "product", "samples")
    m = distinct_records(row_moments(rows), WAVE_KEY)
    defined = F.col("m2") != 0
    return m.select(KEY, "product", "n", "mean", F.col("m2").alias("variance"),
                    F.when(defined, F.col("m3") / F.pow(F.col("m2"), 1.5)).alias("skew"),
                    F.when(defined, F.col("m4") / (F.col("m2") * F.col("m2")) - 3.0).alias("kurtosis"))


def waveform_zero_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-going zero crossings of each complete record."""
    return _complete_measures(spark, tables_dir, zero_crossings("samples").alias("crossings"))


def summary_from_waveforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary's seismic columns rebuilt from records holding all six products.

    Statistics are computed per row first; one grouped aggregate on the record
    then pivots the six products into columns.  A product that occurs in two
    different rows makes its record ambiguous, and the record is left out.
    """
    # Only statistics and a hash that tells the rows of a product apart are shuffled, not the samples.
    per_row = waveforms(spark, tables_dir).where(is_complete("samples")).select(
        KEY, "product", F.xxhash64("samples").alias("content"),
        row_median("samples").alias("median"), F.element_at("samples", 1).cast("double").alias("first"),
        row_max("samples").alias("max"), row_min("samples").alias("min"),
        row_rms("samples").alias("rms"), row_mean("samples").alias("mean"),
    ).distinct()

    def of(product: str, stat: str):
        return F.max(F.when(F.col("product") == product, F.col(stat)))

    products = list(AMPLITUDE_PRODUCTS.values()) + list(CROSSING_PRODUCTS.values())
    agg = per_row.groupBy(KEY).agg(
        *[F.count_if(F.col("product") == p).alias(f"n_{p}") for p in products],
        of("xamp", "median").alias("median_x_axis"),
        of("xamp", "first").alias("first_x_axis"),
        of("xamp", "max").alias("maximum_x_axis"),
        of("xamp", "min").alias("minimum_x_axis"),
        *[(of(p, "rms") * 100.0).alias(f"rms_{a}_axis_x100") for a, p in AMPLITUDE_PRODUCTS.items()],
        *[of(p, "mean").alias(f"mean_{a}_axis_crossings") for a, p in CROSSING_PRODUCTS.items()],
    )
    complete = F.lit(True)
    for p in products:
        complete = complete & (F.col(f"n_{p}") == 1)
    return agg.where(complete).drop(*[f"n_{p}" for p in products])


def waveform_product_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six products of each record side by side, crossings named by their axis."""
    rows = waveforms(spark, tables_dir)
    names = {**{p: f"{a}_envelope" for a, p in AMPLITUDE_PRODUCTS.items()},
             **{p: f"{a}_crossings" for a, p in CROSSING_PRODUCTS.items()}}
    return rows.groupBy(KEY).agg(
        F.min("seismic_sol").alias("seismic_sol"),
        F.count_distinct("product").cast("int").alias("products"),
        *[F.max(F.when(F.col("product") == p, F.col("samples"))).alias(n) for p, n in names.items()],
    )


def waveform_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record key of either table: in the summary or not, and its product count."""
    return attach_keys(summary(spark, tables_dir).select(KEY), waveforms(spark, tables_dir).select(KEY, "product"),
                       KEY, "product")


def weather(spark: SparkSession, tables_dir: str, sol_seconds: float = SOL_SECONDS) -> DataFrame:
    """One row per weather reading with its decimal sol."""
    rows = distinct_records(read_table(spark, tables_dir, "weather_readings"), "reading_id")
    return rows.withColumn("decimal_sol", decimal_sols("sol", "hour", "minute", "second", sol_seconds))


def decimal_sol_times(spark: SparkSession, tables_dir: str, sol_seconds: float = SOL_SECONDS) -> DataFrame:
    """Each weather reading's mission time in decimal sols."""
    return weather(spark, tables_dir, sol_seconds).select("reading_id", "decimal_sol")


WEATHER_MEASURES = ["windspeed", "pressure", "wind_direction", "air_temperature"]


def _readings(spark: SparkSession, tables_dir: str, sol_seconds: float) -> DataFrame:
    """Weather readings as delivered, with their decimal sol; the joins in time don't mind repeated rows."""
    time = decimal_sols("sol", "hour", "minute", "second", sol_seconds)
    return read_table(spark, tables_dir, "weather_readings").select("reading_id", time.alias("decimal_sol"), *WEATHER_MEASURES)


def nearest_weather_join(spark: SparkSession, tables_dir: str, direction: str = "backward",
                         tolerance: float | None = None, sol_seconds: float = SOL_SECONDS) -> DataFrame:
    """Each waveform record with the latest weather reading at or before it.

    ``direction="nearest"`` takes the closest reading on either side instead.
    Readings more than ``tolerance`` seconds away do not count.
    """
    # Six products share a record's time: saved once, since the join reads the times before the rows.
    seismic = saved_table(waveforms(spark, tables_dir).select(KEY, "seismic_sol").distinct())
    joined = asof_join(seismic, _readings(spark, tables_dir, sol_seconds), "seismic_sol", "decimal_sol", "reading_id",
                       WEATHER_MEASURES, direction=direction, tolerance=tolerance, unit=sol_seconds)
    return joined.select(KEY, "seismic_sol", "reading_id",
                         ((F.col("seismic_sol") - F.col("decimal_sol")) * F.lit(float(sol_seconds))).alias("gap_seconds"),
                         *WEATHER_MEASURES)


def with_recent_weather(spark: SparkSession, tables_dir: str, records: DataFrame, time: str, max_age: float,
                        sol_seconds: float = SOL_SECONDS) -> DataFrame:
    """``records`` with the last usable value of each weather measure, at most ``max_age`` seconds old."""
    return last_values(records, _readings(spark, tables_dir, sol_seconds), time, "decimal_sol", "reading_id",
                       WEATHER_MEASURES, max_age=max_age, unit=sol_seconds)


def raw_record_classification(spark: SparkSession, tables_dir: str, max_age: float = 3600.0,
                              sol_seconds: float = SOL_SECONDS) -> DataFrame:
    """New raw records scored as a possible quake or normal data.

    The record's waveforms are summarised and joined with recent weather: each
    measure is the last usable one, at most ``max_age`` seconds old, whichever
    reading it comes from.  The regime model that training saved then scores the
    eight values.  A record without one of them is listed, but has no regime.
    """
    times = waveforms(spark, tables_dir).groupBy(KEY).agg(F.min("seismic_sol").alias("seismic_sol"))
    summaries = saved_table(summary_from_waveforms(spark, tables_dir).join(times, KEY).select(
        KEY, "seismic_sol", *[c for c in MODEL_COLUMNS if c not in WEATHER_MEASURES]))
    rows = with_recent_weather(spark, tables_dir, summaries, "seismic_sol", max_age, sol_seconds)
    return score_records(rows.select(KEY, *[F.col(c).cast("double").alias(c) for c in MODEL_COLUMNS]),
                         trained_model(spark, tables_dir))


def waveform_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           samples: int = 51) -> DataFrame:
    """Export complete 51-reading records as headerless CSV per product, read them back."""
    recs = distinct_records(waveforms(spark, tables_dir).where(
        is_complete("samples") & (F.size("samples") == samples)), WAVE_KEY)
    target = out_dir or job_folder(spark, "waveform_products", fresh=True)
    write_waveform_products(recs, target, samples)
    return read_waveform_products(spark, target, samples)


# Reference SQL (DuckDB) stating what the jobs above return.

_COMPLETE_CTE = """complete AS (
  SELECT * FROM waveform_records
  WHERE samples IS NOT NULL AND len(samples) > 0 AND list_count(samples) = len(samples)
  QUALIFY row_number() OVER (PARTITION BY archived_record_number, product) = 1
),
stats AS (
  SELECT *, len(samples) AS n, list_transform(samples, lambda x: CAST(x AS DOUBLE)) AS v FROM complete
)"""

_MEDIAN = ("(list_sort(v)[CAST(floor((n + 1) / 2) AS BIGINT)] + list_sort(v)[CAST(floor(n / 2) AS BIGINT) + 1]) / 2")

WAVEFORM_STATISTICS_SQL = f"""WITH {_COMPLETE_CTE}
SELECT archived_record_number, product, seismic_sol, CAST(n AS INTEGER) AS n,
       list_sum(v) / n AS mean, {_MEDIAN} AS median, list_min(v) AS min, list_max(v) AS max,
       sqrt(list_sum(list_transform(v, lambda x: x * x)) / n) AS rms
FROM stats"""

WAVEFORM_MOMENTS_SQL = f"""WITH {_COMPLETE_CTE},
m AS (SELECT *, list_sum(v) / n AS mean FROM stats),
c AS (
  SELECT archived_record_number, product, n, mean,
         list_sum(list_transform(v, lambda x: (x - mean) ** 2)) / n AS m2,
         list_sum(list_transform(v, lambda x: (x - mean) ** 3)) / n AS m3,
         list_sum(list_transform(v, lambda x: (x - mean) ** 4)) / n AS m4
  FROM m
)
SELECT archived_record_number, product, CAST(n AS INTEGER) AS n, mean, m2 AS variance,
       CASE WHEN m2 <> 0 THEN m3 / m2 ** 1.5 END AS skew,
       CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c"""

ZERO_CROSSINGS_SQL = f"""WITH {_COMPLETE_CTE}
SELECT archived_record_number, product, CAST(n AS INTEGER) AS n,
       CAST(len(list_filter(range(1, n), lambda i: samples[i] < 0 AND samples[i + 1] >= 0)) AS INTEGER) AS crossings
FROM stats"""

SUMMARY_FROM_WAVEFORMS_SQL = """WITH rows AS (
  SELECT DISTINCT archived_record_number, product, samples FROM waveform_records
  WHERE samples IS NOT NULL AND len(samples) > 0 AND list_count(samples) = len(samples)
),
s AS (
  SELECT archived_record_number, product, list_transform(samples, lambda x: CAST(x AS DOUBLE)) AS v,
         len(samples) AS n FROM rows
),
p AS (
  SELECT archived_record_number, product,
         (list_sort(v)[CAST(floor((n + 1) / 2) AS BIGINT)] + list_sort(v)[CAST(floor(n / 2) AS BIGINT) + 1]) / 2 AS median,
         v[1] AS first, list_max(v) AS max, list_min(v) AS min,
         sqrt(list_sum(list_transform(v, lambda x: x * x)) / n) AS rms, list_sum(v) / n AS mean
  FROM s
)
SELECT archived_record_number,
       max(median) FILTER (WHERE product = 'xamp') AS median_x_axis,
       max(first) FILTER (WHERE product = 'xamp') AS first_x_axis,
       max(max) FILTER (WHERE product = 'xamp') AS maximum_x_axis,
       max(min) FILTER (WHERE product = 'xamp') AS minimum_x_axis,
       max(rms) FILTER (WHERE product = 'xamp') * 100 AS rms_x_axis_x100,
       max(rms) FILTER (WHERE product = 'yamp') * 100 AS rms_y_axis_x100,
       max(rms) FILTER (WHERE product = 'zamp') * 100 AS rms_z_axis_x100,
       max(mean) FILTER (WHERE product = 'xfreq') AS mean_x_axis_crossings,
       max(mean) FILTER (WHERE product = 'yfreq') AS mean_y_axis_crossings,
       max(mean) FILTER (WHERE product = 'zfreq') AS mean_z_axis_crossings
FROM p GROUP BY archived_record_number
HAVING count(*) FILTER (WHERE product = 'xamp') = 1 AND count(*) FILTER (WHERE product = 'yamp') = 1
   AND count(*) FILTER (WHERE product = 'zamp') = 1 AND count(*) FILTER (WHERE product = 'xfreq') = 1
   AND count(*) FILTER (WHERE product = 'yfreq') = 1 AND count(*) FILTER (WHERE product = 'zfreq') = 1"""

ATTACH_SQL = """WITH s AS (SELECT DISTINCT archived_record_number FROM event_summary),
w AS (SELECT archived_record_number, count(DISTINCT product) AS products FROM waveform_records GROUP BY 1)
SELECT archived_record_number, s.archived_record_number IS NOT NULL AS in_summary,
       CAST(coalesce(w.products, 0) AS INTEGER) AS products
FROM s FULL OUTER JOIN w USING (archived_record_number)"""

DECIMAL_SOLS_SQL = """SELECT DISTINCT reading_id,
       sol + (3600.0 * hour + 60.0 * minute + second) / 88775.0 AS decimal_sol
FROM weather_readings"""

NEAREST_WEATHER_SQL = """WITH s AS (SELECT DISTINCT archived_record_number, seismic_sol FROM waveform_records),
w AS (
  SELECT DISTINCT reading_id, sol + (3600.0 * hour + 60.0 * minute + second) / 88775.0 AS t,
         windspeed, pressure, wind_direction, air_temperature
  FROM weather_readings
),
m AS (
  SELECT s.archived_record_number, s.seismic_sol, w.* FROM s JOIN w ON w.t <= s.seismic_sol
  QUALIFY row_number() OVER (PARTITION BY s.archived_record_number, s.seismic_sol ORDER BY w.t DESC, w.reading_id) = 1
)
SELECT s.archived_record_number, s.seismic_sol, m.reading_id, (s.seismic_sol - m.t) * 88775.0 AS gap_seconds,
       m.windspeed, m.pressure, m.wind_direction, m.air_temperature
FROM s LEFT JOIN m USING (archived_record_number, seismic_sol)"""
