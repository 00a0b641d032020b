"""Jobs over analyst-labelled regimes: sizes, profiles, wind ceilings, density
grids, the event regime and its calm-air candidates, and centre-based scoring.

A record's label is its most recent regime label; records whose latest label
has no regime are unlabelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.functions.columns import cluster_meaning
from quakelens.operators import profile
from quakelens.operators.clean import latest_labels
from quakelens.operators.cluster import choose_event, nearest_centre
from quakelens.operators.features import REGIME_GROUPS, REGIME_INDEPENDENT, fit_grouped_features
from quakelens.operators.ordering import positions
from quakelens.operators.timeline import number_by_gaps
from quakelens.plans.common import labelled_clean, labels, records, saved_clean, with_regime
from quakelens.plans.sqlparts import CLEAN_CTE, LABELLED_CLEAN_CTE, LABELS_CTE, RECORDS_CTE, describe_union
from quakelens.schema import KEY, MEASURED_COLUMNS, MODEL_COLUMNS, SOL_SECONDS
from quakelens.session import cut_lineage, job_folder, saved_table
from quakelens.sources.files import write_partitioned_csv


def regime_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled records per regime, plus one null-regime row for the unlabelled."""
    keys = records(spark, tables_dir).select(KEY)
    latest = latest_labels(labels(spark, tables_dir))
    return keys.join(latest, KEY, "left").groupBy("regime").agg(F.count(F.lit(1)).alias("records"))


def regime_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each model column per regime over clean labelled records."""
    return profile.group_means(labelled_clean(spark, tables_dir), ["regime"], MODEL_COLUMNS)


def _labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_labels(labels(spark, tables_dir)).where(F.col("regime").isNotNull())
    return records(spark, tables_dir).join(latest, KEY, "inner")


def regime_nonmissing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regime and column: labelled records and values neither null nor NaN."""
    return profile.present_counts(_labelled_records(spark, tables_dir), MEASURED_COLUMNS, ["regime"])


def regime_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, mean, deviation, min and max of every measured column per regime.

    Also writes the profiles as headed CSV, one folder per regime; a rerun
    replaces only the regimes it writes.
    """
    # A few rows per regime, saved so that the files and the result come from one run.
    prof = cut_lineage(profile.describe(_labelled_records(spark, tables_dir), MEASURED_COLUMNS, by=["regime"]))
    target = out_dir or job_folder(spark, "regime_profiles")
    write_partitioned_csv(prof, target, ["regime"])
    return prof


CEILINGS = (1.0, 50.0)


def wind_ceiling_regime_profile(spark: SparkSession, tables_dir: str, ceilings=CEILINGS) -> DataFrame:
    """Means and counts per regime under each wind ceiling (inclusive)."""
    rows = labelled_clean(spark, tables_dir)
    under = rows.select("*", F.explode(F.array(*[F.lit(float(c)) for c in ceilings])).alias("ceiling")) \
                .where(F.col("windspeed") <= F.col("ceiling"))
    cols = ["rms_x_axis_x100", "windspeed", "pressure", "air_temperature", "mean_x_axis_crossings"]
    return profile.group_means(under, ["ceiling", "regime"], cols)


def regime_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of clean labelled records per grid cell of RMS against four axes."""
    rows = labelled_clean(spark, tables_dir, extra=["seismic_time_sols"])
    axes = {
        "windspeed": F.floor(F.col("windspeed")),
        "pressure": F.floor(F.col("pressure") * 10.0),
        "wind_direction": F.floor(F.col("wind_direction") / 10.0),
        "time": F.floor(F.col("seismic_time_sols").cast("double") / 10.0),
    }
    return profile.density_grid(rows, ["regime"], axes, F.floor(F.col("rms_x_axis_x100") / 200.0))


def event_regime(rows: DataFrame, by: str = "regime") -> int:
    """The regime with the highest mean RMS (ties: highest RMS-to-wind ratio, smaller id)."""
    stats = rows.groupBy(by).agg(F.avg("rms_x_axis_x100").alias("mean_signal"),
                                 F.avg("windspeed").alias("mean_wind")).collect()
    return choose_event([r.asDict() for r in stats], by)


def event_cluster_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean labelled record, marked a possible event when in the event regime."""
    rows = labelled_clean(spark, tables_dir)
    event = event_regime(rows)
    return rows.select(KEY, "regime", (F.col("regime") == F.lit(event)).alias("is_event"),
                       cluster_meaning("regime", event).alias("meaning"))


def calm_wind_event_candidates(spark: SparkSession, tables_dir: str, calm: float = 1.0) -> DataFrame:
    """Event-regime records taken in calm air, ranked by signal (1 = strongest).

    Ranks come from a range-partitioned global order, not a single-task window.
    """
    rows = labelled_clean(spark, tables_dir, extra=["data_acquisition_sol", "seismic_time_sols"])
    event = event_regime(rows)
    calm_rows = rows.where((F.col("regime") == F.lit(event)) & (F.col("windspeed") <= F.lit(calm)))
    ranked = positions(calm_rows, [F.col("rms_x_axis_x100").desc(), F.col("mean_x_axis_crossings").asc(),
                                   F.col(KEY).asc()], name="position")
    return ranked.select(KEY, "data_acquisition_sol", "seismic_time_sols", "rms_x_axis_x100", "windspeed",
                         "mean_x_axis_crossings", (F.col("position") + 1).alias("rank"))


def _labelled_centres(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()):
    """Fit the grouped features on clean records; centre of each labelled regime."""
    # Read three times (fit, centres, assignment): saved once.
    rows = saved_clean(spark, tables_dir, extra)
    features = fit_grouped_features(rows, REGIME_GROUPS, REGIME_INDEPENDENT)
    labelled = with_regime(spark, tables_dir, rows)
    feats = labelled.select("regime", *features.feature_columns())
    names = features.feature_names
    centres = sorted(feats.groupBy("regime").agg(*[F.avg(n).alias(n) for n in names]).collect(),
                     key=lambda r: r["regime"])
    return rows, features, [int(r["regime"]) for r in centres], [[float(r[n]) for n in names] for r in centres]


def _assign_to_centres(rows: DataFrame, features, ids, centres, keep: Sequence[str] = (KEY,)) -> DataFrame:
    feats = features.transform(rows, keep)
    best = nearest_centre(F.col("features"), centres)
    id_map = F.array(*[F.lit(i) for i in ids])
    return feats.select(*keep, best.alias("_b")).select(
        *keep, F.element_at(id_map, F.col("_b.cluster") + 1).cast("int").alias("regime"),
        F.col("_b.sqdist").alias("sqdist"))


def nearest_centroid_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean record assigned to the nearest labelled regime centre."""
    rows, features, ids, centres = _labelled_centres(spark, tables_dir)
    return _assign_to_centres(rows, features, ids, centres).select(KEY, "regime", F.sqrt("sqdist").alias("distance"))


def clustering_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and summed squared distance per labelled regime centre."""
    rows, features, ids, centres = _labelled_centres(spark, tables_dir)
    assigned = _assign_to_centres(rows, features, ids, centres)
    per = assigned.groupBy("regime").agg(F.count(F.lit(1)).alias("records"), F.sum("sqdist").alias("cost"))
    all_ids = spark.createDataFrame([(i,) for i in ids], "regime int")
    return all_ids.join(per, "regime", "left").select(
        "regime", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


ACQUISITION = [f"data_acquisition_{part}" for part in ("sol", "hour", "minute", "second")]


def quake_catalogue(spark: SparkSession, tables_dir: str, max_gap: float = 120.0, calm: float = 1.0) -> DataFrame:
    """Suspected quakes: calm-air records of the event regime that follow each other within ``max_gap`` seconds.

    Every clean record counts, labelled or not, by its nearest regime centre.
    One row per quake with its start, length and strongest record (the smaller
    record number on a tie).
    """
    rows, features, ids, centres = _labelled_centres(spark, tables_dir, ACQUISITION)
    event = event_regime(with_regime(spark, tables_dir, rows))
    calm_rows = rows.where(F.col("windspeed") <= F.lit(float(calm)))
    assigned = _assign_to_centres(calm_rows, features, ids, centres, [KEY, "rms_x_axis_x100", *ACQUISITION])
    sol, hour, minute, second = (F.col(c).cast("bigint") for c in ACQUISITION)
    start = sol * int(SOL_SECONDS) + hour * 3600 + minute * 60 + second
    return _quakes(assigned.where(F.col("regime") == F.lit(event)).withColumn("start", start), max_gap)


def _quakes(candidates: DataFrame, max_gap: float, partitions: int | None = None) -> DataFrame:
    """Group candidate records by their ``start`` seconds; records of one second are counted together first."""
    peak = F.max(F.struct("rms_x_axis_x100", (-F.col(KEY)).alias("record")))
    seconds = saved_table(candidates.groupBy("start").agg(
        F.count(F.lit(1)).alias("records"), peak.alias("peak"),
        F.min(F.struct(KEY, "data_acquisition_sol")).alias("first")))
    numbered = number_by_gaps(seconds, "start", max_gap, "quake_id", partitions)
    return numbered.groupBy("quake_id").agg(
        F.min(F.struct("start", "first")).alias("opening"), F.max("start").alias("end_second"),
        F.sum("records").alias("records"), F.max("peak").alias("peak")).select(
        "quake_id", F.col("opening.first.data_acquisition_sol").alias("start_sol"),
        F.col("opening.start").alias("start_second"), "end_second", "records",
        F.col("peak.rms_x_axis_x100").alias("peak_rms_x_axis_x100"), (-F.col("peak.record")).alias("peak_record"))


# Reference SQL (DuckDB) stating what the jobs above return.

REGIME_SIZES_SQL = f"""WITH {LABELS_CTE},
keys AS (SELECT DISTINCT archived_record_number FROM event_summary)
SELECT l.regime, count(*) AS records
FROM keys k LEFT JOIN latest l USING (archived_record_number)
GROUP BY l.regime"""

REGIME_MEANS_SQL = f"""WITH {LABELLED_CLEAN_CTE}
SELECT regime, count(*) AS records, """ + ", ".join(f"avg({c}) AS mean_{c}" for c in MODEL_COLUMNS) + """
FROM labelled GROUP BY regime"""

_LABELLED_RECORDS = f"""{RECORDS_CTE},
{LABELS_CTE},
lrec AS (
  SELECT r.*, l.regime FROM records r JOIN latest l USING (archived_record_number) WHERE l.regime IS NOT NULL
)"""

NONMISSING_SQL = f"""WITH {_LABELLED_RECORDS}
""" + "\nUNION ALL\n".join(
    f"SELECT regime, '{c}' AS \"column\", count(*) AS records, "
    f"count_if({c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))) AS present FROM lrec GROUP BY regime"
    for c in MEASURED_COLUMNS)

PROFILES_SQL = f"""WITH {_LABELLED_RECORDS}
{describe_union("lrec", group="regime")}"""

WIND_CEILING_SQL = f"""WITH {LABELLED_CLEAN_CTE},
ceilings AS (SELECT * FROM (VALUES (1.0::DOUBLE), (50.0::DOUBLE)) t(ceiling))
SELECT ceiling, regime, count(*) AS records, """ + ", ".join(
    f"avg({c}) AS mean_{c}" for c in ["rms_x_axis_x100", "windspeed", "pressure", "air_temperature",
                                      "mean_x_axis_crossings"]) + """
FROM labelled JOIN ceilings ON windspeed <= ceiling
GROUP BY ceiling, regime"""

DENSITY_GRID_SQL = f"""WITH {LABELLED_CLEAN_CTE},
cells AS (
  SELECT 'windspeed' AS axis, regime, CAST(floor(windspeed) AS BIGINT) AS x_bin, rms_x_axis_x100 FROM labelled
  UNION ALL SELECT 'pressure', regime, CAST(floor(pressure * 10) AS BIGINT), rms_x_axis_x100 FROM labelled
  UNION ALL SELECT 'wind_direction', regime, CAST(floor(wind_direction / 10) AS BIGINT), rms_x_axis_x100 FROM labelled
  UNION ALL SELECT 'time', regime, CAST(floor(seismic_time_sols / 10) AS BIGINT), rms_x_axis_x100 FROM labelled
)
SELECT axis, regime, x_bin, CAST(floor(rms_x_axis_x100 / 200) AS BIGINT) AS y_bin, count(*) AS records
FROM cells GROUP BY ALL"""

_EVENT_CTE = f"""{LABELLED_CLEAN_CTE},
event AS (
  SELECT regime FROM labelled GROUP BY regime
  ORDER BY avg(rms_x_axis_x100) DESC,
           CASE WHEN avg(windspeed) <> 0 THEN avg(rms_x_axis_x100) / avg(windspeed) END DESC NULLS LAST,
           regime
  LIMIT 1
)"""

EVENT_FLAGS_SQL = f"""WITH {_EVENT_CTE}
SELECT archived_record_number, l.regime, l.regime = e.regime AS is_event,
       CASE WHEN l.regime = e.regime THEN 'Posible sismo' ELSE 'Datos normales' END AS meaning
FROM labelled l, event e"""

CALM_CANDIDATES_SQL = f"""WITH {_EVENT_CTE}
SELECT archived_record_number, data_acquisition_sol, seismic_time_sols, rms_x_axis_x100, windspeed,
       mean_x_axis_crossings,
       row_number() OVER (ORDER BY rms_x_axis_x100 DESC, mean_x_axis_crossings, archived_record_number) AS rank
FROM labelled l JOIN event e USING (regime)
WHERE windspeed <= 1"""

_SCALED = ", ".join(
    f"CASE WHEN s_{c} > 0 THEN {c} / s_{c} ELSE 0.0 END AS z_{c}" for c in MODEL_COLUMNS)
_DEVIATIONS = ", ".join(f"stddev_samp({c}) AS s_{c}" for c in MODEL_COLUMNS)

# Grouped features: each pair's first component (z1 + sign(r) z2) / sqrt 2, then
# the four scaled independent columns.
FEATURES_CTE = f"""{CLEAN_CTE},
dev AS (SELECT {_DEVIATIONS},
               sign(corr(rms_x_axis_x100, windspeed)) AS r1, sign(corr(pressure, air_temperature)) AS r2
        FROM clean),
scaled AS (SELECT archived_record_number, {_SCALED}, r1, r2 FROM clean, dev),
features AS (
  SELECT archived_record_number,
         (z_rms_x_axis_x100 + r1 * z_windspeed) / sqrt(2) AS f1,
         (z_pressure + r2 * z_air_temperature) / sqrt(2) AS f2,
         z_mean_x_axis_crossings AS f3, z_mean_y_axis_crossings AS f4,
         z_mean_z_axis_crossings AS f5, z_wind_direction AS f6
  FROM scaled
)"""

_CENTRE_CTE = f"""{FEATURES_CTE},
{LABELS_CTE},
centres AS (
  SELECT l.regime, avg(f1) AS c1, avg(f2) AS c2, avg(f3) AS c3, avg(f4) AS c4, avg(f5) AS c5, avg(f6) AS c6
  FROM features f JOIN latest l USING (archived_record_number)
  WHERE l.regime IS NOT NULL GROUP BY l.regime
),
nearest AS (
  SELECT archived_record_number, regime,
         (f1 - c1) ** 2 + (f2 - c2) ** 2 + (f3 - c3) ** 2 + (f4 - c4) ** 2 + (f5 - c5) ** 2 + (f6 - c6) ** 2 AS sqdist
  FROM features, centres
  QUALIFY row_number() OVER (PARTITION BY archived_record_number ORDER BY sqdist, regime) = 1
)"""

NEAREST_CENTRE_SQL = f"""WITH {_CENTRE_CTE}
SELECT archived_record_number, regime, sqrt(sqdist) AS distance FROM nearest"""

CLUSTERING_COST_SQL = f"""WITH {_CENTRE_CTE}
SELECT c.regime, count(n.archived_record_number) AS records, coalesce(sum(n.sqdist), 0.0) AS cost
FROM centres c LEFT JOIN nearest n USING (regime)
GROUP BY c.regime"""

QUAKES_SQL = f"""WITH {_CENTRE_CTE},
event AS (
  SELECT l.regime FROM clean c JOIN latest l USING (archived_record_number) WHERE l.regime IS NOT NULL
  GROUP BY l.regime
  ORDER BY avg(rms_x_axis_x100) DESC,
           CASE WHEN avg(windspeed) <> 0 THEN avg(rms_x_axis_x100) / avg(windspeed) END DESC NULLS LAST, l.regime
  LIMIT 1
),
acquired AS (
  SELECT DISTINCT archived_record_number, data_acquisition_sol AS sol,
         88775 * CAST(data_acquisition_sol AS BIGINT) + 3600 * data_acquisition_hour + 60 * data_acquisition_minute
         + data_acquisition_second AS start
  FROM event_summary
),
candidates AS (
  SELECT archived_record_number AS id, c.rms_x_axis_x100 AS rms, a.sol, a.start
  FROM nearest n JOIN event USING (regime) JOIN clean c USING (archived_record_number)
  JOIN acquired a USING (archived_record_number)
  WHERE c.windspeed <= 1
),
gaps AS (SELECT *, coalesce(start - lag(start) OVER (ORDER BY start, id), 121) > 120 AS opens FROM candidates),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (ORDER BY start, id) AS quake FROM gaps)
SELECT CAST(quake AS BIGINT) AS quake_id, arg_min(sol, (start, id)) AS start_sol, min(start) AS start_second,
       max(start) AS end_second, count(*) AS records, max(rms) AS peak_rms_x_axis_x100,
       arg_min(id, (-rms, id)) AS peak_record
FROM numbered GROUP BY quake"""
