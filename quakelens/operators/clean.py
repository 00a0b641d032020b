"""Record-level cleaning: one row per record, usable model values, regime labels.

Re-delivered rows of the archive are exact copies that share their record
number, so de-duplicating on the key is enough.  Row-local filters run before
the de-duplication so the shuffle carries fewer rows; the de-duplication is a
hash aggregate with map-side combine, so even a record delivered millions of
times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.functions.columns import is_present, quoted
from quakelens.schema import KEY, MODEL_COLUMNS


def distinct_records(df: DataFrame, key: str | Sequence[str] = KEY) -> DataFrame:
    """One row per key; rows sharing a key are identical copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def all_finite(cols: Iterable[str]) -> Column:
    """Row filter: every column is neither null, NaN nor infinite.

    Written as plain conjunctions (never null, since the null check comes
    first), so Spark infers ``IsNotNull`` for each column and pushes it to the
    Parquet scan, where row groups without values are skipped.
    """
    checks = []
    for c in cols:
        v = f"CAST({quoted(c)} AS DOUBLE)"
        checks.append(f"{quoted(c)} IS NOT NULL AND NOT isnan({v}) AND abs({v}) != double('Infinity')")
    return F.expr(" AND ".join(checks) or "true")


def clean_numeric(df: DataFrame, cols: Sequence[str] = MODEL_COLUMNS, keep: Sequence[str] = (KEY,),
                  extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``cols`` are all present and finite, with ``cols`` cast to double.

    ``keep`` columns come first, unchanged; ``extra`` columns follow the model
    columns, unchanged and unchecked.
    """
    out = ([quoted(c) for c in keep] + [f"CAST({quoted(c)} AS DOUBLE) AS {quoted(c)}" for c in cols]
           + [quoted(c) for c in extra])
    return df.where(all_finite(cols)).selectExpr(*out)


def to_numeric(df: DataFrame, cols: Sequence[str], on_error: str = "null") -> DataFrame:
    """Cast ``cols`` to double in place.

    ``on_error="null"`` turns a value that does not read as a number into
    null; ``on_error="fail"`` makes the job fail on it instead.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    wanted = set(cols)

    def cast(c: str) -> Column:
        v = F.col(quoted(c))
        return (v.try_cast("double") if on_error == "null" else v.cast("double")).alias(c)

    return df.select(*[cast(c) if c in wanted else F.col(quoted(c)) for c in df.columns])


def clean_records(summary: DataFrame, cols: Sequence[str] = MODEL_COLUMNS, extra: Sequence[str] = ()) -> DataFrame:
    """Clean event summary records: one row per record, model values finite doubles."""
    return distinct_records(clean_numeric(summary, cols, extra=extra))


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (all columns by default).

    Infinities stay, as with Spark's ``na.drop``.
    """
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Each record's most recent regime label; null when that label has no regime.

    A partial ``max_by`` aggregate: map-side combine keeps a much-relabelled
    record from landing in one task as many rows.
    """
    return labels.groupBy(KEY).agg(F.max_by("regime", "labelled_at").alias("regime"))


def with_labels(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Records that carry a regime label, with the label as ``regime``.

    Both sides are grouped by the record key, so the join reuses that
    partitioning; Spark broadcasts the label side only when its measured size
    is under the broadcast threshold.
    """
    labelled = latest_labels(labels).where(F.col("regime").isNotNull())
    return records.join(labelled, KEY, "inner")


def validity_flags(summary: DataFrame, min_sol: int, max_sol: int, wind_limit: float = 50.0,
                   rms_limit: float = 350.0) -> DataFrame:
    """The archive's validity rules as boolean columns.

    ``passes`` combines the interval, inner-sol and wind rules; the RMS rule is
    reported but left out of ``passes`` because it would remove most records of
    a genuinely active regime.
    """
    interval_ok = F.coalesce(F.col("wind_seismic_interval") > 0, F.lit(False))
    sol = F.col("data_acquisition_sol")
    inner_sol = F.coalesce((sol != F.lit(min_sol)) & (sol != F.lit(max_sol)), F.lit(False))
    wind = F.col("windspeed").cast("double")
    wind_ok = F.coalesce(is_present(wind) & (wind <= F.lit(wind_limit)), F.lit(False))
    rms_ok = F.coalesce(F.col("rms_x_axis_x100") <= F.lit(rms_limit), F.lit(False))
    return summary.select(
        KEY,
        interval_ok.alias("interval_ok"),
        inner_sol.alias("inner_sol"),
        wind_ok.alias("wind_ok"),
        rms_ok.alias("rms_ok"),
        (interval_ok & inner_sol & wind_ok).alias("passes"),
    )
