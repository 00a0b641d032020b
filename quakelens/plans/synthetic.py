"""Synthetic telemetry with the moments of the real clean records.

Values are drawn per row from seeded hashes of the row id (Box-Muller), so the
same n and seed give the same rows however the range is partitioned, and
every executor generates its share without any data from the driver but the
eight means and deviations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.functions.columns import non_negative
from quakelens.operators import profile
from quakelens.plans.common import clean
from quakelens.schema import MODEL_COLUMNS

_UNIT = float(1 << 53)
ROWS_PER_PARTITION = 2_000_000


def _uniform(seed: int, stream: int, row: Column) -> Column:
    """A uniform number in (0, 1) from a seeded hash of (stream, row)."""
    bits = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), row), F.lit(1 << 53))
    return (bits.cast("double") + 0.5) / F.lit(_UNIT)


def standard_normal(seed: int, stream: int, row: Column) -> Column:
    u1 = _uniform(seed, 2 * stream, row)
    u2 = _uniform(seed, 2 * stream + 1, row)
    return F.sqrt(F.log(u1) * -2.0) * F.cos(u2 * (2.0 * math.pi))


def synthesize(spark: SparkSession, moments: dict[str, tuple[float, float]], n: int, seed: int = 42,
               clamp: bool = False) -> DataFrame:
    """``n`` rows ``row_id`` 0..n-1 with independent normal columns of the given moments."""
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    ids = spark.range(0, n, 1, parts).withColumnRenamed("id", "row_id")
    cols = []
    for i, (name, (mean, sd)) in enumerate(moments.items()):
        v = F.lit(float(mean)) + F.lit(float(sd)) * standard_normal(seed, i, F.col("row_id"))
        cols.append((non_negative(v) if clamp else v).alias(name))
    return ids.select("row_id", *cols)


def _moments(spark: SparkSession, tables_dir: str) -> tuple[dict[str, tuple[float, float]], int]:
    rows = profile.column_moments(clean(spark, tables_dir), MODEL_COLUMNS).collect()
    rows = sorted(rows, key=lambda r: r["position"])
    n = int(rows[0]["n"]) if rows else 0
    return {r["column"]: (float(r["mean"] or 0.0), float(r["stddev"] or 0.0)) for r in rows}, n


def synthetic_telemetry(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42,
                        clamp: bool = False) -> DataFrame:
    """Synthetic rows (default: as many as clean records) with the real moments."""
    moments, count = _moments(spark, tables_dir)
    return synthesize(spark, moments, count if n is None else int(n), seed, clamp)


def real_vs_synthetic_comparison(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Count, mean, deviation, min and max of real and synthetic rows, per column."""
    real = profile.describe(clean(spark, tables_dir), MODEL_COLUMNS)
    synth = profile.describe(synthetic_telemetry(spark, tables_dir, seed=seed), MODEL_COLUMNS)
    names = ["count", "mean", "stddev", "min", "max"]
    r = real.select("column", *[F.col(c).alias(f"real_{c}") for c in names])
    s = synth.select("column", *[F.col(c).alias(f"synthetic_{c}") for c in names])
    return r.join(s, "column", "inner")
