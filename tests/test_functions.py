"""Column functions and cleaning operators on small rows built here, odd rows included."""

from __future__ import annotations

import math
import time

import numpy as np

import pytest
from pyspark.sql import functions as F

from quakelens.functions import arrays, columns
from quakelens.operators import clean, profile
from quakelens.sources.files import read_csv


def test_waveform_statistics_of_a_ramp(spark):
    df = spark.createDataFrame([(list(range(-25, 26)),)], "samples array<int>")
    row = df.select(*[c.alias(n) for n, c in arrays.waveform_columns("samples").items()]).first()
    assert row["mean"] == 0 and row["median"] == 0
    assert row["min"] == -25 and row["max"] == 25
    assert math.isclose(row["rms"], math.sqrt(650 / 3))


def test_even_median_and_zero_crossings(spark):
    df = spark.createDataFrame([([4, 1, 3, 2],), ([-1, 1, -1, 0, 1],), ([5],)], "samples array<int>")
    rows = df.select(arrays.row_median("samples").alias("m"), arrays.zero_crossings("samples").alias("z")).collect()
    assert rows[0]["m"] == 2.5
    assert rows[1]["z"] == 2
    assert rows[2]["z"] == 0


def test_constant_waveform_moments(spark):
    df = spark.createDataFrame([([3, 3, 3],)], "samples array<int>").withColumn("mean", arrays.row_mean("samples"))
    m2 = df.select(arrays.central_moment("samples", F.col("mean"), 2)).first()[0]
    assert m2 == 0.0


def test_moments_of_long_records_take_no_longer_per_reading(spark):
    """A record of 20,000 readings: the mean must not be computed anew for each of them."""
    readings = [[5, 5], list(range(20_000)), [1, 2, 6]]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(readings)], "id int, samples array<int>")
    start = time.perf_counter()
    rows = arrays.row_moments(df).orderBy("id").collect()
    assert time.perf_counter() - start < 30
    for row, r in zip(rows, readings):
        x = np.array(r, dtype=float)
        assert row["n"] == len(r) and row["mean"] == x.mean()
        assert np.allclose([row["m2"], row["m3"], row["m4"]], [((x - x.mean()) ** p).mean() for p in (2, 3, 4)], atol=1e-3)


def test_completeness_of_sample_arrays(spark):
    df = spark.createDataFrame([([1, 2],), ([1, None],), (None,), ([],)], "samples array<int>")
    assert [r[0] for r in df.select(arrays.is_complete("samples")).collect()] == [True, False, False, False]


def test_meaning_and_non_negative(spark):
    df = spark.createDataFrame([(3, -2.0), (0, None), (None, 4.0)], "c int, v double")
    rows = df.select(columns.cluster_meaning("c", 3).alias("m"),
                     columns.non_negative("v").alias("clamped"),
                     columns.non_negative("v", "abs").alias("flipped")).collect()
    assert [r["m"] for r in rows] == ["Posible sismo", "Datos normales", "Datos normales"]
    assert [r["clamped"] for r in rows] == [0.0, None, 4.0]
    assert [r["flipped"] for r in rows] == [2.0, None, 4.0]


def test_decimal_sols_accepts_hour_24_and_second_60(spark):
    df = spark.createDataFrame([(10, 24, 0, 60)], "s int, h int, m int, sec int")
    value = df.select(columns.decimal_sols("s", "h", "m", "sec")).first()[0]
    assert math.isclose(value, 10 + (24 * 3600 + 60) / 88775.0)


def test_missing_value_rules(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, float("inf"))], "k int, x double")
    assert sorted(r.k for r in clean.drop_missing(df, ["x"]).collect()) == [1, 4]
    assert [r.k for r in clean.clean_numeric(df, ["x"], keep=["k"]).collect()] == [1]


def test_quartiles_interpolate_and_single_row_deviation_is_null(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (3, 1, 4.0), (4, 1, 9.0), (5, 2, 5.0), (6, 3, None),
                                (7, 3, float("nan"))], "id long, g int, x double")
    rows = {r["g"]: r for r in profile.describe(df, ["x"], by=["g"], quartiles=True).collect()}
    assert (rows[1]["q25"], rows[1]["q50"], rows[1]["q75"]) == (1.75, 3.0, 5.25)
    assert rows[2]["stddev"] is None and rows[2]["count"] == 1 and rows[2]["q50"] == 5.0
    assert rows[3]["count"] == 0 and rows[3]["q25"] is None


def test_describe_is_one_short_aggregate_however_many_columns(spark):
    cols = [f"c{i}" for i in range(40)]
    df = spark.range(9).select((F.col("id") % 2).alias("g"), *[(F.col("id") * i).alias(c) for i, c in enumerate(cols)])
    stats = profile.describe(df, cols, by=["g"])
    assert stats._jdf.queryExecution().optimizedPlan().toString().count("stddev_samp") == 1
    rows = {(r["g"], r["column"]): r for r in stats.collect()}
    assert len(rows) == 80 and tuple(rows[1, "c3"])[2:] == (4, 12.0, math.sqrt(60.0), 3.0, 21.0)
    nothing = profile.describe(df.where("id < 0"), cols).collect()
    assert sorted(r["column"] for r in nothing) == sorted(cols) and {r["count"] for r in nothing} == {0}


def test_exact_quantiles_match_numpy_with_many_ties(spark):
    rng = np.random.default_rng(5)
    # Made-up columns: one with few distinct values (heavy ties), one continuous
    # with infinities and NaN mixed in.
    few = rng.integers(0, 4, size=500).astype(float)
    wide = rng.normal(0, 10, size=500)
    wide[::37] = np.inf
    wide[::53] = np.nan
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(few, wide))],
                               "id long, few double, wide double")
    got = {r["column"]: r for r in profile.exact_quantiles(df, ["few", "wide"], (0.1, 0.25, 0.5, 0.9)).collect()}
    for name, values in (("few", few), ("wide", wide)):
        finite = values[np.isfinite(values)]
        want = np.quantile(finite, [0.1, 0.25, 0.5, 0.9])
        assert np.allclose([got[name][f"q{j}"] for j in range(4)], want, rtol=1e-12, atol=1e-12)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    assert profile.correlation_matrix(df, ["a", "b"]).first()["r"] is None
    assert profile.correlation_matrix(df, ["a", "b"], complete=False).first()["r"] is None


def test_connected_groups():
    rows = profile.connected_groups(["a", "b", "c", "d"], [("b", "d")])
    assert rows == [("a", 1, 1, 1), ("b", 2, 2, 2), ("c", 3, 3, 1), ("d", 4, 2, 2)]


# Lines below are made up for the test: padded, tabbed, CRLF, short, long and wordy.
LINES = [
    (1, "  1 2 3 4 5 6 7 8"),
    (2, "1\t2  3 4 5 6 7 8\r"),
    (3, "1 2 3 4 5 6 7"),
    (4, "1 2 3 4 5 6 7 8 9"),
    (5, "1 2 3 four 5 6 7 8"),
    (6, "1 2 3 4,5 5 6 7 8"),
    (7, "   "),
    (8, "1 2 3 4 5 6 7 nan"),
]


def test_to_numeric_nulls_or_fails(spark):
    df = spark.createDataFrame([(1, "2.5", "x"), (2, "abc", "y"), (3, None, "z")], "n long, v string, w string")
    rows = {r["n"]: r for r in clean.to_numeric(df, ["v"]).collect()}
    assert (rows[1]["v"], rows[2]["v"], rows[3]["v"], rows[1]["w"]) == (2.5, None, None, "x")
    with pytest.raises(Exception):
        clean.to_numeric(df, ["v"], on_error="fail").collect()


def test_csv_with_and_without_header(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "a"), (2, -1.0, None)], "id long, x double, s string")
    df.write.option("header", True).csv(f"{scratch}/headed")
    df.write.csv(f"{scratch}/bare")
    headed = read_csv(spark, f"{scratch}/headed", header=True)
    assert headed.columns == ["id", "x", "s"]
    assert sorted(tuple(r) for r in headed.collect()) == [(1, 2.5, "a"), (2, -1.0, None)]
    bare = read_csv(spark, f"{scratch}/bare")
    assert bare.columns == ["_c0", "_c1", "_c2"] and bare.count() == 2
    typed = read_csv(spark, f"{scratch}/bare", schema="id long, x double, s string")
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 2.5, "a"), (2, -1.0, None)]
