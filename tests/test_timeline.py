"""Joins and groups along a time axis, against plain Python on rows made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quakelens.operators.timeline import asof_join, last_values, number_by_gaps, time_buckets
from quakelens.plans import models, regimes, waveforms

PLACES = ["north", "south", None]


def _readings(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Records and readings of two stations, with a long silence, a crowded second and unusable rows."""
    r = random.Random(seed)

    def time() -> float:
        return r.choice([float(r.randint(0, 60)), float(r.randint(500, 520)), 700.0, 700.0, 1000.0 + r.random()])

    left = [(i, r.choice(PLACES), time()) for i in range(400)] + [(900, "north", None), (901, "north", math.nan), (902, "west", 5.0)]
    right = [(i, r.choice(PLACES), time(), r.choice([None, math.nan, float(i)]), r.choice([None, i])) for i in range(150)]
    return left, right + right[:20] + [(950, "north", None, 1.0, 1), (951, "south", math.nan, 1.0, 1)]


def _expected(left: list[tuple], right: list[tuple], direction: str, by: bool, tolerance: float | None, usable) -> dict:
    found = {}
    for key, place, t in left:
        best = None
        for row in right:
            ok = t is not None and row[2] is not None and not math.isnan(t) and not math.isnan(row[2]) and usable(row)
            if not ok or (by and (place is None or place != row[1])) or (direction == "backward" and row[2] > t):
                continue
            if tolerance is not None and abs(t - row[2]) * 2 > tolerance:
                continue
            rank = (abs(t - row[2]), row[2], row[0])
            if best is None or rank < best[0]:
                best = (rank, row)
        found[key] = best and best[1]
    return found


def _frames(spark, left, right):
    return (spark.createDataFrame(left, "k long, place string, t double").repartition(3),
            spark.createDataFrame(right, "rid long, place string, rt double, v double, w long").repartition(3))


@pytest.mark.parametrize("partitions", [1, 3, 40])
@pytest.mark.parametrize("direction,by,tolerance", [("backward", False, None), ("backward", True, 30.0), ("nearest", False, 30.0),
                                                    ("nearest", True, None)])
def test_asof_join_equals_brute_force(spark, partitions, direction, by, tolerance):
    left, right = _readings(partitions)
    got = asof_join(*_frames(spark, left, right), "t", "rt", "rid", ["v"], direction, ["place"] if by else [], tolerance, 2.0,
                    partitions).collect()
    expected = _expected(left, right, direction, by, tolerance, lambda row: True)
    assert Counter(r["k"] for r in got) == Counter(k for k, *_ in left)
    assert {r["k"]: (r["rid"], r["rt"]) for r in got} == {k: (m[0], m[2]) if m else (None, None) for k, m in expected.items()}


@pytest.mark.parametrize("partitions", [1, 25])
def test_last_values_come_from_different_readings(spark, partitions):
    left, right = _readings(7)
    got = last_values(*_frames(spark, left, right), "t", "rt", "rid", ["v", "w"], ["place"], 90.0, 2.0, partitions).collect()
    v = _expected(left, right, "backward", True, 90.0, lambda row: row[3] is not None and not math.isnan(row[3]))
    w = _expected(left, right, "backward", True, 90.0, lambda row: row[4] is not None)
    assert len(got) == len(left)
    assert {r["k"]: (r["v"], r["w"]) for r in got} == {k: (v[k] and v[k][3], w[k] and w[k][4]) for k in v}
    assert any(v[k] and w[k] and v[k][0] != w[k][0] for k in v)


def test_joins_in_time_without_readings(spark):
    left, right = _frames(spark, [(1, "north", 5.0)], [(1, "north", 9.0, 1.0, 1)])
    assert asof_join(left, right, "t", "rt", "rid", ["v"]).first()["rid"] is None
    assert asof_join(left, right.limit(0), "t", "rt", "rid", ["v"], "nearest").first()["rid"] is None
    assert asof_join(left.limit(0), right, "t", "rt", "rid", ["v"]).collect() == []


def test_a_crowded_instant_gets_a_bucket_of_its_own(spark):
    times = spark.createDataFrame([(float(i),) for i in range(50)] + [(20.0,)] * 100, "t double")
    buckets = time_buckets(times, 10)
    sizes = {r["_bucket"]: r for r in buckets.add(times, "t").groupBy("_bucket").agg(
        F.count("t").alias("n"), F.countDistinct("t").alias("times")).collect()}
    assert [sizes[b]["times"] for b in buckets.alone] == [1] and sizes[buckets.alone[0]]["n"] == 101


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_stretches_run_over_any_number_of_buckets(spark, partitions):
    r = random.Random(1)
    times = sorted({r.randint(0, 300) * 10 for _ in range(60)} | set(range(5000, 5400, 3)) | {9000})
    expected, number = {}, 0
    for before, t in zip([None, *times], times):
        number += before is None or t - before > 40
        expected[t] = number
    rows = spark.createDataFrame([(t,) for t in times], "t long").repartition(5)
    assert {r["t"]: r["n"] for r in number_by_gaps(rows, "t", 40, "n", partitions).collect()} == expected


@pytest.mark.parametrize("partitions", [1, 50])
def test_a_quake_may_last_long_and_run_across_sols(spark, partitions):
    # Candidates made up for the test: one long quake over midnight, two records in one second, one quake alone.
    starts = [(i, 3, 355_000 + 60 * i, 10.0 + i % 7) for i in range(10)] + [(20, 4, 355_660, 16.0), (21, 4, 355_660, 16.0)]
    starts += [(30, 9, 800_000, 1.0)]
    rows = spark.createDataFrame(starts, "archived_record_number long, data_acquisition_sol int, start long, rms_x_axis_x100 double")
    got = sorted(tuple(r) for r in regimes._quakes(rows, 120, partitions).collect())
    assert got == [(1, 3, 355_000, 355_660, 12, 16.0, 6), (2, 9, 800_000, 800_000, 1, 1.0, 30)]


def test_raw_records_are_scored_with_recent_weather(spark, small):
    got = {r["archived_record_number"]: r for r in waveforms.raw_record_classification(spark, small).collect()}
    summaries = {r["archived_record_number"]: r for r in waveforms.summary_from_waveforms(spark, small).collect()}
    assert set(got) == set(summaries)
    times = {r[0]: r[1] for r in waveforms.waveforms(spark, small).groupBy("archived_record_number").agg(F.min("seismic_sol")).collect()}
    readings = [r.asDict() for r in waveforms.weather(spark, small).collect()]
    for key, row in got.items():
        assert row["rms_x_axis_x100"] == summaries[key]["rms_x_axis_x100"]
        for measure in waveforms.WEATHER_MEASURES:
            usable = [r for r in readings if r["decimal_sol"] <= times[key] and r[measure] is not None and math.isfinite(r[measure])]
            last = max(usable, key=lambda r: (r["decimal_sol"], -r["reading_id"]), default=None)
            fresh = last is not None and (times[key] - last["decimal_sol"]) * 88775 <= 3600
            assert row[measure] == (last[measure] if fresh else None)
        complete = all(row[m] is not None for m in waveforms.WEATHER_MEASURES)
        assert (row["prediction"] is not None) == (row["meaning"] is not None) == complete
    assert any(r["prediction"] is None for r in got.values()) and any(r["prediction"] is not None for r in got.values())
    strict = waveforms.raw_record_classification(spark, small, max_age=0.0)
    assert strict.where("prediction is not null").count() < len([r for r in got.values() if r["prediction"] is not None])
