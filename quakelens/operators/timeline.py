"""Work along a time axis: nearest readings, last usable values, groups by gaps.

All three deal rows out by time buckets.  The borders come from a sample of the
times, so that a dense period gets as many buckets as it needs.  Rows are
shuffled once, by bucket, and scanned in time order within it.  What a bucket
needs from those around it (the last reading before it, the first one after)
comes from a small table with one row per bucket.

An instant that fills a bucket of its own may hold any share of the rows.  Its
rows all have the same answer, so they take it from that small table and are
never gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelens.functions.columns import is_finite, is_present

# Rows that one bucket holds where there are many; small inputs get a bucket per core.
BUCKET_ROWS = 500_000
MAX_BUCKETS = 20_000
# Sampled times for each bucket.
SAMPLED_TIMES = 100


@dataclass
class TimeBuckets:
    """Buckets over a time axis; ``alone`` lists those that hold a single instant."""
    borders: list[float]
    alone: list[int]

    def add(self, df: DataFrame, time: str = "_t") -> DataFrame:
        """``df`` with the number of each row's ``_bucket``; ``time`` is never null or NaN."""
        if not self.borders:
            return df.withColumn("_bucket", F.lit(0))
        numbered = Bucketizer(splits=[-math.inf, *self.borders, math.inf], inputCol=time, outputCol="_bucket").transform(df)
        return numbered.withColumn("_bucket", F.col("_bucket").cast("int"))


def time_buckets(times: DataFrame, partitions: int | None = None) -> TimeBuckets:
    """Buckets of about equal size for the rows of a single column of times."""
    name = times.columns[0]
    times = times.where(is_finite(name))
    rows = times.count()
    wanted = partitions or max(times.sparkSession.sparkContext.defaultParallelism, min(-(-rows // BUCKET_ROWS), MAX_BUCKETS))
    if rows == 0 or wanted == 1:
        return TimeBuckets([], [])
    few = times if rows <= wanted * SAMPLED_TIMES else times.sample(wanted * SAMPLED_TIMES / rows, seed=0)
    shares = F.array(*[F.lit(i / wanted) for i in range(1, wanted)])
    marks = few.agg(F.percentile_approx(F.col(name).cast("double"), shares, 10 * wanted)).first()[0] or []
    borders: list[float] = []
    alone = []
    for mark in sorted(set(marks)):
        if not borders or mark > borders[-1]:
            borders.append(mark)
        if marks.count(mark) > 1:
            borders.append(math.nextafter(mark, math.inf))
            alone.append(len(borders) - 1)
    return TimeBuckets(borders, alone)


def _matches(left: DataFrame, right: DataFrame, left_time: str, right_time: str, right_id: str,
             tracks: dict[str, Column], direction: str, by: Sequence[str], tolerance: float | None, unit: float,
             partitions: int | None) -> DataFrame:
    """``_left`` (all left columns) and, per track, the matching right struct with its time ``t``.

    A track is a struct over the right columns, null where that row cannot be
    matched.  Every track finds its own match.
    """
    if direction not in ("backward", "nearest"):
        raise ValueError("direction must be 'backward' or 'nearest'")
    keyed = F.lit(True)
    for b in by:
        keyed = keyed & F.col(b).isNotNull()
    names = [f"_by{i}" for i in range(len(by))]
    groups = [F.col(b).alias(n) for n, b in zip(names, by)]
    l_time, r_time = (F.col(c).cast("double") for c in (left_time, right_time))
    can_match = is_present(l_time) & keyed
    readings = right.where(is_present(r_time) & keyed)
    buckets = time_buckets(left.where(can_match).select(l_time.alias("t"))
                           .unionAll(readings.select(r_time.alias("t"))), partitions)

    # Right rows sort before left rows at an equal time; among right rows the smaller id sorts last.
    rows = left.select(*groups, F.when(can_match, l_time).otherwise(0.0).alias("_t"), F.lit(1).alias("_side"),
                       F.struct(*left.columns).alias("_left"), can_match.alias("_can"))
    rows = buckets.add(rows)
    # Rows without a usable time or group match nothing; they are spread over buckets of their own.
    spread = -1 - F.pmod(F.xxhash64("_left"), F.lit(len(buckets.borders) + 1)).cast("int")
    rows = rows.withColumn("_bucket", F.when(F.col("_can"), F.col("_bucket")).otherwise(spread))
    found = readings.select(*groups, r_time.alias("_t"), F.lit(0).alias("_side"), F.col(right_id).alias("_id"),
                            *[track.alias(name) for name, track in tracks.items()])
    both = rows.unionByName(buckets.add(found), allowMissingColumns=True)

    place = [*names, "_bucket"]
    in_order = Window.partitionBy(*place).orderBy("_t", "_side", F.desc("_id"))
    edge_aggs, edge_columns = [], []
    across = Window.partitionBy(*names).orderBy("_bucket") if names else Window.orderBy("_bucket")
    for name in tracks:
        usable = F.col(name).isNotNull()
        last_key = F.when(usable, F.struct("_t", (F.lit(-1) * F.col("_id")).alias("i")))
        edge_aggs.append(F.max_by(name, last_key).alias(f"{name}_last"))
        edge_columns.append(F.last(f"{name}_last", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{name}_before"))
        edge_columns.append(F.col(f"{name}_last"))
        if direction == "nearest":
            edge_aggs.append(F.min_by(name, F.when(usable, F.struct("_t", "_id"))).alias(f"{name}_first"))
            edge_columns.append(F.first(f"{name}_first", ignorenulls=True).over(
                across.rowsBetween(1, Window.unboundedFollowing)).alias(f"{name}_after"))
    # One row per group and bucket.
    edges = both.groupBy(*place).agg(*edge_aggs).select(*place, *edge_columns)

    crowd = F.col("_bucket").isin(buckets.alone) if buckets.alone else F.lit(False)
    scanned = both.where(~crowd)
    for name in tracks:
        scanned = scanned.withColumn(f"{name}_back", F.last(name, ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if direction == "nearest":
        ahead = Window.partitionBy(*place).orderBy(F.desc("_t"), F.desc("_side"), F.desc("_id"))
        for name in tracks:
            scanned = scanned.withColumn(f"{name}_next", F.last(name, ignorenulls=True).over(
                ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    answered = scanned.where("_side = 1").join(edges, place, "left")
    if buckets.alone:
        # All rows of such a bucket share one instant: its own last reading, if any, is at gap 0.
        at_once = rows.where(crowd).join(edges, place, "left")
        for name in tracks:
            at_once = at_once.withColumn(f"{name}_back", F.col(f"{name}_last"))
        answered = answered.unionByName(at_once, allowMissingColumns=True)

    picked = []
    for name in tracks:
        match = F.coalesce(f"{name}_back", f"{name}_before")
        if direction == "nearest":
            ahead_of = F.coalesce(f"{name}_next", f"{name}_after")
            sooner = ahead_of["t"] - F.col("_t") < F.col("_t") - match["t"]
            match = F.when(match.isNull() | sooner, F.coalesce(ahead_of, match)).otherwise(match)
        if tolerance is not None:
            match = F.when(F.abs(F.col("_t") - match["t"]) * F.lit(float(unit)) <= F.lit(float(tolerance)), match)
        picked.append(F.when(F.col("_can"), match).alias(name))
    return answered.select("_left", *picked)


def asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str, right_id: str,
              carry: Sequence[str], direction: str = "backward", by: Sequence[str] = (), tolerance: float | None = None,
              unit: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Give each left row the right row nearest in time.

    ``backward`` takes the latest right row at or before the left time;
    ``nearest`` the smallest absolute gap, the earlier row on a tie.  Among
    right rows at the same time the smaller ``right_id`` (a number) wins.
    ``by`` names columns of both sides that must be equal, such as a station.
    A match further away than ``tolerance`` does not count; ``unit`` says how
    many units of the tolerance one unit of the time columns holds.

    Returns the left columns plus ``right_id``, ``right_time`` and ``carry``,
    all null with no match.  Rows whose time is null or NaN, or with a null in
    ``by``, match nothing.
    """
    match = F.struct(F.col(right_id).alias("id"), F.col(right_time).cast("double").alias("t"),
                     F.struct(*[F.col(c).alias(c) for c in carry]).alias("carry"))
    found = _matches(left, right, left_time, right_time, right_id, {"_match": match}, direction, by, tolerance, unit,
                     partitions)
    return found.select("_left.*", F.col("_match.id").alias(right_id), F.col("_match.t").alias(right_time),
                        *[F.col(f"_match.carry.{c}").alias(c) for c in carry])


def last_values(left: DataFrame, right: DataFrame, left_time: str, right_time: str, right_id: str,
                measures: Sequence[str], by: Sequence[str] = (), max_age: float | None = None, unit: float = 1.0,
                partitions: int | None = None) -> DataFrame:
    """Give each left row the last usable value of every measure at or before its time.

    A value is usable when it is neither null, NaN nor infinite, and at most
    ``max_age`` old (see ``asof_join`` for ``unit``, ``by`` and ties).  The
    measures of one row may come from different right rows; all of them are
    found in the same scan.
    """
    tracks = {f"_value{i}": F.when(is_finite(m), F.struct(F.col(right_time).cast("double").alias("t"), F.col(m).alias("value")))
              for i, m in enumerate(measures)}
    found = _matches(left, right, left_time, right_time, right_id, tracks, "backward", by, max_age, unit, partitions)
    return found.select("_left.*", *[F.col(f"{t}.value").alias(m) for t, m in zip(tracks, measures)])


def number_by_gaps(moments: DataFrame, time: str, max_gap: float, name: str = "number",
                   partitions: int | None = None) -> DataFrame:
    """Number the stretches of time in which moments follow each other closely.

    ``moments`` has one row per distinct ``time``.  A moment more than
    ``max_gap`` after the one before it opens a new stretch; stretches are
    numbered from 1 without gaps, in order of time, and may run over any number
    of buckets.  The rows are read several times, so save them first.
    """
    buckets = time_buckets(moments.select(time), partitions)
    placed = buckets.add(moments.withColumn("_t", F.col(time).cast("double")))
    within = Window.partitionBy("_bucket").orderBy("_t")
    opens = F.coalesce((F.col("_t") - F.lag("_t").over(within) > max_gap).cast("long"), F.lit(0))
    counted = placed.withColumn("_opens", opens).withColumn("_nth", F.sum("_opens").over(within))
    # One row per bucket: does its first moment open a stretch, and how many were opened before it?
    edges = counted.groupBy("_bucket").agg(F.min("_t").alias("first"), F.max("_t").alias("last"), F.max("_nth").alias("opened"))
    order = Window.orderBy("_bucket")
    fresh = F.coalesce((F.col("first") - F.lag("last").over(order) > max_gap).cast("long"), F.lit(1))
    edges = edges.withColumn("_fresh", fresh).select(
        "_bucket", (F.sum(F.col("_fresh") + F.col("opened")).over(order) - F.col("opened")).alias("_base"))
    return counted.join(edges, "_bucket").withColumn(name, F.col("_base") + F.col("_nth")).select(*moments.columns, name)
