"""Statistics of one waveform record held as an array column.

A record's readings arrive as one ``array<int>`` (nominally 51 items).  Each
statistic is a higher-order Spark expression over that array, so records are
reduced where they are read, with no shuffle and no Python worker.  The moments,
which need several passes over the readings, are computed for batches of records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from quakelens.functions.columns import col


def as_doubles(a: str | Column) -> Column:
    return col(a).cast("array<double>")


def is_complete(a: str | Column) -> Column:
    """True when the array is present, non-empty and holds no null item."""
    arr = col(a)
    return F.coalesce(
        arr.isNotNull() & (F.size(arr) > 0) & ~F.exists(arr, lambda x: x.isNull()),
        F.lit(False),
    )


def array_sum(a: str | Column) -> Column:
    return F.aggregate(as_doubles(a), F.lit(0.0), lambda s, x: s + x)


def row_mean(a: str | Column) -> Column:
    """Mean of the readings."""
    return array_sum(a) / F.size(col(a))


def row_median(a: str | Column) -> Column:
    """Exact median; the mean of the two middle readings when the count is even."""
    s = F.array_sort(as_doubles(a))
    n = F.size(col(a))
    lower = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(s, (F.floor(n / 2) + 1).cast("int"))
    return (lower + upper) / 2.0


def row_min(a: str | Column) -> Column:
    return F.array_min(as_doubles(a))


def row_max(a: str | Column) -> Column:
    return F.array_max(as_doubles(a))


def row_rms(a: str | Column) -> Column:
    """Root of the mean square of the readings, not centred."""
    squares = F.aggregate(as_doubles(a), F.lit(0.0), lambda s, x: s + x * x)
    return F.sqrt(squares / F.size(col(a)))


def central_moment(a: str | Column, mean: Column, power: int) -> Column:
    """Mean of (reading - mean) ** power."""
    total = F.aggregate(as_doubles(a), F.lit(0.0), lambda s, x: s + F.pow(x - mean, power))
    return total / F.size(col(a))


def row_moments(rows: DataFrame, samples: str = "samples") -> DataFrame:
    """``rows`` with ``n, mean, m2, m3, m4`` in place of their readings: count, mean and central moments.

    Every record must be complete.  The readings of a whole batch are reduced at once.
    """
    at = rows.columns.index(samples)
    kept = [f for f in rows.schema.fields if f.name != samples]
    out = StructType([*kept, StructField("n", IntegerType()), *[StructField(m, DoubleType()) for m in ("mean", "m2", "m3", "m4")]])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = pc.list_value_length(batch.column(at)).to_numpy()
            values = batch.column(at).flatten().to_numpy().astype(float)
            starts = np.cumsum(n) - n
            mean = np.add.reduceat(values, starts) / n
            gap = values - np.repeat(mean, n)
            square = gap * gap
            moments = [np.add.reduceat(power, starts) / n for power in (square, square * gap, square * square)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(n, pa.int32()), *map(pa.array, [mean, *moments])],
                                             names=out.fieldNames())

    return rows.mapInArrow(reduce, out)


def zero_crossings(a: str | Column) -> Column:
    """Positive-going zero crossings: positions i with a[i-1] < 0 <= a[i]."""
    arr = col(a)
    n = F.size(arr)
    before = F.slice(arr, 1, F.greatest(n - 1, F.lit(0)))
    after = F.slice(arr, 2, F.greatest(n - 1, F.lit(0)))
    hits = F.zip_with(before, after, lambda p, c: (p < 0) & (c >= 0))
    return F.size(F.filter(hits, lambda h: h))


def waveform_columns(samples: str = "samples") -> dict[str, Column]:
    """The five record statistics, keyed by output column name."""
    return {
        "mean": row_mean(samples),
        "median": row_median(samples),
        "min": row_min(samples),
        "max": row_max(samples),
        "rms": row_rms(samples),
    }
