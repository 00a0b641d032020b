"""Feature transforms: scaling, first principal components and grouped features.

Fitting any of these is one aggregation pass over the data (deviations,
covariances); only the resulting handful of numbers reaches the driver, where
a small symmetric eigen-problem gives the principal axes.  Applying them is a
projection with the fitted numbers as literals, so it runs in generated code.

The grouped-feature transform is saved as a ``SQLTransformer`` stage, so a
``PipelineModel`` that includes it can be written and reloaded with MLlib's own
persistence and applied to batch or streaming DataFrames alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelens.operators.rounds import matrices


def sql_double(x: float) -> str:
    """A double literal for Spark SQL that reads back as exactly ``x``."""
    if math.isnan(x) or math.isinf(x):
        raise ValueError(f"cannot embed {x!r} as a model parameter")
    return f"{x!r}D"


def _quoted(name: str) -> str:
    return f"`{name}`"


# ---------------------------------------------------------------- scalings

def fit_scaling(df: DataFrame, cols: Sequence[str], method: str = "std") -> dict[str, tuple[float, float]]:
    """Fit ``(shift, divisor)`` per column in one aggregate.

    ``std``: no shift, sample standard deviation (the saved regime model).
    ``zscore``: mean and population standard deviation (the notebook study).
    ``minmax``: minimum and range.
    A divisor of 0 (a constant column) is kept; the transform then maps the
    column to 0 (``std``, ``zscore``) or 0.5 (``minmax``).
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        if method == "std":
            aggs += [F.lit(0.0).alias(f"a{i}"), F.stddev_samp(v).alias(f"b{i}")]
        elif method == "zscore":
            aggs += [F.avg(v).alias(f"a{i}"), F.stddev_pop(v).alias(f"b{i}")]
        elif method == "minmax":
            aggs += [F.min(v).alias(f"a{i}"), (F.max(v) - F.min(v)).alias(f"b{i}")]
        else:
            raise ValueError(f"unknown scaling {method!r}")
    row = df.agg(*aggs).first()
    return {c: (float(row[f"a{i}"] or 0.0), float(row[f"b{i}"] or 0.0)) for i, c in enumerate(cols)}


def scaled_column(c: str, shift: float, divisor: float, method: str = "std") -> Column:
    v = F.col(c).cast("double")
    if divisor == 0.0:
        return F.lit(0.5 if method == "minmax" else 0.0)
    return (v - F.lit(shift)) / F.lit(divisor) if shift else v / F.lit(divisor)


def apply_scaling(df: DataFrame, params: dict[str, tuple[float, float]], method: str = "std") -> DataFrame:
    """Replace each fitted column by its scaled value, keeping column order."""
    return df.select(*[
        scaled_column(c, *params[c], method=method).alias(c) if c in params else F.col(c) for c in df.columns
    ])


# ---------------------------------------------------------------- grouped features

@dataclass
class FeatureGroup:
    """Columns reduced together to their first principal component."""
    name: str
    columns: list[str]


@dataclass
class GroupedFeatures:
    """A fitted grouped-feature transform.

    Every column is divided by its sample standard deviation without centring;
    each group becomes the projection of its scaled columns on the group's
    first principal axis (not centred, first non-zero loading positive); the
    independent columns follow, scaled.
    """
    groups: list[FeatureGroup]
    independent: list[str]
    deviations: dict[str, float]
    loadings: dict[str, list[float]] = field(default_factory=dict)
    explained: dict[str, float] = field(default_factory=dict)

    def scaled_sql(self, c: str) -> str:
        s = self.deviations[c]
        return "0.0D" if s == 0.0 else f"(CAST({_quoted(c)} AS DOUBLE) / {sql_double(s)})"

    def component_sql(self, group: FeatureGroup) -> str:
        v = self.loadings[group.name]
        if len(group.columns) == 2 and abs(abs(v[0]) - abs(v[1])) < 1e-12 and v[0] > 0:
            # Two scaled columns: the axis is (1, sign r) / sqrt 2 exactly.
            op = "+" if v[1] > 0 else "-"
            return (f"(({self.scaled_sql(group.columns[0])} {op} {self.scaled_sql(group.columns[1])})"
                    f" / {sql_double(math.sqrt(2.0))})")
        terms = [f"{sql_double(w)} * {self.scaled_sql(c)}" for w, c in zip(v, group.columns)]
        return "(" + " + ".join(terms) + ")"

    @property
    def feature_names(self) -> list[str]:
        return [g.name for g in self.groups] + [f"scaled_{c}" for c in self.independent]

    def feature_sql(self) -> list[tuple[str, str]]:
        out = [(g.name, self.component_sql(g)) for g in self.groups]
        out += [(f"scaled_{c}", self.scaled_sql(c)) for c in self.independent]
        return out

    def feature_columns(self) -> list[Column]:
        return [F.expr(expr).alias(name) for name, expr in self.feature_sql()]

    def transformer(self) -> SQLTransformer:
        """A persistable stage that appends the feature columns to its input."""
        exprs = ", ".join(f"{expr} AS {_quoted(name)}" for name, expr in self.feature_sql())
        return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")

    def stages(self, output: str = "features") -> list:
        return [self.transformer(), VectorAssembler(inputCols=self.feature_names, outputCol=output)]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus the features as ``array<double>``."""
        return df.select(*keep, F.array(*self.feature_columns()).alias("features"))


def _principal_axis(cov: np.ndarray) -> tuple[list[float], float]:
    values, vectors = np.linalg.eigh(cov)
    v = vectors[:, int(np.argmax(values))]
    nonzero = np.flatnonzero(np.abs(v) > 1e-15)
    if len(nonzero) and v[nonzero[0]] < 0:
        v = -v
    total = float(values.sum())
    explained = float(values.max() / total) if total > 0 else float("nan")
    return [float(x) for x in v], explained


def sample_covariances(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """The sample covariance matrix of complete columns; zeros for fewer than two rows.

    Each partition adds up matrix products of its rows and hands back one small matrix.
    """
    width = len(cols)

    def join(one: np.ndarray | None, other: np.ndarray) -> np.ndarray:
        # A line each: the rows' number, their means, and the products of their distances from the means.
        if one is None:
            return other
        n, gap = one[0, 0] + other[0, 0], other[1] - one[1]
        share = other[0, 0] / n
        return np.vstack([np.full(width, n), one[1] + gap * share, one[2:] + other[2:] + np.outer(gap, gap) * one[0, 0] * share])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in matrices(batches):
            # Counted from the first row, so that equal values have no spread at all.
            gaps = x - x[:, :1]
            means = gaps.mean(axis=1)
            gaps -= means[:, None]
            total = join(total, np.vstack([np.full(width, x.shape[1]), x[:, 0] + means, gaps @ gaps.T]))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    values = df.select(F.array(*[F.col(c).cast("double") for c in cols]))
    parts = [np.frombuffer(r["sums"]).reshape(-1, width) for r in values.mapInArrow(measure, "sums binary").collect()]
    total = reduce(join, parts, None)
    return total[2:] / (total[0, 0] - 1) if total is not None and total[0, 0] > 1 else np.zeros((width, width))


def fit_grouped_features(df: DataFrame, groups: Sequence[FeatureGroup], independent: Sequence[str]) -> GroupedFeatures:
    """Fit deviations and group axes in a single pass over rows without missing values."""
    cols = [c for g in groups for c in g.columns] + list(independent)
    covariances = sample_covariances(df, cols)
    deviations = dict(zip(cols, np.sqrt(np.diag(covariances)).tolist()))
    model = GroupedFeatures(list(groups), list(independent), deviations)
    for g in groups:
        k = len(g.columns)
        cov = np.zeros((k, k))
        for i, a in enumerate(g.columns):
            sa = deviations[a]
            cov[i, i] = 1.0 if sa > 0 else 0.0
            for j in range(i + 1, k):
                b = g.columns[j]
                sb = deviations[b]
                c = float(covariances[cols.index(a), cols.index(b)])
                cov[i, j] = cov[j, i] = c / (sa * sb) if sa > 0 and sb > 0 else 0.0
        if k == 2 and cov[0, 1] != 0.0:
            # The closed form for two columns: equal weights, signed by r.
            h = 1.0 / math.sqrt(2.0)
            v = [h, h if cov[0, 1] > 0 else -h]
            explained = (1.0 + abs(cov[0, 1])) / (cov[0, 0] + cov[1, 1])
        else:
            v, explained = _principal_axis(cov)
        model.loadings[g.name] = v
        model.explained[g.name] = explained
    return model


# The regime model's preset: two correlated pairs, four independent columns.
REGIME_GROUPS = [
    FeatureGroup("pc_seismic_wind", ["rms_x_axis_x100", "windspeed"]),
    FeatureGroup("pc_pressure_temperature", ["pressure", "air_temperature"]),
]
REGIME_INDEPENDENT = ["mean_x_axis_crossings", "mean_y_axis_crossings", "mean_z_axis_crossings", "wind_direction"]

# The mixture model's preset: a wider seismic group and five independents.
MIXTURE_GROUPS = [
    FeatureGroup("pc_seismic_wind", ["median_x_axis", "first_x_axis", "maximum_x_axis", "rms_x_axis_x100",
                                     "rms_y_axis_x100", "rms_z_axis_x100", "windspeed"]),
    FeatureGroup("pc_pressure_temperature", ["pressure", "air_temperature"]),
]
MIXTURE_INDEPENDENT = ["minimum_x_axis", "mean_x_axis_crossings", "mean_y_axis_crossings",
                       "mean_z_axis_crossings", "wind_direction"]
MIXTURE_COLUMNS = [c for g in MIXTURE_GROUPS for c in g.columns] + MIXTURE_INDEPENDENT
