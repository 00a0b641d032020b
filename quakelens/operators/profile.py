"""Profiling aggregates: describe, quantiles, moments, missing values, correlations.

Every profile is one aggregation pass: Spark computes partial aggregates in
each map task and merges them after a small shuffle (or none, for a global
aggregate).  The wide one-row-per-group result is then turned into a long
``(group..., column, statistic...)`` table with ``inline``, a row-local step.

Expressions are written as SQL text and parsed once in the JVM: a profile of
two dozen columns has hundreds of expressions, and building each from Python
objects one call at a time would cost more than running the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelens.functions.columns import sql_finite, sql_present
from quakelens.session import cut_lineage, saved_table


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _long(wide: DataFrame, by: Sequence[str], structs: list[str]) -> DataFrame:
    """Reshape one wide row per group into one row per (group, column)."""
    return wide.select(*by, F.expr(f"inline(array({', '.join(structs)}))"))


def _agg(df: DataFrame, by: Sequence[str], exprs: list[str]) -> DataFrame:
    aggs = [F.expr(e) for e in exprs]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _finite_values(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``by`` plus ``v0, v1, ...``: each column as a double, null when not finite."""
    return df.selectExpr(*[q(b) for b in by],
                         *[f"CASE WHEN {sql_finite(q(c))} THEN CAST({q(c)} AS DOUBLE) END AS v{i}"
                           for i, c in enumerate(cols)])


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), quartiles: bool = False) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column.

    Null, NaN and infinite values are ignored.  With ``quartiles`` the exact
    25/50/75 % points are added (``exact_quantiles``), linearly interpolated
    between order statistics and placed between min and max.  Returns one row per (group, column) with
    numeric statistics.
    """
    by = list(by)
    # A row per value: one short aggregate for all columns runs many times faster than a wide one with five per column.
    values = f"posexplode(array({', '.join(f'v{i}' for i in range(len(cols)))})) AS (_at, _value)"
    stats = _finite_values(df, cols, by).selectExpr(*[q(b) for b in by], values).groupBy(*by, "_at").agg(
        F.count("_value").alias("count"), F.avg("_value").alias("mean"), F.stddev_samp("_value").alias("stddev"),
        F.min("_value").alias("min"), F.max("_value").alias("max"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_at int, column string").hint("broadcast")
    # Without groups, a table without rows still has a line per column.
    stats = stats.join(names, "_at", "inner" if by else "right").select(
        *by, "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "max")
    if not quartiles:
        return stats
    points = exact_quantiles(df, cols, (0.25, 0.5, 0.75), by)
    # Both sides hold one row per (group, column).
    out = stats.join(points, [*by, "column"], "left")
    return out.select(*by, "column", "count", "mean", "stddev", "min", F.col("q0").alias("q25"),
                      F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                    by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Exact ``probs`` points of each column per group, linearly interpolated.

    The p point of the n sorted values v0..v(n-1) is v(lo) + f (v(hi) - v(lo))
    where (n - 1) p = lo + f.  A sketch first brackets every p point between
    two values a few ``n / accuracy`` ranks apart.  Only distinct values inside
    a bracket are then counted one by one and ordered; all others are counted
    together, as lying between two brackets, which leaves the ranks as they are.
    A point that is found outside its bracket has the brackets widened.

    ``df`` is read twice, so save it first if it is costly.  Returns ``by``,
    ``column`` and ``q0, q1, ...`` (one per p); a column with no finite value in
    a group has no row.
    """
    by = list(by)
    vals = _finite_values(df, cols, by)
    margin = 2.0 / accuracy
    while True:
        hits = cut_lineage(_around_quantiles(vals, cols, probs, by, margin, accuracy))
        if hits.where("outside").isEmpty():
            break
        margin *= 4
    at = [f"(total - 1) * {float(p)!r}D" for p in probs]
    points = []
    for j, a in enumerate(at):
        low, high = (f"max(CASE WHEN {rank}({a}) >= before AND {rank}({a}) < upto THEN value END)" for rank in ("floor", "ceil"))
        points.append(f"{low} + max({a} - floor({a})) * ({high} - {low}) AS q{j}")
    return _agg(hits, [*by, "column"], points)


def _place(value: str, outside: bool) -> str:
    return f"named_struct('value', {value}, 'outside', {str(outside).lower()})"


def _around_quantiles(vals: DataFrame, cols: Sequence[str], probs: Sequence[float], by: list[str], margin: float,
                      accuracy: int) -> DataFrame:
    """``column, value, outside, before, upto, total``: the values at the ranks around each p point.

    ``before`` and ``upto`` are the ranks that the value spans; ``outside`` marks
    values that stand for all between two brackets.
    """
    edges = ", ".join(f"{min(max(p + side * margin, 0.0), 1.0)!r}D" for p in sorted(probs) for side in (-1, 1))
    sketch = saved_table(_agg(vals, by, [f"percentile_approx(v{i}, array({edges}), {int(accuracy)}) AS b{i}"
                                         for i in range(len(cols))]))
    if by:
        # One row per group, broadcast by Spark where that is small.
        named = sketch.select(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], *[f"b{i}" for i in range(len(cols))])
        same = [F.col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)]
        placed = vals.join(named, same)
    else:
        found = sketch.first()
        placed = vals.select("*", *[F.lit(found[f"b{i}"]).cast("array<double>").alias(f"b{i}") for i in range(len(cols))])
    structs = []
    for i, c in enumerate(cols):
        cases = [f"WHEN v{i} < b{i}[0] THEN {_place("double('-Infinity')", True)}"]
        for k in range(len(probs)):
            if k:
                cases.append(f"WHEN v{i} < b{i}[{2 * k}] THEN {_place(f'b{i}[{2 * k - 1}]', True)}")
            cases.append(f"WHEN v{i} <= b{i}[{2 * k + 1}] THEN {_place(f'v{i}', False)}")
        cases.append(f"WHEN v{i} IS NOT NULL THEN {_place(f'b{i}[{2 * len(probs) - 1}]', True)}")
        structs.append(f"named_struct('column', {_lit(c)}, 'place', CASE {' '.join(cases)} END)")
    spread = placed.select(*by, F.expr(f"inline(array({', '.join(structs)}))")).where("place IS NOT NULL")
    counted = spread.groupBy(*by, "column", "place.value", "place.outside").agg(
        F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*by, "column")
    upto = F.sum("n").over(whole.orderBy("value", "outside").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("upto", upto).withColumn("total", F.sum("n").over(whole)).withColumn("before", F.col("upto") - F.col("n"))
    wanted = " OR ".join(f"({rank}((total - 1) * {float(p)!r}D) >= before AND {rank}((total - 1) * {float(p)!r}D) < upto)"
                         for p in probs for rank in ("floor", "ceil"))
    return ranked.where(wanted)


def approximate_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-memory sketch (rank error about count / accuracy).

    ``count`` is exact; each quartile is a value of the column.
    """
    exprs, structs = [], []
    for i, c in enumerate(cols):
        exprs += [f"count(v{i}) AS n{i}", f"percentile_approx(v{i}, array(0.25, 0.5, 0.75), {int(accuracy)}) AS q{i}"]
        structs.append(f"named_struct('column', {_lit(c)}, 'count', n{i}, 'q25', q{i}[0], 'q50', q{i}[1], "
                       f"'q75', q{i}[2])")
    return _long(_agg(_finite_values(df, cols, []), [], exprs), [], structs)


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Position, count, mean and sample standard deviation of each column."""
    exprs, structs = ["count(1) AS n"], []
    for i, c in enumerate(cols):
        exprs += [f"avg(CAST({q(c)} AS DOUBLE)) AS mean{i}", f"stddev_samp(CAST({q(c)} AS DOUBLE)) AS sd{i}"]
        structs.append(f"named_struct('position', {i + 1}, 'column', {_lit(c)}, 'n', n, 'mean', mean{i}, "
                       f"'stddev', sd{i})")
    return _long(_agg(df, [], exprs), [], structs)


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nulls, NaN and infinities of each column, and their sum."""
    exprs, structs = ["count(1) AS records"], []
    for i, c in enumerate(cols):
        v = f"CAST({q(c)} AS DOUBLE)"
        exprs += [f"count_if({q(c)} IS NULL) AS nul{i}", f"count_if(coalesce(isnan({v}), false)) AS nan{i}",
                  f"count_if(coalesce(abs({v}) = double('Infinity'), false)) AS inf{i}"]
        structs.append(f"named_struct('column', {_lit(c)}, 'records', records, 'nulls', nul{i}, 'nans', nan{i}, "
                       f"'infinities', inf{i}, 'missing', nul{i} + nan{i} + inf{i})")
    return _long(_agg(df, [], exprs), [], structs)


def present_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: its row count and, per column, values neither null nor NaN."""
    exprs, structs = ["count(1) AS records"], []
    for i, c in enumerate(cols):
        exprs.append(f"count_if({sql_present(q(c))}) AS p{i}")
        structs.append(f"named_struct('column', {_lit(c)}, 'records', records, 'present', p{i})")
    return _long(_agg(df, list(by), exprs), list(by), structs)


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str], count_name: str = "records") -> DataFrame:
    """Row count and mean of each column per group, as ``mean_<column>``."""
    return _agg(df, list(by), [f"count(1) AS {q(count_name)}"] +
                [f"avg(CAST({q(c)} AS DOUBLE)) AS {q('mean_' + c)}" for c in cols])


def correlation_matrix(df: DataFrame, cols: Sequence[str], complete: bool = True) -> DataFrame:
    """Pearson r of every unordered pair (a before b in ``cols`` order), one pass.

    With ``complete`` the rows hold no nulls in ``cols`` (clean records), so one
    deviation per column and one covariance per pair suffice.  Otherwise each
    pair uses only the rows where both values are present.  r is null when
    either column is constant.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    exprs, structs = [], []
    d = {i: f"CAST({q(c)} AS DOUBLE)" for i, c in enumerate(cols)}
    if complete:
        exprs.append("count(1) AS n")
        exprs += [f"stddev_samp({d[i]}) AS s{i}" for i in range(len(cols))]
    for i, j in pairs:
        if complete:
            exprs.append(f"covar_samp({d[i]}, {d[j]}) AS c{i}_{j}")
            r = (f"CASE WHEN s{i} > 0 AND s{j} > 0 THEN greatest(-1.0D, least(1.0D, c{i}_{j} / (s{i} * s{j}))) END")
            n = "n"
        else:
            both = f"{q(cols[i])} IS NOT NULL AND {q(cols[j])} IS NOT NULL"
            exprs += [f"count_if({both}) AS n{i}_{j}", f"regr_sxy({d[i]}, {d[j]}) AS sxy{i}_{j}",
                      f"regr_sxx({d[i]}, {d[j]}) AS sxx{i}_{j}", f"regr_syy({d[i]}, {d[j]}) AS syy{i}_{j}"]
            den = f"sqrt(sxx{i}_{j} * syy{i}_{j})"
            r = f"CASE WHEN {den} > 0 THEN greatest(-1.0D, least(1.0D, sxy{i}_{j} / {den})) END"
            n = f"n{i}_{j}"
        structs.append(f"named_struct('a', {_lit(cols[i])}, 'b', {_lit(cols[j])}, 'n', {n}, 'r', {r})")
    return _long(_agg(df, [], exprs), [], structs)


def correlation_bands(corr: DataFrame, weak: float = 0.3, strong: float = 0.5) -> DataFrame:
    """Grade each r: strength strong / weak / none and direction direct / inverse."""
    return corr.selectExpr(
        "a", "b", "r",
        f"CASE WHEN abs(r) >= {float(strong)!r}D THEN 'strong' WHEN abs(r) >= {float(weak)!r}D THEN 'weak' "
        f"ELSE 'none' END AS strength",
        "CASE WHEN r > 0 THEN 'direct' WHEN r < 0 THEN 'inverse' END AS direction")


def connected_groups(cols: Sequence[str], edges: Sequence[tuple[str, str]]) -> list[tuple[str, int, int, int]]:
    """Connected components of a small column graph.

    Returns ``(column, position, group_id, group_size)`` with 1-based positions
    and each group named by its smallest position.
    """
    parent = list(range(len(cols)))
    index = {c: i for i, c in enumerate(cols)}

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        ra, rb = find(index[a]), find(index[b])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = [find(i) for i in range(len(cols))]
    sizes = {r: roots.count(r) for r in set(roots)}
    return [(c, i + 1, min(j for j in range(len(cols)) if roots[j] == roots[i]) + 1, sizes[roots[i]])
            for i, c in enumerate(cols)]


def density_grid(df: DataFrame, by: Sequence[str], axes: dict[str, Column], y: Column) -> DataFrame:
    """Row counts per (axis, group, x_bin, y_bin): the table behind scatter plots.

    Each row is exploded once per axis, a row-local step, then counted in one
    grouped aggregate instead of collecting the points.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("axis"), x.cast("bigint").alias("x_bin")) for name, x in axes.items()
    ])).alias("cell")
    exploded = df.select(*by, cells, y.cast("bigint").alias("y_bin"))
    return (exploded.groupBy(F.col("cell.axis").alias("axis"), *by, F.col("cell.x_bin").alias("x_bin"), "y_bin")
            .agg(F.count(F.lit(1)).alias("records")))
