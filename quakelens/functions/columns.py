"""Scalar column expressions.

All of these return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelens.schema import EVENT_MEANING, NORMAL_MEANING, SOL_SECONDS

INF = float("inf")

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Words, comma decimals,
# "nan" and "inf" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_finite(expr: str) -> str:
    """SQL text: true when ``expr`` is neither null, NaN nor infinite (never null)."""
    v = f"CAST({expr} AS DOUBLE)"
    return f"coalesce({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) != double('Infinity'), false)"


def sql_present(expr: str) -> str:
    """SQL text: true when ``expr`` is neither null nor NaN (infinities count as present)."""
    v = f"CAST({expr} AS DOUBLE)"
    return f"coalesce({v} IS NOT NULL AND NOT isnan({v}), false)"


def is_finite(c: str | Column) -> Column:
    """True when the value is neither null, NaN nor infinite (never null)."""
    if isinstance(c, str):
        return F.expr(sql_finite(quoted(c)))
    v = c.cast("double")
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF)), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    """The value as a double, or null when it is null, NaN or infinite."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {sql_finite(quoted(c))} THEN CAST({quoted(c)} AS DOUBLE) END")
    v = c.cast("double")
    return F.when(is_finite(v), v)


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN (infinities count as present)."""
    if isinstance(c, str):
        return F.expr(sql_present(quoted(c)))
    v = c.cast("double")
    return F.coalesce(v.isNotNull() & ~F.isnan(v), F.lit(False))


def tokens(line: str | Column) -> Column:
    """Whitespace-separated tokens of a line, ignoring leading and trailing blanks.

    ``split`` leaves an empty token for leading blanks, so the line is trimmed of
    every kind of white space (tabs and carriage returns included) first.  An
    empty line gives an empty array.
    """
    trimmed = F.regexp_replace(col(line), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def is_decimal(text: str | Column) -> Column:
    """True when the text reads as a finite decimal number."""
    t = col(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) & is_finite(t.try_cast("double")), F.lit(False))


def decimal_or_null(text: str | Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    t = col(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def decimal_sols(sol, hour, minute, second, sol_seconds: float = SOL_SECONDS) -> Column:
    """Mission time in decimal sols: sol + (3600 h + 60 m + s) / sol_seconds.

    Hour 24 and second 60 are accepted as they are, as the archive delivers them.
    """
    seconds = col(hour).cast("double") * 3600.0 + col(minute).cast("double") * 60.0 + col(second).cast("double")
    return col(sol).cast("double") + seconds / F.lit(float(sol_seconds))


def to_nanometres(x100: str | Column, per_unit: float = 2.0) -> Column:
    """Hundredths of a digital unit to approximate ground motion in nanometres."""
    return col(x100).cast("double") / 100.0 * F.lit(float(per_unit))


def non_negative(c: str | Column, mode: str = "clamp") -> Column:
    """Remove negative values: ``clamp`` sets them to 0, ``abs`` flips their sign.

    Nulls stay null in both modes.
    """
    v = col(c)
    if mode == "clamp":
        return F.when(v < 0, F.lit(0.0)).otherwise(v)
    if mode == "abs":
        return F.abs(v)
    raise ValueError(f"unknown mode {mode!r}; use 'clamp' or 'abs'")


def cluster_meaning(cluster: str | Column, event_ids, event_text: str = EVENT_MEANING,
                    normal_text: str = NORMAL_MEANING) -> Column:
    """Text meaning of a cluster id: the event text for the event ids, else normal."""
    ids = [int(i) for i in ([event_ids] if isinstance(event_ids, int) else event_ids)]
    return F.when(col(cluster).isin(ids), F.lit(event_text)).otherwise(F.lit(normal_text))


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when either column is constant (or fewer than two rows), instead of the
    division error that ANSI mode raises; clamped to [-1, 1] against rounding.
    """
    ya, xb = col(a).cast("double"), col(b).cast("double")
    sxy = F.regr_sxy(ya, xb)
    denom = F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb))
    # greatest and least skip nulls, so the null case is kept outside them.
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / denom)))
