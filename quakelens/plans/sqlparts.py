"""Shared pieces of the reference SQL that states what several jobs return.

The statements are written for DuckDB over the archive's tables registered as
views under their own names; tests run them next to the Spark jobs and
compare the results.
"""

from __future__ import annotations

from quakelens.schema import MEASURED_COLUMNS, MODEL_COLUMNS

# One row per record: re-delivered rows are identical copies.
RECORDS_CTE = """records AS (
  SELECT * FROM event_summary
  QUALIFY row_number() OVER (PARTITION BY archived_record_number) = 1
)"""

# Clean records: the eight model columns present and finite, as doubles.
CLEAN_CTE = RECORDS_CTE + """,
clean AS (
  SELECT archived_record_number, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_COLUMNS) + """,
         data_acquisition_sol, seismic_time_sols
  FROM records
  WHERE """ + " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in MODEL_COLUMNS) + """
)"""

# Each record's latest label; a null regime there leaves the record unlabelled.
LABELS_CTE = """latest AS (
  SELECT archived_record_number, regime FROM regime_labels
  QUALIFY row_number() OVER (PARTITION BY archived_record_number ORDER BY labelled_at DESC) = 1
)"""

LABELLED_CLEAN_CTE = CLEAN_CTE + ",\n" + LABELS_CTE + """,
labelled AS (
  SELECT c.*, l.regime FROM clean c JOIN latest l USING (archived_record_number)
  WHERE l.regime IS NOT NULL
)"""


def finite(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def describe_union(source: str, columns=MEASURED_COLUMNS, group: str | None = None) -> str:
    """count, mean, sample deviation, min, max of finite values, one SELECT per column."""
    parts = []
    g = f"{group}, " if group else ""
    gb = f" GROUP BY {group}" if group else ""
    for c in columns:
        v = finite(c)
        parts.append(
            f"SELECT {g}'{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM {source}{gb}")
    return "\nUNION ALL\n".join(parts)
