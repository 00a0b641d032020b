"""Inputs shared by the jobs: the archive's tables and their cleaned forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quakelens.operators.clean import clean_records, distinct_records, with_labels
from quakelens.session import cut_lineage, read_table


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event summary as delivered (re-deliveries included)."""
    return read_table(spark, tables_dir, "event_summary")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event summary record."""
    return distinct_records(summary(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean records: the key, the eight model columns as finite doubles, ``extra``."""
    return clean_records(summary(spark, tables_dir), extra=extra)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regime_labels")


def labelled_clean(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean records that carry a regime label, with the label as ``regime``."""
    return with_labels(clean(spark, tables_dir, extra), labels(spark, tables_dir))


def saved_clean(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean records written once to the shared checkpoint folder.

    For jobs that read them in several passes and return a lazy result (so a
    cache could not be released in time): every pass reads the saved rows
    instead of scanning and de-duplicating again, and a lost executor does not
    send the work back to the scan.
    """
    return cut_lineage(clean(spark, tables_dir, extra))


def with_regime(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` that carry a regime label, with the label as ``regime``."""
    return with_labels(rows, labels(spark, tables_dir))
