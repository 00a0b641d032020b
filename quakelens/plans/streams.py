"""Stream jobs over the received telemetry lines.

Lines are scored with the k = 4 regime model that training saved for the same
tables, so every run, restarted or not, uses the same regimes.  Sinks and
checkpoints lie in a folder of the stream's own: a rerun takes up where the
last one stopped, and a replaced source file starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakelens.plans.models import trained_model
from quakelens.session import job_folder, source_id
from quakelens.streaming.scoring import SHOWN_VALUES, read_sink, run_scoring


def _lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/stream_lines.parquet"


def run_stream_job(spark: SparkSession, tables_dir: str) -> str:
    """Score what has arrived in ``stream_lines`` since the last run; return the sinks' folder."""
    model = trained_model(spark, tables_dir)
    source = _lines_path(tables_dir)
    out = job_folder(spark, "stream_scoring", source_id(spark, source))
    run_scoring(spark, source, model, out)
    return out


def stream_regime_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid received line scored by the saved four-regime model, once per seq."""
    out = run_stream_job(spark, tables_dir)
    return read_sink(spark, out, "scored").select("seq", *SHOWN_VALUES, "prediction", "meaning")


def stream_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received line that cannot be scored, with its reason; needs no model."""
    source = _lines_path(tables_dir)
    out = job_folder(spark, "stream_checks", source_id(spark, source))
    run_scoring(spark, source, None, out)
    return read_sink(spark, out, "rejects")


def stream_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received lines scored as a possible quake, once each across restarts."""
    return read_sink(spark, run_stream_job(spark, tables_dir), "alerts")


def stream_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received, scored and rejected per micro-batch, and how long each batch took."""
    return read_sink(spark, run_stream_job(spark, tables_dir), "batches")


def score_text_feed(spark: SparkSession, folder: str, model_path: str, out_dir: str) -> DataFrame:
    """Score the plain text files that have arrived in ``folder``; every valid line so far, scored."""
    run_scoring(spark, folder, model_path, out_dir, source_format="text")
    return read_sink(spark, out_dir, "scored").select(*SHOWN_VALUES, "prediction", "meaning")
