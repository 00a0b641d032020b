"""Score received telemetry lines with a saved regime model, as a stream.

Each line carries eight numbers and no key or planet time.  The job

* loads the saved pipeline (scaling, components, k-means, meaning) once per
  run, not per micro-batch;
* parses lines with the same column expressions as the batch parser, so a
  bad line becomes a quarantined row with its reason and costs only itself;
* reads and parses each micro-batch once and writes scored rows, rejects,
  possible-quake alerts and a line of its report from it.

Every sink keeps one folder per micro-batch.  A stop between two sinks leaves
the batch unfinished in the stream's checkpoint; the restart runs the same
lines under the same number and replaces what the first attempt wrote, so no
line is lost or repeated in any sink.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quakelens.schema import EVENT_MEANING, MODEL_COLUMNS
from quakelens.session import folder_names, is_complete, is_file, mark_complete, path_exists, persisted
from quakelens.sources.text import parse_whitespace

# What identifies a line, where the source has it; plain text files do not.
LINE_IDS = ("seq", "received_at")
SHOWN_VALUES = ("rms_x_axis_x100", "windspeed", "pressure", "mean_x_axis_crossings")

_IDS = "seq bigint, received_at timestamp, "
SINKS = {
    "scored": _IDS + ", ".join(f"{c} double" for c in SHOWN_VALUES) + ", prediction int, meaning string",
    "rejects": _IDS + "line string, reason string",
    "alerts": _IDS + "rms_x_axis_x100 double, windspeed double, prediction int",
    "batches": "batch_id bigint, started_at timestamp, input_rows bigint, scored_rows bigint, rejected_rows bigint, "
               "duration_ms bigint",
}


def _ids(df: DataFrame) -> list[str]:
    return [c for c in LINE_IDS if c in df.columns]


def parse_lines(lines: DataFrame) -> DataFrame:
    """The eight named values of each line, or null values and an ``error``."""
    return parse_whitespace(lines, MODEL_COLUMNS, "line", [*_ids(lines), "line"])


def score(parsed: DataFrame, model: PipelineModel) -> DataFrame:
    """Valid lines scored by the model: four values, the cluster and its meaning."""
    good = parsed.where(F.col("error").isNull()).select(*_ids(parsed), *MODEL_COLUMNS)
    return model.transform(good).select(*_ids(parsed), *SHOWN_VALUES,
                                        F.col("prediction").cast("int").alias("prediction"), "meaning")


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be scored, untrimmed, with the reason."""
    return parsed.where(F.col("error").isNotNull()).select(*_ids(parsed), "line", F.col("error").alias("reason"))


def alerts(scored: DataFrame) -> DataFrame:
    """Scored lines that look like a possible quake."""
    return scored.where(F.col("meaning") == EVENT_MEANING).select(
        *_ids(scored), "rms_x_axis_x100", "windspeed", "prediction")


def write_batch(lines: DataFrame, batch_id: int, model: PipelineModel | None, out_dir: str) -> None:
    """Write one micro-batch to every sink, replacing an unfinished attempt at the same batch.

    Without a ``model`` only rejects and the report are written.
    """
    started, clock = dt.datetime.now(dt.timezone.utc), time.monotonic()

    def write(df: DataFrame, sink: str) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/{sink}/batch={batch_id}")

    with persisted(parse_lines(lines)) as parsed:
        n, bad = parsed.agg(F.count(F.lit(1)), F.count("error")).first()
        if n == 0:
            return
        write(rejects(parsed), "rejects")
        if model is not None:
            with persisted(score(parsed, model)) as scored:
                write(scored, "scored")
                write(alerts(scored), "alerts")
    took = int((time.monotonic() - clock) * 1000)
    write(lines.sparkSession.createDataFrame([(batch_id, started, n, n - bad, bad, took)], SINKS["batches"]), "batches")


def line_stream(spark: SparkSession, source: str, source_format: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Lines as they arrive in a folder of Parquet or plain text files (or in one Parquet file)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_format == "text":
        # Only a newline ends a line; a carriage return before it is trimmed with the white space.
        return reader.option("lineSep", "\n").text(source).withColumnRenamed("value", "line")
    return reader.schema(spark.read.parquet(source).schema).parquet(stream_path(spark, source))


def run_scoring(spark: SparkSession, source: str, model_path: str | None, out_dir: str, trigger: dict | None = None,
                wait: bool = True, source_format: str = "parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Start scoring the line files in ``source`` into the sinks under ``out_dir``.

    ``trigger`` defaults to processing everything available and stopping
    (``availableNow``); pass ``{"processingTime": "10 seconds"}`` to run
    continuously, with ``wait=False`` to get the running query back.  Without a
    ``model_path`` lines are only checked: rejects are set aside, none is scored.
    ``files_per_batch`` limits what one micro-batch takes.
    """
    model = PipelineModel.load(model_path) if model_path else None
    query = (line_stream(spark, source, source_format, files_per_batch).writeStream
             .foreachBatch(lambda lines, batch_id: write_batch(lines, batch_id, model, out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, out_dir: str, sink: str) -> DataFrame:
    """Everything the stream has written to ``sink`` (a key of ``SINKS``); empty before the first batch.

    Batches that were merged are read from the merged files, later ones from their own.
    """
    path, upto = f"{out_dir}/{sink}", merged_upto(spark, out_dir, sink)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SINKS[sink])
    rows = spark.read.schema(f"{SINKS[sink]}, batch long").parquet(path).where(F.col("batch") > upto).drop("batch")
    if upto < 0:
        return rows
    return spark.read.schema(SINKS[sink]).parquet(_merged_path(out_dir, sink, upto)).unionByName(rows)


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return source


# ---------------------------------------------------------------- merging small files

def _merged_path(out_dir: str, sink: str, upto: int) -> str:
    return f"{out_dir}/merged/{sink}/upto={upto}"


def merged_upto(spark: SparkSession, out_dir: str, sink: str) -> int:
    """The last batch that a finished merge of the sink covers; -1 when there is none."""
    found = [n for n in folder_names(spark, f"{out_dir}/merged/{sink}") if is_complete(spark, f"{out_dir}/merged/{sink}/{n}")]
    return max((int(n.removeprefix("upto=")) for n in found), default=-1)


def data_files(rows: DataFrame) -> tuple[int, int]:
    """How many files the rows lie in, and their bytes."""
    files = rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    found = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    return int(found[0]), int(found[1])


def _files_read(spark: SparkSession, out_dir: str, sink: str) -> tuple[int, int]:
    upto, total = merged_upto(spark, out_dir, sink), (0, 0)
    path = f"{out_dir}/{sink}"
    if path_exists(spark, path):
        total = data_files(spark.read.schema(f"{SINKS[sink]}, batch long").parquet(path).where(F.col("batch") > upto))
    if upto >= 0:
        merged = data_files(spark.read.schema(SINKS[sink]).parquet(_merged_path(out_dir, sink, upto)))
        total = total[0] + merged[0], total[1] + merged[1]
    return total


def merge_batches(spark: SparkSession, out_dir: str, sinks: Sequence[str] = tuple(SINKS),
                  target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of finished micro-batches into few of about ``target_bytes``.

    Only batches that the stream's checkpoint lists as done are merged, so it
    may go on meanwhile.  The merged copy counts from the moment its completion
    marker is written; a merge that breaks off before changes nothing, and
    readers that started earlier still find the files they know.  Superseded
    files stay until the operator of the store removes them.

    Returns ``sink, rows, files_before, files_after``: the rows a reader finds
    afterwards and the files with rows it opens before and after.
    """
    done = max((int(n) for n in folder_names(spark, f"{out_dir}/_checkpoint/commits") if n.isdigit()), default=-1)
    report = []
    for sink in sinks:
        before, size = _files_read(spark, out_dir, sink)
        upto = merged_upto(spark, out_dir, sink)
        if done > upto and path_exists(spark, f"{out_dir}/{sink}"):
            rows = spark.read.schema(f"{SINKS[sink]}, batch long").parquet(f"{out_dir}/{sink}")
            rows = rows.where((F.col("batch") > upto) & (F.col("batch") <= done)).drop("batch")
            if upto >= 0:
                rows = rows.unionByName(spark.read.schema(SINKS[sink]).parquet(_merged_path(out_dir, sink, upto)))
            files = max(-(-size // target_bytes), 1)
            # A merge that broke off may have left files behind under the same name.
            (rows.coalesce(1) if files == 1 else rows.repartition(files)).write.mode("overwrite").parquet(
                _merged_path(out_dir, sink, done))
            mark_complete(spark, _merged_path(out_dir, sink, done))
        report.append((sink, read_sink(spark, out_dir, sink).count(), before, _files_read(spark, out_dir, sink)[0]))
    return spark.createDataFrame(report, "sink string, rows bigint, files_before bigint, files_after bigint")
