"""The stream job: equal to batch scoring, a bad line costs only itself, restarts repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from quakelens.plans import streams
from quakelens.plans.models import trained_model, training_folder
from quakelens.session import read_table
from quakelens.streaming import scoring
from quakelens.streaming.scoring import parse_lines, read_sink, run_scoring, score

SCHEMA = "seq long, received_at timestamp, line string"


def _lines(start: int, n: int):
    # Made-up telemetry lines: mostly valid, with a short, a wordy and a blank line.
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(start, start + n):
        if i % 7 == 3:
            line = "1 2 3"
        elif i % 11 == 5:
            line = "10 2 8 190 ten 12 11 150"
        elif i % 13 == 6:
            line = "   \r"
        else:
            line = f" {200 + 37 * (i % 50)}.5\t{i % 9}.25 8.{i % 10} 19{i % 10}.0 {i % 30} {(i * 7) % 31} {(i * 3) % 29} {i % 360}\r"
        rows.append((i, base + dt.timedelta(seconds=i), line))
    return rows


def _deliver(spark, folder, start, n):
    spark.createDataFrame(_lines(start, n), SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


@pytest.fixture(scope="module")
def model_path(spark, small):
    return trained_model(spark, small)


def test_stream_restart_equals_batch(spark, model_path, scratch):
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    _deliver(spark, source, 0, 120)
    run_scoring(spark, source, model_path, out)
    # A second delivery arrives and the same job is started again on the same checkpoint.
    _deliver(spark, source, 120, 80)
    run_scoring(spark, source, model_path, out)
    run_scoring(spark, source, model_path, out)

    scored, rejects, alerts, batches = (read_sink(spark, out, s) for s in ("scored", "rejects", "alerts", "batches"))
    assert sorted(_seqs(scored) + _seqs(rejects)) == list(range(200))
    batch = score(parse_lines(spark.createDataFrame(_lines(0, 200), SCHEMA)), PipelineModel.load(model_path))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, batch.collect()))
    reasons = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert reasons[3] == "too_few" and reasons[5] == "not_numeric" and reasons[6] == "empty"
    assert _seqs(alerts) == _seqs(batch.where("meaning = 'Posible sismo'"))
    report = sorted(batches.collect(), key=lambda r: r["batch_id"])
    assert [r["input_rows"] for r in report] == [120, 80]
    assert sum(r["scored_rows"] for r in report) == scored.count()
    assert all(r["input_rows"] == r["scored_rows"] + r["rejected_rows"] and r["duration_ms"] >= 0 for r in report)
    assert report[0]["started_at"] < report[1]["started_at"]


def test_stop_between_sinks_neither_loses_nor_repeats(spark, model_path, scratch, monkeypatch):
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    _deliver(spark, source, 0, 60)

    def stop(_):
        raise RuntimeError("stopped before the alerts were written")

    with monkeypatch.context() as patched:
        patched.setattr(scoring, "alerts", stop)
        with pytest.raises(StreamingQueryException):
            run_scoring(spark, source, model_path, out)
    assert read_sink(spark, out, "scored").count() > 0
    # More lines arrive while the stream is down.
    _deliver(spark, source, 60, 40)
    run_scoring(spark, source, model_path, out)
    scored = read_sink(spark, out, "scored")
    assert sorted(_seqs(scored) + _seqs(read_sink(spark, out, "rejects"))) == list(range(100))
    assert _seqs(read_sink(spark, out, "alerts")) == _seqs(scored.where("meaning = 'Posible sismo'"))


def test_half_saved_model_is_trained_again(spark, small, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(os.path.join(small, "event_summary.parquet"), tables)
    unfinished = os.path.join(training_folder(spark, str(tables)), "models", "k=4")
    # A save that stopped after its first folder.
    os.makedirs(os.path.join(unfinished, "metadata"))
    assert trained_model(spark, str(tables)) == unfinished
    assert len(PipelineModel.load(unfinished).stages) > 1


def test_a_rewritten_table_folder_gets_a_model_of_its_own(spark, small, tmp_path):
    table, tables = str(tmp_path / "event_summary.parquet"), str(tmp_path)
    read_table(spark, small, "event_summary").write.parquet(table)
    before = training_folder(spark, tables)
    assert training_folder(spark, tables) == before
    read_table(spark, small, "event_summary").limit(50).write.mode("append").parquet(table)
    assert training_folder(spark, tables) != before


def test_merged_batches_read_the_same_while_the_stream_goes_on(spark, model_path, scratch, monkeypatch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    for start in range(0, 200, 50):
        _deliver(spark, feed, start, 50)
    run_scoring(spark, feed, model_path, out, files_per_batch=1)

    def held() -> dict:
        return {s: sorted(map(str, read_sink(spark, out, s).collect())) for s in scoring.SINKS}

    rows = held()
    assert len(rows["batches"]) == 4 and all(rows.values())
    # A merge that breaks off before its marker is written changes nothing.
    with monkeypatch.context() as broken:
        def stop(*_):
            raise OSError("stopped")

        broken.setattr(scoring, "mark_complete", stop)
        with pytest.raises(OSError):
            scoring.merge_batches(spark, out)
    assert held() == rows
    # A batch that the checkpoint does not list as done is left alone, but read.
    unfinished = os.path.join(out, "scored", "batch=9")
    read_sink(spark, out, "scored").limit(1).write.parquet(unfinished)
    rows = held()
    report = {r["sink"]: r for r in scoring.merge_batches(spark, out).collect()}
    assert held() == rows
    assert (report["rejects"]["files_before"], report["rejects"]["files_after"]) == (4, 1)
    assert (report["scored"]["files_before"], report["scored"]["files_after"]) == (5, 2)
    assert report["scored"]["rows"] == len(rows["scored"])
    # The stream takes up where it stopped, and a second merge covers the new batch.
    _deliver(spark, feed, 300, 50)
    run_scoring(spark, feed, model_path, out)
    more = held()
    assert len(more["batches"]) == 5 and set(rows["rejects"]) < set(more["rejects"])
    assert [r["files_after"] for r in scoring.merge_batches(spark, out, ["rejects"]).collect()] == [1]
    assert held() == more


def test_replaced_file_is_a_new_stream(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for start, n in ((0, 30), (100, 50)):
        part = str(tmp_path / f"from-{start}")
        _deliver(spark, part, start, n)
        written = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(os.path.join(part, written), tables / "stream_lines.parquet")
        found = _seqs(streams.stream_line_rejects(spark, str(tables)))
        parsed = parse_lines(spark.createDataFrame(_lines(start, n), SCHEMA))
        assert found == _seqs(parsed.where("error IS NOT NULL"))


def test_stream_jobs_cover_every_line(spark, small):
    lines = read_table(spark, small, "stream_lines")
    scored, rejects = streams.stream_regime_scoring(spark, small), streams.stream_line_rejects(spark, small)
    assert sorted(_seqs(scored) + _seqs(rejects)) == _seqs(lines)
    assert _seqs(streams.stream_event_alerts(spark, small)) == _seqs(scored.where("meaning = 'Posible sismo'"))
    report = streams.stream_latency_report(spark, small).agg({"input_rows": "sum", "rejected_rows": "sum"}).first()
    assert (report["sum(input_rows)"], report["sum(rejected_rows)"]) == (lines.count(), rejects.count())


def test_text_feed_scores_new_files_once(spark, model_path, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    for upto, (start, n) in ((70, (0, 70)), (100, (70, 30))):
        spark.createDataFrame(_lines(start, n), SCHEMA).select("line").write.mode("append").text(feed)
        found = streams.score_text_feed(spark, feed, model_path, out)
        batch = score(parse_lines(spark.createDataFrame(_lines(0, upto), SCHEMA)), PipelineModel.load(model_path))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, batch.drop("seq", "received_at").collect()))


# A made-up label: top-level keys ending in NAME, a quoted description that
# spans lines and mentions a NAME, a comment after a value, a padded name.
LABEL = (
    'PDS_VERSION_ID = PDS3\r\nINSTRUMENT_NAME = "SEIS"\r\nOBJECT = TABLE\r\n  ROWS = 5\r\n  ROW_BYTES = 12\r\n'
    '  COLUMNS = 2\r\n  OBJECT = COLUMN\r\n    COLUMN_NUMBER = 1\r\n    NAME = FIRST \r\n'
    '    DATA_TYPE = ASCII_INTEGER\r\n    START_BYTE = 1\r\n    BYTES = 4 /* four */\r\n'
    '    DESCRIPTION = "Line one.\n      NAME = NOT_A_COLUMN"\r\n  END_OBJECT = COLUMN\r\n'
    '  OBJECT = COLUMN\r\n    COLUMN_NUMBER = 2\r\n    NAME = SECOND\r\n    DATA_TYPE = ASCII_REAL\r\n'
    '    START_BYTE = 5\r\n    BYTES = 6\r\n    UNIT = M/S\r\n    INVALID_CONSTANT = -99.99\r\n'
    '  END_OBJECT = COLUMN\r\nEND_OBJECT = TABLE\r\nEND\r\n'
)
