"""FX documents, rates, conversion and bookmarks; run webhooks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerflow.operators import runs
from ledgerflow.schemas import BOOKMARKS, LANDING_FILES, RUN_PAYLOADS, STAGE_FILES
from ledgerflow.sources import bookmarks, stage

T = dt.datetime(2024, 1, 3, 5, 0)


def _doc(base, date, **rates):
    # A made-up FX rate document.
    return {"amount": 1.0, "base": base, "date": date, "rates": rates}


def _files(spark, items):
    rows = [(p, len(c), m, c) for p, c, m in items]
    return spark.createDataFrame(rows, STAGE_FILES)


def test_bookmarks(spark):
    control = spark.createDataFrame([
        ("fx", "2024-01-02T00:00:00Z", None, "PENDING"), ("b", "2024-01-02", None, None),
        ("c", "2024-01-02T01:00:00+01:00", None, "SUCCESS"), ("d", "2024-01-02 00:30:00", None, "FAILED")],
        BOOKMARKS)
    marks = {r.source_name: r.m for r in control.selectExpr("source_name").join(
        control.select("source_name", bookmarks.parse_bookmark_time("last_loaded_value").alias("m")),
        "source_name").collect()}
    assert marks["fx"] == marks["b"] == marks["c"] == dt.datetime(2024, 1, 2)
    assert marks["d"] == dt.datetime(2024, 1, 2, 0, 30)
    files = _files(spark, [("old", "x", dt.datetime(2024, 1, 1)), ("new", "y", dt.datetime(2024, 1, 2, 0, 0, 1))])
    assert [r.file_path for r in bookmarks.extract_since(files, control, "fx").collect()] == ["new"]
    assert bookmarks.extract_since(files, control, "missing").count() == 0
    now = dt.datetime(2024, 2, 1)
    same = bookmarks.advance_watermark(control, "missing", "v", now)
    assert sorted(map(tuple, same.collect()), key=str) == sorted(map(tuple, control.collect()), key=str)
    saved = []

    def failing_copy(_df):
        raise OSError("copy failed")

    try:
        bookmarks.copy_then_advance(bookmarks.extract_since(files, control, "fx"), control, "fx",
                                    failing_copy, saved.append, now)
    except OSError:
        pass
    assert saved == []
    moved = bookmarks.copy_then_advance(bookmarks.extract_since(files, control, "fx"), control, "fx",
                                        lambda df: None, saved.append, now)
    row = [r for r in saved[0].collect() if r.source_name == "fx"][0]
    assert moved and row.last_loaded_value == "2024-01-02T00:00:01Z" and row.last_run_status == "SUCCESS"


def test_load_new_files_takes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.json", "w") as f:
        json.dump([_doc("EUR", "2024-01-02", USD=1.1), _doc("GBP", "2024-01-02", USD=1.3)], f)
    table = stage.LoadedFiles(spark, f"{scratch}/raw_fx")
    table.load(landing, dt.datetime(2024, 1, 3, 6))
    table.load(landing, dt.datetime(2024, 1, 4, 6))
    assert table.documents().count() == 2
    with open(f"{landing}/b.json", "w") as f:
        f.write(json.dumps(_doc("USD", "2024-01-03", EUR=0.9)))
    with open(f"{landing}/broken.json", "w") as f:
        f.write('{"base": "USD", ')     # cut off for this test
    table.load(landing, dt.datetime(2024, 1, 5, 6))
    assert table.documents().count() == 3 and table.documents().filter("_loaded_at = '2024-01-05 06:00:00'").count() == 1
    assert [(os.path.basename(r.file_path), r.content) for r in table.quarantine().collect()] == [("broken.json", '{"base": "USD", ')]
    for _ in range(2):
        table.reload(landing, 1, dt.datetime(2024, 1, 6, 6))
    assert table.documents().count() == 6
    listing = stage.list_stage(spark, landing).collect()
    assert sorted(os.path.basename(r.file_path) for r in listing) == ["a.json", "b.json", "broken.json"]


def test_a_load_that_crashes_before_its_commit_adds_no_row_twice(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.json", "w") as f:
        json.dump(_doc("EUR", "2024-01-02", USD=1.1), f)
    table = stage.LoadedFiles(spark, f"{scratch}/raw_fx")
    append = table.documents_table.append

    def crash(rows, batch):
        append(rows, batch)
        raise OSError("made up: lost before the stream's commit")

    monkeypatch.setattr(table.documents_table, "append", crash)
    with pytest.raises(Exception, match="lost before"):
        table.load(landing, dt.datetime(2024, 1, 3, 6))
    table = stage.LoadedFiles(spark, f"{scratch}/raw_fx")
    table.load(landing, dt.datetime(2024, 1, 3, 7))
    assert [r._loaded_at for r in table.documents().collect()] == [dt.datetime(2024, 1, 3, 7)]


def _copies(spark, root):
    # Made-up bookmarks in all their forms; "no mark" cannot be read and "idle" has no files.
    control = spark.createDataFrame([("a", "2024-01-01", None, "SUCCESS"), ("b", "2024-01-02T12:00:00+02:00", None, None),
                                     ("no mark", "soon", None, "FAILED"), ("idle", "2024-01-01", None, "PENDING")], BOOKMARKS)
    return bookmarks.BookmarkedCopies(spark, root, control)


COPY_TIMES = [dt.datetime(2024, 1, d, 6) for d in range(2, 7)]


@pytest.fixture(scope="module")
def landed(spark):
    at = lambda day, hour, micros=0: dt.datetime(2024, 1, day, hour, 4, 5, micros)
    rows = [("a1", "a", 1, at(1, 0)), ("a2", "a", 2, at(2, 5)), ("a3", "a", 4, at(2, 5)), ("a4", "a", 8, at(4, 9, 600000)),
            ("b1", "b", 1, dt.datetime(2024, 1, 2, 10)), ("b2", "b", 0, at(2, 10)), ("x", "no mark", 1, at(3, 1)),
            ("y", None, 1, at(3, 1)), ("z", "A", 1, at(3, 1)), ("late", "a", 1, at(9, 1))]
    return spark.createDataFrame(rows, LANDING_FILES)


def test_copies_go_on_from_the_kept_bookmarks(spark, scratch, landed):
    expected = [(COPY_TIMES[0], "a", 3, 7, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 5, 4, 5)),
                (COPY_TIMES[1], "b", 1, 0, dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 10, 4, 5)),
                (COPY_TIMES[3], "a", 1, 8, dt.datetime(2024, 1, 2, 5, 4, 5), dt.datetime(2024, 1, 4, 9, 4, 5, 600000))]
    _copies(spark, f"{scratch}/one").run(landed, COPY_TIMES)
    for run_at in COPY_TIMES:
        _copies(spark, f"{scratch}/daily").run(landed, [run_at])
        _copies(spark, f"{scratch}/daily").run(landed, [run_at])
    for name in ("one", "daily"):
        copies = _copies(spark, f"{scratch}/{name}")
        assert sorted(map(tuple, copies.log().collect())) == expected
        assert copies.copies.read().count() == 5
        marks = {r.source_name: r.last_loaded_value for r in copies.bookmarks().collect()}
        assert marks == {"a": "2024-01-04T09:04:05.6Z", "b": "2024-01-02T10:04:05Z", "no mark": "soon", "idle": "2024-01-01"}


def test_a_failed_copy_leaves_its_bookmark_alone(spark, scratch, landed):
    def fail(_files):
        raise OSError("made up")

    copies = _copies(spark, scratch)
    with pytest.raises(OSError):
        copies.run(landed, COPY_TIMES[:1], fail)
    assert {r.last_loaded_value for r in copies.bookmarks().collect() if r.source_name == "a"} == {"2024-01-01"}
    copies.run(landed, COPY_TIMES[:2])
    assert [r.copied_files for r in copies.log().orderBy("run_at").collect()] == [3, 1]


def test_run_payloads_of_both_shapes(spark):
    # Made-up webhook payloads.
    p1 = {"source": "orchestrator", "pipeline_name": "pl_a", "status": "FAILED", "error_message": None,
          "run_time": "2024-01-02T10:00:00Z"}
    p2 = {"eventType": "job.run.errored", "data": {"jobName": "job_b", "runStatus": "Errored",
                                                   "runFinishedAt": "2024-01-02T11:00:00+00:00",
                                                   "runStatusMessage": "boom"}}
    p3 = {"source": "orchestrator", "pipeline_name": "pl_a", "status": "Succeeded", "error_message": None,
          "run_time": "2024-01-02T10:00:00Z"}
    p4 = {"source": "orchestrator", "pipeline_name": "pl_a", "status": "Succeeded", "run_time": "2024-01-01T09:00:00Z"}
    rows = [(1, T, json.dumps(p1)), (2, T, json.dumps(p2)), (3, T, json.dumps(p1)), (4, T, '{"source": "x"'),
            (5, T, json.dumps(p3)), (6, T, json.dumps(p4)), (7, T, json.dumps({"other": 1}))]
    payloads = spark.createDataFrame(rows, RUN_PAYLOADS)
    alerts = {r.payload_id: r for r in runs.failure_alerts(payloads).collect()}
    assert set(alerts) == {1, 2, 3}
    assert alerts[1].message == ("Pipeline failure\nSource: orchestrator\nPipeline: pl_a\nError: \n"
                                 "Time: 2024-01-02T10:00:00Z")
    assert alerts[2].source == "dbt Cloud" and alerts[2].error_message == "boom"
    health = {r.pipeline_name: r for r in runs.run_health(payloads).collect()}
    assert health["pl_a"].runs == 3 and health["pl_a"].last_status == "failed"
    assert health["pl_a"].last_success_time == dt.datetime(2024, 1, 2, 10)
    daily = {(r.pipeline_name, str(r.run_date)): (r.runs, r.failures, r.failure_rate)
             for r in runs.run_failures_daily(payloads).collect()}
    assert daily[("pl_a", "2024-01-02")] == (2, 1, 0.5)


def test_crash_between_copy_and_bookmark_repeats_the_same_copy(spark, scratch):
    control = spark.createDataFrame([("fx", "2024-01-01", None, "SUCCESS")], BOOKMARKS)
    files = _files(spark, [("a", "x", dt.datetime(2024, 1, 2)), ("b", "y", dt.datetime(2024, 1, 3))])

    def copy(df):
        df.write.mode("overwrite").parquet(f"{scratch}/copies")

    def crash(_df):
        raise OSError("lost executor before the bookmark was written")

    new = bookmarks.extract_since(files, control, "fx")
    try:
        bookmarks.copy_then_advance(new, control, "fx", copy, crash)
    except OSError:
        pass
    assert spark.read.parquet(f"{scratch}/copies").count() == 2                     # data written, bookmark not
    saved = []
    bookmarks.copy_then_advance(bookmarks.extract_since(files, control, "fx"), control, "fx",
                                copy, saved.append)
    assert spark.read.parquet(f"{scratch}/copies").count() == 2                     # the retry rewrote the same copy
    assert [r.last_loaded_value for r in saved[0].collect()] == ["2024-01-03T00:00:00Z"]
