"""Daily runs on kept state: marks, failures, restated days and data tests. All transactions are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import bronze, measures, quality, runs, silver
from ledgerflow.operators.fact import fact_transactions
from ledgerflow.plans.daily_lake import DailyLake, RunFailed
from ledgerflow.schemas import ACCOUNT
from tests.compare import diff
from tests.rows import body, raw_df

DAY = [dt.datetime(2024, 1, d, 7) for d in range(9, 14)]


def event(day: int, **fields) -> bytes:
    return body(event_timestamp=f"2024-01-{day:02d}T12:00:00Z", **fields)


@pytest.fixture(scope="module")
def loads(spark):
    """Typed rows of four days; the second day's loads hold a correction and a late event."""
    records = [
        (1, event(8, transaction_id="a", amount=5.0), dt.datetime(2024, 1, 9, 1)),
        (2, event(8, transaction_id="b", amount=6.0), dt.datetime(2024, 1, 9, 2)),
        (3, event(7, transaction_id="c", amount=7.0), dt.datetime(2024, 1, 9, 2)),
        (4, event(9, transaction_id="a", amount=50.0), dt.datetime(2024, 1, 9, 20)),    # moves to another day
        (5, event(9, transaction_id="b", amount=-1.0), dt.datetime(2024, 1, 9, 21)),    # void: the old copy stays
        (6, event(8, transaction_id="d", amount=8.0), dt.datetime(2024, 1, 10, 3)),     # late
        (7, event(10, transaction_id="e", amount=9.0), dt.datetime(2024, 1, 10, 20)),
        (8, event(10, transaction_id="e", amount=9.0), dt.datetime(2024, 1, 10, 20)),
        (9, event(11, transaction_id="f", amount=1.0, account_id="ACC00000002"), dt.datetime(2024, 1, 11, 20)),
    ]
    return bronze.bronze_transactions(raw_df(spark, records)).cache()


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([("ACC00000001", "Ann", "UK", None), ("ACC00000002", "Bo", "UK", None)], ACCOUNT)


def reader(rows, seen=None):
    def between(after, upto):
        if seen is not None:
            seen.append((after, upto))
        found = rows.filter(F.col("_loaded_at") <= F.lit(upto))
        return found if after is None else found.filter(F.col("_loaded_at") > F.lit(after))
    return between


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(path) for f in names if f.endswith("parquet")}


def test_the_run_after_a_failure_takes_over_its_loads(spark, scratch, loads):
    def fail(_rows):
        raise ValueError("made up")

    seen = []
    lake = DailyLake(spark, scratch)
    lake.run_silver(reader(loads, seen), DAY[0])
    before = lake.silver().collect()
    with pytest.raises(RunFailed):
        lake.run_silver(reader(loads, seen), DAY[1], fail)
    assert diff(lake.silver().collect(), before) == ""
    # Another process goes on from what is stored.
    lake = DailyLake(spark, scratch)
    lake.run_silver(reader(loads, seen), DAY[2])
    lake.run_silver(reader(loads, seen), DAY[2])
    lake.run_silver(reader(loads, seen), DAY[3])
    lake.run_silver(reader(loads, seen), DAY[4])
    marks = [None, dt.datetime(2024, 1, 9, 2), dt.datetime(2024, 1, 9, 2), dt.datetime(2024, 1, 10, 20), dt.datetime(2024, 1, 11, 20)]
    assert seen == list(zip(marks, DAY))
    assert [tuple(r) for r in lake.run_log().orderBy("run_at").collect()] == [
        (DAY[0], "succeeded", None, marks[1], 3, 3, 0, 3),
        (DAY[1], "failed", marks[1], marks[1], 3, 0, 0, 3),
        (DAY[2], "succeeded", marks[1], marks[3], 5, 2, 1, 5),
        (DAY[3], "succeeded", marks[3], marks[4], 1, 1, 0, 6),
        (DAY[4], "succeeded", marks[4], marks[4], 0, 0, 0, 6)]
    assert [r.error_message for r in lake.alerts().collect()] == ["made up"]
    health = runs.pipeline_health(lake.pipeline_runs()).first()
    assert (health.last_status, health.last_success_time) == ("SUCCESS", DAY[4])


def test_builds_restate_changed_days_only(spark, scratch, loads, accounts):
    lake = DailyLake(spark, scratch)
    lake.build(reader(loads), accounts, DAY[0])
    day_before, day_late = (f"{scratch}/fact/event_date=2024-01-{d:02d}" for d in (7, 8))
    old, late = files(day_before), files(day_late)
    lake.build(reader(loads), accounts, DAY[1])
    assert files(day_before) == old and files(day_late) != late
    renamed = accounts.withColumn("customer_name", F.when(F.col("account_id") == "ACC00000001", "Ann B").otherwise("Bo"))
    for run_at in DAY[2:]:
        lake.build(reader(loads), renamed, run_at)
        wanted = fact_transactions(lake.silver(), lake.snapshot())
        assert diff(lake.fact().collect(), wanted.collect()) == ""
        assert diff(lake.summary().collect(), measures.daily_summary(wanted).collect()) == ""
    assert {r.transaction_id: r.customer_name for r in lake.fact().collect()} == {**dict.fromkeys("abcde", "Ann B"), "f": "Bo"}
    assert lake.snapshot().count() == 3
    replayed = silver.silver_replay(loads)
    assert diff(lake.silver().collect(), replayed.collect()) == ""


def test_a_failed_data_test_fails_the_build_and_keeps_its_tables(spark, scratch, loads, accounts):
    lake = DailyLake(spark, scratch)
    lake.build(reader(loads), accounts, DAY[0])
    bad = loads.withColumn("currency", F.when(F.col("transaction_id") == "d", "XXX").otherwise(F.col("currency")))
    with pytest.raises(quality.QualityFailure, match="silver_currency_accepted=1"):
        lake.build(reader(bad), accounts, DAY[1])
    assert lake.fact().filter("currency = 'XXX'").count() == 1
    assert lake.alerts().count() == 1 and lake.tests().filter("status = 'fail'").count() == 1
    with pytest.raises(quality.QualityFailure):
        lake.build(reader(bad), accounts, DAY[2])
    assert lake.run_log().count() == 3


def test_a_lake_can_start_from_history(spark, scratch, loads):
    lake = DailyLake(spark, scratch)
    lake.backfill(loads, DAY[1])
    lake.run_silver(reader(loads), DAY[2])
    lake.run_silver(reader(loads), DAY[3])
    assert diff(lake.silver().collect(), silver.silver_replay(loads).collect()) == ""
    assert [r.rows_read for r in lake.run_log().orderBy("run_at").collect()] == [None, 2, 1]
