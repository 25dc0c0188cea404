"""Jobs of the daily lake: the build, its run log, layer row counts and the learned risk score."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ntz_lit
from ledgerflow.operators import accounts, build_log, digests, measures, quality, risk, silver
from ledgerflow.plans import fx as fx_jobs
from ledgerflow.plans.daily_lake import DailyLake, RunFailed
from ledgerflow.plans.inputs import bronze_rows, fact_rows, loads_between, raw, silver_rows, snapshot_rows, typed_raw
from ledgerflow.plans.layers import layer_path, materialized
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table

log = logging.getLogger(__name__)

DAY = dt.timedelta(days=1)
# Past transactions for the risk model: those before this many days ahead of the newest event.
RISK_HOLDOUT_DAYS = 30
# A run that the log's drill lets fail.
FAILED_RUNS = (dt.datetime(2024, 2, 6, 7),)


def scheduled_runs(bronze: DataFrame) -> list[dt.datetime]:
    """The daily runs up to the first one that sees the last load."""
    last = bronze.agg(F.max(silver.daily_batch())).first()[0]
    days = (last - silver.FIRST_BUILD).days + 1 if last else 0
    return [silver.FIRST_BUILD + i * DAY for i in range(days)]


def account_source(spark: SparkSession, folder: str, run_at: dt.datetime) -> DataFrame:
    """The account replica with the changes committed up to a time."""
    changes = read_table(spark, folder, "account_changes").filter(F.col("changed_at") <= ntz_lit(run_at))
    return accounts.apply_changes(accounts.initial_replica(read_table(spark, folder, "account_master")), changes)


def build_pending(spark: SparkSession, folder: str) -> DailyLake:
    """Bring the folder's daily lake up to date, one build for each scheduled run that it has not had.

    A new lake starts with the history before the last run, written in one
    pass. Builds whose data tests fail keep their tables and an alert; the
    last of these failures is raised once all builds are done.
    """
    lake = DailyLake(spark, layer_path(spark, "daily_lake", folder, grows=True))
    runs = scheduled_runs(bronze_rows(spark, folder))
    if runs and not lake.last_run():
        before = runs[-1] - DAY
        lake.versions.append(accounts.scd2_replay(
            read_table(spark, folder, "account_master"), read_table(spark, folder, "account_changes"),
            last_run=min(before, accounts.LAST_SNAPSHOT)), 0)
        lake.backfill(bronze_rows(spark, folder), before)
    typed, failure = typed_raw(spark, folder), None
    for run_at in runs:
        if run_at > lake.last_run().run_at:
            source = account_source(spark, folder, run_at) if run_at <= accounts.LAST_SNAPSHOT else None
            try:
                lake.build(functools.partial(loads_between, typed), source, run_at)
            except quality.QualityFailure as error:
                failure = error
    if failure:
        raise failure
    return lake


def daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each table after the last daily build, also when its data tests failed."""
    try:
        build_pending(spark, folder)
    except quality.QualityFailure as failure:
        log.warning("the build failed: %s", failure)
    lake = DailyLake(spark, layer_path(spark, "daily_lake", folder, grows=True))
    return measures.row_counts([("bronze_transactions", bronze_rows(spark, folder)), ("silver_transactions", lake.silver()),
                                ("account_snapshot", lake.snapshot()), ("fact_transactions", lake.fact()),
                                ("daily_summary", lake.summary())])


def daily_run_log(spark: SparkSession, folder: str, failed_runs: Collection[dt.datetime] = FAILED_RUNS) -> DataFrame:
    """Run the silver build day by day on a new lake, letting some runs fail, and return its run log."""
    lake, typed = DailyLake(spark, new_work_dir(spark, "daily_runs")), typed_raw(spark, folder)

    def drill(_rows: DataFrame) -> None:
        raise RuntimeError("failure drill")

    for run_at in scheduled_runs(bronze_rows(spark, folder)):
        try:
            lake.run_silver(functools.partial(loads_between, typed), run_at,
                            *([drill] if run_at in failed_runs else []))
        except RunFailed as failure:
            log.warning("%s", failure)
    return lake.run_log()


def daily_test_log(spark: SparkSession, folder: str) -> DataFrame:
    """Results of the nine data tests after every daily build, and which builds they broke.

    ``DailyLake.build`` keeps the same results, an alert and a run log entry for each build as it is made.
    """
    bronze = bronze_rows(spark, folder)
    runs = spark.createDataFrame([(t,) for t in scheduled_runs(bronze)], "run_at timestamp_ntz")
    return build_log.tests_by_run(silver.rows_written_per_run(bronze), snapshot_rows(spark, folder), runs)


def increment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions in which silver kept by daily increments differs from a full rebuild.

    Expected are those whose latest delivery is invalid, which only a rebuild
    drops; anything else is a fault in an increment.
    """
    rebuilt = materialized(spark, "silver_full", folder, lambda: silver.silver_full(bronze_rows(spark, folder)))
    return digests.differences(silver_rows(spark, folder), rebuilt, "transaction_id")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each table in the raw, bronze, silver and gold layers."""
    fact = fact_rows(spark, folder)
    return measures.row_counts([("raw_transactions", raw(spark, folder)),
                        ("bronze_transactions", bronze_rows(spark, folder)),
                        ("silver_transactions", silver_rows(spark, folder)),
                        ("fact_transactions", fact),
                        ("daily_summary", measures.daily_summary(fact)),
                        ("raw_fx_rates_batch", fx_jobs.raw_fx(spark, folder))])


def learned_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every cleaned transaction by how unlike its account's past it is."""
    fact = fact_rows(spark, folder)
    newest = fact.agg(F.max("event_timestamp")).first()[0] or silver.FIRST_BUILD
    cutoff = newest - dt.timedelta(days=RISK_HOLDOUT_DAYS)
    return risk.risk_scores(fact, read_table(spark, folder, "account_master"), cutoff)
