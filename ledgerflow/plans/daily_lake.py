"""The lake as its daily runs leave it: silver, snapshot, fact, summary, tests and run log.

Each run starts from what the run before it left. It reads only loads after
silver's mark, appends the rows that it adds or replaces, and writes the fact
and summary rows of the event days that changed anew. The run log is written
last. A run that fails before that has changed nothing that later runs see, so
the next one takes its loads too. One run works on a lake at a time.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ntz_lit
from ledgerflow.operators import accounts, measures, quality, runs, silver
from ledgerflow.operators.fact import fact_transactions
from ledgerflow.schemas import SILVER_COLUMNS
from ledgerflow.sources.tables import one_row
from ledgerflow.streaming.state import BatchTable, complete_folders

RUN_LOG = ("run_at timestamp_ntz, status string, mark_before timestamp_ntz, mark_after timestamp_ntz, rows_read bigint, "
           "inserted bigint, replaced bigint, silver_rows bigint")

#: Gives the typed rows of loads after one time (all if None) and up to another.
Loads = Callable[[dt.datetime | None, dt.datetime], DataFrame]


class RunFailed(RuntimeError):
    """A daily run failed; the log says so and the next run takes its loads."""


def _latest_run(rows: DataFrame) -> DataFrame:
    """For each transaction the row that the latest run wrote."""
    cols = [c for c in rows.columns if c not in ("transaction_id", "run_at")]
    best = rows.groupBy("transaction_id").agg(F.max(F.struct("run_at", *cols)).alias("w"))
    return best.select("transaction_id", "w.*").select(*rows.columns)


def _number(run_at: dt.datetime) -> int:
    return calendar.timegm(run_at.timetuple())


class DailyLake:
    """The tables under ``root``, brought forward by one run at a time."""

    def __init__(self, spark: SparkSession, root: str, name: str = "daily_build"):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.written = BatchTable(spark, f"{self.root}/silver", _latest_run)
        self.versions = BatchTable(spark, f"{self.root}/snapshot", lambda rows: rows.dropDuplicates(["account_id", "valid_from"]))
        self._last: Row | None = None

    # What readers see.

    def run_log(self) -> DataFrame:
        """One row per run: its status, silver's mark before and after, and what it read and wrote."""
        return self._appended("run_log", RUN_LOG)

    def alerts(self) -> DataFrame:
        """One alert per failed run, with its message."""
        return self._appended("alerts", runs.ALERT)

    def tests(self) -> DataFrame:
        """Failures and status of each data test after each build."""
        return self._appended("tests", "check_name string, failures bigint, status string, run_at timestamp_ntz")

    def _appended(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{table}"
        stored = complete_folders(self.spark, path)
        return self.spark.read.schema(schema).parquet(path) if stored else self.spark.createDataFrame([], schema)

    def _append(self, rows: DataFrame, table: str) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{table}")

    def pipeline_runs(self) -> DataFrame:
        """The runs as ``source_name``, ``status`` and ``run_time``, for the health page."""
        status = F.when(F.col("status") == "succeeded", "SUCCESS").otherwise("FAILED")
        return self.run_log().select(F.lit(self.name).alias("source_name"), status.alias("status"), F.col("run_at").alias("run_time"))

    def silver(self) -> DataFrame:
        return self.written.read().select(*SILVER_COLUMNS)

    def snapshot(self) -> DataFrame:
        return accounts.close_versions(self.versions.read())

    def fact(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/fact").drop("event_date")

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/summary").drop("event_date")

    # Runs.

    def last_run(self) -> Row | None:
        if self._last is None:
            self._last = self.run_log().orderBy(F.desc("run_at")).first()
        return self._last

    def _record(self, run_at: dt.datetime, status: str, *figures) -> Row:
        entry = one_row(self.spark, RUN_LOG, run_at, status, *figures)
        self._append(entry, "run_log")
        self._last = Row(*entry.columns)(run_at, status, *figures)
        return self._last

    def _alert(self, run_at: dt.datetime, error: str) -> None:
        self._append(runs.failure_alert(self.spark, "ledgerflow", self.name, error, run_at), "alerts")

    def backfill(self, bronze: DataFrame, run_at: dt.datetime) -> Row:
        """Start an empty lake with silver as the daily runs up to ``run_at`` would have left it, in one pass."""
        replayed = silver.silver_replay(bronze.filter(silver.daily_batch() <= ntz_lit(run_at)))
        self.written.append(_marked(replayed, run_at, None), _number(run_at))
        rows, mark = self.written.read().agg(F.count("*"), F.max("_loaded_at")).first()
        return self._record(run_at, "succeeded", None, mark, None, rows, 0, rows)

    def run_silver(self, loads: Loads, run_at: dt.datetime, check: Callable[[DataFrame], None] = lambda rows: None) -> Row:
        """One incremental silver run; returns its entry in the log.

        A run that is not later than the last one changes nothing. ``check``
        sees the new rows first, and whatever it raises fails the run.
        """
        last = self.last_run()
        if last and last.run_at >= run_at:
            return last
        mark, stored = (last.mark_after, last.silver_rows) if last else (None, 0)
        fresh = loads(mark, run_at)
        rows_read = fresh.count()
        try:
            check(fresh)
            batch = silver.valid_batch_heads(fresh, ntz_lit(run_at)).select(*SILVER_COLUMNS)
            replaced = self.written.read(_number(run_at), fresh.select("transaction_id").distinct(), ["transaction_id", "run_at", "event_timestamp"])
            self.written.append(_marked(batch, run_at, replaced), _number(run_at))
        except Exception as error:
            self._record(run_at, "failed", mark, mark, rows_read, 0, 0, stored)
            self._alert(run_at, str(error))
            raise RunFailed(f"{self.name} at {run_at}: {error}") from error
        new = self.written.batch(_number(run_at)).agg(
            F.count_if(~F.col("replaces")).alias("inserted"), F.count_if("replaces").alias("replaced"),
            F.max("_loaded_at").alias("newest")).first()
        after = max((t for t in (mark, new.newest) if t), default=None)
        return self._record(run_at, "succeeded", mark, after, rows_read, new.inserted, new.replaced, stored + new.inserted)

    def run_snapshot(self, source: DataFrame, run_at: dt.datetime) -> DataFrame:
        """Open versions for accounts that are new or changed in ``source``; returns these versions."""
        before = self.versions.read(_number(run_at))
        opened = accounts.scd2_new_versions(None if before is None else accounts.close_versions(before), source, run_at)
        self.versions.append(opened, _number(run_at))
        return self.versions.batch(_number(run_at))

    def changed_days(self, run_at: dt.datetime, opened: DataFrame | None) -> list[dt.date | None]:
        """Event days of the rows that a run wrote or replaced, and of all rows of accounts with a new version."""
        new = self.written.batch(_number(run_at))
        day = F.to_date("event_timestamp").alias("day")
        days = new.select(day).union(new.filter("replaces").select("replaced_day"))
        if opened is not None:
            days = days.union(self.silver().join(opened.select("account_id"), "account_id", "left_semi").select(day))
        return [r.day for r in days.distinct().collect()]

    def restate(self, days: list[dt.date | None] | None = None) -> None:
        """Write the fact and summary rows of these event days anew (of all days if None); others are not touched."""
        def chosen(day: Column) -> Column:
            return F.lit(True) if days is None else F.coalesce(day.isin([d for d in days if d]), F.lit(None in days))

        day = F.to_date("event_timestamp")
        fact = fact_transactions(self.silver().filter(chosen(day)), self.snapshot()).withColumn("event_date", day)
        self._replace_days(fact, "fact")
        fact = self.spark.read.parquet(f"{self.root}/fact").filter(chosen(F.col("event_date")))
        self._replace_days(measures.daily_summary(fact).withColumn("event_date", F.to_date("transaction_date")), "summary")

    def _replace_days(self, rows: DataFrame, table: str) -> None:
        (rows.repartition("event_date", F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(FILES_PER_DAY)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
         .parquet(f"{self.root}/{table}"))

    def build(self, loads: Loads, source: DataFrame | None, run_at: dt.datetime) -> Row:
        """A whole daily build: snapshot, silver, fact and summary, then the data tests.

        Without ``source`` the accounts stay as they are. Raises
        ``QualityFailure`` if a test fails: the tables stay written, an alert is
        kept and the next build goes on from them.
        """
        opened = None if source is None else self.run_snapshot(source, run_at)
        entry = self.run_silver(loads, run_at)
        built_before = complete_folders(self.spark, f"{self.root}/tests")
        self.restate(self.changed_days(run_at, opened) if built_before else None)
        results = quality.quality_suite(self.silver(), self.fact(), self.snapshot()).withColumn("run_at", ntz_lit(run_at))
        self._append(results, "tests")
        try:
            quality.assert_suite_passes(self.tests().filter(F.col("run_at") == ntz_lit(run_at)))
        except quality.QualityFailure as failure:
            self._alert(run_at, str(failure))
            raise
        return entry


#: Files that the rows of one event day are dealt over.
FILES_PER_DAY = 4


def _marked(batch: DataFrame, run_at: dt.datetime, before: DataFrame | None) -> DataFrame:
    """Rows of a run with ``run_at``, whether each replaces a row, and that row's event day."""
    if before is None:
        known = batch.withColumns({"replaces": F.lit(False), "replaced_day": F.lit(None).cast("date")})
    else:
        old = before.select("transaction_id", F.lit(True).alias("replaces"), F.to_date("event_timestamp").alias("replaced_day"))
        known = batch.join(old, "transaction_id", "left").withColumn("replaces", F.coalesce("replaces", F.lit(False)))
    return known.withColumn("run_at", ntz_lit(run_at))
