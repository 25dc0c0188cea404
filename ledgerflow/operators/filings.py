"""Filings of flagged transactions with the regulator, kept from run to run.

Every daily run reports flagged transactions that are new, amends those that
were corrected and withdraws those that are no longer flagged. Filings are only
ever appended: a run writes its own batch, and a run that is repeated writes
the same one.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import first_match
from ledgerflow.streaming.state import BatchTable

#: What a filing states of a transaction.
FILED = ["account_id", "amount", "currency", "country", "merchant", "event_timestamp"]


def new_filings(written: DataFrame, on_file: DataFrame | None = None) -> DataFrame:
    """What runs have to report, from the silver rows that they wrote.

    ``written`` holds one row per run and transaction that the run added or
    replaced, ``on_file`` the latest filing of each transaction. What is on file
    always equals the row before it in silver, so each row is compared with
    that one; a transaction has at most one row a run.
    """
    rows = written.select("transaction_id", "run_at", F.struct("is_flagged", *FILED).alias("now"), F.lit(True).alias("fresh"))
    if on_file is not None:
        filed = on_file.filter("action != 'withdrawn'").join(written.select("transaction_id").distinct(), "transaction_id", "left_semi")
        rows = rows.unionByName(filed.select("transaction_id", "run_at", F.struct(F.lit(True).alias("is_flagged"), *FILED).alias("now"),
                                             F.lit(False).alias("fresh")))
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy("transaction_id").orderBy("run_at")))
    was, is_now = F.coalesce("before.is_flagged", F.lit(False)), F.col("now.is_flagged")
    action = first_match([(is_now & ~was, "new"), (was & ~is_now, "withdrawn"),
                          (is_now & ~F.col("now").eqNullSafe(F.col("before")), "amended")])
    return (rows.filter("fresh").withColumn("action", action).filter("action IS NOT NULL")
            .select("run_at", "transaction_id", "action", *[F.col(f"now.{c}").alias(c) for c in FILED]))


class FilingRegister:
    """All filings so far, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.batches = BatchTable(spark, root, lambda filings: filings)

    def last_run(self) -> dt.datetime | None:
        """The last run whose changes were filed."""
        number = self.batches.last()
        return None if number is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=number)

    def filings(self) -> DataFrame | None:
        return self.batches.read()

    def file(self, written: DataFrame, run_at: dt.datetime) -> None:
        """File what the runs after the last one and up to ``run_at`` changed, given the silver rows that they wrote."""
        last = self.last_run()
        if last and last >= run_at:
            return
        filings = self.filings()
        latest = None
        if filings is not None:
            touched = filings.join(written.select("transaction_id").distinct(), "transaction_id", "left_semi")
            newest = touched.groupBy("transaction_id").agg(F.max(F.struct("run_at", "action", *FILED)).alias("f"))
            latest = newest.select("transaction_id", "f.*")
        self.batches.append(new_filings(written, latest), calendar.timegm(run_at.timetuple()))
