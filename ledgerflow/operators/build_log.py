"""The result of the data tests after every daily build, computed for all builds in one pass.

A silver row fails a test from the run that wrote it until it is replaced, or
until its account becomes known. Counted as steps up and down, these spans give
the failures after each run without building the tables once a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import ACCEPTED_CURRENCIES

#: Tests that silver and fact pass by the way they are built: one row per id, each with a positive amount.
ALWAYS_PASSED = ["silver_transaction_id_unique", "silver_transaction_id_not_null", "silver_amount_not_null", "silver_amount_positive",
                 "fact_transaction_id_unique", "fact_transaction_id_not_null"]
NO_ACCOUNT, UNKNOWN_ACCOUNT, CURRENCY = "fact_account_id_not_null", "fact_account_id_relationships", "silver_currency_accepted"


def _span(check: str, failing: Column, until: Column, item: Column | None = None) -> Column:
    return F.when(failing, F.struct(F.lit(check).alias("check_name"), (F.lit(None).cast("string") if item is None else item).alias("item"),
                                    F.col("run_at").alias("since"), until.alias("until")))


def failure_steps(written: DataFrame, snapshot: DataFrame) -> DataFrame:
    """By how much the failures of each test rise or fall with a run.

    ``written`` holds the silver rows that each run added or replaced.
    """
    replaced = F.lead("run_at").over(Window.partitionBy("transaction_id").orderBy("run_at"))
    known = snapshot.groupBy("account_id").agg(F.min("valid_from").alias("known_from"))
    rows = written.select("account_id", "currency", "run_at", replaced.alias("replaced")).join(known, "account_id", "left")
    unknown = F.col("account_id").isNotNull() & (F.col("known_from").isNull() | (F.col("known_from") > F.col("run_at")))
    spans = F.array_compact(F.array(
        _span(NO_ACCOUNT, F.col("account_id").isNull(), F.col("replaced")),
        _span(UNKNOWN_ACCOUNT, unknown, F.least("replaced", "known_from")),
        _span(CURRENCY, ~F.col("currency").isin(ACCEPTED_CURRENCIES), F.col("replaced"), F.col("currency"))))
    ends = F.array(F.struct(F.col("s.since").alias("run_at"), F.lit(1).alias("step")), F.struct(F.col("s.until").alias("run_at"), F.lit(-1).alias("step")))
    steps = (rows.select(F.explode(spans).alias("s")).select("s.check_name", "s.item", F.explode(ends).alias("e")).filter("e.run_at IS NOT NULL")
             .groupBy("check_name", "item", "e.run_at").agg(F.sum("e.step").alias("step")))
    # A currency fails once, however many rows have it.
    by_item = Window.partitionBy("check_name", "item").orderBy("run_at")
    held = (F.sum("step").over(by_item) > 0).cast("int")
    steps = steps.withColumn("held", held).withColumn("change", F.col("held") - F.coalesce(F.lag("held").over(by_item), F.lit(0)))
    return (steps.groupBy("check_name", "run_at")
            .agg(F.sum(F.when(F.col("check_name") == CURRENCY, F.col("change")).otherwise(F.col("step"))).alias("step")))


def tests_by_run(written: DataFrame, snapshot: DataFrame, runs: DataFrame) -> DataFrame:
    """Failures and status of each of the nine tests after each run in ``runs`` (``run_at``), and the status of the build."""
    names = F.explode(F.array(*[F.lit(c) for c in (*ALWAYS_PASSED, NO_ACCOUNT, UNKNOWN_ACCOUNT, CURRENCY)]))
    grid = runs.select(names.alias("check_name"), "run_at", F.lit(0).alias("step"), F.lit(True).alias("listed"))
    steps = failure_steps(written, snapshot).withColumn("listed", F.lit(False))
    so_far = Window.partitionBy("check_name").orderBy("run_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    log = grid.unionByName(steps).withColumn("failures", F.sum("step").over(so_far).cast("bigint")).filter("listed")
    broken = F.max(F.col("failures") > 0).over(Window.partitionBy("run_at"))
    return log.select("run_at", "check_name", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
                      F.when(broken, "failed").otherwise("succeeded").alias("build_status"))
