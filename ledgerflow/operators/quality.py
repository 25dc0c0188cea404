"""Data tests: each returns the offending rows, and no rows means a pass.

``run_checks`` evaluates a whole suite with one aggregation pass per table for
the row-level tests, instead of one job per test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import first_match, ntz_lit, seconds_between

import datetime as dt

from ledgerflow.schemas import ACCEPTED_CURRENCIES


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values occurring in two or more rows, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (empty strings pass)."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values=ACCEPTED_CURRENCIES,
                          count_name: str = "n_records") -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field).alias(col)).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_expression(df: DataFrame, violation: Column) -> DataFrame:
    """Rows matching a violation predicate."""
    return df.filter(violation)


def quality_suite(silver: DataFrame, fact: DataFrame, snapshot: DataFrame,
                  values=ACCEPTED_CURRENCIES) -> DataFrame:
    """The nine declared tests on silver and fact: failures and pass/fail per test.

    Not-null and positive-amount tests share one aggregation per table; the
    unique, accepted-values and relationship tests each need their own
    grouping or join.
    """
    s_rows = silver.agg(
        F.count_if(F.col("transaction_id").isNull()).alias("silver_transaction_id_not_null"),
        F.count_if(F.col("amount").isNull()).alias("silver_amount_not_null"),
        F.count_if(F.col("amount") <= 0).alias("silver_amount_positive"))
    f_rows = fact.agg(
        F.count_if(F.col("transaction_id").isNull()).alias("fact_transaction_id_not_null"),
        F.count_if(F.col("account_id").isNull()).alias("fact_account_id_not_null"))
    counts = [
        ("silver_transaction_id_unique", check_unique(silver, "transaction_id").agg(F.count(F.lit(1)))),
        ("fact_transaction_id_unique", check_unique(fact, "transaction_id").agg(F.count(F.lit(1)))),
        ("silver_currency_accepted", check_accepted_values(silver, "currency", values).agg(F.count(F.lit(1)))),
        ("fact_account_id_relationships",
         check_relationships(fact, "account_id", snapshot, "account_id").agg(F.count(F.lit(1)))),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).alias("failures"))
             for name, df in counts]
    for table in (s_rows, f_rows):
        stack = ", ".join(f"'{c}', `{c}`" for c in table.columns)
        parts.append(table.selectExpr(f"stack({len(table.columns)}, {stack}) as (check_name, failures)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("failures").cast("bigint"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def assert_suite_passes(results: DataFrame) -> None:
    """Raise when any test of a suite result failed (fails the build)."""
    failed = results.filter(F.col("status") != "pass").collect()
    if failed:
        names = ", ".join(f"{r.check_name}={r.failures}" for r in failed)
        raise QualityFailure(f"data tests failed: {names}")


class QualityFailure(RuntimeError):
    """A data test failed; the build must stop."""


def source_freshness(df: DataFrame, name: str, warn_after: dt.timedelta, error_after: dt.timedelta,
                     now: dt.datetime, col: str = "_loaded_at") -> DataFrame:
    """One row: the newest ``col``, its age in whole seconds at ``now``, and
    pass / warn / error against the limits. An empty source is an error."""
    now_col = ntz_lit(now)
    newest = df.agg(F.max(col).alias("max_loaded_at"))
    age = F.floor(seconds_between(now_col, F.col("max_loaded_at"))).cast("bigint")
    status = first_match([(F.col("max_loaded_at").isNull(), "error"),
                          (F.col("age_seconds") > int(error_after.total_seconds()), "error"),
                          (F.col("age_seconds") > int(warn_after.total_seconds()), "warn")], "pass")
    return (newest.select(F.lit(name).alias("source_name"), "max_loaded_at", age.alias("age_seconds"))
            .withColumn("status", status))
