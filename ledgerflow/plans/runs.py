"""Run monitoring jobs over webhook payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import runs
from ledgerflow.sources.tables import read_table


def failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.failure_alerts(read_table(spark, folder, "run_payloads"))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_health(read_table(spark, folder, "run_payloads"))


def run_failures_daily(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_failures_daily(read_table(spark, folder, "run_payloads"))
