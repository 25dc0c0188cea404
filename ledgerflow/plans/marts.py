"""Gold jobs: the fact table, daily summary, dashboard measures, checks and masking."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import fact as fact_ops
from ledgerflow.operators import governance, measures, quality
from ledgerflow.plans.inputs import bronze_rows, fact_rows, silver_rows, snapshot_rows
from ledgerflow.sources.tables import DECLARED, read_table


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver transaction with its account's current version."""
    return fact_rows(spark, folder)


def fact_transactions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver transaction with the account version valid at its event time."""
    return fact_ops.fact_transactions_as_of(silver_rows(spark, folder), snapshot_rows(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.daily_summary(fact_rows(spark, folder))


def check_not_null_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(fact_rows(spark, folder), "account_id").select("transaction_id")


def check_account_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(fact_rows(spark, folder), "account_id",
                                       snapshot_rows(spark, folder), "account_id").select(
        "transaction_id", "account_id")


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared data tests with failures and status per test."""
    return quality.quality_suite(silver_rows(spark, folder), fact_rows(spark, folder),
                                 snapshot_rows(spark, folder))


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.account_activity(fact_rows(spark, folder))


def measures_by_country_currency(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures(fact_rows(spark, folder), ["country", "currency"])


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_cards(fact_rows(spark, folder))


def volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.volume_trend(fact_rows(spark, folder))


def flagged_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.flagged_by_country(fact_rows(spark, folder))


def fx_exposure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return measures.fx_exposure(fact_rows(spark, folder))


def flagged_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.flagged_trend(fact_rows(spark, folder))


def volume_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    return measures.volume_day_over_day(fact_rows(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return measures.date_spine(fact_rows(spark, folder))


def top_merchants_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_merchants_by_country(fact_rows(spark, folder), 10)


def top_flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_flagged_accounts(fact_rows(spark, folder), 20)


def summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return measures.summary_rollup(measures.daily_summary(fact_rows(spark, folder)))


def mask_personal_columns(spark: SparkSession, folder: str, role: str = "analyst",
                          key: str | None = None) -> DataFrame:
    """The fact table as a reader without a compliance need sees it.

    Tables masked with the same secret ``key`` can be joined; without one, a
    new key is drawn for this table alone.
    """
    return governance.mask_columns(fact_rows(spark, folder), role, key or secrets.token_hex(32))


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Personal and financial columns of the typed transactions and the account master."""
    return governance.classify_columns({"bronze_transactions": bronze_rows(spark, folder),
                                        "account_master": read_table(spark, folder, "account_master")})


def column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values and usual text pattern of every column of the landed tables, with transactions typed."""
    tables = {name: read_table(spark, folder, name) for name in DECLARED if name != "raw_transactions"}
    return governance.profile_columns({"bronze_transactions": bronze_rows(spark, folder)} | tables)
