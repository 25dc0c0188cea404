"""Jobs for auditors and compliance staff: record fates, body fields, the published fact table, filings,
review cases and the erasure of deleted accounts.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import accounts, alerts, audit, erasure, publishing, silver
from ledgerflow.operators.filings import FilingRegister
from ledgerflow.plans import fx, transactions
from ledgerflow.plans.accounts import accounts_current_batch
from ledgerflow.plans.inputs import bronze_rows, fact_rows, loads_between, raw, silver_rows, snapshot_rows, typed_raw
from ledgerflow.plans.layers import layer_path
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table


def raw_record_fates(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed record: in silver, replaced, outranked, invalid, without id or quarantined."""
    return audit.record_fates(typed_raw(spark, folder))


def body_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the event bodies that are new, missing or of another type than declared, and since which load."""
    return audit.field_drift(typed_raw(spark, folder))


def published_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with repaired ids and currencies, without the rows that still fail a declared test."""
    ready, _review = publishing.publish_fact(fact_rows(spark, folder), snapshot_rows(spark, folder), new_work_dir(spark, "published_fact"))
    return ready


def regulatory_filings(spark: SparkSession, folder: str) -> DataFrame:
    """All filings of flagged transactions, after filing for the daily runs that have not been filed yet.

    Only loads that came after the last filed run are read.
    """
    register = FilingRegister(spark, layer_path(spark, "filings", folder, grows=True))
    last_run = bronze_rows(spark, folder).agg(F.max(silver.daily_batch())).first()[0] or silver.FIRST_BUILD
    fresh = loads_between(typed_raw(spark, folder), register.last_run(), last_run)
    register.file(silver.rows_written_per_run(fresh), last_run)
    return register.filings()


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of all monitoring rules as one review case per account and period."""
    event_day, one = F.to_date("event_timestamp").alias("day"), F.lit(1).alias("alerts")
    return alerts.alert_cases({
        "flagged_alerts": silver_rows(spark, folder).filter("is_flagged").select("account_id", event_day, one),
        "euro_alerts": fx.euro_threshold_report(spark, folder).filter("amount_eur IS NOT NULL").select("account_id", event_day, one),
        "structuring_alerts": transactions.structuring_alerts(spark, folder).select("account_id", F.col("event_date").alias("day"), "alerts"),
        "velocity_alerts": transactions.account_velocity_alerts(spark, folder).select("account_id", F.to_date("hour_start").alias("day"), one)})


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tables anew without the names and ids of accounts deleted at the source; how many rows that changed in each."""
    source = accounts.source_state(read_table(spark, folder, "account_master"), read_table(spark, folder, "account_changes"))
    replica = accounts_current_batch(spark, folder)
    deleted = accounts.drift(replica, source).filter("drift = 'missing_in_source'")
    tables = {"raw_transactions": raw(spark, folder), "bronze_transactions": bronze_rows(spark, folder),
              "silver_transactions": silver_rows(spark, folder), "accounts_current": replica,
              "account_snapshot": snapshot_rows(spark, folder), "fact_transactions": fact_rows(spark, folder)}
    counts = erasure.erase_accounts(tables, deleted, source, secrets.token_hex(32), new_work_dir(spark, "erased"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, erased_rows bigint")
