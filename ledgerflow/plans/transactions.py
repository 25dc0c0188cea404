"""Transaction jobs: bronze typing, quarantine, silver builds and capture diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import next_scheduled_run
from ledgerflow.functions.wire import encode_events
from ledgerflow.operators import alerts, bronze, capture, quality, silver
from ledgerflow.plans import inputs
from ledgerflow.plans.inputs import bronze_rows, raw, silver_rows, typed_raw

# Runs from this time on see the ``channel`` key that bodies started to carry.
CHANNEL_FROM = dt.datetime(2024, 2, 15, 7, 0, 0)


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bronze rows; bodies that are not JSON objects are quarantined."""
    return bronze_rows(spark, folder)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw records per reason, with the first load time."""
    return bronze.quarantine_report_from_typed(typed_raw(spark, folder))


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw capture records kept for inspection: those not typed in full, with reasons."""
    return inputs.quarantined_records(spark, folder)


def raw_peek(spark: SparkSession, folder: str) -> DataFrame:
    """Ten typed rows for a quick look at what landed."""
    return bronze.peek_raw(bronze.bronze_transactions(raw(spark, folder)), 10)


def raw_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load time of the raw table (1900-01-01 when empty)."""
    return silver.high_water_mark(raw(spark, folder).select("_loaded_at"))


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids occurring more than once in bronze (redeliveries)."""
    return quality.check_unique(bronze_rows(spark, folder).select("transaction_id"), "transaction_id")


def risk_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose risk flag is missing or disagrees with the watch list."""
    return capture.risk_flag_audit(bronze_rows(spark, folder))


def silver_transactions_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of silver over all loads."""
    return silver.silver_full(bronze_rows(spark, folder))


def silver_transactions_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after every daily 07:00 UTC incremental run."""
    return silver_rows(spark, folder)


def silver_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental silver once bronze gains ``channel``; rows written before keep NULL."""
    b = bronze_rows(spark, folder, extra=("channel",))
    run = next_scheduled_run("_loaded_at", silver.BUILD_HOUR, silver.FIRST_BUILD)
    out = silver.silver_replay(b, run, extra=("channel",), evolve_from={"channel": CHANNEL_FROM})
    return out


def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run, the older event days it restates."""
    return silver.late_data_restatement(bronze_rows(spark, folder))


def voided_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that a full rebuild would drop, as their latest delivery is invalid."""
    return silver.voided_rows(silver_rows(spark, folder), bronze_rows(spark, folder))


def summary_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary's history: each group's figures after every run that changed them."""
    return silver.summary_revisions(bronze_rows(spark, folder))


def account_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which an account is far busier than it usually is."""
    return alerts.velocity_alerts(silver_rows(spark, folder))


def structuring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that move a large sum within a day in transactions below the reporting threshold."""
    return alerts.structuring_alerts(silver_rows(spark, folder))


def check_accepted_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(silver_rows(spark, folder), "currency")


def check_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_rows(spark, folder)
    return quality.check_expression(s, F.col("amount") <= 0).select("transaction_id", "amount")


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return capture.late_arrivals(silver_rows(spark, folder))


def approx_distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return capture.approx_distinct_accounts(silver_rows(spark, folder))


def amount_quantiles_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return capture.amount_quantiles(silver_rows(spark, folder))


def replay_wire_events(spark: SparkSession, folder: str) -> DataFrame:
    """Silver re-encoded as the producer's wire JSON, for replay."""
    s = silver_rows(spark, folder)
    return s.select("transaction_id", encode_events(s).alias("event_json"))


def capture_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return capture.sequence_gaps(raw(spark, folder))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return capture.redelivery_report(bronze_rows(spark, folder))


def load_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return capture.load_latency_quantiles(bronze_rows(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return capture.reconcile_counts(raw(spark, folder), typed_raw(spark, folder), silver_rows(spark, folder))
