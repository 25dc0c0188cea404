"""Account jobs: replica merge, net changes, Type 2 history and account checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ntz_lit
from ledgerflow.operators import accounts
from ledgerflow.plans.inputs import snapshot_rows
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import account_changes as stream

# Default time for rows inserted without ``updated_at``.
INSERT_DEFAULT_NOW = dt.datetime(2024, 4, 1, 0, 0, 0)
# Account whose history the lookup job shows (the busiest one in the feed).
LOOKUP_ACCOUNT = "ACC00000007"


def accounts_current_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the master, then the change log consumed as a stream and merged.

    State and stream checkpoint live in a fresh folder under
    ``spark.checkpoint.dir``; the returned DataFrame reads the final replica.
    """
    work = new_work_dir(spark, "accounts_replica")
    table = stream.start_replica(spark, read_table(spark, folder, "account_master"), f"{work}/replica")
    changes = stream.change_log_stream(spark, folder)
    q = stream.consume_changes(changes, table, f"{work}/checkpoint")
    q.awaitTermination()
    return stream.replica_table(table)


def accounts_current_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after all changes, computed as one batch merge."""
    return accounts.apply_changes(accounts.initial_replica(read_table(spark, folder, "account_master")),
                                  read_table(spark, folder, "account_changes"))


def account_snapshot_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history after every daily snapshot run."""
    return snapshot_rows(spark, folder)


def account_history_lookup(spark: SparkSession, folder: str, account_id: str = LOOKUP_ACCOUNT) -> DataFrame:
    """Every version, open and closed, of one account."""
    return accounts.lookup(snapshot_rows(spark, folder), "account_id", account_id).select(
        "account_id", "customer_name", "country", "valid_from", "valid_to")


def duplicate_master_keys(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.duplicate_keys(read_table(spark, folder, "account_master"))


def account_master_insert_defaults(spark: SparkSession, folder: str,
                                   now: dt.datetime = INSERT_DEFAULT_NOW) -> DataFrame:
    """The master plus accounts opened in the change log, ``updated_at`` defaulted."""
    master = read_table(spark, folder, "account_master")
    new = accounts.new_accounts_from_changes(master, read_table(spark, folder, "account_changes"))
    return accounts.insert_rows(master, new, {"updated_at": ntz_lit(now)})


def _source_after(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.source_state(read_table(spark, folder, "account_master"),
                                 read_table(spark, folder, "account_changes"))


def account_state_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes from the initial master state to the source after the change log."""
    before = accounts.initial_replica(read_table(spark, folder, "account_master"))
    return accounts.table_changes(before, _source_after(spark, folder))


def account_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.churn_daily(read_table(spark, folder, "account_changes"))


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.integrity_issues(snapshot_rows(spark, folder))


def replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose replica differs from the source, deletes kept in the replica included."""
    return accounts.drift(accounts_current_batch(spark, folder), _source_after(spark, folder))


