"""Physical plans: pushdown, pruning, partial aggregation and top-k, no pair-producing joins."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from ledgerflow.operators import silver
from ledgerflow.plans import accounts, fx, marts, runs, transactions
from ledgerflow.plans.inputs import bronze_rows, silver_rows


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


def test_load_mark_filter_reaches_the_scan(spark, folder):
    text = plan(silver.newer_than(bronze_rows(spark, folder), dt.datetime(2024, 2, 1)))
    assert "GreaterThan(_loaded_at," in text and "PushedFilters" in text


def test_reports_read_only_their_columns(spark, folder):
    text = plan(marts.daily_summary(spark, folder))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_name" not in schema and "merchant" not in schema and "amount" in schema


def test_dedup_combines_copies_before_the_shuffle(spark, folder):
    text = plan(silver.silver_full(bronze_rows(spark, folder)))
    details = text[text.index("\n(1) "):]          # node details, numbered from the scan up
    assert details.index("partial_max") < details.index(") Exchange")


def test_top_k_limits_each_group_before_the_shuffle(spark, folder):
    text = plan(marts.top_merchants_by_country(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


JOBS = [transactions.silver_transactions_incremental, transactions.redelivery_report,
        transactions.capture_sequence_gaps, transactions.late_data_restatement, transactions.reconcile_counts,
        accounts.account_snapshot_scd2, accounts.account_state_diff, accounts.replica_drift,
        accounts.account_master_insert_defaults, marts.fact_transactions, marts.fact_transactions_as_of,
        marts.quality_suite, marts.volume_day_over_day, marts.summary_rollup, marts.fx_exposure_matrix,
        fx.fx_rates_flat, fx.fx_rate_gaps, fx.fx_converted_volume, runs.run_health]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_nested_loop_joins(spark, folder, job):
    text = plan(job(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_silver_layer_is_one_row_per_id(spark, folder):
    s = silver_rows(spark, folder)
    assert s.count() == s.select("transaction_id").distinct().count()
