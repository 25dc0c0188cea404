"""Jobs over the sf0.001 tables: cross-checks between layers and brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import accounts, fact as fact_ops
from ledgerflow.plans import accounts as account_jobs
from ledgerflow.plans import build, fx, marts, transactions
from ledgerflow.plans.inputs import bronze_rows, fact_rows, silver_rows, snapshot_rows
from ledgerflow.sources.tables import read_table
from tests.compare import diff


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


def test_fact_keeps_every_silver_row(spark, folder):
    s, f = silver_rows(spark, folder), fact_rows(spark, folder)
    assert s.count() == f.count() == f.select("transaction_id").distinct().count()
    summary = marts.daily_summary(spark, folder)
    assert summary.agg(F.sum("transaction_count")).first()[0] == f.count()


def test_snapshot_history_is_consistent(spark, folder):
    snap = snapshot_rows(spark, folder)
    assert accounts.integrity_issues(snap).count() == 0
    assert snap.select("scd_id").distinct().count() == snap.count()


def test_as_of_join_matches_brute_force(spark, folder):
    silver, snap = silver_rows(spark, folder), snapshot_rows(spark, folder)
    got = fact_ops.fact_transactions_as_of(silver, snap).select(
        "transaction_id", "customer_name", "account_country", "account_version_valid_from")
    v = snap.alias("v")
    cond = ((F.col("s.account_id") == F.col("v.account_id")) & (F.col("v.valid_from") <= F.col("s.event_timestamp"))
            & (F.col("v.valid_to").isNull() | (F.col("s.event_timestamp") < F.col("v.valid_to"))))
    want = silver.alias("s").join(v, cond, "left").select(
        "s.transaction_id", F.col("v.customer_name"), F.col("v.country").alias("account_country"),
        F.col("v.valid_from").alias("account_version_valid_from"))
    assert diff(got.collect(), want.collect()) == ""


def test_replica_stream_equals_batch_merge(spark, folder):
    got = account_jobs.accounts_current_merge(spark, folder)
    want = account_jobs.accounts_current_batch(spark, folder)
    assert diff(got.collect(), want.collect()) == ""


def test_state_diff_applied_to_before_gives_after(spark, folder):
    before = accounts.initial_replica(read_table(spark, folder, "account_master"))
    after = accounts.source_state(read_table(spark, folder, "account_master"),
                                  read_table(spark, folder, "account_changes"))
    ch = account_jobs.account_state_diff(spark, folder)
    deleted = ch.filter(F.col("action") == "DELETE").select("account_id")
    applied = (before.join(deleted, "account_id", "left_anti")
               .unionByName(ch.filter(F.col("action") == "INSERT").select(*before.columns)))
    assert diff(applied.collect(), after.collect()) == ""


def test_increments_differ_from_a_rebuild_in_void_transactions_only(spark, folder):
    found = build.increment_drift(spark, folder).collect()
    void = {r.transaction_id for r in transactions.voided_silver_rows(spark, folder).collect()}
    assert {r.transaction_id for r in found if r.difference == "missing_right"} == void
    assert len(found) == len(void)


def test_daily_build_counts_match_the_queries(spark, folder):
    got = {r.table_name: r.row_count for r in build.daily_build(spark, folder).collect()}
    assert got == {
        "bronze_transactions": bronze_rows(spark, folder).count(),
        "silver_transactions": silver_rows(spark, folder).count(),
        "account_snapshot": snapshot_rows(spark, folder).count(),
        "fact_transactions": fact_rows(spark, folder).count(),
        "daily_summary": marts.daily_summary(spark, folder).count(),
    }


def test_reconcile_counts_hold(spark, folder):
    rows = transactions.reconcile_counts(spark, folder).collect()
    assert all(r.raw_rows >= r.distinct_records and r.raw_rows == r.bronze_rows + r.quarantined_rows
               for r in rows)
    assert sum(r.silver_rows for r in rows) == silver_rows(spark, folder).count()


def test_masking_keeps_joins_and_hides_names(spark, folder):
    masked = marts.mask_personal_columns(spark, folder)
    plain = fact_rows(spark, folder)
    assert masked.select("account_id").distinct().count() == plain.select("account_id").distinct().count()
    names = [r.customer_name for r in masked.select("customer_name").distinct().collect()]
    assert set(names) <= {None, "*****"}
    assert diff(marts.mask_personal_columns(spark, folder, role="compliance").collect(), plain.collect()) == ""


def test_fx_flat_has_one_rate_per_triple(spark, folder):
    flat = fx.fx_rates_flat(spark, folder)
    assert flat.count() == flat.select("base_currency", "rate_date", "quote_currency").distinct().count()
    status = fx.fx_ingest_status(spark, folder).first()
    assert status.staged_files == status.loaded_files + status.pending_files


def test_risk_score_ranks_rule_hits_higher(spark, folder):
    scored = build.learned_risk_score(spark, folder)
    avg = {r.is_flagged: r.s for r in scored.groupBy("is_flagged").agg(F.avg("risk_score").alias("s")).collect()}
    assert avg[True] > avg[False]
    assert scored.count() == silver_rows(spark, folder).filter("amount > 0").count()


def test_quarantined_records_match_direct_typing(spark, folder):
    from ledgerflow.operators import bronze as bronze_ops
    got = transactions.quarantined_records(spark, folder).collect()
    want = bronze_ops.quarantined_records(read_table(spark, folder, "raw_transactions")).collect()
    assert diff(got, want) == "" and len(got) > 0
