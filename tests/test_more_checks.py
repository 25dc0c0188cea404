"""Approximate reports against exact answers, and the remaining smaller operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import accounts, governance, runs
from ledgerflow.plans import build
from ledgerflow.plans.inputs import fact_rows, raw, silver_rows
from ledgerflow.schemas import ACCOUNT


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root.rstrip('/')}/sf0.01"


def test_each_column_has_one_label(spark):
    # Made-up rows.
    df = spark.createDataFrame(
        [("ACC00000001", "Ann Lee", "Corner Shop", 12.5, "GBP", "UK", True), ("ACC00000002", "Bo Chen", "Book Store", 3.0, "USD", None, None)],
        "account_id string, customer_name string, merchant string, amount double, currency string, country string, "
        "is_high_risk_country boolean")
    got = [(r.column_name, r.label, r.category) for r in governance.classify_columns({"t": df}).collect()]
    assert got == [("account_id", "account_number", "personal"), ("customer_name", "person_name", "personal"),
                   ("amount", "amount", "financial"), ("currency", "currency_code", "financial"), ("country", "country", "personal")]


def test_column_profiles(spark):
    # Made-up rows.
    df = spark.createDataFrame([("ACC01", 1), ("ACC2", 1), ("é-٣٤", 2), ("漢字-5", None), (None, 3)], "a string, n int")
    none = spark.createDataFrame([(None, 1)], "a string, n int")
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in governance.profile_columns({"t": df, "e": none}).collect()}
    assert got == {("t", "a"): (5, 1, 4.0, "A-9", 2), ("t", "n"): (5, 1, 3.0, None, None),
                   ("e", "a"): (1, 1, 0.0, None, None), ("e", "n"): (1, 0, 1.0, None, None)}


def test_replica_drift_kinds(spark):
    t = dt.datetime(2024, 1, 1)
    replica = spark.createDataFrame([("A", "Ann", "UK", t), ("B", "Bob", None, t), ("C", "Cy", "US", t)], ACCOUNT)
    source = spark.createDataFrame([("A", "Ann", "UK", t), ("B", "Bob", "US", t), ("D", "Di", None, t)], ACCOUNT)
    got = sorted(tuple(r) for r in accounts.drift(replica, source).collect())
    assert got == [("B", "values_differ"), ("C", "missing_in_source"), ("D", "missing_in_replica")]


def test_pipeline_health_from_a_run_log(spark):
    log = spark.createDataFrame([("fx", "SUCCESS", dt.datetime(2024, 1, 1)), ("fx", "FAILED", dt.datetime(2024, 1, 2)),
                                 ("cdc", "SUCCESS", dt.datetime(2024, 1, 3))],
                                "source_name string, status string, run_time timestamp_ntz")
    got = {r.source_name: (r.last_status, r.last_success_time) for r in runs.pipeline_health(log).collect()}
    assert got == {"fx": ("FAILED", dt.datetime(2024, 1, 1)), "cdc": ("SUCCESS", dt.datetime(2024, 1, 3))}


def test_layer_row_counts_agree_with_the_layers(spark, folder):
    got = {r.table_name: r.row_count for r in build.layer_row_counts(spark, folder).collect()}
    assert got["raw_transactions"] == raw(spark, folder).count()
    assert got["silver_transactions"] == got["fact_transactions"] == fact_rows(spark, folder).count()
    assert got["raw_transactions"] >= got["bronze_transactions"]


def test_risk_model_ranks_planted_anomalies_on_held_out_days(spark, folder):
    from ledgerflow.operators import risk
    from ledgerflow.sources.tables import read_table
    fact = fact_rows(spark, folder).filter(F.col("amount") > 0)
    newest = fact.agg(F.max("event_timestamp")).first()[0]
    cutoff = newest - dt.timedelta(days=30)
    past = fact.filter(F.col("event_timestamp") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
    regulars = (past.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.max("amount").alias("top"),
                                                F.first("country").alias("country"))
                .filter("n >= 5 AND account_id IS NOT NULL").orderBy("account_id").limit(20).collect())
    # Made-up anomalies: far above the account's own largest payment, at a merchant it never paid.
    planted = spark.createDataFrame(
        [(f"planted-{i}", r.account_id, None, r.top * 100, "GBP", r.country, "Planted Merchant", True,
          cutoff + dt.timedelta(days=5, minutes=i), None) for i, r in enumerate(regulars)], fact.schema)
    scored = risk.risk_scores(fact.unionByName(planted), read_table(spark, folder, "account_master"), cutoff)
    held_out = scored.filter(F.col("event_timestamp") >= F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
    normal = held_out.filter(~F.col("transaction_id").startswith("planted-"))
    p95 = normal.agg(F.percentile_approx("risk_score", 0.95)).first()[0]
    planted_scores = [r.risk_score for r in held_out.filter(F.col("transaction_id").startswith("planted-")).collect()]
    assert len(planted_scores) == len(regulars) > 0
    assert sum(s > p95 for s in planted_scores) >= 0.9 * len(planted_scores)
