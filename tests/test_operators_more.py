"""Stage readers, materialization and the smaller table operators."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerflow.functions.columns import extract_field
from ledgerflow.operators import measures, silver
from ledgerflow.sources import stage, tables


def test_json_stage_reads_arrays_objects_and_lines(spark, scratch):
    os.makedirs(f"{scratch}/fx/2024/01")
    with open(f"{scratch}/fx/2024/01/a.json", "w") as f:
        json.dump([{"base": "EUR"}, {"base": "USD"}], f)
    with open(f"{scratch}/fx/2024/01/b.json", "w") as f:
        json.dump({"base": "GBP"}, f)
    with open(f"{scratch}/fx/c.json", "w") as f:
        f.write('{"base": "JPY"}\n{"base": "CHF"}\n')
    got = stage.read_json_stage(spark, f"{scratch}/fx").select(extract_field("raw_data", "base").alias("b"))
    assert sorted(r.b for r in got.collect()) == ["CHF", "EUR", "GBP", "JPY", "USD"]


def test_materialize_view_and_table(spark, scratch):
    df = spark.range(3)
    tables.materialize(df, "three_rows")
    assert spark.table("three_rows").count() == 3
    assert tables.materialize(df, "t", "table", f"{scratch}/t").count() == 3


def test_tag_update_and_evolving_upsert(spark):
    df = spark.createDataFrame([("a", "Nigeria", 1), ("b", "nigeria", 2), ("c", None, 3)],
                               "transaction_id string, country string, amount int")
    tagged = {r.transaction_id: r.is_high_risk_country for r in silver.tag_high_risk(df).collect()}
    assert tagged == {"a": True, "b": False, "c": False}
    upd = silver.update_where(df, F.col("transaction_id") == "a", {"country": "UK", "amount": 9})
    assert [tuple(r) for r in upd.orderBy("transaction_id").collect()][0] == ("a", "UK", 9)
    target = df.withColumn("note", F.lit("old"))
    batch = spark.createDataFrame([("a", "UK", 5, "web"), ("d", "US", 6, "pos")],
                                  "transaction_id string, country string, amount int, channel string")
    out = {r.transaction_id: r for r in silver.upsert_evolving(target, batch).collect()}
    assert out["a"].amount == 5 and out["a"].note == "old" and out["a"].channel == "web"
    assert out["b"].channel is None and out["d"].note is None and len(out) == 4


def test_restate_summary_recomputes_only_given_days(spark):
    fact = spark.createDataFrame([(5.0, "GBP", "UK", True, dt.datetime(2024, 1, 1, 9)),
                                  (7.0, "GBP", "UK", False, dt.datetime(2024, 1, 2, 9))],
                                 "amount double, currency string, country string, is_flagged boolean, "
                                 "event_timestamp timestamp_ntz")
    stale = measures.daily_summary(fact.limit(1))
    late = fact.unionByName(spark.createDataFrame([(1.0, "GBP", "UK", False, dt.datetime(2024, 1, 1, 10))],
                                                  fact.schema))
    days = spark.createDataFrame([(dt.date(2024, 1, 1),)], "event_date date")
    got = {r.transaction_date.day: r.transaction_count for r in measures.restate_summary(stale, late, days).collect()}
    assert got == {1: 2}
