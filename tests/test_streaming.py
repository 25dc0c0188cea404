"""Streaming jobs: restarts neither lose nor repeat work, and streams equal batch results."""

from __future__ import annotations

import datetime as dt
import random
import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerflow.operators import accounts, bronze, silver
from ledgerflow.schemas import ACCOUNT, ACCOUNT_CHANGES
from ledgerflow.sources import stage
from ledgerflow.streaming import account_changes, monitors, silver_stream
from ledgerflow.streaming.takeovers import TakeoverMonitor
from tests.compare import diff
from tests.rows import body, raw_df

L = [dt.datetime(2024, 1, 10, h) for h in range(1, 7)]


def _loads(spark):
    recs = [
        (1, body(transaction_id="a", amount=5.0), L[0]), (2, body(transaction_id="b", amount=6.0), L[0]),
        (3, body(transaction_id="a", amount=7.0), L[1]), (4, body(transaction_id="b", amount=-1.0), L[1]),
        (5, body(transaction_id="c", amount=0.0), L[2]), (6, body(transaction_id="c", amount=9.0), L[3]),
        (7, body(transaction_id="a", amount=-3.0), L[4]), (8, body(transaction_id="d", amount=20000.0,
                                                                 merchant=None), L[5]),
        (8, body(transaction_id="d", amount=20000.0, merchant=None), L[5]),
    ]
    return raw_df(spark, recs)


def _land(raw, folder, loads):
    for ts in loads:
        raw.filter(F.col("_loaded_at") == F.lit(ts)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def run(query):
    query.awaitTermination()


def test_silver_stream_gives_the_same_for_any_split_of_the_loads(spark, scratch):
    raw = _loads(spark)
    want = silver.silver_replay(bronze.bronze_transactions(raw), F.col("_loaded_at"))
    assert {r.transaction_id: r.amount for r in want.collect()} == {"a": 7.0, "b": 6.0, "c": 9.0, "d": 20000.0}
    rng = random.Random(5)
    records = raw.collect()
    for trial in range(3):
        # Single records in any order: a load's copies arrive in different micro-batches, before and after a restart.
        rng.shuffle(records)
        folder = f"{scratch}/{trial}"
        table = silver_stream.silver_copies(spark, f"{folder}/silver")
        for part in (records[:4], records[4:]):
            for record in part:
                spark.createDataFrame([record], raw.schema).coalesce(1).write.mode("append").parquet(f"{folder}/raw")
            run(silver_stream.type_stream(silver_stream.raw_stream(spark, f"{folder}/raw", "*.parquet"), f"{folder}/typed",
                                          f"{folder}/c1"))
            run(silver_stream.stream_upsert(silver_stream.typed_stream(spark, f"{folder}/typed", 2), table, f"{folder}/c2"))
        assert diff(silver_stream.silver_table(table).collect(), want.collect()) == ""


def test_an_invalid_copy_voids_its_load_in_another_micro_batch(spark, scratch):
    rows = bronze.bronze_transactions(raw_df(spark, [(1, body(transaction_id="a", amount=5.0), L[0]),
                                                     (2, body(transaction_id="a", amount=-5.0), L[0])]))
    table = silver_stream.silver_copies(spark, scratch)
    for n in (2, 1):
        table.append(silver.batch_copies(rows.filter(F.col("sequence_number") == n), F.col("_loaded_at")), n)
    assert silver_stream.silver_table(table).count() == 0


def test_kept_columns_of_typed_records_are_small(spark):
    rows = [(1, body(), L[0]), (2, body(amount="much"), L[0]), (3, b"broken", L[0])]
    kept = {r.sequence_number: r for r in silver_stream.typed_rows(raw_df(spark, rows)).collect()}
    assert {n: r._body_digest is None for n, r in kept.items()} == {1: True, 2: False, 3: False}
    assert len({bytes(r._record_digest) for r in kept.values()}) == 3 and {len(r._record_digest) for r in kept.values()} == {16}


def test_silver_deals_out_copies_once(spark, scratch):
    table = silver_stream.silver_copies(spark, scratch)
    table.append(silver.batch_copies(bronze.bronze_transactions(_loads(spark)), F.col("_loaded_at")), 1)
    rows = silver_stream.silver_table(table)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.transaction_id: r.amount for r in rows.collect()} == {"a": 7.0, "b": 6.0, "c": 9.0, "d": 20000.0}


def test_account_change_stream_equals_batch_merge(spark, scratch):
    master = spark.createDataFrame([("A", "Ann", "Kenya", dt.datetime(2023, 1, 1))], ACCOUNT)
    t = dt.datetime(2024, 1, 2)
    changes = spark.createDataFrame([
        (1, "A", "Ann", "Kenya", t, "DELETE", True, t), (1, "A", "Ann", "UK", t, "INSERT", True, t),
        (2, "B", "Bob", None, t, "INSERT", False, t), (3, "B", "Bob", None, t, "DELETE", False, t),
        (4, "C", "Cy", "US", t, "INSERT", False, t), (4, "C", "Cy", "US", t, "INSERT", False, t)],
        ACCOUNT_CHANGES)
    landing = f"{scratch}/changes"
    changes.filter("change_seq <= 2").coalesce(1).write.parquet(landing)
    table = account_changes.start_replica(spark, master, f"{scratch}/replica")
    stream = account_changes.change_log_stream(spark, landing, "*.parquet")
    account_changes.consume_changes(stream, table, f"{scratch}/ckpt").awaitTermination()
    files = sorted(table.read().inputFiles())
    account_changes.consume_changes(stream, table, f"{scratch}/ckpt").awaitTermination()
    assert sorted(table.read().inputFiles()) == files   # no new changes, nothing written
    changes.filter("change_seq > 2").coalesce(1).write.mode("append").parquet(landing)
    account_changes.consume_changes(account_changes.change_log_stream(spark, landing, "*.parquet"),
                                    table, f"{scratch}/ckpt").awaitTermination()
    got = account_changes.replica_table(table)
    want = accounts.apply_changes(accounts.initial_replica(master), changes)
    assert diff(got.collect(), want.collect()) == ""
    assert {r.account_id for r in got.collect()} == {"A", "B", "C"}


def test_hourly_monitor_and_heavy_hitters_match_batch(spark, scratch):
    recs = [(i, body(transaction_id=f"t{i}", merchant=("hot" if i % 3 == 0 else f"m{i % 40}"),
                     amount=float(20000 if i % 10 == 0 else 5), country=["UK", None][i % 2],
                     event_timestamp=f"2024-01-09T{i % 5:02d}:10:00Z"), L[i % 6]) for i in range(400)]
    raw = raw_df(spark, recs)
    landing = f"{scratch}/raw"
    _land(raw, landing, L)
    run(silver_stream.type_stream(silver_stream.raw_stream(spark, landing, "*.parquet"), f"{scratch}/typed", f"{scratch}/c0"))
    typed = silver_stream.typed_stream(spark, f"{scratch}/typed", 2)
    hourly = monitors.hourly_state(spark, f"{scratch}/hourly")
    run(monitors.run_hourly_monitor(typed, hourly, f"{scratch}/c1"))
    want = monitors.hourly_counts(bronze.bronze_transactions(raw))
    assert diff(hourly.read().collect(), want.collect()) == ""
    hh = monitors.heavy_hitter_state(spark, f"{scratch}/hh", k=999)
    run(monitors.run_heavy_hitters(typed, hh, f"{scratch}/c2"))
    got = {r.merchant: r.est_rows for r in monitors.heavy_hitters(hh.read(), k=999).collect()}
    exact = {r.merchant: r.n for r in bronze.bronze_transactions(raw).groupBy("merchant")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got and abs(got[m] - n) <= 0.001 * total
    assert all(exact[m] >= 0.009 * total for m in got)


def test_misra_gries_bound_on_skewed_counts(spark):
    rows = [(f"i{i}", 1) for i in range(3000)] + [("hot", 5000), (None, 8000)]
    summary = monitors.misra_gries(spark.createDataFrame(rows, "item string, count long"), k=100)
    est = {r.item: r["count"] for r in summary.collect()}
    assert est.pop(None) == 8000 and len(est) <= 100 and est["hot"] >= 5000 - 8000 / 101


def test_landed_rows_are_stamped(spark, scratch):
    for hour in (1, 2):
        stage.land_raw(spark.range(2), f"{scratch}/raw", dt.datetime(2024, 1, 9, hour))
    assert [r._loaded_at.hour for r in spark.read.parquet(f"{scratch}/raw").orderBy("_loaded_at").collect()] == [1, 1, 2, 2]


def test_takeover_alerts_for_any_order_of_arrival(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)
    bronze = [("a", f"t{d}-{h}", 20000.0, False, at(d, h)) for d, h in ((9, 23), (10, 5), (11, 4), (11, 5))]
    bronze += [("a", "small", 5.0, None, at(10, 6)), ("a", "risky", 5.0, True, at(10, 6)), ("b", "t", 20000.0, False, at(10, 6)),
               ("a", None, 20000.0, False, at(10, 6)), ("a", "untimed", 20000.0, False, None)]
    halves = [(1, "DELETE", "a", "Ann", None, True, at(10, 5)), (1, "INSERT", "a", "Ann", "UK", True, at(10, 5)),
              (2, "DELETE", "b", "Bo", "UK", True, at(10, 5)), (2, "INSERT", "b", "Bo", "UK", True, at(10, 5)),
              (3, "INSERT", "b", "Bob", "UK", True, at(10, 5)), (4, "INSERT", "b", "Bob", "UK", False, at(10, 5))]
    spent = "account_id string, transaction_id string, amount double, is_high_risk_country boolean, event_timestamp timestamp_ntz"
    changed = "change_seq bigint, action string, account_id string, customer_name string, country string, is_update boolean, changed_at timestamp_ntz"
    deliveries = {"early changes": [("c", halves), ("s", bronze)], "late halves": [("c", halves[1:]), ("s", bronze), ("c", halves[:1])],
                  "split": [("s", bronze[:2]), ("c", halves[:1]), ("s", bronze), ("c", halves)]}
    for name, parts in deliveries.items():
        root = f"{scratch}/{name.replace(' ', '-')}"
        spark.createDataFrame([], spent).write.parquet(f"{root}/s")
        spark.createDataFrame([], changed).write.parquet(f"{root}/c")
        for table, rows in parts:
            spark.createDataFrame(rows, spent if table == "s" else changed).coalesce(1).write.mode("append").parquet(f"{root}/{table}")
            # A monitor opened anew after each delivery, as after a restart.
            monitor = TakeoverMonitor(spark, f"{root}/monitor")
            monitor.start(spark.readStream.schema(spent).parquet(f"{root}/s"), spark.readStream.schema(changed).parquet(f"{root}/c")).awaitTermination()
        got = {(r.change_seq, r.transaction_id, r.name_changed, r.country_changed) for r in monitor.alerts().collect()}
        assert got == {(1, t, False, True) for t in ("t10-5", "t11-4", "risky")}, name
        assert monitor.alerts().count() == 3
