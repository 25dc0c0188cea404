"""State that outlives a session: keyed tables, written layers and streams over directories."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import governance
from ledgerflow.operators.bronze import type_transactions
from ledgerflow.plans.inputs import silver_rows, typed_raw
from ledgerflow.plans.layers import layer_path
from ledgerflow.streaming.account_changes import change_log_stream
from ledgerflow.streaming.state import BatchTable, complete_folders
from tests.rows import body, raw_df


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def values(table, **kwargs):
    return {r.k: r.v for r in table.read(**kwargs).collect()}


def test_batches_are_merged_when_read(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", newest, compact_after=3)
    assert table.read() is None
    for n in range(8):
        table.append(spark.createDataFrame([("a", n), (f"b{n}", 1)], "k string, v int"), n)
    again = BatchTable(spark, f"{scratch}/t", newest)
    wanted = {"a": 7} | {f"b{n}": 1 for n in range(8)}
    assert values(table) == values(again) == wanted
    assert complete_folders(spark, f"{scratch}/t/merged-*")
    assert values(again, keys=spark.createDataFrame([("a",)], "k string")) == {"a": 7}
    again.append(spark.createDataFrame([("a", 7), ("b7", 1)], "k string, v int"), 7)
    assert values(again) == wanted


def test_only_named_columns_are_read(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", newest)
    table.append(spark.createDataFrame([("a", 1, "long text"), ("a", 2, "more")], "k string, v int, text string"), 1)
    rows = table.read(columns=["k", "v"])
    assert "text" not in rows._jdf.queryExecution().executedPlan().toString() and rows.collect() == [("a", 2)]


def test_a_repeated_batch_sees_the_table_before_it_and_broken_ones_do_not_count(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", newest)
    for n in range(3):
        table.append(spark.createDataFrame([("a", n)], "k string, v int"), n)
    assert values(table, before=2) == {"a": 1}
    Path(f"{scratch}/t/batch-000000000003").mkdir()
    Path(f"{scratch}/t/batch-000000000003/part-broken.parquet").write_bytes(b"not parquet")
    assert values(table) == {"a": 2}
    Path(f"{scratch}/t/batch-000000000001/part-broken.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        table.read().collect()


def test_layers_follow_their_own_input_files(spark, scratch):
    def paths(table):
        spark.range(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")
        return {name: layer_path(spark, name, scratch, grows) for name, grows in
                (("silver", False), ("fact", False), ("snapshot", False), ("typed_raw", True))}

    def changed(table):
        before, after = dict(last), paths(table)
        last.update(after)
        return {name for name in after if after[name] != before[name]}

    last = paths("raw_transactions")
    assert changed("run_payloads") == set()
    assert changed("account_changes") == {"fact", "snapshot"}
    assert changed("raw_transactions") == {"silver", "fact"}


def test_a_new_file_is_the_only_one_that_is_typed(spark, scratch):
    # Records made up for this test.
    for i, amounts in enumerate(([5.0, 6.0], [7.0])):
        rows = raw_df(spark, [(10 * i + k, body(transaction_id=f"t{k}", amount=a), dt.datetime(2024, 1, 10 + i, 3))
                              for k, a in enumerate(amounts)])
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/raw_transactions.parquet")
        before = {*typed} if i else set()
        typed = typed_raw(spark, scratch).inputFiles()
        assert before <= {*typed} and len(typed) == len(before) + 1
        silver = {r.transaction_id: r.amount for r in silver_rows(spark, scratch).collect()}
    assert silver == {"t0": 7.0, "t1": 6.0}


def test_change_log_stream_reads_a_directory_table(spark, scratch, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/account_changes.parquet")
    source.repartition(3).write.parquet(f"{scratch}/account_changes.parquet")
    query = (change_log_stream(spark, scratch).writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == source.count()


def test_text_after_the_object_is_no_object(spark):
    # Bodies made up for this test.
    bodies = ['{"amount": 5}', '{"amount": 5} xyz', '{"amount": 5}{"amount": 6}', '{"amount": 5']
    raw = spark.createDataFrame([(bytearray(b.encode()), "1/1/2024 1:00:00 AM") for b in bodies],
                                "body binary, enqueued_time_utc string")
    assert [r._body_ok for r in type_transactions(raw).collect()] == [True, False, False, False]


def test_tokens_depend_on_the_secret_key(spark):
    rows = spark.createDataFrame([("ACC00000001", "A B")], "account_id string, customer_name string")
    one, two = (governance.mask_columns(rows, "analyst", k).first().account_id for k in ("k1", "k2"))
    assert one != two
    with pytest.raises(ValueError):
        governance.mask_columns(rows, "analyst", "")
