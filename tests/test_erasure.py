"""Erasing deleted accounts, and the test log of all daily builds."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerflow.operators import build_log, erasure
from ledgerflow.plans import build, marts
from ledgerflow.schemas import RAW_TRANSACTIONS
from tests.rows import T0, body, raw_df


@pytest.fixture()
def accounts(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "account_id string")
    return {"deleted": ids("ACC1", "ACC2", None), "source": ids("acc2", "ACC3")}


def test_column_tables_lose_names_and_ids_but_no_rows(spark, scratch, accounts):
    rows = spark.createDataFrame([("ACC1", "Ann", 1), (" acc1 ", None, 2), ("ACC2", "Bo", 3), ("acc2", "Bo", 4), ("ACC3", "Cy", 5), (None, "Di", 6),
                                  ("ACC1", "Ann", 1)], "account_id string, customer_name string, n int")
    assert erasure.erase_accounts({"fact": rows, "empty": rows.limit(0)}, **accounts, key="k", root=scratch) == [("fact", 7, 4), ("empty", 0, 0)]
    got = spark.read.parquet(f"{scratch}/fact").collect()
    first, spelled, second = ({r.account_id for r in got if r.n == n} for n in (1, 2, 3))
    assert first == spelled and len(first) == 1 and second.isdisjoint(first) and "acc" not in str(first | second).lower()
    assert {(r.account_id, r.customer_name, r.n) for r in got if r.n > 3} == {("acc2", "Bo", 4), ("ACC3", "Cy", 5), (None, "Di", 6)}
    assert all(r.customer_name is None for r in got if r.n < 4)


def test_bodies_keep_all_else(spark, scratch, accounts):
    # Made-up bodies: odd spacing and escapes, a broken one with an erased id, one without.
    spaced = b'{ "account_id" :"acc1", "amount": 5.00, "customer_name":"A \\"B\\", C", "merchant": "Shop \\u00e9"}'
    records = [(1, spaced, T0), (2, body(account_id="ACC3"), T0), (3, b'\xff{"account_id": "Acc1"', T0), (4, b"not json", T0), (5, b"", T0),
               (6, body(account_id="ACC1", customer_name=None), T0)]
    assert erasure.erase_accounts({"raw_transactions": raw_df(spark, records)}, **accounts, key="k", root=scratch) == [("raw_transactions", 6, 3)]
    got = {r.sequence_number: bytes(r.body) for r in spark.read.schema(RAW_TRANSACTIONS).parquet(f"{scratch}/raw_transactions").collect()}
    token = json.loads(got[6])["account_id"]
    assert got[1].decode() == '{ "account_id" :"%s", "amount": 5.00, "customer_name":null, "merchant": "Shop \\u00e9"}' % token
    assert got[2] == records[1][1] and got[3] == b"" and got[4] == b"not json" and got[5] == b""


def test_deleted_accounts_are_worked_out_once(spark, scratch, accounts):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    deleted = accounts["deleted"].coalesce(1).mapInArrow(counted, "account_id string")
    rows = spark.createDataFrame([("ACC1", "Ann"), ("ACC3", "Cy")], "account_id string, customer_name string")
    counts = erasure.erase_accounts({"silver": rows, "fact": rows}, deleted, accounts["source"], key="k", root=scratch)
    assert counts == [("silver", 2, 1), ("fact", 2, 1)] and reads.value == 3


def test_an_id_that_stays_is_an_error(spark, scratch, accounts):
    hidden = b'{"account\\u005fid": "ACC1"}'
    with pytest.raises(erasure.ErasureIncomplete):
        erasure.erase_accounts({"raw_transactions": raw_df(spark, [(1, hidden, T0)])}, **accounts, key="k", root=scratch)


def test_failures_last_until_a_row_is_replaced_or_its_account_known(spark):
    runs = [dt.datetime(2024, 1, d, 7) for d in range(1, 6)]
    written = spark.createDataFrame([("a", "X", "GBP", runs[0]), ("a", "Y", "gbp", runs[2]), ("b", "Z", "gbp", runs[1]), ("b", None, "GBP", runs[3]),
                                     ("c", "N", None, runs[3])], "transaction_id string, account_id string, currency string, run_at timestamp_ntz")
    snapshot = spark.createDataFrame([("X", runs[1]), ("X", runs[3]), ("Y", runs[0]), ("N", runs[4])], "account_id string, valid_from timestamp_ntz")
    log = build_log.tests_by_run(written, snapshot, spark.createDataFrame([(r,) for r in runs], "run_at timestamp_ntz")).collect()
    failures = {(r.check_name, r.run_at.day): r.failures for r in log}
    assert len(log) == 45 and all(r.build_status == "failed" for r in log)
    assert [failures[build_log.UNKNOWN_ACCOUNT, d] for d in range(1, 6)] == [1, 1, 1, 1, 0]
    assert [failures[build_log.CURRENCY, d] for d in range(1, 6)] == [0, 1, 1, 1, 1]
    assert [failures[build_log.NO_ACCOUNT, d] for d in range(1, 6)] == [0, 0, 0, 1, 1]


def test_last_build_agrees_with_the_test_suite(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    log = build.daily_test_log(spark, folder).collect()
    last = max(r.run_at for r in log)
    assert {tuple(r[1:4]) for r in log if r.run_at == last} == {tuple(r) for r in marts.quality_suite(spark, folder).collect()}
