"""Incremental silver against a plain-Python simulation of the daily runs and their mark."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import bronze, silver
from ledgerflow.sources.tables import read_table


def _low(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_replay_matches_daily_runs_with_mark(spark, data_root, scale):
    folder = f"{data_root.rstrip('/')}/{scale}"
    rows = [r.asDict() for r in bronze.bronze_transactions(read_table(spark, folder, "raw_transactions")).collect()]
    rows = [r for r in rows if r["transaction_id"] is not None]
    last = max(r["_loaded_at"] for r in rows)
    table, t = {}, dt.datetime(2024, 1, 1, 7)
    while True:
        mark = max((v["_loaded_at"] for v in table.values()), default=None)
        batch = [r for r in rows if r["_loaded_at"] <= t and (mark is None or r["_loaded_at"] > mark)]
        heads = {}
        for r in batch:
            key = tuple(_low(r[c]) for c in ("_loaded_at", "enqueued_at", "sequence_number", "partition_id"))
            if r["transaction_id"] not in heads or key > heads[r["transaction_id"]][0]:
                heads[r["transaction_id"]] = (key, r)
        for tid, (_, r) in heads.items():
            if r["amount"] is not None and r["amount"] > 0:
                table[tid] = r
        if t >= last:
            break
        t += dt.timedelta(days=1)
    got = {r.transaction_id: (r.amount, r._loaded_at, r.is_flagged)
           for r in silver.silver_replay(bronze.bronze_transactions(read_table(spark, folder, "raw_transactions")))
           .collect()}
    want = {k: (r["amount"], r["_loaded_at"], r["amount"] > 10000 or bool(r["is_high_risk_country"]))
            for k, r in table.items()}
    assert got == want
