"""Replica and daily Type 2 history against a plain-Python run-by-run simulation."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerflow.operators import accounts
from ledgerflow.sources.tables import read_table


def _rows(path):
    return pq.read_table(path).to_pylist()


def _desc_nulls_low(v):
    # Sort key where NULL is the lowest value.
    return (v is not None, v if v is not None else 0)


def _initial(master):
    best = {}
    for r in master:
        key = (_desc_nulls_low(r["updated_at"]), _desc_nulls_low(r["customer_name"]), _desc_nulls_low(r["country"]))
        if r["account_id"] not in best or key > best[r["account_id"]][0]:
            best[r["account_id"]] = (key, (r["customer_name"], r["country"], r["updated_at"]))
    return {k: v[1] for k, v in best.items()}


def _state_at(initial, inserts, t):
    state = dict(initial)
    latest = {}
    for r in inserts:
        if r["changed_at"] <= t:
            a = r["account_id"]
            if a not in latest or r["change_seq"] > latest[a]["change_seq"]:
                latest[a] = r
    for a, r in latest.items():
        state[a] = (r["customer_name"], r["country"], r["updated_at"])
    return state


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_replica_and_history_match_simulation(spark, data_root, scale):
    folder = f"{data_root.rstrip('/')}/{scale}"
    master = _rows(f"{folder}/account_master.parquet")
    changes = {tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in _rows(f"{folder}/account_changes.parquet")}
    inserts = [r for r in changes.values() if r["action"] == "INSERT"]
    initial = _initial(master)

    replica = accounts.apply_changes(accounts.initial_replica(read_table(spark, folder, "account_master")),
                                     read_table(spark, folder, "account_changes"))
    want = _state_at(initial, inserts, dt.datetime.max)
    got = {r.account_id: (r.customer_name, r.country, r.updated_at) for r in replica.collect()}
    assert got == want

    runs = [dt.datetime(2024, 1, 1, 7) + dt.timedelta(days=d) for d in range(92)]
    assert runs[-1] == dt.datetime(2024, 4, 1, 7)
    versions, open_v = [], {}
    for t in runs:
        for a, (name, country, _) in _state_at(initial, inserts, t).items():
            cur = open_v.get(a)
            if cur is None or (cur["customer_name"], cur["country"]) != (name, country):
                if cur is not None:
                    cur["valid_to"] = t
                v = {"account_id": a, "customer_name": name, "country": country, "valid_from": t, "valid_to": None}
                versions.append(v)
                open_v[a] = v
    snap = accounts.scd2_replay(read_table(spark, folder, "account_master"),
                                read_table(spark, folder, "account_changes"))
    got_v = sorted((r.account_id, r.valid_from, r.valid_to, r.customer_name, r.country) for r in snap.collect())
    want_v = sorted((v["account_id"], v["valid_from"], v["valid_to"], v["customer_name"], v["country"])
                    for v in versions)
    assert got_v == want_v
