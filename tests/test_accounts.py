"""Accounts: replica merge, net changes, Type 2 history and history checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import accounts
from ledgerflow.schemas import ACCOUNT, ACCOUNT_CHANGES
from tests.compare import diff

D = [dt.datetime(2024, 1, d, 6, 0, 0) for d in range(1, 8)]   # change commit times, before each 07:00 run
RUN = [dt.datetime(2024, 1, d, 7, 0, 0) for d in range(1, 8)]
U0 = dt.datetime(2023, 12, 1)
U1 = dt.datetime(2024, 1, 4)


def _changes(spark):
    # Made-up accounts A, B, C following the manual change-feed test.
    rows = [
        (1, "A", "Ann", "Kenya", U0, "INSERT", False, D[0]),
        (2, "B", "Bob", "UK", U0, "INSERT", False, D[0]),
        (3, "C", "Cy", "US", U0, "INSERT", False, D[0]),
        (4, "A", "Ann", "Kenya", U0, "DELETE", True, D[1]),
        (4, "A", "Ann", "UK", U0, "INSERT", True, D[1]),
        (5, "B", "Bob", "UK", U0, "DELETE", True, D[3]),
        (5, "B", "Bob", "UK", U1, "INSERT", True, D[3]),
        (6, "C", "Cy", "US", U0, "DELETE", False, D[4]),
        (7, "B", "Bob", "UK", U1, "DELETE", True, D[5]),
        (7, "B", "Bob", None, U1, "INSERT", True, D[5]),
        (7, "B", "Bob", None, U1, "INSERT", True, D[5]),   # delivered twice
    ]
    return spark.createDataFrame(rows, ACCOUNT_CHANGES)


def _empty_master(spark):
    return spark.createDataFrame([], ACCOUNT)


def test_scd2_history_of_the_change_feed_case(spark):
    snap = accounts.scd2_replay(_empty_master(spark), _changes(spark), RUN[0], RUN[5])
    rows = sorted(snap.collect(), key=lambda r: (r.account_id, r.valid_from))
    assert len(rows) == 5 and sum(r.valid_to is None for r in rows) == 3
    a_old, a_new = [r for r in rows if r.account_id == "A"]
    assert a_old.country == "Kenya" and a_old.valid_to == a_new.valid_from == RUN[1]
    b = [r for r in rows if r.account_id == "B"]
    assert [r.country for r in b] == ["UK", None] and b[1].valid_from == RUN[5]
    c = [r for r in rows if r.account_id == "C"]
    assert len(c) == 1 and c[0].valid_to is None           # deletes never close a version
    assert len({r.scd_id for r in rows}) == 5


def test_scd2_replay_equals_daily_steps(spark):
    master = spark.createDataFrame([("A", "Ann", "Kenya", U0), ("Z", "Zed", "DE", None)], ACCOUNT)
    changes = _changes(spark)
    history = None
    for run in RUN[:6]:
        source = accounts.apply_changes(accounts.initial_replica(master),
                                        changes.filter(F.col("changed_at") <= F.lit(run)))
        history = accounts.scd2_step(history, source, run)
    replay = accounts.scd2_replay(master, changes, RUN[0], RUN[5])
    assert diff(history.collect(), replay.collect()) == ""
    assert accounts.integrity_issues(replay).count() == 0


def test_replica_merge_ignores_deletes_unless_asked(spark):
    replica = accounts.apply_changes(accounts.initial_replica(_empty_master(spark)), _changes(spark))
    got = {r.account_id: r for r in replica.collect()}
    assert set(got) == {"A", "B", "C"} and got["A"].country == "UK" and got["B"].country is None
    strict = accounts.apply_changes(accounts.initial_replica(_empty_master(spark)), _changes(spark),
                                    apply_deletes=True)
    assert {r.account_id for r in strict.collect()} == {"A", "B"}


def test_table_changes_round_trip(spark):
    before = spark.createDataFrame([("A", "Ann", "Kenya", U0), ("B", "Bob", "UK", U0), ("C", "Cy", None, U0)],
                                   ACCOUNT)
    after = spark.createDataFrame([("A", "Ann", "UK", U0), ("C", "Cy", None, U0), ("D", "Di", "US", U1)], ACCOUNT)
    ch = accounts.table_changes(before, after)
    got = sorted((r.account_id, r.action, r.is_update) for r in ch.collect())
    assert got == [("A", "DELETE", True), ("A", "INSERT", True), ("B", "DELETE", False), ("D", "INSERT", False)]
    deleted = ch.filter(F.col("action") == "DELETE").select("account_id")
    applied = (before.join(deleted, "account_id", "left_anti")
               .unionByName(ch.filter(F.col("action") == "INSERT").select(*before.columns)))
    assert diff(applied.collect(), after.collect()) == ""


def test_source_state_applies_changes_in_order(spark):
    state = {r.account_id: r for r in accounts.source_state(_empty_master(spark), _changes(spark)).collect()}
    assert set(state) == {"A", "B"} and state["B"].country is None


def test_integrity_finds_planted_faults(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    snap = spark.createDataFrame([
        ("ok", "n", "c", t[0], t[1], "1"), ("ok", "n", "d", t[1], None, "2"),
        ("two", "n", "c", t[0], None, "3"), ("two", "n", "d", t[1], None, "4"),
        ("lap", "n", "c", t[0], t[3], "5"), ("lap", "n", "d", t[2], t[4], "6"),
        ("empty", "n", "c", t[2], t[2], "7"),
    ], "account_id string, customer_name string, country string, valid_from timestamp_ntz, "
       "valid_to timestamp_ntz, scd_id string")
    got = sorted((r.account_id, r.problem) for r in accounts.integrity_issues(snap).collect())
    assert got == [("empty", "empty_interval"), ("lap", "overlap"), ("two", "multiple_open"), ("two", "overlap")]


def test_churn_counts(spark):
    got = {str(r.change_date): (r.inserts, r.updates, r.deletes, r.touch_only_updates)
           for r in accounts.churn_daily(_changes(spark)).collect()}
    assert got["2024-01-01"] == (3, 0, 0, 0)
    assert got["2024-01-02"] == (0, 1, 0, 0)
    assert got["2024-01-04"] == (0, 1, 0, 1)
    assert got["2024-01-05"] == (0, 0, 1, 0)


def test_duplicate_keys_and_insert_defaults(spark):
    master = spark.createDataFrame([("A", "Ann", "UK", U0), ("A", "Ann", "UK", U1), (" A", "Ann", "UK", U0)],
                                   ACCOUNT)
    dup = accounts.duplicate_keys(master).collect()
    assert [(r.account_id, r.row_count, r.distinct_versions) for r in dup] == [("A", 2, 2)]
    new = accounts.new_accounts_from_changes(master, _changes(spark))
    out = accounts.insert_rows(master, new, {"updated_at": F.lit(U1)})
    added = {r.account_id: r for r in out.collect()[3:]}
    assert set(added) == {"B", "C"} and all(r.updated_at == U1 for r in added.values())


def test_versions_opened_by_runs_add_up_to_the_step(spark):
    master = spark.createDataFrame([("A", "Ann", "Kenya", U0), ("Z", "Zed", "DE", None)], ACCOUNT)
    changes = _changes(spark)
    prior = accounts.scd2_replay(master, changes, RUN[0], RUN[2])
    source = accounts.apply_changes(accounts.initial_replica(master), changes)
    opened = accounts.scd2_new_versions(prior, source, RUN[6])
    assert opened.count() > 0
    history = accounts.close_versions(prior.unionByName(opened))
    assert diff(history.collect(), accounts.scd2_step(prior, source, RUN[6]).collect()) == ""
    assert accounts.integrity_issues(history).count() == 0
