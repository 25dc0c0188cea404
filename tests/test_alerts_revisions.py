"""Account alerts, voided rows, summary history and bookmark lag on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow import schemas
from ledgerflow.operators import alerts, silver
from ledgerflow.operators.bronze import bronze_transactions
from ledgerflow.plans import marts, transactions
from ledgerflow.sources.bookmarks import watermark_lag
from tests.rows import body, raw_df

DAY = dt.datetime(2024, 1, 10)


def moved(spark, rows):
    return spark.createDataFrame([(a, c, float(x), DAY + dt.timedelta(hours=h)) for a, c, x, h in rows],
                                 "account_id string, currency string, amount double, event_timestamp timestamp_ntz")


def test_structuring_reaches_over_midnight_but_not_over_a_day(spark):
    rows = [("a", "GBP", 6000, 20), ("a", "GBP", 5000, 30),        # 11000 within ten hours
            ("b", "GBP", 6000, 1), ("b", "GBP", 5000, 25),         # exactly a day apart
            ("c", "GBP", 5000, 1), ("c", "GBP", 5000, 2),          # exactly the threshold
            ("d", "GBP", 6000, 1), ("d", "EUR", 6000, 2),          # two currencies
            ("e", None, 6000, 3), ("e", None, 6000, 3)]            # one instant, no currency
    got = {tuple(r) for r in alerts.structuring_alerts(moved(spark, rows)).collect()}
    assert got == {("a", "GBP", dt.date(2024, 1, 11), 1, 11000.0), ("e", None, dt.date(2024, 1, 10), 2, 12000.0)}


def test_velocity_compares_with_the_own_median(spark):
    rows = [("a", "GBP", 1, h) for h in (1, 2, 3, 4, 4, 4, 4)] + [("b", "GBP", 1, 1)] * 9
    got = [tuple(r) for r in alerts.velocity_alerts(moved(spark, rows)).collect()]
    assert got == [("a", DAY + dt.timedelta(hours=4), 4, 1.0)]


def test_revisions_show_a_moved_transaction_in_both_groups(spark):
    first, second = dt.datetime(2024, 1, 10, 5), dt.datetime(2024, 1, 11, 5)
    raw = raw_df(spark, [(1, body(amount=10.0), first), (2, body(amount=12.0, country="FR"), second),
                         (3, body(transaction_id="t2", amount=5.0, country="DE"), first),
                         (4, body(transaction_id="t2", amount=5.0, country="DE"), second)])
    got = {(r.run_at.day, r.country, r.transaction_count, r.total_amount)
           for r in silver.summary_revisions(bronze_transactions(raw)).collect()}
    assert got == {(10, "UK", 1, 10.0), (10, "DE", 1, 5.0), (11, "UK", 0, 0.0), (11, "FR", 1, 12.0)}


def test_revisions_of_huge_amounts(spark):
    first, second = dt.datetime(2024, 1, 10, 5), dt.datetime(2024, 1, 11, 5)
    raw = raw_df(spark, [(1, body(amount=1e31), first), (2, body(transaction_id="t2", amount=5.0), first), (3, body(amount=2.0), second)])
    got = [(r.run_at.day, r.transaction_count, r.total_amount)
           for r in silver.summary_revisions(bronze_transactions(raw)).orderBy("run_at").collect()]
    assert got == [(10, 2, 1e31), (11, 2, 7.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_revisions_are_the_summary(spark, data_root, scale):
    folder = f"{data_root.rstrip('/')}/{scale}"
    latest = {}
    for r in transactions.summary_revisions(spark, folder).orderBy("run_at").collect():
        latest[tuple(r[1:4])] = (r.transaction_count, round(r.total_amount, 1), r.flagged_count)
    want = {tuple(r[:3]): (r[3], round(r[4], 1), r[5]) for r in marts.daily_summary(spark, folder).collect()}
    assert {k: v for k, v in latest.items() if v[0]}.keys() == want.keys()
    assert all(latest[k][0] == v[0] and latest[k][2] == v[2] and abs(latest[k][1] - v[1]) < 0.2 for k, v in want.items())


def test_watermark_lag(spark):
    at = dt.datetime(2024, 1, 2, 0, 0, 33, 300_000)
    control = spark.createDataFrame(
        [("a", "2024-01-02T00:00:03.300Z", at, "SUCCESS"), ("b", "soon", at, None), ("c", "2024-01-02", at, "FAILED")],
        schemas.BOOKMARKS)
    files = spark.createDataFrame([("f1", "a", 0, at), ("f2", "b", 1, at), ("f3", None, 1, at), ("f4", "x", 1, at)],
                                  schemas.LANDING_FILES)
    got = {r.source_name: (r.lag_seconds, r.pending_files) for r in watermark_lag(control, files).collect()}
    assert got == {"a": (30, 1), "b": (None, None), "c": (None, 0)}


def test_small_transactions_are_dealt_out_once_for_their_sums(spark):
    # Transactions made up for this test.
    rows = spark.createDataFrame([("A", "EUR", 6000.0, dt.datetime(2024, 1, 9, 23)), ("A", "EUR", 6000.0, dt.datetime(2024, 1, 10, 1))],
                                 "account_id string, currency string, amount double, event_timestamp timestamp_ntz")
    plan = alerts.structuring_alerts(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # by span, then by day
    assert [(r.event_date.day, r.alerts, r.peak_amount) for r in alerts.structuring_alerts(rows).collect()] == [(10, 1, 12000.0)]
