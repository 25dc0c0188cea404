"""Measures on gapped calendars, roll-ups and top-k, and the data tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import measures, quality

FACT = ("transaction_id string, account_id string, customer_name string, amount double, currency string, "
        "country string, merchant string, is_flagged boolean, event_timestamp timestamp_ntz, "
        "account_version_valid_from timestamp_ntz")


def _day(d, h=12):
    return dt.datetime(2024, 1, d, h)


def _fact(spark, rows):
    full = [(f"t{i}", a, None, amt, cur, ctry, m, flag, ts, None) for i, (a, amt, cur, ctry, m, flag, ts)
            in enumerate(rows)]
    return spark.createDataFrame(full, FACT)


def test_day_over_day_respects_calendar_gaps(spark):
    fact = _fact(spark, [("A", 100.0, "GBP", "UK", "s", False, _day(1)),
                         ("A", 150.0, "GBP", "UK", "s", False, _day(2)),
                         ("A", 80.0, "GBP", "UK", "s", False, _day(4))])
    got = [(r.transaction_date.day, r.volume, r.prior_day_volume, r.dod_change)
           for r in measures.volume_day_over_day(fact).orderBy("transaction_date").collect()]
    assert got == [(1, 100.0, None, 0.0), (2, 150.0, 100.0, 0.5), (3, None, 150.0, -1.0), (4, 80.0, None, 0.0)]


def test_rates_are_recomputed_per_group(spark):
    fact = _fact(spark, [("A", 1.0, "GBP", "UK", "s", True, _day(1)),
                         ("A", 1.0, "GBP", "UK", "s", False, _day(1)),
                         ("A", 1.0, "USD", "US", "s", True, _day(1))])
    kpi = measures.kpi_cards(fact).first()
    assert kpi.total_transactions == 3 and abs(kpi.flagged_rate - 2 / 3) < 1e-12
    empty = measures.kpi_cards(fact.limit(0)).first()
    assert empty.total_transactions == 0 and empty.total_volume is None and empty.flagged_rate == 0.0


def test_rollup_levels_sum_to_the_total(spark):
    fact = _fact(spark, [("A", 2.0, "GBP", "UK", "s", True, _day(1)),
                         ("B", 3.0, None, "UK", "s", False, _day(2)),
                         ("C", 5.0, "USD", None, "s", False, None)])
    rolled = measures.summary_rollup(measures.daily_summary(fact))
    per_level = {r.level: (r.n, r.amt) for r in
                 rolled.groupBy("level").agg(F.sum("transaction_count").alias("n"),
                                             F.sum("total_amount").alias("amt")).collect()}
    assert set(per_level) == {"month_country_currency", "month_country", "month", "total"}
    assert all(v == (3, 10.0) for v in per_level.values())


def test_exposure_matrix_other_column(spark):
    fact = _fact(spark, [("A", 2.0, "GBP", "UK", "s", True, _day(1)),
                         ("B", 3.0, "GBP", "uk", "s", False, _day(1)),
                         ("C", 5.0, "GBP", None, "s", False, _day(1))])
    row = measures.fx_exposure(fact).first()
    assert row.vol_uk == 2.0 and row.vol_other == 8.0 and row.vol_total == 10.0 and row.vol_us is None


def test_top_k_matches_brute_force(spark):
    rows = [(f"A{i % 7}", float(i), "GBP", ["UK", "US", None][i % 3], f"m{i % 13}", i % 2 == 0, _day(1 + i % 5))
            for i in range(200)]
    fact = _fact(spark, rows)
    got = [(r.country, r.rank, r.merchant) for r in measures.top_merchants_by_country(fact, 3).collect()]
    vol = {}
    for _, amt, _, c, m, _, _ in rows:
        vol[(c, m)] = vol.get((c, m), 0.0) + amt
    want = []
    for c in {c for c, _ in vol}:
        ranked = sorted(((round(v, 2), m) for (cc, m), v in vol.items() if cc == c), key=lambda x: (-x[0], x[1]))
        want += [(c, i + 1, m) for i, (_, m) in enumerate(ranked[:3])]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_date_spine_is_gap_free(spark):
    fact = _fact(spark, [("A", 1.0, "GBP", "UK", "s", False, _day(1)), ("A", 1.0, "GBP", "UK", "s", False, _day(7))])
    got = [(r.calendar_date.day, r.day_of_week, r.has_transactions)
           for r in measures.date_spine(fact).orderBy("calendar_date").collect()]
    assert [g[0] for g in got] == list(range(1, 8))
    assert got[0] == (1, 1, True) and got[6] == (7, 7, True) and got[3][2] is False


def test_checks_find_their_planted_faults(spark):
    df = spark.createDataFrame([("x", "GBP", 1.0, "A"), ("x", "XXX", 0.0, "Z"), (None, None, -1.0, None),
                                (None, "GBP", None, "A")],
                               "transaction_id string, currency string, amount double, account_id string")
    assert [tuple(r) for r in quality.check_unique(df, "transaction_id").collect()] == [("x", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "currency").collect()] == [("XXX", 1)]
    parent = spark.createDataFrame([("A",)], "account_id string")
    assert [r.account_id for r in quality.check_relationships(df, "account_id", parent, "account_id")
            .collect()] == ["Z"]
    assert sorted(r.amount for r in quality.check_expression(df, F.col("amount") <= 0).collect()) == [-1.0, 0.0]
    assert quality.check_not_null(df, "transaction_id").count() == 2


def test_quality_suite_reports_all_nine(spark):
    silver = spark.createDataFrame([("t1", "GBP", 5.0), ("t1", "XXX", -1.0)],
                                   "transaction_id string, currency string, amount double")
    fact = spark.createDataFrame([("t1", "A"), ("t2", None)], "transaction_id string, account_id string")
    snap = spark.createDataFrame([("B",)], "account_id string")
    got = {r.check_name: (r.failures, r.status) for r in quality.quality_suite(silver, fact, snap).collect()}
    assert len(got) == 9
    assert got["silver_transaction_id_unique"] == (1, "fail")
    assert got["silver_currency_accepted"] == (1, "fail")
    assert got["silver_amount_positive"] == (1, "fail")
    assert got["fact_account_id_not_null"] == (1, "fail")
    assert got["fact_account_id_relationships"] == (1, "fail")
    assert got["fact_transaction_id_unique"] == (0, "pass")
