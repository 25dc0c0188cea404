"""Record fates, body fields, filings, the published fact table and review cases on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import alerts, audit, publishing, quality, silver
from ledgerflow.operators.bronze import bronze_transactions
from ledgerflow.operators.filings import FilingRegister
from ledgerflow.schemas import FACT_COLUMNS, SNAPSHOT_COLUMNS
from ledgerflow.streaming.silver_stream import typed_rows
from tests.compare import diff
from tests.rows import body, raw_df


def at(day: int, hour: int = 5) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def fates(spark, records):
    return {r.sequence_number: (r.fate, r.copies) for r in audit.record_fates(typed_rows(raw_df(spark, records))).collect()}


def test_fates_of_one_transaction(spark):
    got = fates(spark, [(1, body(amount=1.0), at(10)), (2, body(amount=2.0), at(11, 1)), (3, body(amount=3.0), at(11, 2)),
                        (3, body(amount=3.0), at(11, 2)), (4, body(amount=-1.0), at(12)), (5, b"not json", at(12)),
                        (6, body(transaction_id=None), at(12))])
    assert got == {1: ("replaced", 1), 2: ("outranked", 1), 3: ("current", 2), 4: ("invalid", 1),
                   5: ("quarantined", 1), 6: ("no_id", 1)}


def test_loads_without_silver_rows_are_judged_by_the_run_that_reads_them_last(spark):
    void, again = (1, body(amount=-1.0), at(10)), (2, body(amount=0.0), at(11))
    # No run has stored a newer load, so the second run reads the first load again and picks the later copy.
    assert fates(spark, [void, again]) == {1: ("outranked", 1), 2: ("invalid", 1)}
    # Another transaction of the first load moves the mark, so the first run is the last that reads it.
    other = (3, body(transaction_id="t2"), at(10, 6))
    assert fates(spark, [void, again, other]) == {1: ("invalid", 1), 2: ("invalid", 1), 3: ("current", 1)}


def test_records_that_differ_only_in_their_capture_are_two(spark):
    rows = raw_df(spark, [(1, body(), at(10))])
    twice = rows.unionByName(rows.selectExpr("* except (capture_file)", "'elsewhere.avro' AS capture_file"))
    assert sorted(r.fate for r in audit.record_fates(typed_rows(twice)).collect()) == ["current", "outranked"]


def test_fates_and_fields_of_an_empty_table(spark):
    typed = typed_rows(raw_df(spark, []))
    assert audit.record_fates(typed).collect() == [] and audit.field_drift(typed).collect() == []


def test_fields_are_compared_exactly(spark):
    rows = [(1, body(Amount=1, note={"a": [1]}, amount="7"), at(10)), (2, body(amount=1e300, tags=[], currency=None), at(11)), (3, b"[1]", at(9))]
    got = {(r.field, r.json_type): (r.body_count, r.first_loaded_at.day, r.expected) for r in audit.field_drift(typed_rows(raw_df(spark, rows))).collect()}
    assert got["amount", "string"] == (1, 10, False) and got["amount", "number"] == (1, 11, True)
    assert got["Amount", "number"] == (1, 10, False) and got["note", "object"] == (1, 10, False)
    assert got["tags", "array"] == (1, 11, False) and got["currency", "null"] == (1, 11, True)
    assert got["merchant", "string"] == (2, 10, True) and ("merchant", "missing") not in got


@pytest.fixture()
def written(spark):
    deliveries = [("a", 20000, 1), ("a", 20000, 2), ("a", 30000, 3), ("a", 5, 4), ("a", 5, 5), ("a", 40000, 6), ("b", 5, 1),
                  ("b", 20000, 4), ("c", 5, 2)]
    raw = raw_df(spark, [(i, body(transaction_id=t, amount=float(x)), at(9 + day)) for i, (t, x, day) in enumerate(deliveries)])
    return silver.rows_written_per_run(bronze_transactions(raw))


def test_filings_one_run_at_a_time_equal_one_pass(spark, scratch, written):
    whole, daily = FilingRegister(spark, f"{scratch}/whole"), FilingRegister(spark, f"{scratch}/daily")
    whole.file(written, at(20, 7))
    want = [(r.run_at.day, r.transaction_id, r.action, r.amount) for r in whole.filings().orderBy("run_at", "transaction_id").collect()]
    assert want == [(10, "a", "new", 20000.0), (12, "a", "amended", 30000.0), (13, "a", "withdrawn", 5.0),
                    (13, "b", "new", 20000.0), (15, "a", "new", 40000.0)]
    for day in range(10, 17):
        run = written.filter(f"run_at = timestamp_ntz'2024-01-{day} 07:00:00'")
        daily.file(run, at(day, 7))
        daily.file(run, at(day, 7))
    assert daily.last_run() == at(16, 7)
    assert diff(daily.filings().collect(), whole.filings().collect()) == ""


def fact_and_snapshot(spark, rows):
    day = at(1)
    fact = spark.createDataFrame([(str(i), a, "old name", 1.0, c, "UK", "Shop", False, day, None) for i, (a, c) in enumerate(rows)],
                                 "transaction_id string, account_id string, customer_name string, amount double, currency string, country string, "
                                 "merchant string, is_flagged boolean, event_timestamp timestamp_ntz, account_version_valid_from timestamp_ntz")
    snapshot = spark.createDataFrame([("ACC1", "Ann", "UK", day, at(2), "1"), ("ACC1", "Anna", "UK", at(2), None, "2"), ("acc2", "Bo", "UK", day, None, "3")],
                                     "account_id string, customer_name string, country string, valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string")
    assert fact.columns == FACT_COLUMNS and snapshot.columns == SNAPSHOT_COLUMNS
    return fact, snapshot


def test_published_rows_are_repaired_and_others_held(spark, scratch):
    rows = [("ACC1", "GBP"), (" acc1\n", "gbp\t"), ("acc2", None), ("ACC2", "GBP"), (None, "GBP"), ("ACC1", "XXX"), ("ACC1", "\u00a0GBP"), ("", "")]
    ready, review = publishing.publish_fact(*fact_and_snapshot(spark, rows), f"{scratch}/fact")
    got = {r.transaction_id: (r.account_id, r.currency, r.customer_name, r.repaired) for r in ready.collect()}
    assert got == {"0": ("ACC1", "GBP", "Anna", False), "1": ("ACC1", "GBP", "Anna", True), "2": ("acc2", None, "Bo", False)}
    assert {r.transaction_id: r.failed_checks for r in review.collect()} == {
        "3": ["fact_account_id_relationships"], "4": ["fact_account_id_not_null"], "5": ["silver_currency_accepted"],
        "6": ["silver_currency_accepted"], "7": ["fact_account_id_relationships", "silver_currency_accepted"]}


def test_nothing_is_published_when_a_test_fails(spark, scratch):
    fact, snapshot = fact_and_snapshot(spark, [("ACC1", "GBP")])
    with pytest.raises(quality.QualityFailure, match="unique"):
        publishing.publish_fact(fact.union(fact), snapshot, f"{scratch}/fact")


def test_cases_end_after_a_longer_gap(spark):
    def rows(*days):
        return spark.createDataFrame([(a, at(d).date() if d else None, n) for a, d, n in days], "account_id string, day date, alerts int")
    got = alerts.alert_cases({"large": rows(("a", 1, 1), ("a", 8, 2), ("a", 16, 1), (None, 1, 1), ("b", None, 1)), "fast": rows(("a", 8, 3), ("b", 2, 1))})
    assert {(r.account_id, r.first_date.day, r.last_date.day, r.large, r.fast, r.rules) for r in got.collect()} == {
        ("a", 1, 8, 3, 3, 2), ("a", 16, 16, 1, 0, 1), ("b", 2, 2, 0, 1, 1)}
