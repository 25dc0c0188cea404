"""Typing raw capture records: field types, quarantine reasons and edge values."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import bronze
from tests.rows import T0, body, raw_df


def _by_seq(df):
    return {r.sequence_number: r for r in df.collect()}


def test_fields_are_typed_and_strings_kept(spark):
    raw = raw_df(spark, [
        (1, body(currency=" usd ", customer_name="Ñandú Øre"), T0, 0, "1/13/2024 1:06:17 PM"),
        (2, body(amount="21.86"), T0),
        (3, body(is_high_risk_country="true"), T0),
        (4, body(event_timestamp="2024-01-05T10:00:00Z"), T0),
        (5, body(event_timestamp="2024-01-05T10:00:00+02:00"), T0),
        (6, body(Amount=5, amount=...), T0),
        (7, body(amount=None, is_high_risk_country=None), T0),
    ])
    rows = _by_seq(bronze.bronze_transactions(raw))
    assert rows[1].currency == " usd " and rows[1].customer_name == "Ñandú Øre"
    assert rows[1].enqueued_at == dt.datetime(2024, 1, 13, 13, 6, 17)
    assert rows[1].amount == 10.5 and rows[1].is_high_risk_country is False
    assert rows[2].amount == 21.86
    assert rows[3].is_high_risk_country is True
    assert rows[4].event_timestamp == dt.datetime(2024, 1, 5, 10, 0, 0)
    assert rows[5].event_timestamp == dt.datetime(2024, 1, 5, 8, 0, 0)
    assert rows[6].amount is None  # key case matters: "Amount" is another key
    assert rows[7].amount is None and rows[7].is_high_risk_country is None


def test_quarantine_reasons(spark):
    raw = raw_df(spark, [
        (1, b'{"transaction_id": "t1", "amount": 5', T0),             # truncated JSON
        (2, b'[{"transaction_id": "t2"}]', T0),                        # not an object
        (3, b'\xff\xfe{"transaction_id": "t3"}', T0),                  # not UTF-8
        (4, body(amount="12,5"), T0 + dt.timedelta(hours=1)),
        (5, body(is_high_risk_country="yes", event_timestamp="2024-02-30T01:00:00Z"), T0),
        (6, body(amount=True), T0),
        (7, body(), T0),
        (7, body(), T0),                                               # repeated row stays repeated
    ])
    b = bronze.bronze_transactions(raw)
    assert sorted(r.sequence_number for r in b.collect()) == [4, 5, 6, 7, 7]
    report = {r.reason: (r.rows, r.first_loaded_at) for r in bronze.quarantine_report(raw).collect()}
    assert report == {
        "unparseable_body": (3, T0),
        "bad_amount": (2, T0),
        "bad_is_high_risk_country": (1, T0),
        "bad_event_timestamp": (1, T0),
    }
    bad = _by_seq(b)
    assert bad[4].amount is None and bad[5].event_timestamp is None and bad[6].amount is None


def test_peek_takes_distinct_rows(spark):
    raw = raw_df(spark, [(i, body(transaction_id=f"t{i}"), T0) for i in range(15)])
    peek = bronze.peek_raw(bronze.bronze_transactions(raw), 10).collect()
    assert len(peek) == 10 and len({r.transaction_id for r in peek}) == 10


def test_typing_does_not_depend_on_the_session_time_zone(spark):
    raw = raw_df(spark, [(1, body(event_timestamp="2024-03-10T02:30:05Z"), T0, 0, "3/10/2024 2:30:05 AM")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = bronze.bronze_transactions(raw).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.enqueued_at == row.event_timestamp == dt.datetime(2024, 3, 10, 2, 30, 5)
