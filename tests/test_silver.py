"""Silver: latest copy per id, validity after dedup, flags, incremental runs."""

from __future__ import annotations

import datetime as dt


from ledgerflow.operators import bronze, silver
from tests.compare import diff
from tests.rows import body, raw_df

LOAD1 = dt.datetime(2024, 1, 10, 1, 0, 0)   # taken by the 2024-01-10 07:00 run
LOAD2 = dt.datetime(2024, 1, 11, 1, 0, 0)   # taken by the 2024-01-11 07:00 run
RUN1 = dt.datetime(2024, 1, 10, 7, 0, 0)
RUN2 = dt.datetime(2024, 1, 11, 7, 0, 0)


def _cases(spark):
    week_old = "2024-01-03T09:00:00Z"
    recs = [
        (1, body(transaction_id="a", amount=10000.00), LOAD1),
        (2, body(transaction_id="b", amount=10000.01), LOAD1),
        (3, body(transaction_id="c", amount=5.00, is_high_risk_country=True), LOAD1),
        (4, body(transaction_id="d", amount=5.00, is_high_risk_country=None), LOAD1),
        (5, body(transaction_id="e", amount=0.00), LOAD1),
        (6, body(transaction_id="f", amount=None, is_high_risk_country=True), LOAD1),
        (7, body(transaction_id=None, amount=5.00), LOAD1),
        (8, body(transaction_id="g", amount=20.00), LOAD1),
        (9, body(transaction_id="h", amount=30.00), LOAD1),
        (10, body(transaction_id="g", amount=20000.00), LOAD2),
        (11, body(transaction_id="h", amount=-1.00), LOAD2),
        (12, body(transaction_id="i", amount=7.00, event_timestamp=week_old), LOAD2),
    ]
    return bronze.bronze_transactions(raw_df(spark, recs))


def _by_id(df):
    return {r.transaction_id: r for r in df.collect()}


def test_incremental_cases(spark):
    rows = _by_id(silver.silver_replay(_cases(spark)))
    assert set(rows) == {"a", "b", "c", "d", "g", "h", "i"}
    assert rows["a"].is_flagged is False and rows["b"].is_flagged is True
    assert rows["c"].is_flagged is True and rows["d"].is_flagged is False
    assert rows["g"].amount == 20000.0 and rows["g"].is_flagged is True
    assert rows["h"].amount == 30.0          # an invalid later copy never removes a stored row
    assert rows["i"].amount == 7.0


def test_full_build_drops_invalid_latest(spark):
    rows = _by_id(silver.silver_full(_cases(spark)))
    assert set(rows) == {"a", "b", "c", "d", "g", "i"}


def test_replay_equals_sequential_runs_and_rerun_is_noop(spark):
    b = _cases(spark)
    s1 = silver.silver_increment(None, b, RUN1)
    s2 = silver.silver_increment(s1, b, RUN2)
    assert diff(s2.collect(), silver.silver_replay(b).collect()) == ""
    again = silver.silver_increment(s2, b, RUN2)
    assert diff(again.collect(), s2.collect()) == ""


def test_row_stamped_at_an_old_load_is_missed_incrementally(spark):
    b = _cases(spark)
    s1 = silver.silver_increment(None, b, RUN1)
    late = bronze.bronze_transactions(raw_df(spark, [(99, body(transaction_id="z", amount=3.0), LOAD1)]))
    s2 = silver.silver_increment(s1, b.unionByName(late), RUN2)
    assert "z" not in _by_id(s2)
    assert "z" in _by_id(silver.silver_full(b.unionByName(late)))


def test_latest_copy_order_and_repeats(spark):
    recs = [
        (1, body(transaction_id="x", amount=1.0), LOAD1, 0, "1/10/2024 12:00:00 AM"),
        (2, body(transaction_id="x", amount=2.0), LOAD1, 0, "1/10/2024 12:00:05 AM"),
        (3, body(transaction_id="x", amount=3.0), LOAD1, 1, "1/10/2024 12:00:05 AM"),
        (3, body(transaction_id="x", amount=3.0), LOAD1, 1, "1/10/2024 12:00:05 AM"),
    ]
    rows = _by_id(silver.silver_full(bronze.bronze_transactions(raw_df(spark, recs))))
    assert rows["x"].amount == 3.0


def test_late_rows_restate_their_days(spark):
    out = silver.late_data_restatement(_cases(spark)).collect()
    got = sorted((r.run_at, str(r.event_date), r.changed_rows) for r in out)
    # run 2 rewrote g (event day 2024-01-09) and added i (event day 2024-01-03)
    assert got == [(RUN2, "2024-01-03", 1), (RUN2, "2024-01-09", 1)]


def test_schema_evolution_keeps_old_rows_null(spark):
    recs = [(1, body(transaction_id="a", amount=1.0), LOAD1),
            (2, body(transaction_id="b", amount=2.0, channel="web"), LOAD2),
            (3, body(transaction_id="c", amount=3.0, channel="pos"), LOAD1)]
    b = bronze.bronze_transactions(raw_df(spark, recs), ("channel",))
    out = _by_id(silver.silver_replay(b, extra=("channel",), evolve_from={"channel": RUN2}))
    assert out["a"].channel is None and out["c"].channel is None and out["b"].channel == "web"


def test_wire_events_read_back_as_silver_values(spark):
    from ledgerflow.functions.wire import encode_events
    from ledgerflow.schemas import SILVER_COLUMNS
    s = silver.silver_replay(_cases(spark))
    wire = s.select("transaction_id", encode_events(s).alias("event_json"), "_loaded_at")
    raw = wire.selectExpr("0L as sequence_number", "0 as partition_id", "'0' as offset",
                          "'1/9/2024 12:00:01 PM' as enqueued_time_utc", "cast(event_json as binary) as body",
                          "'x' as capture_file", "_loaded_at")
    back = bronze.bronze_transactions(raw).select(*[c for c in SILVER_COLUMNS if c != "is_flagged"])
    assert diff(back.collect(), s.drop("is_flagged").collect()) == ""
