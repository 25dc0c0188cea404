"""Builders of small made-up tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow.schemas import RAW_TRANSACTIONS

T0 = dt.datetime(2024, 1, 10, 0, 0, 0)


def body(**fields) -> bytes:
    """A made-up transaction event body."""
    base = {"transaction_id": "t1", "account_id": "ACC00000001", "customer_name": "Ann Example",
            "amount": 10.5, "currency": "GBP", "country": "UK", "merchant": "Shop", "is_high_risk_country": False,
            "event_timestamp": "2024-01-09T12:00:00+00:00"}
    for k, v in fields.items():
        if v is ...:
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base).encode()


def raw_df(spark, records):
    """records: (sequence_number, body bytes, _loaded_at[, partition_id[, enqueued text]])."""
    rows = []
    for r in records:
        seq, b, loaded = r[0], r[1], r[2]
        part = r[3] if len(r) > 3 else 0
        enq = r[4] if len(r) > 4 else "1/9/2024 12:00:01 PM"
        rows.append((seq, part, str(seq * 100), enq, bytearray(b), f"hub/{part}/2024/01/09/12/00/00.avro", loaded))
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)
