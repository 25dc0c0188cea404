"""Encoding rows as the producer's wire JSON events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import iso_utc_text


def encode_events(df: DataFrame) -> Column:
    """A wire JSON event for each row of a transaction-shaped DataFrame.

    The amount is a JSON number rounded to two decimals, the event time is
    ISO-8601 with a ``+00:00`` offset, NULLs are written as JSON null and the
    other strings are copied unchanged.
    """
    ts = iso_utc_text("event_timestamp", "+00:00", micros=True)
    event = F.struct(
        F.col("transaction_id"), F.col("account_id"), F.col("customer_name"),
        F.round(F.col("amount"), 2).alias("amount"), F.col("currency"), F.col("country"),
        F.col("merchant"), F.col("is_high_risk_country"), ts.alias("event_timestamp"),
    )
    return F.to_json(event, {"ignoreNullFields": "false"})
