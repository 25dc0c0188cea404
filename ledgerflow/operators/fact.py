"""The transaction fact table and its as-of variant.

The fact joins every silver row to its account's open version (left join, no
row added or lost). Accounts are a dimension that can be large, so no
broadcast is forced: adaptive execution turns the join into a broadcast only
when the measured dimension is small, and splits skewed partitions (a hot
account) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import floor_to_schedule
from ledgerflow.operators.accounts import FIRST_SNAPSHOT, SNAPSHOT_HOUR, current_versions
from ledgerflow.schemas import FACT_COLUMNS


def fact_transactions(silver: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Silver joined to the current account version: holder name and version start.

    The country stays the event's own; unknown accounts get NULL name and start.
    """
    dim = current_versions(snapshot).select(
        "account_id", F.col("customer_name").alias("_holder"),
        F.col("valid_from").alias("account_version_valid_from"))
    joined = silver.drop("customer_name").join(dim, "account_id", "left")
    return joined.withColumnRenamed("_holder", "customer_name").select(*FACT_COLUMNS)


def fact_transactions_as_of(silver: DataFrame, snapshot: DataFrame, hour: int = SNAPSHOT_HOUR,
                            first_run: dt.datetime = FIRST_SNAPSHOT) -> DataFrame:
    """Silver joined to the account version valid at each event time.

    Snapshot versions open and close only at daily run times, so the version
    valid at an event is the one valid at the latest run at or before it.
    The lookup is resolved on (account, run) pairs, which are pre-aggregated
    from the fact side; each (account, run) pair then joins on equality. No
    transaction is paired with more than one version, and a hot account adds
    only one row per run to the lookup.
    """
    period = floor_to_schedule("event_timestamp", hour, first_run)
    facts = silver.withColumn("_period", period)
    keys = facts.filter(F.col("_period").isNotNull()).select("account_id", "_period").distinct()
    versions = snapshot.select("account_id", "valid_from", "valid_to", "customer_name",
                               F.col("country").alias("account_country"))
    # Each (account, run) key gets at most one version: the one whose interval holds it.
    marks = (keys.select("account_id", F.col("_period").alias("_t"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                         F.lit(None).cast("string").alias("customer_name"),
                         F.lit(None).cast("string").alias("account_country"), F.lit(1).alias("_kind"))
             .unionByName(versions.select("account_id", F.col("valid_from").alias("_t"), "valid_from", "valid_to",
                                          "customer_name", "account_country", F.lit(0).alias("_kind"))))
    w = (Window.partitionBy("account_id").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    last_version = F.last(F.when(F.col("_kind") == 0, F.struct("valid_from", "valid_to", "customer_name",
                                                               "account_country")), ignorenulls=True).over(w)
    resolved = (marks.withColumn("_v", last_version).filter(F.col("_kind") == 1)
                .filter(F.col("_v").isNotNull()
                        & (F.col("_v.valid_to").isNull() | (F.col("_v.valid_to") > F.col("_t"))))
                .select("account_id", F.col("_t").alias("_period"),
                        F.col("_v.customer_name").alias("_holder"),
                        F.col("_v.account_country").alias("account_country"),
                        F.col("_v.valid_from").alias("account_version_valid_from")))
    joined = facts.drop("customer_name").join(resolved, ["account_id", "_period"], "left")
    return joined.withColumnRenamed("_holder", "customer_name").select(
        "transaction_id", "account_id", "customer_name", "account_country", "amount", "currency", "country",
        "merchant", "is_flagged", "event_timestamp", "account_version_valid_from")
