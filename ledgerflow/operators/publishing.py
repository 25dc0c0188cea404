"""A fact table fit to publish: misspelled ids and currencies repaired, failing rows held back for review."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import quality
from ledgerflow.operators.accounts import current_versions
from ledgerflow.schemas import ACCEPTED_CURRENCIES, FACT_COLUMNS


def tidy(text: str) -> Column:
    """Without spaces, tabs and line breaks at both ends, and with a-z as A-Z."""
    bare = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.translate(bare, string.ascii_lowercase, string.ascii_uppercase)


def resolved_accounts(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each account id in the fact table the known id that it means, with that account's open version.

    Ids are looked up as they are and then tidied. Each id is looked up once,
    however many transactions it has.
    """
    opened = current_versions(snapshot).select("account_id", "customer_name", F.col("valid_from").alias("account_version_valid_from"))
    known = snapshot.select("account_id").distinct().join(opened, "account_id", "left")
    known = known.select(F.col("account_id").alias("known_id"), F.struct("account_id", "customer_name", "account_version_valid_from").alias("v"))
    ids = fact.select("account_id").filter("account_id IS NOT NULL").distinct()
    tries = ids.select("account_id", F.explode(F.array(F.struct(F.lit(1).alias("exact"), F.col("account_id").alias("known_id")),
                                                       F.struct(F.lit(0).alias("exact"), tidy("account_id").alias("known_id")))).alias("t"))
    hits = tries.select("account_id", "t.*").join(known, "known_id")
    return hits.groupBy("account_id").agg(F.max_by("v", "exact").alias("_account"))


def resolve_fact(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every fact row, repaired where that makes it pass, with ``repaired`` and the ``failed_checks`` that remain."""
    given = fact.drop("customer_name", "account_version_valid_from")
    rows = given.join(resolved_accounts(fact, snapshot), "account_id", "left")
    fixed = tidy("currency")
    currency = F.when(~F.col("currency").isin(ACCEPTED_CURRENCIES) & fixed.isin(ACCEPTED_CURRENCIES), fixed).otherwise(F.col("currency"))
    account = F.coalesce("_account.account_id", "account_id")
    failed = F.array_compact(F.array(
        F.when(F.col("account_id").isNull(), "fact_account_id_not_null"),
        F.when(F.col("account_id").isNotNull() & F.col("_account").isNull(), "fact_account_id_relationships"),
        F.when(~currency.isin(ACCEPTED_CURRENCIES), "silver_currency_accepted")))
    out = rows.select(*[c for c in given.columns if c not in ("account_id", "currency")], account.alias("account_id"),
                      currency.alias("currency"), F.col("_account.customer_name").alias("customer_name"),
                      F.col("_account.account_version_valid_from").alias("account_version_valid_from"),
                      (~account.eqNullSafe(F.col("account_id")) | ~currency.eqNullSafe(F.col("currency"))).alias("repaired"),
                      failed.alias("failed_checks"))
    return out.select(*FACT_COLUMNS, "repaired", "failed_checks")


def publish_fact(fact: DataFrame, snapshot: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the fact table under ``root`` in two parts: rows to publish, and rows held back for review.

    The declared tests run on the first part as written. If one fails,
    ``QualityFailure`` is raised and nothing is handed out.
    """
    rows = resolve_fact(fact, snapshot).withColumn("held", F.size("failed_checks") > 0)
    rows.write.mode("overwrite").partitionBy("held").parquet(root)
    written = fact.sparkSession.read.schema(rows.schema).parquet(root)
    ready = written.filter("NOT held").drop("held", "failed_checks")
    quality.assert_suite_passes(quality.quality_suite(ready, ready, snapshot))
    return ready, written.filter("held").drop("held")
