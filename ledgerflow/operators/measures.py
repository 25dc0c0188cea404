"""Daily summary and dashboard measures over the fact table.

A measure is an aggregate evaluated under any grouping: each function takes
``by`` (grouping columns, possibly empty) so the same definition serves cards,
charts and matrices. Rates are always recomputed from the group's own counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_start, safe_divide


def total_transactions() -> Column:
    return F.count(F.lit(1))


def total_volume(amount: str = "amount") -> Column:
    return F.sum(amount)


def flagged_transactions(flag: str = "is_flagged") -> Column:
    return F.count_if(F.col(flag))


def flagged_rate(flag: str = "is_flagged") -> Column:
    return safe_divide(F.count_if(F.col(flag)), F.count(F.lit(1)))


def measures(fact: DataFrame, by: Sequence = ()) -> DataFrame:
    """Count, volume, flagged count and flagged rate per ``by`` group."""
    return fact.groupBy(*by).agg(
        total_transactions().alias("total_transactions"),
        total_volume().alias("total_volume"),
        flagged_transactions().alias("flagged_transactions"),
        flagged_rate().alias("flagged_rate"))


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per event day (a midnight timestamp), country and currency: count, sum, flagged."""
    return fact.groupBy(day_start("event_timestamp").alias("transaction_date"), "country", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("is_flagged")).alias("flagged_count"))


def kpi_cards(fact: DataFrame) -> DataFrame:
    """One row: total transactions, total volume and flagged rate."""
    return fact.agg(total_transactions().alias("total_transactions"),
                    total_volume().alias("total_volume"),
                    flagged_rate().alias("flagged_rate"))


def volume_trend(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("event_timestamp").alias("transaction_date"), "currency").agg(
        total_volume().alias("total_volume"), total_transactions().alias("transaction_count"))


def flagged_by_country(fact: DataFrame) -> DataFrame:
    return fact.groupBy("country").agg(flagged_transactions().alias("flagged_transactions"),
                                       total_transactions().alias("total_transactions"))


def flagged_trend(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("event_timestamp").alias("transaction_date")).agg(
        total_transactions().alias("total_transactions"),
        flagged_transactions().alias("flagged_transactions"),
        flagged_rate().alias("flagged_rate"))


# Countries with their own column in the exposure matrix, and the column names.
EXPOSURE_COUNTRIES = [
    ("UK", "vol_uk"), ("US", "vol_us"), ("Germany", "vol_germany"), ("Kenya", "vol_kenya"),
    ("Nigeria", "vol_nigeria"), ("South Africa", "vol_south_africa"),
]


def fx_exposure(fact: DataFrame, countries: Sequence[tuple[str, str]] = EXPOSURE_COUNTRIES) -> DataFrame:
    """Currency rows by country columns of summed amount, plus other and total.

    A conditional sum per column is a pivot with a fixed column list: one
    aggregation pass, no extra job to discover the pivot values.
    """
    named = [c for c, _ in countries]
    cells = [F.sum(F.when(F.col("country") == c, F.col("amount"))).alias(name) for c, name in countries]
    other = F.sum(F.when(~F.col("country").isin(*named) | F.col("country").isNull(), F.col("amount")))
    return fact.groupBy("currency").agg(*cells, other.alias("vol_other"), F.sum("amount").alias("vol_total"))


def date_spine(fact: DataFrame, col: str = "event_timestamp") -> DataFrame:
    """Every calendar date from the first to the last event date, with a presence flag."""
    days = fact.select(F.to_date(col).alias("d")).filter(F.col("d").isNotNull())
    present = days.distinct().select(F.col("d").alias("calendar_date"), F.lit(True).alias("_has"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    return (spine.join(present, "calendar_date", "left")
            .select("calendar_date", F.dayofweek("calendar_date").alias("_dow"),
                    F.coalesce("_has", F.lit(False)).alias("has_transactions"))
            .select("calendar_date",
                    (((F.col("_dow") + 5) % 7) + 1).cast("int").alias("day_of_week"),
                    "has_transactions"))


def volume_day_over_day(fact: DataFrame, by: str = "currency") -> DataFrame:
    """Daily volume per ``by`` on a gap-free calendar with the prior calendar day's volume.

    Each ``by`` value (NULL is one) gets every date between the global first
    and last day (two scalars read from the daily totals), generating its own
    calendar. Prior-day volume is a range frame
    of exactly one calendar day, so gaps are never bridged.
    """
    dated = (fact.select(F.to_date("event_timestamp").alias("transaction_date"), by, "amount")
             .filter(F.col("transaction_date").isNotNull()))
    daily = dated.groupBy("transaction_date", by).agg(F.sum("amount").alias("volume"))
    lo, hi = daily.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    days = F.sequence(F.lit(lo), F.lit(hi)) if lo is not None else F.array().cast("array<date>")
    grid = daily.select(by).distinct().select(by, F.explode(days).alias("transaction_date"))
    g, d = grid.alias("g"), daily.alias("d")
    full = g.join(d, (F.col("g.transaction_date") == F.col("d.transaction_date"))
                  & F.col(f"g.{by}").eqNullSafe(F.col(f"d.{by}")), "left").select(
        F.col("g.transaction_date").alias("transaction_date"), F.col(f"g.{by}").alias(by), F.col("d.volume"))
    w = Window.partitionBy(by).orderBy(F.unix_date("transaction_date")).rangeBetween(-1, -1)
    out = full.withColumn("prior_day_volume", F.sum("volume").over(w))
    change = (F.when(F.col("prior_day_volume").isNull() | (F.col("prior_day_volume") == 0), F.lit(0.0))
              .otherwise((F.coalesce("volume", F.lit(0.0)) - F.col("prior_day_volume"))
                         / F.col("prior_day_volume")))
    return out.select("transaction_date", by, "volume", "prior_day_volume", change.alias("dod_change"))


def account_activity(fact: DataFrame) -> DataFrame:
    """Per account and currency: count, volume, flagged count, first and last event."""
    return (fact.filter(F.col("account_id").isNotNull())
            .groupBy("account_id", "currency").agg(
                F.count(F.lit(1)).alias("transactions"),
                F.sum("amount").alias("total_amount"),
                F.count_if(F.col("is_flagged")).alias("flagged_transactions"),
                F.min("event_timestamp").alias("first_event_at"),
                F.max("event_timestamp").alias("last_event_at")))


def top_merchants_by_country(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by rounded volume in each country (a top-k report)."""
    per = (fact.filter(F.col("merchant").isNotNull())
           .groupBy("country", "merchant")
           .agg(F.round(F.sum("amount"), 2).alias("total_volume"), F.count(F.lit(1)).alias("transactions")))
    w = Window.partitionBy("country").orderBy(F.col("total_volume").desc_nulls_last(), F.col("merchant").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "merchant", "total_volume", "transactions"))


def top_flagged_accounts(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most flagged transactions (a top-k report)."""
    per = (fact.filter(F.col("account_id").isNotNull()).groupBy("account_id")
           .agg(F.count_if(F.col("is_flagged")).alias("flagged_transactions"),
                F.count(F.lit(1)).alias("total_transactions"))
           .filter(F.col("flagged_transactions") > 0))
    top = per.orderBy(F.col("flagged_transactions").desc(), F.col("account_id").asc()).limit(k)
    w = Window.orderBy(F.col("flagged_transactions").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id",
                      "flagged_transactions", "total_transactions")


def summary_rollup(summary: DataFrame) -> DataFrame:
    """Monthly roll-up with per-country subtotals and a grand total.

    ``GROUPING SETS`` computes all four levels in one aggregation; the
    grouping id tells a real NULL key from a rolled-up one.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    df = summary.select(month.cast("date").alias("month"), "country", "currency",
                        "transaction_count", "total_amount", "flagged_count")
    rolled = (df.groupingSets([["month", "country", "currency"], ["month", "country"], ["month"], []],
                              "month", "country", "currency")
              .agg(F.sum("transaction_count").alias("transaction_count"),
                   F.sum("total_amount").alias("total_amount"),
                   F.sum("flagged_count").alias("flagged_count"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "month_country_currency").when(F.col("_gid") == 1, "month_country")
             .when(F.col("_gid") == 3, "month").otherwise("total"))
    return rolled.select(level.alias("level"), "month", "country", "currency",
                         "transaction_count", "total_amount", "flagged_count")


def row_counts(tables) -> DataFrame:
    """One row per (name, DataFrame) pair: ``table_name`` and ``row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restate_summary(summary: DataFrame, fact: DataFrame, days: DataFrame) -> DataFrame:
    """The daily summary with the given event days recomputed from the fact table.

    ``days`` holds ``event_date`` values (from the restatement report); only
    their fact rows are aggregated again, the other days are kept.
    """
    day_ts = days.select(F.col("event_date").cast("timestamp_ntz").alias("transaction_date")).distinct()
    fresh = daily_summary(fact.join(days.select(F.col("event_date").alias("_d")).distinct(),
                                    F.to_date("event_timestamp") == F.col("_d"), "left_semi"))
    kept = summary.join(day_ts, "transaction_date", "left_anti")
    return kept.unionByName(fresh)
