"""Account alerts that the plain amount and country flags cannot raise.

Both rules compare an account with itself over time: a burst of transactions
against its own usual hour, and a large sum moved in small parts.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import hour_start
from ledgerflow.schemas import FLAG_THRESHOLD

VELOCITY_MULTIPLE = 3
WINDOW_HOURS = 24
CASE_GAP_DAYS = 7
#: Exact type for summing amounts.
EXACT = "decimal(38,8)"


def velocity_alerts(silver: DataFrame, multiple: float = VELOCITY_MULTIPLE) -> DataFrame:
    """Hours in which an account has more than ``multiple`` times its median hourly count.

    Only hours with a transaction count towards the median. Transactions are
    counted before the median is taken, so an account costs a row an hour.
    """
    hourly = (silver.filter(F.col("account_id").isNotNull() & F.col("event_timestamp").isNotNull())
              .groupBy("account_id", hour_start("event_timestamp").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("transactions")))
    usual = F.median("transactions").over(Window.partitionBy("account_id"))
    return (hourly.withColumn("median_count", usual)
            .filter(F.col("transactions") > multiple * F.col("median_count")))


def structuring_alerts(silver: DataFrame, threshold: float = FLAG_THRESHOLD, hours: int = WINDOW_HOURS) -> DataFrame:
    """Accounts that move more than ``threshold`` within ``hours`` in transactions of at most that amount.

    Per account, currency and event day: how many transactions end such a
    window, and its greatest sum. Time is cut into spans as long as the window;
    a span is summed together with the one before it, so the busiest account is
    spread over as many tasks as it has spans. Transactions are dealt out once,
    by span; amounts of an instant are then summed first.
    """
    length = hours * 3_600_000_000
    t = F.col("event_timestamp")
    minutes = (F.unix_date(t.cast("date")).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    micros = minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    small = (silver.filter((F.col("amount") <= threshold) & F.col("account_id").isNotNull() & t.isNotNull())
             .select("account_id", "currency", "amount", t.cast("date").alias("event_date"), micros.alias("at")))
    own = F.floor(F.col("at") / length)
    spans = (small.withColumn("span", F.explode(F.array(own, own + 1))).repartition("account_id", "currency", "span")
             .groupBy("account_id", "currency", "span", "event_date", "at")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount").cast(EXACT)).alias("moved")))
    window = (Window.partitionBy("account_id", "currency", "span").orderBy("at").rangeBetween(1 - length, 0))
    summed = (spans.withColumn("window_amount", F.round(F.sum("moved").over(window), 2))
              .filter((F.col("span") == own) & (F.col("window_amount") > threshold)))
    return summed.groupBy("account_id", "currency", "event_date").agg(
        F.sum("rows").alias("alerts"), F.max("window_amount").cast("double").alias("peak_amount"))


def alert_cases(daily_alerts: dict[str, DataFrame], gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """One review case per account and stretch of alert days that lie at most ``gap_days`` apart.

    ``daily_alerts`` gives, by name of the count, rows of ``account_id``, ``day``
    and ``alerts`` for each rule. Counts are summed by account and day first, so
    an account costs a row a day. Alerts without account or day belong to no case.
    """
    names = list(daily_alerts)
    parts = [rows.select("account_id", "day", *[(F.col("alerts") if n == name else F.lit(0)).cast("bigint").alias(n) for n in names])
             for name, rows in daily_alerts.items()]
    days = (functools.reduce(DataFrame.unionByName, parts).filter("account_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("account_id", "day").agg(*[F.sum(n).alias(n) for n in names]))
    by_day = Window.partitionBy("account_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    cases = (days.withColumn("starts", starts).withColumn("case_no", F.count_if("starts").over(by_day))
             .groupBy("account_id", "case_no")
             .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), *[F.sum(n).alias(n) for n in names]))
    rules = functools.reduce(Column.__add__, [(F.col(n) > 0).cast("int") for n in names])
    return cases.withColumn("rules", rules).drop("case_no")
