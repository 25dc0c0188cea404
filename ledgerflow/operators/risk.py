"""Learned risk score: how unlike its own account's past a transaction is.

The fixed rules flag large amounts and watch-list countries. This model learns
each account's habits (amounts, merchants, countries and currencies) from past
transactions, and measures how far a transaction departs from them. How much
each of these surprises counts is fitted: a logistic regression tells past
transactions from copies of them that are assigned to another account, as in a
takeover, or whose amount is many times larger. No surprise can lower a score.
A transaction is suspicious if hardly any past transaction has such a score.

Habits are grouped aggregates and scores are joins on account and value, so a
hot account is combined before it is shuffled. The regression is fitted on at
most ``FIT_ROWS`` past transactions.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ntz_lit

#: Weight of accounts in general in an account's habits, in transactions.
SHRINK = 5.0
#: Deviations above its usual size up to which an amount is no surprise.
USUAL_SPREAD = 2.0
#: Days before the cutoff whose transactions the weights are fitted on.
FIT_DAYS = 30
FIT_ROWS = 1_000_000
#: Share of past transactions that may count as suspicious.
FALSE_ALARMS = 0.01
#: Accounts that copies of transactions are assigned to, at most.
STRANGERS = 4096

VALUES = ["merchant", "country", "currency"]
FEATURES = ["amount_surprise", *[f"{c}_surprise" for c in VALUES], "foreign_country"]


@dataclass(frozen=True)
class RiskModel:
    """Weights of the features, the intercept, and the score from which a transaction is suspicious."""

    weights: tuple[float, ...]
    intercept: float
    suspicious_from: float

    def risk(self) -> Column:
        terms = [F.lit(w) * F.col(c).cast("double") for w, c in zip(self.weights, FEATURES, strict=True)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-functools.reduce(Column.__add__, terms, F.lit(self.intercept))))


def _value(c: str) -> Column:
    return F.coalesce(F.lower(F.trim(c)), F.lit(""))


def surprises(transactions: DataFrame, past: DataFrame, accounts: DataFrame) -> DataFrame:
    """``transactions`` with the model's features, given the habits in ``past`` and the accounts' home countries.

    The surprise of an amount is by how many of the account's own deviations it
    is above its usual range; that of another value is the log of how much
    likelier it is for all accounts than for this one.
    """
    size = F.ln(F.col("amount"))
    total, g_mean, g_spread = past.agg(F.count(F.lit(1)), F.avg(size), F.stddev_pop(size)).first()
    if not total:
        return transactions.withColumns({c: F.lit(0.0) for c in FEATURES})
    g_var = max(g_spread ** 2, 1e-6)
    n, mean = F.col("n"), (F.col("n") * F.col("mean") + SHRINK * g_mean) / (F.col("n") + SHRINK)
    habits = past.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.avg(size).alias("mean"), F.var_pop(size).alias("var"))
    habits = habits.select("account_id", "n", mean.alias("mean"), ((n * F.col("var") + SHRINK * g_var) / (n + SHRINK)).alias("var"))
    home = accounts.groupBy("account_id").agg(F.max_by(_value("country"), "updated_at").alias("home"))
    rows = transactions.join(habits, "account_id", "left").join(home, "account_id", "left")
    above = (size - F.coalesce("mean", F.lit(g_mean))) / F.sqrt(F.coalesce("var", F.lit(g_var)))
    rows = rows.withColumns({"amount_surprise": F.greatest(above - USUAL_SPREAD, F.lit(0.0)),
                             "foreign_country": F.coalesce((F.col("home") != "") & (_value("country") != "") & (F.col("home") != _value("country")), F.lit(False))})
    known = F.coalesce("n", F.lit(0)) + SHRINK
    for c in VALUES:
        pairs = past.groupBy("account_id", _value(c).alias("_value")).agg(F.count(F.lit(1)).alias("_seen"))
        shares = pairs.groupBy("_value").agg((F.sum("_seen") / total).alias("_share"))
        rows = (rows.withColumn("_value", _value(c)).join(pairs.join(shares, "_value"), ["account_id", "_value"], "left")
                .withColumn(f"{c}_surprise", F.ln(known / (F.coalesce(F.col("_seen") / F.col("_share"), F.lit(0.0)) + SHRINK)))
                .drop("_value", "_seen", "_share"))
    return rows.drop("n", "mean", "var", "home")


def reassigned(transactions: DataFrame, past: DataFrame) -> DataFrame:
    """The transactions as if other accounts had made them: up to ``STRANGERS`` accounts, dealt by hash.

    Only accounts with some history are taken, as one without habits tells nothing.
    """
    def slot(c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c)), F.lit(STRANGERS)).alias("_slot")
    known = past.filter("account_id IS NOT NULL").groupBy("account_id").count().filter(F.col("count") >= SHRINK)
    strangers = known.groupBy(slot("account_id")).agg(F.max("account_id").alias("_stranger"))
    dealt = transactions.withColumn("_slot", slot("transaction_id")).join(F.broadcast(strangers), "_slot")
    return (dealt.filter(~F.col("_stranger").eqNullSafe(F.col("account_id"))).withColumn("account_id", F.col("_stranger"))
            .select(*transactions.columns))


def inflated(transactions: DataFrame) -> DataFrame:
    """The transactions with amounts 10 to 1000 times as large, by hash."""
    power = 1 + F.pmod(F.xxhash64("transaction_id", F.lit("power")), F.lit(1000)) / 500
    return transactions.withColumn("amount", F.col("amount") * F.pow(F.lit(10.0), power))


def fit(past: DataFrame, accounts: DataFrame, cutoff: dt.datetime) -> RiskModel:
    """Fit the weights on the last ``FIT_DAYS`` days of ``past``, with habits learned from the time before.

    Where either part has no transactions there is nothing to learn: all scores are equal and none is suspicious.
    """
    since = ntz_lit(cutoff - dt.timedelta(days=FIT_DAYS))
    before, recent = past.filter(F.col("event_timestamp") < since), past.filter(F.col("event_timestamp") >= since)
    share = min(1.0, FIT_ROWS / max(recent.count(), 1))
    recent = recent.filter(F.pmod(F.xxhash64("transaction_id", F.lit("fit")), F.lit(2**20)) < int(share * 2**20))
    altered = reassigned(recent, before).unionByName(inflated(recent))
    both = recent.withColumn("label", F.lit(0.0)).unionByName(altered.withColumn("label", F.lit(1.0)))
    rows = surprises(both, before, accounts).select("label", *FEATURES).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return RiskModel((0.0,) * len(FEATURES), 0.0, 1.0)
        vectors = rows.select("label", array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"))
        not_negative = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
        fitted = LogisticRegression(regParam=1e-3, lowerBoundsOnCoefficients=not_negative).fit(vectors)
        model = RiskModel(tuple(map(float, fitted.coefficients)), float(fitted.intercept), 1.0)
        highest = rows.filter("label = 0").agg(F.percentile_approx(model.risk(), 1 - FALSE_ALARMS, 10000)).first()[0]
        return RiskModel(model.weights, model.intercept, highest)
    finally:
        rows.unpersist()


def risk_scores(transactions: DataFrame, accounts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Learn from transactions before ``cutoff`` and score every transaction, with the features behind each score."""
    valid = transactions.filter(F.col("amount") > 0)
    past = valid.filter(F.col("event_timestamp") < ntz_lit(cutoff))
    model = fit(past, accounts, cutoff)
    return (surprises(valid, past, accounts).withColumn("risk_score", model.risk())
            .select("transaction_id", "account_id", "amount", "currency", "country", "merchant", "event_timestamp", "is_flagged",
                    *FEATURES, "risk_score", (F.col("risk_score") > model.suspicious_from).alias("suspicious")))
