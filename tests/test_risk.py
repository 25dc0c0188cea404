"""The learned risk score on transactions that the fixed rules let pass."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators import risk
from ledgerflow.plans.inputs import fact_rows
from ledgerflow.schemas import ACCOUNT
from ledgerflow.sources.tables import read_table

SCHEMA = ("transaction_id string, account_id string, amount double, currency string, country string, merchant string, "
          "is_flagged boolean, event_timestamp timestamp_ntz")
START, CUTOFF = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def ranking(scored, wanted) -> float:
    """How often a wanted transaction scores higher than another one (0.5: by chance)."""
    rows = sorted((r.risk_score, wanted(r)) for r in scored)
    others = higher = 0
    for _, hit in rows:
        higher, others = (higher + others, others) if hit else (higher, others + 1)
    return higher / (others * (len(rows) - others))


def test_planted_takeovers_that_no_rule_flags(spark):
    # Made-up accounts that pay a few merchants at home; a taken-over one pays abroad, elsewhere, still below the threshold.
    draw, rows = random.Random(7), []
    homes = {f"A{i}": draw.choice(["UK", "US", "Kenya"]) for i in range(60)}
    for n in range(6000):
        a = draw.choice(list(homes))
        taken = n % 100 == 0
        when = (CUTOFF if taken else START) + dt.timedelta(minutes=draw.randrange((30 if taken else 90) * 1440))
        shop = draw.randrange(50) if taken else (int(a[1:]) + draw.randrange(4)) % 50
        amount = 50 * draw.lognormvariate(2 if taken else int(a[1:]) % 3, 0.5)
        rows.append((("bad" if taken else "t") + str(n), a, min(amount, 9000.0), "GBP", "Brazil" if taken and n % 200 else homes[a], f"M{shop}", False, when))
    accounts = spark.createDataFrame([(a, None, c, START) for a, c in homes.items()], ACCOUNT)
    scored = risk.risk_scores(spark.createDataFrame(rows, SCHEMA), accounts, CUTOFF).filter(F.col("event_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")).collect()
    bad = [r for r in scored if r.transaction_id.startswith("bad")]
    assert len(bad) == 60 and ranking(scored, lambda r: r.transaction_id.startswith("bad")) > 0.95
    assert sum(r.suspicious for r in bad) >= 30
    assert sum(r.suspicious for r in scored) - sum(r.suspicious for r in bad) <= 0.03 * len(scored)


def test_transactions_of_others_stand_out_in_the_lake(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.01"
    fact = fact_rows(spark, folder).filter("event_timestamp IS NOT NULL AND account_id IS NOT NULL")
    late = F.col("event_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")
    swapped = risk.reassigned(fact.filter(late), fact.filter(~late)).withColumn("transaction_id", F.lit("swapped"))
    scored = (risk.risk_scores(fact.unionByName(swapped), read_table(spark, folder, "account_master"), CUTOFF)
              .filter(late).collect())
    assert ranking(scored, lambda r: r.transaction_id == "swapped") > 0.75


def test_nothing_to_learn_from(spark):
    accounts = spark.createDataFrame([], ACCOUNT)
    row = ("t", None, 5.0, None, None, None, False, None)
    assert risk.risk_scores(spark.createDataFrame([], SCHEMA), accounts, CUTOFF).collect() == []
    assert [(r.risk_score, r.suspicious) for r in risk.risk_scores(spark.createDataFrame([row], SCHEMA), accounts, CUTOFF).collect()] == [(0.5, False)]
