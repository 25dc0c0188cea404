"""Live alerts on possible account takeovers: large or high-risk transactions soon after a change of holder or country.

Transactions and account changes are read as one stream. What can take part in
an alert is kept, and each micro-batch is matched with what came before it from
either side, so an alert does not depend on which side arrives first or how
late. Each micro-batch writes its own folders, so a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.silver import flag_expr
from ledgerflow.streaming.state import BatchTable

WINDOW_HOURS = 24
SPENDING = ["account_id", "transaction_id", "event_timestamp"]
HALVES = ["change_seq", "action", "account_id", "customer_name", "country", "changed_at"]
ALERT = ["change_seq", "account_id", "changed_at", "name_changed", "country_changed", "transaction_id", "event_timestamp"]


def holder_changes(halves: DataFrame) -> DataFrame:
    """Updates of which both halves are there and differ in holder name or country."""
    def half(action: str):
        return F.max(F.when(F.col("action") == action, F.struct("account_id", "changed_at", "customer_name", "country")))
    both = halves.groupBy("change_seq").agg(half("DELETE").alias("old"), half("INSERT").alias("new")).filter("old IS NOT NULL AND new IS NOT NULL")
    differs = {f"{short}_changed": ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for short, c in (("name", "customer_name"), ("country", "country"))}
    return both.withColumns(differs).filter("name_changed OR country_changed").select(
        "change_seq", "new.account_id", "new.changed_at", "name_changed", "country_changed")


def takeover_alerts(spending: DataFrame, changes: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Transactions within ``hours`` after a change of their account.

    Both sides meet by account and day, so that a busy account is spread over
    its days; a change is listed under each day that its window touches.
    """
    until = F.col("changed_at") + F.make_dt_interval(hours=F.lit(hours))
    days = F.explode(F.sequence(F.to_date("changed_at"), F.to_date(until)))
    pairs = changes.withColumns({"until": until, "day": days}).join(
        spending.withColumn("day", F.to_date("event_timestamp")), ["account_id", "day"])
    return pairs.filter("event_timestamp >= changed_at AND event_timestamp < until").select(*ALERT).distinct()


class TakeoverMonitor:
    """The alerts under ``root``, with the transactions and changes that may still lead to one."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.spending, self.halves, self.found = (BatchTable(spark, f"{self.root}/{name}", DataFrame.distinct)
                                                  for name in ("spending", "changes", "alerts"))

    def alerts(self) -> DataFrame:
        return self.found.read()

    def start(self, bronze_stream: DataFrame, changes_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the monitor, or go on where it stopped."""
        spending = bronze_stream.filter(flag_expr() & F.col("transaction_id").isNotNull()).select(*SPENDING)
        halves = changes_stream.filter("is_update").select(*HALVES)
        both = spending.unionByName(halves, allowMissingColumns=True)
        writer = both.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def _take(self, batch: DataFrame, number: int) -> None:
        self.spending.append(batch.filter("transaction_id IS NOT NULL").select(*SPENDING).distinct(), number)
        self.halves.append(batch.filter("change_seq IS NOT NULL").select(*HALVES).distinct(), number)
        upto = number + 1
        completed = self.halves.read(upto, self.halves.batch(number).select("change_seq").distinct())
        late_change = takeover_alerts(self.spending.read(upto), holder_changes(completed))
        late_spending = takeover_alerts(self.spending.batch(number), holder_changes(self.halves.read(upto)))
        self.found.append(late_change.union(late_spending).distinct(), number)
