"""Live monitors over the transaction stream: hourly rule hits and heavy hitters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.columns import hour_start
from ledgerflow.operators.silver import flag_expr
from ledgerflow.streaming.state import BatchTable


def hourly_counts(bronze: DataFrame) -> DataFrame:
    """Deliveries and rule hits per event hour and country (works on a stream too)."""
    return (bronze.filter(F.col("event_timestamp").isNotNull())
            .groupBy(hour_start("event_timestamp").alias("hour_start"), "country")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(flag_expr()).alias("rule_hits")))


def _add_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "country").agg(F.sum("deliveries").alias("deliveries"), F.sum("rule_hits").alias("rule_hits"))


def hourly_state(spark: SparkSession, root: str) -> BatchTable:
    """The hourly monitor's table: counts of each micro-batch, added up when read."""
    return BatchTable(spark, root, _add_hours)


def run_hourly_monitor(bronze_stream: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that counts deliveries and rule hits by event hour.

    A micro-batch adds its own counts to the hours of its events, however late
    these are. Nothing is held between micro-batches, and a repeated one
    replaces its own counts.
    """
    return _run(bronze_stream, hourly_counts, table, checkpoint, available_now)


def _run(stream: DataFrame, count: Callable[[DataFrame], DataFrame], table: BatchTable, checkpoint: str,
         available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: table.append(count(batch), batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Misra-Gries counters kept for each batch and for their merges; the estimate of
# any item is below its true count by at most total / (COUNTERS + 1).
COUNTERS = 2000


def misra_gries(counts: DataFrame, k: int = COUNTERS) -> DataFrame:
    """Counts and summaries (``item``, ``count``) merged into one summary of at most ``k`` counters.

    Counts of equal items are added and the (k+1)-th largest is subtracted from
    all, which keeps the error bound; only ``k + 1`` counts are ever ranked. The
    row without an item holds the total.
    """
    both = counts.groupBy("item").agg(F.sum("count").alias("count"))
    next_one = both.filter("item is not null").orderBy(F.desc("count")).offset(k).first()
    cut = F.when(F.col("item").isNotNull(), next_one["count"] if next_one else 0).otherwise(0)
    return both.select("item", (F.col("count") - cut).alias("count")).filter("count > 0")


def merchant_counts(bronze: DataFrame) -> DataFrame:
    """Deliveries of each merchant, and of all merchants in the row without an item."""
    return (bronze.filter("merchant is not null").rollup(F.col("merchant").alias("item"))
            .agg(F.count(F.lit(1)).alias("count")))


def heavy_hitter_state(spark: SparkSession, root: str, k: int = COUNTERS) -> BatchTable:
    """The merchant monitor's table: a summary of each micro-batch, merged when read."""
    return BatchTable(spark, root, lambda rows: misra_gries(rows, k))


def run_heavy_hitters(bronze_stream: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps a summary of the most frequent merchants."""
    return _run(bronze_stream, lambda batch: table.merge(merchant_counts(batch)), table, checkpoint, available_now)


def heavy_hitters(summary: DataFrame, share: float = 0.01, k: int = COUNTERS) -> DataFrame:
    """Items whose estimated share reaches ``share`` less the summary's error bound.

    Estimates undercount by at most ``total / (k + 1)``, so every item at or
    above ``share`` is reported, and with ``k >= 999`` no item below
    ``share - 0.1%`` is.
    """
    total = summary.filter(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    items = summary.filter(F.col("item").isNotNull())
    slack = 1.0 / (k + 1)
    return (items.filter(F.col("count") >= F.lit(total * (share - slack)))
            .select(F.col("item").alias("merchant"), F.col("count").cast("bigint").alias("est_rows")))
