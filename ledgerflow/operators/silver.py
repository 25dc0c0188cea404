"""Cleaned transactions: latest copy per id, validity filter, flag, upsert.

Delivery is at least once, so one transaction id can arrive many times. Silver
keeps, per id, the latest copy of a load batch, drops the id from that batch
when the copy is invalid (an older valid copy never stands in for it), flags
large or high-risk transactions and upserts the result by id.

Ordering of copies: greatest ``_loaded_at``, then ``enqueued_at``, then
``sequence_number``, then ``partition_id``, NULLs lowest. The pick is a
``max`` over a struct led by those keys, so Spark combines copies map-side
before the shuffle; a transaction id repeated millions of times costs one row
per map task, not one task holding the whole group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_start, next_scheduled_run, ntz_lit, shift_days
from ledgerflow.schemas import FLAG_THRESHOLD, SILVER_COLUMNS, WATCH_LIST

COPY_ORDER = ["_loaded_at", "enqueued_at", "sequence_number", "partition_id"]

# Daily incremental build: 07:00 UTC, first run on 2024-01-01.
BUILD_HOUR = 7
FIRST_BUILD = dt.datetime(2024, 1, 1, 7, 0, 0)

# Mark used when the target table is empty.
HIGH_WATER_FLOOR = dt.datetime(1900, 1, 1)


def latest_copy(df: DataFrame, key: str = "transaction_id", order: Sequence[str] = COPY_ORDER,
                batch: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` (and ``batch`` columns): the greatest copy by ``order``.

    Rows with a NULL key are dropped. Ties beyond ``order`` are broken by the
    remaining columns, so exact repeats collapse and the result is deterministic.
    """
    rest = [c for c in df.columns if c not in (key, *order, *batch)]
    pick = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_pick")
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key, *batch).agg(pick)
    return grouped.select(key, *batch, *[F.col(f"_pick.{c}").alias(c) for c in (*order, *rest)])


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows with a positive amount and a non-NULL id; a NULL amount fails."""
    return df.filter((F.col("amount") > 0) & F.col("transaction_id").isNotNull())


def flag_expr(threshold: float = FLAG_THRESHOLD, amount: str = "amount",
              risk: str = "is_high_risk_country") -> Column:
    """Amount strictly above ``threshold`` or a true risk flag; never NULL."""
    return (F.when(F.col(amount) > threshold, True)
            .when(F.col(risk), True)
            .otherwise(False))


def tag_high_risk(df: DataFrame, watch_list: Sequence[str] = WATCH_LIST, country: str = "country") -> DataFrame:
    """Set ``is_high_risk_country`` by exact membership of the country in ``watch_list``."""
    return df.withColumn("is_high_risk_country", F.coalesce(F.col(country).isin(*watch_list), F.lit(False)))


def flag_transactions(df: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    return df.withColumn("is_flagged", flag_expr(threshold))


def _bronze_cols(extra: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*COPY_ORDER, *[c for c in SILVER_COLUMNS if c != "is_flagged"], *extra]))


def silver_full(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Full rebuild: latest copy per id over all bronze rows, valid ones flagged."""
    latest = latest_copy(bronze.select(*_bronze_cols(extra)))
    return flag_transactions(filter_valid(latest)).select(*SILVER_COLUMNS, *extra)


def voided_rows(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver rows whose id has since been delivered with an invalid amount.

    Increments never delete, so such a row stays; a full rebuild drops it.
    """
    latest = latest_copy(bronze.select(*_bronze_cols(())))
    void = latest.filter(F.col("amount").isNull() | (F.col("amount") <= 0)).select(
        "transaction_id", F.col("amount").alias("latest_amount"), F.col("_loaded_at").alias("latest_loaded_at"))
    kept = silver.select("transaction_id", F.col("amount").alias("kept_amount"),
                         F.col("_loaded_at").alias("kept_loaded_at"))
    return kept.join(void, "transaction_id").select(
        "transaction_id", "kept_amount", "kept_loaded_at", "latest_amount", "latest_loaded_at")


def valid_batch_heads(bronze: DataFrame, batch_col: Column, extra: Sequence[str] = ()) -> DataFrame:
    """For each (id, batch): the batch's latest copy, kept only when valid and flagged.

    These are exactly the rows an incremental run of that batch writes.
    """
    with_batch = bronze.select(*_bronze_cols(extra)).withColumn("_batch", batch_col)
    heads = latest_copy(with_batch, batch=["_batch"])
    return flag_transactions(filter_valid(heads))


def batch_copies(bronze: DataFrame, batch_col: Column, extra: Sequence[str] = ()) -> DataFrame:
    """The copies of transactions with the batch that takes them (``_batch``), valid or not.

    Copies of more bronze rows can be added; ``merge_copies`` picks among them.
    An invalid copy is kept, as it may still void an earlier one of its batch.
    """
    return bronze.select(*_bronze_cols(extra)).filter("transaction_id IS NOT NULL").withColumn("_batch", batch_col)


def merge_copies(copies: DataFrame) -> DataFrame:
    """The latest copy for each id and batch among copies of several reads.

    Copies are dealt out by id alone, so that what is picked for each id next
    finds them together.
    """
    return latest_copy(copies.repartition("transaction_id"), batch=["_batch"])


def silver_from_copies(copies: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Silver after all batches: each id's copy from the last batch whose copy is valid."""
    cols = [c for c in (*SILVER_COLUMNS, *extra) if c != "transaction_id"]
    best = flag_transactions(filter_valid(copies)).groupBy("transaction_id").agg(F.max(F.struct("_batch", *cols)).alias("_w"))
    return best.select("transaction_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def daily_batch(loaded_at: str = "_loaded_at") -> Column:
    """The daily run that takes a load."""
    return next_scheduled_run(loaded_at, BUILD_HOUR, FIRST_BUILD)


def silver_replay(bronze: DataFrame, batch_col: Column | None = None,
                  extra: Sequence[str] = (), evolve_from: dict | None = None) -> DataFrame:
    """Silver after every incremental run, computed in one pass.

    A run upserts, per id, the latest copy among its new loads when valid.
    Runs only ever add newer loads, so after all runs each id holds the head
    of the latest batch whose head was valid. By default batches are the daily
    07:00 UTC runs; pass ``batch_col`` for another cadence (per load, say).
    ``evolve_from`` maps an added column to the first batch that carries it;
    rows last written by an earlier batch hold NULL in it.
    """
    if batch_col is None:
        batch_col = next_scheduled_run("_loaded_at", BUILD_HOUR, FIRST_BUILD)
    heads = valid_batch_heads(bronze, batch_col, extra)
    for c, since in (evolve_from or {}).items():
        heads = heads.withColumn(c, F.when(F.col("_batch") >= ntz_lit(since), F.col(c)))
    cols = [*SILVER_COLUMNS, *extra]
    best = heads.groupBy("transaction_id").agg(
        F.max(F.struct("_batch", *[c for c in cols if c != "transaction_id"])).alias("_w"))
    return best.select("transaction_id", *[F.col(f"_w.{c}").alias(c) for c in cols if c != "transaction_id"])


def high_water_mark(df: DataFrame, col: str = "_loaded_at", floor: dt.datetime = HIGH_WATER_FLOOR) -> DataFrame:
    """One row: the greatest ``col``, or ``floor`` when the table is empty."""
    return df.agg(F.coalesce(F.max(col), ntz_lit(floor)).alias("high_water_mark"))


def newer_than(source: DataFrame, mark: dt.datetime | None, col: str = "_loaded_at") -> DataFrame:
    """Rows strictly after ``mark`` (all rows when there is no mark).

    The mark is a literal so the filter reaches the Parquet scan.
    """
    if mark is None:
        return source
    return source.filter(F.col(col) > ntz_lit(mark))


def upsert(target: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Replace target rows whose key is in ``batch``, add new ones, keep the rest.

    Columns present on one side only are kept; the other side holds NULL.
    For matched keys a target-only column keeps NULL as well, as the row is
    replaced by the batch copy.
    """
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def increment_batch(mark: dt.datetime | None, bronze: DataFrame, run_at: dt.datetime,
                    extra: Sequence[str] = ()) -> DataFrame:
    """The rows one incremental run at ``run_at`` upserts, given silver's ``mark``.

    Loads strictly newer than the mark and visible at ``run_at`` form the
    batch; each id's latest copy is kept when valid, and flagged.
    """
    visible = bronze.filter(F.col("_loaded_at") <= ntz_lit(run_at))
    fresh = newer_than(visible, mark)
    batch = valid_batch_heads(fresh, ntz_lit(run_at), extra).drop("_batch")
    return batch.select(*SILVER_COLUMNS, *extra)


def upsert_evolving(target: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Upsert where the batch may add columns and may lack some of the target's.

    New columns hold NULL on untouched old rows; no column is dropped; for a
    replaced row a column the batch lacks keeps the target's value.
    """
    target_only = [c for c in target.columns if c not in batch.columns]
    if target_only:
        keep = target.select(key, *target_only)
        batch = batch.join(keep, key, "left")
    return upsert(target, batch, key)


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns on matching rows in one projection, like ``UPDATE ... SET ... WHERE``."""
    return df.withColumns({c: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def silver_increment(silver: DataFrame | None, bronze: DataFrame, run_at: dt.datetime,
                     extra: Sequence[str] = ()) -> DataFrame:
    """One incremental run at ``run_at``: loads newer than silver's mark, upserted.

    ``silver`` is the table before the run (``None`` on the first run). Rows
    loaded after ``run_at`` are not yet visible to the run.
    """
    mark = None if silver is None else silver.agg(F.max("_loaded_at")).first()[0]
    batch = increment_batch(mark, bronze, run_at, extra)
    return batch if silver is None else upsert(silver, batch)


def rows_written_per_run(bronze: DataFrame) -> DataFrame:
    """Silver rows each daily run inserted or replaced, tagged ``run_at``."""
    heads = valid_batch_heads(bronze, next_scheduled_run("_loaded_at", BUILD_HOUR, FIRST_BUILD))
    return heads.withColumnRenamed("_batch", "run_at")


def late_data_restatement(bronze: DataFrame, lag_days: int = 1) -> DataFrame:
    """Older event days each daily run restates because late or corrected rows arrived.

    A run at 07:00 on day D restates the event days before D - ``lag_days``
    that received rows; the fact and summary of those days must be rebuilt.
    """
    written = rows_written_per_run(bronze).withColumn("event_date", F.to_date("event_timestamp"))
    late = written.filter(F.col("event_date") < shift_days(F.to_date("run_at"), -lag_days))
    return late.groupBy("run_at", "event_date").agg(F.count(F.lit(1)).alias("changed_rows"))


def summary_revisions(bronze: DataFrame) -> DataFrame:
    """The daily summary's figures after each daily run that changed them.

    A run that writes a transaction adds it to its group (event day, country
    and currency) and takes the copy that it replaces out of that copy's group.
    Summed by run and group, these changes say what was restated; added up over
    the runs they give the published figures. A group that loses all its rows
    is listed once with zeros.
    """
    by_id = Window.partitionBy("transaction_id").orderBy("run_at")
    # Decimals cancel out exactly; amounts beyond them are summed as they are.
    exact = F.col("amount").try_cast("decimal(24,8)")
    figures = F.struct(day_start("event_timestamp").alias("transaction_date"), "country", "currency",
                       F.lit(1).alias("rows"), exact.alias("amount"),
                       F.when(exact.isNull(), F.col("amount")).otherwise(0.0).alias("huge"),
                       F.col("is_flagged").cast("int").alias("flagged"))
    written = (rows_written_per_run(bronze).select("transaction_id", "run_at", figures.alias("new"))
               .withColumn("old", F.lag("new").over(by_id)))
    undone = F.struct(*[F.col(f"old.{c}").alias(c) for c in ("transaction_date", "country", "currency")],
                      *[(-F.col(f"old.{c}")).alias(c) for c in ("rows", "amount", "huge", "flagged")])
    group = ["transaction_date", "country", "currency"]
    changes = (written.select("run_at", F.explode(F.array_compact(F.array(
        F.col("new"), F.when(F.col("old").isNotNull(), undone)))).alias("change"))
        .select("run_at", "change.*").groupBy("run_at", *group)
        .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
             F.sum("huge").alias("huge"), F.sum("flagged").alias("flagged")))
    so_far = Window.partitionBy(*group).orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    changed = (F.col("rows") != 0) | (F.col("flagged") != 0) | (F.abs(F.col("amount") + F.col("huge")) >= 0.005)
    return (changes.withColumns({"transaction_count": F.sum("rows").over(so_far),
                                 "total_amount": F.sum("amount").over(so_far).cast("double") + F.sum("huge").over(so_far),
                                 "flagged_count": F.sum("flagged").over(so_far)})
            .filter(changed).select("run_at", *group, "transaction_count", "total_amount", "flagged_count"))
