"""Accounts: replica merge from the change log, net changes, and Type 2 history.

The account master is replicated once, then kept current by merging the
INSERT image of each change (DELETEs are ignored, so deleted accounts stay).
A daily snapshot keeps Type 2 history: a version opens when an account first
appears or when its name or country differs from its open version.

Keys are compared exactly (case and spaces matter). Per-account work is
always pre-aggregated to one row per account and run before any window, so a
hot account that owns a large share of the change log costs at most one row
per daily run in the window that orders its versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import next_scheduled_run, ntz_lit, null_safe_differs
from ledgerflow.schemas import ACCOUNT_COLUMNS, SNAPSHOT_COLUMNS

TRACKED = ["customer_name", "country"]
ACCOUNT_VALUES = ["customer_name", "country", "updated_at"]

# Daily snapshot schedule: 07:00 UTC from 2024-01-01 to 2024-04-01 inclusive.
SNAPSHOT_HOUR = 7
FIRST_SNAPSHOT = dt.datetime(2024, 1, 1, 7, 0, 0)
LAST_SNAPSHOT = dt.datetime(2024, 4, 1, 7, 0, 0)


def initial_replica(master: DataFrame) -> DataFrame:
    """One row per master account: latest ``updated_at`` (NULL oldest), then the
    greater name, then the greater country, NULLs lowest."""
    pick = F.max(F.struct("updated_at", "customer_name", "country")).alias("_p")
    return (master.groupBy("account_id").agg(pick)
            .select("account_id", *[F.col(f"_p.{c}").alias(c) for c in ACCOUNT_VALUES])
            .select(*ACCOUNT_COLUMNS))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log with exact repeated rows once."""
    return changes.dropDuplicates()


def apply_changes(replica: DataFrame, changes: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Merge the INSERT side of a change feed into the replica by account id.

    The latest INSERT per account sets its values or adds it. DELETEs are
    ignored unless ``apply_deletes``; then an account whose last change is a
    lone DELETE is removed.
    """
    changes = distinct_changes(changes)
    base = replica.select(F.lit(0).alias("_prio"), F.lit(None).cast("bigint").alias("change_seq"),
                          *ACCOUNT_COLUMNS)
    ins = changes.filter(F.col("action") == "INSERT").select(
        F.lit(1).alias("_prio"), "change_seq", *ACCOUNT_COLUMNS)
    pick = F.max(F.struct("_prio", "change_seq", *ACCOUNT_VALUES)).alias("_p")
    merged = (base.unionByName(ins).groupBy("account_id").agg(pick)
              .select("account_id", F.col("_p.change_seq").alias("_seq"),
                      *[F.col(f"_p.{c}").alias(c) for c in ACCOUNT_VALUES]))
    if apply_deletes:
        last = last_change_per_account(changes)
        removed = last.filter(~F.col("has_insert")).select("account_id", F.col("change_seq").alias("_del"))
        merged = (merged.join(removed, "account_id", "left")
                  .filter(F.col("_del").isNull() | (F.col("_seq") > F.col("_del"))))
    return merged.select(*ACCOUNT_COLUMNS)


def last_change_per_account(changes: DataFrame) -> DataFrame:
    """Per account, its greatest ``change_seq``, whether that change has an INSERT
    image, and that image."""
    per_change = (changes.groupBy("account_id", "change_seq").agg(
        F.max(F.col("action") == "INSERT").alias("has_insert"),
        F.max(F.when(F.col("action") == "INSERT", F.struct(*ACCOUNT_VALUES))).alias("img")))
    pick = F.max(F.struct("change_seq", "has_insert", "img")).alias("_p")
    return (per_change.groupBy("account_id").agg(pick)
            .select("account_id", F.col("_p.change_seq").alias("change_seq"),
                    F.col("_p.has_insert").alias("has_insert"),
                    *[F.col(f"_p.img.{c}").alias(c) for c in ACCOUNT_VALUES]))


def source_state(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The account source table once every change is applied in ``change_seq`` order.

    An INSERT image sets the account's row; a DELETE with no INSERT of the
    same ``change_seq`` removes it. Accounts without changes keep the row of
    the initial load.
    """
    last = last_change_per_account(distinct_changes(changes))
    initial = initial_replica(master)
    after_changes = last.filter("has_insert").select(*ACCOUNT_COLUMNS)
    untouched = initial.join(last.select("account_id"), "account_id", "left_anti")
    return untouched.unionByName(after_changes)


def table_changes(before: DataFrame, after: DataFrame, key: str = "account_id",
                  compare: list[str] = ACCOUNT_VALUES) -> DataFrame:
    """Net changes between two table states.

    New keys give INSERT, removed keys DELETE (``is_update`` false); a key whose
    compared columns differ (NULL equals NULL) gives a DELETE of the old image
    and an INSERT of the new one, both ``is_update`` true.
    """
    cols = [key, *compare]
    b = before.select(*cols, F.lit(True).alias("_in")).alias("l")
    a = after.select(*cols, F.lit(True).alias("_in")).alias("r")
    j = b.join(a, F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
    old_img = F.struct(*[F.col(f"l.{c}").alias(c) for c in cols])
    new_img = F.struct(*[F.col(f"r.{c}").alias(c) for c in cols])
    only_b = F.col("r._in").isNull()
    only_a = F.col("l._in").isNull()
    differs = F.col("l._in") & F.col("r._in") & null_safe_differs(compare)
    entries = (F.when(only_a, F.array(F.struct(new_img.alias("img"), F.lit("INSERT").alias("action"),
                                               F.lit(False).alias("is_update"))))
               .when(only_b, F.array(F.struct(old_img.alias("img"), F.lit("DELETE").alias("action"),
                                              F.lit(False).alias("is_update"))))
               .when(differs, F.array(
                   F.struct(old_img.alias("img"), F.lit("DELETE").alias("action"), F.lit(True).alias("is_update")),
                   F.struct(new_img.alias("img"), F.lit("INSERT").alias("action"), F.lit(True).alias("is_update")))))
    out = j.select(F.explode(entries).alias("e"))
    return out.select(*[F.col(f"e.img.{c}").alias(c) for c in cols], "e.action", "e.is_update")


def current_versions(snapshot: DataFrame) -> DataFrame:
    """The open version of each key."""
    return snapshot.filter(F.col("valid_to").isNull())


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Point lookup by key, compared exactly."""
    return df.filter(F.col(key) == F.lit(value))


def _scd_id(key: str = "account_id", start: str = "valid_from"):
    return F.md5(F.concat_ws("|", F.col(key), F.date_format(start, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def scd2_step(history: DataFrame | None, source: DataFrame, run_at: dt.datetime,
              key: str = "account_id", check_cols: list[str] = TRACKED) -> DataFrame:
    """One snapshot run at ``run_at`` against the current ``source``.

    Accounts without an open version get one; an open version whose checked
    columns differ (NULL equals only NULL) is closed at ``run_at`` and a new
    one opened. Keys missing from the source stay open.
    """
    ts = ntz_lit(run_at)
    src = source.select(key, *check_cols)
    if history is None:
        opened = src.withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")})
        return opened.withColumn("scd_id", _scd_id(key)).select(*SNAPSHOT_COLUMNS)
    open_v = current_versions(history).select(key, *check_cols).alias("r")
    cmp = src.alias("l").join(open_v, F.col(f"l.{key}") == F.col(f"r.{key}"), "left")
    new_version = F.col(f"r.{key}").isNull() | null_safe_differs(check_cols)
    changed = cmp.filter(new_version).select(*[F.col(f"l.{c}").alias(c) for c in (key, *check_cols)])
    closing = changed.select(key, F.lit(True).alias("_close"))
    hist = (history.join(closing, key, "left")
            .withColumn("valid_to", F.when(F.col("_close") & F.col("valid_to").isNull(), ts)
                        .otherwise(F.col("valid_to")))
            .drop("_close"))
    opened = (changed.withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")})
              .withColumn("scd_id", _scd_id(key)))
    return hist.select(*SNAPSHOT_COLUMNS).unionByName(opened.select(*SNAPSHOT_COLUMNS))


def scd2_new_versions(history: DataFrame | None, source: DataFrame, run_at: dt.datetime,
                      key: str = "account_id", check_cols: list[str] = TRACKED) -> DataFrame:
    """The versions one snapshot run at ``run_at`` opens (new or changed keys)."""
    ts = ntz_lit(run_at)
    src = source.select(key, *check_cols)
    if history is None:
        changed = src
    else:
        open_v = current_versions(history).select(key, *check_cols).alias("r")
        cmp = src.alias("l").join(open_v, F.col(f"l.{key}") == F.col(f"r.{key}"), "left")
        changed = cmp.filter(F.col(f"r.{key}").isNull() | null_safe_differs(check_cols)).select(
            *[F.col(f"l.{c}").alias(c) for c in (key, *check_cols)])
    return (changed.withColumns({"valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")})
            .withColumn("scd_id", _scd_id(key)).select(*SNAPSHOT_COLUMNS))


def close_versions(opened: DataFrame, key: str = "account_id") -> DataFrame:
    """History from the versions opened by all runs: each ends where the next one of its key starts."""
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return opened.withColumn("valid_to", following).select(*SNAPSHOT_COLUMNS)


def scd2_replay(master: DataFrame, changes: DataFrame, first_run: dt.datetime = FIRST_SNAPSHOT,
                last_run: dt.datetime = LAST_SNAPSHOT, hour: int = SNAPSHOT_HOUR) -> DataFrame:
    """Type 2 history after every daily snapshot run, computed in one pass.

    The source at run T is the replica after change rows committed at or
    before T. Each INSERT image is assigned to the first run that sees it;
    per account and run only the greatest ``change_seq`` matters, so that
    pre-aggregation bounds each account to one row per run. A running max
    then gives the source state at each run, and a version opens wherever
    the tracked columns change.
    """
    changes = distinct_changes(changes)
    initial = initial_replica(master).select(
        "account_id", ntz_lit(first_run).alias("run_at"),
        F.lit(0).alias("_prio"), F.lit(None).cast("bigint").alias("change_seq"), *TRACKED)
    ins = (changes.filter((F.col("action") == "INSERT")
                          & (F.col("changed_at") <= ntz_lit(last_run)))
           .select("account_id", next_scheduled_run("changed_at", hour, first_run).alias("run_at"),
                   F.lit(1).alias("_prio"), "change_seq", *TRACKED))
    state_key = F.struct("_prio", "change_seq", *TRACKED)
    per_run = (initial.unionByName(ins).groupBy("account_id", "run_at")
               .agg(F.max(state_key).alias("_s")))
    w = Window.partitionBy("account_id").orderBy("run_at")
    running = per_run.withColumn("_state", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.lag("_state").over(w)
    opens = running.withColumn("_prev", prev).filter(
        F.col("_prev").isNull()
        | ~F.col("_state.customer_name").eqNullSafe(F.col("_prev.customer_name"))
        | ~F.col("_state.country").eqNullSafe(F.col("_prev.country")))
    versions = opens.select("account_id", F.col("_state.customer_name").alias("customer_name"),
                            F.col("_state.country").alias("country"), F.col("run_at").alias("valid_from"))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy("account_id").orderBy("valid_from")))
    return versions.withColumn("scd_id", _scd_id()).select(*SNAPSHOT_COLUMNS)


def integrity_issues(snapshot: DataFrame) -> DataFrame:
    """Accounts whose history is inconsistent: ``multiple_open``, ``overlap`` or
    ``empty_interval``. Empty when the history is sound."""
    far = ntz_lit(dt.datetime(9999, 12, 31))
    end = F.coalesce(F.col("valid_to"), far)
    w = Window.partitionBy("account_id").orderBy("valid_from", end.asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    scored = snapshot.withColumns({
        "_prev_end": F.max(end).over(w),
        "_open": F.count(F.when(F.col("valid_to").isNull(), 1)).over(Window.partitionBy("account_id")),
    })
    problems = F.array(
        F.when(F.col("_open") > 1, F.lit("multiple_open")),
        F.when((F.col("_prev_end") > F.col("valid_from")) & (end > F.col("valid_from")), F.lit("overlap")),
        F.when(F.col("valid_to") <= F.col("valid_from"), F.lit("empty_interval")))
    return (scored.select("account_id", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()).distinct())


def duplicate_keys(master: DataFrame, key: str = "account_id") -> DataFrame:
    """Keys occurring more than once, with row count and distinct value versions."""
    return (master.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*ACCOUNT_VALUES)).alias("distinct_versions"))
        .filter(F.col("row_count") > 1))


def insert_rows(target: DataFrame, rows: DataFrame, defaults: dict) -> DataFrame:
    """Append ``rows`` supplying some columns; the rest take ``defaults`` (else NULL)."""
    fill = {c: (defaults[c] if c in defaults else F.lit(None)).cast(t)
            for c, t in target.dtypes if c not in rows.columns}
    return target.unionByName(rows.withColumns(fill).select(*target.columns))


def new_accounts_from_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Accounts opened in the change log (an INSERT that is not an update) that the
    master lacks, with name and country from their latest INSERT image."""
    ch = distinct_changes(changes)
    opened = ch.filter((F.col("action") == "INSERT") & ~F.col("is_update")).select("account_id").distinct()
    pick = F.max(F.struct("change_seq", *TRACKED)).alias("_p")
    latest = (ch.filter(F.col("action") == "INSERT").join(opened, "account_id", "left_semi")
              .groupBy("account_id").agg(pick)
              .select("account_id", *[F.col(f"_p.{c}").alias(c) for c in TRACKED]))
    return latest.join(master.select("account_id").distinct(), "account_id", "left_anti")


def churn_daily(changes: DataFrame) -> DataFrame:
    """Per change date: inserts, updates, deletes and touch-only updates."""
    ch = distinct_changes(changes)
    per = ch.groupBy("account_id", "change_seq").agg(
        F.min(F.to_date("changed_at")).alias("change_date"),
        F.max("is_update").alias("is_update"),
        F.max(F.col("action") == "INSERT").alias("has_insert"),
        F.max(F.col("action") == "DELETE").alias("has_delete"),
        F.max(F.when(F.col("action") == "INSERT", F.struct(*TRACKED))).alias("new_img"),
        F.max(F.when(F.col("action") == "DELETE", F.struct(*TRACKED))).alias("old_img"))
    touch = (F.col("is_update") & F.col("new_img.customer_name").eqNullSafe(F.col("old_img.customer_name"))
             & F.col("new_img.country").eqNullSafe(F.col("old_img.country")))
    return per.groupBy("change_date").agg(
        F.count_if(F.col("has_insert") & ~F.col("is_update")).alias("inserts"),
        F.count_if(F.col("is_update")).alias("updates"),
        F.count_if(F.col("has_delete") & ~F.col("is_update")).alias("deletes"),
        F.count_if(touch).alias("touch_only_updates"))


def drift(replica: DataFrame, source: DataFrame, key: str = "account_id") -> DataFrame:
    """Keys where the replica and the source disagree, with the kind of drift."""
    r = replica.select(key, *ACCOUNT_VALUES, F.lit(True).alias("_in")).alias("l")
    s = source.select(key, *ACCOUNT_VALUES, F.lit(True).alias("_in")).alias("r")
    j = r.join(s, F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
    kind = (F.when(F.col("r._in").isNull(), "missing_in_source")
            .when(F.col("l._in").isNull(), "missing_in_replica")
            .when(null_safe_differs(ACCOUNT_VALUES), "values_differ"))
    return (j.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key), kind.alias("drift"))
            .filter(F.col("drift").isNotNull()))
