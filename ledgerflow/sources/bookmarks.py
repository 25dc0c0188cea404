"""Load bookmarks: the last loaded value per source, advanced only after success.

A bookmark is text (ISO time with ``Z`` or an offset, date and time, or a
plain date); it is parsed to a UTC time before comparing. The bookmark row is
written only after the data it records, so a failed copy leaves it untouched
and a retry copies the same files again.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import now_utc, ntz_lit, parse_bookmark_time, seconds_between
from ledgerflow.streaming.state import BatchTable


def iso_text(ts: str) -> Column:
    """A UTC time as bookmark text, with its fraction of a second if it has one."""
    return F.concat(F.translate(F.col(ts).cast("string"), " ", "T"), F.lit("Z"))


def bookmark_time(control: DataFrame, name: str) -> DataFrame:
    """One row (or none) with the named source's bookmark as a UTC time ``mark``."""
    return (control.filter(F.col("source_name") == name)
            .select(parse_bookmark_time("last_loaded_value").alias("mark")))


def extract_since(source: DataFrame, control: DataFrame, name: str, cursor: str = "modified_at") -> DataFrame:
    """Rows of ``source`` strictly newer than the named bookmark; none when it has no row.

    The bookmark is a single row, so the join is a broadcast of one value.
    """
    mark = bookmark_time(control, name)
    return source.join(F.broadcast(mark), F.col(cursor) > F.col("mark"), "inner").drop("mark")


def advance_watermark(control: DataFrame, name: str, value, now: dt.datetime | None = None,
                      status: str = "SUCCESS") -> DataFrame:
    """The control table with the named row set to ``value``, ``now`` and ``status``.

    Other rows are unchanged; an unknown name changes nothing. The value is
    stored even when older than the current one.
    """
    hit = F.col("source_name") == F.lit(name)
    now_col = ntz_lit(now) if now else now_utc()
    value_col = value if not isinstance(value, str) else F.lit(value)
    return control.withColumns({
        "last_loaded_value": F.when(hit, value_col).otherwise(F.col("last_loaded_value")),
        "last_updated_at": F.when(hit, now_col).otherwise(F.col("last_updated_at")),
        "last_run_status": F.when(hit, F.lit(status)).otherwise(F.col("last_run_status")),
    })


def copy_then_advance(new_files: DataFrame, control: DataFrame, name: str,
                      copy: Callable[[DataFrame], None], save_control: Callable[[DataFrame], None],
                      now: dt.datetime | None = None) -> bool:
    """Copy ``new_files``, then store the greatest copied ``modified_at`` as the bookmark.

    Returns whether the bookmark moved. If ``copy`` raises, the control table
    is not written. With no new files nothing is written.
    """
    top = new_files.agg(F.max("modified_at")).first()[0]
    if top is None:
        return False
    copy(new_files)
    value = top.isoformat() + "Z"
    save_control(advance_watermark(control, name, value, now))
    return True


COPY_LOG = ("run_at timestamp_ntz, source_name string, copied_files bigint, copied_bytes bigint, "
            "bookmark_before timestamp_ntz, bookmark_after timestamp_ntz")


def _latest_bookmark(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("source_name").agg(F.max_by(F.struct(*rows.columns), "last_updated_at").alias("b"))
    return best.select("b.*")


class BookmarkedCopies:
    """Incremental copies of all bookmarked sources, with the bookmarks that they move.

    A run copies the files that are newer than their source's bookmark, logs
    what it copied for each source, and moves the bookmarks last. A failed copy
    leaves them alone, and its repetition replaces whatever it had copied.
    """

    def __init__(self, spark: SparkSession, root: str, control: DataFrame):
        """``control`` holds the bookmarks to start from; those of later runs are kept under ``root``."""
        self.spark, self.root, self.first = spark, root.rstrip("/"), control
        self.copies = BatchTable(spark, f"{self.root}/copies", lambda rows: rows)
        self.moved = BatchTable(spark, f"{self.root}/bookmarks", _latest_bookmark)
        self.logged = BatchTable(spark, f"{self.root}/log", lambda rows: rows)

    def bookmarks(self, before: int | None = None) -> DataFrame:
        """The bookmark of every source."""
        moved = self.moved.read(before)
        if moved is None:
            return self.first
        return self.first.join(moved, "source_name", "left_anti").unionByName(moved)

    def log(self) -> DataFrame:
        """One row per run and source with copied files."""
        rows = self.logged.read()
        return self.spark.createDataFrame([], COPY_LOG) if rows is None else rows

    def run(self, files: DataFrame, runs: list[dt.datetime], save: Callable[[DataFrame], None] | None = None) -> None:
        """Copy what is new up to the last of these run times.

        Several times are several runs, caught up in one pass: each file goes to
        the first of them that sees it. ``save`` may do more with the copied
        files (``run_at`` and their own columns); if it raises, no bookmark moves.
        A run that is done copies nothing when it is repeated.
        """
        number = calendar.timegm(max(runs).timetuple()) if runs else 0
        if not runs or self.moved.has(number):
            return
        control = self.bookmarks(number)
        marks = control.select("source_name", parse_bookmark_time("last_loaded_value").alias("mark"))
        times = F.array(*[ntz_lit(t) for t in sorted(runs)])
        run_at = F.array_min(F.filter(times, lambda t: t >= F.col("modified_at")))
        new = (files.join(marks, "source_name").filter(F.col("modified_at") > F.col("mark"))
               .withColumn("run_at", run_at).filter("run_at is not null").drop("mark"))
        self.copies.append(new, number)
        copied = self.copies.batch(number)
        if save:
            save(copied)
        # A source's runs follow each other: one starts from the newest file that those before it copied.
        earlier = Window.partitionBy("source_name").orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
        by_run = copied.groupBy("run_at", "source_name").agg(
            F.count("*").alias("copied_files"), F.sum("size_bytes").alias("copied_bytes"), F.max("modified_at").alias("bookmark_after"))
        log = by_run.withColumn("copied_before", F.max("bookmark_after").over(earlier)).join(marks, "source_name").select(
            "run_at", "source_name", "copied_files", "copied_bytes", F.coalesce("copied_before", "mark").alias("bookmark_before"),
            "bookmark_after")
        self.logged.append(log, number)
        moved = self.logged.batch(number).groupBy("source_name").agg(
            F.max("bookmark_after").alias("top"), F.max("run_at").alias("last_updated_at"))
        self.moved.append(moved.select("source_name", iso_text("top").alias("last_loaded_value"), "last_updated_at",
                                       F.lit("SUCCESS").alias("last_run_status")), number)


def watermark_lag(control: DataFrame, files: DataFrame) -> DataFrame:
    """Per bookmarked source: how far its bookmark is behind the newest staged file, and the files after it.

    An unreadable bookmark gives no lag and no count of pending files; files
    of sources without a bookmark are ignored.
    """
    marks = control.select("source_name", "last_run_status",
                           parse_bookmark_time("last_loaded_value").alias("bookmark_at"))
    staged = (files.join(marks.select("source_name", "bookmark_at"), "source_name").groupBy("source_name")
              .agg(F.max("modified_at").alias("newest_file_at"),
                   F.count_if(F.col("modified_at") > F.col("bookmark_at")).alias("pending")))
    lag = F.floor(seconds_between("newest_file_at", "bookmark_at")).cast("long")
    pending = F.when(F.col("bookmark_at").isNotNull(), F.coalesce("pending", F.lit(0)))
    return marks.join(staged, "source_name", "left").select(
        "source_name", "last_run_status", "bookmark_at", "newest_file_at", lag.alias("lag_seconds"),
        pending.alias("pending_files"))
