"""FX jobs: scheduled file loads, typed and flattened rates, gaps, conversion, bookmarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import next_scheduled_run
from ledgerflow.operators import fx, quality
from ledgerflow.plans.inputs import fact_rows, raw, silver_rows
from ledgerflow.plans.layers import materialized
from ledgerflow.session import new_work_dir
from ledgerflow.sources import bookmarks, stage
from ledgerflow.sources.tables import read_table

FX_SOURCE = "fx_rates_api"
# Times of the freshness check, of the first daily copy and of the bookmark update job.
FRESHNESS_NOW = dt.datetime(2024, 4, 6, 12, 0, 0)
FIRST_COPY = dt.datetime(2024, 1, 2, 6, 0, 0)
BOOKMARK_NOW = dt.datetime(2024, 4, 2, 6, 0, 0)
INGEST_STATUS_AS_OF = dt.datetime(2024, 3, 15, 6, 30, 0)
LISTING_PREFIX = "fx_rates/2024/02/"

# Freshness limits per raw source: (warn after, error after).
FRESHNESS_LIMITS = {
    "raw_transactions_streaming": (dt.timedelta(hours=6), dt.timedelta(hours=24)),
    "raw_fx_rates_batch": (dt.timedelta(days=2), dt.timedelta(days=4)),
}


def stage_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_stage_files")


def raw_fx(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, "raw_fx", folder,
                        lambda: fx.raw_fx_documents(fx.load_schedule(stage_files(spark, folder))))


def bronze_fx(spark: SparkSession, folder: str) -> DataFrame:
    return fx.bronze_fx_rates(raw_fx(spark, folder))


def flat_rates(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, "fx_flat", folder, lambda: fx.flatten_fx_rates(
        fx.rate_candidates(bronze_fx(spark, folder), stage_files(spark, folder))))


def fx_new_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw FX table after every daily 06:00 UTC load of new files."""
    return raw_fx(spark, folder)


def fx_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """FX files a load run took but could not parse; they are not retried."""
    return fx.quarantined_files(fx.load_schedule(stage_files(spark, folder)))


def bronze_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_fx(spark, folder)


def fx_rates_flat(spark: SparkSession, folder: str) -> DataFrame:
    return flat_rates(spark, folder)


def fx_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return fx.rate_gaps(flat_rates(spark, folder))


def fx_refetch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.refetch_conflicts(fx.rate_candidates(bronze_fx(spark, folder), stage_files(spark, folder)))


def fx_converted_volume(spark: SparkSession, folder: str) -> DataFrame:
    return fx.converted_volume(fact_rows(spark, folder), flat_rates(spark, folder))


def euro_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions over the reporting threshold in euros, whatever their currency."""
    return fx.above_threshold(silver_rows(spark, folder), flat_rates(spark, folder))


def fx_stale_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How much euro volume rests on old rates, with the main and the backup provider."""
    return fx.stale_rates(silver_rows(spark, folder), flat_rates(spark, folder),
                          read_table(spark, folder, "fx_backup_rates"))


def bookmarked_copy_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What each daily run copied of every bookmarked source, up to the run that sees the last landed file."""
    files = read_table(spark, folder, "landing_files")
    copies = bookmarks.BookmarkedCopies(spark, new_work_dir(spark, "copies"), read_table(spark, folder, "load_bookmarks"))
    last = files.agg(F.max(next_scheduled_run("modified_at", FIRST_COPY.hour, FIRST_COPY))).first()[0]
    days = (last - FIRST_COPY).days + 1 if last else 0
    copies.run(files, [FIRST_COPY + dt.timedelta(days=i) for i in range(days)])
    return copies.log()


def watermark_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's bookmark is behind its newest landed file."""
    return bookmarks.watermark_lag(read_table(spark, folder, "load_bookmarks"),
                                   read_table(spark, folder, "landing_files"))


def stage_listing(spark: SparkSession, folder: str, prefix: str = LISTING_PREFIX) -> DataFrame:
    """Staged files under a path prefix; only the listing columns are read."""
    return stage.filter_prefix(stage_files(spark, folder).select("file_path", "size_bytes", "modified_at"),
                               prefix)


def fx_ingest_status(spark: SparkSession, folder: str, as_of: dt.datetime = INGEST_STATUS_AS_OF) -> DataFrame:
    """Staged, loaded and pending FX files at ``as_of``, and the last load run."""
    files = stage_files(spark, folder).select("file_path", "modified_at")
    return fx.ingest_status(files, fx.load_schedule(files), as_of)


def source_freshness(spark: SparkSession, folder: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Pass, warn or error per raw source from the age of its newest load."""
    parts = [quality.source_freshness(df, name, *FRESHNESS_LIMITS[name], now)
             for name, df in (("raw_transactions_streaming", raw(spark, folder)),
                              ("raw_fx_rates_batch", raw_fx(spark, folder)))]
    return parts[0].unionByName(parts[1])


def bookmark_advance(spark: SparkSession, folder: str, name: str = FX_SOURCE,
                     now: dt.datetime = BOOKMARK_NOW) -> DataFrame:
    """The bookmark table after recording the newest staged file time for ``name``."""
    top = stage_files(spark, folder).agg(F.max("modified_at")).first()[0]
    control = read_table(spark, folder, "load_bookmarks")
    if top is None:  # nothing staged: the bookmark stays as it is
        return control
    value = top.strftime("%Y-%m-%dT%H:%M:%SZ")
    return bookmarks.advance_watermark(control, name, value, now)


def fx_bookmark_extract(spark: SparkSession, folder: str, name: str = FX_SOURCE) -> DataFrame:
    """Copy FX files newer than the bookmark, then advance the bookmark.

    The copy and the new bookmark are written under a fresh work folder; the
    returned DataFrame lists the copied files.
    """
    work = new_work_dir(spark, "fx_extract")
    control = read_table(spark, folder, "load_bookmarks")
    files = stage_files(spark, folder)
    new = bookmarks.extract_since(files, control, name)
    copied = f"{work}/copied"
    moved = bookmarks.copy_then_advance(
        new, control, name, copy=lambda df: df.write.mode("overwrite").parquet(copied),
        save_control=lambda df: df.write.mode("overwrite").parquet(f"{work}/bookmarks"), now=BOOKMARK_NOW)
    return (spark.read.parquet(copied) if moved else new).select("file_path", "size_bytes", "modified_at")
