"""Shared derived inputs for a folder of tables: bronze, silver, snapshot and fact.

Each is a written layer (see ``layers``), brought up to date when it is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ntz_lit
from ledgerflow.operators import accounts, bronze, fact, silver
from ledgerflow.plans.layers import grown, materialized, source_files, tasks_for
from ledgerflow.schemas import BRONZE_COLUMNS
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import silver_stream


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_transactions")


def typed_path(spark: SparkSession, folder: str) -> str:
    """Where the typed table lies, with all landed files in it."""
    def take_new(path: str):
        raw_rows = silver_stream.raw_stream(spark, folder)
        spread = tasks_for(spark, source_files(spark, "typed_raw", folder))
        return silver_stream.type_stream(raw_rows, f"{path}/table", f"{path}/checkpoint", spread)
    return f"{grown(spark, 'typed_raw', folder, take_new)}/table"


def typed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row typed, with ``_body_ok`` and ``_bad_fields``; only files landed since the last call are parsed."""
    return spark.read.parquet(typed_path(spark, folder))


def bronze_rows(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Bronze rows: typed records whose body is a JSON object."""
    return typed_raw(spark, folder).filter("_body_ok").select(*BRONZE_COLUMNS, *extra)


def loads_between(typed: DataFrame, after: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """Bronze rows of the loads after one time (all if None) and up to another; other load dates are not read."""
    rows = typed.filter(F.col("load_date") <= F.lit(upto.date())).filter(F.col("_loaded_at") <= ntz_lit(upto))
    if after:
        rows = rows.filter(F.col("load_date") >= F.lit(after.date())).filter(F.col("_loaded_at") > ntz_lit(after))
    return rows.filter("_body_ok").select(*BRONZE_COLUMNS)


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the daily incremental build leaves it after its last run.

    Only loads that are new since the last call are read from the typed table;
    their copies join those of earlier loads, from which silver is written.
    """
    def take_new(path: str):
        bronze_stream = silver_stream.typed_stream(spark, typed_path(spark, folder))
        return silver_stream.stream_upsert(bronze_stream, silver_stream.silver_copies(spark, f"{path}/copies"),
                                           f"{path}/checkpoint", silver.daily_batch())

    def build() -> DataFrame:
        path = grown(spark, "silver_copies", folder, take_new)
        return silver_stream.silver_table(silver_stream.silver_copies(spark, f"{path}/copies"))
    return materialized(spark, "silver", folder, build)


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, "snapshot", folder, lambda: accounts.scd2_replay(
        read_table(spark, folder, "account_master"), read_table(spark, folder, "account_changes")))


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return materialized(spark, "fact", folder, lambda: fact.fact_transactions(
        silver_rows(spark, folder), snapshot_rows(spark, folder)))


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records not typed in full, with reasons, found through the typed layer.

    The typed layer marks the rows; the raw records (with their bodies) are
    then picked by broker position, load time and body digest, so bodies are
    never parsed a second time.
    """
    keys = ["partition_id", "sequence_number", "_loaded_at"]
    marked = (bronze.quarantined_from_typed(typed_raw(spark, folder), [*keys, "_body_digest"])
              .dropDuplicates([*keys, "_body_digest"]))
    hits = raw(spark, folder).join(marked, keys, "inner")
    return hits.filter(F.sha2("body", 256) == F.col("_body_digest")).drop("_body_digest").select(
        *bronze.RAW_COLUMNS, "reasons")
