"""Reading the lake's landed tables from a folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.functions.columns import ntz_lit

DECLARED = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "account_master": schemas.ACCOUNT,
    "account_changes": schemas.ACCOUNT_CHANGES,
    "fx_stage_files": schemas.STAGE_FILES,
    "load_bookmarks": schemas.BOOKMARKS,
    "run_payloads": schemas.RUN_PAYLOADS,
    "landing_files": schemas.LANDING_FILES,
    "fx_backup_rates": schemas.BACKUP_RATES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file at or below ``path``; none if nothing is there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return []
    found, files = [], store.listFiles(where, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns, casting any whose stored type differs."""
    declared = StructType.fromDDL(ddl)
    have = dict(df.dtypes)
    cols = []
    for field in declared.fields:
        if have.get(field.name) == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, with its declared column types when it has some."""
    df = spark.read.parquet(table_path(folder, name))
    ddl = DECLARED.get(name)
    return conform(df, ddl) if ddl else df


def one_row(spark: SparkSession, schema: str, *values) -> DataFrame:
    """A row of literals, for bookkeeping; unlike rows made from Python objects it needs no Python worker."""
    def literal(value) -> Column:
        return ntz_lit(value) if isinstance(value, dt.datetime) else F.lit(value)
    fields = StructType.fromDDL(schema).fields
    return spark.range(1).select(*[literal(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, values, strict=True)])


def materialize(df: DataFrame, name: str, mode: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a fully rebuilt Parquet table.

    ``mode="table"`` overwrites ``path`` and returns the table read back;
    incremental tables are kept by the upsert operators instead.
    """
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if mode == "table":
        if not path:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown mode {mode}")
