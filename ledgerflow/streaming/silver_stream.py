"""Transactions typed once as they land, and silver kept current from them.

One stream parses the raw bodies and writes the typed table; every other job
reads that table, as a stream or whole. The silver stream appends the copies
that a micro-batch holds as they are. The latest of each transaction and load
is picked when silver is read, so copies are dealt out once, and neither the way loads are cut into micro-batches
nor a restart changes the result, and a micro-batch costs what it holds. The
result equals the incremental build run once after every load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.bronze import RAW_COLUMNS, type_transactions
from ledgerflow.operators.silver import batch_copies, merge_copies, silver_from_copies
from ledgerflow.schemas import BRONZE_COLUMNS, RAW_TRANSACTIONS
from ledgerflow.streaming.state import COMPRESSION, BatchTable

#: Bytes kept of a record's SHA-256: enough that no two of any number of records share them.
DIGEST_BYTES = 16


def raw_stream(spark: SparkSession, folder: str, file_glob: str = "raw_transactions.parquet*",
               max_files: int | None = None) -> DataFrame:
    """Raw capture records in ``folder`` read as a stream.

    ``file_glob`` names files, or tables that are directories of files.
    """
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their typed fields, and a digest of the whole record in its place.

    Records not typed in full also keep a digest of their body, by which they are found again.
    """
    typed = type_transactions(raw, ("channel",)).withColumn("_body_digest", F.sha2("body", 256))
    record = F.concat_ws("|", *[F.col(c).cast("string") for c in RAW_COLUMNS if c != "body"], "_body_digest")
    in_full = F.col("_body_ok") & (F.size("_bad_fields") == 0)
    typed = typed.withColumn("_record_digest", F.substring(F.unhex(F.sha2(record, 256)), 1, DIGEST_BYTES))
    typed = typed.withColumn("_body_digest", F.when(~in_full, F.col("_body_digest")))
    return typed.drop("body", "offset", "enqueued_time_utc", "capture_file").withColumn("load_date", F.to_date("_loaded_at"))


def type_stream(raw: DataFrame, path: str, checkpoint: str, spread: int | None = None, available_now: bool = True,
                interval: str = "5 minutes") -> StreamingQuery:
    """Start the stream that types new raw files once and adds them to the table at ``path``.

    The table is partitioned by load date, so a job that wants new loads reads
    only these. ``spread`` deals rows of a few small files over so many tasks.
    """
    if spread:
        raw = raw.repartition(spread, F.to_date("_loaded_at"))
    writer = (typed_rows(raw).writeStream.format("parquet").partitionBy("load_date")
              .option("compression", COMPRESSION).option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def typed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The typed table read as a stream: bronze rows, each body long since parsed."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).filter("_body_ok").select(*BRONZE_COLUMNS)


def silver_copies(spark: SparkSession, root: str) -> BatchTable:
    """The table behind streamed silver, which gives the latest copy of each transaction in each load."""
    return BatchTable(spark, root, merge_copies)


def stream_upsert(bronze_stream: DataFrame, table: BatchTable, checkpoint: str, batch_col: Column | None = None,
                  available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Start the stream that keeps silver current from typed transactions.

    ``batch_col`` says which rows count as one delivery when the latest copy
    is picked: each load by default.
    """
    batch_col = F.col("_loaded_at") if batch_col is None else batch_col

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_copies(batch, batch_col), batch_id)

    writer = bronze_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def silver_table(table: BatchTable) -> DataFrame:
    """Silver as it stands."""
    return silver_from_copies(table.read())
