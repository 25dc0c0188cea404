"""Keeping the account replica current from the change log as a stream.

The replica starts from a full load of the master. Each micro-batch of change
rows appends its INSERT images (DELETEs are ignored), and reading the replica
takes each account's image with the greatest ``change_seq``. Replaying or
reordering batches cannot roll an account back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.accounts import ACCOUNT_VALUES, initial_replica
from ledgerflow.schemas import ACCOUNT_CHANGES, ACCOUNT_COLUMNS
from ledgerflow.streaming.state import BatchTable

#: Micro-batches are numbered from 0; the full load comes before them.
_FULL_LOAD, _FIRST_CHANGE = 0, 1


def latest_images(rows: DataFrame) -> DataFrame:
    """For each account the image with the greatest change number."""
    pick = F.max(F.struct(F.col("_seq"), *ACCOUNT_VALUES)).alias("_p")
    return (rows.groupBy("account_id").agg(pick)
            .select(F.col("_p._seq").alias("_seq"), "account_id", *[F.col(f"_p.{c}").alias(c) for c in ACCOUNT_VALUES]))


def start_replica(spark: SparkSession, master: DataFrame, root: str) -> BatchTable:
    """Open the replica; the first time it is loaded in full from the master."""
    table = BatchTable(spark, root, latest_images)
    if table.read() is None:
        table.append(initial_replica(master).select(F.lit(None).cast("bigint").alias("_seq"), *ACCOUNT_COLUMNS), _FULL_LOAD)
    return table


def consume_changes(changes_stream: DataFrame, table: BatchTable, checkpoint: str, available_now: bool = True,
                    interval: str = "5 minutes") -> StreamingQuery:
    """Start the stream that merges change rows into the replica; a run without new changes writes nothing."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        images = batch.filter("action = 'INSERT'").select(F.col("change_seq").alias("_seq"), *ACCOUNT_COLUMNS)
        table.append(latest_images(images), _FIRST_CHANGE + batch_id)

    writer = changes_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def change_log_stream(spark: SparkSession, folder: str, file_glob: str = "account_changes.parquet*") -> DataFrame:
    """The change log in ``folder``, one file or a directory of them, read as a stream."""
    return spark.readStream.schema(ACCOUNT_CHANGES).parquet(f"{folder.rstrip('/')}/{file_glob}")


def replica_table(table: BatchTable) -> DataFrame:
    return table.read().select(*ACCOUNT_COLUMNS)
