"""File stages: listing a landing folder and loading each new file once.

A stage is a folder of landed files. Listing reads only file metadata.
Loading new files uses a file stream with ``availableNow`` and a checkpoint,
so every file is taken exactly once across runs and restarts; a forced reload
appends the whole folder again.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import stamp_time, utc_wall_clock
from ledgerflow.operators.fx import quarantined_files, raw_fx_documents, split_documents
from ledgerflow.streaming.state import BatchTable

STAGE_LISTING = "file_path string, size_bytes bigint, modified_at timestamp_ntz"


def list_stage(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` (recursively) with size and modification time; contents unread."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"),
                                    utc_wall_clock("modificationTime").alias("modified_at"))


def filter_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Listed files whose path starts with ``prefix`` (case-sensitive)."""
    return listing.filter(F.col("file_path").startswith(prefix)).select("file_path", "size_bytes", "modified_at")


def _text_files(reader, path: str) -> DataFrame:
    return (reader.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_size").alias("size_bytes"),
                    utc_wall_clock(F.col("_metadata.file_modification_time")).alias("modified_at"),
                    F.col("value").alias("content")))


def land_raw(df: DataFrame, target: str, loaded_at: dt.datetime | None = None) -> None:
    """Append rows to a raw table, stamped with their load time."""
    df.withColumn("_loaded_at", stamp_time(loaded_at)).write.mode("append").parquet(target)


class LoadedFiles:
    """The raw FX table under ``root``, with a quarantine beside it, loaded from a folder of files.

    Every load writes batches named by number. A batch that is repeated after a
    crash overwrites itself, so its files count once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.documents_table, self.quarantine_table, self.reloads = (
            BatchTable(spark, f"{self.root}/{t}", lambda rows: rows) for t in ("documents", "quarantine", "reloads"))

    def documents(self) -> DataFrame | None:
        """One row per loaded document, with the load time of its file; forced reloads come on top."""
        tables = [t for t in (self.documents_table.read(), self.reloads.read()) if t is not None]
        return functools.reduce(DataFrame.unionByName, tables) if tables else None

    def quarantine(self) -> DataFrame | None:
        """Files that could not be parsed, with their text; they are not tried again."""
        return self.quarantine_table.read()

    def load(self, stage: str, now: dt.datetime | None = None) -> None:
        """Load the files that no earlier load took; each load stamps its rows with one time."""
        def write(files: DataFrame, batch_id: int) -> None:
            stamped = files.withColumn("_loaded_at", stamp_time(now))
            self.quarantine_table.append(quarantined_files(stamped, "content"), batch_id)
            self.documents_table.append(raw_fx_documents(stamped), batch_id)

        query = (_text_files(self.spark.readStream, stage).writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def reload(self, stage: str, number: int, now: dt.datetime | None = None) -> None:
        """Append all files again, as forced reload ``number``; repeating a number replaces that reload."""
        self.reloads.append(raw_fx_documents(_text_files(self.spark.read, stage).withColumn("_loaded_at", stamp_time(now))), number)


def read_json_stage(spark: SparkSession, path: str) -> DataFrame:
    """JSON documents under ``path``: one row per document with ``raw_data`` as a variant.

    A file holding a JSON array gives one row per element, a single value one
    row, and JSON lines one row per line; files that do not parse give none.
    """
    docs = split_documents(_text_files(spark.read, path)).filter("_parsed")
    return docs.select("file_path", "doc_index", F.col("_doc").alias("raw_data"))
