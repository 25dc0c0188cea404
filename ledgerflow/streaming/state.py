"""Tables that runs and micro-batches add to, on plain Parquet.

Every batch writes a folder of its own, and readers merge the folders, so a
batch costs what it holds and not what the table holds. A folder counts once
Spark has marked it complete. A batch that is repeated after a crash overwrites
its own folder, so it never applies twice. Now and then the folders so far are
written as one, which keeps reads short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: How kept tables are compressed: much smaller than Spark's default, at little more CPU time.
COMPRESSION = "zstd"


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob whose write has finished, by name."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString().rsplit("/", 1)[0] for status in store.globStatus(where) or [])


class BatchTable:
    """A table in numbered batches, whose rows ``merge`` combines.

    ``merge`` takes rows of any batches and returns rows of the same columns;
    merging merged rows again must not change the result (as for the latest row
    of each key, or for sums).
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], compact_after: int = 24):
        self.spark, self.root, self.merge, self.compact_after = spark, root.rstrip("/"), merge, compact_after
        self._schema: StructType | None = None

    def _folders(self, before: int | None) -> list[str]:
        """The newest merged folder and the batches after it."""
        found = [(*f.rsplit("/", 1)[1].split("-"), f) for f in complete_folders(self.spark, f"{self.root}/*-*")]
        ready = [(int(n), kind, f) for kind, n, f in found if before is None or int(n) < before]
        upto, _, merged = max((r for r in ready if r[1] == "merged"), default=(-1, "", None))
        return [*([merged] if merged else []), *[f for n, kind, f in ready if kind == "batch" and n > upto]]

    def _path(self, batch: int) -> str:
        return f"{self.root}/batch-{batch:012d}"

    def batch(self, batch: int) -> DataFrame:
        """The rows of one batch as written."""
        return self._read([self._path(batch)])

    def has(self, batch: int) -> bool:
        """Whether a batch is complete."""
        return bool(complete_folders(self.spark, self._path(batch)))

    def last(self) -> int | None:
        """The number of the newest complete batch."""
        found = complete_folders(self.spark, f"{self.root}/batch-*")
        return int(found[-1].rsplit("-", 1)[1]) if found else None

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write one batch, or write it again with the same rows."""
        rows.write.mode("overwrite").parquet(self._path(batch), compression=COMPRESSION)
        self._schema = rows.schema
        if len(self._folders(batch + 1)) > self.compact_after:
            self.read(batch + 1).write.mode("overwrite").parquet(f"{self.root}/merged-{batch:012d}", compression=COMPRESSION)

    def read(self, before: int | None = None, keys: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame | None:
        """The merged rows of all batches, or of those before one; None when there is none.

        With ``keys`` only rows that have one of these keys are merged, which
        saves dealing out the whole table for a few of them. With ``columns``
        only these are read; they must be enough for ``merge``.
        """
        folders = self._folders(before)
        if not folders:
            return None
        rows = self._read(folders)
        rows = rows.select(*columns) if columns else rows
        return self.merge(rows if keys is None else rows.join(keys, keys.columns, "left_semi"))

    def _read(self, folders: list[str]) -> DataFrame:
        # The files tell their columns, but finding out takes a job each time.
        if self._schema is None:
            self._schema = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._schema).parquet(*folders)
