"""Written layers: typed rows, silver, snapshot, fact and FX tables, built once and read back.

Layers lie under ``spark.checkpoint.dir``. The typed table grows: a stream
types files that were not there before, and no body is parsed twice. The other
layers are written anew when one of the landed tables that they come from gets
new files, and not for files of other tables. Changed code never serves an old
layer.
"""

from __future__ import annotations

import hashlib
import pathlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import file_status, table_path
from ledgerflow.streaming.state import COMPRESSION, complete_folders

#: Bytes a core up to which rows are dealt out; larger tables have enough parts to read, and dealing out their bodies costs more.
SMALL_SHARE = 32 * 2**20

_CODE_DIRS = ("operators", "functions", "plans", "sources", "streaming")


def _code_fingerprint() -> str:
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha256((root / "schemas.py").read_bytes())
    for d in _CODE_DIRS:
        for f in sorted((root / d).glob("*.py")):
            h.update(f.name.encode())
            h.update(f.read_bytes())
    return h.hexdigest()[:16]


CODE_FINGERPRINT = _code_fingerprint()


#: The landed tables that each layer comes from.
SOURCES = {
    "typed_raw": ["raw_transactions"],
    "silver_copies": ["raw_transactions"],
    "silver": ["raw_transactions"],
    "silver_full": ["raw_transactions"],
    "snapshot": ["account_master", "account_changes"],
    "fact": ["raw_transactions", "account_master", "account_changes"],
    "daily_lake": ["raw_transactions", "account_master", "account_changes"],
    "filings": ["raw_transactions"],
    "raw_fx": ["fx_stage_files"],
    "fx_flat": ["fx_stage_files"],
}


def source_files(spark: SparkSession, name: str, folder: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of the files that a layer comes from."""
    return [f for table in SOURCES[name] for f in file_status(spark, table_path(folder, table))
            if not f[0].rsplit("/", 1)[1].startswith(("_", "."))]


def layer_path(spark: SparkSession, name: str, folder: str, grows: bool = False) -> str:
    """Where a layer of these source files lies.

    A layer that grows stays in its place while files are added: only its
    oldest source file counts, so a table that is landed anew starts it again.
    """
    files = source_files(spark, name, folder)
    known = min(files, key=lambda f: (f[2], f[0]), default=None) if grows else files
    key = hashlib.sha256(f"{folder.rstrip('/')}|{CODE_FINGERPRINT}|{known}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ledgerflow/layers/{name}-{key}"


_known: dict[tuple[str, str], DataFrame] = {}


def materialized(spark: SparkSession, name: str, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The layer ``name`` for ``folder``: written on first use, then read back."""
    path = layer_path(spark, name, folder)
    key = (spark.sparkContext.applicationId, path)
    if key not in _known:
        if not complete_folders(spark, path):
            build().write.mode("overwrite").parquet(path, compression=COMPRESSION)
        _known[key] = spark.read.parquet(path)
    return _known[key]


_grown: dict[tuple[str, str], list] = {}


def grown(spark: SparkSession, name: str, folder: str, take_new: Callable[[str], StreamingQuery]) -> str:
    """Path of a layer to which ``take_new`` adds what its source files hold that is new.

    ``take_new`` starts a stream that stops when it has caught up. It runs only
    if files were added since the last call in this session.
    """
    path, files = layer_path(spark, name, folder, grows=True), source_files(spark, name, folder)
    key = (spark.sparkContext.applicationId, path)
    if _grown.get(key) != files:
        take_new(path).awaitTermination()
        _grown[key] = files
    return path


def tasks_for(spark: SparkSession, files: list[tuple[str, int, int]]) -> int | None:
    """How many tasks to deal the rows of a few small files over, or None if the files are enough by themselves.

    CPU-heavy row work (JSON decoding) would otherwise run on a few cores.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if len(files) < cores and sum(f[1] for f in files) < cores * SMALL_SHARE else None
