"""Helpers shared by the operators: words, hashes, sorted groups and written steps."""

from __future__ import annotations

import functools
import pathlib
import shutil
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table

#: A word: a run of anything but space, tab, line breaks, vertical tab and form feed.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a table that Python workers get at a time, unless the session has a size of its own.
BATCH_BYTES = 4 << 20


@functools.cache
def _shipped(context: SparkContext) -> None:
    root = pathlib.Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{root.name}", "zip", root.parent, root.name)
    context.addPyFile(archive)


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder, once the executors have this package, whose functions they run."""
    _shipped(spark.sparkContext)
    return read_table(spark, folder, name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    Later steps then start from the written table, so a lost executor costs
    only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same table, whose session from now on hands few bytes at a time to Python workers.

    An executor holds every batch several times: in Spark's buffers and in the
    worker, for each of its cores. Of long texts, the usual number of rows is
    too much.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(size, None) is None:
        df.sparkSession.conf.set(size, BATCH_BYTES)
    return df


def raw_texts(column: pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word; the same in every process."""
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    return pd.util.hash_array(cells, categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def sequence_hashes(h: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, from the items' hashes."""
    if len(h) < length:
        return np.empty(0, dtype=np.uint64)
    count = len(h) - length + 1
    total = h[:count].copy()
    for i in range(1, length):
        total *= np.uint64(base)
        total += h[i:i + count]
    return total


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of each key, given batches sorted by their first ``keys`` (whole-number) columns."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def text_stretches(batches: Iterable[pa.RecordBatch], column: int,
                   most_words: int) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[list[bytes]]]]:
    """Consecutive rows with their texts and words, about ``most_words`` at a time; a longer text stands alone.

    Null texts count as empty.
    """
    for batch in batches:
        start, held, texts, words = 0, 0, [], []
        for row, text in enumerate(raw_texts(batch.column(column))):
            found = (text or b"").split()
            if texts and held + len(found) > most_words:
                yield batch.slice(start, row - start), texts, words
                start, held, texts, words = row, 0, [], []
            texts.append(text or b"")
            words.append(found)
            held += len(found)
        if texts:
            yield batch.slice(start), texts, words


def word_codes(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A whole number for each word of some texts, equal for equal words, and where each text ends."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    cells = np.empty(ends[-1] if len(ends) else 0, dtype=object)
    cells[:] = [w for text in words for w in text]
    return pd.factorize(cells)[0].astype(np.int64), ends


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A whole number below their count for each pair of whole numbers, equal for equal pairs."""
    if not len(left):
        return np.empty(0, dtype=np.int64)
    return pd.factorize(left * (int(right.max()) + 1) + right)[0].astype(np.int64)
