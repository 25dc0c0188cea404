"""Removal of passages that an earlier document already has.

Every run of ``window`` words is compared across documents. Neighbouring
windows mostly share their minimiser, the least hash among their runs of
``SEED_WORDS`` words, and travel together as one packed string to the
minimiser's bucket. There the windows are cut out again and sorted, so equal
ones meet, and each learns the least document that starts it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import (in_small_batches, mixed, raw_texts, sequence_hashes, sorted_groups,
                                    text_stretches, word_hashes)

SEED_WORDS = 4
#: Buckets for each shuffle partition: their size then follows from the session's partitions.
BUCKETS_PER_PARTITION = 4
#: Words whose strings are packed together, and words that are cut and hashed at a time before.
PACK_WORDS = 2_000_000
WORDS_AT_ONCE = 100_000


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the (first) least value in each run of ``width`` values."""
    count = len(values) - width + 1
    best, at = values[:count].copy(), np.arange(count)
    for i in range(1, width):
        here = values[i:i + count]
        less = here < best
        best[less] = here[less]
        at[less] = np.flatnonzero(less) + i
    return at


def super_runs(hashes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser hash of each run of windows that share a minimiser.

    ``hashes`` are the words of several documents and ``ends`` where each
    document ends; no run leaves its document.
    """
    nothing = np.empty(0, dtype=np.int64)
    if len(hashes) < window:
        return nothing, nothing, nothing.astype(np.uint64)
    seed = min(SEED_WORDS, window)
    seeds = mixed(sequence_hashes(hashes, seed, 0xD6E8FEB86659FD93))
    at = _least_positions(seeds, window - seed + 1)
    starts = np.arange(len(at))
    document = np.searchsorted(ends, starts, side="right")
    inside = starts + window <= ends[document]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (document[1:] != document[:-1])
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    kept = inside[first]
    return first[kept], count[kept], seeds[at[first[kept]]]


def _squeezed(numbers: np.ndarray) -> bytes:
    """Rising numbers as compressed steps."""
    return zstandard.compress(np.diff(numbers.astype(np.int64), prepend=0).tobytes(), 1)


def _expanded(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), dtype=np.int64))


def _runs(ids: np.ndarray, words: list[list[bytes]], window: int, buckets: int) -> tuple[bytes, np.ndarray]:
    """The words of some documents, joined, and a column for each run of windows that share a minimiser.

    Its rows: bucket, where its words start and end in the joined ones, number of windows, document, first word there.
    """
    flat = [w for text in words for w in text]
    ends = np.cumsum([len(text) for text in words])
    first, count, seed = super_runs(word_hashes(flat), ends, window)
    document = np.searchsorted(ends, first, side="right")
    offset = np.cumsum([0, *(len(w) + 1 for w in flat)])
    return b" ".join(flat), np.stack([
        (seed % np.uint64(buckets)).astype(np.int64), offset[first], offset[first + count + window - 1] - 1, count,
        ids[document], first - np.append(0, ends)[document]])


def _pack(window: int, buckets: int):
    def fragments(texts: list[bytes], runs: list[np.ndarray]) -> Iterator[dict]:
        ahead = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for r, start in zip(runs, ahead.tolist()):
            r[1:3] += start
        joined, every = b" ".join(texts), np.concatenate(runs, axis=1)
        order = np.argsort(every[0], kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(every[0][order])) + 1).tolist(), len(order)]
        press = zstandard.ZstdCompressor(level=1)
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            bucket, left, right, count, owner, position = every[:, order[a:b]]
            known: dict[bytes, int] = {}
            which = [known.setdefault(joined[i:j], len(known)) for i, j in zip(left.tolist(), right.tolist())]
            windows = np.zeros(len(known), dtype=np.int64)
            windows[which] = count
            yield {"bucket": int(bucket[0]), "strings": press.compress(b" ".join(known)),
                   "windows": _squeezed(windows), "which": _squeezed(np.array(which)),
                   "owner": _squeezed(owner), "position": _squeezed(position)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("windows", pa.binary()),
                            ("which", pa.binary()), ("owner", pa.binary()), ("position", pa.binary())])
        texts, runs, held = [], [], 0
        for rows, _, words in text_stretches(batches, 1, WORDS_AT_ONCE):
            text, found = _runs(rows.column(0).to_numpy(), words, window, buckets)
            if not found.size:
                continue
            texts.append(text)
            runs.append(found)
            held += sum(map(len, words))
            if held >= PACK_WORDS:
                yield pa.RecordBatch.from_pylist(list(fragments(texts, runs)), schema)
                texts, runs, held = [], [], 0
        if texts:
            yield pa.RecordBatch.from_pylist(list(fragments(texts, runs)), schema)
    return pack


def _first_owners(hashes: np.ndarray, start: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For the windows at ``start``: the least ``owner`` among equal ones, found by sorting their 128-bit hashes."""
    one = sequence_hashes(hashes, window, 0x9E3779B97F4A7C15)[start]
    two = sequence_hashes(mixed(hashes), window, 0xC2B2AE3D27D4EB4F)[start]
    order = np.argsort(one)
    one, two = one[order], two[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    groups = np.flatnonzero(new)
    least = np.empty(len(order), dtype=np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    return least


def _find_repeats(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for rows in sorted_groups(batches, 1):
            def numbers(name: str) -> list[np.ndarray]:
                return [_expanded(x) for x in rows.column(name).to_pylist()]
            words = [w for x in rows.column("strings").to_pylist() for w in expand.decompress(x).split(b" ")]
            hashes = word_hashes(words)
            del words
            parts = numbers("windows")
            windows = np.concatenate(parts)
            shift = np.cumsum([0, *map(len, parts)])
            which = np.concatenate([w + s for w, s in zip(numbers("which"), shift)])
            owner, position = np.concatenate(numbers("owner")), np.concatenate(numbers("position"))
            lowest = np.full(len(windows), np.iinfo(np.int64).max)
            np.minimum.at(lowest, which, owner)
            highest = np.full(len(windows), np.iinfo(np.int64).min)
            np.maximum.at(highest, which, owner)

            ahead = np.cumsum(windows) - windows  # windows of the strings before each
            string = np.repeat(np.arange(len(windows)), windows)
            inner = np.arange(len(string)) - ahead[string]
            least = _first_owners(hashes, (ahead + np.arange(len(windows)) * (window - 1))[string] + inner,
                                  lowest[string], window)
            suspect = np.zeros(len(windows), dtype=bool)
            suspect[string[least < highest[string]]] = True
            for chosen in np.array_split(np.flatnonzero(suspect[which]), 1 + len(which) // 1_000_000):
                if not len(chosen):
                    continue
                size = windows[which[chosen]]
                row = np.repeat(chosen, size)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                gone = least[ahead[which[row]] + inside] < owner[row]
                row, inside = row[gone], inside[gone]
                if not len(row):
                    continue
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (inside[1:] != inside[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(row)) - 1
                begin = position[row[first]] + inside[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[row[first]]), pa.array(begin.astype(np.int32)),
                     pa.array((position[row[last]] + inside[last] + window).astype(np.int32))],
                    ["doc_id", "begin", "end"])
    return find


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``begin``, ``end``: words that lie in a window which also starts in a smaller document.

    Spans of a document can touch or overlap. A string that many documents
    share is packed once for each batch of documents, with their ids.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = in_small_batches(docs).filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        _pack(window, buckets),
        "bucket long, strings binary, windows binary, which binary, owner binary, position binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _find_repeats(window), "doc_id long, begin int, end int")


def _cut(carry: Sequence[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(raw_texts(batch.column(1)), batch.column(2).to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                if spans:
                    gone = np.zeros(len(words) + 1, dtype=np.int32)
                    np.add.at(gone, [s["begin"] for s in spans], 1)
                    np.add.at(gone, [s["end"] for s in spans], -1)
                    left = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                else:
                    left = words
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), *batch.columns[3:]],
                ["doc_id", "n_words", "n_removed", "kept_text", *carry])
    return cut


def remove_repeats(docs: DataFrame, window: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """Remove the words of passages that a document with a smaller id has.

    Takes ``doc_id`` (whole numbers, unique) and ``text``; other columns are
    ignored. Windows are judged on the texts as given. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one
    space, and the columns named in ``carry`` as they were. Null texts have no
    words; texts shorter than the window and documents without an id lose none.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        *[F.col(c).alias(f"carried_{c}") for c in carry])
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return texts.join(spans, "doc_id", "left").select(
        "doc_id", "text", "spans", *[f"carried_{c}" for c in carry]).mapInArrow(
        _cut(carry), "doc_id long, n_words long, n_removed long, kept_text string" + carried)
