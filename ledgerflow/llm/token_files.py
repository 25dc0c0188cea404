"""Token ids in compressed, searchable files.

Documents are encoded, each closed by an end id, and their ids written in
order of doc_id, shard by shard. A shard is one wavelet matrix: for each bit of
the ids, from the highest, a plane with that bit of every token, after which
the tokens with a 0 move ahead of those with a 1. With the number of ones up to
every block of a plane, one file gives the id at any place, the number of times
an id occurs before a place, and the place of its n-th occurrence.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.batches import in_small_batches, raw_texts

MAGIC = b"WVM1"
BLOCK_BITS = 512
#: A shard is closed once it has this many tokens; a document is never split.
TOKENS_PER_SHARD = 2_000_000
#: Ids that a worker process remembers of distinct words, the first ones seen; other words are encoded in each batch anew.
REMEMBERED_IDS = 1_500_000
#: Documents encoded at a time, and words of letters joined to one text.
BATCH_DOCS = 1500
JOINED_WORDS = 50
#: Texts given to the library at once, which holds far more of each than its ids.
TEXTS_ENCODED = 100
#: Bytes of text whose words are hashed at once, up to the next white space.
BYTES_HASHED = 1 << 17

WHITE = re.compile(rb"[ \t-\r]")
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[32, *range(9, 14)]] = False


class WordEncoder:
    """Encodes texts word by word, for tokenizers whose tokens never span white space.

    The tokenizer must ignore the case of A-Z and cut full stops and commas
    from letters before them: words that differ in those are encoded once.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Hashes of the remembered words, how many ids each has, and these ids in the same order.
        self.known, self.sizes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, "<u4")
        content = json.loads(tokenizer_json)
        #: Special tokens in lower case; only words that hold none of them may change their case.
        self.special = [t["content"].encode().lower() for t in content["added_tokens"]]
        suffix = content["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id closes a run of letters.
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.marks = dict(zip((b".", b","), self._ids([b".", b","])))

    def _library_ids(self, texts: list[bytes]) -> Iterator[list[int]]:
        for at in range(0, len(texts), TEXTS_ENCODED):
            part = [t.decode() for t in texts[at:at + TEXTS_ENCODED]]
            yield from (e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))

    def _ids(self, words: list[bytes]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in self._library_ids(words)]

    def _ids_of_letters(self, words: list[bytes]) -> list[bytes]:
        """As ``_ids`` for words of letters only: many are encoded as one text and cut apart behind the closing ids.

        Some letters become a letter and a mark when normalised, and their word
        closes more than once. Words joined with such a word are encoded singly.
        """
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        coded = self._library_ids([b" ".join(g) for g in groups])
        out: list[bytes] = []
        for group, ids in zip(groups, (np.array(ids, dtype="<u4") for ids in coded)):
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            packed = ids.tobytes()
            out += [packed[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(group) else self._ids(group)
        return out

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        lower = [(t or b"").lower() for t in texts]
        # Texts with a special token are encoded by themselves, as such a word keeps its case.
        odd = {i for i, text in enumerate(lower) if any(t in text for t in self.special)}
        data = b"\n".join(b"" if i in odd else text for i, text in enumerate(lower))
        starts, ends, hashes = word_places(data)
        # Remembered words are numbered first, in their order, and new ones behind them.
        which, distinct = pd.factorize(np.concatenate([self.known, hashes]))
        which = which[len(self.known):]
        first = np.empty(len(distinct), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        at = first[len(self.known):]
        words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        coded = self._encode_words(set(words))
        new = [coded[word] for word in words]
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(new), dtype="<u4")])
        sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), np.int64, len(new)) // 4])
        if len(self.ids) < REMEMBERED_IDS:
            self.known, self.sizes, self.ids = distinct, sizes, ids
        # Copy each word's ids to its place.
        copied = sizes[which]
        upto = np.cumsum(copied)
        shift = (np.cumsum(sizes) - sizes)[which] - (upto - copied)
        tokens = ids[np.repeat(shift, copied) + np.arange(len(shift) and upto[-1])].tobytes()
        borders = np.cumsum([0 if i in odd else len(text) for i, text in enumerate(lower)]) + np.arange(len(lower))
        cuts = (4 * np.append(0, upto)[np.searchsorted(starts, borders)]).tolist()
        return [self._ids_of_odd(texts[i]) if i in odd else tokens[a:b] for i, (a, b) in enumerate(zip([0, *cuts], cuts))]

    def _ids_of_odd(self, text: bytes) -> bytes:
        words = [w if any(t in w.lower() for t in self.special) else w.lower() for w in text.split()]
        coded = self._encode_words(set(words))
        return b"".join(coded[w] for w in words)

    def _encode_words(self, fresh: set[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, and of those that they hold before a full stop or comma."""
        marked = [w for w in fresh if w[-1:] in self.marks and w[-2:-1].isalpha()]
        plain = fresh.difference(marked).union(w[:-1] for w in marked)
        letters = [w for w in plain if w.isalpha() or not w.isascii() and w.decode().isalpha()]
        others = list(plain.difference(letters))
        ids = dict(zip(letters, self._ids_of_letters(letters)))
        ids.update(zip(others, self._ids(others)))
        ids.update((w, ids[w[:-1]] + self.marks[w[-1:]]) for w in marked)
        return ids


@functools.cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(count, x, dtype=np.uint64)) for x in (base, pow(base, -1, 2**64)))


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and a 64-bit hash of it.

    The hash adds up the word's bytes, each times a power that depends on its
    place in the word, for all words at once. That two of a million words share
    one has a chance of 1 in 30 million.
    """
    found, at = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    while at < len(data):
        cut = WHITE.search(data, at + BYTES_HASHED)
        upto = cut.start() if cut else len(data)
        part = np.frombuffer(data, np.uint8, upto - at, at)
        edges = np.flatnonzero(np.diff(IN_WORD[part], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers(max(1 << (len(part) - 1).bit_length(), BYTES_HASHED) if len(part) else BYTES_HASHED)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        found.append((starts + at, ends + at, (sums[ends] - sums[starts]) * inverse[starts]))
        at = upto + 1
    return tuple(np.concatenate(c) for c in zip(*found))


@functools.cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads cost more than they give
    return WordEncoder(tokenizer_json)


class WaveletMatrix:
    """Ids of one shard, read from (or written to) one byte string."""

    def __init__(self, data: bytes):
        magic, self.length, self.bits = struct.unpack_from("<4sQI", data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        width = -(-self.length // BLOCK_BITS) * BLOCK_BITS // 8
        at = struct.calcsize("<4sQI")
        self.planes, self.ones = [], []
        for _ in range(self.bits):
            self.planes.append(np.frombuffer(data, np.uint8, width, at))
            at += width
            counts = np.bitwise_count(self.planes[-1]).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(counts)]))

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        out = [struct.pack("<4sQI", MAGIC, len(ids), bits)]
        padding = bytes(-(-len(ids) // BLOCK_BITS) * BLOCK_BITS // 8 - -(-len(ids) // 8))
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = ids & ids.dtype.type(1 << bit) != 0
            out += [np.packbits(ones, bitorder="little").tobytes(), padding]
            zeros, moved = len(ids) - np.count_nonzero(ones), np.empty_like(ids)
            np.compress(~ones, ids, out=moved[:zeros])
            np.compress(ones, ids, out=moved[zeros:])
            ids = moved
        return b"".join(out)

    def _ones_before(self, plane: int, place: int) -> int:
        block = place // BLOCK_BITS
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[plane][start:start + BLOCK_BITS // 8], bitorder="little")
        return int(self.ones[plane][block]) + int(bits[:place % BLOCK_BITS].sum())

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        found = 0
        for plane in range(self.bits):
            ones = self._ones_before(plane, place)
            bit = int(self.planes[plane][place // 8]) >> place % 8 & 1
            place = self.length - int(self.ones[plane][-1]) + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _descend(self, token: int, place: int) -> tuple[int, int]:
        """Where the run of ``token`` begins and ``place`` ends up in the order behind the last plane."""
        first = 0
        for plane in range(self.bits):
            a, b = self._ones_before(plane, first), self._ones_before(plane, place)
            if token >> self.bits - 1 - plane & 1:
                zeros = self.length - int(self.ones[plane][-1])
                first, place = zeros + a, zeros + b
            else:
                first, place = first - a, place - b
        return first, place

    def count(self, token: int, before: int | None = None) -> int:
        """How often an id occurs, in all or before a place."""
        if token >> self.bits:
            return 0
        first, last = self._descend(token, self.length if before is None else before)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """The place of an id's ``nth`` occurrence, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        place = self._descend(token, 0)[0] + nth
        for plane in reversed(range(self.bits)):
            zeros = self.length - int(self.ones[plane][-1])
            one = token >> self.bits - 1 - plane & 1
            place = self._select(plane, place - zeros if one else place, one)
        return place

    def _select(self, plane: int, nth: int, one: int) -> int:
        before = self.ones[plane] if one else np.arange(len(self.ones[plane])) * BLOCK_BITS - self.ones[plane]
        block = int(np.searchsorted(before, nth, side="right")) - 1
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[plane][start:start + BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def all(self) -> np.ndarray:
        """Every id in order: the planes undone from the last to the first."""
        ids = np.zeros(self.length, dtype=np.uint16 if self.bits <= 16 else np.uint32)
        for plane in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").astype(bool)
            zeros = self.length - int(self.ones[plane][-1])
            ids[zeros:] |= ids.dtype.type(1 << self.bits - 1 - plane)
            back = np.empty_like(ids)
            back[~ones], back[ones] = ids[:zeros], ids[zeros:]
            ids = back
        return ids.astype(np.uint32)


def _write_shards(tokenizer_json: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        ids, lengths, parts, held = [], [], [], 0
        numbers = itertools.count(TaskContext.get().partitionId() << 32)  # rising with doc_id
        close = np.array([end_id], dtype="<u4").tobytes()

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(parts), dtype="<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": next(numbers), "tokens": len(tokens), "doc_ids": ids,
                "lengths": np.array(lengths, np.int64).tobytes(), "file": zstandard.compress(WaveletMatrix.build(tokens), 1)}],
                pa.schema([("shard", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.binary()), ("file", pa.binary())]))

        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(raw_texts(batch.column(1)))):
                ids.append(doc_id)
                lengths.append(len(tokens) // 4 + 1)
                parts += tokens, close
                held += lengths[-1]
                if held >= TOKENS_PER_SHARD:
                    yield shard()
                    ids, lengths, parts, held = [], [], [], 0
        if ids:
            yield shard()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Encode documents and write their ids to ``path`` as shards, in ascending doc_id order.

    Takes ``doc_id`` (whole numbers; null first) and ``text``, null as empty;
    other columns are ignored. ``tokenizer_json`` is the content of a tokenizer file
    that ``WordEncoder`` can use. Each row written is one shard: its
    ``file``, a compressed wavelet matrix, and the ids and lengths of its
    documents.
    """
    ordered = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                                            F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write_shards(tokenizer_json, end_id),
                 "shard long, tokens long, doc_ids array<long>, lengths binary, file binary")
     .write.parquet(path))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = WaveletMatrix(zstandard.decompress(row["file"])).all()
            lengths = np.frombuffer(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            for a in range(0, len(lengths), 4096):
                b = min(len(lengths), a + 4096)
                first = ends[a] - lengths[a]
                offsets = np.append(0, ends[a:b] - first).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[first:ends[b - 1]].view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][a:b], pa.int64()),
                     pa.array(row["ahead"] + ends[a:b] - lengths[a:b]), ids], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the shards at ``path``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ahead = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead"))
    return shards.join(ahead, "shard").select("doc_ids", "lengths", "file", "ahead").mapInArrow(
        _read_shards, "doc_id long, start long, ids array<int>")


def _sum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column(2)]
        sizes = batch.column(2).value_lengths().cast(pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes, pa.array(ids, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def with_checksums(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""
    return stored.select("doc_id", "start", "ids").mapInArrow(
        _sum_ids, "doc_id long, start long, n_tokens long, ids_crc32 long")
