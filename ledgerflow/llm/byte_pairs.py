"""Byte-pair encoding that computes the encodings of shared prefixes once.

The encoding of a word's prefix ends in one token, and what is before that
token is the encoding of a shorter prefix. So the last token of every prefix
says it all. The distinct words of a batch form a trie, whose paths are walked
depth first: each step finds the last token of one more prefix from those
above it, for all words below.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_small_batches

#: How byte-level vocabularies of this kind cut a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Documents encoded or decoded at a time.
BATCH_DOCS = 50
SPACES = regex.compile(r"\s\s|^\s|\s$")
#: Distinct runs of text whose ids a worker process remembers, the first ones seen; others are encoded in each batch anew.
REMEMBERED_RUNS = 300_000
#: Steps and pairs of tokens that it remembers before it starts anew.
REMEMBERED_STEPS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: Stands before a word in place of a token.
START = -1


class Step(NamedTuple):
    """The end of a prefix, the steps that one more byte leads to, and its last tokens, longest first.

    A token comes with its length and with what is known of the tokens before it.
    """

    tail: bytes
    after: dict[int, Step]
    tokens: list[tuple[int, int, dict[int, bool]]]


class BytePairs:
    """A byte-level vocabulary with its merges, from the content of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        loaded = json.loads(tokenizer_json)
        letters = byte_letters()
        names = loaded["model"]["vocab"]
        special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in name) for name, i in names.items() if name not in special}
        self.ids = {b: i for i, b in self.bytes_of.items()}
        self.beginnings = {token[:i] for token in self.ids for i in range(len(token) + 1)}
        self.packed = {i: struct.pack("<i", i) for i in self.bytes_of}
        self.steps: dict[bytes, Step] = {}
        #: For each token, whether it stays apart from the tokens seen before it.
        self.fits: dict[int, dict[int, bool]] = {}
        self.remembered = 0
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(loaded["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[names[left], names[right]] = rank
            self.made_of.setdefault(names[left + right], (rank, names[left], names[right]))
        self.bytes_of |= {i: text.encode() for text, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known = {text: struct.pack("<i", i) for text, i in special.items()}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        The merges that made them are undone, latest first. If the parts that
        touch could have merged before, they would have.
        """
        rank, made_of = self.rank, self.made_of
        if (left, right) in rank:
            return False
        while True:
            a, b = made_of.get(left), made_of.get(right)
            if b and (not a or b[0] >= a[0]):
                right = b[1]
                # Of equal pairs the left one merges first.
                if rank.get((left, right), b[0] + 1) <= b[0]:
                    return False
            elif a:
                left = a[2]
                if rank.get((left, right), a[0]) < a[0]:
                    return False
            else:
                return True

    def step(self, tail: bytes) -> Step:
        """What is known once a text ends in ``tail``: its longest end that begins a token, and the tokens at its end.

        As every token begins with itself, that end has all tokens at the end of a longer text.
        """
        while tail not in self.beginnings:
            tail = tail[1:]
        found = self.steps.get(tail)
        if found is None:
            ends = [tail[i:] for i in range(len(tail))]
            tokens = [(self.ids[e], len(e)) for e in ends if e in self.ids]
            found = self.steps[tail] = Step(
                tail, {}, [(token, length, self.fits.setdefault(token, {START: True})) for token, length in tokens])
        return found

    def encode_words(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Packed ids of each word, given distinct words in rising order: their trie's depth-first order."""
        if self.remembered > REMEMBERED_STEPS:
            self.steps, self.fits, self.remembered = {}, {}, 0
        packed = self.packed
        last, path = [START], [self.step(b"")]  # for each prefix of a word
        before = b""
        for word in words:
            end = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                end += 1
            del last[end + 1:], path[end + 1:]
            step = path[end]
            for byte in word[end:]:
                end += 1
                after = step.after.get(byte)
                if after is None:
                    after = step.after[byte] = self.step(step.tail + bytes((byte,)))
                    self.remembered += 1
                step = after
                for token, length, fits in step.tokens:
                    left = last[end - length]
                    fit = fits.get(left)
                    if fit is None:
                        fit = fits[left] = self.stay_apart(left, token)
                        self.remembered += 1
                    if fit:
                        break
                last.append(token)
                path.append(step)
            before, found = word, []
            while end:
                token = last[end]
                found.append(packed[token])
                end -= len(self.bytes_of[token])
            yield b"".join(found[::-1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens in a text become those tokens.

        No piece crosses a single space but to begin with it, so texts without
        neighbouring white space are cut there first, and each run between
        spaces is cut into pieces once.
        """
        known, cut = self.known, []
        for text in texts:
            text = text or ""
            if SPACES.search(text) or self.split_special and self.split_special.search(text):
                parts = self.split_special.split(text) if self.split_special else [text]
                cut.append([p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECES.findall(part))])
            else:
                first, *others = text.split(" ")
                cut.append([first, *map(" ".__add__, others)])
        fresh = {run for runs in cut for run in runs if run not in known}
        pieces = {run: PIECES.findall(run) for run in fresh}
        # Texts sort as their UTF-8 bytes do.
        new = sorted({p for found in pieces.values() for p in found})
        coded = dict(zip(new, self.encode_words(map(str.encode, new))))
        for run, found in pieces.items():
            known[run] = b"".join(map(coded.__getitem__, found))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, runs)), dtype="<i4") for runs in cut]
        if len(known) > REMEMBERED_RUNS:
            for run in fresh:
                del known[run]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _pairs(tokenizer_json: str) -> BytePairs:
    if tokenizer_json not in _loaded:
        _loaded[tokenizer_json] = BytePairs(tokenizer_json)
    return _loaded[tokenizer_json]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS))


def _encoded(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = pairs.encode(batch.column(1).to_pylist())
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
    return pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])


def _decoded(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [pairs.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    """``doc_id`` and ``text`` of documents, and the type of the ids."""
    return in_small_batches(docs).select("doc_id", F.col("text").cast("string")), docs.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` (whole numbers) of every text, null as empty; other columns are ignored."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(tokenizer_json)
        return (_encoded(pairs, batch) for batch in _slices(batches))

    texts, kind = _texts(docs)
    return texts.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``text`` to a table of ``doc_id`` and ``ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(tokenizer_json)
        return (_decoded(pairs, batch) for batch in _slices(batches))

    encoded = encoded.select("doc_id", "ids")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """As ``decode_ids`` of ``encode_texts``, with one worker process a task and one vocabulary in it."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(tokenizer_json)
        return (_decoded(pairs, _encoded(pairs, batch)) for batch in _slices(batches))

    texts, kind = _texts(docs)
    return texts.mapInArrow(both, f"doc_id {kind}, ids array<int>, text string")
