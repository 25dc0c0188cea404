"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter sequences in order. A
document gets the same list of its own, and each sequence counts by how far it
is out of place in the profile; the language with the least sum wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_small_batches

#: Sequences of one to three letters; those in a profile, and how many of a document are compared.
LONGEST = 3
PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Sequences sorted at once when profiles are learned.
GRAMS_AT_ONCE = 2_000_000
#: Stands for everything between words; no letter has this code point.
EDGE = 1

#: Grams of each language in order of rank, as (gram codes in rising order, their ranks).
Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


@functools.cache
def _letters() -> np.ndarray:
    """For each code point: the one of its lower case if it is a letter, else ``EDGE``."""
    table = np.full(0x110000, EDGE, dtype=np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def grams(text: str | None) -> np.ndarray:
    """Codes of a text's sequences of up to ``LONGEST`` letters, a word's edges being one letter each."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = np.concatenate([[EDGE], _letters()[points], [EDGE]])
    letters = letters[np.append(True, (letters[1:] != EDGE) | (letters[:-1] != EDGE))]
    if len(letters) < 3:
        return np.empty(0, dtype=np.int64)
    found, longer = [letters[letters != EDGE]], letters
    for i in range(1, LONGEST):
        longer = (longer[:-1] << 21) + letters[i:]
        found.append(longer)
    return np.concatenate(found)


def ranked(codes: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` frequent codes, most frequent first; ties by code."""
    values, counts = np.unique(codes, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:most]]


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(codes, return_inverse=True)
    return values, np.bincount(at, counts).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's sequences, summed over all documents of a partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def settle(lang: str) -> None:
        values, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in totals:
            values, counts = _summed(*(np.concatenate(pair) for pair in zip(totals[lang], (values, counts))))
        totals[lang] = values, counts

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            found = waiting.setdefault(lang := lang.as_py(), [])
            found.append(grams(text.as_py()))
            if sum(map(len, found)) > GRAMS_AT_ONCE:
                settle(lang)
    for lang in list(waiting):
        settle(lang)
    for lang, (values, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of the languages in ``lang``, from all ``text`` of the rows that have one.

    The driver gets ``PROFILE_SIZE`` sequences for each language.
    """
    counts = (in_small_batches(labelled).filter("lang is not null").select("lang", F.col("text").cast("string"))
              .mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).filter(F.col("rank") <= PROFILE_SIZE).select("lang", "gram", "rank")
    listed: dict[str, list[tuple[int, int]]] = {}
    for row in best.orderBy("lang", "gram").collect():
        listed.setdefault(row.lang, []).append((row.gram, row.rank - 1))
    return {lang: tuple(np.array(pairs, dtype=np.int64).T) for lang, pairs in listed.items()}


def out_of_place(order: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum over a document's sequences of the ranks between their places here and in the profile."""
    codes, ranks = profile
    at = np.minimum(np.searchsorted(codes, order), len(codes) - 1)
    apart = np.abs(ranks[at] - np.arange(len(order)))
    return int(np.where(codes[at] == order, apart, PROFILE_SIZE).sum())


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, from their whole ``text`` alone.

    ``score`` is 1 for a document ordered just like the profile and 0 for one
    that shares nothing with it. Texts that are null or have no letters get
    ``und`` and 0, as does every text when there are no profiles; ties go to
    the first language by name. Columns of these two names are replaced.
    """
    docs = in_small_batches(docs).drop("lang_pred", "score")
    at = docs.columns.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(at).to_pylist():
                order = ranked(grams(text), PROFILE_SIZE)
                if len(order) and profiles:
                    apart, lang = min((out_of_place(order, p), lang) for lang, p in sorted(profiles.items()))
                    langs.append(lang)
                    scores.append(1 - apart / (PROFILE_SIZE * len(order)))
                else:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(identify, schema)
