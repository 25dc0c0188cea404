"""Near-duplicate documents by collisions of their MinHash signatures.

A signature has ``COORDINATES`` values, and two documents agree in each with a
chance equal to the similarity of their shingle sets. Every document is posted
under its coordinate values. Documents that are similar enough share at least
``matches`` of them, hence one of the rarest ``COORDINATES - matches + 1`` of
either, so only those postings (the prefix) are merged, and values that no
second document has are skipped. Pairs with enough collisions form families;
inside a family the full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import (in_small_batches, mixed, raw_texts, saved, sequence_hashes, sorted_groups,
                                    word_hashes)
from ledgerflow.llm.components import connected_components

COORDINATES = 48
#: Chance that a pair at the least similarity has too few collisions to be examined.
MISS = 1e-6
#: Postings, and shingles, that one task compares at once; larger lists and families are split in blocks.
POSTINGS_PER_BLOCK = 20_000
SHINGLES_PER_BLOCK = 4_000_000

_SEEDS = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FLIPS, _FACTORS = _SEEDS[:COORDINATES], _SEEDS[COORDINATES:] | np.uint64(1)


def matches_needed(similarity: float) -> int:
    """The most collisions that a pair of this similarity reaches but for a chance of ``MISS``."""
    below, needed = 0.0, 0
    while needed < COORDINATES:
        below += math.comb(COORDINATES, needed) * similarity**needed * (1 - similarity) ** (COORDINATES - needed)
        if below > MISS:
            break
        needed += 1
    return max(needed, 1)


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` words, A-Z in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(mixed(sequence_hashes(word_hashes(words), min(length, len(words)), 0x9E3779B97F4A7C15)))


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's permutation over a non-empty shingle set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 512):
        part = (found[start:start + 512, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, folds, marks = [], [], [], []
            for text in raw_texts(batch.column(1)):
                found = shingles(text, shingle_words)
                sizes.append(len(found))
                sums.append(int(found.sum(dtype=np.uint64).astype(np.int64)))
                folds.append(int(mixed(found * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)))
                marks.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(folds, pa.int64()),
                 pa.array(marks, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return sketch


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest over ``count`` items; ``near(i, others)`` marks the others linked to i.

    Each item is compared only with those not reached yet, so a group of
    copies costs one pass and yields one link for each member.
    """
    links, rest = [], np.arange(count)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            hit = near(item, rest)
            if hit.any():
                reached = rest[hit].tolist()
                links += [(item, other) for other in reached]
                queue += reached
                rest = rest[~hit]
    return links


def _link_rows(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _merge_postings(matches: int, similarity: float):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, links = [], []
        base = 0
        for posted in sorted_groups(batches, 3):
            if posted.num_rows < 2:
                continue
            marks = posted.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            sizes = posted.column("n_shingles").to_numpy()

            def near(i: int, others: np.ndarray) -> np.ndarray:
                small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
                return ((marks[others] == marks[i]).sum(axis=1) >= matches) & (small >= similarity * large - 1e-6)

            found = spanning_links(posted.num_rows, near)
            if found:
                links += [(base + i, base + j) for i, j in found]
                ids.append(posted.column("doc_id").to_numpy())
                base += posted.num_rows
            if len(links) > 50_000:
                yield _link_rows(np.concatenate(ids), links)
                ids, links, base = [], [], 0
        if links:
            yield _link_rows(np.concatenate(ids), links)
    return merge


def _confirm(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in sorted_groups(batches, 3):
            sets = [shingles(t, shingle_words) for c in family.column("text").chunks for t in raw_texts(c)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            has = np.zeros(len(values), dtype=bool)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                hit = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
                checked = others[hit]
                if len(checked):
                    has[codes[starts[i]:ends[i]]] = True
                    both = np.array([np.count_nonzero(has[codes[starts[j]:ends[j]]]) for j in checked.tolist()])
                    has[codes[starts[i]:ends[i]]] = False
                    hit[hit] = 100 * both >= percent * (sizes[i] + sizes[checked] - both)
                return hit

            links = spanning_links(len(sets), near)
            if links:
                yield _link_rows(family.column("doc_id").to_numpy(), links)
    return confirm


def in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Add ``first`` and ``second`` so that any two rows of a key meet in a task of bounded size.

    A key of one block stays whole. One of more blocks is dealt out by
    ``doc_id``, and each row goes to the tasks of its block with every other.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    other = F.explode(F.when(F.col(blocks) == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), lambda x: x != F.col("own"))))
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .drop("own", "other", blocks)
            .repartition(key, "first", "second").sortWithinPartitions(key, "first", "second"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (whole numbers, unique) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least
    doc_id reachable over links) and ``kept`` (true for that one document).
    Null texts and texts without words have no shingles and no links. Equal
    shingle sets are one class from the start, so copies never meet in pairs.
    """
    similarity = percent / 100
    matches = matches_needed(similarity)
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                                         F.col("text").cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"), "sketches")

    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketches.filter("n_shingles > 0")
    classes = saved(filled.groupBy(*same_set).agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")

    posts = classes.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", (F.col("coordinate").cast("long") * F.lit(1 << 32) + F.col("value")).alias("posting"))
    shared = posts.groupBy("posting").agg(F.count("*").alias("held_by")).filter("held_by > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("held_by", "posting")))
    prefix = (posts.join(shared, "posting").groupBy("doc_id").agg(rarest_first.alias("shared"))
              .filter(F.size("shared") >= matches)
              .select("doc_id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - matches + 1)).alias("p"))
              .select("doc_id", "p.posting", F.ceil(F.col("p.held_by") / POSTINGS_PER_BLOCK).alias("blocks")))
    posted = prefix.join(classes.select("doc_id", "n_shingles", "signature"), "doc_id")
    alike = in_blocks(posted, "posting", "blocks").select(
        "posting", "first", "second", "doc_id", "n_shingles", "signature").mapInArrow(
        _merge_postings(matches, similarity), "a long, b long")

    families = connected_components(alike).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = saved(families.join(classes.select("doc_id", "n_shingles"), "doc_id"), "families")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("blocks"))
    # The members grow with the corpus, so they are never broadcast.
    texts = docs.join(members.join(sizes, "family").select("doc_id", "family", "blocks").hint("merge"), "doc_id")
    links = in_blocks(texts, "family", "blocks").select("family", "first", "second", "doc_id", "text").mapInArrow(
        _confirm(shingle_words, percent), "a long, b long")

    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    labels = classes.join(groups, "doc_id", "left").select(
        *same_set, F.coalesce("component", "doc_id").alias("class_component"))
    component = F.coalesce("class_component", "doc_id")
    return sketches.select("doc_id", *same_set).join(labels, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
