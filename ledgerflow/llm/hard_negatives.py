"""Hard negatives for contrastive training: near an anchor, but not as near as its positives.

Each positive admits the negatives that score between two percentages of its
own score. These windows overlap, so the upper limits of an anchor's positives
cut the scores into slots that do not. Every block of vectors keeps the best
negatives of each slot, and so do the merges of blocks. A window holds the
slots from its own upper limit down, so its best negatives are the first of
those slots taken together: one pass over the vectors answers all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import saved
from ledgerflow.llm.vector_blocks import QUERIES_PER_BLOCK, VECTORS_PER_BLOCK, usable_vectors

#: Components are rounded down to multiples of one part in this many.
SCALE = 256
#: Anchors that are compared with a block of vectors at once.
ANCHORS_AT_ONCE = 256


def _whole(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` (text), ``embedding`` (whole numbers) and ``dims`` of the rows that take part."""
    labelled = usable_vectors(vectors.filter("label is not null"), F.col("label").cast("string").alias("label"))
    floors = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
    return labelled.withColumn("embedding", floors)


def _rows(table: pa.Table) -> np.ndarray:
    parts = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return parts.reshape(table.num_rows, -1)


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, one row for each anchor; as floats where these hold every sum."""
    most = float(np.abs(rows).max()) * float(np.abs(anchors).max()) * rows.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def _first_of_each(groups: np.ndarray, most: int) -> np.ndarray:
    """Marks the first ``most`` items of each group, given groups in order."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < most


#: Takes an anchor's columns and the scores of some rows; returns which of these rows to keep and their slots.
Choose = Callable[[dict, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _meet(vectors: DataFrame, anchors: DataFrame, same_label: bool, choose: Choose) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id`` and ``score`` of the rows that ``choose`` takes from each block.

    Vectors and anchors are cut into blocks, and a task holds one of each.
    """
    blocks = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    parts = max(1, -(-anchors.count() // QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_id = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    cell = ["dims", "block", "part"]
    held = vectors.withColumn("block", of_id(blocks)).withColumn("part", every(parts))
    asked = anchors.withColumn("part", of_id(parts)).withColumn("block", every(blocks))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if held.num_rows and asked.num_rows:
            held = held.sort_by("vec_id")
            ids, rows = held.column("vec_id").to_numpy(), _rows(held)
            labels = pd.factorize(np.array(held.column("label").to_pylist() + asked.column("label").to_pylist(), dtype=object))[0]
            of_rows, of_anchors = labels[:len(ids)], labels[len(ids):]
            targets, others = _rows(asked), asked.drop_columns(["embedding"]).to_pylist()
            for start in range(0, len(others), ANCHORS_AT_ONCE):
                products = _products(rows, targets[start:start + ANCHORS_AT_ONCE])
                for scores, label, anchor in zip(products, of_anchors[start:], others[start:]):
                    able = np.flatnonzero(((of_rows == label) == same_label) & (ids != anchor["vec_id"]))
                    at, slots = choose(anchor, scores[able])
                    found.append((np.full(len(at), anchor["vec_id"]), slots, ids[able[at]], scores[able[at]].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "vec_id", "score"])

    return held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        search, "anchor_id long, slot long, vec_id long, score long")


def _best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor's slots, ranked."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor's best ``positives``, the best ``negatives`` within a window below the positive's score.

    Both tables have ``vec_id``, ``embedding`` and ``label``. A score is the
    inner product with the anchor, where each component x counts as the whole
    number floor(256 x); it must fit into 64 bits. Positives are other rows of
    the anchor's label. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``; ties go to
    the smaller id. Rows without a label or vector, or with null or non-finite
    components, take no part. An anchor that is listed twice counts once; other
    repeated rows count as often as they are there.
    """
    held = saved(_whole(vectors), "vectors")
    asked = saved(_whole(anchors).dropDuplicates(["vec_id"]), "anchors")

    def best_positives(_anchor: dict, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.argsort(-scores, kind="stable")[:positives]
        return at, np.zeros(len(at), np.int64)

    def best_of_slots(anchor: dict, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        limits = np.array(anchor["limits"])
        able = np.flatnonzero((scores <= limits[-1]) & (scores >= anchor["lowest"]))
        at = able[np.argsort(-scores[able], kind="stable")]
        slots = len(limits) - 1 - np.searchsorted(limits, scores[at])
        first = _first_of_each(slots, negatives)
        return at[first], slots[first]

    # Only scores of zero and more leave room between the two percentages.
    chosen = saved(_best(_meet(held, asked, True, best_positives), positives).filter("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({least_percent} * score + 99) div 100").alias("low"), F.expr(f"{most_percent} * score div 100").alias("high")),
        "positives")
    windows = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_set("high")).alias("limits"), F.min("low").alias("lowest"))
    windows = saved(asked.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "windows")
    found = _best(_meet(held, windows, False, best_of_slots), negatives)
    falling = F.sort_array(F.collect_list(F.struct("slot", "rank", F.col("vec_id").alias("negative_id"),
                                                   F.col("score").alias("negative_score"))))
    merged = found.groupBy("anchor_id").agg(falling.alias("found"))
    inside = F.filter(F.slice(F.filter("found", lambda n: n["negative_score"] <= F.col("high")), 1, negatives),
                      lambda n: n["negative_score"] >= F.col("low"))
    return (chosen.join(merged, "anchor_id").select("*", F.posexplode(inside).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id",
                    "positive_score", "negative.negative_score"))
