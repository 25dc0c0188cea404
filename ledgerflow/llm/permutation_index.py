"""Approximate nearest neighbours by how vectors order a set of pivots.

A vector is represented by its nearest pivots in order. Each pivot's inverted
file lists the vectors that have it, with its place in their order. Vectors
near each other order the pivots alike, so a query reads the files of its own
pivots, adds up the footrule distance (how far places differ) and computes the
true distance only to the vectors that come first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.vector_blocks import search_blocks, usable_vectors

#: Pivots, taken from a fixed pseudo-random choice of vectors, and how many of them represent a vector.
PIVOTS = 128
PREFIX = 64
#: Part of a block's vectors, and the least number, whose true distance is computed.
RERANKED = 0.2
LEAST_RERANKED = 512


def _orders(rows: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each row's nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :prefix]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """For each query the ``best`` vectors at the least Euclidean distance that the index finds.

    Both tables have ``vec_id`` and ``embedding``; a vector is no neighbour of
    the query with its own id. Vectors that are null, empty, all zero or hold
    null or non-finite parts take no part. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (the distance); ties go to the smaller vec_id.
    """
    def direction(rows: DataFrame) -> DataFrame:
        return usable_vectors(rows).filter(F.exists("embedding", lambda x: x != 0))

    vectors, queries = direction(vectors), direction(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).collect()
    chosen: dict[int, dict[tuple, None]] = {}
    for row in sample:
        pivots = chosen.setdefault(row.dims, {})
        if len(pivots) < PIVOTS:
            pivots[tuple(row.embedding)] = None
    of_dims = {dims: np.array(list(pivots)) for dims, pivots in chosen.items()}

    def find(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, asked: np.ndarray):
        pivots = of_dims.get(rows.shape[1], rows[:PIVOTS])
        prefix = min(PREFIX, len(pivots))
        by_id = np.argsort(ids)
        ids, rows = ids[by_id], rows[by_id]
        posted = _orders(rows, pivots, prefix).ravel()
        by_pivot = np.argsort(posted, kind="stable")
        members, places = np.divmod(by_pivot, prefix)
        ends = np.searchsorted(posted[by_pivot], np.arange(len(pivots) + 1))
        reranked = min(len(ids), max(LEAST_RERANKED, int(RERANKED * len(ids))))
        out_query, out_vector, out_score = [], [], []
        for query_id, query, order in zip(query_ids, asked, _orders(asked, pivots, prefix)):
            # Relative to a vector without a common pivot; two lists that agree in full gain most.
            footrule = np.zeros(len(ids), dtype=np.int64)
            for place, pivot in enumerate(order):
                file = slice(ends[pivot], ends[pivot + 1])
                footrule[members[file]] += abs(places[file] - place) + places[file] + place - 2 * prefix
            near = np.argsort(footrule, kind="stable")[:reranked]
            near = near[ids[near] != query_id]
            distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            first = np.lexsort((ids[near], distance))[:best]
            out_query.append(np.full(len(first), query_id))
            out_vector.append(ids[near[first]])
            out_score.append(distance[first])
        return np.concatenate(out_query), np.concatenate(out_vector), np.concatenate(out_score)

    return search_blocks(vectors, queries, find, "double", best, nearest=True)
