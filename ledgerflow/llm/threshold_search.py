"""Exact top-k search by inner product with Fagin's threshold algorithm.

For each dimension a block's vectors are listed by their value. A query reads
all lists from the end that adds most to its score, a stretch at a time, and
scores every vector that it meets. The values where it stands bound the score
of those not met yet: once that bound is below the k-th best score, no other
vector can be among the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.vector_blocks import search_blocks, usable_vectors

#: Components are rounded down to multiples of one part in this many.
SCALE = 1024
#: Entries read from each list at first; each later stretch is twice as long.
FIRST_STRETCH = 32


def best_of_block(ids: np.ndarray, rows: np.ndarray, lists: np.ndarray, query_id: int, query: np.ndarray,
                  best: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``best`` vectors; ``lists`` holds, by dimension, row numbers by rising value."""
    used = np.flatnonzero(query)
    falling = query[used] > 0
    met = ids == query_id
    top_ids, top_scores = np.empty(0, np.int64), np.empty(0, np.int64)
    done, stretch = 0, FIRST_STRETCH
    while done < len(ids):
        upto = min(len(ids), done + stretch)
        read = np.where(falling[:, None], lists[used, len(ids) - upto:len(ids) - done], lists[used, done:upto])
        fresh = np.zeros(len(ids), dtype=bool)
        fresh[read] = True
        new = np.flatnonzero(fresh & ~met if len(used) else ~met)
        met[new] = True
        top_ids, top_scores = np.append(top_ids, ids[new]), np.append(top_scores, rows[new] @ query)
        first = np.lexsort((top_ids, -top_scores))[:best]
        top_ids, top_scores = top_ids[first], top_scores[first]
        last = np.where(falling, lists[used, len(ids) - upto], lists[used, upto - 1])
        bound = (rows[last, used] * query[used]).sum()
        if len(first) == best and bound < top_scores[-1] or met.all():
            break
        done, stretch = upto, 2 * stretch
    return top_ids, top_scores


def highest_products(vectors: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """For each query the ``best`` vectors of the highest inner product, exactly.

    Both tables have ``vec_id`` and ``embedding``, whose components x count as
    the whole number floor(1024 x); a vector is no answer to the query with its
    own id. Vectors that are null, empty or hold null or non-finite parts take
    no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller vec_id.
    """
    def whole(rows: DataFrame) -> DataFrame:
        floors = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
        return usable_vectors(rows).withColumn("embedding", floors)

    def find(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, asked: np.ndarray):
        lists = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T)
        found = [best_of_block(ids, rows, lists, i, query, best) for i, query in zip(query_ids, asked)]
        return (np.repeat(query_ids, [len(f[0]) for f in found]),
                np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))

    return search_blocks(whole(vectors), whole(queries), find, "long", best, nearest=False)
