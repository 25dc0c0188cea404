"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import saved

#: Vectors, and queries, that one task holds.
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096

#: Takes ids and rows of a block of vectors, then of queries; returns query ids, vector ids and scores.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, *carried: Column) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles), ``dims`` and carried columns of vectors whose parts are all finite numbers."""
    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"), *carried)
            .withColumn("dims", F.size("embedding"))
            .filter((F.col("dims") > 0) & F.col("vec_id").isNotNull() & ~F.exists("embedding", unusable)))


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), parts.reshape(table.num_rows, -1)


def search_blocks(vectors: DataFrame, queries: DataFrame, find: BlockSearch, score_type: str, best: int,
                  nearest: bool) -> DataFrame:
    """The ``best`` vectors for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors and queries are cut into blocks, and a task holds one of each. It
    returns its own best vectors for each query, of which the best overall are
    kept. Vectors are compared with queries of as many dimensions.
    """
    vectors = saved(vectors, "vectors")
    blocks = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    parts = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    cell = ["dims", "block", "part"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_id = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread_vectors = vectors.withColumn("block", of_id(blocks)).withColumn("part", every(parts))
    spread_queries = queries.withColumn("part", of_id(parts)).withColumn("block", every(blocks))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        if held.num_rows and asked.num_rows:
            found = find(*_rows(held), *_rows(asked))
        else:
            found = (np.empty(0, np.int64),) * 3
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2], pa.int64() if score_type == "long" else pa.float64())],
                        ["query_id", "vec_id", "score"])

    found = spread_vectors.groupBy(*cell).cogroup(spread_queries.groupBy(*cell)).applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}")
    order = F.col("score").asc() if nearest else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
