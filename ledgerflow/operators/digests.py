"""Comparing two large tables by digests, so that only parts that differ are joined.

Keys are dealt over a fixed number of parts by hash. For each part both tables
are summed up in a few numbers, which is one scan and a shuffle of those
numbers. Only rows of parts whose numbers differ need to meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import null_safe_differs

#: Parts that keys are dealt over; the numbers of so many parts are small enough to broadcast.
PARTS = 16_384


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def part_digests(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``part`` and ``digest`` of each part: its row count and two sums over hashes of its rows.

    Equal rows give equal digests in any order. Repeated rows count, as one sum
    would cancel them out in pairs and the other does not.
    """
    row = F.xxhash64(key, *columns)
    other = F.pmod(F.xxhash64(F.lit(1), key, *columns), F.lit(2**31))
    return df.groupBy(_part(key).alias("part")).agg(
        F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("mixed"), F.sum(other).alias("total")).alias("digest"))


def differing_parts(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The parts in which two tables differ: none for equal tables."""
    sides = part_digests(left, key, columns).withColumnRenamed("digest", "l").join(
        part_digests(right, key, columns).withColumnRenamed("digest", "r"), "part", "full_outer")
    return sides.filter(~F.col("l").eqNullSafe(F.col("r"))).select("part")


def differences(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys in which two tables differ, with ``difference``: ``missing_left``, ``missing_right`` or ``values_differ``.

    Keys are unique in both tables. Columns are compared exactly, NULL equal to
    NULL only; by default all columns of ``left`` are.
    """
    columns = [c for c in columns or left.columns if c != key]
    parts = F.broadcast(differing_parts(left, right, key, columns))
    l, r = (df.select(key, *columns, F.lit(True).alias("there"), _part(key).alias("part")).join(parts, "part", "left_semi").alias(side)
            for side, df in (("l", left), ("r", right)))
    kind = (F.when(F.col("l.there").isNull(), "missing_left").when(F.col("r.there").isNull(), "missing_right")
            .when(null_safe_differs(columns), "values_differ"))
    return (l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
            .select(F.coalesce(f"l.{key}", f"r.{key}").alias(key), kind.alias("difference")).filter("difference is not null"))
