"""Comparing tables by digests against comparing all rows; the tables are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.operators.digests import differences, differing_parts

SCHEMA = "k string, v double, t string"


def table(spark, rows):
    return spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA)


def test_differences_equal_a_full_comparison(spark):
    rng = random.Random(9)
    left = {f"k{i}": (rng.choice((None, 1.0, 2.0)), rng.choice((None, "", "x"))) for i in range(3000)}
    right = dict(left)
    for i in range(40):
        right[f"k{rng.randrange(3000)}"] = (rng.choice((None, 1.0, 3.0)), None)
        right.pop(f"k{rng.randrange(3000)}", None)
        right[f"new{i}"] = (None, None)
    del left["k7"]
    right["k7"] = (1.0, "x")
    expected = {k: "missing_left" if k not in left else "missing_right" if k not in right else "values_differ"
                for k in left.keys() | right.keys() if left.get(k, 0) != right.get(k, 0)}
    found = differences(table(spark, left), table(spark, right), "k").collect()
    assert len(found) == len(expected) and {r.k: r.difference for r in found} == expected
    assert len({*expected.values()}) == 3


def test_equal_tables_differ_in_no_part_however_their_rows_lie(spark):
    rows = table(spark, {f"k{i}": (i / 7, None) for i in range(500)})
    assert differing_parts(rows, rows.repartition(5).orderBy(F.desc("v")), "k", ["v", "t"]).count() == 0
    assert differences(rows, rows.repartition(3), "k").count() == 0
    assert differences(rows.limit(0), rows.limit(0), "k").count() == 0


def test_repeated_rows_show(spark):
    two = lambda v: spark.createDataFrame([("a", v, "x")] * 2, SCHEMA)
    assert differing_parts(two(1.0), two(2.0), "k", ["v", "t"]).count() == 1
