"""Mined negatives against a sort of all rows for each anchor and positive. All vectors are made up."""

from __future__ import annotations

import math
import random

import pytest

from ledgerflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label string, rank string"


def plain(rows, anchors, positives, negatives, least, most):
    usable = [(i, [math.floor(x * 256) for x in v], label) for i, v, label, *_ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, vector, label in [r for r in usable if r[0] in anchors]:
        scored = sorted((-sum(x * y for x, y in zip(v, vector)), i, other) for i, v, other in usable
                        if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p][:negatives]
            found += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("block, positives, negatives, least, most", [(4096, 5, 10, 30, 90), (37, 5, 3, 30, 90), (37, 9, 10, 0, 100)])
def test_negatives_of_overlapping_windows(spark, monkeypatch, block, positives, negatives, least, most):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_BLOCK", 7)
    rng = random.Random(block + most)
    # Few distinct components, so that many scores tie; a third of the rows share one label.
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(6)], rng.choice("aaabcdef"), "x") for i in range(300)]
    rows += [(300, None, "a", "x"), (301, [0.1, None] * 3, "a", "x"), (302, [float("inf")] * 6, "a", "x"), (303, [0.5] * 6, None, "x"),
             (304, [], "a", "x"), (305, [0.5, 0.5], "a", "x"), (306, [0.4, 0.5], "b", "x"), (307, [0.5, 0.4], "a", "x"),
             (308, [1e6] * 6, "b", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = {*range(0, 300, 20), 300, 303, 305}
    asked = table.filter(table.vec_id.isin(*anchors))
    found = hard_negatives.mine_hard_negatives(table, asked.union(asked), positives, negatives, least, most)
    expected = plain(rows, anchors, positives, negatives, least, most)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    alone = spark.createDataFrame([(1, [0.5], "a", "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, empty).collect() == []
    assert hard_negatives.mine_hard_negatives(alone, alone).collect() == []
