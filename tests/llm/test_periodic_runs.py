"""Runs found on the grammar against every period tried at every place. All texts are made up."""

from __future__ import annotations

import random

from ledgerflow.llm import periodic_runs
from ledgerflow.llm.batches import word_codes


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, end and period of every run; of equal stretches the least period counts."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def looping(rng: random.Random) -> list[bytes]:
    words = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 30))) for _ in range(rng.choice((0, 1, 5, 6, 20, 60, 200)))]
    for _ in range(rng.randrange(4)):
        if words:
            start, period = rng.randrange(len(words)), rng.choice((1, 2, 3, 5, 6, 7, 11, 20))
            for i in range(start + period, min(len(words), start + rng.randrange(90))):
                words[i] = words[i - period]
    return words


def test_every_run_of_every_text_is_found():
    rng, total = random.Random(7), 0
    for _ in range(150):
        texts = [looping(rng) for _ in range(rng.choice((1, 2, 8)))]
        texts += texts[:1]
        codes, ends = word_codes(texts)
        expected = [(a + end - len(t), b + end - len(t), p) for t, end in zip(texts, ends.tolist()) for a, b, p in runs_of(t)]
        assert [tuple(r) for r in periodic_runs.find_runs(codes, ends).tolist()] == expected
        total += len(expected)
    assert total > 200


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 40)
    loop = "one two " * 5
    rows = [(1, f"Say {loop} end", "a"), (1, f"Say {loop} end", "a"), (2, None, "b"), (3, "", "c"), (4, " \n\t ", "d"),
            (None, "go " * 7, "e"), (5, "émigré 漢字 漢字 x", "f"), (6, "ha " * 50_000, "g")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = periodic_runs.collapse_runs(table)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    rows = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()}
    assert found.count() == 8 and rows == {
        (1, ((1, 10, 2),), "Say one two end"), (2, (), ""), (3, (), ""), (4, (), ""), (None, ((0, 7, 1),), "go"),
        (5, (), "émigré 漢字 漢字 x"), (6, ((0, 50_000, 1),), "ha")}
    assert periodic_runs.collapse_runs(table.limit(0)).collect() == []
