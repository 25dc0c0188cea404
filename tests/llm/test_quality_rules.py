"""Measures against plain counts, and cutoffs against their promise. All texts and labels are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len({*lines}), len(repeated))


def prose(rng: random.Random, bad: bool = False) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) + ("$%" if bad else "") for _ in range(60))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = {i: (prose(rng, i % 5 == 0), "xx" if i % 3 else None) for i in range(1500)}
    texts |= {2000: (None, "xx"), 2001: ("", None), 2002: ("a b a b a b\n\na b a b\na b a b\n \n", "xx"),
              2003: ("word", "xx"), 2004: ("same words here " * 9000, "xx"), 2005: ("é漢字 x # " * 3, "yy"),
              2006: (prose(rng, True), "too few labels"), 2007: (texts[1][0], "xx"), 2008: (texts[5][0], "xx")}
    return texts


def test_documents_are_measured_and_judged(spark, corpus):
    docs = spark.createDataFrame([(i, t, lang, True) for i, (t, lang) in corpus.items()] + [(1, *corpus[1], True)],
                                 "doc_id bigint, text string, lang string, kept boolean")
    # Two copies of good text are mislabelled, and some labels name no document or no quality.
    labels = [(i, int(i % 5 > 0)) for i in range(1500)] + [(9999, 1), (2007, None)]
    judged = quality_rules.judge_documents(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    assert len(judged) == len(corpus) + 1
    for r in judged:
        n, *_, repeated = expected = measures(corpus[r.doc_id][0])
        assert tuple(r[m] for m in quality_rules.MEASURES) == expected
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        bad = r.doc_id < 1500 and r.doc_id % 5 == 0 or r.doc_id == 2008
        assert r.kept == (not r.base_failed and not bad)


def test_without_labels_the_fixed_rules_decide(spark, corpus):
    docs = spark.createDataFrame([(i, *corpus[i]) for i in (0, 1, 2000)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {(r.doc_id, r.kept) for r in quality_rules.judge_documents(docs, labels).collect()} == {
        (0, True), (1, True), (2000, False)}
    assert quality_rules.judge_documents(docs.limit(0), labels).collect() == []


def test_a_cutoff_that_costs_too_many_good_documents_is_not_used(spark):
    rng = random.Random(4)
    # Bad texts have symbols, and so has one good text in eight: the cutoff pays, but breaks the limit.
    rows = [(i, prose(rng, i % 2 == 0 or i % 16 == 1), "xx") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)], "doc_id bigint, quality int")
    measured = quality_rules.measure_texts(docs, docs["lang"]).join(labels, "doc_id").selectExpr("*", "quality > 0 as good")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "BAD_PER_GOOD", 2)
        tested = quality_rules.learn_cutoffs(measured).collect()
    assert tested and tested[0].bound > 0.1 and not any(r.used for r in tested)


@pytest.mark.parametrize("hits, trials, error", [(0, 10, 0.05), (3, 40, 0.01), (20, 5000, 0.001), (7, 7, 0.05), (0, 0, 0.05)])
def test_the_bound_is_exact(hits, trials, error):
    bound = quality_rules.binomial_bound(hits, trials, error)
    if hits == trials:
        assert bound == 1
    else:
        chance = sum(math.comb(trials, k) * bound**k * (1 - bound)**(trials - k) for k in range(hits + 1))
        assert chance == pytest.approx(error)
