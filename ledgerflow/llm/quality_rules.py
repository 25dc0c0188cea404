"""Quality rules whose cutoffs are proven to spare good documents.

Fixed rules reject texts that are short or mostly repeat themselves. For the
rest, labelled documents decide. One half of them proposes cutoffs for a few
measures, by how many bad documents each catches and how many good ones it
costs. The other half tests them: a cutoff is used only if the exact binomial
upper bound on the good documents that are rejected, by it and the cutoffs
before it, stays under a limit. Each stratum (a language, say) is tested by
itself, and the allowed error is shared among the strata. Inside a stratum the
cutoffs are tested in the order proposed, up to the first that fails, which
needs no further correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import pair_codes, saved, text_stretches, word_codes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Texts are rejected with fewer words than this, or with a greater percentage of words in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: At most this share of a stratum's good documents may be rejected; all strata together may break that with this chance.
LIMIT, ERROR = 0.05, 0.05
#: A cutoff must catch this many bad documents for each good one, and this share of the stratum's bad documents.
BAD_PER_GOOD, LEAST_CAUGHT = 10, 0.01
#: Measures are compared in this many steps.
STEPS = 400
WORDS_AT_ONCE = 500_000

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_NOT_A_LETTER_START = _SPACE + bytes(range(0x80, 0xC0))


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, how many of its words lie in a run of three words that the text has twice or more."""
    codes, ends = word_codes(words)
    if len(codes) < 3:
        return np.zeros(len(words), dtype=np.int64)
    text = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    inside = text[2:] == text[:-2]
    runs = pair_codes(pair_codes(pair_codes(codes[:-2], codes[1:-1]), codes[2:]), text[:-2])
    often = (np.bincount(runs[inside], minlength=runs.max() + 1)[runs] > 1) & inside
    covered = np.zeros(len(codes), dtype=bool)
    for i in range(3):
        covered[i:len(codes) - 2 + i] |= often
    return np.bincount(text[covered], minlength=len(words))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts, words in text_stretches(batches, 0, WORDS_AT_ONCE):
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
        counts = {
            "n_words": [len(w) for w in words],
            "word_chars": [len(t.translate(None, _NOT_A_LETTER_START)) for t in texts],
            "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
            "n_lines": [len(x) for x in lines],
            "n_dup_lines": [len(x) - len({*x}) for x in lines],
            "n_repeat_words": repeated_words(words),
        }
        yield pa.RecordBatch.from_arrays([*rows.columns[1:], *[pa.array(counts[m], pa.int64()) for m in MEASURES]],
                                         [*rows.schema.names[1:], *MEASURES])


def measure_texts(docs: DataFrame, stratum: Column) -> DataFrame:
    """``doc_id``, ``stratum``, ``text_hash`` and the measures of every document's whole text."""
    text = F.col("text").cast("string")
    asked = docs.select(text.alias("text"), "doc_id", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"),
                        F.xxhash64(text).alias("text_hash"))
    schema = asked.drop("text").withColumns({m: F.lit(0).cast("long") for m in MEASURES}).schema
    return asked.mapInArrow(_measure, schema)


def _steps() -> Column:
    """Each measure that can have a cutoff as a step from 0 to ``STEPS``; greater is worse."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    parts = [F.col("n_symbols") / words, F.col("n_repeat_words") / words,
             F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), length / 20, 1 - length / 20]
    return F.array(*[F.floor(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int") for p in parts])


def _best_cutoffs(labelled: DataFrame) -> DataFrame:
    """For each stratum the one measure and cutoff that gain most, if any gains enough."""
    each = labelled.select("stratum", "good", "all_bad", F.posexplode("steps").alias("measure", "cutoff"))
    counts = each.groupBy("stratum", "measure", "cutoff").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), F.max("all_bad").alias("all_bad"))
    above = Window.partitionBy("stratum", "measure").orderBy(F.desc("cutoff"))
    gain = F.sum(F.col("bad") - BAD_PER_GOOD * F.col("good")).over(above)
    first = F.row_number().over(Window.partitionBy("stratum").orderBy(F.desc("gain"), "measure", F.desc("cutoff")))
    return (counts.withColumn("gain", gain).filter(F.col("gain") > LEAST_CAUGHT * F.col("all_bad"))
            .withColumn("first", first).filter("first = 1").select("stratum", "measure", "cutoff"))


def binomial_bound(hits: int, trials: int, error: float) -> float:
    """Exact upper bound, at this error, on a chance that gave ``hits`` in ``trials`` (Clopper and Pearson)."""
    if hits >= trials:
        return 1.0

    def at_most(p: float) -> float:
        term = math.exp(math.lgamma(trials + 1) - math.lgamma(hits + 1) - math.lgamma(trials - hits + 1)
                        + hits * math.log(p) + (trials - hits) * math.log1p(-p))
        total, k = term, hits
        while k and term > total * 1e-15:
            term *= k / (trials - k + 1) * (1 - p) / p
            total, k = total + term, k - 1
        return total

    low, high = hits / trials, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def learn_cutoffs(labelled: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Tested cutoffs: ``stratum``, ``place``, ``measure``, ``cutoff``, ``bound`` and ``used``.

    Takes measured texts with ``good``. Copies of a text count once, as bad if
    one copy is; texts that the fixed rules reject take no part. Strata with
    too few good documents to prove anything get no cutoff that is used.
    """
    once = (labelled.filter(~fails_fixed_rules()).withColumn("steps", _steps())
            .groupBy("stratum", "text_hash").agg(F.min("good").alias("good"), F.first("steps").alias("steps"))
            .withColumn("tests", F.pmod(F.xxhash64("text_hash"), F.lit(2)) == 1))
    once = saved(once, "labelled-texts")
    left = once.filter(~F.col("tests"))
    left = left.join(left.groupBy("stratum").agg(F.count_if(~F.col("good")).alias("all_bad")), "stratum")
    proposed = once.sparkSession.createDataFrame([], "stratum string, measure int, cutoff int, place int")
    step = F.get("steps", F.col("measure"))
    for place in range(5):
        best = saved(_best_cutoffs(left).withColumn("place", F.lit(place)), "cutoffs")
        if best.isEmpty():
            break
        proposed = proposed.unionByName(best)
        left = left.join(best, "stratum").filter(step < F.col("cutoff")).select(left.columns)

    strata = max(1, proposed.select("stratum").distinct().count())

    @F.pandas_udf("double")
    def bound(hits: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series([binomial_bound(int(k), int(n), error / strata) for k, n in zip(hits, trials)])

    so_far = Window.partitionBy("stratum").orderBy("place")
    good = once.filter("tests and good")
    totals = good.groupBy("stratum").agg(F.count("*").alias("trials"))
    hits = (good.join(proposed, "stratum").filter(step >= F.col("cutoff")).groupBy("stratum", "text_hash")
            .agg(F.min("place").alias("place")).groupBy("stratum", "place").agg(F.count("*").alias("hits")))
    tested = (proposed.join(totals, "stratum", "left").join(hits, ["stratum", "place"], "left")
              .withColumn("hits", F.sum(F.coalesce("hits", F.lit(0))).over(so_far))
              .withColumn("bound", bound("hits", F.coalesce("trials", F.lit(0)))))
    return saved(tested.select("stratum", "place", "measure", "cutoff", "bound",
                               (F.max("bound").over(so_far) <= limit).alias("used")), "tested-cutoffs")


def fails_fixed_rules() -> Column:
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column, ``labels`` has
    ``doc_id`` and ``quality`` (1: good, 0: bad). Other columns are ignored.
    Null texts count as empty and fail the fixed rules, null strata count as
    the stratum ``''``, and labels without a document or a quality are left
    out. Repeated rows are judged alike and all returned. Without labels only
    the fixed rules reject.
    """
    measured = saved(measure_texts(docs, F.col(stratum)), "measures")
    known = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    cutoffs = learn_cutoffs(measured.join(known, "doc_id")).filter("used")
    of_stratum = saved(cutoffs.groupBy("stratum").agg(F.collect_list(F.struct("measure", "cutoff")).alias("cutoffs")),
                       "used-cutoffs")
    steps = _steps()
    rejected = F.exists("cutoffs", lambda c: F.get("steps", c["measure"]) >= c["cutoff"])
    judged = measured.withColumn("steps", steps).join(of_stratum, "stratum", "left")
    return judged.select("doc_id", *MEASURES, fails_fixed_rules().alias("base_failed"),
                         (~fails_fixed_rules() & ~F.coalesce(rejected, F.lit(False))).alias("kept"))
