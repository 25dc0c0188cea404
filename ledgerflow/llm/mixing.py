"""Mixing sources to target weights along a curriculum that changes over training.

Each source gets a share of the mix in words. Its schedule says how strongly
it is wanted at each point of training; the integral of the schedule is the
source's demand so far, and its inverse turns a document's place in the
source's queue into a training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import WORD, saved

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: For each weight: how strongly its sources are wanted at the start and at the end of training.
RAMPS = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5))
#: Parts of a source's queue whose sizes are summed before documents are placed.
QUEUE_PARTS = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """Add ``target`` (words) and ``turn`` to a table of ``source`` and ``source_size``.

    The mix has ``total_share`` times all words, shared by weight. No source
    gives more than ``most`` times its own words; what it cannot give is shared
    by weight among the others. In order of that limit against the weight, the
    sources that reach it come first, so running sums settle all at once: the
    first source below its limit has the highest rate of those below theirs.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    free = F.lit(total_share) * all_words - F.lit(most) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = (sources.withColumn("turn", turn).withColumn("weight", listed[F.col("turn")])
             .withColumn("rate", free / F.sum("weight").over(after))
             .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    open_rate = F.max(F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.col("rate"))).over(
        Window.partitionBy(F.lit(1)))
    share = F.coalesce(F.least("limit", open_rate * F.col("weight")), F.col("limit"))
    return level.withColumn("target", share).select("source", "source_size", "turn", "target")


def position_of(demand: Column, start: Column, end: Column) -> Column:
    """Training position (0 to 1) at which a source has given the part ``demand`` of its words.

    The schedule runs in a line from ``start`` to ``end``; its integral up to
    position t is ``start t + (end - start) t^2 / 2`` of ``(start + end) / 2``.
    """
    wanted = demand * (start + end)
    return wanted / (start + F.sqrt(start * start + (end - start) * wanted))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS,
                total_share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Say how many words the mix takes of each document, and where in training they come.

    Takes ``doc_id`` (unique), ``source`` and ``text``. A source's documents
    queue in an order fixed by ``seed``, ``most`` times over, and the mix takes
    the queue's words up to the source's target. Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target``, ``taken`` and ``positions``, ordered by
    the first position. There is one position for each time the document is
    read, counting a last time that the target cuts short if half of it is taken.
    Null texts have no words; documents without a source are a source of their own.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(order, F.lit(QUEUE_PARTS)).alias("part")), "sized")

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    targets = source_targets(parts_total(sized), weights, total_share, most)

    low, high = F.array(*[F.lit(float(a)) for a, _ in ramps]), F.array(*[F.lit(float(b)) for _, b in ramps])
    places = (parts.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source")))
              .drop("source").withColumnRenamed("part", "p"))
    placed = sized.join(places, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    inside = Window.partitionBy("source", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("ahead") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = placed.withColumn("start", start).withColumn("stop", F.round("target").cast("long"))
    turn = F.col("turn") % len(ramps)

    def words(reading: int) -> Column:
        left = F.col("stop") - F.col("start") - F.col("source_size") * reading
        return F.least(F.greatest(left, F.lit(0)), F.col("size"))

    def position(reading: int) -> Column:
        demand = F.try_divide(F.col("start") + F.col("source_size") * reading, "target")
        return position_of(F.least(demand, F.lit(1.0)), low[turn], high[turn])

    taken = sum((words(i) for i in range(1, most)), words(0))
    positions = F.array_compact(F.array(*[
        F.when((words(i) > 0) & (2 * words(i) >= F.col("size")), position(i)) for i in range(most)]))
    return (placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def parts_total(sized: DataFrame) -> DataFrame:
    """Words of each source."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))
