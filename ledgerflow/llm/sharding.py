"""Packing documents into shards of equal bytes, words and rows.

Equal texts stay together, unless their bytes exceed a whole shard: then they
are cut into pieces. Large groups of them are items of their own; the
rest are dealt by hash into parcels, whose number does not grow with the data.
Parcels and large groups are then packed one by one, largest first, each into
the shard whose remaining room points most in the item's direction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import WORD, saved

#: Parcels for each shard: a shard's bytes end within about one parcel of the others'.
PARCELS_PER_SHARD = 256
#: A group larger than this part of a shard, in any measure, is an item of its own.
LARGE = 1 / 64
#: This part of all bytes, in the smallest items, goes where most bytes are missing: that levels what large groups left uneven.
LEVELLING = 1 / 4
#: Parts of a shard whose rows are counted before slots are numbered.
SLOT_PARTS = 1024


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each item, a row of sizes.

    Sizes are taken as parts of a shard's fair share. An item goes where the
    dot product of its sizes and the room left is highest. The last and
    smallest items look at the first measure only, which ends near equal.
    """
    share = items / np.maximum(items.sum(axis=0) / shards, 1)
    room = np.ones((shards, items.shape[1]))
    where = np.zeros(len(items), dtype=np.int64)
    order = np.argsort(-share.max(axis=1), kind="stable")
    dealt = np.cumsum(share[order, 0]) / shards
    for i, so_far in zip(order, dealt):
        where[i] = np.argmax(room @ share[i] if so_far < 1 - LEVELLING else room[:, 0])
        room[where[i]] -= share[i]
    return where


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give each document a shard and a slot in it, the shards' bytes near equal.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``shard``
    and ``slot``, which counts from 0 in each shard. Null texts count as empty
    and are one group. The driver holds the sizes of at most
    ``shards * PARCELS_PER_SHARD`` parcels and of the large groups, of which
    there are at most ``3 * shards / LARGE``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.xxhash64(text).alias("group"),
        F.xxhash64(F.lit(1), text).alias("group_check")), "sized")
    key = ["group", "group_check"]
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.sum("rows").alias("rows")]
    groups = saved(sized.withColumn("rows", F.lit(1).cast("long")).groupBy(*key).agg(*sums), "groups")
    total = groups.agg(*sums).first()
    part = F.greatest(*[F.col(c) * float(shards) / max(total[c] or 0, 1) for c in ("size", "words", "rows")])
    bytes_part = F.col("size") * float(shards) / max(total["size"] or 0, 1)
    parcels = shards * PARCELS_PER_SHARD

    large = (groups.filter(part > LARGE).withColumn("pieces", F.when(bytes_part > 1, F.ceil(bytes_part / LARGE)).otherwise(1))
             .select(*key, "pieces", "size", "words", "rows").orderBy(*key).collect())
    small = (groups.filter(part <= LARGE).groupBy(F.pmod("group", F.lit(parcels)).alias("parcel"))
             .agg(*sums).orderBy("parcel").collect())
    pieces = [(g, piece) for g in large for piece in range(g.pieces)]
    sizes = [[p.size, p.words, p.rows] for p in small]
    for g, _ in pieces:
        # Many copies of a short text count with no greater part of all words and rows than of all bytes: no
        # shard could balance them, and it would get too few bytes for it.
        most = g.size / max(total["size"], 1)
        sizes.append([g.size / g.pieces, min(g.words, most * total["words"]) / g.pieces, min(g.rows, most * total["rows"]) / g.pieces])
    where = pack(np.array(sizes, dtype=float).reshape(-1, 3), shards).tolist()

    spark = docs.sparkSession
    of_parcel = spark.createDataFrame([(p.parcel, s) for p, s in zip(small, where)], "parcel long, parcel_shard int")
    of_group: dict[tuple[int, int], list[int]] = {}
    for (g, _), s in zip(pieces, where[len(small):]):
        of_group.setdefault((g.group, g.group_check), []).append(s)
    of_large = spark.createDataFrame([(*k, v) for k, v in of_group.items()],
                                     "group long, group_check long, piece_shards array<int>")
    piece = F.get("piece_shards", F.pmod(F.xxhash64("doc_id"), F.size("piece_shards")).cast("int"))
    dealt = (sized.join(F.broadcast(of_large), key, "left").withColumn("parcel", F.pmod("group", F.lit(parcels)))
             .join(F.broadcast(of_parcel), "parcel", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce(piece, "parcel_shard").alias("shard")))
    return number_slots(dealt)


def number_slots(dealt: DataFrame) -> DataFrame:
    """Add ``slot``: a document's place in its shard, from 0 without gaps.

    Parts of each shard are counted first, so no task numbers a whole shard.
    """
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (dealt.withColumn("inside", inside).join(ahead, ["shard", "part"])
            .withColumn("slot", (F.col("ahead") + F.col("inside") - 1).cast("long"))
            .drop("part", "inside", "ahead"))
