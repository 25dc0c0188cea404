"""Erasing the holder name and account id of deleted accounts from every table, while their transactions stay.

An account's id becomes a token that is the same in all tables. Tokens are keyed
hashes; the key is drawn for one erasure and then forgotten, so nobody can find
an id again by trying them all.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.operators.bronze import type_transactions
from ledgerflow.streaming.state import COMPRESSION

_TEXT = r'"(?:[^"\\]|\\.)*"'


class ErasureIncomplete(RuntimeError):
    """A written table still holds an erased account id."""


def id_key(c: str = "account_id") -> Column:
    """An id without spaces at both ends and with A-Z as a-z."""
    return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)


def erased_ids(deleted: DataFrame, source: DataFrame) -> DataFrame:
    """The keys of deleted accounts, each with the ids that the source still holds and that differ from it in case or spaces only."""
    living = source.groupBy(id_key().alias("_key")).agg(F.collect_set("account_id").alias("_living"))
    return deleted.select(id_key().alias("_key")).distinct().join(living, "_key", "left")


def _mark(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: whether the account of the row is to be erased."""
    matched = rows.withColumn("_key", id_key()).join(erased.withColumn("_gone", F.lit(True)), "_key", "left")
    living = F.coalesce(F.array_contains("_living", F.col("account_id")), F.lit(False))
    return matched.withColumn("_erased", F.coalesce("_gone", F.lit(False)) & ~living).drop("_gone", "_living")


def _token(key: str) -> Column:
    return F.sha2(F.concat(F.lit(key), F.col("_key")), 256)


def erase_rows(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """The table without the erased values, and with ``_erased`` for rows that changed."""
    new = {"account_id": F.when(F.col("_erased"), _token(key)).otherwise(F.col("account_id"))}
    if "customer_name" in rows.columns:
        new["customer_name"] = F.when(~F.col("_erased"), F.col("customer_name"))
    return _mark(rows, erased).withColumns(new).select(*rows.columns, "_erased")


def _bytes_as_text(c: Column) -> Column:
    """Bytes as one character each, so that text can be searched whatever its encoding."""
    return F.lower(F.decode(c, "ISO-8859-1"))


def _stretches(text: Column, n: int) -> Column:
    """All stretches of ``n`` characters; the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))


def unreadable_with_id(typed: DataFrame, erased: DataFrame) -> DataFrame:
    """Distinct bodies that cannot be read as an event but hold an erased id somewhere.

    All stretches of a body that are as long as an id are looked up, so bodies
    and ids meet by equality. Only unreadable bodies are taken apart.
    """
    ids = erased.select(_bytes_as_text(F.encode("_key", "UTF-8")).alias("part")).filter("part != ''")
    lengths = [r[0] for r in ids.select(F.length("part")).distinct().collect()]
    text = _bytes_as_text(F.col("body"))
    parts = [_stretches(text, n) for n in lengths]
    bodies = typed.filter("NOT _body_ok").select("body").distinct()
    found = F.explode(F.array_distinct(F.concat(*parts))) if parts else F.explode(F.array().cast("array<string>"))
    return bodies.select("body", found.alias("part")).join(ids, "part").select("body").distinct()


def erase_raw(raw: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """Raw records with both values replaced inside the body; an unreadable body that holds an erased id is emptied.

    Only the two values are exchanged; the rest of the text stays as it landed.
    """
    typed = type_transactions(raw).select(*raw.columns, "account_id", "_body_ok")
    text = F.regexp_replace(F.col("body").cast("string"), r'("account_id"\s*:\s*)' + _TEXT, F.concat(F.lit('$1"'), _token(key), F.lit('"')))
    text = F.regexp_replace(text, r'("customer_name"\s*:\s*)(?:' + _TEXT + r"|[^\s,}]+)", F.lit("$1null"))
    readable = _mark(typed.filter("_body_ok"), erased).withColumn("body", F.when(F.col("_erased"), text.cast("binary")).otherwise(F.col("body")))
    hits = unreadable_with_id(typed, erased).withColumn("_hit", F.lit(True))
    others = (typed.filter("NOT _body_ok").join(hits, "body", "left").withColumn("_erased", F.coalesce("_hit", F.lit(False)))
              .withColumn("body", F.when(F.col("_erased"), F.lit(b"")).otherwise(F.col("body"))))
    return readable.select(*raw.columns, "_erased").unionByName(others.select(*raw.columns, "_erased"))


def erase_accounts(tables: Mapping[str, DataFrame], deleted: DataFrame, source: DataFrame, key: str, root: str) -> list[tuple[str, int, int]]:
    """Write every table anew under ``root`` without the deleted accounts; returns name, rows and changed rows of each.

    ``raw_transactions`` carries its ids inside bodies, the others in a column. The
    written tables are searched for erased ids; ``ErasureIncomplete`` is raised if one is left.
    """
    erased, counts = erased_ids(deleted, source).persist(), []
    for name, rows in tables.items():
        in_bodies, seen = name == "raw_transactions", Observation()
        clean = (erase_raw if in_bodies else erase_rows)(rows, erased, key)
        counted = clean.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_erased").alias("changed"))
        counted.drop("_erased").write.mode("overwrite").parquet(f"{root}/{name}", compression=COMPRESSION)
        written = rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")
        left = _mark(type_transactions(written).select("account_id"), erased) if in_bodies else _mark(written, erased)
        if not left.filter("_erased").isEmpty():
            raise ErasureIncomplete(f"{name} still holds an erased account id")
        counts.append((name, seen.get["rows"], seen.get["changed"]))
    erased.unpersist()
    return counts
