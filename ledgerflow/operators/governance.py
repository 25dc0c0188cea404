"""Governance: masking personal columns and classifying columns by content."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import first_match

# Default readers allowed to see personal columns unmasked.
ALLOWED_ROLES = ["compliance"]


def mask_columns(df: DataFrame, role: str, key: str, allowed_roles: Sequence[str] = ALLOWED_ROLES,
                 redact: Sequence[str] = ("customer_name",), tokenize: Sequence[str] = ("account_id",)) -> DataFrame:
    """Mask personal columns for readers without a compliance need.

    ``redact`` columns become a fixed mask that reveals no letter; ``tokenize``
    columns become a SHA-256 token of the value and the secret ``key``, equal for
    equal values, so counts and joins by the column still work. Whoever has the
    key can find the ids again by trying them all: keep it from the readers. NULL stays NULL. Allowed roles see
    the input unchanged. This is a transform, not access control.
    """
    if role in allowed_roles:
        return df
    if not key:
        raise ValueError("masking needs a secret key")
    repl = {c: F.when(F.col(c).isNotNull(), F.lit("*****")) for c in redact}
    repl.update({c: F.sha2(F.concat(F.lit(key + ":"), F.col(c)), 256) for c in tokenize})
    return df.withColumns(repl)


#: Label, category, column names, column types and the pattern of values, in order of precedence. The
#: values of a text column must fit; names alone decide for numbers.
RULES = [
    ("email", "personal", r".*", "string", r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$"),
    ("account_number", "personal", r".*", "string", r"^\s*[Aa][Cc][Cc]\d{5,}\s*$"),
    ("person_name", "personal", r"(customer|holder|payer|person|first|last|full).*name", "string", r"^[^\d@]*\p{L}[^\d@]*$"),
    ("country", "personal", r"country|nation", "string", r"^[^\d@]*\p{L}[^\d@]*$"),
    ("currency_code", "financial", r"currency", "string", r"^\s*[A-Za-z]{3}\s*$"),
    ("amount", "financial", r"amount|balance|volume|price|rate", "double|float|int|bigint|decimal.*", None),
]


def classify_columns(tables: Mapping[str, DataFrame], min_rate: float = 0.8) -> DataFrame:
    """The columns that hold personal or financial data, each with one label.

    A rule fits if a column's name and type do and, for text, at least
    ``min_rate`` of its values; the first rule that fits gives the label. One
    aggregation per table computes all shares.
    """
    parts = []
    for table, df in tables.items():
        labels = []
        for name, dtype in df.dtypes:
            fitting = [r for r in RULES if re.search(r[2], name, re.IGNORECASE) and re.fullmatch(r[3], dtype)]
            shares = [F.lit(1.0) if pattern is None else F.coalesce(F.try_divide(
                F.count_if(F.col(name).rlike(pattern)), F.count(name)), F.lit(0.0)) for *_, pattern in fitting]
            if fitting:
                labels.append(first_match([(share >= min_rate, F.struct(
                    F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                    F.lit(label).alias("label"), F.lit(category).alias("category"), share.cast("double").alias("match_rate")))
                    for (label, category, *_), share in zip(fitting, shares)]))
        if labels:
            parts.append(df.agg(F.array_compact(F.array(*labels)).alias("found")).select(F.inline("found")))
    return functools.reduce(DataFrame.unionByName, parts)


#: Two to this power counters estimate distinct values, with a standard error of 0.8 percent.
SKETCH_SIZE = 14


def text_pattern(value: str) -> Column:
    """Text with each run of letters as A and each run of decimal digits as 9."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "A"), r"\p{Nd}+", "9")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column: rows, NULLs, estimated distinct values, and the most frequent text pattern with its count.

    Distinct values are estimated within about one percent; the rest is exact.
    Equally frequent patterns are ordered by code points. Patterns are NULL for
    columns that hold no text.
    """
    parts = []
    for table, df in tables.items():
        counts = df.agg(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(
                F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_SIZE)), F.lit(0)).cast("double").alias("distinct_values")) for c in df.columns]).alias("c"))
        texts = [c for c, dtype in df.dtypes if dtype == "string"]
        values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text_pattern(c).alias("pattern"))
                                               for c in texts])).alias("v")) if texts else None
        profile = counts.select(F.inline("c"))
        if values is None:
            profile = profile.withColumns({"top_pattern": F.lit(None).cast("string"), "pattern_count": F.lit(None).cast("bigint")})
        else:
            top = (values.select("v.*").filter("pattern is not null").groupBy("column_name", "pattern").agg(F.count("*").alias("n"))
                   .groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("less"), "pattern")).alias("top")))
            profile = profile.join(top, "column_name", "left").select(
                *profile.columns, F.col("top.pattern").alias("top_pattern"), (-F.col("top.less")).alias("pattern_count"))
        parts.append(profile.select(F.lit(table).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionByName, parts)
