"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept, and is written before
the next one starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pairs, language_id, mixing, near_dedup, substring_dedup
from ledgerflow.llm.batches import saved, source_table
from ledgerflow.llm.jobs import BYTE_PAIRS_FILE, tokenizer_json

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents whose letter sequences match no language better than this are rejected.
LEAST_SCORE = 0.1


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language; documents without letters, or like no known language, go."""
    profiles = language_id.learn_profiles(docs.select("lang", "text"))
    found = language_id.identify_languages(docs.select(*COLUMNS), profiles)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    return found.filter(known).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose runs of five words overlap by 80 % or more."""
    groups = near_dedup.near_duplicates(docs, shingle_words=5, percent=80)
    return docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that an earlier document has out of the texts; other texts stay as they are."""
    cut = substring_dedup.remove_repeats(docs, carry=[c for c in COLUMNS if c != "doc_id"])
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each source its share: documents repeat as often as the mix reads them, in training order."""
    mixed = mixing.mix_sources(docs)
    read = mixed.select("doc_id", F.explode("positions").alias("position"))
    return docs.join(read, "doc_id").orderBy("position", "doc_id").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return byte_pairs.encode_and_decode(docs, tokenizer_json(BYTE_PAIRS_FILE))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = source_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
