"""The operators applied to the tables of a folder, with production settings.

Each job takes ``(spark, folder)`` and returns a row for each document, page or
answer. Long outputs are returned as their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (byte_pairs, language_id, mixing, near_dedup, page_text, permutation_index,
                            quality_rules, sharding, substring_dedup, threshold_search, token_files)
from ledgerflow.llm.batches import source_table
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table

BYTE_PAIRS_FILE = "byte_bpe_50k.json"
WORD_PAIRS_FILE = "word_bpe_49k.json"
#: Documents are dealt into this many parts by id; one of them is held out when profiles are learned.
FOLDS, HELD_OUT = 4, 2
#: One vector in so many, by id, is a query.
QUERY_STEP = 100


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose word pairs overlap by 80 % or more, grouped; the first of each group is kept."""
    return near_dedup.near_duplicates(source_table(spark, folder, "documents"), shingle_words=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix of one and a half times the corpus takes of each document."""
    return mixing.mix_sources(source_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document has."""
    cut = substring_dedup.remove_repeats(source_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.extract_text(source_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    tokenizer = tokenizer_json(BYTE_PAIRS_FILE)
    decoded = byte_pairs.encode_and_decode(source_table(spark, folder, "documents"), tokenizer)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    docs = source_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.filter(~held_out).select("lang", "text"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes, words and rows; equal texts share one."""
    dealt = sharding.assign_shards(source_table(spark, folder, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours that the permutation index finds for every hundredth vector."""
    vectors = source_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return permutation_index.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def highest_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products with every hundredth vector, exactly."""
    vectors = source_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return threshold_search.highest_products(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def tokens_on_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, with a checksum of the ids read back from them."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(source_table(spark, folder, "documents"), path, tokenizer_json(WORD_PAIRS_FILE))
    stored = token_files.read_token_files(spark, path)
    return token_files.with_checksums(stored)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is worth keeping, by fixed rules and by cutoffs tested on labelled documents."""
    judged = quality_rules.judge_documents(source_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
