"""The jobs as they run on a folder of tables: every column against a plain version. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import jobs
from tests.llm import plain


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    stems = {"en": "the river light stone over morning", "de": "der Fluss über Stein Morgen nicht"}
    texts = {i: " ".join(rng.choice(stems["de" if i % 3 == 0 else "en"].split()) + rng.choice(("", "", "s", "en", ".", ","))
                         for _ in range(rng.choice((60, 90, 200)))) for i in range(60)}
    texts[61] = texts[5]
    texts[62] = texts[6] + " " + texts[8]
    return texts | {63: None, 64: "", 65: " \n", 66: "12 %", 67: texts[7] * 200}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "de" if i % 3 == 0 else "en", f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{path}/documents.parquet")
    pages = [(1, "https://a.example/1", "<article><p>One &amp; two</p><p>é</p></article>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist(), i % 10) for i, v in enumerate(vectors)],
                          "vec_id bigint, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_passages_and_families(spark, folder, texts):
    found = jobs.repeated_passages_removed(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    assert by_id(found) == {i: (n, gone, sha(kept)) for i, (n, gone, kept) in plain.without_repeats(texts, 13).items()}
    groups = jobs.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert by_id(groups) == {i: (n, c, i == c) for i, (n, c) in plain.near_duplicate_groups(texts, 2).items()}


def test_encoded_documents_and_token_files(spark, folder, texts):
    library = Tokenizer.from_str(jobs.tokenizer_json(jobs.BYTE_PAIRS_FILE))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert by_id(jobs.encoded_documents(spark, folder)) == {
        i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    library, start, expected = Tokenizer.from_str(jobs.tokenizer_json(jobs.WORD_PAIRS_FILE)), 0, {}
    for i in sorted(texts):
        x = library.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        expected[i] = start, len(x), zlib.crc32(np.array(x, "<u4").tobytes())
        start += len(x)
    assert by_id(jobs.tokens_on_disk(spark, folder)) == expected


def test_languages_shards_mix_and_pages(spark, folder, texts):
    for i, (held_out, lang, score) in by_id(jobs.document_languages(spark, folder)).items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert lang == ("und" if i in (63, 64, 65, 66) else lang) and (i >= 60 or lang == ("de" if i % 3 == 0 else "en"))
    shards = by_id(jobs.document_shards(spark, folder))
    assert {i: s[:3] for i, s in shards.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes") for i, t in texts.items()}
    assert shards[5][3] == shards[61][3] and all(s[5] is None for s in shards.values())
    mix = jobs.source_mix(spark, folder).select("doc_id", "size", "source_size", "target", "taken")
    assert [t for _, t in mix.dtypes] == ["bigint", "bigint", "bigint", "double", "bigint"]
    assert {i: r[0] for i, r in by_id(mix).items()} == {i: len(plain.words(t)) for i, t in texts.items()}
    assert by_id(jobs.page_texts(spark, folder)) == {1: ("https://a.example/1", "One & two\n\né", 12), 2: (None, "", 0)}


def test_vector_jobs(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    vectors = np.array([r.embedding for r in rows], dtype=float)
    whole, near, high = np.floor(vectors * 1024).astype(np.int64), [], []
    for q in (0, 100, 200):
        distance, score = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1)), whole @ whole[q]
        near += [(q, k, i, pytest.approx(distance[i])) for k, i in enumerate(np.argsort(distance, kind="stable")[1:11].tolist(), 1)]
        best = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:10]
        high += [(q, k, i, score[i]) for k, i in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, folder).collect())) == near
    assert sorted(map(tuple, jobs.highest_scoring_vectors(spark, folder).collect())) == high


def test_pipeline_stages(spark, folder, texts):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), list(corpus_pipeline.COLUMNS)
    known = corpus_pipeline.identify_languages(spark, docs, folder)
    assert known.columns == columns and {r.doc_id for r in known.collect()} == texts.keys() - {63, 64, 65, 66}
    single = corpus_pipeline.drop_near_duplicates(spark, known, folder)
    groups = plain.near_duplicate_groups({r.doc_id: r.text for r in known.collect()}, 5)
    assert single.columns == columns and {r.doc_id for r in single.collect()} == {i for i, (_, c) in groups.items() if i == c}
    cut = corpus_pipeline.cut_repeated_passages(spark, single, folder)
    kept = plain.without_repeats({r.doc_id: r.text for r in single.collect()}, 13)
    assert cut.columns == columns and {r.doc_id: len(plain.words(r.text)) for r in cut.collect()} == {i: n - gone for i, (n, gone, _) in kept.items()}
    mixed = corpus_pipeline.mix_sources(spark, cut, folder)
    assert mixed.columns == columns and mixed.count() > 0
    encoded = corpus_pipeline.encode(spark, mixed, folder)
    assert encoded.count() == mixed.count() and {r.text for r in encoded.collect()} == {r.text for r in mixed.collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
