"""Each operator against a plain recomputation, on small tables with odd rows made up for these tests."""

from __future__ import annotations

import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import (byte_pairs, jobs, language_id, mixing, near_dedup, page_text, permutation_index, sharding,
                            substring_dedup, threshold_search, token_files)
from tests.llm import plain

COLUMNS = "doc_id bigint, text string, lang string, source string, score double, component_id string"


def corpus() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared passages, and empty, null, short and long ones."""
    rng = random.Random(5)
    def text(n):
        return " ".join(rng.choice("the of and rain river stone light Mountain, quick brown.".split()) + rng.choice("abcdef")
                        for _ in range(n))
    docs: dict[int, str | None] = {i: text(rng.choice((20, 60, 150))) for i in range(60)}
    passage = text(30)
    for i in range(60, 75):
        docs[i] = f"{text(25)}  {passage}\n{text(10)}"
    for i in range(75, 90):
        words = docs[i - 75].split()
        words[rng.randrange(len(words))] = "changed"
        docs[i] = " ".join(words)
    docs |= {90: docs[3], 91: docs[3].upper(), 92: None, 93: "", 94: " \n\t", 95: "one", 96: "one", 97: "one two",
             98: text(20_000), 99: "<|endoftext|> émigré 漢字 '' 12.5", 100: "a b " * 40}
    return docs


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 5}" if i % 7 else None, 0.5, "x") for i, t in corpus().items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates(docs, length):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, length).collect()}
    assert found == plain.near_duplicate_groups(corpus(), length)


def test_families_of_many_blocks_keep_their_links(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 50)
    monkeypatch.setattr(near_dedup, "POSTINGS_PER_BLOCK", 2)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, 2).collect()}
    assert found == plain.near_duplicate_groups(corpus(), 2)


def test_repeated_passages(docs):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == plain.without_repeats(corpus(), 13)
    assert found[70][1] >= 30


def test_packing_passages_holds_few_bytes_a_word():
    words = np.char.mod("w%d", np.random.default_rng(5).integers(0, 50_000, 400_000)).tolist()
    texts = [" ".join(words[i:i + 400]) for i in range(0, len(words), 400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    del words, texts
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in substring_dedup._pack(13, 16)(iter([batch]))) == 16
        assert tracemalloc.get_traced_memory()[1] < 120 * 400_000
    finally:
        tracemalloc.stop()


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        return (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)

    texts = spark.range(0, 1500, 1, 1).selectExpr("id as doc_id", "repeat('long ', 4000) as text")
    substring_dedup.remove_repeats(texts)
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    source = {i: f"s{i % 5}" if i % 7 else None for i in corpus()}
    taken, target, size = {}, {}, {}
    for r in rows:
        assert r.size == len(plain.words(corpus()[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        s = source[r.doc_id]
        taken[s], target[s], size[s] = taken.get(s, 0) + r.taken, r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    positions = [r.positions[0] for r in rows if r.positions]
    assert positions == sorted(positions) and 0 <= positions[0] and max(max(r.positions, default=0) for r in rows) <= 1


def test_byte_pairs_equal_the_library(docs):
    from tokenizers import Tokenizer
    content = jobs.tokenizer_json(jobs.BYTE_PAIRS_FILE)
    library = Tokenizer.from_str(content)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, content), content).collect()
    assert len(decoded) == len(corpus())
    assert sorted(decoded) == sorted(byte_pairs.encode_and_decode(docs, content).collect())
    for r in decoded:
        assert r.ids == library.encode(corpus()[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (corpus()[r.doc_id] or "")


def test_byte_pairs_give_the_packed_ids_of_words_in_order():
    from tokenizers import Tokenizer
    content = jobs.tokenizer_json(jobs.BYTE_PAIRS_FILE)
    library, pairs = Tokenizer.from_str(content), byte_pairs.BytePairs(content)
    words = sorted([" other", " others", " the", " thee", "Other", " \u00e9t\u00e9s", "zzzzzzz"])
    expected = [np.array(library.encode(w, add_special_tokens=False).ids, "<i4").tobytes() for w in words]
    for _ in range(2):  # with steps that are new, and with known ones
        assert list(pairs.encode_words(map(str.encode, words))) == expected


def test_languages_are_told_apart(spark):
    words = {"xx": "kala mera tuni salo".split(), "yy": "strug frint blosk grund".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang)
            for i in range(60) for lang in ("xx", "yy")] + [(100, None, "xx"), (101, "12 !?", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language_id.learn_profiles(table.filter("doc_id < 40"))
    found = language_id.identify_languages(table, profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found if r.doc_id < 100)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 100} == {("und", 0.0)}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 90) + str(i // 3)) for i in range(3000)] + [(3000, None), (3001, "")]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).collect()
    texts, sizes, slots, shard_of = dict(rows), [0] * 4, [[] for _ in range(4)], {}
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert max(sizes) <= 1.01 * min(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_copies_share_a_shard_however_many_they_are(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(20, 90) + str(i)) for i in range(4000)] + [(i, "same") for i in range(4000, 4600)]
    rows += [(i, "long copy " * 120) for i in range(4600, 4610)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 16).collect()
    texts, sizes, shards = dict(rows), [0] * 16, {}
    for r in found:
        sizes[r.shard] += r.size
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes) <= 1.02 * min(sizes)


def test_vector_searches(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).round(3)
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    queries = table.filter("vec_id % 100 = 0 or vec_id = 5")
    near, high = {}, {}
    for r in permutation_index.nearest_neighbours(table, queries).orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append(r.vec_id)
    for r in threshold_search.highest_products(table, queries).orderBy("query_id", "rank").collect():
        high.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole, hits = np.floor(vectors * 1024).astype(np.int64), 0
    assert near.keys() == high.keys() == {5, *range(0, 900, 100)}
    for q in near:
        distance, score = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1)), whole @ whole[q]
        distance[q] = np.inf
        hits += len({*near[q]} & {*np.argsort(distance, kind="stable")[:10].tolist()})
        best = [i for i in np.lexsort((np.arange(900), -score)).tolist() if i != q][:10]
        assert high[q] == [(i, score[i]) for i in best]
    assert near[5][:2] == [6, 7]
    assert hits >= 0.9 * 10 * len(near)


def test_nearest_vectors_are_found_in_full_blocks(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "LEAST_RERANKED", 1)
    vectors = np.random.default_rng(6).normal(size=(12_288, 16))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    near = {}
    for r in permutation_index.nearest_neighbours(table, table.filter("vec_id % 200 = 0")).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(found & {*np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11].tolist()}) for q, found in near.items())
    assert len(near) == 62 and hits >= 0.9 * 10 * len(near)


def test_token_files(spark, docs, scratch):
    from tokenizers import Tokenizer
    content = jobs.tokenizer_json(jobs.WORD_PAIRS_FILE)
    library, start = Tokenizer.from_str(content), 0
    token_files.write_token_files(docs, f"{scratch}/tokens", content)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    for doc_id, text in sorted(corpus().items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[doc_id].start, found[doc_id].ids) == (start, ids)
        start += len(ids)


def test_token_encoder_works_on_one_thread(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    token_files._encoder.cache_clear()
    encoder = token_files._encoder(jobs.tokenizer_json(jobs.WORD_PAIRS_FILE))
    words = [b"w%dx" % i for i in range(60_000)]
    process, thread = time.process_time(), time.thread_time()
    encoder.encode([b" ".join(words)])
    thread, process = time.thread_time() - thread, time.process_time() - process
    assert process < 1.2 * thread


def test_token_encoder_holds_few_bytes_a_word():
    token_files._powers.cache_clear()
    encoder = token_files.WordEncoder(jobs.tokenizer_json(jobs.WORD_PAIRS_FILE))
    text = b" ".join(b"w%dx" % i for i in range(100_000))
    tracemalloc.start()
    try:
        encoder.encode([text])
        held, peak = tracemalloc.get_traced_memory()
        assert held < 200 * 100_000 and peak < 700 * 100_000
    finally:
        tracemalloc.stop()


def test_words_that_the_normaliser_splits_leave_others_alone():
    from tokenizers import Tokenizer
    content = jobs.tokenizer_json(jobs.WORD_PAIRS_FILE)
    library, encoder = Tokenizer.from_str(content), token_files.WordEncoder(content)
    # Made up for this test: letters that normalise to two characters, and special tokens written as plain text.
    texts = ["\u0130stanbul is one of many towns", "\u0938\u095c\u0915 river \u0958\u0932\u092e stone", "many towns, One river. stone",
             "Some <|ENDOFTEXT|> A<|endoftext|>B <|StartOfText|>. End", " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(4).integers(0, 40, 3000).astype(np.uint32)
    stored = token_files.WaveletMatrix(token_files.WaveletMatrix.build(ids))
    assert (stored.all() == ids).all()
    assert [stored[i] for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    places = np.flatnonzero(ids == 17)
    assert stored.count(17) == len(places) and stored.count(17, 1000) == (places < 1000).sum() and stored.count(99) == 0
    assert [stored.find(17, n) for n in range(len(places))] == places.tolist()


def test_page_text_leaves_templates_out(spark):
    page = ("<html><head><title>T</title></head><body><div class='top'>Site {host}</div><nav>Menu</nav><article><h1>Title {i}"
            "</h1><p>First  &amp; <b>bold{i}</b><br>line<p>Same words<div>Get our app</div></article>"
            "<div class='comments'>Nice {i}</div><script>if (a</b>) {{}}</script><footer>F</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i=i, host="a")) for i in range(8)] + [
        (8, None, None), (9, "https://b.example/", "<p>Only text"), (10, "x", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\n\nFirst & bold{i} line\n\nSame words" for i in range(8))
    assert (found[8], found[9], found[10]) == ("", "Only text", "")


@pytest.mark.parametrize("script", ["for(i=0;i<n;i++)x(i)", "<!-- x()", "a='<b';", "if (a</b) x('</scripts>')"])
def test_scripts_end_at_their_own_end_tag(script):
    page = f"<body><script>{script}</SCRIPT ><article><p>One</p><script>{script}</script><p>Two</p></article><script>{script}"
    assert page_text.main_text(page, set()) == "One\n\nTwo"


def test_names_remove_whole_blocks_only_and_never_the_article():
    page = """<div class="page search"><article class="post search"><h2 id="how-to-share-files">Share</h2><p id="login">Log in
        <b class="alert">now</b></p><div class="tag-search">Found</div><div class="wide ad">Buy</div></article></div>"""
    assert page_text.main_text(page, set()) == "Share\n\nLog in now\n\nFound"
    assert page_text.main_text("<article>A</article><div id=comments><article>B</article></div>", set()) == "A"


def test_copies_of_an_article_are_no_template(spark):
    one = "<article><div class=entry><div>First part</div><div>Second part</div></div></article>"
    rows = ([(i, f"https://a.example/{i}", one) for i in range(6)]
            + [(i, f"https://a.example/{i}", f"<article><div>Text {i}</div></article>") for i in range(6, 12)]
            + [(i, f"https://b.example/{i}", f"<article><div class=entry>The only article of this site</div><div>{i}</div></article>")
               for i in range(12, 18)]
            + [(i, f"page{i}", f"<div>Unrelated {i}</div><div>Same</div>") for i in range(18, 24)])
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(found[i] == "First part\n\nSecond part" for i in range(6))
    assert all(found[i] == f"The only article of this site\n\n{i}" for i in range(12, 18))
    assert all(found[i] == f"Unrelated {i}\n\nSame" for i in range(18, 24))


def test_what_few_of_a_sites_articles_share_is_a_template_unless_it_is_a_line(spark):
    page = "<article><div>Text {i}</div><div>Yes {k}</div><ul><li>Salt {k}</li><li>{i}</li></ul><div class=x7>Buy {k}</div></article>"
    rows = [(i, f"https://a.example/{i}", page.format(i=i, k=i % 12)) for i in range(60)]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Text {i}\n\nYes {i % 12}\n\nSalt {i % 12}\n\n{i}" for i in range(60)}


def test_what_few_articles_share_stays_if_it_is_prose_code_lists_or_tables(spark):
    shared = ("<div class='highlight'><pre>pip install numpy</pre></div><div class=t><table><tr><td>1</td><td>2</td></tr></table></div>"
              "<section><p>See the guide.</p><ul><li>One</li></ul></section>")
    page = "<article><div>Text {i}</div>{shared}<div class=x7><a href=/x>Buy</a> now</div></article>"
    rows = [(i, f"https://a.example/{i}", page.format(i=i, shared=shared if i < 4 else "")) for i in range(200)]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Text {i}" + ("\n\npip install numpy\n\n1\n\n2\n\nSee the guide.\n\nOne" if i < 4 else "") for i in range(200)}


def test_a_form_around_the_page_is_the_page():
    field = "<form><label>Mail</label><input></form>"
    assert page_text.main_text(f"<body><form id=aspnetForm><div>Menu</div><article><p>One</p>{field}</article></form>", set()) == "One"
    long = "A page of an old site. " * 9
    assert page_text.main_text(f"<body><form id=aspnetForm><p>{long}</p></form>{field}", set()) == long.strip()
    assert page_text.main_text(f"<body><p>{long}</p>{field}", set()) == long.strip()


def test_empty_tables_give_empty_results(spark, nothing, scratch):
    content = jobs.tokenizer_json(jobs.BYTE_PAIRS_FILE)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    token_files.write_token_files(nothing, f"{scratch}/tokens", jobs.tokenizer_json(jobs.WORD_PAIRS_FILE))
    for result in (near_dedup.near_duplicates(nothing), substring_dedup.remove_repeats(nothing), mixing.mix_sources(nothing),
                   byte_pairs.decode_ids(byte_pairs.encode_texts(nothing, content), content),
                   language_id.identify_languages(nothing, language_id.learn_profiles(nothing)),
                   sharding.assign_shards(nothing), permutation_index.nearest_neighbours(vectors, vectors),
                   threshold_search.highest_products(vectors, vectors),
                   token_files.read_token_files(spark, f"{scratch}/tokens"),
                   page_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert result.collect() == []


def test_rows_without_ids_and_repeated_rows_stay(spark, scratch):
    text = "a b c d e f g h i j k l m n o p"
    rows = spark.createDataFrame([(None, text), (None, None), (1, text), (1, text), (2, text)], "doc_id bigint, text string")
    rows = rows.selectExpr("*", "'s' source")
    token_files.write_token_files(rows, f"{scratch}/tokens", jobs.tokenizer_json(jobs.WORD_PAIRS_FILE))
    for result in (near_dedup.near_duplicates(rows), substring_dedup.remove_repeats(rows), mixing.mix_sources(rows),
                   sharding.assign_shards(rows, 2), token_files.read_token_files(spark, f"{scratch}/tokens")):
        assert result.count() == 5
