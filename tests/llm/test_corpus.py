"""Corpus operators on small hand-written rows and against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import (
    exact_dedup, mixing, near_duplicates, packing, rare_words, repeated_passages, sharding, token_counts,
    toxicity, url_rules, vector_search,
)
from tidewater.llm.tokens import encoder, vocabulary_folder
from tidewater.session import new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, key int"
LINE = "A line of fifty bytes that is repeated many times."
PROSE = " ".join(f"word{n * 7919 % 1000}" for n in range(400))

# Made-up rows for the tests: nulls, empty and long texts, copies in another
# case, near copies, repeated rows, and columns named like internal ones.
ROWS = [
    (1, "Same Text", "en", "a", 9, 1, 1), (2, "same text", "en", "a", 9, 1, 1),
    (3, None, None, None, None, None, None), (4, "", "en", "b", 0, 0, 0),
    (5, "ÄRGER", "de", "b", 5, 0, 0), (6, "ärger", "de", "b", 5, 0, 0),
    (7, PROSE, "en", "a", 1, 0, 0), (8, PROSE.replace("word0 ", "other ", 1), "en", "a", 1, 0, 0),
    (9, PROSE, "en", "c", 1, 0, 0), (10, LINE * 9, "en", "c", 1, 0, 0),
    (11, "x" * 30_000, "en", "a", 1, 0, 0), (12, "short " + LINE * 2, "en", None, 1, 0, 0),
    (12, "short " + LINE * 2, "en", None, 1, 0, 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for row in ROWS:
        groups[fold(row[1])].append(row[0])
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(none).count() == 0
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({max(v) for v in groups.values()})


def test_full_buckets_split(spark):
    keys = spark.range(2_000).select(F.xxhash64("id").alias("key"))
    directory = exact_dedup.bucket_directory(keys, capacity=100).collect()
    assert len({r.slot for r in directory}) == len(directory)
    assert len({r.bucket for r in directory}) >= 20


def test_pivot_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)) / 4)]
    vectors += [(300 + i, vectors[0][1]) for i in range(9)]
    odd = [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float32).astype(float))
    want = []
    for q in range(0, len(vectors), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:5]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_block_search_with_many_groups():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(900, 6)) * rng.choice([1, 40, 300], size=(900, 1)))
    vectors[300:600] = vectors[0]
    ids = rng.permutation(900)
    got = vector_search.search_block(ids[::50], vectors[::50], ids, vectors, 5)
    want = []
    for query_id, scores in zip(ids[::50], vectors[::50] @ vectors.T):
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:5]
        want += [(query_id, ids[i], int(scores[i])) for i in best]
    assert sorted(got) == sorted(want)


def test_pivots_rule_out_distant_groups():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(2, 16)) * 100
    near, far = (np.floor(c + rng.normal(size=(50, 16))) for c in centres)
    pivots = vector_search.pivot_vectors(16)
    own = vector_search.distances(near, pivots)
    bounds = [vector_search.score_bounds(near, own, group, vector_search.distances(group, pivots))
              for group in (near, far)]
    assert (bounds[0] >= (near @ near.T).max(axis=1)).all() and (bounds[1] >= (near @ far.T).max(axis=1)).all()
    assert (bounds[1] < np.sort(near @ near.T, axis=1)[:, -6]).all()


def test_longest_url_rule_wins(spark):
    urls = [("http://WWW.Example.net/en/x?q", "example.net/en/", "allow"),
            ("http://example.net/fr/", "net/", "block"), ("http://example.net", None, "allow"),
            ("https://notexample.com/de/", None, "allow"),
            ("https://a.b.example.com/de/1#t", "example.com/de/", "block"),
            ("no scheme", None, "allow"), (None, None, "allow"), ("x://org/fr/", "org/fr/", "allow")]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, path string")
    rules = url_rules.rule_table(spark, url_rules.DEFAULT_RULES)
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_near_duplicates(docs, none):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].class_id for i in (7, 8, 9)] == [7, 7, 7]
    assert (got[7].links, got[7].copies, got[8].links, got[1].links) == (1, 2, 1, 0)
    assert got[2].class_id == 1 and got[4].class_id == 3
    assert near_duplicates.near_duplicates(none).count() == 0
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and not {8, 9} & {r.doc_id for r in kept.collect()}


def test_different_symbols_are_no_copies(spark):
    rows = spark.createDataFrame([(1, "→ →"), (2, "☀ ☁"), (3, "→ →"), (4, ""), (5, None)],
                                 "doc_id bigint, text string")
    kept = near_duplicates.without_near_duplicates(rows)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_near_duplicates_of_odd_rows(spark):
    changed = PROSE.replace("word0 ", "other ", 1)
    rows = spark.createDataFrame([(None, PROSE), (1, None), (2, ""), (3, PROSE), (3, PROSE), (4, changed), (5, "word0")],
                                 "doc_id bigint, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(rows).collect()))
    assert got == [(1, 1, 0, 2), (2, 1, 0, 2), (3, 3, 1, 2), (3, 3, 1, 2), (4, 3, 1, 1), (5, 5, 0, 1)]


def test_texts_are_split_into_words():
    for text in ("", " ", "One, TWO_2;three\x1cfour\x00", "Größe – “naïve” İx\u00a0½", "日本 語"):
        assert near_duplicates.words_of(text) == re.findall(r"\w+", text.lower())


def test_bands_hold_the_least_hashes():
    runs = np.unique(np.random.default_rng(8).integers(0, 1 << 63, 1_100, dtype=np.uint64))
    factors, summands = near_duplicates.hash_functions(6)
    least = [min((int(run) * int(a) + int(b)) % 2**64 for run in runs) for a, b in zip(factors, summands)]
    want = [xxhash.xxh64_intdigest(np.array(least[at:at + 3], dtype=np.uint64).tobytes()) - 2**63 for at in (0, 3)]
    assert near_duplicates.band_hashes(runs, 2, 3) == want


def test_toxic_words_are_found(spark):
    # Made-up training texts; "grumble" stands for an insult.
    rng = np.random.default_rng(5)
    plain = [" ".join(f"w{n}" for n in rng.integers(0, 300, 40)) for _ in range(200)]
    toxic = np.arange(200) % 4 == 0
    texts = [t + " grumble " + t[:9] if bad else t for t, bad in zip(plain, toxic)]
    field = toxicity.fit_field(texts, toxic)
    rows = spark.createDataFrame([(1, "w1 w2 Grumble w3"), (2, "w1 w2 w3"), (3, None), (4, "")],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r for r in toxicity.score_documents(rows, field).collect()}
    assert [got[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [(s.start, s.end) for s in got[1].spans] == [(6, 13)]
    assert toxicity.fit_field([], np.zeros(0, dtype=bool)).weights == {}


def test_repeated_passages(docs, none):
    seen, want = set(), {}
    for doc_id, text, *_ in ROWS[:-1]:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()),
                        hashlib.sha256(kept).hexdigest())
    got = repeated_passages.remove_repeats(docs).collect()
    assert len(got) == len(ROWS) and {r[0]: tuple(r[1:]) for r in got} == want
    assert repeated_passages.remove_repeats(none).count() == 0


def test_token_totals_follow_changes(spark):
    store = new_run_dir(spark, "test-totals")
    schema = "source string, lang string, tokenizer string, sign int, tokens bigint"
    first = spark.createDataFrame([("a", "en", "v1", 1, 10), (None, None, "v1", 1, 5)], schema)
    # A revised document, and one that is taken away.
    second = spark.createDataFrame([("a", "en", "v1", -1, 10), ("a", "en", "v1", 1, 12),
                                    (None, None, "v1", -1, 5)], schema)
    for batch, rows in (("1", first), ("2", second), ("2", second)):
        token_counts.commit_batch(rows, store, batch)
    assert [tuple(r) for r in token_counts.totals(spark, store).collect()] == [("a", "en", "v1", 1, 12)]


def test_new_versions_count_their_changes_only(spark, docs, none, monkeypatch):
    store, folder = new_run_dir(spark, "test-versions"), vocabulary_folder(None)

    def totals(rows):
        want = defaultdict(lambda: [0, 0])
        for _, text, lang, source, *_ in rows:
            want[source, lang][0] += 1
            want[source, lang][1] += len(encoder(folder).encode(text or ""))
        return {(*key, *sums) for key, sums in want.items()}

    def found():
        return {(r.source, r.lang, r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}

    token_counts.commit_version(docs, store, "1")
    assert found() == totals(ROWS)
    # One copy of a repeated row goes, one document is revised, one moves to another source,
    # one is taken away, and a null text is repeated.
    later = ROWS[:-1] + [ROWS[2]]
    later[0] = (1, "Another text", *ROWS[0][2:])
    later[3] = (4, "", "en", "c", 0, 0, 0)
    del later[6]
    revised = spark.createDataFrame(later, SCHEMA)
    for _ in range(2):
        token_counts.commit_version(revised, store, "2", earlier="1")
        assert found() == totals(later)
    sums = spark.read.parquet(f"{store}/batch=2")
    assert {(r.source, r.lang): r.documents for r in sums.collect()} == {
        ("a", "en"): -1, ("b", "en"): -1, ("c", "en"): 1, (None, "en"): -1, (None, None): 1}
    token_counts.commit_version(none, store, "3", earlier="2")
    assert found() == set()


def test_stages_keep_columns_named_like_internal_ones(spark):
    names = ["row", "col", "copies", "_copies", "_digest", "_verdict", "text_sha256", "keep_id", "score", "digest"]
    rows = spark.createDataFrame([(i, f"text {i // 2} of some words", "en", "a") for i in (0, 1, 2, 2, 4)],
                                 "doc_id bigint, text string, lang string, source string")
    rows = rows.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    field = toxicity.fit_field(["you vile fool", "a fine day"] * 20, np.array([True, False] * 20))
    for result in (toxicity.without_toxic(rows, field), exact_dedup.without_exact_duplicates(rows),
                   near_duplicates.without_near_duplicates(rows), mixing.documents_of_mix(rows)):
        assert result.columns == rows.columns
        kept = result.collect()
        assert kept and all(r[name] == f"{name}{r.doc_id}" for r in kept for name in names)


def test_packing_keeps_every_token(docs, none):
    folder = vocabulary_folder(None)
    ids = {r[0]: np.array([*encoder(folder).encode(r[1] or "", allowed_special="all"), 0], "<u4")
           for r in ROWS}
    pieces = packing.pack_documents(docs).toPandas()
    assert pieces["length"].sum() == sum(len(ids[r[0]]) for r in ROWS)
    for p in pieces.itertuples():
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert crc32(part.tobytes()) == p.ids_crc32 and len(ids[p.doc_id]) == p.doc_tokens
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence["length"].sum()
        assert total <= 1024 and total & (total - 1) == 0
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert packing.pack_documents(none).count() == 0


def test_related_documents_share_a_shard(spark):
    # Made-up texts: one subject each, among common words.
    subjects = "violin glacier mortgage dolphin parliament volcano cricket vaccine cathedral tractor".split()
    rng = np.random.default_rng(11)
    texts = [(i, " ".join([f"w{n}" for n in rng.integers(0, 99, 20)] + [subjects[i % 10]]))
             for i in range(12_000)]
    pieces = packing.pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).toPandas()
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
    shard = pieces["sequence_id"] // 2 ** 32
    assert shard.nunique() > 4 and shard.value_counts().max() < 4_000
    # The end of a shard may cut a subject in two.
    homes = pieces.groupby([pieces["doc_id"] % 10, shard])["doc_id"].nunique().groupby(level=0).max()
    assert homes.min() >= 500 and homes.mean() > 600


def test_every_document_counts_when_shards_are_formed(spark):
    # Made-up texts: 10 subjects of very different sizes.
    texts = spark.range(8_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("subject "), F.floor(F.log2(F.col("id") + 1))).alias("text"))
    pieces = packing.pack_documents(texts).toPandas()
    sizes = pieces.groupby(pieces["sequence_id"] // 2 ** 32)["doc_id"].nunique()
    assert len(sizes) == 6 and sizes.max() <= 1_334 + 5


def test_documents_with_a_rare_word_meet_in_a_large_corpus(spark):
    # Made-up texts of common words; every two share one word that no other has.
    rng = np.random.default_rng(17)
    common, letters = ["".join(rng.choice(list("aeioubdfg"), 5)) for _ in range(99)], "klmnprstvz"
    texts = [(i, " " + " ".join([*rng.choice(common, 40), "".join(letters[int(d)] for d in f"{i % 3_000:04}")]))
             for i in range(6_000)]
    pieces = packing.pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).toPandas()
    windows = pieces.groupby("doc_id")["sequence_id"].agg(set)
    assert (pieces["sequence_id"] // 2 ** 32).nunique() > 3
    assert all({w >> 32 for w in windows[i]} == {w >> 32 for w in windows[i + 3_000]} for i in range(3_000))
    # A window may be full just before the second one.
    assert np.mean([bool(windows[i] & windows[i + 3_000]) for i in range(3_000)]) > 0.98


def test_every_document_is_grouped_with_one_of_its_nearest(spark):
    # Made-up words of few letters, so that they are shared by chance.
    rng, folder = np.random.default_rng(19), vocabulary_folder(None)
    texts = ["".join(f" {''.join(rng.choice(list('abcde'), 4))}" for _ in range(rng.integers(1, 12)))
             for _ in range(900)]
    words = [{*text.split(), "the end"} for text in texts]
    held = Counter(word for found in words for word in found)
    rows = [(i, bytearray(ids.tobytes())) for i, ids in enumerate(packing.document_ids(folder, pd.Series(texts)))]
    tokens = spark.createDataFrame(rows, "document bigint, rest binary").repartition(5)
    # The number of rows only sets how many parts the index has.
    groups = rare_words.rare_word_groups(tokens, 40_000, folder).toPandas().set_index("document")
    assert len(groups) == len(texts)
    for i, found in enumerate(words):
        rarest = {w for w in found if held[w] == min(held[x] for x in found if held[x] > 1)}
        mates = groups.index[groups["home"] == groups["home"][i]]
        assert any(rarest & words[j] for j in mates if j != i)


def test_words_of_a_large_batch_take_little_memory():
    rng, folder = np.random.default_rng(23), vocabulary_folder(None)
    ids = rng.integers(0, 50_000, (4_000, 500), dtype="<u4")
    batch = pd.DataFrame({"document": range(4_000), "rest": [x.tobytes() for x in ids]})
    rare_words.words_by_part(folder, batch[:1], 3)
    tracemalloc.start()
    found = rare_words.words_by_part(folder, batch, 3)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2.5 * kept
    words, documents = (np.frombuffer(b"".join(found[c]), "<i8") for c in ("words", "documents"))
    want = rare_words.word_hashes(folder, ids.ravel(), np.repeat(np.arange(4_000), 500))
    assert sorted(zip(words, documents)) == sorted(zip(*want))


def test_rarest_words_are_found_in_little_memory():
    rng = np.random.default_rng(29)
    words, documents = rng.integers(-90_000, 90_000, 400_000), rng.integers(0, 100_000, 400_000)
    peaks, found = [], []
    for search in (rare_words.rarest_shared, rare_words.rarest_shared_in_slices):
        tracemalloc.start()
        found.append(search(words, documents))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert (found[0] == found[1]).all()
    assert peaks[1] < 0.6 * peaks[0]


def test_copies_of_a_document_stay_apart(spark):
    # Made-up texts, each there twice under one id.
    rng = np.random.default_rng(13)
    texts = [(i, " ".join(f"w{n}" for n in rng.integers(0, 900, 60))) for i in range(200)]
    pieces = packing.pack_documents(spark.createDataFrame(texts * 2, "doc_id bigint, text string")).toPandas()
    assert pieces["length"].sum() == 2 * pieces.drop_duplicates("doc_id")["doc_tokens"].sum()
    assert not pieces.duplicated(["sequence_id", "doc_id"]).any()


def test_shards_grow_into_the_new_one_only(spark, docs, none):
    many = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    got = sharding.assign_shards(many.unionByName(docs.select("doc_id", "text"))).toPandas()
    moved = got[got["shard"] != got["grown_shard"]]
    assert set(moved["grown_shard"]) == {40} and 60 < len(moved) < 200
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.assign_shards(none).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    many = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(4))).alias("source"),
        F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).cast("int")).alias("text"))
    got = mixing.mix_sources(many).toPandas()
    by_source = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.01).all()
    assert abs(by_source["target"].sum() / by_source["source_size"].sum() - 1.5) < 1e-6
    assert (got["taken"] <= 2 * got["size"]).all()
    assert mixing.mix_sources(docs).count() == len(ROWS) and mixing.mix_sources(none).count() == 0
    assert mixing.documents_of_mix(docs).columns == docs.columns


def test_long_documents_do_not_shift_a_mix(spark):
    # Made-up texts: two sources of short ones and some books.
    words = F.when(F.col("id") % 1_000 == 0, F.col("id") * 5 + 200_000).otherwise(F.col("id") % 97 + 20)
    many = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.col("id") / 10_000)).alias("source"),
        F.repeat(F.lit("w "), words.cast("int")).alias("text"))
    sizes = mixing.source_targets(mixing.document_sizes(many))
    for share in (0.3, 1.3):
        got = mixing.mix_sources(many, sizes.withColumn("target", F.col("source_size") * share))
        by_source = got.groupBy("source").agg(F.sum("taken").alias("taken"),
                                              F.first("target").alias("target"))
        assert all(abs(r.taken / r.target - 1) < 0.001 for r in by_source.collect())
