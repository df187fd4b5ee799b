"""Operators that compare documents, items or vectors with each other, against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from buildrisk.llm import components, decontamination, near_dedup, queries, substring_dedup, vector_search

DOCS = "doc_id long, text string"


def words(seed: int, count: int) -> list[str]:
    return [f"w{random.Random(seed * 1000 + k).randrange(5000)}" for k in range(count)]


def documents() -> list[tuple[int | None, str | None]]:
    """Texts that share passages, near and exact copies, and odd rows."""
    texts = [(k, words(k, 60)) for k in range(30)]
    for k in range(10):
        texts.append((100 + k, words(k, 60)[:57] + words(900 + k, 3)))
        texts.append((200 + k, words(500 + k, 20) + words(k, 60)[10:30] + words(600 + k, 20)))
    rows = [(k, " ".join(t)) for k, t in texts]
    return [*rows, rows[0], (50, rows[3][1]), (51, rows[3][1]), (None, rows[4][1]), (52, None), (53, ""),
            (54, " \n"), (55, "short text"), (56, "short text"), (57, "it " * 3000)]


@pytest.mark.parametrize("chunk", [8_000_000, 1_000])
def test_repeats_equal_brute_force(spark, monkeypatch, tmp_path, chunk):
    monkeypatch.setattr(substring_dedup, "_CHUNK_CHARS", chunk)
    monkeypatch.setattr(substring_dedup, "_OWNER_CHARS", 4 * chunk)
    rows = documents()
    first: dict[tuple, int] = {}
    split = [(k, (t or "").split()) for k, t in rows]
    for k, text in split:
        for at in range(len(text) - 12):
            if k is not None:
                first[tuple(text[at:at + 13])] = min(k, first.get(tuple(text[at:at + 13]), k))
    expected = []
    for k, text in split:
        gone = set()
        for at in range(len(text) - 12):
            if k is not None and first[tuple(text[at:at + 13])] < k:
                gone.update(range(at, at + 13))
        kept = " ".join(w for at, w in enumerate(text) if at not in gone)
        expected.append((k, len(text), len(gone), kept))
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == Counter(expected)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = queries.documents_without_repeats(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, digests)) == Counter(
        (*row, hashlib.sha256(kept.encode()).hexdigest()) for *row, kept in expected)


def test_near_duplicates(spark):
    got = near_dedup.near_duplicates(spark.createDataFrame(documents(), DOCS)).collect()
    groups = {r.doc_id: r.group_id for r in got}
    assert len(got) == len(documents())
    assert all(groups[100 + k] == k and groups[200 + k] == 200 + k for k in range(10))
    assert groups[50] == groups[51] == 3 and groups[56] == 55 and groups[None] is None
    assert groups[52] == 52 and groups[53] == 53 and groups[54] == 54
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_among_many_texts_of_one_template(spark):
    """Pairs with a similarity of 0.81 among texts that all share 0.78; many meet only in large buckets."""
    template = words(1, 355)
    rows = [(k, " ".join(template + words(1000 + k // 2, 7) + words(5000 + k, 42))) for k in range(800)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.group_id for r in got} == {k: k - k % 2 for k in range(800)}


def test_components_of_any_shape(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 130)] + [(101, 102), (101, 102), (105, 105)]
    later = [(1, 100), (7000, 7001)]  # between roots, and between nodes without a group
    edges = spark.createDataFrame(chain + star, "a long, b long")
    roots = components.components(edges)
    assert {tuple(r) for r in roots.collect()} == {(k, 1) for k in range(1, 41)} | {(k, 100) for k in range(100, 130)}
    moved = near_dedup.regrouped(roots, spark.createDataFrame(later, "a long, b long")).collect()
    assert len(moved) == 72 and {r.root for r in moved if r.node < 7000} == {1}
    assert {r.root for r in moved if r.node >= 7000} == {7000}
    assert components.components(edges.limit(0)).isEmpty()


def test_contained_items(spark):
    items = [(1, " ".join(words(1, 60)[5:40]).upper()), (2, " ".join(words(2, 60)[:20] + words(77, 20))),
             (3, "too short"), (4, None), (None, " ".join(words(5, 60)))]
    got = decontamination.contained_items(spark.createDataFrame(documents(), DOCS),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (101, 1)}
    assert all(r.containment == 1 for r in got)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((20, 16)) * 3
    vectors = centres[np.arange(3000) % 20] + draw.standard_normal((3000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for k in range(0, 3000, 50):
        scores = vectors @ vectors[k]
        assert len(got[k]) == 20 and all(abs(scores[v] - s) < 1e-9 for v, s in got[k])
        scores[k] = -np.inf
        hits += len({v for v, _ in got[k]} & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == 60 and hits >= 0.9 * 60 * 20
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<double>")
    ties = vector_search.nearest(same, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [r.vec_id for r in ties] == [0, 1, 3, 4]


def test_small_parts_leave_no_query_short(spark):
    vectors = np.random.default_rng(6).standard_normal((400, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, F.col("vec_id") % 10 == 0, count=60, coverage=0.01)
    assert {r["count"] for r in got.groupBy("query_id").count().collect()} == {60}


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rows = [(k, t, "en" if t else None, "s", len(t or ""), "x") for k, t in documents()]
    rows.append((60, "my password=abcdefgh12 is here", None, "s", 30, "x"))  # made up for the test
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, text_hash string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words(7, 60)))], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30), *range(200, 210), None, 55, 57, 60} - {7}
    assert got[60].text == "my [SECRET] is here" and got[60].n_chars == 19 and got[60].lang == "en"
    assert len(got[0].piece_ids) == len(got[0].piece_ends) > 0


def test_documents_stay_where_none_names_its_language(spark):
    rows = [(1, "A clean text.", None), (2, "12 !?", None), (3, None, None), (4, "日本語", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == [rows[0], rows[3]]
