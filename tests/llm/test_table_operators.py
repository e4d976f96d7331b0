"""Corpus operators on whole tables: mixing, search, empty input and the pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from effortlens.llm import html, language, mixing, near_copies, quality, repeats, secrets, top_k


def targets(sizes, weights):
    """Shares by weight; what exceeds a cap is shared again until nothing does."""
    total, capped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(3 * sizes[i] for i in capped)
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > 3 * sizes[i] + 1e-9}
        if not over:
            return [share.get(i, 3 * sizes[i]) for i in range(len(sizes))]
        capped |= over


def test_mix_meets_targets(spark):
    random = np.random.default_rng(1)
    sources = ["a"] * 900 + ["b"] * 40 + ["c"] * 300 + ["d"] * 5 + [None] * 60
    rows = [(i, s, " ".join(["w"] * int(random.integers(0, 40))) or None, "x") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    found = mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = found.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "target": "max", "taken": "sum"})
    assert by["target"].tolist() == pytest.approx(targets(by["size"].tolist(), [5, 2, 1, 5, 2]))
    assert (abs(by["taken"] - by["target"]) <= 40).all() and (found["taken"] <= 3 * found["size"]).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found["times"].sum()


def test_empty_texts_are_repeated_no_more_than_others(spark):
    docs = spark.createDataFrame([(i, "big", "a b c d e f") for i in range(50)] + [(100, "few", ""), (101, "few", None), (102, "few", "a")],
                                 "doc_id long, source string, text string")
    assert {r.times for r in mixing.mix_report(docs).filter("doc_id >= 100").collect()} == {3}


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-3, 4, (300, 8)) / 8 + 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [1.0, 2.0])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    code = np.floor(64 * vectors.astype(np.float32).astype(float))
    want = set()
    for i in range(0, 300, 20):
        best = sorted((-int(code[i] @ code[j]), j) for j in range(300) if j != i)[:20]
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_repeated_vectors_take_no_places(spark):
    vectors = np.random.default_rng(3).integers(-64, 65, (60, 8)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Vector 0 is its own best match in 30 copies, vector 1 is repeated among the answers, and id 2 has two vectors.
    rows[0] = (0, [4.0] * 8)
    rows += [rows[0]] * 29 + [rows[1]] * 25 + [(2, [-3.0] * 8)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3), F.col("vec_id").isin(0, 2))
    distinct = [(i, np.floor(64 * np.array(v))) for i, v in dict.fromkeys((i, tuple(v)) for i, v in rows)]
    want = []
    for i, query in distinct:
        if i in (0, 2):
            best = sorted((-int(query @ v), j) for j, v in distinct if j != i)[:20]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert len(want) == 60 and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    story = lambda k: " ".join(f"w{i * k % 97} x{i * k % 89}" for i in range(80))
    rows = [(None, story(2), "a"), (None, story(3), "b"), (1, story(4), "c"), (1, story(4), "c"), (1, story(4), "c"),
            (1, story(5), "d"), (0, story(5), "e"), (1, story(6), "f"), (None, story(6), "g"), (None, story(3), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.key for r in kept.collect()) == ["a", "b", "c", "e", "f"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for job in (quality.quality_report, near_copies.near_copies, secrets.secret_report, mixing.mix_report, repeats.remove_repeats):
        assert job(docs).count() == 0
    assert language.predict(docs, language.train(docs)).count() == 0
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pipeline_applies_every_decision(spark, tmp_path):
    story = lambda k: " ".join(f"the{i * k % 97} of the story{i * k % 89}" for i in range(60))
    rows = [(i, story(i + 2), "en", "ab"[i % 2], 0) for i in range(30)]
    # The credential is invented for the test.
    rows += [(90, story(2), "en", "a", 0), (91, "short", "en", "a", 0), (92, "token = abcdefgh12345678 " + story(77), "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert ids and not ids & {90, 91} and all(r.round_trip for r in found)
