"""Laws over whole tables: coverage of parsers, approximation bounds, brute-force model checks."""

from __future__ import annotations

import collections
import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import books, corpus, training
from shelfwise.plans.documents import document_language_nb


def _ids(df):
    return [r[0] for r in df.select("line_id").collect()]


def test_frequent_words_and_vocabulary_bounds(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    occ = corpus.token_category_explode(spark, sf).toPandas()
    m = len(occ)
    exact = occ["word"].value_counts()
    got = {r["word"]: r["n_estimate"] for r in corpus.approx_frequent_words(spark, sf).collect()}
    for word, n in exact.items():
        if n >= 0.001 * m:
            assert word in got
        if n < 0.0005 * m:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.0001 * m
    vocab = {r["category"]: r["distinct_words"] for r in corpus.approx_vocabulary_per_category(spark, sf).collect()}
    truth = occ[occ["category"] != ""].groupby("category")["word"].nunique()
    for category, n in truth.items():
        assert abs(vocab[category] - n) <= 0.05 * n


def test_top_words_match_brute_force(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    occ = corpus.token_category_explode(spark, sf).toPandas()
    occ = occ[occ["category"] != ""]
    want = []
    for category, group in occ.groupby("category"):
        counts = sorted(collections.Counter(group["word"]).items(), key=lambda kv: (-kv[1], kv[0].encode()))
        want += [(category, i + 1, w, n) for i, (w, n) in enumerate(counts[:20])]
    got = [(r["category"], r["rank"], r["word"], r["n"]) for r in corpus.top_words_per_category(spark, sf).collect()]
    assert sorted(got) == sorted(want)


def test_text_nb_matches_brute_force(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = training.libsvm_parse(spark, sf).where(F.col("label") != 9999.0).collect()

    def is_train(line_id):
        return int(hashlib.md5(f"11:{line_id}".encode()).hexdigest()[:8], 16) % 10000 < 6000

    train = [r for r in rows if is_train(r["line_id"])]
    test = [r for r in rows if not is_train(r["line_id"])]
    width = 200_000
    labels = sorted({r["label"] for r in train})
    n = collections.Counter(r["label"] for r in train)
    sums = {c: collections.Counter() for c in labels}
    for r in train:
        for i, v in zip(r["indices"], r["values"]):
            sums[r["label"]][i] += v
    totals = {c: sum(sums[c].values()) for c in labels}
    want = {}
    for r in test:
        best = None
        for c in labels:
            score = math.log((n[c] + 1) / (len(train) + len(labels)))
            score += sum(v * math.log((sums[c].get(i, 0) + 1) / (totals[c] + width)) for i, v in zip(r["indices"], r["values"]))
            if best is None or score > best[0] + 1e-9:
                best = (score, c)
        want[r["line_id"]] = best[1]
    got = {r["line_id"]: r["prediction"] for r in training.nb_predict(spark, sf).collect()}
    assert got == want
    summary = training.book_nb_training(spark, sf).first()
    assert summary["n_test"] == len(test)
    assert summary["n_correct"] == sum(1 for r in test if want[r["line_id"]] == r["label"])


def test_exports_read_back(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "vec")
    rows = corpus.book_corpus_vectorize(spark, sf, out_dir=out)
    lines = spark.read.text(os.path.join(out, "svm_lines"))
    assert lines.count() == rows.count()
    loaded = spark.read.format("libsvm").option("numFeatures", "200000").load(os.path.join(out, "svm_lines"))
    assert loaded.count() == rows.count()
    corpus_out = str(tmp_path / "corpus")
    books.word_corpus_export(spark, sf, out_dir=corpus_out, single_file=True)
    parts = [p for p in os.listdir(os.path.join(corpus_out, "corpus")) if p.startswith("part-")]
    assert len(parts) == 1


def test_document_language_accuracy(spark, data_dir):
    rows = document_language_nb(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert sum(r["n_test"] for r in rows) == 422
    assert sum(r["n_correct"] for r in rows) == 418


def test_token_length_profile(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    lengths = {}
    for r in corpus.word_corpus_parse(spark, sf).collect():
        lengths.setdefault(r.category, []).append(len(r.tokens))
    expected = set()
    for category, n in lengths.items():
        n.sort()
        at = [n[-(-len(n) * p // 100) - 1] for p in (50, 95)]
        expected.add((category, len(n), sum(n), n[0], sum(n) / len(n), *at, n[-1]))
    assert {tuple(r) for r in corpus.corpus_token_length_profile(spark, sf).collect()} == expected
