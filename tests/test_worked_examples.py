"""Small hand-built inputs with known results, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfwise.functions.split import is_train
from shelfwise.operators.labels import attach_labels, label_dictionary
from shelfwise.operators.logistic import fit_logistic, with_vectors
from shelfwise.operators.nb import class_counts, feature_sums, fit_nb, nb_parameters
from shelfwise.operators.word_index import (
    remove_shared_tokens,
    token_occurrences,
    top_words,
    word_category_counts,
    word_category_index,
)
from shelfwise.sources.libsvm import parse_libsvm_lines

# Census lines made up for the test.
GOOD = "41, Private, 120000, Masters, 14, Divorced, Sales, Unmarried, White, Female, 0, 0, 45, Canada, <=50K"
UNKNOWN = "52, ?, 98000, Doctorate, 16, Widowed, ?, Not-in-family, Other, Male, 5000, 0, 60, ?, >50K"


def _census(spark, lines):
    rows = [(i, "f.data", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def _items_and_chapters(spark):
    def item(gid, title, tags, fee):
        f = ["x"] * 31
        f[0], f[4], f[18], f[30] = gid, title, tags, fee
        return "\t".join(f)

    items = [
        item("g1", "dragon", "fiction,fantasy", "1"),
        item("g2", "star", "fiction,scifi,space", "1"),
        item("g3", "rose", "fiction", "1"),
        item("g4", "moon", "fiction,scifi", "0"),
        item("g5", "", "fiction,scifi", "1"),
        item("g6", "sea", "fiction,travel", "1"),
        "\t".join(["y"] * 30),
    ]
    chapters = [
        "g1\t1\tmagic{]a{]magic", "g1\t2\tsword", "g2\t1\tship{]magic", "g2\t2\t", "g3\t1\tlove",
        "g4\t1\tship", "g5\t1\tvoid", "g9\t1\tlost",
    ]
    return items, chapters


def test_nb_worked_example(spark):
    rows = spark.createDataFrame(
        [(0.0, [0, 1], [2.0, 1.0]), (0.0, [0], [1.0]), (1.0, [1, 2], [1.0, 3.0])],
        "label double, indices array<int>, values array<double>",
    )
    model = fit_nb(rows, width=3)
    assert [round(math.exp(x), 9) for x in model.model.pi] == [0.6, 0.4]
    theta = model.model.theta.toArray()
    assert [round(math.exp(x), 9) for x in theta[0]] == [round(4 / 7, 9), round(2 / 7, 9), round(1 / 7, 9)]
    test = spark.createDataFrame([(1, [0, 2], [1.0, 1.0])], "line_id long, indices array<int>, values array<double>")
    post = {r["label"]: r["probability"] for r in model.posteriors(test).collect()}
    assert math.isclose(post[0.0], 0.6) and math.isclose(post[1.0], 0.4)
    params = nb_parameters(feature_sums(rows), class_counts(rows), width=3)
    p = {(r["label"], r["idx"]): r["log_theta"] for r in params.collect()}
    assert math.isclose(p[(1.0, 3)], math.log(4 / 7))
    assert (1.0, 1) not in p  # class 1 never holds index 1


def test_nb_predicts_original_labels(spark):
    rows = spark.createDataFrame(
        [(0.0, [0, 1], [2.0, 1.0]), (0.0, [0], [1.0]), (2.0, [1, 2], [1.0, 3.0])],
        "label double, indices array<int>, values array<double>",
    )
    model = fit_nb(rows, width=3)
    test = spark.createDataFrame([(1, [1, 2], [1.0, 3.0])], "line_id long, indices array<int>, values array<double>")
    assert model.predict(test).first()["prediction"] == 2.0


def test_logistic_regression_class_frequencies(spark):
    data = [(0.0, [0], [1.0])] * 6 + [(1.0, [0], [1.0])] * 3 + [(2.0, [0], [1.0])] * 1
    data += [(0.0, [1], [1.0])] * 1 + [(1.0, [1], [1.0])] * 2 + [(2.0, [1], [1.0])] * 5
    rows = spark.createDataFrame(data, "label double, indices array<int>, values array<double>")
    model = fit_logistic(rows, width=2, max_iter=200, tol=1e-12)
    test = spark.createDataFrame(
        [(1, 0.0, [0], [1.0]), (2, 2.0, [1], [1.0])], "line_id long, label double, indices array<int>, values array<double>"
    )
    pred = {r["line_id"]: r["prediction"] for r in model.predict(test).collect()}
    assert pred == {1: 0.0, 2: 2.0}
    scored = model.model.transform(with_vectors(test, 2))
    probs = {r["line_id"]: r["probability"].toArray().tolist() for r in scored.collect()}
    assert all(math.isclose(a, b, abs_tol=1e-4) for a, b in zip(probs[1], [0.6, 0.3, 0.1]))
    assert all(math.isclose(a, b, abs_tol=1e-4) for a, b in zip(probs[2], [0.125, 0.25, 0.625]))


def test_key_hash_split_is_a_function_of_the_key(spark):
    ids = spark.range(0, 1000).withColumnRenamed("id", "line_id")
    train = ids.where(is_train(F.col("line_id")))
    assert train.count() == 578
    assert train.agg(F.sum("line_id")).first()[0] == 296165
    again = ids.repartition(7).where(is_train(F.col("line_id")))
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in train.collect())


def test_libsvm_validation_reasons(spark):
    cases = {
        "3 1:1 5:1": None, " 3 1:1 5:1 ": None, "7": None, "3.0 2:1": None,
        "": "blank", "   ": "blank", "x 1:1": "bad_label", "4 0:1": "bad_feature",
        "4 1:1  2:1": "bad_feature", "4 1:1\t2:1": "bad_feature", "4 3:1 2:1": "unordered",
        "4 2:1 2:1": "unordered",
    }
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "line_id long, line string")
    got = {r["line_id"]: r["reason"] for r in parse_libsvm_lines(lines).collect()}
    for i, s in enumerate(cases):
        assert got[i] == cases[s], s


def test_word_statistics(spark):
    corpus = spark.createDataFrame(
        [
            (1, "a", ["xx", "yy", "xx", "z"]),
            (2, "b", ["xx", "ww"]),
            (3, "", ["yy", "qq"]),
            (4, "b", []),
        ],
        "line_id long, category string, tokens array<string>",
    )
    kept = {r["line_id"]: list(r["tokens"]) for r in remove_shared_tokens(corpus).collect()}
    assert kept == {1: ["yy", "z"], 2: ["ww"], 4: []}
    counts = word_category_counts(token_occurrences(corpus))
    top = [(r["category"], r["rank"], r["word"], r["n"]) for r in top_words(counts, 1).orderBy("category").collect()]
    assert top == [("a", 1, "xx", 2), ("b", 1, "ww", 1)]


def test_labels_unknown_category(spark):
    rows = spark.createDataFrame([("ACG",), ("acg",), (" x",)], "category string")
    d = label_dictionary(rows)
    assert {r["category"]: r["label"] for r in d.collect()} == {" x": 0, "ACG": 1, "acg": 2}
    other = spark.createDataFrame([("zzz",), ("",)], "category string")
    assert {r["label"] for r in attach_labels(other, d).collect()} == {9999}
