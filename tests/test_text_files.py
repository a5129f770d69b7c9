"""Jobs that read text files, each from the folder that the job before it wrote."""

from __future__ import annotations

import random

from shelfwise.functions.text import term_bucket
from shelfwise.plans.books import book_corpus_prepare
from shelfwise.plans.corpus import book_corpus_vectorize, shared_word_removal
from shelfwise.plans.text_jobs import book_jobs_from_text_files, census_job_from_text_files
from shelfwise.plans.training import book_nb_training
from shelfwise.session import read_text_lines
from tests.helpers import key_digest, predicted


def _item(gid: str, title: str, category: str) -> str:
    fields = ["x"] * 31
    fields[0], fields[4], fields[18], fields[25], fields[30] = gid, title, f"top,{category}", "2026-01-01 00:00:00", "1"
    return "\t".join(fields)


def test_from_text_files_to_accuracy(spark, tmp_path):
    source, prepared, vectors = (str(tmp_path / name) for name in ("source", "prepared", "vectors"))
    items, chapters = tmp_path / "source" / "book_lines", tmp_path / "source" / "chapter_lines"
    items.mkdir(parents=True)
    chapters.mkdir()
    (items / "items.tsv").write_text(_item("b1", "seafog", "sea") + "\n\n" + _item("b2", "hillfog", "hill") + "\n")
    lines = [f"b{1 + i % 2}\t{i}\t{('ship{]wave', 'goat{]rock')[i % 2]}{{]w{i}" for i in range(60)]
    (chapters / "chapters.tsv").write_text("\n".join(lines) + "\n")
    words = spark.createDataFrame([("sea", 5, "n"), ("hill", 5, "n"), ("fog", 5, "n")], "word string, freq bigint, pos string")
    words.write.parquet(f"{source}/segment_dict.parquet")

    assert book_corpus_prepare(spark, source, out_dir=prepared).count() == 60
    rows = book_corpus_vectorize(spark, prepared, out_dir=vectors)
    assert {(r["category"], r["label"]) for r in rows.collect()} == {("hill", 0), ("sea", 1)}
    result = book_nb_training(spark, vectors, out_dir=str(tmp_path / "model")).first()
    assert result["n_train"] + result["n_test"] == 60
    assert result["n_correct"] == result["n_test"] > 0


def test_line_ids_do_not_depend_on_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(500)))
    whole = {(r["line_id"], r["line"]) for r in read_text_lines(spark, str(tmp_path)).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        split = {(r["line_id"], r["line"]) for r in read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == whole and len({i for i, _ in whole}) == 500


def test_equal_lines_stay_apart(spark, tmp_path):
    folder = tmp_path / "corpus_lines"
    folder.mkdir()
    (folder / "a.txt").write_text("b1\t1\tsea\tship{]ship\n" * 3 + "b2\t1\thill\tgoat\n")
    (folder / "b.txt").write_text("b1\t1\tsea\tship{]ship\n")
    assert read_text_lines(spark, str(folder)).select("line_id").distinct().count() == 5
    kept = [(r.category, tuple(r.tokens)) for r in shared_word_removal(spark, str(tmp_path)).collect()]
    assert sorted(kept) == [("hill", ("goat",))] + [("sea", ("ship", "ship"))] * 4


def _scattered(folder, lines, ends="\n"):
    """Write ``lines`` in random order into a random number of files."""
    folder.mkdir()
    lines = random.sample(lines, len(lines))
    while lines:
        k = random.randint(1, len(lines))
        (folder / f"{random.random()}.txt").write_bytes("".join(x + random.choice(ends) for x in lines[:k]).encode())
        lines = lines[k:]
    return str(folder)


def test_book_text_jobs_equal_brute_force(spark, tmp_path):
    random.seed(2)
    dictionary = spark.createDataFrame([("sea", 5, "n"), ("hill", 5, "n"), ("fog", 5, "n")], "word string, freq bigint, pos string")
    books = [(f"b{i}", *random.choice([(["sea", "fog"], "sea"), (["hill", "fog"], "hill")])) for i in range(12)]
    books += books[:3] + [("b1", ["fog"], "hill")]  # repeated lines and another version all count
    chapters = [(f"b{random.randrange(14)}", [f"w{random.randrange(9)}" for _ in range(random.randrange(4))]) for _ in range(60)]
    chapters += chapters[:9]
    items = [_item(g, "".join(t), c) for g, t, c in books] + ["", "too\tshort"]
    texts = [f"{g}\t1\t{'{]'.join(w)}\tend" for g, w in chapters] + ["", "b1\t2"]

    words = spark.createDataFrame([(w,) for w in ["sea", "hill", "fog", *(f"w{i}" for i in range(9))]], "w string")
    bucket = {r.w: r.b for r in words.select("w", term_bucket(words.w).alias("b")).collect()}
    vectors = []
    for gid, title, category in books:
        for other, keywords in chapters:
            if gid == other:
                own = {bucket[w] for w in title + keywords}
                vectors.append((["hill", "sea"].index(category), own))
    lines = [" ".join([str(c), *(f"{b + 1}:1" for b in sorted(own))]) for c, own in vectors]
    side = [key_digest(x) % 10000 < 6000 for x in lines]
    train = [v for v, s in zip(vectors, side) if s]
    test = [v for v, s in zip(vectors, side) if not s]
    right = sum(predicted(train, own) == c for c, own in test)
    expected = (len(vectors), len(vectors), len(train), len(test), right, right / len(test))
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        paths = [_scattered(tmp_path / name / "items", items), _scattered(tmp_path / name / "chapters", texts, ["\r", "\r\n", "\n"])]
        found = book_jobs_from_text_files(spark, *paths, dictionary, out_dir=str(tmp_path / name / "out"))
        assert tuple(found.first()) == expected
        saved = spark.read.parquet(str(tmp_path / name / "out" / "model" / "classes"))
        assert sum(r.n_c for r in saved.collect()) == len(train)


def test_census_text_job(spark, tmp_path):
    random.seed(6)

    def line(age, hours, income):
        return f"{age}, Private, 9, HS-grad, 3, Divorced, Sales, Wife, White, Male, 0, 0, {hours}, Cuba, {income}"

    people = [(random.randrange(20, 60), random.choice([10, 80]), random.choice(["<=50K", ">50K"])) for _ in range(80)]
    people += people[:10]
    lines = [line(*p) for p in people] + ["", "a, b", line(-3, 40, ">50K"), line("x", 40, ">50K")]
    rest = [1, 9, 4, 3, 2, 4, 1, 1, 2, 0, 0]
    vectors = [(int(i == "<=50K"), [a, *rest, h, 13]) for a, h, i in people]
    texts = [" ".join([str(c), *(f"{k}:{v}" for k, v in enumerate(x, 1))]) for c, x in vectors]
    side = [key_digest(t) % 10000 < 6000 for t in texts]
    # A number counts as often as it says.
    repeated = [(c, [k for k, v in enumerate(x) for _ in range(v)]) for c, x in vectors]
    train = [r for r, s in zip(repeated, side) if s]
    test = [r for r, s in zip(repeated, side) if not s]
    right = sum(predicted(train, x, width=14) == c for c, x in test)
    found = census_job_from_text_files(spark, _scattered(tmp_path / "in", lines), out_dir=str(tmp_path / "out"))
    assert tuple(found.first()) == (94, 90, len(train), len(test), right, right / len(test))
    none = census_job_from_text_files(spark, _scattered(tmp_path / "none", [""]), out_dir=str(tmp_path / "out2"))
    assert tuple(none.first()) == (1, 0, 0, 0, 0, None)
