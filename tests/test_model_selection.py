"""The jobs that score held-out books, against models fitted one by one in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from shelfwise.plans import training

WORDS = ["sun", "moon", "tide", "crab", "goat", "rock"]
CATEGORIES = ["sea", "hill", "Sky", ""]
DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def books():
    """Made-up books: two versions of some, some without category, fee or chapters; words follow the category."""
    random.seed(4)
    out = {}
    for i in range(60):
        category = random.choice(CATEGORIES)
        k = CATEGORIES.index(category)
        title = [random.choice(WORDS[k : k + 3]) for _ in range(2)]
        out[f"bk{i:03d}"] = {
            "title": title, "author": random.choice(WORDS), "category": category, "fee": random.choice("1110"),
            "top": random.choice(["Wet land", "dry"]), "tags": ["top", category, category, "New Tag"],
            "chapters": [
                (random.randrange(8), [f"K{random.randrange(k, k + 9)} x", "tide", *(["k1"] * 3)][: random.randrange(6)])
                for _ in range(random.choice([0, 1, 3, 6]))
            ],
        }
    return out


@pytest.fixture(scope="module")
def tables(spark, books, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items, chapters = [], []
    for i, (gid, b) in enumerate(books.items()):
        fields = ["x"] * 31
        fields[0], fields[4], fields[5], fields[6] = gid, "".join(b["title"]), b["author"], b["top"]
        fields[18], fields[30] = ",".join(b["tags"]), b["fee"]
        old = [gid, *fields[1:4], "rock", "moon", "old", *fields[7:18], "top,old", *fields[19:]]
        items += [(2 * i + 1, "f", DAY, "\t".join(old)), (2 * i, "f", DAY + dt.timedelta(1), "\t".join(fields))]
        for k, (day, words) in enumerate(b["chapters"]):
            line = "\t".join([gid, str(k), "{]".join(words), "t"])
            chapters += [(len(chapters) + j, DAY + dt.timedelta(days=day + j), line) for j in range(1 + k % 2)]
    spark.createDataFrame(items, "line_id long, file_name string, loaded_at timestamp, line string").write.parquet(f"{folder}/book_lines.parquet")
    spark.createDataFrame(chapters, "line_id long, arrived_at timestamp, line string").write.parquet(f"{folder}/chapter_lines.parquet")
    spark.createDataFrame([(w, 5, "n") for w in WORDS], "word string, freq long, pos string").write.parquet(f"{folder}/segment_dict.parquet")
    return folder


def _keywords(book):
    return [w for _, words in book["chapters"] for w in words]


def _shuffled_columns(rows, capsys):
    """The columns of each exchange in the plan of ``rows``."""
    capsys.readouterr()
    rows.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)


def test_a_corpus_without_rows_has_no_accuracy(spark, tables, tmp_path):
    for name in ("book_lines", "chapter_lines", "segment_dict"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        (table.limit(0) if name == "chapter_lines" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert tuple(training.book_category_nb_end_to_end(spark, str(tmp_path)).first()) == (0, 0, 0, None)
