"""The stream of book categories against one pass over all chapters in plain Python."""

from __future__ import annotations

import random

import pytest

from shelfwise.functions.text import term_bucket
from shelfwise.plans.corpus import saved_category_model
from shelfwise.streaming import jobs
from tests.helpers import predicted

SCHEMA = "line_id long, arrived_at timestamp, line string"


@pytest.mark.parametrize("categories", [["sea", "hill", "sky"], ["sea"], []])
def test_any_order_and_restarts_give_the_same_categories(spark, tmp_path, categories):
    random.seed(len(categories))
    words = [f"w{i}" for i in range(12)] + ["new"]
    table = spark.createDataFrame([(w,) for w in words], "w string")
    bucket = {r.w: r.b for r in table.select("w", term_bucket(table.w).alias("b")).collect()}
    corpus = [(c, random.choices(words[3 * i : 3 * i + 6], k=3)) for _ in range(20) for i, c in enumerate(categories)]
    lines = [(i, f"b\t1\t{c}\t{'{]'.join(w)}") for i, (c, w) in enumerate(corpus)]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    training = [(c, {bucket[x] for x in w}) for c, w in corpus]

    chapters = [(f"bk{random.randrange(6)}", i, random.choices(words, k=random.randrange(5))) for i in range(60)]
    found = {}
    for gid, _, tokens in chapters:
        found.setdefault(gid, []).append({bucket[w] for w in tokens})
    expected = {(g, len(own), predicted(training, [b for f in own for b in f])) for g, own in found.items()}

    model, names = None, {}
    if categories:
        model, labels = saved_category_model(spark, str(tmp_path), str(tmp_path / "model"))
        names = {float(r.label): r.category for r in labels.collect()}
    texts = [f"{g}\t{i}\t{'{]'.join(w).upper() or ' '}\tt" for g, i, w in chapters] + ["", "bk1\tshort"]
    for order in ("first", "second"):
        landing, out, checkpoint = (str(tmp_path / order / name) for name in ("landing", "out", "checkpoint"))
        random.shuffle(texts)
        for k in range(3):  # each delivery repeats some earlier lines, and the job starts anew
            own = texts[k::3] + texts[: 10 * k]
            rows = spark.createDataFrame([(i, None, x) for i, x in enumerate(own)], SCHEMA)
            rows.repartition(2).write.mode("append").parquet(landing)
            jobs.run_book_categories(spark, landing, rows.schema, model, names, out, checkpoint, files_per_trigger=9)
        assert {tuple(r) for r in jobs.book_categories(spark, out).collect()} == expected
