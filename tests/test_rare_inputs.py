"""Inputs that are rare in deliveries but must not change or lose anything."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from shelfwise.operators.logistic import LabelledLR, few_partitions, fit_logistic
from shelfwise.operators.word_stats import frequent_words
from shelfwise.plans.books import item_catalogue_upsert
from shelfwise.sources.libsvm import parse_libsvm_lines
from shelfwise.streaming.jobs import daily_chapter_counts, run_daily_chapter_counts

DAY = dt.datetime(2026, 1, 5)


def test_index_beyond_integers_is_a_bad_feature(spark):
    lines = spark.createDataFrame([(1, "4 99999999999:1"), (2, "4 7:1")], "line_id long, line string")
    found = {r.line_id: (r.reason, r.indices) for r in parse_libsvm_lines(lines).collect()}
    assert found == {1: ("bad_feature", None), 2: (None, [7])}


def test_any_number_can_be_a_label(spark, tmp_path):
    rows = [(3 * i + k, label, [k], [1.0]) for i in range(20) for k, label in enumerate((-1.0, 2.5, 7.0))]
    rows = spark.createDataFrame(rows, "line_id long, label double, indices array<int>, values array<double>")
    fitted = fit_logistic(rows, width=3)
    fitted.save(str(tmp_path))
    for model in (fitted, LabelledLR.load(spark, str(tmp_path))):
        assert model.predict(rows).where("prediction = label").count() == 60


def test_gradients_of_a_wide_model_stay_few_however_many_partitions_rows_have(spark):
    rows = spark.range(1000, numPartitions=40)
    wide, narrow = few_partitions(rows, 24 * 200_000), few_partitions(rows, 100)
    assert (wide.rdd.getNumPartitions(), wide.distinct().count()) == (4, 1000)
    assert narrow.rdd.getNumPartitions() == 40


def test_frequent_words_are_counted_over_all_rows(spark):
    words = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)], "word string").repartition(4)
    assert {tuple(r) for r in frequent_words(words, share=0.3).collect()} == {("a", 6), ("b", 3)}


def test_newest_item_wins_and_a_replaced_table_starts_afresh(spark, tmp_path):
    def item(gid: str, title: str, updated: str) -> str:
        fields = [gid, *["x"] * 30]
        fields[4], fields[18], fields[25], fields[30] = title, "t,u", updated, "1"
        return "\t".join(fields)

    def table(rows: list) -> None:
        schema = "line_id long, file_name string, loaded_at timestamp, line string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "book_lines.parquet"))

    newer = item("bk1", "new", "2026-01-03 00:00:00")
    table([(1, "f", DAY + dt.timedelta(1), newer), (2, "f", DAY, item("bk1", "old", "2026-01-02 00:00:00"))])
    assert [r.title for r in item_catalogue_upsert(spark, str(tmp_path)).collect()] == ["new"]
    table([(1, "f", DAY, item("bk2", "other", "2026-01-02 00:00:00"))])
    spark.catalog.clearCache()
    assert [r.gid for r in item_catalogue_upsert(spark, str(tmp_path)).collect()] == ["bk2"]


def test_a_line_from_the_future_does_not_drop_later_ones(spark, tmp_path):
    schema = "line_id long, arrived_at timestamp, line string"
    line = "bk1\t{}\tw\tt\t{} 00:00:00"
    source = tmp_path / "in"
    for i, day in enumerate(("2031-01-01", "2026-01-05", "2026-01-06")):
        rows = spark.createDataFrame([(i, DAY + dt.timedelta(i), line.format(i, day))], schema)
        rows.coalesce(1).write.mode("append").parquet(str(source))
        out, state = str(tmp_path / "out"), str(tmp_path / "state")
        run_daily_chapter_counts(spark, str(source), rows.schema, out, state)
    found = daily_chapter_counts(spark, out).agg(F.sum("n_chapters"), F.count("*")).first()
    assert tuple(found) == (3, 3)


def test_a_copy_that_arrives_weeks_later_is_not_counted_again(spark, tmp_path):
    schema = "line_id long, arrived_at timestamp, line string"
    source, out, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    first = f"bk1\t{DAY:%Y-%m-%d}\tw\tt\t{DAY:%Y-%m-%d} 00:00:00"
    for i, days in enumerate((0, 20, 21)):
        published = DAY + dt.timedelta(days)
        line = first if i == 2 else f"bk1\t{published:%Y-%m-%d}\tw\tt\t{published:%Y-%m-%d} 00:00:00"
        rows = spark.createDataFrame([(i, published + dt.timedelta(hours=1), line)], schema)
        rows.coalesce(1).write.mode("append").parquet(source)
        run_daily_chapter_counts(spark, source, rows.schema, out, state)
    assert sorted(r.n_chapters for r in daily_chapter_counts(spark, out).collect()) == [1, 1]
