"""Past states of books, cleaned tags and errors by group, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict
from shelfwise.plans import books

T0 = dt.datetime(2026, 1, 1)


def _item(gid, title, tags, fee="1"):
    fields = ["x"] * 31
    fields[0], fields[4], fields[18], fields[30] = gid, title, tags, fee
    return "\t".join(fields)


def _write(spark, folder, items, chapters=()):
    spark.createDataFrame(items, "line_id long, file_name string, loaded_at timestamp, line string").write.parquet(f"{folder}/book_lines.parquet")
    spark.createDataFrame(list(chapters), "line_id long, arrived_at timestamp, line string").write.parquet(f"{folder}/chapter_lines.parquet")


def test_history_counts_chapters_in_the_state_that_held(spark, tmp_path):
    random.seed(1)
    versions = defaultdict(dict)
    items, chapters, first = [], [], {}
    for i in range(200):
        gid, hour, category = f"b{random.randrange(15)}", random.randrange(12), random.choice(["sea", "hill"])
        items.append((i, "f", T0 + dt.timedelta(hours=hour), _item(gid, "t", f"top,{category}")))
        versions[gid][hour] = category  # the later line wins
    for i in range(400):
        gid, hour, number = f"b{random.randrange(17)}", random.randrange(-2, 14), random.randrange(9)
        chapters.append((i, T0 + dt.timedelta(hours=hour), f"{gid}\t{number}\tw"))
        first[gid, number] = min(first.get((gid, number), 99), hour)
    _write(spark, str(tmp_path), items, chapters)
    expected = set()
    for gid, own in versions.items():
        hours = [h for h in sorted(own) if own.get(max((k for k in own if k < h), default=None)) != own[h]]
        for start, end in zip(hours, [*hours[1:], None]):
            n = sum(g == gid and start <= h and (end is None or h < end) for (g, _), h in first.items())
            expected.add((gid, start, end, own[start], n))
    hour = lambda t: t and (t - T0) // dt.timedelta(hours=1)
    found = books.item_catalogue_history(spark, str(tmp_path)).collect()
    assert {(r.gid, hour(r.valid_from), hour(r.valid_to), r.category, r.n_chapters) for r in found} == expected
    last = {(r.gid, r.category) for r in found if r.valid_to is None}
    assert last == {(r.gid, r.category) for r in books.current_catalogue(spark, str(tmp_path)).collect()}


def test_tags_are_cleaned_once_and_for_all(spark, tmp_path):
    tags = ["a,b", " a ，　b c , a", "a,,b", ",", "ACG", "x, ,acg,ACG,acg", "，，z"]
    _write(spark, str(tmp_path), [(i, "f", T0, _item(f"b{i}", "t", t)) for i, t in enumerate(tags)])
    found = {int(r.gid[1:]): r for r in books.book_tag_cleanup(spark, str(tmp_path)).collect()}
    for i, text in enumerate(tags):
        pieces = [p.strip() for p in re.split("[,，]", text)]
        expected = ((pieces + ["", ""])[1], list(dict.fromkeys(filter(None, pieces))))
        assert (found[i].category, found[i].tags) == expected
    again = [(i, "f", T0, _item(f"b{i}", "t", ",".join(r.tags))) for i, r in found.items() if r.tags]
    _write(spark, str(tmp_path / "again"), again)
    for r in books.book_tag_cleanup(spark, str(tmp_path / "again")).collect():
        assert r.tags == found[int(r.gid[1:])].tags
