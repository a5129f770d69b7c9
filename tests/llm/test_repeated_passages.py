"""Repeated passages against a plain version that looks at every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfwise.llm import repeated_passages
from shelfwise.llm.queries import documents_without_repeated_passages

SCHEMA = "doc_id long, text string, key string, shard string, row string"


def _expected(rows, size):
    texts = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def _corpus(size):
    """Made-up texts with copies, edited copies, common passages, long repeats and odd white space."""
    random.seed(size)

    def text(n, of=2000):
        return " ".join(f"w{random.randrange(of)}é" for _ in range(n))

    passages = [text(random.randint(size - 1, 4 * size)) for _ in range(5)]
    rows = [None, "", " \t\n", "a", "a " * 7 * size, " a" * 3 * size, "a b " * 2 * size, text(2 * size, 2), text(3 * size, 2)]
    for _ in range(150):
        parts = [text(random.randrange(3 * size)) for _ in range(3)]
        rows.append(random.choice(["  ", "\n", " "]).join([parts[0], random.choice(passages), parts[1], random.choice(passages[:2]), parts[2]]))
    for t in random.sample(rows[9:], 40):
        cut = t.split()
        for _ in range(random.randrange(4)):
            cut[random.randrange(len(cut))] = "new"
        rows += [" ".join(cut)] * random.choice([1, 1, 4])
    random.shuffle(rows)
    return [(i * 3 - 50, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("size", "group", "blocks", "shard"), [(50, 50_000, 20_000, 8 << 20), (20, 10, 30, 20_000), (1, 3, 100, 50_000)])
def test_equals_brute_force(spark, monkeypatch, size, group, blocks, shard):
    for name, value in (("_GROUP_ROWS", group), ("_BLOCKS", blocks), ("_SHARD_BYTES", shard)):
        monkeypatch.setattr(repeated_passages, name, value)
    rows = _corpus(size)
    rows += [(rows[3][0], rows[4][1]), rows[5], rows[5]]  # repeated keys and rows
    docs = spark.createDataFrame([(*r, "k", "s", "r") for r in rows], SCHEMA).repartition(5)
    found = repeated_passages.drop_repeated_passages(docs, size).collect()
    assert sorted(map(tuple, found)) == _expected(rows, size)


def test_null_keys_and_no_documents(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text, "", "", ""), (4, text, "", "", "")], SCHEMA)
    found = {r.doc_id: r.n_removed for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert found == {None: 60, 4: 0}
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_document_query(spark, tmp_path):
    rows = _corpus(50)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_without_repeated_passages(spark, str(tmp_path))
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
    assert sorted(map(tuple, found.collect())) == [
        (i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in _expected(rows, 50)
    ]
