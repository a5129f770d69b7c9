"""Comparison helpers: DataFrames and DuckDB results as sorted plain rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
from collections import Counter, defaultdict

import duckdb


def _plain(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _plain(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns):
    return sorted((tuple(_plain(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def duckdb_rows(sql: str, sf_dir: str, tables: list[str], columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_plain(d[c]) for c in columns))
    return sorted(out, key=repr)


def predicted(training, buckets, width=200_000, a=1.0):
    """Fit naive Bayes on ``(category, buckets)`` rows and return the best category for ``buckets``."""
    rows = Counter(c for c, _ in training)
    sums = defaultdict(Counter)
    for c, held in training:
        sums[c].update(held)
    scores = []
    for c, n in rows.items():
        total = sum(sums[c].values())
        score = math.log((n + a) / (len(training) + a * len(rows)))
        score += sum(math.log((sums[c][b] + a) / (total + a * width)) for b in buckets)
        scores.append((-round(score, 6), c))
    return min(scores)[1] if scores else None


def key_digest(key):
    """The number that decides on which side or in which fold a key falls."""
    return int(hashlib.md5(f"11:{key}".encode()).hexdigest()[:8], 16)
