"""Exact search for the vectors with the largest inner products.

Queries and vectors are dealt into blocks of bounded size, and every block of queries meets
every block of vectors once. Within a pair of blocks, vectors are grouped into buckets of
similar length, longest first. A query's k-th best score so far gives each bucket a local
cosine threshold. If no vector of the bucket can reach it, the search of the block ends. Else
the query takes the cheaper of two prunings: by length, which leaves the bucket's longest
vectors, or by its largest coordinate, which leaves the vectors whose value there allows the
cosine. The products of what is left are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = 2048
_SHORTEST = 0.9  # a bucket's shortest vector, as a part of its longest
_SLACK = 1e-9


def is_finite(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & fine


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; a vector shorter than ``width`` goes on with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _widest(vectors: pa.ChunkedArray) -> int:
    return int(np.diff(vectors.combine_chunks().offsets.to_numpy()).max(initial=0))


def _buckets(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of buckets over descending lengths."""
    found, a = [], 0
    while a < len(lengths):
        b = min(a + _BUCKET, int(np.searchsorted(-lengths, -_SHORTEST * lengths[a], "right")))
        found.append((a, max(b, a + 1)))
        a = found[-1][1]
    return found


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best; equal scores go to smaller ids."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    sizes = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    if sizes.max(initial=0) * lengths.max(initial=0) < 1 << 52:  # exact, and much faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)

    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    open_ = np.ones(len(queries), bool)
    for a, b in _buckets(lengths):
        longest = lengths[a]
        unit = vectors[a:b] / np.maximum(lengths[a:b, None], 1e-300)
        by_value = np.argsort(unit, axis=0)
        values = np.take_along_axis(unit, by_value, 0)
        for q in np.flatnonzero(open_):
            found, scores = best[q]
            chosen, least = slice(a, b), None
            if len(found) == k:
                least = int(scores[-1])
                cosine = least / max(sizes[q] * longest, 1e-300)
                if cosine > 1 + _SLACK:
                    open_[q] = False  # the vectors that follow are shorter still
                    continue
                if cosine > 0:
                    long = int(np.searchsorted(-lengths[a:b], -least / sizes[q] * (1 - _SLACK), "right"))
                    focus = int(np.argmax(np.abs(queries[q])))
                    x, cosine = queries[q, focus] / sizes[q], min(cosine, 1.0)
                    spread = math.sqrt(max(0.0, (1 - x * x) * (1 - cosine * cosine))) + _SLACK
                    low = int(np.searchsorted(values[:, focus], x * cosine - spread)) if x > 0 else 0
                    high = int(np.searchsorted(values[:, focus], x * cosine + spread, "right")) if x < 0 else b - a
                    chosen = slice(a, a + long) if long <= high - low else a + by_value[low:high, focus]
            products = (vectors[chosen] @ queries[q]).astype(np.int64)
            fit = ids[chosen] != query_ids[q]
            if least is not None:
                fit &= products >= least
            found = np.concatenate([found, ids[chosen][fit]])
            scores = np.concatenate([scores, products[fit]])
            top = np.lexsort((found, -scores))[:k]
            best[q] = found[top], scores[top]
    counts = [len(f) for f, _ in best]
    return (
        np.repeat(query_ids, counts),
        np.concatenate([f for f, _ in best]) if best else np.zeros(0, np.int64),
        np.concatenate([s for _, s in best]) if best else np.zeros(0, np.int64),
    )


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    query_rows: int = 2048,
    vector_rows: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of each query's ``k`` largest inner products.

    ``vector`` is an array of whole numbers without nulls; a shorter one goes on with zeros, and
    products must fit in 63 bits. Rows for which ``is_query`` holds are the queries. All rows are
    searched except those with the query's own key. Rows with a null key or vector take no part.
    A query with fewer than ``k`` others gets them all.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull())
    n, n_queries = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, query_blocks = max(1, math.ceil(n / vector_rows)), max(1, math.ceil(n_queries / query_rows))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "v"), F.lit(count)).cast("int")
        return rows.select("id", "v", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = dealt(rows.where("q"), "query_block", query_blocks, "block", blocks)
    searched = dealt(rows, "block", blocks, "query_block", query_blocks)

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        width = max(_widest(queries["v"]), _widest(found["v"])) if len(queries) and len(found) else 0
        out = search_block(
            queries["id"].to_numpy(), _matrix(queries["v"], width), found["id"].to_numpy(), _matrix(found["v"], width), k
        ) if width else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, out))))

    pair = ["query_block", "block"]
    found = asked.groupBy(*pair).cogroup(searched.groupBy(*pair)).applyInArrow(
        search, "query_id bigint, id bigint, score bigint"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
