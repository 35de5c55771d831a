"""Exact search for the vectors of greatest inner product, by ball trees over shards of the table.

Each query first searches the shard that holds it. Its k-th best score there is a bound that all other shards
share: they visit a ball only if its upper bound for the inner product reaches the best k found so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard, queries that search it at a time, and vectors in a leaf of its tree.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 4096, 128

# Products below this are exact in double precision; larger ones are computed as integers.
EXACT = 2.0**53


class Ball(NamedTuple):
    """A node of the tree: the rows first:last lie within radius of the center."""

    first: int
    last: int
    center: np.ndarray
    radius: float
    parts: tuple[Ball, ...]


def grow(vectors: np.ndarray, order: np.ndarray, first: int = 0, last: int | None = None) -> Ball:
    """Build the tree over vectors[order]; order is rearranged so that each ball has consecutive rows."""
    last = len(order) if last is None else last
    own = vectors[order[first:last]]
    center = own.mean(axis=0)
    away = np.sqrt(((own - center) ** 2).sum(axis=1))
    parts = ()
    if last - first > LEAF_ROWS and away.max() > 0:
        one = own[away.argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        middle = first + (last - first) // 2
        order[first:last] = order[first:last][np.argsort(own @ (one - other), kind="stable")]
        parts = grow(vectors, order, first, middle), grow(vectors, order, middle, last)
    return Ball(first, last, center, float(away.max()), parts)


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query with a score of `least` or more; the rest of a row has id -1."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < EXACT else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    order = np.arange(len(ids))
    root = grow(vectors.astype(np.float64), order)
    ids, vectors = ids[order], vectors[order]
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    lowest = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), -1)
    least = least.copy()

    def bounds(ball: Ball, rows: np.ndarray) -> np.ndarray:
        reach = norms[rows] * ball.radius
        product = queries[rows] @ ball.center
        return product + reach + 1e-9 * (np.abs(product) + reach) + 1  # more than rounding can take away

    work = [(root, np.arange(len(queries)))]
    while work:
        ball, rows = work.pop()
        rows = rows[bounds(ball, rows) >= least[rows]]
        if not len(rows):
            continue
        if ball.parts:
            work += sorted(((part, rows) for part in ball.parts), key=lambda x: bounds(x[0], rows).mean())
            continue
        products = (queries[rows] @ vectors[ball.first : ball.last].T).astype(np.int64)
        own = ids[ball.first : ball.last]
        products[(own == query_ids[rows, None]) | (products < least[rows, None])] = lowest
        some = products.max(axis=1) > lowest
        rows, products = rows[some], products[some]
        both = np.concatenate([scores[rows], products], axis=1)
        names = np.concatenate([found[rows], np.broadcast_to(own, products.shape)], axis=1)
        names[both == lowest] = -1
        best = np.lexsort((names, -both.astype(np.float64) if largest < EXACT else ~both), axis=1)[:, :k]
        scores[rows], found[rows] = (np.take_along_axis(x, best, axis=1) for x in (both, names))
        least[rows] = np.maximum(least[rows], scores[rows, -1])
    return scores, found


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector = floor(scale * component), without vectors that are NULL or hold NULL or no finite number."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable = F.col("embedding").isNotNull() & F.forall("embedding", finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    return embeddings.where(usable).select("vec_id", vector)


def top_products(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the greatest inner product to each query, all other rows being candidates.

    embeddings: vec_id and embedding (array). is_query: a condition on vec_id. Components are turned into whole
    numbers first, so scores are exact. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Only vectors of equal length are compared, and none with the query's own vec_id.
    """
    rows = whole_vectors(embeddings, scale).withColumn("size", F.size("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = rows.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["size", "shard", "block"]

    def answer(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if candidates.empty or asked.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        scores, found = search(
            candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), asked["vec_id"].to_numpy(),
            np.stack(asked["vector"]), asked["least"].to_numpy(), k,
        )
        row, column = np.nonzero(found >= 0)
        columns = asked["vec_id"].to_numpy()[row], found[row, column], scores[row, column]
        return pd.DataFrame(dict(zip(names, columns, strict=True)))

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.select("vec_id", "vector", "least", *key)
        asked = asked.toDF(*asked.columns)  # new columns, as queries come from the same rows as the candidates
        both = rows.groupBy(key).cogroup(asked.groupBy(key))
        return both.applyInPandas(answer, "query_id long, vec_id long, score long")

    lowest = F.lit(-(1 << 62))
    at_home = searched(queries.withColumn("least", lowest)).checkpoint()
    kth = at_home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    known = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left")
    known = known.withColumn("least", F.when(F.col("n") >= k, F.col("kth")).otherwise(lowest))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    elsewhere = known.withColumn("shard", F.explode(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = at_home.union(searched(elsewhere)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
