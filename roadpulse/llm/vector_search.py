"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks of bounded size, and every pair of
blocks is one tile.  In a tile all vectors are rounded to 8-bit integers and
multiplied as matrices; the rounding error of each vector gives hard bounds on
every cosine.  Pairs whose upper bound reaches the k-th largest lower bound of
their query are computed again in double precision, a heap keeps each query's
best, and the tiles' lists are merged.  The bounds hold always, so the result
equals that of comparing everything in double precision.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize, read_table

NEIGHBOURS = 5
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
EVERY = 50


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without null, zero or non-finite vectors or missing ids."""
    values = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", values.alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers up to 127, their scale, and the length of the rounding error."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)  # first, lest squares of tiny values vanish
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def _first_of_equals(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among any query's k best: of equal vectors, the k + 1 smallest ids."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(vectors[order], axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[by_group[place <= k]]


def tile_neighbours(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray],
                    k: int) -> list[tuple[int, int, float]]:
    """(query id, candidate id, cosine) of each query's k best candidates of one tile."""
    (query_ids, q), (ids, c) = queries, candidates
    some = _first_of_equals(ids, c, k)
    ids, c = ids[some], c[some]
    (qw, qs, qe), (cw, cs, ce) = _rounded(q), _rounded(c)
    kind = np.float32 if 127 * 127 * q.shape[1] < 1 << 24 else np.float64  # sums of whole numbers stay exact
    near = (qw.astype(kind) @ cw.astype(kind).T) * qs[:, None] * cs
    error = qe[:, None] + (1 + qe[:, None]) * ce + 1e-5
    rank = max(0, len(ids) - k - 1)  # one more than k, as the query itself may be among them
    floor = np.partition(near - error, rank, axis=1)[:, rank]
    rows, columns = np.nonzero(near + error >= floor[:, None])
    other = query_ids[rows] != ids[columns]
    rows, columns = rows[other], columns[other]
    exact = np.einsum("ij,ij->i", q[rows], c[columns])
    exact /= np.linalg.norm(q, axis=1)[rows] * np.linalg.norm(c, axis=1)[columns]
    found = []
    ends = np.searchsorted(rows, np.arange(len(q) + 1))
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        best = heapq.nsmallest(k, zip((-exact[a:b]).tolist(), ids[columns[a:b]].tolist()))
        found += [(int(query_ids[i]), vec_id, -score) for score, vec_id in best]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest cosine for every query.

    Both tables hold vec_id and embedding.  A query's own row is no candidate;
    ties go to the smaller id; vectors of different length are never compared.
    Unusable vectors take no part, and a query without candidates has no rows.
    """
    base, asked = materialize(usable_vectors(vectors)), materialize(usable_vectors(queries))
    base_blocks = max(1, math.ceil(base.count() / CANDIDATE_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def tiles(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return df.select("vec_id", "embedding", F.size("embedding").alias("size"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every)

    key = ["size", "base_block", "query_block"]
    left = tiles(asked, "query_block", query_blocks, "base_block", base_blocks).groupBy(*key)
    right = tiles(base, "base_block", base_blocks, "query_block", query_blocks).groupBy(*key)

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        arrays = [(t["vec_id"].to_numpy(), np.stack(t["embedding"])) if len(t) else None for t in (some, others)]
        found = tile_neighbours(*arrays, k) if all(arrays) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    best = left.cogroup(right).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % EVERY == 0))
