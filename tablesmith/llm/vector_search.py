"""Exact top-k search by inner product: branch and bound over vertically stored vectors.

Candidates are stored dimension by dimension.  The search adds up the products of one block
of dimensions after another.  After each block, what a vector can still gain is bounded by
the mass (Euclidean norm) left in its other dimensions times the query's, so candidates that
can't reach a query's k-th best any more are dropped and the survivors compacted.  The
dimensions with most mass come first.

Every block of candidates meets every block of queries in a task of its own; only each
query's k best of a block are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm._shared import ship_package
from tablesmith.tables import load

#: Vectors of a candidate block and queries of a query block, about.
CANDIDATES, QUERIES = 8192, 2048
#: Dimensions added between two looks at the bounds.
DIMENSIONS = 16


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best rows, best first, ties to the smaller id, never the query itself."""
    order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
    by_id = np.argsort(row_ids, kind="stable")
    q, ids = queries[:, order], row_ids[by_id]
    exact = len(order) * max(np.abs(q).max(initial=0), 1) * max(np.abs(rows).max(initial=0), 1) < 2 ** 52
    vertical = np.ascontiguousarray(rows[by_id][:, order].T)  # one row for each dimension
    blocks = range(0, len(order), DIMENSIONS)
    rest = np.array([np.sqrt((vertical[b + DIMENSIONS:] ** 2).sum(axis=0)) for b in blocks]) * (1 + 1e-9)
    q_rest = np.array([np.sqrt((q[:, b + DIMENSIONS:] ** 2).sum(axis=1)) for b in blocks])
    first = q[:, :DIMENSIONS] @ vertical[:DIMENSIONS]
    for i, own in enumerate(query_ids):
        alive = np.flatnonzero(ids != own)
        score = first[i, alive]
        for n, b in enumerate(blocks):
            if n:
                score = score + q[i, b:b + DIMENSIONS] @ vertical[b:b + DIMENSIONS, alive]
            if len(alive) > k and exact:
                slack = q_rest[n, i] * rest[n, alive]
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stays = score + slack >= least - 0.5
                alive, score = alive[stays], score[stays]
        if not exact:  # sums beyond what a double holds
            whole = [sum(int(a) * int(c) for a, c in zip(q[i], vertical[:, j])) for j in alive]
            score = np.array(whole, dtype=object)
        top = np.argsort(-score, kind="stable")[:k]
        yield own, ids[alive[top]], score[top]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding",
                       scale: float = 256.0) -> DataFrame:
    """Each query's ``k`` vectors with the highest integer inner product, over all others.

    Components become ``floor(scale * x)``.  Returns ``query_id, rank`` (from 1), ``vec_id,
    score``; ties go to the smaller id, and a query gets all others if there are fewer.
    Vectors that are null, or hold a null or non-finite component, and rows without an id
    take no part; a row is never compared with rows of its own id.  Shorter vectors are
    taken to end in zeros.  Scores have to fit a long.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(embedding).isNotNull() & F.coalesce(finite, F.lit(False)) & F.col(vec_id).isNotNull()) \
        .select(F.col(vec_id).alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    counts = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q"), F.max(F.size("v")).alias("width")).first()
    row_blocks, query_blocks, width = max(1, -(-counts.n // CANDIDATES)), max(1, -(-counts.q // QUERIES)), counts.width or 0

    block = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = usable.where("is_query").select("id", "v", block(query_blocks, "q").alias("qb"), every(row_blocks).alias("rb"))
    rows = usable.select("id", "v", block(row_blocks, "r").alias("rb"), every(query_blocks).alias("qb"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        asked = asked.drop_duplicates("id")
        found = list(best_in_block(_matrix(asked.v, width), asked.id.to_numpy(), _matrix(held.v, width), held.id.to_numpy(), k))
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found]).astype("int64")})

    best = queries.groupBy("qb", "rb").cogroup(rows.groupBy("qb", "rb")) \
        .applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """Find the ``k`` closest vectors of every 50th embedding among all others."""
    return top_inner_products(load(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)
