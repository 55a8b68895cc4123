"""Exact top-k search by inner product over integer vectors, with the MaxScore method.

Each dimension is a query term whose postings are the vectors that it raises.
Within a shard, terms whose largest possible contributions together cannot lift
a vector into the current top k are non-essential: only postings of the others
are traversed, and the rest is looked up while a vector can still compete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 4096  # vectors that are searched together
QUERY_BLOCK = 1024  # queries that visit a shard together


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is NULL or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; components that a shorter vector lacks count as 0."""
    values = column.combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def search_shard(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector id, score) of each query's k best vectors but ``own``, ties to the smaller id; ids ascend."""
    highest, lowest = vectors.max(0), vectors.min(0)
    found = []
    for number, query in enumerate(queries):
        bounds = np.maximum(np.maximum(query * highest, query * lowest), 0)  # the most that each term can add
        terms = np.argsort(bounds, kind="stable")
        others = ids != own[number]
        first = np.flatnonzero(others)[: 4 * k]
        scores = vectors[first] @ query
        limit = np.partition(scores, -k)[-k] if len(scores) >= k else None
        rest = np.cumsum(bounds[terms])
        split = int(np.searchsorted(rest, limit)) if limit is not None and limit > 0 else 0
        essential, optional = terms[split:], terms[:split]
        if split:
            postings = (vectors[:, essential] * query[essential] > 0).any(1)
            rows = np.flatnonzero(postings & others)
        else:
            rows = np.flatnonzero(others)  # without a positive limit every vector may belong to the result
        scores = vectors[np.ix_(rows, essential)] @ query[essential] if split else vectors[rows] @ query
        for j in range(split - 1, -1, -8):  # from the weightier terms on, some at a time
            able = scores + rest[j] >= limit
            rows, scores = rows[able], scores[able]
            part = optional[max(j - 7, 0) : j + 1]
            scores = scores + vectors[np.ix_(rows, part)] @ query[part]
        best = np.lexsort((ids[rows], -scores))[:k]
        found += [(number, int(ids[rows[b]]), int(scores[b])) for b in best]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables hold an integer ``key`` and an integer vector; the query's own key is no candidate. Rows with a NULL
    key or vector take no part, and a query with fewer candidates gets them all. Queries go to each shard in blocks.
    """
    vectors = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    queries = queries.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    sizes = [frame.agg(F.count("*"), F.max(F.size("v"))).first() for frame in (vectors, queries)]
    shards, blocks = sizes[0][0] // SHARD + 1, sizes[1][0] // QUERY_BLOCK + 1
    width = max(sizes[0][1] or 0, sizes[1][1] or 0)

    def placed(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        home = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        return frame.select("id", "v", home, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(asked) or not len(held):
            return kind.empty_table()
        held = held.sort_by("id")
        names = asked["id"].to_numpy()
        found = search_shard(_matrix(asked["v"], width), names, _matrix(held["v"], width), held["id"].to_numpy(), k)
        number, ids, scores = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([names[number], ids, scores], schema=kind)

    asked = placed(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    held = placed(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    best = asked.cogroup(held).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
