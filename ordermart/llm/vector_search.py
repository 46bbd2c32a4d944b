"""Exact search for the highest inner products, as matrix products of tiles.

Queries are dealt into blocks and all vectors into shards, each of about
``BLOCK_BYTES``.  A task takes one block and one shard and multiplies them in tiles, whose rows give up
only their ``k`` best.  Every vector is sent once per block and every query once per shard, so the
larger these are, the less moves.  The lists of a query then merge in a tree, ``FAN_IN`` at a time,
so no task ever holds more than that many short lists of one query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048
BLOCK_BYTES = 32 << 20
FAN_IN = 16
_HIT = "array<struct<below:bigint,vec_id:bigint>>"  # below: the score, negated, so that plain sorting ranks hits
_EXACT = float(2**53)
_LONG = 2**63 - 1


def tile_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond 64 bits, the nearest value that fits."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if bound < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in queries], object).reshape(queries.shape)
    other = np.array([[int(x) for x in row] for row in vectors], object).reshape(vectors.shape)
    return np.clip(whole.dot(other.T), -_LONG, _LONG).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row, ties to the earlier column."""
    n = scores.shape[1]
    if n <= k:
        return np.argsort(-scores, axis=1, kind="stable")
    if np.abs(scores).max(initial=0) < 2**62 // n:
        ranked = np.arange(n) - scores * n  # different for all columns, so a partial selection decides ties too
        return np.argpartition(ranked, k - 1, axis=1)[:, :k]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def best_of_all(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query and the rows of their vectors, in the order of the rows; ties to the earlier row."""
    scores, rows = np.zeros((2, len(queries), 0), np.int64)
    for start in range(0, len(vectors), TILE_ROWS):
        tile = tile_products(queries, vectors[start : start + TILE_ROWS])
        best = np.sort(best_of_tile(tile, k), axis=1)
        scores = np.hstack([scores, np.take_along_axis(tile, best, axis=1)])
        rows = np.hstack([rows, best + start])
        best = np.sort(best_of_tile(scores, k), axis=1)
        scores, rows = (np.take_along_axis(x, best, axis=1) for x in (scores, rows))
    return scores, rows


def _search(k: int):
    """Task over a block of queries and a shard of vectors: the best ``k`` of each query there."""

    def task(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        def matrix(column: pa.ChunkedArray) -> np.ndarray:
            vectors = column.combine_chunks()
            return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64, copy=False)

        vectors = vectors.sort_by("vec_id")  # of equal scores the earlier row wins
        ids, asked = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        if not len(ids) or not len(asked):
            return _hits(asked[:0], 0, ids[:0], ids[:0], ids[:0])
        questions, answers = matrix(queries.column("query")), matrix(vectors.column("vector"))
        # One more than k, as the query itself may be among them.
        found = [best_of_all(questions[i : i + TILE_ROWS], answers, k + 1) for i in range(0, len(asked), TILE_ROWS)]
        scores, rows = (np.vstack(part) for part in zip(*found))
        other = ids[rows] != asked[:, None]
        return _hits(asked, queries.column("shard")[0].as_py(), other.sum(axis=1), scores[other], ids[rows][other])

    return task


def _hits(asked: np.ndarray, shard: int, counts: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.Table:
    hits = pa.StructArray.from_arrays([pa.array(-scores, pa.int64()), pa.array(ids, pa.int64())], ["below", "vec_id"])
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.table({
        "query_id": pa.array(asked, pa.int64()), "shard": pa.array(np.full(len(asked), shard), pa.int32()),
        "hits": pa.ListArray.from_arrays(offsets, hits),
    })


def scaled_floor(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; NULL if any component is NULL or not finite."""

    def floored(x: Column) -> Column:
        x = x.cast("double") * scale
        return F.when(F.abs(x) < _EXACT, F.floor(x).cast("double")).otherwise(x)  # larger doubles are whole numbers

    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, floored))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (integers held as doubles);
    ``is_query`` says which rows are queries too.  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, ties ranked by ``vec_id``; all other
    vectors, if there are fewer than ``k``.  Rows with NULL in either column
    take no part.  Rows that share an id count once, with the least vector.
    Vectors of different lengths aren't compared.
    """
    rows = (
        vectors.where("vec_id is not null and vector is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )
    queries = rows.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length")
    )
    size = rows.agg(F.count("*").alias("rows"), F.sum("length").alias("all"), F.sum(F.when(is_query, F.col("length"))).alias("asked")).first()
    blocks, shards = (max(1, -(-8 * (components or 0) // BLOCK_BYTES)) for components in (size["asked"], size["all"]))
    # Few vectors still give every core a shard.
    shards = max(shards, min(vectors.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] // TILE_ROWS)))

    def group(name: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    left = queries.withColumn("block", group("query_id", blocks)).withColumn("shard", every(shards))
    right = rows.withColumn("shard", group("vec_id", shards)).withColumn("block", every(blocks))
    tiles = left.groupBy("query_length", "block", "shard").cogroup(right.groupBy("length", "block", "shard"))
    lists = tiles.applyInArrow(_search(k), f"query_id bigint, shard int, hits {_HIT}")
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
        )
        shards = -(-shards // FAN_IN)
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("hits").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score")
    )
