"""Exact search for the largest inner products by elimination with a pivot table.

Vectors get one more component so that all have the same length; then a larger inner product with a query is a
smaller distance to it. The distances of every vector to a set of pivots are worked out once. By the triangle
inequality, the difference between a vector's and the query's distance to any pivot is a lower bound of the
distance between the two, and the largest over all pivots is the best one. Candidates are looked at in the order
of their bounds until no bound leaves room for a better one, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restshred.llm.staging import staged

PIVOTS = 32
#: Most vectors and queries that a task compares at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8_000, 4_000
STEP = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        """Best ``k`` candidates of this block of vectors for each query of this block of queries."""
        asks = table.column("is_query").to_numpy(zero_copy_only=False)
        ids, vectors, distances = table.column("vec_id").to_numpy(), _matrix(table.column("vector")), _matrix(table.column("to_pivots"))
        rows, row_distances, row_ids = vectors[~asks], distances[~asks], ids[~asks]
        reach = table.column("reach")[0].as_py()
        found = []
        for query_id, query, to_pivots in zip(ids[asks], vectors[asks], distances[asks], strict=True):
            bound = np.abs(row_distances - to_pivots).max(axis=1) if len(rows) else np.zeros(0)
            order = np.argsort(bound)
            square = query @ query + reach
            best_score, best_id = np.zeros(0), np.zeros(0, np.int64)
            for at in range(0, len(order), STEP):
                if len(best_score) == k and bound[order[at]] ** 2 > (square - 2 * best_score[-1]) * (1 + 1e-9) + 1e-3:
                    break
                part = order[at : at + STEP]
                part = part[row_ids[part] != query_id]
                score, vec_id = np.append(best_score, rows[part] @ query), np.append(best_id, row_ids[part])
                top = np.lexsort((vec_id, -score))[:k]
                best_score, best_id = score[top], vec_id[top]
            found.append((np.full(len(best_id), query_id), best_id, best_score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns), strict=True)))

    return search


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; rows of it for which ``is_query`` holds are the
    queries. A query's own ``vec_id`` is no candidate. Equal scores are ranked by ``vec_id``. Rows that repeat both
    columns are one query and as many candidates; a null id or vector takes no part; vectors of different length aren't compared. Queries and
    vectors are dealt into blocks of bounded size, and every block of one meets every block of the other.
    """
    rows = staged(
        vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).withColumn("is_query", is_query)
    )
    n, n_queries, reach = rows.agg(F.count("*"), F.count_if("is_query"), F.max("square")).first()
    chosen = rows.select("vector", "square", F.xxhash64("vec_id").alias("draw")).orderBy("draw").limit(PIVOTS).collect()
    reach = reach or 0.0
    # Distance to a pivot from the inner product; a query's added component is 0, so it doesn't meet the pivot's.
    product = lambda p: F.aggregate(F.zip_with("vector", F.lit(p.vector), lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    rest = F.sqrt(F.greatest(F.lit(reach) - F.col("square"), F.lit(0.0)))
    pivots = [(p, float(np.sqrt(max(reach - p.square, 0.0)))) for p in chosen]
    distance = lambda square, inner: F.sqrt(F.greatest(square + F.lit(reach) - 2 * inner, F.lit(0.0)))
    as_row = F.array(*[distance(F.lit(reach), product(p) + rest * added) for p, added in pivots])
    as_query = F.array(*[distance(F.col("square"), product(p)) for p, _ in pivots])
    row_blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    own = lambda blocks: F.array(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))
    side = lambda frame, asks, distances, row_block, query_block: frame.select(
        "vec_id", "vector", distances.alias("to_pivots"), F.lit(asks).alias("is_query"), F.lit(reach).alias("reach"), F.explode(row_block).alias("row_block"), query_block.alias("query_block")
    ).withColumn("query_block", F.explode("query_block"))
    both = side(rows, False, as_row, own(row_blocks), every(query_blocks)).unionByName(
        side(rows.where("is_query").distinct(), True, as_query, every(row_blocks), own(query_blocks))
    )
    blocks = both.groupBy("row_block", "query_block", F.size("vector"))
    found = blocks.applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
