"""Exact top-k inner product search using Fagin's threshold algorithm.

Queries and candidates are partitioned into blocks, and each pair of blocks is one task of bounded size. A task sorts
its candidates along each dimension and scans these lists until no remaining candidate can beat a query's kth result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.llm.frames import materialize, task_count

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 128
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantise_vector(col: str, scale: int = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    vector = F.col(col).cast("array<double>")
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Ids and components are integers. Ties go to the smaller id, and a candidate with the query's own id is excluded.
    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest vector. Short vectors are
    zero-padded. Scores are exact but clipped to the int64 range. Other columns are not read.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_candidate_blocks = task_count(candidates, candidates.count(), block_rows)

    def assign_tiles(
        df: DataFrame,
        n_blocks: int,
        stride: int,
        n_other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        first_tile = F.pmod(F.xxhash64("id"), F.lit(n_blocks)) * stride
        last_tile = first_tile + (n_other_blocks - 1) * other_stride
        return df.withColumn(
            "tile", F.explode(F.sequence(first_tile, last_tile, F.lit(other_stride)))
        )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(candidate_block):
            candidate_block = candidate_block.sort_by("id")
            n_dims = max(
                1,
                *(
                    pc.max(pc.list_value_length(block["vector"])).as_py()
                    for block in (query_block, candidate_block)
                ),
            )
            index = SortedLists(
                candidate_block["id"].to_numpy(),
                _padded(candidate_block["vector"], n_dims),
            )
            ids = query_block["id"].to_numpy()
            vectors = _padded(query_block["vector"], n_dims)
            for start in range(0, len(ids), QUERIES_AT_ONCE):
                batch = slice(start, start + QUERIES_AT_ONCE)
                results.append(index.search(ids[batch], vectors[batch], k))
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    tiles = assign_tiles(
        queries, n_query_blocks, n_candidate_blocks, n_candidate_blocks, 1
    ).groupBy("tile")
    tiles = tiles.cogroup(
        assign_tiles(
            candidates, n_candidate_blocks, 1, n_query_blocks, n_candidate_blocks
        ).groupBy("tile")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        tiles.applyInArrow(search_tile, "query_id bigint, id bigint, score bigint")
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
        .filter(F.col("rank") <= k)
    )


class SortedLists:
    """Candidates in ascending id order, with a descending sort index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._order = np.argsort(vectors, axis=0)[::-1]
        self._largest = np.abs(vectors.astype(float)).max()
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` matches per query as three rows: query ids, candidate ids and scores.

        Lists are scanned from the top for positive weights and from the bottom for negative ones, doubling the depth
        each round. The components at the current depth give an upper bound on the score of any unvisited candidate.
        """
        n = len(self._ids)
        dimensions = np.arange(queries.shape[1])
        # Doubles multiply fastest and are exact below 2 ** 53; fall back to Python integers for larger values.
        exact_dtype = (
            float
            if np.abs(queries.astype(float)).sum(axis=1).max() * self._largest < 2**52
            else object
        )
        scores = np.full((len(queries), k), _LOWEST)
        indices = np.full((len(queries), k), n)
        active = np.arange(len(queries))
        visited = np.zeros(n, bool)
        depth = 0
        while len(active) and not visited.all():
            next_depth = min(max(2 * depth, 1), n)
            non_negative = queries[active] >= 0
            top = self._order[depth:next_depth]
            bottom = self._order[::-1][depth:next_depth]
            scanned = np.append(
                top[:, non_negative.any(axis=0)], bottom[:, ~non_negative.all(axis=0)]
            )
            new_indices = np.unique(scanned[~visited[scanned]])
            visited[new_indices], depth, weights = (
                True,
                next_depth,
                queries[active].astype(exact_dtype),
            )
            self.n_scored += len(active) * len(new_indices)

            products = _clip_to_int64(
                weights @ self._vectors[new_indices].astype(exact_dtype).T
            )
            is_self_match = query_ids[active, None] == self._ids[new_indices]
            scores[active], indices[active] = _select_top_k(
                np.hstack([scores[active], np.where(is_self_match, _LOWEST, products)]),
                np.hstack([indices[active], np.where(is_self_match, n, new_indices)]),
                k,
            )
            frontier = np.where(
                non_negative,
                self._vectors[top[-1], dimensions],
                self._vectors[bottom[-1], dimensions],
            )
            # Use >= because a candidate that equals the kth score can still win the tie-break on id.
            active = active[
                _clip_to_int64((weights * frontier.astype(exact_dtype)).sum(axis=1))
                >= scores[active, -1]
            ]
        query_idx, rank = np.nonzero(indices < n)
        return np.array(
            [
                query_ids[query_idx],
                self._ids[indices[query_idx, rank]],
                scores[query_idx, rank],
            ]
        )


def _select_top_k(
    scores: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores in descending order with their indices. Ties go to the smaller index."""
    row, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    scores = scores[row, col]
    indices = indices[row, col]
    selected = np.lexsort((indices, ~scores, row))[
        np.searchsorted(row, np.arange(row[-1] + 1))[:, None] + np.arange(k)
    ]
    return scores[selected], indices[selected]


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, _LOWEST, _HIGHEST) if values.dtype == object else values
    ).astype(np.int64)


def _padded(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _prepare_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("v"),
    )
    valid_vector = F.when(F.forall("v", F.isnotnull), F.col("v"))
    return materialize(
        df.groupBy("id").agg(F.max(valid_vector).alias("vector")).dropna()
    )
