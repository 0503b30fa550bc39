import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from weirwatch.llm.top_k import SortedLists, quantise_vector, top_k_inner_products
from weirwatch.runtime import create_small_dataframe


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, candidate)), id_)
            for id_, candidate in candidates
        ]
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), id_)
            for score, id_ in scores
            if id_ != query_id
        )[:k]
        results += [
            (query_id, rank, id_, -score) for rank, (score, id_) in enumerate(top_k, 1)
        ]
    return sorted(results)


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<bigint>")


@pytest.mark.parametrize(
    ("width", "spread", "block_rows"), [(2, 3, 1000), (3, 500, 1000), (16, 2, 25)]
)
def test_top_k_matches_brute_force_with_many_ties(spark, width, spread, block_rows):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    vectors[100:230], vectors[7] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    queries = table(spark, rows[::7])
    candidates = with_conflicting_columns(table(spark, rows))
    result_df = top_k_inner_products(queries, candidates, 5, block_rows=block_rows)
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::7], rows, 5)


def test_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    index = SortedLists(np.arange(len(vectors)), vectors)
    query = np.array([[5, -3, 1]])
    assert (
        index.search(np.array([-1]), query, 10)[2].tolist()
        == sorted(vectors @ query[0], reverse=True)[:10]
    )
    assert index.n_scored < len(vectors) / 3


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**62, 1]),
        (2, [2**31 + 1, -(2**31) - 3]),
        (3, [4]),
        (4, []),
        (5, [-(2**40), 2**30 + 7, 9]),
    ]
    vectors = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (3, [1]),
            (6, None),
            (7, [1, None]),
            (None, [1, 1]),
        ],
    )
    assert sorted(
        top_k_inner_products(vectors, vectors).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 10)
    assert top_k_inner_products(vectors.limit(0), vectors).collect() == []
    assert top_k_inner_products(vectors, vectors.limit(0)).collect() == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001, 0.0001], None, [1.0, None], [float("nan")], [-float("inf")]]
    actual = (
        create_small_dataframe(spark, zip(rows), "v array<float>")
        .select(quantise_vector("v"))
        .collect()
    )
    assert actual == [([512, -1, 0],), *[(None,)] * 4]
