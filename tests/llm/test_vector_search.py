"""Tests that vector search matches brute-force results while reading only a small subset of the vectors."""

import math

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_same_rows
from twofold.llm import queries
from twofold.llm.vector_search import ApproximationFile, top_k_with_early_stopping
from twofold.runtime import create_small_df


def create_vectors_df(spark, rows, element_type: str = "bigint"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_top_k(rows, query_rows, k: int, skip_own_id: bool = True):
    for query_id, query in query_rows:
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_nearest_embeddings_query_matches_sql(spark, medium_tables):
    assert_matches_sql(
        queries.nearest_embeddings(spark, medium_tables),
        medium_tables,
        queries.NEAREST_EMBEDDINGS_SQL,
    )


@pytest.mark.parametrize(
    ("kind", "bits"), [("bigint", 1), ("bigint", 8), ("double", 4)]
)
def test_searches_multiple_pages_and_blocks_with_ties_and_duplicate_vectors(
    spark, as_on_a_cluster, kind, bits
):
    rng = np.random.default_rng(9)
    matrix = (
        rng.integers(-3, 4, (900, 6)) if kind == "bigint" else rng.normal(size=(900, 6))
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = ApproximationFile.build(
        create_vectors_df(spark, rows, kind), bits=bits, page_values=600
    )
    neighbors_df = index.search(
        create_vectors_df(spark, rows[::20], kind), 7, queries_per_block=10
    )
    assert index.n_pages == 9
    assert_same_rows(neighbors_df, brute_force_top_k(rows, rows[::20], 7))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.5, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [1e200]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, valid_rows + invalid_rows, "double"
    ).selectExpr("*", "'extra' AS score", "0 AS page")
    index = ApproximationFile.build(vectors_df, page_values=2)
    assert_same_rows(
        index.search(vectors_df, 9),
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 9),
    )
    assert_same_rows(
        index.search(vectors_df, 1, skip_own_id=False),
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 1, False),
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(i, [2**30, i]) for i in range(1, 30)]
    neighbors_df = ApproximationFile.build(create_vectors_df(spark, rows)).search(
        create_vectors_df(spark, rows[:1]), 3
    )
    assert neighbors_df.orderBy("rank").collect() == list(
        brute_force_top_k(rows, rows[:1], 3)
    )


def test_returns_empty_result_without_candidates_or_queries(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert ApproximationFile.build(empty_df).search(single_row_df, 5).isEmpty()
    assert ApproximationFile.build(single_row_df).search(empty_df, 5).isEmpty()
    assert ApproximationFile.build(single_row_df).search(single_row_df, 5).isEmpty()


def test_stops_reading_once_top_k_is_final():
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            read_indices.extend(indices)
            return np.asarray(self)[indices]

    read_indices, ids = [], np.arange(1000)
    top_ids, _ = top_k_with_early_stopping(
        ids[:, None].view(ReadTrackingArray),
        ids,
        np.array([1]),
        ids + 5.0,
        -math.inf,
        k=3,
    )
    assert top_ids.tolist() == [999, 998, 997] and read_indices == list(
        range(999, 990, -1)
    )
