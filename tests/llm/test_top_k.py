"""Test exact top-k search against brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from askledger.llm import queries
from askledger.llm.top_k import exact_top_k, quantise
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(query_vectors, vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def create_vectors_df(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, vector array<long>")


@pytest.mark.parametrize(("values", "density"), [(2, 1.0), (1000, 0.1), (10**8, 0.6)])
def test_blockwise_search_is_exact_for_dense_sparse_and_tied_vectors(
    spark, values, density
):
    rng = random.Random(values)

    def generate_vector():
        dimensions = range(rng.choice([0, 5, 12, 12]))
        return [
            rng.randint(-values, values) * (rng.random() < density) for _ in dimensions
        ]

    repeated_vector = generate_vector()
    vectors = [
        (n - 20, repeated_vector if n % 3 == 0 else generate_vector())
        for n in range(240)
    ]
    result_df = exact_top_k(
        create_vectors_df(spark, vectors[::2]),
        create_vectors_df(spark, vectors),
        5,
        block_components=500,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors[::2], vectors, 5)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    vectors = [(1, [1, 0]), (1, [0, 1]), (2, [3, 5]), (2, [3, 5])]
    vectors += [(None, [9]), (3, None), (4, [None])]
    df = with_conflicting_columns(create_vectors_df(spark, vectors))
    assert sorted(exact_top_k(df, df).collect()) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert (
        exact_top_k(df, df.limit(0)).isEmpty()
        and exact_top_k(df.limit(0), df).isEmpty()
    )


def test_large_components_do_not_overflow(spark):
    query_df = create_vectors_df(spark, [(0, [2**40, 2**40, 1])])
    candidates_df = create_vectors_df(
        spark, [(1, [2**40, -(2**40), 7]), (2, [2**40]), (3, [-(2**40)])]
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, 7), (0, 3, 3, -(2**63))]
    assert sorted(exact_top_k(query_df, candidates_df).collect()) == expected


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    vector = [0.5, -1e-9, math.nan, -math.inf, None, 1e30]
    df = spark.createDataFrame([(vector,)], "v array<float>")
    assert df.select(quantise(F.col("v"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_report_matches_brute_force_on_snapshot(spark, small_snapshot):
    rows = queries.read_table(spark, small_snapshot, "embeddings").collect()
    vectors = [
        (row.vec_id, [math.floor(1024 * x) for x in row.embedding]) for row in rows
    ]
    expected = brute_force_top_k(
        [pair for pair in vectors if pair[0] % 100 == 0], vectors, 10
    )
    assert (
        sorted(queries.nearest_embeddings(spark, small_snapshot).collect()) == expected
    )
