import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from daybook.llm import queries
from daybook.llm.norm_buckets import Vectors, buckets, compute_candidate_mask
from daybook.llm.stages import read_table
from daybook.llm.vector_search import quantize, top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

SCHEMA = "vec_id bigint, vector array<bigint>"
RNG = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "varied lengths": RNG.normal(size=(900, 8)) * RNG.lognormal(3, 1.5, (900, 1)),
    "tight clusters": 200 * RNG.normal(size=(12, 16))[RNG.integers(12, size=900)]
    + RNG.normal(size=(900, 16)),
    "ties and zeros": RNG.integers(-1, 2, (900, 2)),
    "only negative scores": np.array([[-5, -5]] + [[i, 1] for i in range(1, 7)]),
    "fewer than k": np.array([[1], [2], [3]]),
    "beyond doubles": RNG.integers(-(2**32), 2**32, (60, 3)),
}


def brute_force_knn(vectors, query_ids, k=5):
    def compute_score(query_id, vec_id):
        return max(
            -(2**63),
            min(
                2**63 - 1,
                sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])),
            ),
        )

    def rank_top_k(query_id):
        return enumerate(
            sorted(
                (-compute_score(query_id, vec_id), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            1,
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id in sorted(query_ids)
        for rank, (negated_score, vec_id) in rank_top_k(query_id)
    ]


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_search_is_exact_with_many_small_blocks(spark, configure, shape):
    configure(
        CLUSTER_LIKE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    )
    vectors = dict(enumerate(VECTOR_DISTRIBUTIONS[shape].astype(int).tolist()))
    df = create_df(spark, SCHEMA, vectors.items())
    result = top_inner_products(df.filter("vec_id % 7 = 0"), df, block_values=1500)
    assert collect_sorted_rows(result) == brute_force_knn(
        vectors, range(0, len(vectors), 7)
    )


@pytest.mark.parametrize("shape", ["varied lengths", "tight clusters"])
def test_norm_or_coordinate_bounds_prune_most_vectors_but_keep_top_k(shape):
    vectors = Vectors.of(np.arange(900), VECTOR_DISTRIBUTIONS[shape].astype(int))
    query_vectors, num_candidates = vectors[:50], 0
    thresholds = np.sort(query_vectors.values @ vectors.values.T, axis=1)[:, -5]
    for bucket in buckets(vectors):
        candidate_mask = compute_candidate_mask(
            query_vectors, thresholds.astype(float), bucket
        )
        assert candidate_mask[
            query_vectors.values @ bucket.values.T >= thresholds[:, None]
        ].all()
        num_candidates += candidate_mask.sum()
    assert num_candidates < 0.2 * 50 * 900


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (5, []),
        (6, [1.0]),
        (7, [-0.001, 0.5, 2.0]),
        (8, [1.0, 1.0]),
        (8, [1.0, 1.0]),
        (9, [3e38, 0.0]),
    ]
    df = create_df(
        spark, "vec_id bigint, vector array<float>", invalid_rows + valid_rows
    )
    df = with_clashing_columns(df.withColumn("vector", quantize(col("vector"))))
    vectors = {5: [], 6: [256], 7: [-1, 128, 512], 8: [256, 256], 9: [2**63 - 1, 0]}
    assert collect_sorted_rows(top_inner_products(df, df, k=3)) == brute_force_knn(
        vectors, vectors, k=3
    )
    assert (
        top_inner_products(df, df.limit(0)).isEmpty()
        and top_inner_products(df.limit(0), df).isEmpty()
    )


def test_query_matches_brute_force_without_cross_join(spark, sample_folder):
    rows = read_table(spark, sample_folder, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in rows}
    result = queries.best_inner_products(spark, sample_folder)
    assert collect_sorted_rows(result) == brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert "Cartesian" not in get_final_plan(
        result
    ) and "NestedLoop" not in get_final_plan(result)
