import numpy as np
import pytest
from pyspark.sql.functions import col

from loadbay.llm.cover_search import (
    CoverTree,
    DualTreeSearch,
    plan_tiles,
    top_k_inner_products,
)
from loadbay.llm.documents import quantize
from tests.comparing import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string, id string"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], VECTORS_SCHEMA
    )


@pytest.mark.parametrize(
    "width, reach, block_rows",
    [(2, 3, 8192), (3, 1000, 150), (40, 50, 400), (200, 9, 300), (4, 2**29, 8192)],
)
def test_search_matches_brute_force(spark, width, reach, block_rows):
    vectors = np.random.default_rng(width).integers(-reach, reach + 1, (900, width))
    vectors[100:300] = vectors[100]
    vectors[::97] = 0
    rows = list(enumerate(vectors.tolist()))
    result_df = top_k_inner_products(
        create_vectors_df(spark, rows[::7]),
        create_vectors_df(spark, rows),
        5,
        block_rows=block_rows,
    )
    assert_same_rows(result_df, reference_top_k(rows[::7], rows, 5))


def test_search_handles_null_ragged_duplicate_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [1, 2, 3])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1, 1])]
    df = create_vectors_df(spark, valid_rows + invalid_rows + valid_rows[:1])
    assert_same_rows(
        top_k_inner_products(df, df, 5), reference_top_k(valid_rows, valid_rows, 5)
    )
    for queries_df, candidates_df in (
        (df, create_vectors_df(spark, [])),
        (create_vectors_df(spark, []), df),
    ):
        assert top_k_inner_products(queries_df, candidates_df, 5).count() == 0


def test_large_magnitude_vectors_raise_only_when_top_k_score_overflows(spark):
    candidates = [
        (1, [256 * 10**7, 0]),
        (2, [1, 1]),
        (3, [2**62, -(2**62) + 1]),
        (4, [-(2**62), 0]),
    ]
    queries = [(0, [128, 128])]
    result_df = top_k_inner_products(
        create_vectors_df(spark, queries), create_vectors_df(spark, candidates), 3
    )
    assert_same_rows(result_df, reference_top_k(queries, candidates, 3))
    with pytest.raises(Exception, match="the score of 4 for 0 overflows"):
        top_k_inner_products(
            create_vectors_df(spark, queries), create_vectors_df(spark, candidates), 4
        ).collect()


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, None, float("nan"), float("-inf"), 1e7],)], "v array<float>"
    )
    assert df.select(quantize(col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        256 * 10**7,
    ]
    with pytest.raises(Exception, match="too large to quantize"):
        df.select(quantize(col("v"), 1e12)).first()


def test_nodes_cover_points_and_partition_them_among_children():
    points = np.random.default_rng(0).integers(-500, 500, (3000, 3))
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node, (start, end) in enumerate(zip(tree.starts, tree.ends)):
        distances = np.linalg.norm(
            points[tree.order[start:end]] - tree.centres[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        if not tree.is_leaf[node]:
            first = tree.first_children[node]
            last = tree.last_children[node]
            assert [*tree.starts[first:last], end] == [start, *tree.ends[first:last]]
            assert (tree.centres[first] == tree.centres[node]).all() and max(
                tree.radii[first:last]
            ) < tree.radii[node]


def test_search_prunes_most_pairs_in_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (40, 32))
    points = centres[rng.integers(0, 40, 8000)] + rng.integers(-5, 6, (8000, 32))
    ids = np.arange(len(points))
    search = DualTreeSearch(ids[::4], points[::4], ids, points, 5)
    assert search.n_scored < 0.2 * len(ids[::4]) * len(ids)


def test_plan_tiles_prunes_most_block_pairs_in_clustered_data(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, (20, 16))[
        rng.integers(0, 20, 1500)
    ] + rng.integers(-5, 6, (1500, 16))
    rows = list(enumerate(points.tolist()))
    input_dfs = [
        create_vectors_df(spark, input_rows) for input_rows in (rows[::10], rows)
    ]
    assert_same_rows(
        top_k_inner_products(*input_dfs, 5, block_rows=60),
        reference_top_k(rows[::10], rows, 5),
    )

    tiled_dfs = plan_tiles(
        *(df.selectExpr("vec_id AS id", "vector") for df in input_dfs), 6, 60, 512
    )
    query_counts, candidate_counts = (
        dict(df.groupBy("tile").count().collect()) for df in tiled_dfs
    )
    assert (
        sum(n * candidate_counts.get(tile, 0) for tile, n in query_counts.items())
        < 0.15 * 150 * 1500
    )
