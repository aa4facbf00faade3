import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from loadbay.llm import queries
from loadbay.llm.bidiagonal import bidiagonalise, dqds, right_singular_vectors
from loadbay.llm.whitening import WhiteningModel, fit_whitening, identity_error
from tests.comparing import collect_rows


def create_vectors_df(spark, vectors, element_type="long", partitions=5):
    rows = [(vec_id, vector, "extra", "extra") for vec_id, vector in enumerate(vectors)]
    schema = f"vec_id long, vector array<{element_type}>, whitened string, part string"
    return spark.createDataFrame(rows, schema).repartition(partitions)


def make_matrix_with_singular_values(values, n_rows=None):
    """Build a matrix with the given singular values, mean-centred if ``n_rows`` exceeds ``len(values)``."""
    rng = np.random.default_rng(len(values))
    left_vectors = rng.normal(size=(n_rows or len(values), len(values)))
    left_vectors = np.linalg.qr(
        left_vectors - left_vectors.mean(axis=0) if n_rows else left_vectors
    )[0]
    return left_vectors * values @ np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]


def assert_is_decomposition(matrix):
    values, vectors = right_singular_vectors(matrix, len(matrix))
    tolerance = 1e-12 * (values[0] or 1)
    assert np.abs(values - np.linalg.svd(matrix, compute_uv=False)).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-12
    assert (
        np.abs(matrix.T @ matrix @ vectors - vectors * values**2).max()
        <= 100 * tolerance * values[0]
    )


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        [2.0, 2.0],
        [1.0] * 30,
        [5.0, 5.0, 5.0, 1.0, 0.0, 0.0],
        1 + 1e-13 * np.arange(20),
        np.linspace(1, 2, 200),
    ]
    + [np.logspace(0, -14, 40), [1e100, 1e99], [1e-100, 1e-101]],
)
def test_svd_handles_clustered_repeated_and_graded_singular_values(values):
    assert_is_decomposition(make_matrix_with_singular_values(values))


@settings(max_examples=500, deadline=None)
@given(
    square=st.integers(1, 7).flatmap(
        lambda n: arrays(float, (n, n), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_arbitrary_small_matrices(square):
    assert_is_decomposition(square)


def test_bidiagonalisation_preserves_gram_matrix():
    matrix = make_matrix_with_singular_values([4.0, 3.0, 2.0, 1.0])
    diagonal, superdiagonal, basis = bidiagonalise(matrix)
    bidiagonal = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ basis.T
    assert bidiagonal.T @ bidiagonal == pytest.approx(matrix.T @ matrix)


def test_dqds_preserves_relative_accuracy_of_tiny_singular_values():
    diagonal = np.logspace(0, -20, 11)
    assert np.prod(np.sqrt(dqds(diagonal, diagonal[:-1])) / diagonal) == pytest.approx(
        1, rel=1e-13
    )


def test_query_matches_eigendecomposition(spark, small_dir):
    embeddings = sorted(
        collect_rows(
            queries.read_table(spark, small_dir, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    x = (
        np.floor(1024 * np.array([vector for _, vector in embeddings])).astype(np.int64)
        + 100_000
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]

    result = (
        queries.whiten_embeddings(spark, small_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: result[name].to_numpy().reshape(len(x), 8) for name in result.column_names
    }
    signs = np.sign(columns["whitened"][0] * expected[0])
    assert np.abs(columns["whitened"] - expected * signs).max() < 1e-9
    assert (
        columns["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["n"] == len(x)).all() and (
        columns["component"] == np.arange(1, 9)
    ).all()
    assert columns["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert columns["identity_error"].max() < 1e-12


def test_whitens_vectors_with_ill_conditioned_covariance(spark):
    singular_values = np.logspace(0, -9, 6)
    vectors_df = create_vectors_df(
        spark,
        make_matrix_with_singular_values(singular_values, 400).tolist(),
        "double",
        partitions=7,
    )
    model = fit_whitening(vectors_df, fan_in=2)
    assert np.sqrt(400 * model.variances) == pytest.approx(
        singular_values, rel=1e-6, abs=0
    )
    assert (
        identity_error(model.whitened(vectors_df))
        < 1e-5
        < identity_error(vectors_df, "vector")
    )


def test_pads_short_vectors_and_returns_null_for_invalid_vectors(spark):
    valid = [[1.0, 2.0, 7.0], [1.0, 2.0, 7.0], [4.0], [], [0.0, -3.0, 1.0]]
    vectors_df = create_vectors_df(
        spark,
        [*valid, None, [1.0, None], [np.nan] * 5, [np.inf, 0.0]],
        "double",
        partitions=12,
    )
    model = fit_whitening(vectors_df)
    padded = np.array([vector + [0.0] * (3 - len(vector)) for vector in valid])
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(padded.T, bias=True))[::-1]
    )
    whitened_df = model.whitened(vectors_df)
    assert whitened_df.columns == vectors_df.columns
    actual = [
        vector
        for _, vector in sorted(collect_rows(whitened_df.select("vec_id", "whitened")))
    ]
    assert actual[5:] == [None] * 4 and np.cov(
        np.array(actual[:5]).T, bias=True
    ) == pytest.approx(np.eye(3))


def test_keeps_large_integers_exact_and_drops_zero_variance_component(spark):
    vectors_df = create_vectors_df(
        spark, [[2**62 + step, -(2**62) + 2 * step] for step in (0, 1, 5)]
    )
    model = fit_whitening(vectors_df)
    assert model.variances == pytest.approx([5 * np.var([0, 1, 5])])
    input_df = vectors_df.union(create_vectors_df(spark, [[0, 0]]))
    deviations_df = input_df.select(model.project(spark, col("vector"))["deviation"])
    assert {value for (value,) in collect_rows(deviations_df)} == {
        5 * 36,
        5 * 9,
        5 * 81,
        None,
    }


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[3, 4]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    vectors_df = create_vectors_df(spark, vectors)
    whitened_df = fit_whitening(vectors_df).whitened(vectors_df)
    assert collect_rows(whitened_df.select("whitened")) == [
        (None if vector is None else [],) for vector in vectors
    ]
    assert identity_error(whitened_df) == 0


@pytest.mark.parametrize(
    "vectors, kind",
    [
        ([[2**62 + step, step**2, 3] for step in range(5)], "long"),
        ([[0.1, 2.0], [0.7, 1.0]], "double"),
        ([], "long"),
    ],
)
def test_reloaded_model_matches_fitted_model(spark, tmp_path, vectors, kind):
    fitted = fit_whitening(create_vectors_df(spark, vectors, kind, partitions=2))
    fitted.save(spark, tmp_path / "fit")
    loaded = WhiteningModel.load(spark, tmp_path / "fit")
    assert (loaded.centre, loaded.total_variance) == (
        fitted.centre,
        fitted.total_variance,
    )
    assert np.array_equal(loaded.directions, fitted.directions) and np.array_equal(
        loaded.variances, fitted.variances
    )
    projections = (model.project(spark, col("vector")) for model in (fitted, loaded))
    for before, after in (
        create_vectors_df(spark, [*vectors[:2], None], kind, partitions=1)
        .select(*projections)
        .collect()
    ):
        assert after.deviation == before.deviation and after.whitened == pytest.approx(
            before.whitened, abs=1e-14
        )
