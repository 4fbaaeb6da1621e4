"""Tests that compare whitening and its eigensolver with LAPACK and exact integer arithmetic."""

import math

import numpy as np
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, table, add_conflicting_columns
from tests.support import read_rows, records
from tickloom.llm.eigen import eigenpairs, pivoted_cholesky
from tickloom.llm.queries import whitened_embeddings
from tickloom.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "size, rank", [(1, 1), (2, 2), (7, 7), (64, 64), (33, 5), (4, 0), (0, 0)]
)
def test_eigenpairs_match_lapack(size, rank):
    factor = np.random.default_rng(size).normal(size=(size, rank))
    matrix = factor @ factor.T
    eigenvalues, eigenvectors = eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:rank], atol=1e-11
    )
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        eigenvectors.T * eigenvalues @ eigenvectors, matrix, atol=1e-11
    )


def test_cholesky_factor_is_triangular_with_decreasing_diagonal():
    samples = np.random.default_rng(1).normal(size=(40, 9)) * np.arange(1, 10)
    factor = pivoted_cholesky(samples.T @ samples)
    triangular = factor[np.argsort(np.count_nonzero(factor, axis=1))]
    assert (
        not np.triu(triangular, 1).any() and (np.diff(triangular.diagonal()) < 0).all()
    )


def test_repeated_and_near_zero_eigenvalues():
    basis, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))
    spectrum = np.array([4, 4, 4, 1, 1e-4, 1e-9])
    eigenvalues, eigenvectors = eigenpairs(basis * spectrum @ basis.T)
    np.testing.assert_allclose(eigenvalues, spectrum, rtol=1e-5)
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(6), atol=1e-14)


def test_whitened_sample_embeddings_match_numpy(spark, sample_dir):
    input_rows = sorted(
        read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in row["embedding"]]
            for row in input_rows
        ]
    )
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(quantized.T, bias=True))
    )
    expected = (
        (quantized - quantized.mean(axis=0))
        @ eigenvectors[:, :8]
        / np.sqrt(eigenvalues[:8])
    )

    rows = records(whitened_embeddings(spark, sample_dir), "vec_id", "component")
    actual = {
        name: np.array([row[name] for row in rows]).reshape(len(quantized), 8)
        for name in rows[0]
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][-1], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_preserves_precision_with_large_offset_and_skewed_partitions(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 5)) @ rng.normal(size=(5, 5)) + 1e9
    points[:300] = points[0]
    embeddings_df = table(spark, SCHEMA, enumerate(points.tolist())).repartitionByRange(
        20, "embedding"
    )
    model = fit_whitening(embeddings_df)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1],
        rtol=1e-6,
    )
    assert (
        identity_error(whiten(embeddings_df, model), 5)
        < 1e-6
        < 0.5
        < identity_error(embeddings_df, 5, "embedding")
    )


def test_invalid_embeddings_are_excluded_from_fit_and_yield_null(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0, None, 0.1],
        [1.0, math.nan, 0.1],
        [math.inf, 1.0, 0.1],
        [1.0, 2.0],
        [1.0] * 100_000,
    ]
    collinear_rows = [
        (None, [0.0, 0.0, 0.1]),
        (10, [0.0, 0.0, 0.1]),
        (11, [3.0, 4.0, 0.1]),
        (11, [3.0, 4.0, 0.1]),
    ]
    embeddings_df = add_conflicting_columns(
        table(spark, SCHEMA, [*enumerate(invalid_embeddings), *collinear_rows])
    )
    model = fit_whitening(embeddings_df, 8)
    assert model.moments.count == 4 and [
        *model.variances,
        *model.explained,
    ] == pytest.approx([6.25, 1])
    whitened_df = whiten(embeddings_df, model, output_col="score")
    assert sorted(whitened_df.columns) == sorted(
        ["vec_id", "embedding", *CONFLICTING_COLUMNS]
    )
    scores = [row["score"] for row in records(whitened_df, "vec_id")]
    assert scores == [None] * 7 + [pytest.approx([value]) for value in (-1, 1, 1, -1)]


@pytest.mark.parametrize(
    "embeddings", [[], [None, [math.nan], [1e30]], [[0.1, 0.7]] * 3]
)
def test_tables_without_variance_yield_no_components(spark, tmp_path, embeddings):
    table(spark, SCHEMA, enumerate(embeddings)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert records(whitened_embeddings(spark, str(tmp_path))) == []


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    table(spark, SCHEMA, enumerate([[-1e9], [0.0], [1e9]])).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert [
        row["deviation"]
        for row in records(whitened_embeddings(spark, str(tmp_path)), "vec_id")
    ] == [None, 0, None]
