"""Tests for saving, loading and incrementally fitting a whitening model, and applying it to other tables."""

import numpy as np
import pytest

from tests.llm.support import table
from tickloom.llm.whitening import fit_whitening, load_whitening, save_whitening, whiten

VECTORS = np.random.default_rng(1).normal(size=(60, 4)) * [1, 2, 3, 4] + 1000


def make_embeddings_df(spark, vectors):
    return table(spark, "vec_id long, embedding array<double>", enumerate(vectors))


def get_model_state(model) -> list:
    moments = model.moments
    arrays = (
        moments.totals,
        moments.mean,
        moments.scatter,
        model.variances,
        model.components,
    )
    return [moments.count, *((array.shape, array.tolist()) for array in arrays)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_whitening(make_embeddings_df(spark, VECTORS[:40].tolist()), 3)


def test_saved_model_round_trips_exactly(spark, tmp_path, model):
    for name, fitted_model in {
        "some": model,
        "none": fit_whitening(make_embeddings_df(spark, [])),
    }.items():
        save_whitening(spark, fitted_model, str(tmp_path / name))
        assert get_model_state(
            load_whitening(spark, str(tmp_path / name))
        ) == get_model_state(fitted_model)


def test_incremental_fit_matches_full_fit(spark, model):
    batch_df = make_embeddings_df(
        spark, [*VECTORS[40:].tolist(), None, *[[1.0, 2.0]] * 30]
    )
    updated_model = fit_whitening(batch_df, earlier=model)
    variances, eigenvectors = np.linalg.eigh(np.cov(VECTORS.T, ddof=0))
    assert updated_model.moments.count == len(VECTORS)
    assert updated_model.variances == pytest.approx(variances[::-1], rel=1e-9)
    assert np.abs(updated_model.components @ eigenvectors[:, ::-1]) == pytest.approx(
        np.eye(4), abs=1e-9
    )


def test_preserves_columns_with_duplicate_names(spark, model):
    input_df = make_embeddings_df(spark, VECTORS[:1].tolist()).selectExpr(
        "1 AS note", "2 AS note", "3 AS Whitened", "*"
    )
    whitened_df = whiten(input_df, model)
    assert whitened_df.columns == ["note", "note", "vec_id", "embedding", "whitened"]
    [(first_note, second_note, _, _, vector)] = whitened_df.collect()
    assert (first_note, second_note) == (1, 2)
    assert vector == pytest.approx(
        model.components @ (VECTORS[0] - model.moments.mean) / np.sqrt(model.variances)
    )
