"""Test pivot-index embedding deduplication against brute-force pairwise cosine similarity."""

import math
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    reference_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import read_rows, records
from tickloom.llm import embedding_dedup
from tickloom.llm.embedding_dedup import PivotIndex, find_embedding_duplicates
from tickloom.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[dict]:
    adjacency = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        {"vec_id": n, "n_links": adjacency[n].sum(), "component_id": r, "kept": n == r}
        for n, r in roots.items()
    ]


def find_duplicates_with_index(
    spark, vectors: np.ndarray, labels: np.ndarray, index: PivotIndex = PivotIndex()
) -> list[dict]:
    embeddings_df = table(
        spark, SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    return records(find_embedding_duplicates(embeddings_df, 0.93, index), "vec_id")


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert records(
        near_duplicate_embeddings(spark, sample_dir), "vec_id"
    ) == brute_force_duplicates(vectors, labels)


def test_finds_near_duplicates_injected_into_sample_embeddings(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "embeddings")
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(
                normalize_rows(vectors[:200]), 0.97, np.random.default_rng(1)
            ),
        ]
    )
    labels = np.append(labels, labels[:200] + np.arange(200) // 150)
    embeddings_df = table(
        spark, SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = records(near_duplicate_embeddings(spark, str(tmp_path)), "vec_id")
    assert (
        actual == brute_force_duplicates(vectors, labels)
        and sum(row["n_links"] for row in actual) == 300
    )


def test_correlated_vectors_avoid_all_pairs_comparison(spark):
    def count_tile_rows(n_vectors: int) -> int:
        # Unrelated vectors have a cosine similarity of about 0.8; the injected pairs are just above the threshold.
        rng = np.random.default_rng(n_vectors)
        residuals = normalize_rows(rng.normal(size=(n_vectors - 1000, 63)))
        residuals = np.vstack(
            [residuals, make_vectors_at_cosine(residuals[:1000], 0.651, rng)]
        )
        vectors = np.hstack(
            [np.full((n_vectors, 1), math.sqrt(0.8)), math.sqrt(0.2) * residuals]
        )
        with mock.patch.object(
            embedding_dedup, "_tiled", wraps=embedding_dedup._tiled
        ) as tiled_spy:
            actual = find_duplicates_with_index(
                spark, vectors, np.zeros(n_vectors, int)
            )
        assert sum(row["n_links"] > 0 for row in actual[:1000]) >= 950
        return embedding_dedup._tiled(*tiled_spy.call_args.args).count()

    assert count_tile_rows(16_000) < 2.5 * count_tile_rows(8000)


@pytest.mark.parametrize("width", [64, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(width)
    base_vectors = normalize_rows(rng.normal(size=(1500, width)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1000], 0.9301, rng),
            make_vectors_at_cosine(base_vectors[1000:], 0.9299, rng),
        ]
    )
    link_counts = np.array(
        [
            row["n_links"]
            for row in find_duplicates_with_index(
                spark, vectors, np.zeros(len(vectors), int)
            )
        ]
    )
    assert link_counts[:1000].mean() >= 0.95 and link_counts.max() == 1
    assert (
        not link_counts[1000:1500].any()
        and (link_counts[:1500] == link_counts[1500:]).all()
    )


def test_only_candidate_vectors_reach_exact_comparison(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:50], 0.98, rng)]
    )
    with mock.patch.object(
        embedding_dedup, "_by_tile", wraps=embedding_dedup._by_tile
    ) as by_tile_spy:
        assert find_duplicates_with_index(
            spark, vectors, np.zeros(3050, int)
        ) == brute_force_duplicates(vectors, np.zeros(3050, int))
    quantized_df, exact_df = (call.args[0] for call in by_tile_spy.call_args_list)
    assert dict(quantized_df.dtypes)["vector"] == "array<tinyint>"
    assert {row["node"] for row in records(exact_df.select("node"))} == {
        *range(50),
        *range(3000, 3050),
    }


@pytest.mark.parametrize("width", [600, 70_000])
def test_finds_duplicates_despite_worst_case_quantization_error(spark, width):
    # The small components round in opposite directions, so quantization moves the vectors much further apart.
    vectors = np.array([[127, *[0.499] * width], [127, *[0.501] * width]])
    embeddings_df = table(
        spark,
        SCHEMA,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
    )
    cosine = np.dot(*normalize_rows(vectors))
    for threshold, expected_links in [(cosine - 1e-9, 1), (cosine + 1e-9, 0)]:
        assert [
            row["n_links"]
            for row in records(find_embedding_duplicates(embeddings_df, threshold))
        ] == [expected_links] * 2


def test_high_recall_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(
                np.repeat(base_vectors[:1], 800, axis=0), math.sqrt(0.9), rng
            ),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = find_duplicates_with_index(spark, vectors, labels)
    expected = brute_force_duplicates(vectors, labels)
    assert all(
        row["n_links"] <= expected_row["n_links"]
        for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row["n_links"] for row in actual)
        >= 0.95 * sum(row["n_links"] for row in expected)
        > 1000
    )


@pytest.mark.usefixtures("strained")
@pytest.mark.parametrize("tile_rows", [512, 100, 30])
def test_counts_each_link_once_in_skewed_groups_and_chains(spark, tile_rows):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    near_duplicates = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 200, axis=0), 0.998, rng
    )
    looser_duplicates = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 60, axis=0), 0.98, rng
    )
    orthogonal = make_vectors_at_cosine(base_vectors[1:2], 0, rng)
    chain = np.vstack(
        [
            math.cos(0.2 * step) * base_vectors[1] + math.sin(0.2 * step) * orthogonal
            for step in range(1, 12)
        ]
    )
    exact_duplicates = np.repeat(near_duplicates[:2], 60, axis=0)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                3 * near_duplicates,
                looser_duplicates,
                exact_duplicates,
                chain,
            ]
        )
    )
    labels = (np.arange(len(vectors)) % 9 == 0).astype(int)
    assert find_duplicates_with_index(
        spark, vectors, labels, PivotIndex(tile_rows=tile_rows)
    ) == brute_force_duplicates(vectors, labels)


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    embeddings_df = add_conflicting_columns(
        table(spark, SCHEMA, [*rows, (None, [1.0, 2.0], 1)])
    )
    assert [
        tuple(row.values())
        for row in records(find_embedding_duplicates(embeddings_df), "vec_id")
    ] == [
        *((n, 0, n, True) for n in [*range(12), 20, 21, 22, 23]),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]
    assert (
        records(find_embedding_duplicates(embeddings_df, label_col=None), "vec_id")[-1][
            "n_links"
        ]
        == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, SCHEMA, [])).count() == 0
