"""Tests for residue inner products and hard negative mining against Python's arbitrary-precision integers."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import table, add_conflicting_columns
from tests.support import get_physical_plan, read_rows, records
from tickloom.llm.corpus import read_table
from tickloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tickloom.llm.queries import build_training_triplets
from tickloom.llm.residues import ResidueMatrix, inner_products

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triples(
    rows: list[tuple], anchor_modulus: int, config: MiningConfig
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(config.scale * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_modulus == 0):
        scores = {
            other: sum(a * b for a, b in zip(quantized[anchor], quantized[other]))
            for other in quantized
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if labels[other] != labels[anchor]
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], start=1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def collect_mined_triples(
    spark, rows: list[tuple], anchor_modulus: int, config: MiningConfig
) -> list[tuple]:
    triples = mine_hard_negatives(
        add_conflicting_columns(table(spark, SCHEMA, rows)),
        col("vec_id") % anchor_modulus == 0,
        config,
    )
    return sorted(tuple(row.values()) for row in records(triples))


@pytest.mark.parametrize(
    "width, largest", [(1, 1), (64, 256), (513, 125), (3000, 2**15), (2, 2**30)]
)
def test_inner_products_are_exact_beyond_float_precision(width, largest):
    left, right = np.random.default_rng(width).integers(
        -largest, largest + 1, size=(2, 30, width)
    )
    left[:2], right[0], right[1], right[2] = largest, largest, -largest, 0
    expected = left.astype(object) @ right.astype(object).T
    assert (
        inner_products(ResidueMatrix(left), ResidueMatrix(right)).tolist()
        == expected.tolist()
    )


def test_every_small_product_is_exact():
    for largest in (1, 7, 8, 62, 63, 122, 123, 1900, 1902):
        values = np.arange(-largest, largest + 1)[:, None]
        assert (
            inner_products(ResidueMatrix(values), ResidueMatrix(values))
            == values * values.T
        ).all()


def test_sample_triples_match_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    triples = build_training_triplets(read_table(spark, sample_dir, "embeddings"))
    assert (
        sorted(tuple(row.values()) for row in records(triples))
        == brute_force_triples(rows, 100, MiningConfig())
        != []
    )
    assert "NestedLoop" not in get_physical_plan(
        triples
    ) and "Cartesian" not in get_physical_plan(triples)


@pytest.mark.usefixtures("strained")
@pytest.mark.parametrize(
    "count, anchors, mining",
    [
        (5000, 500, MiningConfig(scale=1)),
        (400, 2, MiningConfig(scale=1, tile_candidates=150, tile_anchor_values=6000)),
        (
            300,
            10,
            MiningConfig(
                positives=200,
                negatives=2,
                min_percent=-33,
                max_percent=105,
                scale=2**27 - 1,
            ),
        ),
    ],
)
def test_handles_ties_score_boundaries_and_skew(spark, count, anchors, mining):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-3, 4, size=(count, 4)).astype(float)
    labels = rng.choice(list("aaabcdé"), count)
    vectors[: count // 3] = vectors[0]
    rows = list(
        zip((rng.permutation(count) - 50).tolist(), vectors.tolist(), labels.tolist())
    )
    assert (
        collect_mined_triples(spark, rows, anchors, mining)
        == brute_force_triples(rows, anchors, mining)
        != []
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [10.0, 0.0], "a"),
        (1, [10.0, 1.0], "a"),
        (2, [-1.0, 0.0], "a"),
        (3, [0.0, 0.0], "a"),
    ]
    valid_rows += [
        (10 + value, [float(value), 0.5], "b") for value in range(-1, 11)
    ] + [(30, [1.0, 1.0], "alone")]
    invalid_vectors = [
        None,
        [],
        [5.0, None],
        [5.0, math.nan],
        [5.0, math.inf],
        [5.0],
        [5.0, 1e300],
        [5.0, 1e10],
    ]
    invalid_rows = [
        *((40 + n, vector, "b") for n, vector in enumerate(invalid_vectors)),
        (50, [5.0, 0.0], None),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        valid_rows[1],
        (1, [9.0, 0.0], "a"),
        (None, [5.0, 0.0], "b"),
    ]
    triples = collect_mined_triples(spark, rows, 10, MiningConfig(scale=1))
    assert triples == brute_force_triples(valid_rows, 10, MiningConfig(scale=1))
    assert [triple[5] for triple in triples if triple[:2] == (0, 1)] == [
        90,
        80,
        70,
        60,
        50,
        40,
        30,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "b")], [(0, None, "a")]]
)
def test_returns_no_triples_without_anchors(spark, rows):
    assert collect_mined_triples(spark, rows, 10, MiningConfig()) == []
