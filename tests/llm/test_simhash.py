"""Tests for SimHash fingerprints and clustering against reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_text,
    reference_connected_components,
    table,
)
from tests.support import read_rows, records
from tickloom.llm.queries import near_duplicate_documents
from tickloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    compute_simhashes,
    cluster_by_simhash,
)

UINT64_MODULUS = 2**64


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + width] for start in range(len(words) - width + 1)
    ] or [words][: len(words)]
    hash_bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def test_sample_clusters_match_reference(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = groups(fingerprints, 3)
    assert len(set(components.values())) < len(fingerprints)
    assert records(near_duplicate_documents(spark, sample_dir), "doc_id") == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": components[doc_id],
        }
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "ÄÖ İ\N{NO-BREAK SPACE}x\x1cy\x0bz",
        "x x x x y",
    ]
    texts.append(generate_text(random.Random(1), 70_000))
    actual = collect_by_id(
        compute_simhashes(make_corpus(spark, enumerate(texts)), width)
    )
    assert [actual[n]["fingerprint"] % UINT64_MODULUS for n in range(len(texts))] == [
        reference_simhash(t, width) for t in texts
    ]


@pytest.mark.parametrize(
    "radius, cell_variants",
    [(0, 10**6), (1, 10**6), (3, 10**6), (3, 20_000), (4, 10**6)],
)
def test_clusters_match_brute_force_with_skewed_buckets(spark, radius, cell_variants):
    rng = random.Random(radius)
    values = [0, UINT64_MODULUS - 1, 2**63, 7]
    for _ in range(150):
        centre = rng.getrandbits(64)
        values += [
            centre,
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
            ),
        ]
    values += [
        centre ^ sum(1 << bit for bit in rng.sample(range(8, 64), rng.randint(1, 5)))
        for _ in range(200)
    ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    signed_rows = (
        (doc_id, (value + 2**63) % UINT64_MODULUS - 2**63)
        for doc_id, value in fingerprints.items()
    )
    actual = collect_by_id(
        cluster_fingerprints(
            table(spark, "doc_id long, fingerprint long", signed_rows),
            radius,
            cell_variants,
        )
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == groups(
        fingerprints, radius
    )


@pytest.mark.usefixtures("strained")
def test_deduplicates_large_cluster_and_preserves_columns(spark):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice the same"),
        (3, "twice the same"),
        (4, "aaa"),
        (4, "zzz"),
    ]
    docs = make_corpus(
        spark, [*edge_cases, *((n, "the very same text") for n in range(10, 300))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [
        (row["doc_id"], row["text"]) for row in records(deduplicated, "doc_id")
    ] == [
        (1, None),
        (3, "twice the same"),
        (4, "zzz"),
        (10, "the very same text"),
    ]


def test_empty_corpus(spark):
    result = cluster_by_simhash(make_corpus(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )
