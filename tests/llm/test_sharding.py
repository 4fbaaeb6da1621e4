"""Tests for shard planning against the optimal partitioning found by brute force."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import make_corpus, table
from tests.support import read_rows, records, settings
from tickloom.llm.queries import shard_assignments
from tickloom.llm.sharding import plan_shards


def min_shard_capacity(texts: list[str], num_shards: int) -> int:
    """Minimize the largest shard size over contiguous partitions of hash-ordered groups, using dynamic programming."""
    group_sizes = Counter()
    for text in texts:
        group_sizes[xxhash.xxh64(text.encode(), seed=42).intdigest() ^ 2**63] += (
            len(text.encode()) + 1
        )
    prefix_sums = [0, *accumulate(group_sizes[key] for key in sorted(group_sizes))]

    @cache
    def min_capacity(end: int, num_partitions: int) -> int:
        if num_partitions == 1:
            return prefix_sums[end]
        return min(
            max(
                min_capacity(split, num_partitions - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return min_capacity(len(group_sizes), num_shards)


def validate_shard_sizes(rows: list[dict], texts: dict[int, str]) -> dict[int, int]:
    """Check sizes, checksums, slots and that no group spans shards, then return each shard's size in bytes."""
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    shards = defaultdict(list)
    for row in rows:
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_sample_shards_are_balanced(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    result = shard_assignments(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = records(result)
    sizes = validate_shard_sizes(rows, texts)
    max_group_size = max(
        (len(text.encode()) + 1) * copies
        for text, copies in Counter(texts.values()).items()
    )
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_group_size
        for size in sizes.values()
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}


@pytest.mark.parametrize(
    "shards, fan_out, copies",
    [(1, 512, 1), (5, 4, 1), (16, 8, 3), (7, 512, 150), (7, 5, 150)],
)
def test_shard_capacity_is_minimal(spark, shards, fan_out, copies):
    rng = random.Random(shards)
    texts = [f"{n}" + "é" * int(rng.lognormvariate(3, 1)) for n in range(150)] + [
        "hot" * 20
    ] * copies
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_shards(
            make_corpus(spark, enumerate(texts)), shards, fan_out=fan_out
        )
    sizes = validate_shard_sizes(records(plan.assignments), dict(enumerate(texts)))
    assert plan.capacity == max(sizes.values()) == min_shard_capacity(texts, shards)
    assert sorted(sizes) == list(range(shards))


def test_edge_case_rows_are_assigned_unique_slots(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "same"),
        (4, "same"),
        (None, "x" * 2_000_000),
    ]
    plan = plan_shards(make_corpus(spark, rows), 16)
    actual = records(plan.assignments, "doc_id", "slot")
    assert [(row["doc_id"], row["size"], row["text_crc32"]) for row in actual[:3]] == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(rows)
    assert (
        actual[0]["shard"] == actual[1]["shard"]
        and actual[3]["shard"] == actual[4]["shard"]
    )
    assert plan.capacity == 2_000_001


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    rows = ((n, "t" * n, n % 11, "") for n in range(90))
    docs = table(spark, "doc_id long, text string, site int, shard string", rows)
    plan = plan_shards(docs, 3, group_col="site")
    plan.write(str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    written = [
        (int(file.parent.name[6:]), n)
        for file in files
        for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written == [
        (row["shard"], row["doc_id"])
        for row in records(plan.assignments, "shard", "slot")
    ]
    assert len({(shard, doc_id % 11) for shard, doc_id in written}) == 11


def test_empty_corpus(spark):
    plan = plan_shards(make_corpus(spark, []))
    assert (plan.capacity, plan.assignments.count()) == (0, 0)
