"""Tests for token ids against the tokenizer, packing patterns against brute force, and sequence round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from tests.llm.support import make_corpus, generate_text, table
from tests.support import assert_same_rows, read_rows, records
from tickloom.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    find_best_fit_pattern,
    pack_chunks,
    plan_sequences,
)
from tickloom.llm.queries import build_packed_layout, sequence_layout
from tickloom.llm.token_ids import TextEncoder, packed_ids, get_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"


def encode_texts(texts: list[str], tokenizer_name: str = BYTE_BPE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def validate_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Assert that sequence ids and offsets are contiguous, and return the token count of each sequence."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *" " * 8,
        *"ab1.'<\n\t\x1c\x85\xa0é€語😀",
        "\N{EM SPACE}",
        "'s",
        "the",
        "<|endoftext|>",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        f"a{chr(codepoint)}1 {chr(codepoint)}. {chr(codepoint) * 2}"
        for codepoint in range(0x600)
    ] + ["x" * 5000, " " * 300]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert (encoder.merger is not None) == (name == BYTE_BPE)
    assert encoder.encode(pa.array(["skipped", *texts]).slice(1)) == list(
        map(packed_ids, encode_texts(texts, name))
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), min_size=1, max_size=5))
def test_best_fit_pattern_minimizes_slack_and_plan_packs_all_chunks(counts):
    counts = dict(sorted(counts.items(), reverse=True))
    candidates = (
        candidate
        for candidate in product(*(range(count + 1) for count in counts.values()))
        if candidate[0]
    )
    totals = (
        sum(length * count for length, count in zip(counts, candidate))
        for candidate in candidates
    )
    assert sum(find_best_fit_pattern(counts, 30).elements()) == max(
        total for total in totals if total <= 30
    )
    packed_counts = Counter(
        length
        for pattern, repeats in plan_sequences(counts, 30)
        for length in [*pattern.elements()] * repeats
    )
    assert packed_counts == counts


def test_sample_layout_covers_all_tokens_and_fills_sequences(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = {
        doc["doc_id"]: [*ids, 0]
        for doc, ids in zip(docs, encode_texts([doc["text"] for doc in docs]))
    }
    chunks = records(sequence_layout(spark, sample_dir), "doc_id", "start")
    token_counts = Counter()
    for chunk in chunks:
        ids = expected[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            token_counts[chunk["doc_id"]],
            len(ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            packed_ids(ids[chunk["start"] :][: chunk["length"]])
        )
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = validate_sequence_lengths(chunks)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(random.Random(1), 20_000)),
    ]
    packed = pack_chunks(
        tokenize_and_chunk(make_corpus(spark, rows), 48, end_id=50256), 48
    )
    chunks_by_doc = defaultdict(list)
    for sequence in records(assemble_sequences(packed, 48, pad_id=7)):
        n_tokens = sequence["n_tokens"]
        assert sequence["ids"][4 * n_tokens :] == packed_ids(
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        for chunk in sequence["pieces"]:
            ids = sequence["ids"][4 * chunk["offset"] :][: 4 * chunk["length"]]
            chunks_by_doc[chunk["doc_id"]].append((chunk["start"], ids))
    expected = defaultdict(bytes)
    for (doc_id, _), ids in zip(rows, encode_texts([text or "" for _, text in rows])):
        expected[doc_id] += packed_ids([*ids, 50256])
    assert {
        doc_id: b"".join(ids for _, ids in sorted(chunks))
        for doc_id, chunks in chunks_by_doc.items()
    } == expected


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 10 if n % 4 else 34, "carried", "replaced") for n in range(2000)]
    chunks = table(
        spark, "doc_id long, start long, length long, rank string, offset string", rows
    )
    packed = records(pack_chunks(chunks, 64), "doc_id")
    assert (
        validate_sequence_lengths(packed) == [64] * 500
        and packed[0]["rank"] == "carried"
    )
    assert records(pack_chunks(chunks.repartition(5), 64), "doc_id") == packed
    with pytest.raises(ValueError, match="500 pieces"):
        pack_chunks(chunks, 32)


@pytest.mark.parametrize("shortest, longest", [(520, 700), (400, 900), (1000, 1000)])
def test_splits_poorly_fitting_chunks_to_fill_sequences(spark, shortest, longest):
    rng = random.Random(1)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)]
    chunks = table(
        spark,
        "doc_id long, start long, length long",
        ((n, 0, length) for n, length in enumerate(lengths)),
    )
    packed = records(pack_chunks(chunks), "doc_id", "start")
    token_counts = Counter()
    for chunk in packed:
        assert chunk["start"] == token_counts[chunk["doc_id"]] and chunk["length"] > 0
        token_counts[chunk["doc_id"]] += chunk["length"]
    seq_lengths = validate_sequence_lengths(packed)
    assert (
        token_counts == dict(enumerate(lengths))
        and max(seq_lengths) == 1024
        and sum(seq_lengths) >= 0.995 * 1024 * len(seq_lengths)
    )
    assert (
        sum(chunk["length"] == lengths[chunk["doc_id"]] for chunk in packed)
        > len(lengths) / 2
    )


def test_split_chunk_checksums_match_token_ids(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, 250)) for doc_id in range(30)]
    docs = make_corpus(
        spark, [*rows, *rows[:9], *((None, text) for _, text in rows[:9])]
    )
    packed = pack_chunks(tokenize_and_chunk(docs)).withColumnRenamed("ids", "ids_crc32")
    layout = build_packed_layout(docs)
    assert_same_rows(
        layout,
        packed.withColumn("ids_crc32", crc32("ids_crc32")).select(layout.columns),
    )
    assert layout.filter("start > 0").count() > 10


def test_empty_corpus(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_and_chunk(make_corpus(spark, [])))
        ).count()
        == 0
    )
