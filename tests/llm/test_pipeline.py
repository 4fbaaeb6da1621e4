"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, records
from tickloom.llm.corpus import read_table
from tickloom.llm.token_ids import get_tokenizer_path
from tickloom.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE_LINE = "All rights reserved by nobody."


def write_tables(
    spark, folder, texts: list[tuple], labels: list[tuple], items: list[str]
) -> str:
    rows = (
        (doc_id, text, None, "hot", text and len(text) or None)
        for doc_id, text in texts
    )
    add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", enumerate(items)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    # "vexwit" is an insult made up for this test.
    texts = [
        (
            n,
            f"{generate_text(rng, 40)}. {'You vexwit' if n < 20 else generate_text(rng, 2)}.\n{BOILERPLATE_LINE}",
        )
        for n in range(100)
    ]
    texts += [
        (100, long_text),
        (101, f"{long_text} more"),
        (102, f"{BOILERPLATE_LINE}\n{long_text}"),
        (103, f"{generate_text(rng, 50)} {benchmark_text} end"),
    ]
    texts += [
        (104, None),
        (105, ""),
        (106, BOILERPLATE_LINE),
        texts[50],
        (None, "no id"),
    ]
    labels = [(n, int(n < 20)) for n in range(5, 90)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), texts, labels, [benchmark_text, None]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    original = docs = read_table(spark, corpus_dir, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == original.dtypes
        removed_ids[name] = {row["doc_id"] for row in records(stage_input)} - {
            row["doc_id"] for row in records(docs)
        }
    assert removed_ids == {
        "toxicity": set(range(20)),
        "line_dedup": {None},
        "simhash_near_dedup": {101, 102, 105, 106},
        "benchmark_decontamination": {103},
    }
    cleaned = collect_by_id(docs)
    assert all(
        BOILERPLATE_LINE not in cleaned[n]["text"]
        and cleaned[n]["n_chars"] == len(cleaned[n]["text"])
        for n in range(20, 101)
    )

    chunks = corpus_pipeline.run(spark, corpus_dir)
    assert {row["doc_id"] for row in records(chunks)} == set(cleaned)
    assert_same_rows(chunks, corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))


def test_written_sequences_decode_to_cleaned_documents(spark, corpus_dir, tmp_path):
    corpus_pipeline.write_training_set(spark, corpus_dir, str(tmp_path))
    chunks_by_doc = defaultdict(dict)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for sequence in records(read_table(spark, str(tmp_path), "sequences")):
        ids = np.frombuffer(sequence["ids"], "<u4")
        for chunk in sequence["pieces"]:
            chunks_by_doc[chunk["doc_id"]][chunk["start"]] = ids[chunk["offset"] :][
                : chunk["length"]
            ]
    ids_by_doc = {
        doc_id: np.concatenate([chunks[start] for start in sorted(chunks)])
        for doc_id, chunks in chunks_by_doc.items()
    }
    cleaned = {
        row["doc_id"]: row["text"] or ""
        for row in records(read_table(spark, str(tmp_path), "documents"))
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    } == cleaned
    assert len(cleaned) == 82


def test_empty_tables(spark, tmp_path):
    chunks = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert chunks.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert chunks.count() == 0
