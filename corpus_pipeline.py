"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the last
preserves the columns of ``docs``, regardless of their names.

Null and empty texts are never flagged as toxic or contaminated. They are near-duplicates of each other, so
only one reaches packing, where it becomes a single end-of-document token. From line deduplication onward,
ids are non-null and unique. Long texts are never truncated, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import read_table, read_texts
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.line_dedup import drop_repeated_lines
from tickloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tickloom.llm.queries import (
    BOILERPLATE_RULES,
    MAX_HAMMING_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    build_packed_layout,
    build_toxicity_model,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic
from tickloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        build_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``, keeping every document."""
    return drop_repeated_lines(docs, BOILERPLATE_RULES, length_col="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return build_packed_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the cleaned ``documents`` and packed ``sequences`` tables to ``output_dir``."""
    docs = read_texts(spark, sf_dir)
    *upstream_stages, last_filter, _ = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    last_filter(spark, docs, sf_dir).write.parquet(f"{output_dir}/documents.parquet")
    packed_chunks = pack_chunks(
        tokenize_and_chunk(read_texts(spark, output_dir), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )
    assemble_sequences(packed_chunks, SEQUENCE_TOKENS).write.parquet(
        f"{output_dir}/sequences.parquet"
    )
