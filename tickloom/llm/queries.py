"""Queries that run the operators with their production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    unhex,
    when,
    zip_with,
)

from tickloom.llm.corpus import read_table, read_texts
from tickloom.llm.decontamination import flag_contaminated
from tickloom.llm.embedding_dedup import find_embedding_duplicates
from tickloom.llm.exact_dedup import (
    ExactDedupConfig,
    find_exact_duplicates,
    without_spaces,
)
from tickloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tickloom.llm.html_text import extract_text
from tickloom.llm.line_dedup import LineDedupConfig, dedup_lines
from tickloom.llm.packing import pack_with_checksums
from tickloom.llm.sharding import plan_shards
from tickloom.llm.simhash import cluster_by_simhash
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickloom.llm.whitening import fit_whitening, identity_error, whiten

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
NUM_SHARDS = 16
MIN_COSINE = 0.93
TOXICITY_THRESHOLD = 0.7
BOILERPLATE_RULES = LineDedupConfig(min_documents=10, min_chars=1, keep_first=False)
SEQUENCE_TOKENS = 1024
WHITENING_COMPONENTS = 8
QUANTIZATION_SCALE = 1024
QUANTIZATION_OFFSET = 100_000
ANCHOR_SAMPLE_MODULUS = 100
MINING_CONFIG = MiningConfig(
    positives=5, negatives=10, min_percent=30, max_percent=90, scale=256
)
EXACT_DEDUP_RULES = ExactDedupConfig(normalize=without_spaces, merit=length)

REPEATED_LINE_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
verdicts AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS goes FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (key)
GROUP BY doc_id
"""

EXACT_COPY_REPORT_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    return flag_contaminated(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_texts(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token, pre-token and byte counts of each document."""
    return count_tokens(read_texts(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    return plan_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_texts(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether to keep it."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity and offending sentences, using a model trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    return score_toxicity(
        docs, build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        "offending",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, dropped boilerplate line count, and the digest of the remaining text."""
    return dedup_lines(read_texts(spark, data_dir), BOILERPLATE_RULES).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document chunk."""
    return build_packed_layout(read_texts(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each valid vector, with fit diagnostics.

    Vectors are first quantized to integers so that ``deviation``, the squared distance from the mean times
    ``n`` squared, is exact. It is null if it overflows a long. Vectors outside the quantization range are dropped.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", _quantize).alias("x")
    )
    model = fit_whitening(vectors, WHITENING_COMPONENTS, vector_col="x")
    whitened = whiten(vectors, model, vector_col="x").filter("whitened IS NOT NULL")
    count = lit(model.moments.count).cast("long")
    totals = lit(model.moments.totals.tolist())
    scaled_diffs = zip_with(
        "x",
        totals,
        lambda value, total: try_subtract(
            try_multiply(count, value), total.try_cast("long")
        ),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, d: try_add(acc, try_multiply(d, d)),
    )
    with_deviation = whitened.select("vec_id", "whitened", deviation.alias("deviation"))
    return with_deviation.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, with its longest member and shared digest."""
    digest = {"text_sha256": lambda text: unhex(sha2(text, 256))}
    groups = find_exact_duplicates(
        read_texts(spark, data_dir), EXACT_DEDUP_RULES, digest
    )
    return groups.withColumn("text_sha256", lower(F.hex("text_sha256")))


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Build triplets for every hundredth vector from its top five positives and ten hard negatives per positive."""
    return mine_hard_negatives(
        embeddings, col("vec_id") % ANCHOR_SAMPLE_MODULUS == 0, MINING_CONFIG
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def build_packed_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in its training sequence, with a checksum instead of its token ids."""
    return pack_with_checksums(docs, SEQUENCE_TOKENS)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _quantize(value: Column) -> Column:
    scaled = value.cast("double") * QUANTIZATION_SCALE
    return when(F.abs(scaled) < 2.0**62, floor(scaled) + QUANTIZATION_OFFSET)
