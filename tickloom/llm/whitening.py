"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

    model = fit_whitening(vectors_df, components=256)
    whiten(vectors_df, model).write.parquet("whitened")
    save_whitening(spark, model, "whitening")
    whiten(new_vectors_df, load_whitening(spark, "whitening"))

The scatter matrix is computed in one pass. Each batch is centred before multiplication so that a large
common offset doesn't lose precision, and per-task results are merged by tree aggregation. Only one
width-by-width matrix is collected, to be decomposed by :mod:`tickloom.llm.eigen`. Vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickloom.functions.columns import exactly
from tickloom.llm.eigen import eigenpairs
from tickloom.llm.vectors import matrix_to_vectors, to_valid_matrix, infer_dimension

_MOMENTS_SCHEMA = "task long, count long, totals array<double>, mean array<double>, scatter array<double>"
# A saved model has one row per dimension. Components never outnumber dimensions, so row i also holds component i.
_MODEL_SCHEMA = pa.schema(
    {"place": pa.int32(), "count": pa.int64()}
    | dict.fromkeys(("total", "mean", "variance"), pa.float64())
    | dict.fromkeys(("scatter", "component"), pa.list_(pa.float64()))
)


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``totals``, ``mean`` and centred ``scatter`` matrix of a set of vectors.

    Totals of integer values are exact while they stay below 2**53.
    """

    count: int
    totals: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows. A constant dimension has a scatter of exactly 0."""
        if not len(matrix):
            return cls(0, matrix.sum(axis=0), matrix.sum(axis=0), matrix.T @ matrix)
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), matrix.sum(axis=0), mean, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        return Moments(
            count,
            self.totals + other.totals,
            self.mean + delta * (other.count / count),
            scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: training ``moments``, unit-norm ``components`` as rows, and their descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.moments.covariance.trace() or 1.0)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    *,
    vector_col: str = "embedding",
    width: int | None = None,
    earlier: WhiteningModel | None = None,
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) on the valid vectors in ``df``.

    A vector is valid if it has ``width`` values, all finite. ``width`` defaults to the most frequent
    vector length, which takes an extra pass to infer. Rows are not deduplicated, and other columns are
    ignored. Zero-variance directions can't be scaled and are dropped, so fewer than two distinct vectors
    yield no components. Components with equal variance may be any orthogonal basis of their subspace.
    Raises ValueError for values so large that their squares overflow.

    Pass an ``earlier`` model to fit incrementally without rereading its vectors. Its width takes precedence.
    """
    if components is not None and components < 1:
        raise ValueError("At least one component must be asked for.")
    if earlier and earlier.moments.count:
        moments = earlier.moments + compute_vector_moments(
            df, len(earlier.moments.mean), vector_col
        )
    else:
        if width is None:
            inferred = infer_dimension(df, exactly(vector_col))
            width = inferred.width if inferred else 0
        moments = compute_vector_moments(df, width, vector_col)
    if not np.isfinite(moments.scatter).all():
        raise ValueError("The vectors are too large for their variance to be computed.")
    eigenvalues, eigenvectors = eigenpairs(moments.scatter)
    return WhiteningModel(
        moments,
        eigenvalues[:components] / max(moments.count, 1),
        eigenvectors[:components],
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    *,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add ``output_col`` with the whitened vector (one value per component), or null for an invalid vector.

    Existing columns that match ``output_col`` case-insensitively are replaced. All others are preserved,
    including those with duplicate names. Empty input produces empty output.
    """
    projection = model.components.T / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, projection)
    )
    # Use positional aliases inside the tasks, since Arrow batches don't support every column name that Spark does.
    names_by_alias = {f"column_{index}": name for index, name in enumerate(df.columns)}
    passthrough_cols = {
        alias: name
        for alias, name in names_by_alias.items()
        if name.lower() != output_col.lower()
    }
    aliased_df = df.toDF(*names_by_alias)
    vector_index = df.columns.index(vector_col)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, weights = broadcast_params.value
        for batch in batches:
            indices, matrix = to_valid_matrix(batch[vector_index], len(mean))
            yield batch.append_column(
                "whitened",
                matrix_to_vectors((matrix - mean) @ weights, indices, len(batch)),
            )

    projected_df = aliased_df.mapInArrow(
        project,
        StructType([*aliased_df.schema]).add("whitened", ArrayType(DoubleType())),
    )
    return projected_df.select(*passthrough_cols, "whitened").toDF(
        *passthrough_cols.values(), output_col
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model to a new Parquet directory at ``path``, so new vectors can be projected into the same space."""
    moments = model.moments
    width = len(model.moments.mean)
    padding = [None] * (width - len(model.variances))
    columns = {
        "place": range(width),
        "count": [moments.count] * width,
        "total": moments.totals,
        "mean": moments.mean,
        "variance": [*model.variances, *padding],
        "scatter": list(moments.scatter),
        "component": [*model.components, *padding],
    }
    spark.createDataFrame(pa.table(columns, schema=_MODEL_SCHEMA)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by :func:`save_whitening`. The round trip is bit-exact."""
    table = spark.read.parquet(path).toArrow().sort_by("place")
    totals, mean, variances = (
        table[name].drop_null().to_numpy() for name in ("total", "mean", "variance")
    )
    scatter, components = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("scatter", "component")
    )
    count = table["count"][0].as_py() if len(table) else 0
    width = len(table)
    moments = Moments(count, totals, mean, scatter.reshape(width, width))
    return WhiteningModel(moments, variances, components.reshape(len(variances), width))


def identity_error(
    whitened_df: DataFrame, components: int, vector_col: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the vectors' covariance matrix and the identity matrix."""
    covariance = compute_vector_moments(whitened_df, components, vector_col).covariance
    return float(np.abs(covariance - np.eye(components)).max(initial=0))


def compute_vector_moments(
    df: DataFrame, width: int, vector_col: str = "embedding"
) -> Moments:
    """Compute the moments of all vectors that have ``width`` finite values."""
    empty_moments = Moments.of(np.empty((0, 0)))

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            Moments.of(to_valid_matrix(batch["vector"], width)[1]) for batch in batches
        )
        yield from _moments_to_batches(sum(batch_moments, empty_moments))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _moments_to_batches(
            sum(_moments_from_batches(batches), empty_moments)
        )

    task_moments_df = df.select(exactly(vector_col).alias("vector")).mapInArrow(
        summarize, _MOMENTS_SCHEMA
    )
    num_partitions = isqrt(df.sparkSession.sparkContext.defaultParallelism) + 1
    partial_moments_df = task_moments_df.repartition(num_partitions, "task").mapInArrow(
        merge, _MOMENTS_SCHEMA
    )
    merged_table = (
        partial_moments_df.repartition(1).mapInArrow(merge, _MOMENTS_SCHEMA).toArrow()
    )
    return sum(
        _moments_from_batches(merged_table.to_batches()),
        Moments.of(np.empty((0, width))),
    )


def _moments_to_batches(moments: Moments) -> Iterator[pa.RecordBatch]:
    if moments.count:
        arrays = {
            name: [getattr(moments, name).ravel()]
            for name in ("totals", "mean", "scatter")
        }
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "count": [moments.count],
                **arrays,
            }
        )


def _moments_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for row in range(len(batch)):
            totals, mean, scatter = (
                batch[name][row].values.to_numpy()
                for name in ("totals", "mean", "scatter")
            )
            yield Moments(
                batch["count"][row].as_py(),
                totals,
                mean,
                scatter.reshape(len(mean), len(mean)),
            )
