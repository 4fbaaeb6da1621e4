"""Ridge regression from moments.

One aggregation pass yields the count, means and covariances of the inputs and the target. They
determine the scaler and the exact ridge solution, for any penalty and any subset of the inputs, and
the moments of disjoint groups add up. So cross-validation, daily refits and feature selection all
read the examples once, and only matrices as large as the number of inputs are ever solved.

Inputs are standardised by their mean and population standard deviation (1 for a constant input).
The fit minimises the summed squared error plus ``alpha`` times the summed squared weights, with the
intercept unpenalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.schemas import DOUBLE, build_schema

DEFAULT_ALPHA = 1.0

# A model as the columns of a table, for work with many models at once.
MODEL_COLUMNS = build_schema(
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    weights=ArrayType(DOUBLE),
    intercept=DOUBLE,
)


def _linear_predictor(
    values: Sequence[Column], means, scales, weights, intercept
) -> Column:
    """The model's formula. Its parameters may be Python numbers or columns."""
    terms = (
        (value - means[i]) / scales[i] * weights[i] for i, value in enumerate(values)
    )
    return sum(terms, lit(intercept))


@dataclass(frozen=True)
class LinearModel:
    """A scaler and a linear model over named inputs."""

    inputs: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]
    intercept: float

    def predict(self, value_of: Callable[[str], Column] = col) -> Column:
        """The prediction as a plain expression; ``value_of`` supplies each input by its name."""
        return _linear_predictor(
            [value_of(name) for name in self.inputs],
            self.means,
            self.scales,
            self.weights,
            self.intercept,
        )

    def with_prediction(
        self, rows: DataFrame, name: str, value_of: Callable[[str], Column] = col
    ) -> DataFrame:
        """Add the prediction as ``name``."""
        return rows.withColumn(name, self.predict(value_of))


def predict_from_columns(inputs: Sequence[str]) -> Column:
    """The prediction for rows that were joined to their model's :data:`MODEL_COLUMNS`."""
    return _linear_predictor(
        [col(name) for name in inputs], *(col(name) for name in MODEL_COLUMNS.names)
    )


@dataclass(frozen=True)
class Moments:
    """Count, means, extremes and summed products of deviations of some columns."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """The moments of two disjoint sets of rows together (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        shift = other.mean - self.mean
        return Moments(
            self.columns,
            count,
            self.mean + shift * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(shift, shift) * (self.count * other.count / count),
        )

    def scaler(self, inputs: Sequence[str]) -> tuple[list[float], list[float]]:
        """The means and scales that standardise ``inputs``."""
        at = self._places(inputs)
        varies = self.low[at] < self.high[at]
        deviation = np.sqrt(np.diag(self.scatter)[at] / self.count)
        means = np.where(varies, self.mean[at], self.low[at])
        return (
            means.tolist(),
            np.where(varies & (deviation > 0), deviation, 1.0).tolist(),
        )

    def ridge(
        self, inputs: Sequence[str], target: str, alpha: float = DEFAULT_ALPHA
    ) -> LinearModel:
        """Fit ``target`` on ``inputs`` over the rows that these moments describe."""
        at = self._places(inputs)
        goal = self.columns.index(target)
        means, scales = self.scaler(inputs)
        unit = (self.low[at] < self.high[at]) / np.array(scales)
        normal = self.scatter[np.ix_(at, at)] * np.outer(unit, unit) + alpha * np.eye(
            len(at)
        )
        weights = np.linalg.solve(normal, self.scatter[at, goal] * unit)
        return LinearModel(
            list(inputs), means, scales, weights.tolist(), float(self.mean[goal])
        )

    def rmse(self, model: LinearModel, target: str) -> float:
        """A model's root mean squared error over the rows that these moments describe."""
        at = self._places([*model.inputs, target])
        slopes = np.append(np.divide(model.weights, model.scales), -1.0)
        bias = model.intercept + slopes @ (self.mean[at] - np.append(model.means, 0.0))
        variance = slopes @ self.scatter[np.ix_(at, at)] @ slopes / self.count
        return float(np.sqrt(max(variance, 0.0) + bias**2))

    def _places(self, names: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in names]


def _aggregate_moments(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Per key, the array ``stats``: for each column its ``n``, ``mean``, ``low``, ``high`` and row of covariances.

    The matrix is aggregated line by line because whole-stage code generation gives up on an
    aggregate with as many buffers as the whole matrix needs.
    """
    covariances = ", ".join(f"covar_pop(value, {name})" for name in columns)
    line = (
        "struct(place, count(*) AS n, avg(value) AS mean, min(value) AS low, max(value) AS high, "
        f"array({covariances}) AS covariances) AS line"
    )
    return (
        rows.select(key, *columns, posexplode(array(*columns)).alias("place", "value"))
        .groupBy(key, "place")
        .agg(expr(line))
        .groupBy(key)
        .agg(sort_array(collect_list("line")).alias("stats"))
    )


def compute_moments_by_group(
    rows: DataFrame, columns: Sequence[str], group: ColumnOrName
) -> dict[object, Moments]:
    """The moments of ``columns`` for each of a few groups, such as folds or days, in one pass."""

    def unpack(stats: list[Row]) -> Moments:
        _, counts, mean, low, high, covariances = (
            np.array(values) for values in zip(*stats)
        )
        return Moments(
            list(columns), int(counts[0]), mean, low, high, covariances * counts[0]
        )

    table = _aggregate_moments(
        rows.withColumn("_group", as_column(group)), columns, "_group"
    )
    return {key: unpack(stats) for key, stats in table.collect()}


def fit_ridge_per_key(
    rows: DataFrame,
    key: str,
    inputs: Sequence[str],
    target: str,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Fit one model per key, for any number of keys: ``key``, ``n_train`` and the :data:`MODEL_COLUMNS`.

    Each key's normal equations sit in the columns ``a_i_j`` of one row and are solved there by
    Gauss-Jordan elimination. The penalty makes them positive definite, so no pivoting is needed.
    """
    size = len(inputs)
    places = range(size)
    varies = "s.low < s.high AND s.covariances[s.place] > 0"
    scaler = _aggregate_moments(rows, [*inputs, target], key).selectExpr(
        "*",
        "stats[0].n AS n_train",
        f"stats[{size}].mean AS intercept",
        f"transform(slice(stats, 1, {size}), s -> IF({varies}, s.mean, s.low)) AS means",
        f"transform(slice(stats, 1, {size}), s -> IF({varies}, sqrt(s.covariances[s.place]), 1)) AS scales",
        f"transform(stats, s -> IF(s.place = {size}, 1, IF({varies}, 1 / sqrt(s.covariances[s.place]), 0))) AS unit",
    )
    equations = (
        f"n_train * stats[{i}].covariances[{j}] * unit[{i}] * unit[{j}] + {alpha if i == j else 0}D AS a_{i}_{j}"
        for i in places
        for j in range(size + 1)
    )
    system = scaler.selectExpr("*", *equations)
    kept = [key, "n_train", "means", "scales", "intercept"]
    for pivot in places:
        system = system.selectExpr(*kept, *_eliminate_column(pivot, size))
    return system.select(
        *kept, array(*(f"a_{i}_{size}" for i in places)).alias("weights")
    )


def _eliminate_column(pivot: int, size: int) -> Iterator[str]:
    """The entries right of column ``pivot`` once that column has been reduced to a unit vector."""
    for j in range(pivot + 1, size + 1):
        scaled = f"(a_{pivot}_{j} / a_{pivot}_{pivot})"
        for i in range(size):
            entry = scaled if i == pivot else f"a_{i}_{j} - a_{i}_{pivot} * {scaled}"
            yield f"{entry} AS a_{i}_{j}"
