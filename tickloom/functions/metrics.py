"""Aggregate metrics for evaluating predictions against observed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.numbers import same_sign, fraction_where


def error_metrics(
    predicted: ColumnOrName, observed: ColumnOrName, *names: str
) -> list[Column]:
    """Return the requested metrics, aggregated over rows where both values are non-null.

    ``evaluated`` counts those rows; if there are none, all other metrics are null. ``mae``, ``rmse``
    and ``bias`` are the mean absolute, root mean squared and mean error. ``r2`` is the coefficient of
    determination, null if all observed values are equal. ``hit_rate`` is the fraction of predictions
    with the correct sign. ``zero_mae`` and ``zero_rmse`` are the errors of always predicting 0, the
    baseline that a useful model has to beat.
    """
    predicted = as_column(predicted)
    observed = when(predicted.isNotNull(), as_column(observed))
    error = predicted - observed
    metric_builders = {
        "evaluated": lambda: count(error),
        "mae": lambda: avg(F.abs(error)),
        "rmse": lambda: sqrt(avg(error * error)),
        "bias": lambda: avg(error),
        "r2": lambda: when(
            F.min(observed) < F.max(observed),
            1 - try_divide(avg(error * error), var_pop(observed)),
        ),
        "hit_rate": lambda: fraction_where(same_sign(predicted, observed)),
        "zero_mae": lambda: avg(F.abs(observed)),
        "zero_rmse": lambda: sqrt(avg(observed * observed)),
    }
    return [metric_builders[name]().alias(name) for name in names]
