"""Categorical labels for predictions and sentiment scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tickloom.functions.columns import ColumnOrName, as_column

# A single news item is neutral if its absolute sentiment score is within this threshold.
NEUTRAL_BAND = 0.1


def direction(yhat: ColumnOrName) -> Column:
    """Label a predicted return as ``UP``, ``DOWN`` or ``FLAT``, preserving nulls."""
    yhat = as_column(yhat)
    return when(yhat > 0, "UP").when(yhat < 0, "DOWN").when(yhat == 0, "FLAT")


def signal_strength_label(yhat: ColumnOrName, volatility: ColumnOrName) -> Column:
    """Label the ratio of ``abs(yhat)`` to recent volatility as ``Low``, ``Medium`` or ``High``; ``Low`` if unknown."""
    ratio = try_divide(F.abs(yhat), volatility)
    return when(ratio >= 0.75, "High").when(ratio >= 0.25, "Medium").otherwise("Low")


def sentiment_bucket(score: ColumnOrName) -> Column:
    """Map a mean sentiment score to one of five labels, preserving nulls.

    The score is rounded to nine decimals first, so that floating-point error from summation order
    can't change the label of a mean that lies on a threshold.
    """
    score = F.round(score, 9)
    return (
        when(score >= 0.2, "Positive")
        .when(score >= 0.05, "Slightly positive")
        .when(score > -0.05, "Neutral")
        .when(score > -0.2, "Slightly negative")
        .when(score <= -0.2, "Negative")
    )


def sentiment_index(score: ColumnOrName) -> Column:
    """Rescale and clamp a mean sentiment score to the range 0 to 100, where 50 is neutral, preserving nulls."""
    index = (as_column(score) + 1) * 50
    return when(index < 0, 0.0).when(index > 100, 100.0).otherwise(index)
