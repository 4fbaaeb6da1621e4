"""L2-regularised logistic regression using Newton's method.

With few features, the full Hessian can be computed in one aggregation, so the fit converges to machine
precision in about six passes over the training data, compared with dozens for a quasi-Newton solver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tickloom.operators.ridge import LinearModel, compute_moments_by_group

MAX_ITERATIONS = 100
# Convergence is quadratic: after a step this small, the next would be about its square.
_CONVERGENCE_TOLERANCE = 1e-5


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame, input_cols: Sequence[str], label_col: str
) -> LinearModel | None:
    """Fit the log-odds of a boolean ``label_col`` on standardised inputs. Return None unless both classes occur.

    The fit minimises the summed log loss plus half the summed squared weights; the intercept is unpenalised.
    """
    moments_by_label = compute_moments_by_group(df, input_cols, label_col)
    if len(moments_by_label) < 2:
        return None
    means, scales = (moments_by_label[False] + moments_by_label[True]).scaler(
        input_cols
    )
    scaler = LinearModel(list(input_cols), means, scales, weights=[], intercept=0.0)

    def build_model(params: np.ndarray) -> LinearModel:
        return replace(scaler, intercept=float(params[0]), weights=params[1:].tolist())

    penalty_mask = np.array([0.0] + [1.0] * len(input_cols))
    best_params = (1 - penalty_mask) * math.log(
        moments_by_label[True].count / moments_by_label[False].count
    )
    best_loss = math.inf
    step = np.zeros_like(best_params)
    for _ in range(MAX_ITERATIONS):
        trial_params = best_params + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, build_model(trial_params), label_col
        )
        loss += penalty_mask @ trial_params**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        best_params, best_loss = trial_params, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalty_mask), gradient + penalty_mask * trial_params
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return build_model(best_params + step)
    raise RuntimeError(f"The logistic fit didn't converge in {MAX_ITERATIONS} passes.")


def _compute_loss_and_derivatives(
    df: DataFrame, model: LinearModel, label_col: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the summed log loss, its gradient and its Hessian in one pass, with the intercept at index 0."""
    standardised = (
        (col(name) - mean) / scale
        for name, mean, scale in zip(model.inputs, model.means, model.scales)
    )
    design_cols = [lit(1.0), *standardised]
    indices = range(len(design_cols))
    pairs = list(combinations_with_replacement(indices, 2))
    scored_df = df.select(
        *(value.alias(f"x{i}") for i, value in enumerate(design_cols)),
        col(label_col).cast("double").alias("y"),
        model.predict().alias("z"),
    ).withColumn("p", sigmoid(col("z")))
    [(loss, gradient, upper_triangle)] = scored_df.selectExpr(
        "sum(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
        f"array({', '.join(f'sum((p - y) * x{i})' for i in indices)})",
        f"array({', '.join(f'sum(p * (1 - p) * x{i} * x{j})' for i, j in pairs)})",
    ).collect()
    hessian = np.empty((len(design_cols), len(design_cols)))
    for (i, j), value in zip(pairs, upper_triangle):
        hessian[i, j] = hessian[j, i] = value
    return loss, np.array(gradient), hessian
