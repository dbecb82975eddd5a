"""L2-regularized logistic regression on unstandardized features.

The solver uses Newton's method, which is scale-invariant and needs a few passes over the data where gradient
descent needs hundreds. Each pass returns one matrix sized by the number of features. The solver is warm-started
from a fit on a bounded sample, and each step size is chosen by a cheaper line search pass that only sums losses.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.literals import number, quoted
from riskloom.functions.numbers import finite_array, finite_or_zero
from riskloom.models.training import (
    FEATURES_COL,
    held_in_memory,
    num_training_partitions,
    with_feature_vector,
)
from riskloom.operators.frames import aggregate, with_columns, project

MAX_PASSES = 300
# The fit has converged when the predicted decrease from a full Newton step is below this fraction of the objective.
TOLERANCE = 1e-8

# Maximum sample size for the warm start. It affects the number of passes, not the solution.
WARM_START_ROWS = 10_000

# Candidate step sizes for the line search. A full Newton step undershoots when the classes are nearly separable.
_STEP_LENGTHS = np.r_[0, 4.0 ** np.arange(-16, 0), 2.0 ** np.arange(-1, 3.5, 0.5)]
# Log-odds at which a probability is 0 or 1 to double precision.
_SATURATION_MARGIN = 40.0


class ConvergenceError(ArithmeticError):
    """Raised when the solver fails to converge."""


def _margin_expr(weights: np.ndarray) -> str:
    products = f"zip_with(x, array({', '.join(map(number, weights))}), (value, weight) -> value * weight)"
    return f"sign * aggregate({products}, 0D, (sum, term) -> sum + term)"


def _log_loss_expr(margin: str) -> str:
    return f"greatest(-({margin}), 0D) + log1p(exp(-abs({margin})))"


@dataclass(frozen=True)
class _DistributedLoss:
    """Total log loss over a DataFrame with the feature array ``x`` and the label's ``sign``."""

    examples: DataFrame

    def expansion(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and Hessian at ``weights``.

        All three are blocks of the Gramian of the rows (root * x, residual / root, sqrt(loss)), where root is the
        square root of a row's curvature.
        """
        curvature_df = with_columns(
            with_columns(self.examples, margin=_margin_expr(weights)),
            root="greatest(0.5D / cosh(margin / 2), 1e-30D)",
        )
        residual_and_loss = (
            f"-sign / (1 + exp(margin)) / root, sqrt({_log_loss_expr('margin')})"
        )
        vectors_df = with_feature_vector(
            curvature_df,
            f"concat(transform(x, value -> value * root), array({residual_and_loss}))",
        ).select(FEATURES_COL)
        row_matrix = RowMatrix(
            MLUtils.convertVectorColumnsFromML(vectors_df), numCols=len(weights) + 2
        )
        gramian = row_matrix.computeGramianMatrix().toArray()
        return gramian[-1, -1], gramian[:-2, -2], gramian[:-2, :-2]

    def along(self, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """Return the loss at each of the ``_STEP_LENGTHS`` along ``direction``."""
        margins_df = project(
            self.examples,
            [],
            margin=_margin_expr(weights),
            change=_margin_expr(direction),
        )
        loss_exprs = (
            f"sum({_log_loss_expr(f'margin + {number(step_size)} * change')})"
            for step_size in _STEP_LENGTHS
        )
        return np.array(margins_df.selectExpr(*loss_exprs).first())


@dataclass(frozen=True)
class _SampleLoss:
    """Total log loss over a small in-memory sample, with each row multiplied by its label's sign."""

    signed: np.ndarray

    def expansion(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = self.signed @ weights
        p_incorrect, p_correct = (
            np.exp(-np.logaddexp(0, sign * margins)) for sign in (1, -1)
        )
        hessian = self.signed.T @ (
            self.signed * np.maximum(p_incorrect * p_correct, 1e-60)[:, None]
        )
        return np.logaddexp(0, -margins).sum(), -p_incorrect @ self.signed, hessian

    def along(self, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return np.logaddexp(
            0, -(weights + np.outer(_STEP_LENGTHS, direction)) @ self.signed.T
        ).sum(axis=1)


def _line_search(
    loss: _DistributedLoss | _SampleLoss,
    penalty: np.ndarray,
    weights: np.ndarray,
    direction: np.ndarray,
) -> np.ndarray:
    candidates = weights + np.outer(_STEP_LENGTHS, direction)
    return candidates[
        np.nanargmin(loss.along(weights, direction) + candidates**2 @ penalty / 2)
    ]


def _minimise(
    loss: _DistributedLoss | _SampleLoss,
    penalty: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    for _ in range(MAX_PASSES):
        total_loss, gradient, hessian = loss.expansion(weights)
        gradient = gradient + penalty * weights
        hessian = hessian + np.diag(penalty)
        scale = np.sqrt(hessian.diagonal())
        direction = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        if -gradient @ direction / 2 <= tolerance * (
            total_loss + penalty @ weights**2 / 2
        ):
            return weights
        weights, prev_weights = _line_search(loss, penalty, weights, direction), weights
        if np.array_equal(weights, prev_weights):
            break
    raise ConvergenceError(
        f"the logistic regression is not at its minimum within {MAX_PASSES} passes"
    )


def _warm_start(
    loss: _DistributedLoss,
    penalty: np.ndarray,
    initial_weights: np.ndarray,
    row_count: int,
    size: int,
) -> np.ndarray:
    """Fit on a sample, then line search from ``initial_weights`` toward that fit, since it may not generalize to all rows."""
    hash_expr = "xxhash64(x, sign)"
    sample_df = (
        loss.examples.where(f"pmod({hash_expr}, {row_count}) < {ceil(1.05 * size)}")
        .orderBy(expr(hash_expr))
        .limit(size)
    )
    signed_features = np.array(
        [
            row[0]
            for row in sample_df.selectExpr(
                "transform(x, value -> value * sign)"
            ).collect()
        ]
    )
    if len({*signed_features.reshape(-1, len(initial_weights))[:, -1]}) < 2:
        return initial_weights
    try:
        return _line_search(
            loss,
            penalty,
            initial_weights,
            _minimise(_SampleLoss(signed_features), penalty, initial_weights, TOLERANCE)
            - initial_weights,
        )
    except ConvergenceError:
        return initial_weights


@dataclass(frozen=True)
class Logistic:
    """A fitted model with weights keyed by column name. Unless trained on both classes, it has no weights and predicts a constant."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        c: float = 1.0,
        tolerance: float = TOLERANCE,
        warm_start_rows: int = WARM_START_ROWS,
    ) -> "Logistic":
        """Fit on the labeled rows by minimizing ``c`` times the total log loss plus half the squared L2 norm of the weights.

        Raises :class:`ConvergenceError` instead of returning unconverged weights.
        """
        labeled_df = df.where(f"{label_col} IS NOT NULL")
        row_count, positive_count = aggregate(
            labeled_df, [], rows="count(*)", positives=f"count_if({label_col} = 1)"
        ).first()
        if positive_count in (0, row_count):
            return cls(
                {}, _SATURATION_MARGIN if positive_count else -_SATURATION_MARGIN
            )

        examples_df = project(
            labeled_df,
            [],
            x=f"concat({finite_array(feature_cols)}, array(1D))",
            sign=f"2D * {label_col} - 1",
        )
        initial_weights = np.r_[
            np.zeros(len(feature_cols)),
            log(positive_count / (row_count - positive_count)),
        ]
        penalty = np.r_[np.full(len(feature_cols), 1 / c), 0]
        with held_in_memory(
            examples_df.repartition(
                num_training_partitions(row_count, len(feature_cols))
            )
        ) as cached_df:
            initial_weights = _warm_start(
                _DistributedLoss(cached_df),
                penalty,
                initial_weights,
                row_count,
                warm_start_rows,
            )
            *weights, intercept = _minimise(
                _DistributedLoss(cached_df), penalty, initial_weights, tolerance
            ).tolist()
        return cls(dict(zip(feature_cols, weights)), intercept)

    def terms(self) -> dict[str, str]:
        """Return a SQL expression for each feature's contribution to the log-odds. Missing values are treated as 0."""
        return {
            name: f"{number(weight)} * {finite_or_zero(quoted(name))}"
            for name, weight in self.weights.items()
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the ``predicted`` label: 1 if the probability exceeds 0.5, else 0."""
        log_odds = " + ".join([number(self.intercept), *self.terms().values()])
        return with_columns(
            with_columns(df, probability=f"1 / (1 + exp(-({log_odds})))"),
            predicted="int(probability > 0.5)",
        )
