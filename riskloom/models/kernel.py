"""Approximate Gaussian (RBF) kernel regression that scales linearly with the number of rows.

An exact kernel method compares every pair of rows. However, the kernel factors as

    exp(-g |x - y|^2) = exp(-g |x|^2) * exp(-g |y|^2) * exp(2g x.y),

and the Taylor series of the last factor is a sum over monomials of the inputs (Cotter, Keshet and
Srebro, 2011). These monomials are used as features in a single-pass ridge regression. For eight
scores between 0 and 1 and g = 0.1, truncating at degree 3 keeps the kernel error below 0.001.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement, compress, starmap
from math import factorial, prod, sqrt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import number, quoted
from riskloom.models.training import FEATURES_COL, with_feature_vector
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.sources.schemas import LABEL
from riskloom.storage.files import read_json, write_json

GAMMA = 0.1
C = 1_000.0
DEGREE = 3

# The series is expanded around the midpoint of the score range, where it converges fastest.
INPUT_CENTRE = 0.5

Monomial = tuple[int, ...]


def _list_monomials(num_inputs: int, degree: int) -> list[Monomial]:
    """Return all monomials up to ``degree``, each as a sorted tuple of input indices."""
    return [
        term
        for term_degree in range(degree + 1)
        for term in combinations_with_replacement(range(num_inputs), term_degree)
    ]


def _scale(term: Monomial, gamma: float) -> float:
    return sqrt((2 * gamma) ** len(term) / prod(map(factorial, Counter(term).values())))


def _with_centred_inputs(
    df: DataFrame, feature_cols: Sequence[str], gamma: float
) -> DataFrame:
    """Add the centered inputs ``_x0``, ``_x1``, ... and their Gaussian ``_envelope``. Null inputs are treated as 0."""
    input_exprs = {
        f"_x{i}": f"coalesce({quoted(name)}, 0D) - {number(INPUT_CENTRE)}"
        for i, name in enumerate(feature_cols)
    }
    squared_norm = " + ".join(f"{name} * {name}" for name in input_exprs) or "0"
    # The envelope is never null; coalesce marks it non-nullable, so codegen skips null checks and stays small enough to JIT.
    return with_columns(
        with_columns(df, **input_exprs),
        _envelope=f"coalesce(exp({number(-gamma)} * ({squared_norm})), 0D)",
    )


def _feature_expr(term: Monomial, scale: float) -> str:
    return " * ".join([number(scale), "_envelope", *(f"_x{i}" for i in term)])


def _horner_expr(
    weights: dict[Monomial, float], num_inputs: int, term: Monomial = ()
) -> str:
    """Build a SQL expression for the polynomial in Horner form, which needs one multiplication per weight."""
    higher_terms = (
        f"_x{i} * ({_horner_expr(weights, num_inputs, (*term, i))})"
        for i in range(num_inputs)
        if (*term, i) in weights
    )
    return " + ".join([number(weights[term]), *higher_terms])


@dataclass(frozen=True)
class KernelRegression:
    """A fitted kernel regression: an intercept plus a Gaussian envelope times a polynomial."""

    columns: list[str]
    gamma: float
    degree: int
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        gamma: float = GAMMA,
        c: float = C,
        degree: int = DEGREE,
    ) -> "KernelRegression":
        """Fit on all rows by minimizing ``c`` times the sum of squared errors plus half the squared kernel norm.

        Constant columns are dropped because they carry no information and would make the normal equations singular.
        """
        non_constant_checks = ", ".join(
            f"min({name}) < max({name})" for name in map(quoted, feature_cols)
        )
        summary = aggregate(
            df,
            [],
            rows="count(*)",
            mean=f"avg({LABEL})",
            spread=f"stddev_pop({LABEL})",
            varies=f"array({non_constant_checks})",
        ).first()
        feature_cols = list(compress(feature_cols, summary.varies))
        if not feature_cols or not summary.spread:
            return cls([], gamma, degree, [0.0], summary.mean)

        scales = {
            term: _scale(term, gamma)
            for term in _list_monomials(len(feature_cols), degree)
        }
        features_expr = f"array({', '.join(starmap(_feature_expr, scales.items()))})"
        # MLlib uses half the mean squared error and divides the penalty by the label's standard deviation.
        model = LinearRegression(
            featuresCol=FEATURES_COL,
            labelCol=LABEL,
            regParam=summary.spread / (2 * c * summary.rows),
            standardization=False,
            solver="normal",
        ).fit(
            with_feature_vector(
                _with_centred_inputs(df, feature_cols, gamma), features_expr
            ).select(LABEL, FEATURES_COL)
        )
        weights = [
            scale * weight
            for scale, weight in zip(
                scales.values(), model.coefficients.toArray().tolist()
            )
        ]
        return cls(feature_cols, gamma, degree, weights, model.intercept)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, computed with a row-wise SQL expression."""
        num_inputs = len(self.columns)
        polynomial = _horner_expr(
            dict(zip(_list_monomials(num_inputs, self.degree), self.weights)),
            num_inputs,
        )
        prediction = f"{number(self.intercept)} + _envelope * ({polynomial})"
        return project(
            _with_centred_inputs(df, self.columns, self.gamma),
            df.columns,
            **{output_col: prediction},
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the model to a new directory."""
        write_json(spark, f"{directory}/kernel.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "KernelRegression":
        """Read a model written by :meth:`save`."""
        return cls(**read_json(spark, f"{directory}/kernel.json"))
