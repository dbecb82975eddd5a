"""Calibrate scores to probabilities with isotonic regression on labeled data."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import aggregate, with_columns
from riskloom.storage.files import read_json, write_json


@dataclass(frozen=True)
class Calibration:
    """The non-decreasing function of a score that best fits the labels. ``model`` is None if fitted on empty input."""

    model: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame, score_col: str, label_col: str) -> "Calibration":
        """Fit on all rows, pre-aggregating by score so that frequent scores do not cause partition skew.

        Each task then pools its own score range, and only the remaining steps are collected and merged.
        """
        if df.isEmpty():
            return cls(None)
        rates_df = aggregate(
            df, [score_col], rate=f"avg({label_col})", weight="double(count(*))"
        )
        regression = IsotonicRegression(
            featuresCol=score_col,
            labelCol="rate",
            weightCol="weight",
            predictionCol="probability",
        )
        return cls(regression.fit(rates_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability``: linearly interpolated between fitted scores, clamped outside them, null without a model."""
        return (
            with_columns(df, probability="double(NULL)")
            if self.model is None
            else self.model.transform(df)
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the calibration to a new directory."""
        if self.model is not None:
            self.model.write().session(spark).save(f"{directory}/model")
        write_json(
            spark, f"{directory}/calibration.json", {"fitted": self.model is not None}
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Calibration":
        """Read a calibration written by :meth:`save`."""
        is_fitted = read_json(spark, f"{directory}/calibration.json")["fitted"]
        return cls(
            IsotonicRegressionModel.read().session(spark).load(f"{directory}/model")
            if is_fitted
            else None
        )
