"""Scorer for previous applications, trained on refusal outcomes rather than default labels."""

import logging
from copy import copy
from dataclasses import asdict
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.previous import (
    REFUSED,
    encode_previous,
    fit_previous_encoder,
    get_refusal_feature_names,
)
from riskloom.functions.literals import number, quoted
from riskloom.models.logistic import Logistic
from riskloom.models.search import SearchBudget
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import aggregate, stack
from riskloom.operators.joins import RowFilter, sort_merge_join
from riskloom.operators.metrics import squared_error
from riskloom.scoring.scorer import Scorer
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.storage.files import read_json, write_json
from riskloom.storage.workspace import checkpoint_rows

log = logging.getLogger(__name__)

# The binary predictions converge before the weights do, and each extra iteration costs a pass over the data.
PREDICTION_TOLERANCE = 1e-5


def fit_refusal_model(features: DataFrame) -> Logistic:
    """Fit a logistic regression that predicts whether a previous application was refused."""
    return Logistic.fit(
        features,
        get_refusal_feature_names(features),
        REFUSED,
        tolerance=PREDICTION_TOLERANCE,
    )


def log_prediction_error(model: Logistic, features: DataFrame) -> float | None:
    """Log and return the mean squared error of the 0/1 predictions on the labelled rows, which is their error rate."""
    mse = squared_error(model.predict(features), REFUSED, "predicted").first().mse
    log.info("mean squared error of the refusal predictions: %s", mse)
    return mse


class RefusalScorer(Scorer):
    """Scores an applicant by the fraction of their previous applications that the model predicts as refused.

    During a run it applies the saved encoder and weights to the current input table. When loaded without
    inputs it uses the applications it was trained on. ``mse`` is the training error and is optimistic
    because of target leakage: the reject reason is a feature and almost determines the label.
    """

    name = "previous_application"
    outputs = ("prev_app",)
    tables = ("previous_application",)
    reads_form = False
    follows_inputs = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata = read_json(spark, f"{folder}/refusal.json")
        self.model = Logistic(**metadata["model"])
        self.mse = metadata["mse"]
        self.encoder = CategoryEncoder.load(spark, f"{folder}/encoder")
        self.earlier = self._trained_on = spark.read.parquet(f"{folder}/features")
        self._uncoded: DataFrame | None = None

    @classmethod
    def train(cls, inputs: Inputs, folder: str, budget: SearchBudget) -> None:
        previous_df = inputs["previous_application"]
        encoder = fit_previous_encoder(previous_df)
        encoder.save(inputs.spark, f"{folder}/encoder")
        features = checkpoint_rows(
            encode_previous(previous_df, encoder).sortWithinPartitions(APPLICANT_ID),
            f"{folder}/features",
        )
        model = fit_refusal_model(features)
        metadata = {
            "model": asdict(model),
            "mse": log_prediction_error(model, features),
        }
        write_json(inputs.spark, f"{folder}/refusal.json", metadata)

    @property
    def has_learned(self) -> bool:
        return self.mse is not None

    @cached_property
    def features(self) -> DataFrame:
        """Each applicant's previous application count (``earlier_count``) and predicted refusal rate (``prev_app``)."""
        predictions_df = self.model.predict(self.earlier)
        return aggregate(
            predictions_df,
            [APPLICANT_ID],
            earlier_count="count(*)",
            prev_app="avg(predicted)",
        )

    def with_features(self, features: DataFrame) -> Self:
        """Return a copy of the scorer that uses the given DataFrame as its :attr:`features`."""
        scorer = copy(self)
        scorer.features = features
        return scorer

    def _reading(self, encoded_df: DataFrame, raw_df: DataFrame | None = None) -> Self:
        scorer = copy(self)
        scorer.earlier, scorer._uncoded = encoded_df, raw_df
        vars(scorer).pop("features", None)
        return scorer

    def _encoding(self, previous_df: DataFrame) -> Self:
        return self._reading(encode_previous(previous_df, self.encoder), previous_df)

    def refreshed(self, inputs: Inputs) -> Self:
        return self._encoding(inputs["previous_application"])

    def narrowed_to(self, row_filter: RowFilter) -> Self:
        # Filter before encoding, because the encoder's joins would block predicate pushdown.
        return (
            self._reading(row_filter(self.earlier))
            if self._uncoded is None
            else self._encoding(row_filter(self._uncoded))
        )

    def predict(self, applicants: DataFrame) -> DataFrame:
        return sort_merge_join(
            applicants, self.features.drop("earlier_count"), APPLICANT_ID, "left"
        )

    def feature_effects(self, applications: DataFrame, output: str) -> DataFrame:
        """Return each feature's mean log-odds contribution per applicant, relative to the training mean."""
        mean_exprs = {name: f"avg({term})" for name, term in self.model.terms().items()}
        if not mean_exprs:
            return super().feature_effects(applications, output)
        baseline = aggregate(self._trained_on, [], **mean_exprs).first()
        means_df = sort_merge_join(
            aggregate(self.earlier, [APPLICANT_ID], **mean_exprs),
            applications,
            APPLICANT_ID,
            "left_semi",
        )
        effect_exprs = {
            name: {"effect": f"{quoted(name)} - {number(baseline[name])}"}
            for name in mean_exprs
        }
        return stack(means_df, [APPLICANT_ID], "feature", effect_exprs)
