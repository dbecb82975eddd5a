"""Standalone models: the refusal model and two single-stage challengers to the ensemble."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import encode_applications, fit_application_encoder
from riskloom.features.histories import get_feature_names, with_history_features
from riskloom.features.previous import (
    REFUSED,
    encode_previous,
    fit_previous_encoder,
    get_refusal_feature_names,
)
from riskloom.models.logistic import Logistic
from riskloom.models.search import NO_SEARCH, SearchBudget, tune_forest
from riskloom.scoring.refusal import fit_refusal_model
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_KEY, CONTRACT_ID, LABEL
from riskloom.storage.sinks import publish

LEAKING_FEATURE = "code_reject_reason"


def _build_previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    previous_df = Inputs(spark, data_dir)["previous_application"]
    return encode_previous(previous_df, fit_previous_encoder(previous_df))


def _build_application_features(inputs: Inputs) -> DataFrame:
    """Build features for both populations, using an encoder fitted on the training set."""
    return encode_applications(
        inputs.applications(), fit_application_encoder(inputs["application_train"])
    )


def refusal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the refusal model and score every final, non-cancelled previous application."""
    features_df = _build_previous_features(spark, data_dir)
    predictions_df = fit_refusal_model(features_df).predict(features_df)
    return predictions_df.select(
        CONTRACT_ID, APPLICANT_ID, REFUSED, "probability", "predicted"
    ).dropDuplicates([CONTRACT_ID])


def refusal_weights_without_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the refusal model without the reject reason, which leaks the label, and return its weights."""
    features_df = _build_previous_features(spark, data_dir).drop(LEAKING_FEATURE)
    model = Logistic.fit(features_df, get_refusal_feature_names(features_df), REFUSED)
    terms = (
        [*model.weights.items(), ("intercept", model.intercept)]
        if model.weights
        else []
    )
    return spark.createDataFrame(terms, "term string, weight double")


def default_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of default with a logistic regression on application features only."""
    features_df = _build_application_features(Inputs(spark, data_dir))
    model = Logistic.fit(
        features_df.where("population = 'train'"), get_feature_names(features_df), LABEL
    )
    return model.predict(features_df).select(*APPLICATION_KEY, "probability")


def all_features_forest(
    spark: SparkSession, data_dir: str, budget: SearchBudget = NO_SEARCH
) -> DataFrame:
    """Train a single forest on the combined application and history features, as a challenger to the ensemble."""
    inputs = Inputs(spark, data_dir)
    features_df = publish(
        with_history_features(_build_application_features(inputs), inputs),
        "all_features",
    )
    feature_cols = get_feature_names(features_df.drop("histories"))
    split_features = range(len(feature_cols) // 4, len(feature_cols) // 2)
    forest, _ = tune_forest(
        features_df.where("population = 'train'"), feature_cols, split_features, budget
    )
    return forest.predict(features_df, "score").select(
        *APPLICATION_KEY, "histories", "score"
    )
