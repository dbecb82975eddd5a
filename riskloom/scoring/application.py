"""Scorer for the application form."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features.application import (
    encode_applications,
    get_feature_groups,
    fit_application_encoder,
)
from riskloom.models.training import with_feature_vector
from riskloom.models.trees import tree_features_expr
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import project
from riskloom.scoring.forest_scorer import ForestScorer
from riskloom.scoring.matrix import APPLICATION_SCORES
from riskloom.sources.inputs import Inputs
from riskloom.storage.workspace import checkpoint_rows


class ApplicationScorer(ForestScorer):
    """Scores applications with one forest per feature group: submitted documents, housing, and all other fields."""

    name = "application"
    outputs = APPLICATION_SCORES
    tables = ("application_train",)
    default = 0.0
    split_features = {
        "doc": range(10, 15),
        "realty": range(20, 40),
        "app": range(20, 30),
    }

    def __init__(self, spark: SparkSession, model_dir: str):
        super().__init__(spark, model_dir)
        self.encoder = CategoryEncoder.load(spark, f"{model_dir}/encoder")

    @classmethod
    def prepare(
        cls, inputs: Inputs, model_dir: str
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        train_df = inputs["application_train"]
        _, encoder = run_concurrently(
            inputs.spark,
            lambda: inputs.require_unique("application_train"),
            lambda: fit_application_encoder(train_df),
        )
        encoder.save(inputs.spark, f"{model_dir}/encoder")
        features_df = checkpoint_rows(encode_applications(train_df, encoder))
        return features_df, get_feature_groups(features_df)

    def features_of(self, applications_df: DataFrame) -> DataFrame:
        return encode_applications(applications_df, self.encoder)

    def predict(self, applicants_df: DataFrame) -> DataFrame:
        # Encoding overwrites the input columns, so preserve the originals in a struct.
        features_df = self.features_of(
            applicants_df.selectExpr("*", "struct(*) AS _form")
        )
        feature_exprs = {
            f"_{output}": tree_features_expr(forest.columns)
            for output, forest in self.forests.items()
        }
        scored_df = project(features_df, ["_form"], **feature_exprs)
        for output, forest in self.forests.items():
            scored_df = forest.predict_examples(
                with_feature_vector(scored_df, f"_{output}"), output
            )
        return scored_df.select("_form.*", *self.outputs)
