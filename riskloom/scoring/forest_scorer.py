"""Base class for scorers built from tuned forests."""

from abc import abstractmethod
from dataclasses import asdict
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.models.search import SearchBudget, SearchReport, tune_forest
from riskloom.models.trees import Forest, compute_feature_contributions
from riskloom.scoring.scorer import Scorer
from riskloom.sources.inputs import Inputs
from riskloom.storage.files import read_json, write_json


class ForestScorer(Scorer):
    """A scorer with one forest per output, each regressing the label on a subset of the features."""

    split_features: ClassVar[dict[str, range]]
    """Hyperparameter search range for the number of features per split, keyed by output."""

    def __init__(self, spark: SparkSession, model_dir: str):
        super().__init__(spark, model_dir)
        forests = map_concurrently(
            spark,
            lambda output: Forest.load(spark, f"{model_dir}/{output}"),
            self.outputs,
        )
        self.forests = dict(zip(self.outputs, forests))

    @classmethod
    @abstractmethod
    def prepare(
        cls, inputs: Inputs, model_dir: str
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        """Save auxiliary scoring artifacts, and return the labelled training data and each output's feature columns."""

    @abstractmethod
    def features_of(self, applications_df: DataFrame) -> DataFrame:
        """Return the feature rows for the given applicants."""

    @classmethod
    def train(cls, inputs: Inputs, model_dir: str, budget: SearchBudget) -> None:
        labelled_df, feature_cols = cls.prepare(inputs, model_dir)
        # Keep search state outside the version directory, since a restarted training run gets a new one.
        search_dir = f"{model_dir.rpartition('/')[0]}/searches"

        def train_forest(output: str) -> None:
            forest, report = tune_forest(
                labelled_df,
                feature_cols[output],
                cls.split_features[output],
                budget,
                search_dir,
            )
            forest.save(inputs.spark, f"{model_dir}/{output}")
            write_json(
                inputs.spark, f"{model_dir}/{output}/search.json", asdict(report)
            )

        map_concurrently(inputs.spark, train_forest, cls.outputs)

    @property
    def has_learned(self) -> bool:
        return all(forest.model is not None for forest in self.forests.values())

    def search_report(self, output: str) -> SearchReport:
        """Load the hyperparameter search report for the given output's forest."""
        return SearchReport(
            **read_json(self.spark, f"{self.folder}/{output}/search.json")
        )

    def feature_effects(self, applications_df: DataFrame, output: str) -> DataFrame:
        return compute_feature_contributions(
            self.forests[output],
            f"{self.folder}/{output}",
            self.features_of(applications_df),
        )
