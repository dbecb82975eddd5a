"""Example of how to add a custom scorer. It is not part of the standard ensemble."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.search import SearchBudget
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import lookup_join
from riskloom.scoring.scorer import Scorer
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import LABEL
from riskloom.storage.sinks import write_table


class CategoryRateScorer(Scorer):
    """Scores an applicant by the default rate of their category. Null or unseen categories get a null score."""

    category: ClassVar[str]
    tables = ("application_train",)

    def __init__(self, spark: SparkSession, model_dir: str):
        super().__init__(spark, model_dir)
        self.rates = spark.read.parquet(f"{model_dir}/rates")

    @classmethod
    def train(cls, inputs: Inputs, model_dir: str, budget: SearchBudget) -> None:
        non_null_df = inputs["application_train"].where(f"{cls.category} IS NOT NULL")
        write_table(
            aggregate(
                non_null_df,
                [cls.category],
                **dict.fromkeys(cls.outputs, f"avg({LABEL})"),
            ),
            f"{model_dir}/rates",
        )

    def predict(self, applicants_df: DataFrame) -> DataFrame:
        return lookup_join(applicants_df, self.rates, [self.category])


class OccupationScorer(CategoryRateScorer):
    """Scores an applicant by the default rate of their occupation."""

    name = "occupation"
    outputs = ("custom_score",)
    category = "occupation_type"
