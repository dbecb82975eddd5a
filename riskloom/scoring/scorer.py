"""Base class for built-in and custom scorers."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.search import SearchBudget
from riskloom.operators.joins import RowFilter, build_id_filter
from riskloom.scoring.matrix import NEUTRAL_SCORE, fill_default_scores
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, MODEL_INPUTS


class Scorer(ABC):
    """Assigns applicants one or more risk scores between 0 and 1.

    :meth:`train` saves all model artifacts to a folder and the constructor loads them, so every
    instance is backed by a saved model. To add a scorer, subclass this class and add the subclass
    to the ensemble's scorers.
    """

    name: ClassVar[str]
    """The name that the scorer is saved under."""

    outputs: ClassVar[tuple[str, ...]]
    """The names of the output score columns."""

    tables: ClassVar[tuple[str, ...]] = tuple(
        table for table in MODEL_INPUTS if table != "application_test"
    )
    """The input tables used for training. A saved scorer becomes stale when any of them changes."""

    follows_inputs: ClassVar[bool] = False
    """Whether every run refreshes the scorer's history from the current inputs instead of using the saved history."""

    reads_form: ClassVar[bool] = True
    """Whether scoring requires the application form columns rather than just the applicant id."""

    default: ClassVar[float] = NEUTRAL_SCORE
    """The fallback score for applicants with no prediction."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    @abstractmethod
    def train(cls, inputs: Inputs, folder: str, budget: SearchBudget) -> None:
        """Train on the inputs and save the model artifacts to a new folder."""

    @abstractmethod
    def predict(self, applicants: DataFrame) -> DataFrame:
        """Return the input with the ``outputs`` columns added, null where there is no prediction."""

    def score(self, applicants: DataFrame) -> DataFrame:
        """Run :meth:`predict` and fill missing predictions with the default score."""
        return fill_default_scores(
            self.predict(applicants), dict.fromkeys(self.outputs, self.default)
        )

    @property
    def has_learned(self) -> bool:
        """Whether the scorer was trained on at least one row."""
        return True

    def refreshed(self, inputs: Inputs) -> Self:
        """Return the scorer with its history reloaded from the inputs, without retraining."""
        return self

    def narrowed_to(self, row_filter: RowFilter) -> Self:
        """Return the scorer restricted to applicants matching the filter, so scoring a few ids avoids a full scan."""
        return self

    def score_ids(
        self,
        ids: Iterable[int | str] | None = None,
        applications: DataFrame | None = None,
    ) -> DataFrame:
        """Score the given ids, or all of ``applications`` if ``ids`` is None. An empty list returns no rows.

        Scorers with ``reads_form`` set always require ``applications`` and skip unknown ids.
        """
        if applications is None and (self.reads_form or ids is None):
            raise ValueError(f"the scorer {self.name} needs the applications to score")
        if ids is None:
            return self.score(applications).select(APPLICANT_ID, *self.outputs)
        ids_df = self.spark.createDataFrame(
            [(key,) for key in set(map(int, ids))], f"{APPLICANT_ID} bigint"
        )
        id_filter = build_id_filter(ids_df)
        applicants = id_filter(applications) if self.reads_form else ids_df
        return (
            self.narrowed_to(id_filter)
            .score(applicants)
            .select(APPLICANT_ID, *self.outputs)
        )

    def feature_effects(self, applications: DataFrame, output: str) -> DataFrame:
        """Return the ``effect`` of each ``feature`` on one score per applicant, or no rows if unsupported."""
        return applications.limit(0).selectExpr(
            APPLICANT_ID, "'' AS feature", "0D AS effect"
        )
