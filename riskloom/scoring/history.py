"""Scorers for the four history sources that aggregate to one feature row per applicant."""

from abc import abstractmethod
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.bureau import fit_bureau_encoder, roll_up_bureau
from riskloom.features.cards import roll_up_cards
from riskloom.features.histories import get_feature_names
from riskloom.features.installments import roll_up_payments
from riskloom.features.pos import roll_up_loans
from riskloom.models.trees import tree_features_expr
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import project
from riskloom.operators.joins import RowFilter, sort_merge_join
from riskloom.scoring.forest_scorer import ForestScorer
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.storage.buckets import choose_num_buckets, read_bucketed, write_bucketed


class HistoryScorer(ForestScorer):
    """A single forest saved with precomputed features for all applicants, so scoring need not read the raw history.

    All scorers in a run bucket their features identically by applicant ID. Large batches are joined without shuffling
    the features, and small ID lookups read only the matching buckets and row groups.
    """

    reads_form = False

    def __init__(self, spark: SparkSession, model_dir: str):
        super().__init__(spark, model_dir)
        [(self.output, self.forest)] = self.forests.items()
        self.features = read_bucketed(spark, f"{model_dir}/features")

    @classmethod
    @abstractmethod
    def roll_up(cls, inputs: Inputs, model_dir: str) -> DataFrame:
        """Aggregate the history to one feature row per applicant, including unlabelled applicants."""

    @classmethod
    def prepare(
        cls, inputs: Inputs, model_dir: str
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        num_buckets = choose_num_buckets(inputs.labels().count())
        features_df = write_bucketed(
            cls.roll_up(inputs, model_dir),
            f"{model_dir}/features",
            APPLICANT_ID,
            num_buckets,
        )
        return sort_merge_join(
            features_df, inputs.labels(), APPLICANT_ID
        ), dict.fromkeys(cls.outputs, get_feature_names(features_df))

    def features_of(self, applications_df: DataFrame) -> DataFrame:
        return sort_merge_join(
            self.features, applications_df, APPLICANT_ID, "left_semi"
        )

    def with_features(self, features_df: DataFrame) -> Self:
        """Return a copy of the scorer that uses ``features_df`` instead of its saved features."""
        scorer = copy(self)
        scorer.features = features_df
        return scorer

    def refreshed(self, inputs: Inputs) -> Self:
        return self.with_features(self.roll_up(inputs, self.folder))

    def narrowed_to(self, row_filter: RowFilter) -> Self:
        return self.with_features(row_filter(self.features))

    def predict(self, applicants_df: DataFrame) -> DataFrame:
        history_df = project(
            self.features,
            [APPLICANT_ID],
            _history=tree_features_expr(self.forest.columns),
        )
        return self.forest.predict_packed(
            sort_merge_join(applicants_df, history_df, APPLICANT_ID, "left"),
            "_history",
            self.output,
        )


class BureauScorer(HistoryScorer):
    """Scores an applicant's credit history with other lenders."""

    name = "bureau"
    outputs = ("bureau",)
    tables = ("application_train", "bureau", "bureau_balance")
    split_features = {"bureau": range(10, 17)}

    @classmethod
    def prepare(
        cls, inputs: Inputs, model_dir: str
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        fit_bureau_encoder(inputs["bureau"]).save(inputs.spark, f"{model_dir}/encoder")
        return super().prepare(inputs, model_dir)

    @classmethod
    def roll_up(cls, inputs: Inputs, model_dir: str) -> DataFrame:
        encoder = CategoryEncoder.load(inputs.spark, f"{model_dir}/encoder")
        return roll_up_bureau(inputs["bureau"], inputs["bureau_balance"], encoder)


class CardScorer(HistoryScorer):
    """Scores an applicant's credit card usage."""

    name = "card"
    outputs = ("ccb",)
    tables = ("application_train", "credit_card_balance")
    split_features = {"ccb": range(5, 15)}

    @classmethod
    def roll_up(cls, inputs: Inputs, model_dir: str) -> DataFrame:
        return roll_up_cards(inputs["credit_card_balance"])


class PosScorer(HistoryScorer):
    """Scores an applicant's repayment history on point-of-sale and cash loans."""

    name = "pos"
    outputs = ("pcb",)
    tables = ("application_train", "pos_cash_balance")
    split_features = {"pcb": range(2, 5)}

    @classmethod
    def roll_up(cls, inputs: Inputs, model_dir: str) -> DataFrame:
        return roll_up_loans(inputs["pos_cash_balance"])


class InstallmentScorer(HistoryScorer):
    """Scores an applicant's late payments and underpayments on installments."""

    name = "installment"
    outputs = ("ins_pmt",)
    tables = ("application_train", "installments_payments")
    split_features = {"ins_pmt": range(2, 3)}

    @classmethod
    def roll_up(cls, inputs: Inputs, model_dir: str) -> DataFrame:
        return roll_up_payments(inputs["installments_payments"])
