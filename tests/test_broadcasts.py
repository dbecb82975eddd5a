"""Check that tables with one row per applicant are never broadcast, regardless of Spark's size estimate."""

import re

import pytest

from riskloom.features.bureau import add_credit_status
from riskloom.incremental.submission import refresh_submission
from riskloom.operators.joins import NULL_KEY_HASH, build_id_filter
from riskloom.operators.ranking import with_running_totals
from riskloom.plans.blends import custom_scorer_blend, forest_blend, tree_blend
from riskloom.plans.evaluation import scorer_holdout_report, with_holdout
from riskloom.plans.explanations import score_explanations
from riskloom.plans.fairness import score_fairness_audit
from riskloom.plans.probabilities import calibrated_default_probability
from riskloom.plans.production import (
    default_risk_end_to_end,
    ensemble_replace_scorer,
    ensemble_score,
)
from riskloom.plans.run import Run
from riskloom.scoring.history import CardScorer
from riskloom.scoring.matrix import join_scores
from riskloom.scoring.model_store import ModelStore
from tests.comparing import get_physical_plan


@pytest.fixture
def joins_on(spark, configure, monkeypatch):
    """Make every table eligible for broadcast and return a function that reports the test's join strategies for a key."""
    configure({"spark.sql.autoBroadcastJoinThreshold": 2**63 - 1})
    dataframe_cls = type(spark.range(0))
    recorded_joins = []
    original_join = dataframe_cls.join

    def record_join(left, right, on=None, how=None):
        recorded_joins.append((on, joined_df := original_join(left, right, on, how)))
        return joined_df

    def get_join_strategies(join_key: str = "sk_id_curr") -> set[str]:
        plans = (
            get_physical_plan(joined_df)
            for on, joined_df in recorded_joins
            if join_key in str(on)
        )
        return {
            strategy
            for plan in plans
            for strategy in re.findall(rf"(\w+)Join \[{join_key}", plan)
        }

    monkeypatch.setattr(dataframe_cls, "join", record_join)
    return get_join_strategies


@pytest.fixture
def saved_scorers(model_dir, monkeypatch):
    """Patch every run to load the saved scorers instead of training new ones."""
    monkeypatch.setattr(
        "riskloom.plans.run.ModelStore",
        lambda spark, folder: ModelStore(spark, model_dir),
    )
    monkeypatch.setattr(Run, "train_scorer", Run.load_scorer)
    monkeypatch.setattr(Run, "update_scorers", Run.load_scorers)


def test_training_does_not_broadcast_labels(trained, joins_on, tmp_path):
    CardScorer.prepare(trained.inputs, str(tmp_path))
    assert joins_on() == {"SortMerge"}


def test_calibration_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    calibrated_default_probability(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}


def test_scoring_labelled_batch_does_not_broadcast_labels(
    spark, tiny_dir, saved_scorers, joins_on
):
    with_holdout(Run.at(spark, tiny_dir)).score("test")
    assert joins_on() == {"SortMerge"}


def test_forest_blend_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    forest_blend(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}


@pytest.mark.parametrize("hot_credits", [[], [NULL_KEY_HASH]], ids=["even", "skewed"])
def test_credit_statuses_are_not_broadcast(trained, joins_on, hot_credits):
    add_credit_status(
        trained.inputs["bureau"], trained.inputs["bureau_balance"], hot_credits
    )
    assert joins_on("sk_id_bureau") == {"SortMerge"}


def test_holdout_report_does_not_broadcast_applicants_or_ranked_scores(
    spark, tiny_dir, saved_scorers, joins_on
):
    scorer_holdout_report(spark, tiny_dir)
    with_running_totals(
        spark.range(9).selectExpr("id % 2 AS side", "id"), ["side"], ["id"], rows="1"
    )
    assert joins_on() == joins_on("side") == {"SortMerge"}


def test_refresh_does_not_broadcast_features_or_scores(
    spark, tiny_dir, saved_scorers, joins_on
):
    refresh_submission(Run.at(spark, tiny_dir))
    assert joins_on() == {"SortMerge"}


def test_large_id_filter_is_not_broadcast(spark, joins_on):
    filter_by_ids = build_id_filter(spark.range(0, 600_000, 2).toDF("sk_id_curr"))
    df = spark.createDataFrame(
        [("a", 2), ("a", 2), ("b", 3), ("c", None), ("d", 0)],
        "name string, sk_id_curr long",
    )
    assert sorted(map(tuple, filter_by_ids(df).collect())) == [
        ("a", 2),
        ("a", 2),
        ("d", 0),
    ]
    assert joins_on() == {"SortMerge"}


def test_replacing_scorer_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    ensemble_replace_scorer(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}


def test_tree_blend_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    tree_blend(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}


def test_join_scores_does_not_broadcast_score_tables(spark, joins_on):
    applicants_df = spark.range(9).toDF("sk_id_curr")
    join_scores(applicants_df, [applicants_df.selectExpr("*", "0.5D AS doc")])
    assert joins_on() == {"SortMerge"}


def test_scoring_does_not_broadcast_saved_features(
    spark, tiny_dir, model_dir, joins_on
):
    ensemble_score(spark, tiny_dir, model_dir)
    assert joins_on() == {"SortMerge"}


def test_custom_scorer_broadcasts_rates_but_not_applicants(
    spark, tiny_dir, model_dir, joins_on
):
    custom_scorer_blend(spark, tiny_dir, model_dir)
    assert joins_on() == {"SortMerge"} and joins_on("occupation_type") == {
        "BroadcastHash"
    }


def test_end_to_end_run_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    default_risk_end_to_end(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}


def test_explanations_do_not_broadcast_applicants_or_reasons(
    spark, tiny_dir, model_dir, joins_on
):
    score_explanations(spark, tiny_dir, model_dir)
    assert joins_on() == {"SortMerge"}


def test_fairness_audit_does_not_broadcast_applicants(
    spark, tiny_dir, saved_scorers, joins_on
):
    score_fairness_audit(spark, tiny_dir)
    assert joins_on() == {"SortMerge"}
