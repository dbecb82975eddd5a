"""Tests for model ranking quality on unseen applicants, using the largest sample dataset."""

import numpy as np
from pyspark.sql import DataFrame

from riskloom.features.previous import filter_final_applications
from riskloom.incremental.loads import Load
from riskloom.incremental.submission import refresh_submission
from riskloom.models.search import QUICK_SEARCH
from riskloom.operators.frames import aggregate
from riskloom.plans.blends import out_of_fold_stacking
from riskloom.plans.classifiers import all_features_forest
from riskloom.plans.evaluation import forest_feature_importance, scorer_holdout_report
from riskloom.plans.probabilities import calibrated_default_probability
from riskloom.plans.run import Run
from riskloom.plans.single_scorers import TRAINING_CUTOFF, score_new_batch
from riskloom.scoring.matrix import SCORES, read_matrix
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import MODEL_INPUTS, EXTERNAL_RATINGS
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    read_labels,
    roc_auc,
)

FOREST_SCORES = [name for name in SCORES if name != "prev_app"]


def make_holdout_inputs(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the model inputs with a fifth of the labelled applicants held out as the test set."""
    tables = inputs.tables(MODEL_INPUTS)
    is_holdout = "pmod(hash(sk_id_curr), 5) = 0"
    train_df, holdout_df = (
        tables["application_train"].where(condition)
        for condition in (f"NOT ({is_holdout})", is_holdout)
    )
    return tables | {
        "application_train": train_df,
        "application_test": holdout_df.drop("target"),
    }


def test_blenders_beat_constant_baseline_on_holdout(spark, large_dir):
    report = scorer_holdout_report(spark, large_dir).toPandas().set_index("model")
    labels = read_labels(large_dir)
    holdout_labels = labels[labels.index % 5 == 0]
    train_labels = labels[labels.index % 5 != 0]

    assert set(report.index) == {*SCORES, "kernel", "tree", "forest", "constant"}
    assert (report.holdout_rows == len(holdout_labels)).all() and (
        report.defaults == holdout_labels.sum()
    ).all()
    assert report.roc_auc["constant"] == 0.5
    assert np.isclose(
        report.mse["constant"], ((holdout_labels - train_labels.mean()) ** 2).mean()
    )
    assert (report.roc_auc[["app", "kernel", "tree", "forest"]] > 0.70).all()
    assert report.mse["kernel"] < report.mse["app"] < report.mse["constant"]


def test_out_of_fold_scores_meet_auc_thresholds(spark, large_dir, tmp_path):
    stacked_df = out_of_fold_stacking(spark, large_dir, str(tmp_path))
    assert_same_rows(
        stacked_df.select("sk_id_curr", *SCORES),
        read_matrix(spark, f"{tmp_path}/out_of_fold_matrix"),
    )

    scores_pdf = to_pandas_by_applicant(stacked_df)
    assert (
        scores_pdf.target.equals(read_labels(large_dir))
        and (scores_pdf.fold == scores_pdf.index % 5).all()
    )
    for name in FOREST_SCORES:
        non_neutral_pdf = scores_pdf[scores_pdf[name] != 0.5]
        assert (
            0.58 < roc_auc(non_neutral_pdf.target, non_neutral_pdf[name]) < 0.85
        ), name
    assert roc_auc(scores_pdf.target, scores_pdf.blend) > 0.75


def test_all_features_forest_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    for name, df in make_holdout_inputs(Inputs(spark, large_dir)).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    scores_pdf = to_pandas_by_applicant(all_features_forest(spark, str(tmp_path))).join(
        read_labels(large_dir)
    )
    assert (
        set(scores_pdf.histories) == {0, 1, 2, 3, 4}
        and scores_pdf.score.between(0, 1).all()
    )
    aucs = {
        population: roc_auc(group.target, group.score)
        for population, group in scores_pdf.groupby("population")
    }
    assert aucs["train"] > 0.75 and aucs["test"] > 0.70


def test_app_forest_top_feature_is_external_rating(spark, large_dir):
    importance_df = forest_feature_importance(spark, large_dir).where("scorer = 'app'")
    assert (
        importance_df.orderBy(importance_df.importance.desc()).first().feature
        in EXTERNAL_RATINGS
    )


def test_blend_used_for_calibration_meets_holdout_auc_threshold(spark, large_dir):
    holdout_pdf = (
        calibrated_default_probability(spark, large_dir)
        .where("target IS NOT NULL")
        .toPandas()
    )
    assert roc_auc(holdout_pdf.target, holdout_pdf.blend) > 0.70


def test_blend_refreshed_over_two_batches_meets_holdout_auc_threshold(
    spark, large_dir, tmp_path
):
    is_on_time = "received_at < '2024-11-01' AND day(received_at) != 15"
    for batch_filter in (is_on_time, f"NOT ({is_on_time})"):
        for name, df in make_holdout_inputs(Inputs(spark, large_dir)).items():
            df.where(batch_filter).write.parquet(f"{tmp_path}/{name}.parquet", "append")
        submission_df = refresh_submission(
            Run.at(
                spark, str(tmp_path), output_dir=f"{tmp_path}/out", budget=QUICK_SEARCH
            )
        )
    scores_pdf = to_pandas_by_applicant(
        submission_df.select("sk_id_curr", "action", "blend")
    ).join(read_labels(large_dir))
    assert (
        set(scores_pdf.action) == {"keep", "update", "insert"}
        and roc_auc(scores_pdf.target, scores_pdf.blend) > 0.70
    )


def test_saved_scorers_generalize_to_rows_after_training_cutoff(spark, large_dir):
    scores_df = score_new_batch(spark, large_dir)
    inputs = Inputs(spark, large_dir)
    new_load = Load(start=TRAINING_CUTOFF)
    refusal_rate = "avg(int(name_contract_status <=> 'Refused'))"
    rates_df = aggregate(
        filter_final_applications(inputs["previous_application"]),
        ["sk_id_curr"],
        refused=refusal_rate,
    )
    labels_df = new_load.of(inputs["application_train"]).select("sk_id_curr", "target")
    joined_pdf = (
        scores_df.join(rates_df, "sk_id_curr", "left")
        .join(labels_df, "sk_id_curr", "left")
        .toPandas()
    )
    labelled_pdf = joined_pdf.dropna(subset="target")
    assert roc_auc(labelled_pdf.target, labelled_pdf.app) > 0.65
    assert (joined_pdf.prev_app - joined_pdf.refused)[
        joined_pdf.new_count > 0
    ].abs().mean() <= 0.06
