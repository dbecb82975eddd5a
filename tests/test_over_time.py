"""Test models on data received after training: new batches, backtests and calibrated probabilities."""

import numpy as np
import pandas as pd
import pytest

from riskloom.features.sql import APPLICANTS, FINAL_APPLICATIONS
from riskloom.models.calibration import Calibration
from riskloom.models.search import NO_SEARCH
from riskloom.plans.probabilities import calibrated_default_probability
from riskloom.plans.single_scorers import score_new_batch
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    read_labels,
    roc_auc,
    run_sql,
)


def predict_isotonic(query_scores, scores, labels):
    """Fit isotonic regression using the max-min formula and interpolate it at ``query_scores``."""
    score_stats = (
        pd.Series(list(labels), list(scores)).groupby(level=0).agg(["sum", "count"])
    )
    sums, counts = (np.r_[0, score_stats[name].cumsum()] for name in ("sum", "count"))
    fitted = [
        max(
            ((sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start])).min()
            for start in range(i + 1)
        )
        for i in range(len(score_stats))
    ]
    return np.interp(query_scores, score_stats.index, fitted)


def test_scores_previous_applications_received_after_training(spark, small_dir):
    actual = score_new_batch(spark, small_dir, budget=NO_SEARCH).toArrow()
    expected_sql = f"""
        SELECT population, sk_id_curr, count(sk_id_prev) AS earlier_count,
               count(*) FILTER (earlier.received_at >= '2024-07-01') AS new_count,
               avg(coalesce(name_contract_status = 'Refused', false)::INT) AS share
        FROM {APPLICANTS} LEFT JOIN {FINAL_APPLICATIONS} earlier USING (sk_id_curr) GROUP BY ALL
    """
    expected = run_sql(expected_sql, small_dir)
    assert_same_rows(
        actual.select(expected.column_names[:-1]), expected.drop_columns("share")
    )

    scores = to_pandas_by_applicant(actual).join(to_pandas_by_applicant(expected).share)
    updated_scores = scores[scores.new_count > 0]
    assert (
        len(updated_scores) > 200
        and (updated_scores.prev_app - updated_scores.share).abs().mean() < 0.06
    )
    assert (
        scores.prev_app[scores.earlier_count == 0] == 0.5
    ).all() and scores.app.between(0, 1).all()


def test_ensemble_reads_previous_applications_at_scoring_time(trained):
    previous_df = trained.inputs["previous_application"]
    applications_df = trained.applications("actual")
    before = to_pandas_by_applicant(trained.ensemble().score(applications_df)).prev_app
    refused_id = before.idxmax()
    no_history_id = before.index.difference(
        to_pandas_by_applicant(previous_df.select("sk_id_curr")).index
    )[0]
    late_df = previous_df.where(f"sk_id_curr = {refused_id}").replace(
        int(refused_id), int(no_history_id), "sk_id_curr"
    )
    after = to_pandas_by_applicant(
        trained.replacing(previous_application=previous_df.union(late_df))
        .ensemble()
        .score(applications_df)
    )
    assert (before[no_history_id], after.prev_app[no_history_id]) == (0.5, 1)


def test_calibration_matches_isotonic_regression_across_partitions(
    spark, as_if_large, tmp_path
):
    rng = np.random.default_rng(1)
    sample = pd.DataFrame({"blend": rng.normal(size=2_000).round(2)})
    sample["target"] = (rng.normal(size=2_000) < sample.blend).astype(int)
    train_df = spark.createDataFrame(sample).repartition(5)
    Calibration.fit(train_df, "blend", "target").save(spark, f"{tmp_path}/fitted")
    Calibration.fit(train_df.limit(0), "blend", "target").save(
        spark, f"{tmp_path}/empty"
    )

    grid_df = spark.range(-500, 500).selectExpr("id / 97 AS blend")
    actual = Calibration.load(spark, f"{tmp_path}/fitted").predict(grid_df).toPandas()
    assert np.allclose(
        actual.probability, predict_isotonic(actual.blend, sample.blend, sample.target)
    )
    assert (
        Calibration.load(spark, f"{tmp_path}/empty")
        .predict(grid_df)
        .where("probability IS NULL")
        .count()
        == 1_000
    )


def test_probabilities_are_calibrated_on_holdout_set(spark, small_dir):
    predictions = to_pandas_by_applicant(
        calibrated_default_probability(spark, small_dir, budget=NO_SEARCH)
    )
    holdout = predictions[predictions.population == "holdout"]
    labels = read_labels(small_dir)
    assert list(holdout.target) == list(labels[labels.index % 5 == 0])
    assert (
        predictions.target.isna().sum()
        == run_sql("FROM application_test", small_dir).num_rows
    )
    assert np.allclose(
        predictions.probability,
        predict_isotonic(predictions.blend, holdout.blend, holdout.target),
    )
    assert holdout.probability.mean() == pytest.approx(holdout.target.mean())
