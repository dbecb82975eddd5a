"""Tests for request scoring and score explanations using saved models."""

import re

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.explanations import NO_HISTORY, score_explanations
from riskloom.plans.requests import score_requested_applicants
from riskloom.scoring.ensemble import Ensemble, score_matrix
from riskloom.scoring.matrix import APPLICATION_SCORES, HISTORY_SCORES, SCORES
from riskloom.scoring.model_store import ModelStore
from riskloom.scoring.refusal import RefusalScorer
from riskloom.sources.schemas import EXTERNAL_RATINGS
from tests.comparing import to_pandas_by_applicant, run_sql


@pytest.fixture(scope="module")
def ensemble(trained):
    return Ensemble.load(trained.models)


def test_request_scores_match_batch_scores(
    spark, small_dir, trained, ensemble, tmp_path
):
    requested_modes = {}
    rejected_counts = {"unknown_mode": 0, "not_an_id": 0}
    for request in run_sql(
        "SELECT DISTINCT * FROM score_requests", small_dir
    ).to_pylist():
        if request["score_type"] not in ("train", "test", "actual"):
            rejected_counts["unknown_mode"] += 1
            continue
        for entry in request["applicant_ids"]:
            if re.fullmatch(" *[0-9]{1,18} *", entry or ""):
                requested_modes[request["request_id"], int(entry)] = (
                    "train" if request["score_type"] == "train" else "actual"
                )
            else:
                rejected_counts["not_an_id"] += 1

    responses = score_requested_applicants(
        spark, small_dir, trained.models.folder, str(tmp_path)
    ).collect()
    assert sorted((row.request_id, row.sk_id_curr) for row in responses) == sorted(
        requested_modes
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/unanswerable_requests")
    assert dict(rejected_df.groupBy("reason").count().collect()) == rejected_counts

    scores_by_mode = {
        mode: to_pandas_by_applicant(ensemble.score(trained.applications(mode)))
        for mode in ("train", "actual")
    }
    ids_df = spark.createDataFrame(
        list({(key,) for _, key in requested_modes}), "sk_id_curr bigint"
    )
    history_scores = to_pandas_by_applicant(score_matrix(ids_df, ensemble.scorers[1:]))
    for row in responses:
        expected = scores_by_mode[requested_modes[row.request_id, row.sk_id_curr]]
        assert row.known == (row.sk_id_curr in expected.index)
        assert all(
            row[name] == (expected[name][row.sk_id_curr] if row.known else None)
            for name in APPLICATION_SCORES
        )
        assert all(
            row[name] == history_scores[name][row.sk_id_curr] for name in HISTORY_SCORES
        )


def test_baseline_score_includes_observed_half_and_excludes_missing_history(
    spark, trained, tmp_path
):
    scores_df = spark.createDataFrame(
        [(1, 1, 0.5), (2, 0, 0.0), (3, 0, 0.1), (4, 1, None)],
        "sk_id_curr bigint, target int, prev_app double",
    )
    fitted = Ensemble.fit(
        ModelStore(spark, str(tmp_path)),
        [trained.load_scorer(RefusalScorer)],
        scores_df,
    )
    assert fitted.usual_scores == {"prev_app": pytest.approx(0.2)}


def test_saved_baseline_is_mean_of_observed_refusal_rates(trained, ensemble):
    rates = to_pandas_by_applicant(
        trained.load_scorer(RefusalScorer).features.join(
            trained.inputs.labels(), "sk_id_curr"
        )
    )
    assert (rates.prev_app == 0.5).any() and ensemble.usual_scores[
        "prev_app"
    ] == pytest.approx(rates.prev_app.mean())


def test_reasons_are_ranked_by_lift_over_baseline(spark, small_dir, trained, ensemble):
    reasons = to_pandas_by_applicant(
        score_explanations(spark, small_dir, trained.models.folder)
    )
    scored = to_pandas_by_applicant(ensemble.score(trained.applications("actual")))
    assert reasons.blend.groupby(level=0).first().equals(scored.blend)

    def compute_lift(source: str) -> pd.Series:
        baseline = (
            scored.drop(columns="blend")
            .assign(**{source: ensemble.usual_scores[source]})
            .reset_index()
        )
        return (
            scored.blend
            - to_pandas_by_applicant(
                ensemble.blender.predict(spark.createDataFrame(baseline), "blend")
            ).blend
        )

    lifts = pd.DataFrame({source: compute_lift(source) for source in SCORES})
    for applicant_id, applicant_reasons in reasons.sort_values("reason_rank").groupby(
        level=0
    ):
        top_lifts = lifts.loc[applicant_id][lambda values: values > 0].nlargest(3)
        assert list(applicant_reasons.source.dropna()) == list(top_lifts.index)
        assert np.allclose(applicant_reasons.lift.dropna(), top_lifts)

    features = {"prev_app": trained.models.load(RefusalScorer).model.weights}
    for scorer in ensemble.scorers:
        features |= {
            output: forest.columns
            for output, forest in getattr(scorer, "forests", {}).items()
        }
    attributed = reasons.dropna()
    assert len(attributed) > 0.95 * reasons.source.count()
    assert all(
        row.feature in features[row.source]
        for row in attributed[attributed.feature != NO_HISTORY].itertuples()
    )
    assert (attributed.source_score[attributed.feature == NO_HISTORY] == 0.5).all()
    assert attributed.feature[attributed.source == "app"].mode()[0] in EXTERNAL_RATINGS
