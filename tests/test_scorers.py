"""Test each scorer in isolation: applicant coverage, fallback scores for missing history and saved artifacts."""

import numpy as np
import pytest

from riskloom.features import sql
from riskloom.plans import single_scorers
from riskloom.plans.evaluation import forest_feature_importance, forest_search_report
from riskloom.scoring.application import ApplicationScorer
from riskloom.scoring.ensemble import FOREST_SCORERS, STANDARD_SCORERS
from riskloom.scoring.history import BureauScorer
from riskloom.scoring.refusal import RefusalScorer
from riskloom.sources.schemas import SchemaError
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    read_labels,
    roc_auc,
    rows_of,
    run_sql,
)

UNKNOWN_ID = 4


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (single_scorers.bureau_score, sql.BUREAU_FEATURES),
        (single_scorers.card_score, sql.CARD_FEATURES),
        (single_scorers.pos_score, sql.POS_FEATURES),
        (single_scorers.installment_score, sql.INSTALLMENT_FEATURES),
    ],
    ids=["bureau", "card", "pos", "installment"],
)
def test_history_scorer_scores_applicants_with_history(spark, small_dir, job, features):
    actual = job(spark, small_dir).toArrow()
    expected_sql = f"""SELECT population, sk_id_curr, sk_id_curr IN (SELECT sk_id_curr FROM ({features})) AS has_history
                   FROM {sql.APPLICANTS}"""
    assert_same_rows(actual.drop_columns("score"), run_sql(expected_sql, small_dir))

    scores = to_pandas_by_applicant(actual).join(read_labels(small_dir))
    assert (
        scores.score.between(0, 1).all()
        and (scores.score[~scores.has_history] == 0.5).all()
    )
    train_scores = scores[scores.has_history].dropna()
    assert roc_auc(train_scores.target, train_scores.score) > 0.65


def test_application_scorer_outputs_three_scores(spark, small_dir):
    scores = to_pandas_by_applicant(single_scorers.application_score(spark, small_dir))
    labels = read_labels(small_dir)
    assert len(scores) == run_sql(f"FROM {sql.APPLICANTS}", small_dir).num_rows
    for output in ("doc", "realty", "app"):
        assert scores[output].between(0, 1).all()
        assert roc_auc(labels, scores[output][labels.index]) > 0.65


def test_refusal_score_estimates_previous_application_refusal_rate(spark, small_dir):
    scores = to_pandas_by_applicant(
        single_scorers.previous_application_score(spark, small_dir)
    )
    expected_sql = f"""SELECT sk_id_curr, count(*) AS earlier, avg(coalesce(refused, 0)) AS share
                FROM ({sql.PREVIOUS_APPLICATION_FEATURES}) GROUP BY 1"""
    scores = scores.join(to_pandas_by_applicant(run_sql(expected_sql, small_dir)))

    assert (scores.earlier_count == scores.earlier.fillna(0)).all()
    assert (scores.score[scores.earlier_count == 0] == 0.5).all()
    refusal_counts = scores.score * scores.earlier_count
    assert np.allclose(refusal_counts, np.rint(refusal_counts))
    assert (scores.score - scores.share).abs().mean() < 0.06


def test_refusal_scorer_persists_mse(trained):
    assert 0 < trained.models.load(RefusalScorer).mse < 0.05


@pytest.mark.parametrize("kind", STANDARD_SCORERS)
def test_score_is_independent_of_other_applicants_in_batch(trained, kind):
    scorer = trained.models.load(kind)
    applications_df = trained.applications("actual")
    all_scores = rows_of(
        scorer.score(applications_df).select("sk_id_curr", *kind.outputs)
    )
    ids = [row[0] for row in all_scores[:6]]
    assert (
        rows_of(scorer.score_ids([*ids, *map(str, ids)], applications_df))
        == all_scores[:6]
    )
    assert scorer.score_ids([], applications_df).count() == 0
    assert rows_of(trained.score_ids(kind)) == all_scores


def test_unknown_id_gets_neutral_history_score_and_no_application_score(trained):
    assert rows_of(trained.models.load(BureauScorer).score_ids([UNKNOWN_ID])) == [
        (UNKNOWN_ID, 0.5)
    ]
    assert (
        trained.models.load(ApplicationScorer)
        .score_ids([UNKNOWN_ID], trained.applications("train"))
        .count()
        == 0
    )


def test_training_rejects_duplicate_applications(trained, tmp_path):
    train_df = trained.inputs["application_train"]
    inputs_with_duplicate = trained.inputs.replacing(
        application_train=train_df.union(train_df.limit(1))
    )
    with pytest.raises(SchemaError):
        ApplicationScorer.train(inputs_with_duplicate, str(tmp_path), trained.budget)


def test_search_report_covers_every_forest(spark, small_dir, trained):
    reports = {
        row.scorer: row
        for row in forest_search_report(
            spark, small_dir, trained.models.folder
        ).collect()
    }
    search_ranges = {
        output: values
        for scorer in FOREST_SCORERS
        for output, values in scorer.split_features.items()
    }
    assert list(reports) == ["doc", "realty", "app", "bureau", "ccb", "pcb", "ins_pmt"]
    assert (
        reports["ccb"].training_rows
        < reports["app"].training_rows
        == len(read_labels(small_dir))
    )
    for output, report in reports.items():
        assert report.folds == len(report.trees) == len(report.cv_mse) == 2
        assert all(count in search_ranges[output] for count in report.split_features)
        assert report.best_setting == np.argmin(report.cv_mse)


def test_importances_cover_every_feature(spark, small_dir, trained):
    importances = forest_feature_importance(
        spark, small_dir, trained.models.folder
    ).toPandas()
    features = [
        *sql.FORM_FEATURES,
        *(name for names in sql.HISTORY_FEATURE_NAMES.values() for name in names),
    ]
    assert sorted(importances.feature) == sorted(features) and len(importances) == 143
    assert (importances.importance >= 0).all() and np.allclose(
        importances.groupby("scorer").importance.sum(), 1
    )
