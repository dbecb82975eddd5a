"""Tests for ensemble fitting, scoring, resuming interrupted runs, and replacing or adding scorers."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskloom.features.sql import APPLICANTS
from riskloom.models.search import NO_SEARCH
from riskloom.plans.blends import custom_scorer_blend, forest_blend, tree_blend
from riskloom.plans.evaluation import ensemble_score_labelled
from riskloom.plans.production import (
    default_risk_end_to_end,
    ensemble_fit,
    ensemble_replace_scorer,
    ensemble_score,
)
from riskloom.plans.run import Run
from riskloom.scoring.category_rate import OccupationScorer
from riskloom.scoring.ensemble import STANDARD_SCORERS, Ensemble
from riskloom.scoring.history import CardScorer, PosScorer
from riskloom.scoring.matrix import SCORES, audit_matrix, read_matrix, write_matrix
from riskloom.scoring.model_store import ModelStore
from riskloom.scoring.submission import read_submission, write_submission
from riskloom.sources.schemas import SchemaError
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    read_labels,
    roc_auc,
    rows_of,
    run_sql,
)
from tests.odd_tables import generate_edge_case_rows, write_tables


def read_csv_headers(directory) -> list[str]:
    return [
        path.read_text().partition("\n")[0] for path in Path(directory).glob("*.csv")
    ]


def test_score_matrix_distinguishes_imputed_defaults_from_equal_scores(spark, tmp_path):
    scores = spark.createDataFrame(
        [(1, None, 0.5), (2, 0.25, None), (3, float("nan"), float("inf"))],
        "sk_id_curr bigint, doc double, ccb double",
    )
    path = f"{tmp_path}/matrix"
    for _ in range(2):
        write_matrix(scores, {"doc": 0.0, "ccb": 0.5}, path)

    assert rows_of(read_matrix(spark, path, ["doc", "ccb"])) == [
        (1, 0, 0.5),
        (2, 0.25, 0.5),
        (3, 0, 0),
    ]
    assert rows_of(audit_matrix(spark, path, ["doc", "ccb"])) == [
        ("ccb", 3, 0, 1, 0, 0.5),
        ("doc", 3, 0, 1, 0, 0.25),
    ]
    with pytest.raises(SchemaError, match="realty"):
        audit_matrix(spark, path)


def test_audit_matrix_accepts_external_csv(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text(",DOC,CCB\n0,0.5,\n1,0.25,NaN\n")
    report = audit_matrix(spark, f"{tmp_path}/matrix.csv", ["doc", "ccb"])
    assert rows_of(report) == [
        ("ccb", 2, 1, None, None, None),
        ("doc", 2, 0, None, 0.25, 0.5),
    ]


def test_submission_is_single_file_only_when_requested(spark, tmp_path):
    blended = spark.range(5, numPartitions=3).selectExpr(
        "id AS sk_id_curr", "id - 2D AS blend"
    )
    for single_file, file_count in ((False, 3), (True, 1)):
        write_submission(blended, f"{tmp_path}/submission", single_file)
        assert (
            read_csv_headers(tmp_path / "submission")
            == ["SK_ID_CURR,TARGET"] * file_count
        )
        assert rows_of(read_submission(spark, f"{tmp_path}/submission")) == [
            (key, key / 4) for key in range(5)
        ]


def test_blender_is_fitted_on_saved_score_matrix(spark, small_dir, model_dir, tmp_path):
    fitted = ensemble_fit(spark, small_dir, model_dir, str(tmp_path))
    assert set(read_csv_headers(tmp_path / "score_matrix")) == {
        "SK_ID_CURR,DOC,REALTY,APP,BUREAU,CCB,PCB,PREV_APP,INS_PMT"
    }
    assert_same_rows(
        fitted.drop("target", "blend"), read_matrix(spark, f"{tmp_path}/score_matrix")
    )

    scores = to_pandas_by_applicant(fitted)
    assert scores.target.equals(read_labels(small_dir))
    assert roc_auc(scores.target, scores.blend) > 0.75
    assert ((scores.target - scores.blend) ** 2).mean() < scores.target.var(ddof=0)


def test_scoring_does_not_retrain_and_min_max_scales_per_batch(
    spark, small_dir, trained, tmp_path
):
    model_files = sorted(Path(trained.models.folder).rglob("*"))
    scores = to_pandas_by_applicant(
        ensemble_score(spark, small_dir, trained.models.folder, str(tmp_path))
    )
    assert sorted(Path(trained.models.folder).rglob("*")) == model_files
    assert np.allclose(
        scores.target, (scores.blend - scores.blend.min()) / np.ptp(scores.blend)
    )
    assert to_pandas_by_applicant(
        read_submission(spark, f"{tmp_path}/submission")
    ).target.equals(scores.target)

    subset_run = trained.replacing(
        application_test=trained.inputs["application_test"].where("sk_id_curr % 7 = 0")
    )
    subset = to_pandas_by_applicant(
        replace(subset_run, output_dir=str(tmp_path)).score().rows
    )
    assert subset.blend.equals(scores.blend[subset.index]) and (
        subset.preds.min(),
        subset.preds.max(),
    ) == (0, 1)


def test_train_mode_reports_mse(trained, tmp_path):
    result = replace(trained, output_dir=str(tmp_path)).score("train")
    scores = to_pandas_by_applicant(result.rows)
    assert result.mse == pytest.approx(((scores.target - scores.blend) ** 2).mean())
    assert set(read_csv_headers(tmp_path / "submission")) == {"SK_ID_CURR,PREDS,TARGET"}


def test_scoring_raises_on_unknown_mode_or_missing_labels_or_models(
    spark, small_dir, trained, model_dir
):
    with pytest.raises(ValueError, match="unknown mode"):
        trained.score("live")
    with pytest.raises(SchemaError, match="target"):
        trained.score("test")
    with pytest.raises(FileNotFoundError, match="kernel_blender"):
        ensemble_score(spark, small_dir, f"{model_dir}/elsewhere")

    Path(model_dir, "card").rename(Path(model_dir, "mislaid"))
    with pytest.raises(FileNotFoundError, match="card"):
        Run.at(spark, small_dir, model_dir).score()


def test_resumed_run_reuses_completed_scorers(spark, odd_dir, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    run_dirs = f"{tmp_path}/models", f"{tmp_path}/output"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PosScorer, "roll_up", interrupt)
        default_risk_end_to_end(spark, odd_dir, *run_dirs)
    store = ModelStore(spark, run_dirs[0])
    completed_paths = {
        scorer.name: store.locate(scorer.name)
        for scorer in STANDARD_SCORERS
        if store.has(scorer.name)
    }
    assert len(completed_paths) == 5

    submission = to_pandas_by_applicant(
        default_risk_end_to_end(spark, odd_dir, *run_dirs)
    )
    assert {name: store.locate(name) for name in completed_paths} == completed_paths
    assert submission.index.equals(
        to_pandas_by_applicant(run_sql("FROM application_test", odd_dir)).index
    )
    assert (
        submission.target.min(),
        submission.target.max(),
        submission.target.isna().sum(),
    ) == (0, 1, 0)


def test_scorers_are_retrained_only_when_inputs_or_budget_change(
    spark, small_dir, trained, model_dir
):
    run = Run.at(
        spark,
        small_dir,
        model_dir,
        budget=trained.budget,
        scorers=[CardScorer, PosScorer],
    )

    def update_and_flag_retrained(run: Run) -> list[bool]:
        before = run.load_scorers()
        return [
            old.folder != new.folder for old, new in zip(before, run.update_scorers())
        ]

    assert update_and_flag_retrained(run) == [False, False]
    corrected_run = run.replacing(
        pos_cash_balance=run.inputs["pos_cash_balance"].fillna(0, ["sk_dpd"])
    )
    assert update_and_flag_retrained(corrected_run) == [False, True]
    assert update_and_flag_retrained(replace(corrected_run, budget=NO_SEARCH)) == [
        True,
        True,
    ]


def test_invalid_inputs_fail_before_training(spark, tmp_path):
    tables = generate_edge_case_rows(seed=2)
    data_dir = write_tables(
        tmp_path / "data",
        **tables | {"application_test": tables["application_test"] * 2},
    )
    with pytest.raises(SchemaError, match="unique"):
        default_risk_end_to_end(spark, data_dir, f"{tmp_path}/models")
    with pytest.raises(ValueError, match="unknown mode"):
        default_risk_end_to_end(spark, data_dir, f"{tmp_path}/models", mode="live")
    assert not (tmp_path / "models").exists()


def test_applicants_are_scored_when_history_tables_are_empty(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in generate_edge_case_rows(seed=2).items()
        if name.startswith("application")
    }
    scores = to_pandas_by_applicant(
        ensemble_score(spark, write_tables(tmp_path, **tables), budget=NO_SEARCH)
    )
    assert len(scores) == len(tables["application_test"]) and np.isfinite(scores).all(
        axis=None
    )
    assert (scores[["bureau", "ccb", "pcb", "prev_app", "ins_pmt"]] == 0.5).all(
        axis=None
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_rows(seed=1)
    for application in tables["application_train"]:
        application["target"] ^= application["sk_id_curr"] % 5 == 0
    before, after = (
        to_pandas_by_applicant(ensemble_score_labelled(spark, data_dir))
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert (before.index % 5 == 0).all() and (before.target != after.target).all()
    assert np.allclose(
        before[["blend", "preds"]], after[["blend", "preds"]], rtol=0, atol=1e-9
    )
    assert np.allclose(before.mse, ((before.target - before.blend) ** 2).mean())


def test_retrained_scorer_takes_effect_only_after_blender_refit(
    spark, small_dir, model_dir
):
    run = Run.at(spark, small_dir, model_dir, budget=NO_SEARCH)
    retrained = run.train_scorer(CardScorer)
    assert retrained.folder not in [
        scorer.folder for scorer in Ensemble.load(run.models).scorers
    ]
    run.fit_ensemble()
    assert retrained.folder in [
        scorer.folder for scorer in Ensemble.load(run.models).scorers
    ]


def test_replacing_card_scorer_changes_only_card_score_and_blend(spark, small_dir):
    scores = to_pandas_by_applicant(
        ensemble_replace_scorer(spark, small_dir, budget=NO_SEARCH)
    )
    assert set(scores.groupby(level=0).size()) == {9}
    assert set(scores.score_name[scores.old_score != scores.new_score]) == {
        "ccb",
        "blend",
    }

    seen_ids = run_sql(
        "SELECT DISTINCT sk_id_curr FROM credit_card_balance WHERE received_at < '2024-01-01'",
        small_dir,
    )
    unseen = scores[
        (scores.score_name == "ccb")
        & ~scores.index.isin(to_pandas_by_applicant(seen_ids).index)
    ]
    assert (unseen.old_score == 0.5).all()


def test_tree_blend_predicts_mean_label_per_leaf(spark, small_dir, model_dir):
    scores = to_pandas_by_applicant(tree_blend(spark, small_dir, model_dir)).join(
        read_labels(small_dir)
    )
    leaf_means = scores.groupby("blend").target.mean()
    assert np.allclose(leaf_means.index, leaf_means)
    assert roc_auc(scores.dropna().target, scores.dropna().blend) > 0.70


def test_forest_blender_is_saved_for_scoring(spark, small_dir, model_dir):
    scores = to_pandas_by_applicant(forest_blend(spark, small_dir, model_dir)).join(
        read_labels(small_dir)
    )
    assert scores[[*SCORES, "blend"]].stack().between(0, 1).sum() == 9 * len(scores)
    assert roc_auc(scores.dropna().target, scores.dropna().blend) > 0.75

    rescored = to_pandas_by_applicant(
        Run.at(spark, small_dir, model_dir).score(method="forest").rows
    )
    assert rescored.blend.equals(scores.blend[scores.population == "test"])


def test_custom_scorer_is_saved_and_blended_with_standard_scorers(
    spark, small_dir, model_dir
):
    store = ModelStore(spark, model_dir)
    standard_paths = [store.locate(scorer.name) for scorer in STANDARD_SCORERS]
    blended = custom_scorer_blend(spark, small_dir, model_dir).toArrow()
    expected_sql = f"""
        SELECT population, sk_id_curr, coalesce(rate, 0.5) AS custom_score FROM {APPLICANTS}
        JOIN (FROM application_train UNION ALL BY NAME FROM application_test) USING (sk_id_curr)
        LEFT JOIN (SELECT occupation_type, avg(target) AS rate FROM application_train GROUP BY 1)
            USING (occupation_type)
    """
    assert_same_rows(blended.drop_columns("blend"), run_sql(expected_sql, small_dir))
    labels = read_labels(small_dir)
    assert roc_auc(labels, to_pandas_by_applicant(blended).blend[labels.index]) > 0.75

    ensemble = Ensemble.load(store, kinds=[*STANDARD_SCORERS, OccupationScorer])
    assert [scorer.folder for scorer in ensemble.scorers[:6]] == standard_paths
    assert ensemble.blender.columns == [*SCORES, "custom_score"]
    assert Ensemble.load(store).blender.columns == list(SCORES)
