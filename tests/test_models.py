"""Test models against exact reference solutions and check their invariants."""

import numpy as np
import pandas as pd
import pytest

from riskloom.features.sql import (
    APPLICATION_FEATURES,
    APPLICATION_SCORING_FEATURES,
    PREVIOUS_APPLICATION_FEATURES,
)
from riskloom.models import logistic, search
from riskloom.models.kernel import C, GAMMA, KernelRegression
from riskloom.models.logistic import Logistic, ConvergenceError
from riskloom.models.search import (
    FULL_SEARCH,
    NO_SEARCH,
    SEED_STRIDE,
    SearchBudget,
    held_out_errors,
    tree_count_increments,
    out_of_fold_predictions,
    tune_forest,
)
from riskloom.models.trees import (
    FOREST_SEED,
    Forest,
    ForestSetting,
    fit_tree,
    compute_feature_contributions,
    build_tree_examples,
    tree_features_expr,
)
from riskloom.plans.classifiers import (
    default_classifier,
    refusal_classifier,
    refusal_weights_without_reason,
)
from riskloom.storage.workspace import checkpointed
from tests.comparing import assert_same_rows, to_pandas_by_applicant, rows_of, run_sql

FEATURE_COLUMNS = [f"x{i}" for i in range(8)]


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    """Generate features between 0 and 1, with a label that depends only on the first two."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.random((600, 8)) ** 2, columns=FEATURE_COLUMNS)
    pdf["target"] = (rng.random(600) < np.maximum(pdf.x0, pdf.x1 / 2)).astype("int32")
    return pdf.assign(flat=1.0).rename_axis("sk_id_curr")


@pytest.fixture(scope="module")
def labelled(spark, sample):
    return checkpointed(spark.createDataFrame(sample.reset_index()))


def log_loss(features, labels, weights, intercept):
    log_odds = features @ weights + intercept
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + weights @ weights / 2


def fit_exact_logistic(features, labels):
    """Return the weights and intercept that minimise :func:`log_loss`, using Newton's method with step halving."""
    scale = np.append(np.abs(features).max(axis=0) + 1, 1)
    design = np.column_stack([features, np.ones(len(features))]) / scale
    penalty = np.append(scale[:-1] ** -2, 0)

    def objective(params):
        return log_loss(features, labels, (params / scale)[:-1], params[-1])

    params = np.zeros(len(scale))
    for _ in range(60):
        probabilities = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty * params
        )
        params = min(
            (params - step / 2**halvings for halvings in range(12)), key=objective
        )
    return (params / scale)[:-1], params[-1]


def gaussian_kernel(points):
    return np.exp(-GAMMA * ((points[:, None] - points[None]) ** 2).sum(axis=2))


def fit_exact_kernel_ridge(kernel, labels):
    """Fit ridge regression with an intercept on the full kernel matrix and return the fitted values."""
    num_rows = len(labels)
    system = np.block(
        [
            [kernel + np.eye(num_rows) / (2 * C), np.ones((num_rows, 1))],
            [np.ones((1, num_rows)), 0],
        ]
    )
    *weights, intercept = np.linalg.solve(system, [*labels, 0])
    return kernel @ weights + intercept


def test_kernel_regression_matches_exact_fit_for_truncated_kernel(
    spark, sample, labelled, tmp_path
):
    points = sample[FEATURE_COLUMNS].to_numpy() - 0.5
    envelope = np.exp(-GAMMA * (points**2).sum(axis=1))
    inner = 2 * GAMMA * points @ points.T
    truncated_kernel = np.outer(envelope, envelope) * (
        1 + inner + inner**2 / 2 + inner**3 / 6
    )
    assert np.abs(truncated_kernel - gaussian_kernel(points)).max() < 0.001

    KernelRegression.fit(labelled, FEATURE_COLUMNS).save(spark, str(tmp_path))
    predictions = to_pandas_by_applicant(
        KernelRegression.load(spark, str(tmp_path)).predict(labelled, "blend")
    )
    assert list(predictions.columns) == [*sample.columns, "blend"]
    assert (
        np.abs(
            predictions.blend - fit_exact_kernel_ridge(truncated_kernel, sample.target)
        ).max()
        < 1e-7
    )


def test_higher_degree_expansion_approximates_exact_kernel_regression(sample, labelled):
    expected = fit_exact_kernel_ridge(
        gaussian_kernel(sample[FEATURE_COLUMNS].to_numpy()), sample.target
    )
    predictions = to_pandas_by_applicant(
        KernelRegression.fit(labelled, FEATURE_COLUMNS, degree=4).predict(
            labelled, "blend"
        )
    )
    assert np.abs(predictions.blend - expected).mean() < 0.001


@pytest.mark.parametrize(
    ("columns", "condition"), [(["flat"], "true"), (FEATURE_COLUMNS, "target = 1")]
)
def test_kernel_regression_predicts_mean_for_constant_features_or_labels(
    labelled, columns, condition
):
    df = labelled.where(condition)
    predictions = to_pandas_by_applicant(
        KernelRegression.fit(df, columns).predict(df, "blend")
    )
    assert np.allclose(predictions.blend, predictions.target.mean())


@pytest.fixture(params=["tiny_dir", "small_dir", "odd_dir"])
def data_dir(request):
    """Return each dataset path. Fits converge slowest with about as many features as rows (near-separable labels)."""
    return request.getfixturevalue(request.param)


def test_default_probabilities_match_exact_logistic_fit(spark, data_dir):
    train = to_pandas_by_applicant(run_sql(APPLICATION_FEATURES, data_dir)).fillna(0)
    test = to_pandas_by_applicant(
        run_sql(APPLICATION_SCORING_FEATURES, data_dir)
    ).fillna(0)
    labels = train.pop("target")
    weights, intercept = fit_exact_logistic(train.to_numpy(float), labels.to_numpy())
    # An ID can appear in both tables, so align rows on population as well.
    expected = np.exp(
        -np.logaddexp(
            0, -(pd.concat({"train": train, "test": test}) @ weights + intercept)
        )
    )

    actual = (
        default_classifier(spark, data_dir)
        .toPandas()
        .set_index(["population", "sk_id_curr"])
        .probability
    )
    assert len(actual) == len(expected)
    assert (
        np.abs(actual[expected.index].to_numpy() - expected.to_numpy()).mean() < 0.001
    )
    assert actual["train"].mean() == pytest.approx(labels.mean(), abs=0.001)


def test_refusal_weights_minimise_log_loss(spark, data_dir):
    pdf = (
        run_sql(
            f"FROM ({PREVIOUS_APPLICATION_FEATURES}) WHERE refused IS NOT NULL",
            data_dir,
        )
        .to_pandas()
        .fillna(0)
    )
    weights = dict(refusal_weights_without_reason(spark, data_dir).collect())
    intercept = weights.pop("intercept")
    assert len(weights) == 26 and "code_reject_reason" not in weights

    features = pdf[list(weights)].to_numpy(float)
    labels = pdf.refused.to_numpy()
    min_loss = log_loss(features, labels, *fit_exact_logistic(features, labels))
    assert log_loss(
        features, labels, np.array(list(weights.values())), intercept
    ) == pytest.approx(min_loss, rel=0.001)


def test_refusals_are_predicted_once_per_application(spark, small_dir):
    predictions = refusal_classifier(spark, small_dir).toArrow()
    expected_sql = f"SELECT DISTINCT sk_id_prev, sk_id_curr, refused FROM ({PREVIOUS_APPLICATION_FEATURES})"
    expected = run_sql(expected_sql, small_dir)
    assert_same_rows(predictions.select(expected.column_names), expected)

    pdf = predictions.to_pandas()
    assert (pdf.predicted == (pdf.probability > 0.5)).all()
    assert (pdf.dropna().predicted != pdf.dropna().refused).mean() < 0.05


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_gives_constant_classifier(labelled, label):
    model = Logistic.fit(labelled.where(f"target = {label}"), FEATURE_COLUMNS, "target")
    assert not model.weights
    assert rows_of(model.predict(labelled).select("predicted").distinct()) == [(label,)]


def test_logistic_fit_raises_when_not_converged(labelled, monkeypatch):
    monkeypatch.setattr("riskloom.models.logistic.MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        Logistic.fit(labelled, FEATURE_COLUMNS, "target")


def test_warm_start_halves_passes_and_converges_to_same_loss(
    spark, large_dir, monkeypatch
):
    original_expansion = logistic._DistributedLoss.expansion
    pass_counts = []

    def counting_expansion(loss, params):
        pass_counts[-1] += 1
        return original_expansion(loss, params)

    monkeypatch.setattr(logistic._DistributedLoss, "expansion", counting_expansion)
    train_table = run_sql(
        f"FROM ({PREVIOUS_APPLICATION_FEATURES}) WHERE refused IS NOT NULL", large_dir
    )
    pdf = train_table.to_pandas().fillna(0)
    losses = []
    features = pdf.drop(columns=["sk_id_prev", "sk_id_curr", "refused"])
    for sample_size in (0, logistic.WARM_START_ROWS):
        pass_counts.append(0)
        model = Logistic.fit(
            spark.createDataFrame(train_table),
            list(features),
            "refused",
            warm_start_rows=sample_size,
        )
        weights = np.array([*model.weights.values()])
        losses.append(
            log_loss(features.to_numpy(float), pdf.refused, weights, model.intercept)
        )
    assert 2 * pass_counts[1] <= pass_counts[0] and losses[1] == pytest.approx(
        losses[0], rel=1e-7
    )


def test_resumed_search_fits_only_remaining_folds(labelled, tmp_path, monkeypatch):
    budget = SearchBudget(settings=2, folds=3, trees=range(2, 5), depth=2)
    calls = []

    def run_search(df):
        return tune_forest(df, FEATURE_COLUMNS, range(1, 4), budget, str(tmp_path))[1]

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return held_out_errors(*args)

    expected = tune_forest(labelled, FEATURE_COLUMNS, range(1, 4), budget)[1]
    monkeypatch.setattr(search, "held_out_errors", fail_on_third_call)
    with pytest.raises(InterruptedError):
        run_search(labelled)
    assert run_search(labelled.repartition(3)) == expected and len(calls) == 4
    run_search(labelled.withColumn("target", 1 - labelled.target))
    assert len(calls) == 7


def test_full_search_samples_twenty_settings_within_bounds():
    settings = FULL_SEARCH.draw(range(10, 15))
    assert (
        settings == FULL_SEARCH.draw(range(10, 15))
        and len(settings) == 20
        and FULL_SEARCH.folds == 10
    )
    assert all(
        1 <= setting.trees <= 199 and 10 <= setting.split_features <= 14
        for setting in settings
    )


def test_settings_differing_only_in_tree_count_reuse_trees(labelled):
    small = ForestSetting(2, 3, 4)
    large = ForestSetting(9, 3, 4)
    other = ForestSetting(5, 1, 4)
    assert tree_count_increments([large, other, small, large]) == {
        small: 2,
        other: 5,
        large: 7,
    }

    examples_df = build_tree_examples(labelled, FEATURE_COLUMNS)
    train_df = examples_df.where("sk_id_curr % 2 = 0")
    holdout_df = examples_df.where("sk_id_curr % 2 = 1")

    def get_residuals(setting, *seed):
        predictions = Forest.grow(
            train_df, FEATURE_COLUMNS, setting, *seed
        ).predict_examples(holdout_df, "score")
        return to_pandas_by_applicant(
            predictions.selectExpr("sk_id_curr", "target - score AS residual")
        ).residual

    combined = (
        2 * get_residuals(small)
        + 7 * get_residuals(ForestSetting(7, 3, 4), FOREST_SEED + 2 * SEED_STRIDE)
    ) / 9
    expected = [
        (residuals**2).mean()
        for residuals in (combined, get_residuals(other), get_residuals(small))
    ]
    assert held_out_errors(
        train_df, holdout_df, FEATURE_COLUMNS, [large, other, small]
    ) == pytest.approx(expected)


def test_search_refits_setting_with_lowest_cv_error(sample, labelled):
    budget = SearchBudget(settings=3, folds=3, trees=range(1, 12), depth=4)
    forest, report = tune_forest(
        labelled, [*FEATURE_COLUMNS, "flat"], range(1, 8), budget
    )
    assert (report.training_rows, report.folds, len(report.cv_mse)) == (600, 3, 3)
    assert report.best_setting == np.argmin(report.cv_mse)
    assert forest.model.getNumTrees == report.trees[report.best_setting]
    assert min(report.cv_mse) < sample.target.var()

    importances = forest.importances()
    assert max(importances, key=importances.get) == "x0" and importances["flat"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_forest_is_unaffected_by_row_order_and_save_load(spark, labelled, tmp_path):
    forest, _ = tune_forest(labelled, FEATURE_COLUMNS, range(3, 4), NO_SEARCH)
    shuffled_forest, _ = tune_forest(
        labelled.orderBy("x5").repartition(5), FEATURE_COLUMNS, range(3, 4), NO_SEARCH
    )
    shuffled_forest.save(spark, str(tmp_path))
    reloaded_forest = Forest.load(spark, str(tmp_path))
    assert rows_of(reloaded_forest.predict(labelled, "score")) == rows_of(
        forest.predict(labelled, "score")
    )


def test_multi_partition_forest_is_independent_of_shuffle_partitions(
    labelled, configure, monkeypatch
):
    monkeypatch.setattr("riskloom.models.training.MIN_VALUES_PER_TASK", 1_000)
    scores = []
    for num_partitions in (2, 5):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        scores.append(
            rows_of(
                tune_forest(labelled, FEATURE_COLUMNS, range(3, 4), NO_SEARCH)[
                    0
                ].predict(labelled, "score")
            )
        )
    assert scores[0] == scores[1]


def test_tree_features_clip_extreme_values_and_zero_non_finite_values(spark):
    df = spark.sql(
        "SELECT 1e300D AS high, -1e300D AS low, double('inf') AS endless, double('nan') AS unknown"
    )
    assert df.selectExpr(tree_features_expr(df.columns)).first()[0] == pytest.approx(
        [3.4e38, -3.4e38, 0, 0]
    )


def test_forest_trained_on_empty_input_predicts_null(spark, labelled, tmp_path):
    tune_forest(labelled.limit(0), FEATURE_COLUMNS, range(3, 4), NO_SEARCH)[0].save(
        spark, str(tmp_path)
    )
    assert (
        Forest.load(spark, str(tmp_path))
        .predict(labelled, "score")
        .where("score IS NULL")
        .count()
        == 600
    )


def test_decision_tree_predicts_mean_label_per_leaf(labelled):
    leaf_means = (
        to_pandas_by_applicant(
            fit_tree(labelled, FEATURE_COLUMNS, depth=4).predict(labelled, "score")
        )
        .groupby("score")
        .target.mean()
    )
    assert len(leaf_means) > 4 and np.allclose(leaf_means.index, leaf_means)


def test_feature_contributions_sum_to_prediction_minus_baseline(
    spark, labelled, tmp_path
):
    forest, _ = tune_forest(labelled, FEATURE_COLUMNS, range(5, 6), NO_SEARCH)
    forest.save(spark, str(tmp_path))
    contributions = to_pandas_by_applicant(
        compute_feature_contributions(forest, str(tmp_path), labelled)
    )
    baseline = (
        to_pandas_by_applicant(forest.predict(labelled, "score")).score
        - contributions.effect.groupby(level=0).sum()
    )
    assert np.allclose(baseline, baseline.iloc[0])
    assert (
        contributions.effect.abs().groupby(contributions.feature).sum().idxmax() == "x0"
    )


def test_out_of_fold_predictions_have_no_label_leakage(labelled):
    flipped_df = labelled.selectExpr(
        "sk_id_curr",
        *FEATURE_COLUMNS,
        "IF(sk_id_curr % 3 = 0, 1 - target, target) AS target",
    )
    before, after = (
        to_pandas_by_applicant(
            out_of_fold_predictions(
                df, FEATURE_COLUMNS, ForestSetting(5, 3, 4), "sk_id_curr % 3"
            )
        ).prediction
        for df in (labelled, flipped_df)
    )
    unchanged_by_fold = (before == after).groupby(before.index % 3).all()
    assert unchanged_by_fold.to_dict() == {0: True, 1: False, 2: False}
