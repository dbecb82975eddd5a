"""Random forest hyperparameter tuning by random search with cross-validation (Bergstra and Bengio, 2012)."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from hashlib import sha256
from random import Random
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.checksums import checksum
from riskloom.models.training import FEATURES_COL, cached_for_training
from riskloom.models.trees import (
    FOREST_SEED,
    Forest,
    ForestSetting,
    build_tree_examples,
)
from riskloom.operators.frames import aggregate, with_columns, union_all
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.files import exists, read_json, write_json
from riskloom.storage.workspace import checkpointed

log = logging.getLogger(__name__)

# Limit concurrency because each running fit caches its own binned copy of the training data.
FOLDS_AT_ONCE = 2
FITS_AT_ONCE = 3

# MLlib adds the partition index to the seed, so independent forests need widely spaced seeds.
SEED_STRIDE = 2**32


@dataclass(frozen=True)
class SearchBudget:
    """Limits for the hyperparameter search. With a single setting, cross-validation is skipped."""

    settings: int = 20
    folds: int = 10
    trees: range = range(1, 200)
    depth: int = 8

    def __post_init__(self):
        if self.settings < 1 or self.folds < 2:
            raise ValueError("a search needs at least one setting and two folds")

    def draw(self, split_features: range) -> list[ForestSetting]:
        """Sample the candidate settings, using a fixed seed for reproducibility."""
        rng = Random(FOREST_SEED)
        return [
            ForestSetting(
                rng.choice(self.trees), rng.choice(split_features), self.depth
            )
            for _ in range(self.settings)
        ]


FULL_SEARCH = SearchBudget()
QUICK_SEARCH = SearchBudget(settings=2, folds=2, trees=range(10, 25), depth=5)
NO_SEARCH = replace(QUICK_SEARCH, settings=1)


@dataclass(frozen=True)
class SearchReport:
    """Search results: the candidate settings in sampling order, their errors, and the index of the best one."""

    training_rows: int
    folds: int
    trees: list[int]
    split_features: list[int]
    cv_mse: list[float]
    best_setting: int


def tree_count_increments(
    settings: Sequence[ForestSetting],
) -> dict[ForestSetting, int]:
    """Map each distinct setting to the number of trees it adds to the next smaller one with the same ``split_features``.

    Trees in a random forest are independent, so a larger forest can reuse the trees of a smaller one.
    Training only the increments saves about half the trees in a full search.
    """
    increments, tree_counts = {}, Counter()
    for setting in sorted(set(settings), key=astuple):
        increments[setting] = setting.trees - tree_counts[setting.split_features]
        tree_counts[setting.split_features] = setting.trees
    return increments


def held_out_errors(
    fitting: DataFrame,
    held_out: DataFrame,
    columns: Sequence[str],
    settings: Sequence[ForestSetting],
) -> list[float]:
    """Each setting's mean squared error on the held-out examples, all measured in one pass."""
    increments = tree_count_increments(settings)

    def fit_increment(setting: ForestSetting) -> Forest:
        seed = FOREST_SEED + SEED_STRIDE * (setting.trees - increments[setting])
        return Forest.grow(
            fitting, columns, replace(setting, trees=increments[setting]), seed
        )

    for i, forest in enumerate(
        map_concurrently(fitting.sparkSession, fit_increment, increments, FITS_AT_ONCE)
    ):
        held_out = forest.predict_examples(held_out, f"_mean_{i}")

    def build_mse_expr(setting: ForestSetting) -> str:
        weighted_predictions = (
            f"{num_trees} * _mean_{i}"
            for i, (sub_setting, num_trees) in enumerate(increments.items())
            if sub_setting.split_features == setting.split_features
            and sub_setting.trees <= setting.trees
        )
        return f"avg(pow({LABEL} - ({' + '.join(weighted_predictions)}) / {setting.trees}, 2))"

    return (
        aggregate(
            held_out, [], errors=f"array({', '.join(map(build_mse_expr, settings))})"
        )
        .first()
        .errors
    )


def _count_rows_per_fold(examples_df: DataFrame) -> dict[int, int]:
    return dict(sorted(examples_df.groupBy("fold").count().collect()))


def _split_by_fold(examples_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    return examples_df.where(f"fold != {fold}"), examples_df.where(f"fold = {fold}")


def _kept(
    spark: SparkSession, path: str, measure: Callable[[], list[float]]
) -> list[float]:
    """Load the errors checkpointed at ``path``, computing and saving them first if the file does not exist."""
    if not exists(spark, path):
        write_json(spark, path, measure())
    return read_json(spark, path)


def tune_forest(
    rows: DataFrame,
    columns: Sequence[str],
    split_features: range,
    budget: SearchBudget,
    checkpoint_dir: str | None = None,
) -> tuple[Forest, SearchReport]:
    """Select the setting with the lowest cross-validated MSE and refit it on all labeled rows.

    Folds are assigned by hashing the applicant ID. Each fit is a distributed job on the same cached data.
    Each completed fold's errors are saved in ``checkpoint_dir``, keyed by a digest of the data and settings. An
    interrupted search therefore resumes with the remaining folds, and a search on different data reuses nothing.
    """
    settings = budget.draw(split_features)
    folds_df = with_columns(
        build_tree_examples(rows, columns),
        fold=f"pmod(xxhash64({APPLICANT_ID}), {budget.folds})",
    )
    hashed_df = with_columns(
        folds_df, hashed=f"xxhash64({APPLICANT_ID}, {LABEL}, {FEATURES_COL})"
    )
    fold_stats = sorted(
        map(
            tuple,
            aggregate(
                hashed_df, ["fold"], size="count(*)", checksum=checksum("hashed")
            ).collect(),
        )
    )
    fold_sizes = {fold: size for fold, size, _ in fold_stats}
    digest = sha256(repr((fold_stats, settings)).encode()).hexdigest()
    row_count = sum(fold_sizes.values())
    folds = list(fold_sizes) if len(fold_sizes) > 1 and len(settings) > 1 else []
    if not row_count:
        log.warning(
            "no labelled applicant has the features %s, so nothing is learned from them",
            ", ".join(columns),
        )

    with cached_for_training(
        folds_df, APPLICANT_ID, row_count, len(columns)
    ) as examples_df:

        def evaluate_fold(fold: int) -> list[float]:
            compute_errors = partial(
                held_out_errors, *_split_by_fold(examples_df, fold), columns, settings
            )
            if checkpoint_dir is None:
                return compute_errors()
            return _kept(
                rows.sparkSession,
                f"{checkpoint_dir}/{digest}/fold-{fold}.json",
                compute_errors,
            )

        cv_mse = [
            fmean(errors)
            for errors in zip(
                *map_concurrently(
                    rows.sparkSession, evaluate_fold, folds, FOLDS_AT_ONCE
                )
            )
        ]
        best_idx = cv_mse.index(min(cv_mse)) if cv_mse else 0
        forest = (
            Forest.grow(examples_df, columns, settings[best_idx])
            if row_count
            else Forest(columns, None)
        )

    tree_counts = [s.trees for s in settings]
    split_feature_counts = [s.split_features for s in settings]
    return forest, SearchReport(
        row_count, len(folds), tree_counts, split_feature_counts, cv_mse, best_idx
    )


def out_of_fold_predictions(
    rows: DataFrame, columns: Sequence[str], setting: ForestSetting, fold: str
) -> DataFrame:
    """Return each labeled applicant's ``prediction`` from a forest trained on the other folds. ``fold`` is a SQL expression.

    With fewer than two folds, no model can be trained and the result is empty.
    """
    folds_df = with_columns(build_tree_examples(rows, columns), fold=fold)
    fold_sizes = _count_rows_per_fold(folds_df)
    if len(fold_sizes) < 2:
        return rows.limit(0).selectExpr(APPLICANT_ID, "0D AS prediction")

    with cached_for_training(
        folds_df, APPLICANT_ID, sum(fold_sizes.values()), len(columns)
    ) as examples_df:

        def predict_fold(fold_id: int) -> DataFrame:
            train_df, held_out_df = _split_by_fold(examples_df, fold_id)
            return Forest.grow(train_df, columns, setting).predict_examples(
                held_out_df, "prediction"
            )

        predictions_df = union_all(
            map_concurrently(
                rows.sparkSession,
                predict_fold,
                fold_sizes,
                FOLDS_AT_ONCE * FITS_AT_ONCE,
            )
        )
        return checkpointed(predictions_df.select(APPLICANT_ID, "prediction"))
