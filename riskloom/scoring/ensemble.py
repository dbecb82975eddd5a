"""Stacked ensemble: base scorers and a second-level model (the blender) that combines their scores."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.literals import number, quoted
from riskloom.models.kernel import KernelRegression
from riskloom.models.search import FULL_SEARCH, SearchBudget, tune_forest
from riskloom.models.trees import Forest, fit_tree
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import build_id_filter, sort_merge_join
from riskloom.scoring.application import ApplicationScorer
from riskloom.scoring.forest_scorer import ForestScorer
from riskloom.scoring.history import (
    BureauScorer,
    CardScorer,
    InstallmentScorer,
    PosScorer,
)
from riskloom.scoring.matrix import fill_default_scores, write_matrix
from riskloom.scoring.model_store import ModelStore, get_scorer_version
from riskloom.scoring.refusal import RefusalScorer
from riskloom.scoring.scorer import Scorer
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.files import read_json, write_json
from riskloom.storage.workspace import checkpointed

log = logging.getLogger(__name__)

STANDARD_SCORERS = (
    ApplicationScorer,
    BureauScorer,
    CardScorer,
    PosScorer,
    RefusalScorer,
    InstallmentScorer,
)
FOREST_SCORERS = tuple(
    scorer_cls
    for scorer_cls in STANDARD_SCORERS
    if issubclass(scorer_cls, ForestScorer)
)
BLEND_METHODS = ("kernel", "tree", "forest")
BLEND_SPLIT_FEATURES = range(5, 8)

Blender = KernelRegression | Forest


def get_default_scores(scorers: Sequence[Scorer | type[Scorer]]) -> dict[str, float]:
    """Return the default value of each score column, in scorer order."""
    return {output: scorer.default for scorer in scorers for output in scorer.outputs}


def predict_all(
    applicants_df: DataFrame,
    scorers: Sequence[Scorer],
    keep_cols: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Return ``keep_cols`` and every raw score, null where missing. The label is dropped first to prevent leakage."""
    form_scorers = [scorer for scorer in scorers if scorer.reads_form]
    scored_df = applicants_df.drop(LABEL)
    for scorer in form_scorers:
        scored_df = scorer.predict(scored_df)
    scored_df = scored_df.select(*keep_cols, *get_default_scores(form_scorers))
    # Join saved features first: they share the same bucketing, so the applicants are shuffled only once for all of them.
    for scorer in sorted(scorers, key=lambda scorer: scorer.follows_inputs):
        if not scorer.reads_form:
            scored_df = scorer.predict(scored_df)
    return scored_df.select(*keep_cols, *get_default_scores(scorers))


def score_matrix(
    applicants_df: DataFrame,
    scorers: Sequence[Scorer],
    keep_cols: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Return ``keep_cols``, which must include the applicant ID, and every score, with nulls filled by defaults."""
    return fill_default_scores(
        predict_all(applicants_df, scorers, keep_cols), get_default_scores(scorers)
    )


def join_labels(matrix_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join scores to labels on applicant ID. Raise if there are no labels or the join changes the row count."""
    joined_df = checkpointed(sort_merge_join(labels_df, matrix_df, APPLICANT_ID))
    label_count, joined_count = run_concurrently(
        labels_df.sparkSession, labels_df.count, joined_df.count
    )
    log.info(
        "training applicants: %d before pairing with their scores, %d after",
        label_count,
        joined_count,
    )
    if label_count == 0:
        raise ValueError("there is no training applicant to fit a blender on")
    if label_count != joined_count:
        raise ValueError(
            f"{label_count} labels were paired with {joined_count} rows of scores"
        )
    return joined_df


def build_labelled_matrix(
    scores_df: DataFrame, labels_df: DataFrame, defaults: Mapping[str, float], path: str
) -> DataFrame:
    """Checkpoint the scores with their labels and write the matrix to ``path``. Missing scores stay null in the result."""
    labelled_df = join_labels(scores_df, labels_df)
    write_matrix(labelled_df, defaults, path)
    return labelled_df


def build_training_matrix(
    inputs: Inputs, scorers: Sequence[Scorer], path: str
) -> DataFrame:
    """Score the training applicants and pass the result to :func:`build_labelled_matrix`.

    The scores are in-sample, so a blender fitted on them is optimistic; evaluate it on a holdout set.
    """
    scores_df = predict_all(inputs["application_train"], scorers)
    return build_labelled_matrix(
        scores_df, inputs.labels(), get_default_scores(scorers), path
    )


def usual_scores(
    scores_df: DataFrame, defaults: Mapping[str, float]
) -> dict[str, float]:
    """Return each score's mean over non-null rows, since including defaults would make a rare history look risky."""
    mean_exprs = {
        name: f"coalesce(avg({quoted(name)}), {number(default)})"
        for name, default in defaults.items()
    }
    return aggregate(scores_df, [], **mean_exprs).first().asDict()


def blender_name(method: str, scorers: Sequence[Scorer | type[Scorer]]) -> str:
    """Return the blender's model name. It is unique per set of scorers, so experiments don't replace other blenders."""
    scorer_names = sorted(scorer.name for scorer in scorers)
    if scorer_names == sorted(scorer_cls.name for scorer_cls in STANDARD_SCORERS):
        return f"{method}_blender"
    return "-".join([f"{method}_blender", *scorer_names])


def fit_blender(
    matrix_df: DataFrame, score_cols: Sequence[str], method: str, budget: SearchBudget
) -> Blender:
    """Regress the label on the scores using Gaussian kernel regression, a single tree or a tuned forest."""
    if method == "kernel":
        return KernelRegression.fit(matrix_df, score_cols)
    if method == "tree":
        return fit_tree(matrix_df, score_cols, budget.depth)
    if method == "forest":
        return tune_forest(matrix_df, score_cols, BLEND_SPLIT_FEATURES, budget)[0]
    raise ValueError(
        f"unknown blend method {method!r}; choose one of {', '.join(BLEND_METHODS)}"
    )


@dataclass(frozen=True)
class Ensemble:
    """A set of scorers and the blender fitted on their scores.

    A saved blender pins the versions of its scorers, so retraining a scorer does not affect final
    scores until the blender is refitted. ``usual_scores`` holds the mean scores of the training applicants.
    """

    scorers: Sequence[Scorer]
    blender: Blender
    usual_scores: dict[str, float]

    @classmethod
    def fit(
        cls,
        store: ModelStore,
        scorers: Sequence[Scorer],
        scores_df: DataFrame,
        method: str = "kernel",
        budget: SearchBudget = FULL_SEARCH,
    ) -> "Ensemble":
        """Fit and save a blender. ``scores_df`` holds the labels and raw scores, null where missing."""
        defaults = get_default_scores(scorers)
        blender, mean_scores = run_concurrently(
            store.spark,
            lambda: fit_blender(
                fill_default_scores(scores_df, defaults), list(defaults), method, budget
            ),
            lambda: usual_scores(scores_df, defaults),
        )
        with store.saving(blender_name(method, scorers)) as model_dir:
            blender.save(store.spark, model_dir)
            versions = {scorer.name: get_scorer_version(scorer) for scorer in scorers}
            write_json(
                store.spark,
                f"{model_dir}/ensemble.json",
                {"versions": versions, "usual_scores": mean_scores},
            )
        return cls(scorers, blender, mean_scores)

    @classmethod
    def load(
        cls,
        store: ModelStore,
        method: str = "kernel",
        kinds: Sequence[type[Scorer]] = STANDARD_SCORERS,
    ) -> "Ensemble":
        """Load the saved blender and the scorer versions it was fitted on. Raise if any of them is missing."""
        model_dir = store.locate(blender_name(method, kinds))
        metadata = read_json(store.spark, f"{model_dir}/ensemble.json")
        scorers = map_concurrently(
            store.spark,
            lambda scorer_cls: store.load(
                scorer_cls, metadata["versions"][scorer_cls.name]
            ),
            kinds,
        )
        blender = (KernelRegression if method == "kernel" else Forest).load(
            store.spark, model_dir
        )
        return cls(scorers, blender, metadata["usual_scores"])

    def with_scorers(self, scorers: Iterable[Scorer]) -> "Ensemble":
        """Return a copy that uses the same blender with the given variants of its scorers."""
        return replace(self, scorers=list(scorers))

    def refreshed(self, inputs: Inputs) -> "Ensemble":
        """Return a copy with all history features recomputed from ``inputs``."""
        return self.with_scorers(
            map_concurrently(
                inputs.spark, lambda scorer: scorer.refreshed(inputs), self.scorers
            )
        )

    def narrowed_to(self, ids: DataFrame) -> "Ensemble":
        """Return a copy filtered to the given distinct applicant IDs, which makes small batches cheaper to score."""
        id_filter = build_id_filter(ids)
        return self.with_scorers(
            scorer.narrowed_to(id_filter) for scorer in self.scorers
        )

    def score(
        self, applications_df: DataFrame, keep_cols: Sequence[str] = (APPLICANT_ID,)
    ) -> DataFrame:
        """Return the :func:`score_matrix` with an unscaled ``blend`` column. Rows are scored independently."""
        return self.blender.predict(
            score_matrix(applications_df, self.scorers, keep_cols), "blend"
        )
