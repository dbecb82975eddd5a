"""Run context (inputs, directories and search budget) and the training and scoring steps shared by all pipelines."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.models.search import FULL_SEARCH, SearchBudget
from riskloom.operators.frames import project
from riskloom.operators.joins import sort_merge_join
from riskloom.operators.metrics import squared_error
from riskloom.scoring.ensemble import (
    STANDARD_SCORERS,
    Ensemble,
    blender_name,
    get_default_scores,
    build_training_matrix,
)
from riskloom.scoring.matrix import fill_default_scores
from riskloom.scoring.model_store import AnyScorer, ModelStore
from riskloom.scoring.scorer import Scorer
from riskloom.scoring.submission import write_submission
from riskloom.sources.inputs import Inputs
from riskloom.sources.requests import MODE_POPULATIONS
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LABEL,
    SchemaError,
)
from riskloom.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredBatch:
    """Per-applicant scores, ``blend`` and scaled ``preds``. Labelled batches add ``target`` and the blend's ``mse``."""

    rows: DataFrame
    mse: float | None


@dataclass(frozen=True)
class Run:
    """A training and scoring run that reads ``inputs``, saves models to ``models`` and writes to ``output_dir``."""

    inputs: Inputs
    models: ModelStore
    output_dir: str
    budget: SearchBudget = FULL_SEARCH
    scorers: Sequence[type[Scorer]] = STANDARD_SCORERS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        output_dir: str | None = None,
        budget: SearchBudget = FULL_SEARCH,
        scorers: Sequence[type[Scorer]] = STANDARD_SCORERS,
    ) -> "Run":
        """Create a run. ``output_dir`` defaults to a new directory and ``model_dir`` to ``<output_dir>/models``."""
        run_dir = resolve_output_dir(spark, output_dir)
        return cls(
            Inputs(spark, data_dir),
            ModelStore(spark, model_dir or f"{run_dir}/models"),
            run_dir,
            budget,
            scorers,
        )

    @classmethod
    def for_scoring(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None,
        output_dir: str | None,
        budget: SearchBudget,
    ) -> "Run":
        """Create a scoring run. Without ``model_dir``, a trial ensemble is fitted first if none is saved yet.

        Models are never trained into an explicit ``model_dir``, so scoring fails if one is missing there.
        """
        run = cls.at(spark, data_dir, model_dir, output_dir, budget)
        if model_dir is None and not run.models.has(
            blender_name("kernel", run.scorers)
        ):
            run.fit_ensemble()
        return run

    @property
    def matrix_path(self) -> str:
        """Output path of the training score matrix."""
        return f"{self.output_dir}/score_matrix"

    @property
    def submission_path(self) -> str:
        """Output path of the final scores."""
        return f"{self.output_dir}/submission"

    def replacing(self, **tables: DataFrame) -> "Run":
        """Return a copy of this run with the given input tables overridden."""
        return replace(self, inputs=self.inputs.replacing(**tables))

    def _attached(self, scorer: AnyScorer) -> AnyScorer:
        return scorer.refreshed(self.inputs) if scorer.follows_inputs else scorer

    def train_scorer(self, scorer_cls: type[AnyScorer]) -> AnyScorer:
        """Train and save a scorer, replacing any saved scorer with the same name."""
        return self._attached(self.models.train(scorer_cls, self.inputs, self.budget))

    def load_scorer(self, scorer_cls: type[AnyScorer]) -> AnyScorer:
        """Load a saved scorer, raising an error if it is missing."""
        return self._attached(self.models.load(scorer_cls))

    def load_scorers(self) -> list[Scorer]:
        """Load all saved scorers, raising an error if any is missing."""
        return map_concurrently(self.inputs.spark, self.load_scorer, self.scorers)

    def train_scorers(self) -> list[Scorer]:
        """Train any missing scorers and load the rest, without checking whether they are stale."""

        def load_or_train(scorer_cls: type[Scorer]) -> Scorer:
            return (
                self.load_scorer(scorer_cls)
                if self.models.has(scorer_cls.name)
                else self.train_scorer(scorer_cls)
            )

        return map_concurrently(self.inputs.spark, load_or_train, self.scorers)

    def update_scorers(self) -> list[Scorer]:
        """Train any missing or stale scorers, and load those saved with the same training data and search budget."""

        def load_or_retrain(scorer_cls: type[Scorer]) -> Scorer:
            if self.models.is_up_to_date(scorer_cls, self.inputs, self.budget):
                return self.load_scorer(scorer_cls)
            if self.models.has(scorer_cls.name):
                log.warning(
                    "the saved %s scorer comes from other rows or another budget, and is replaced",
                    scorer_cls.name,
                )
            return self.train_scorer(scorer_cls)

        return map_concurrently(self.inputs.spark, load_or_retrain, self.scorers)

    def fit_ensemble(
        self, method: str = "kernel", scorers: Sequence[Scorer] = ()
    ) -> tuple[Ensemble, DataFrame]:
        """Write the score matrix, fit and save a blender, and return the ensemble and the labelled matrix.

        ``scorers`` defaults to the result of :meth:`train_scorers`.
        """
        scorers = scorers or self.train_scorers()
        matrix_df = build_training_matrix(self.inputs, scorers, self.matrix_path)
        ensemble = Ensemble.fit(self.models, scorers, matrix_df, method, self.budget)
        return ensemble, fill_default_scores(matrix_df, get_default_scores(scorers))

    def ensemble(self, method: str = "kernel") -> Ensemble:
        """Load the saved blender and the scorers it was fitted on, ready to score this run's inputs."""
        saved_ensemble = Ensemble.load(self.models, method, self.scorers)
        return saved_ensemble.with_scorers(map(self._attached, saved_ensemble.scorers))

    def score_ids(
        self,
        scorer_cls: type[Scorer],
        ids: Iterable[int | str] | None = None,
        mode: str = "actual",
    ) -> DataFrame:
        """Score ``ids`` with a saved scorer, or every applicant in the mode's application table if ``ids`` is None."""
        applications_df = (
            self.applications(mode) if scorer_cls.reads_form or ids is None else None
        )
        return self.load_scorer(scorer_cls).score_ids(ids, applications_df)

    def applications(self, mode: str) -> DataFrame:
        """Return the applications to score in the given mode.

        ``train`` uses the training table, ``test`` uses the test table and requires labels, and
        ``actual`` uses the test table with the label column dropped.
        """
        if mode not in MODE_POPULATIONS:
            raise ValueError(
                f"unknown mode {mode!r}; choose one of {', '.join(MODE_POPULATIONS)}"
            )
        applications_df = self.inputs[APPLICATION_TABLES[MODE_POPULATIONS[mode]]]
        if mode == "actual":
            return applications_df.drop(LABEL)
        if LABEL not in applications_df.columns:
            raise SchemaError(f"mode {mode} needs applications with the column {LABEL}")
        return applications_df

    def score(
        self, mode: str = "actual", method: str = "kernel", single_file: bool = False
    ) -> ScoredBatch:
        """Score a mode's applications with the saved models and write the submission. No models are trained."""
        applications_df = self.applications(mode)
        _, ensemble = run_concurrently(
            self.inputs.spark,
            lambda: self.inputs.require_unique(
                APPLICATION_TABLES[MODE_POPULATIONS[mode]]
            ),
            lambda: self.ensemble(method),
        )
        blended_df = ensemble.score(applications_df)
        if LABEL not in applications_df.columns:
            return ScoredBatch(
                write_submission(blended_df, self.submission_path, single_file),
                mse=None,
            )

        labels_df = project(applications_df, [APPLICANT_ID], target=f"int({LABEL})")
        scored_df = write_submission(
            sort_merge_join(blended_df, labels_df, APPLICANT_ID),
            self.submission_path,
            single_file,
        )
        mse = squared_error(scored_df, LABEL, "blend").first().mse
        log.info("mean squared error of the blend in mode %s: %s", mode, mse)
        return ScoredBatch(scored_df, mse)
