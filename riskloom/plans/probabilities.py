"""Calibrated default probabilities that are comparable across batches."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.calibration import Calibration
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import with_columns, union_tagged
from riskloom.operators.joins import sort_merge_join
from riskloom.plans.evaluation import with_holdout
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import blender_name
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.workspace import checkpointed

CALIBRATION_MODEL_NAME = "calibration"


def _get_blender_version(run: Run) -> str:
    return run.models.current(blender_name("kernel", run.scorers))["version"]


def calibrate(run: Run) -> DataFrame:
    """Fit and save a calibration for the saved blender on the run's labelled test table, and return the scored rows."""
    holdout_df = run.applications("test")
    blended_df = run.ensemble().score(holdout_df).select(APPLICANT_ID, "blend")
    labelled_df = checkpointed(
        sort_merge_join(
            holdout_df.select(APPLICANT_ID, LABEL), blended_df, APPLICANT_ID
        )
    )
    with run.models.saving(
        CALIBRATION_MODEL_NAME, {"blender": _get_blender_version(run)}
    ) as model_path:
        Calibration.fit(labelled_df, "blend", LABEL).save(run.inputs.spark, model_path)
    return labelled_df


def load_calibration(run: Run) -> Calibration:
    """Load the saved calibration, raising ``ValueError`` if the blender has since been refitted."""
    if run.models.current(CALIBRATION_MODEL_NAME)["blender"] != _get_blender_version(
        run
    ):
        raise ValueError("the saved calibration belongs to an earlier blender")
    return Calibration.load(run.inputs.spark, run.models.locate(CALIBRATION_MODEL_NAME))


def calibrated_default_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Convert blended scores to default probabilities using a calibration fitted on a holdout set.

    The scorers and blender are trained without the holdout set and saved with the calibration under ``calibrated``.
    """
    run = Run.at(
        spark,
        data_dir,
        output_dir=output_dir and f"{output_dir}/calibrated",
        budget=budget,
    )
    run.inputs.require_unique("application_test")
    holdout_run = with_holdout(run)
    holdout_run.fit_ensemble(scorers=holdout_run.update_scorers())
    holdout_df = calibrate(holdout_run)

    test_df = with_columns(
        run.ensemble().score(run.applications("actual")), target="int(NULL)"
    ).select(holdout_df.columns)
    return load_calibration(run).predict(
        union_tagged("population", {"holdout": holdout_df, "test": test_df})
    )
