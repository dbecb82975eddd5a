"""Read and write the submission: final scores min-max scaled per batch, as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import project
from riskloom.operators.scaling import min_max_scale
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import APPLICANT_ID, LABEL, TableSchema
from riskloom.storage.files import latest_version_path
from riskloom.storage.sinks import write_csv
from riskloom.storage.workspace import checkpointed

_UNLABELLED_SCHEMA = TableSchema(
    "submission", {APPLICANT_ID: "bigint", LABEL: "double"}
)
_LABELLED_SCHEMA = TableSchema(
    "submission", {APPLICANT_ID: "bigint", "preds": "double", LABEL: "int"}
)


def write_submission(
    blended_df: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Min-max scale ``blend`` to [0, 1] and overwrite the previous submission.

    Scaling is relative to this batch, so the score ranks applicants and is not a probability. Unlabelled
    output has SK_ID_CURR and the score as TARGET; labelled output has SK_ID_CURR, PREDS and TARGET.
    Returns the input rows with the scaled score as ``preds``.
    """
    scaled_df = min_max_scale(checkpointed(blended_df), "blend", "preds")
    if LABEL in blended_df.columns:
        write_csv(scaled_df.select(APPLICANT_ID, "preds", LABEL), path, single_file)
    else:
        write_csv(project(scaled_df, [APPLICANT_ID], target="preds"), path, single_file)
    return scaled_df


def read_submission(
    spark: SparkSession, path: str, labelled: bool = False
) -> DataFrame:
    """Read the latest submission using its declared schema."""
    return read_csv(
        spark,
        latest_version_path(spark, path),
        _LABELLED_SCHEMA if labelled else _UNLABELLED_SCHEMA,
    )
