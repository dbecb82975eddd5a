"""Build, write, read and audit the score matrix: one row per applicant and one column per score, stored as CSV."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import number, quoted
from riskloom.functions.numbers import finite_or_zero
from riskloom.operators.frames import aggregate, with_columns, stack
from riskloom.operators.joins import sort_merge_join
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import APPLICANT_ID, TableSchema
from riskloom.storage.files import exists, latest_version_path, read_json
from riskloom.storage.sinks import write_csv

NEUTRAL_SCORE = 0.5
APPLICATION_SCORES = ("doc", "realty", "app")
HISTORY_SCORES = ("bureau", "ccb", "pcb", "prev_app", "ins_pmt")
SCORES = (*APPLICATION_SCORES, *HISTORY_SCORES)

# In the CSV, a filled default looks like a real score of the same value, so the counts go in a sidecar file.
# Spark ignores files whose names start with an underscore when it reads the directory.
_DEFAULT_COUNTS_FILE = "_defaulted_rows.json"


def join_scores(applicants_df: DataFrame, score_dfs: Iterable[DataFrame]) -> DataFrame:
    """Left join each score table to the applicants on applicant ID. Unmatched applicants get null scores."""
    return reduce(
        lambda acc, df: sort_merge_join(acc, df, APPLICANT_ID, "left"),
        score_dfs,
        applicants_df,
    )


def fill_default_scores(
    scores_df: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Fill null scores with their defaults, and replace NaN and infinite scores with 0."""
    fill_exprs = {
        name: f"IF({quoted(name)} IS NULL, {number(default)}, {finite_or_zero(quoted(name))})"
        for name, default in defaults.items()
    }
    return with_columns(scores_df, **fill_exprs)


def write_matrix(
    scores_df: DataFrame, defaults: Mapping[str, float], path: str
) -> None:
    """Fill defaults and write the matrix as CSV with a header, replacing the previous one. Scans ``scores_df`` twice."""
    raw_scores_df = scores_df.select(APPLICANT_ID, *defaults)
    null_counts = aggregate(
        raw_scores_df,
        [],
        **{name: f"count_if({quoted(name)} IS NULL)" for name in defaults},
    )
    write_csv(
        fill_default_scores(raw_scores_df, defaults),
        path,
        notes={_DEFAULT_COUNTS_FILE: null_counts.first().asDict()},
    )


def read_matrix(
    spark: SparkSession, path: str, score_cols: Sequence[str] = SCORES
) -> DataFrame:
    """Read a stored matrix with an explicit schema. Raise if a score column is missing."""
    column_types = {APPLICANT_ID: "bigint", **dict.fromkeys(score_cols, "double")}
    return read_csv(
        spark,
        latest_version_path(spark, path),
        TableSchema("score_matrix", column_types, optional=(APPLICANT_ID,)),
    )


def audit_matrix(
    spark: SparkSession, path: str, score_cols: Sequence[str] = SCORES
) -> DataFrame:
    """Profile each score in a stored matrix: row count, missing-value flag, default-filled row count, min and max.

    ``defaulted_rows`` is null if the matrix was not written by :func:`write_matrix`.
    """
    counts_path = f"{latest_version_path(spark, path)}/{_DEFAULT_COUNTS_FILE}"
    default_counts = read_json(spark, counts_path) if exists(spark, counts_path) else {}
    stat_exprs = {
        name: "named_struct('present', count({0}), 'low', min({0}), 'high', max({0}))".format(
            quoted(name)
        )
        for name in score_cols
    }
    unpivot_exprs = {
        name: {
            "row_count": "row_count",
            "has_missing": f"int({quoted(name)}.present < row_count)",
            "defaulted_rows": f"bigint({default_counts.get(name, 'NULL')})",
            "min_score": f"{quoted(name)}.low",
            "max_score": f"{quoted(name)}.high",
        }
        for name in score_cols
    }
    summary_df = aggregate(
        read_matrix(spark, path, score_cols), [], row_count="count(*)", **stat_exprs
    )
    return stack(summary_df, [], "score_name", unpivot_exprs)
