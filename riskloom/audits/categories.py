"""Audits for categorical values that the status mappings or the category encoder do not cover."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import APPLICATION_CATEGORIES
from riskloom.features.statuses import ALL_STATUS_WEIGHTS, StatusWeights
from riskloom.operators.encoding import unpivot_categories, value_counts
from riskloom.operators.frames import aggregate, project, union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICATION_TABLES, RECEIVED_AT
from riskloom.storage.workspace import checkpointed


def _count_by_status(df: DataFrame, status: StatusWeights) -> DataFrame:
    counts_df = aggregate(
        df.where(f"{status.column} IS NOT NULL"), [status.column], row_count="count(*)"
    )
    return project(
        counts_df, [], value=status.column, weight=status.weight, row_count="row_count"
    )


def status_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every status value with its mapped weight to expose unmapped values."""
    tables = Inputs(spark, data_dir).tables(
        status.table for status in ALL_STATUS_WEIGHTS
    )
    return union_tagged(
        "table_name",
        {
            status.table: _count_by_status(tables[status.table], status)
            for status in ALL_STATUS_WEIGHTS
        },
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in new applications that the encoder did not see during training."""
    train_df, test_df = (
        Inputs(spark, data_dir).tables(APPLICATION_TABLES.values()).values()
    )
    train_counts_df = checkpointed(value_counts(train_df, APPLICATION_CATEGORIES))
    test_counts_df = aggregate(
        unpivot_categories(test_df, APPLICATION_CATEGORIES, [RECEIVED_AT]).where(
            "value IS NOT NULL"
        ),
        ["column_name", "value"],
        row_count="count(*)",
        first_received_at=f"min({RECEIVED_AT})",
    )
    # Small enough to broadcast: one row per categorical column.
    cardinality_df = aggregate(train_counts_df, ["column_name"], size="count(*)").hint(
        "broadcast"
    )
    unseen_df = test_counts_df.join(
        train_counts_df, ["column_name", "value"], "left_anti"
    ).join(cardinality_df, "column_name", "left")
    return unseen_df.selectExpr(
        "column_name",
        "value",
        "int(coalesce(size, 0)) AS code",
        "row_count",
        "first_received_at",
    )
