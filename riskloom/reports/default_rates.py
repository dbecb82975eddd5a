"""Applicant default rates by category and by history coverage."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import APPLICATION_CATEGORIES
from riskloom.features.previous import filter_final_applications
from riskloom.functions.numbers import total
from riskloom.operators.encoding import unpivot_categories
from riskloom.operators.frames import aggregate, with_columns, project, stack
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_KEY,
    CONTRACT_ID,
    HISTORY_TABLES,
    LABEL,
)
from riskloom.storage.workspace import checkpointed


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default rate and imputed row count per application category, imputing the mode as the models do."""
    unpivoted_df = unpivot_categories(
        Inputs(spark, data_dir)["application_train"], APPLICATION_CATEGORIES, [LABEL]
    )
    counts_df = checkpointed(
        aggregate(
            unpivoted_df,
            ["column_name", "value"],
            row_count="count(*)",
            defaulted=total(LABEL),
        )
    )
    # One row per categorical column, so small enough to broadcast.
    column_stats_df = aggregate(
        counts_df,
        ["column_name"],
        mode="min(IF(value IS NULL, NULL, struct(-row_count, value))).value",
        null_rows=total("IF(value IS NULL, row_count, 0)"),
        null_defaults=total("IF(value IS NULL, defaulted, 0)"),
        overall_rate="sum(defaulted) / sum(row_count)",
    ).hint("broadcast")
    imputed_df = project(
        counts_df.where("value IS NOT NULL").join(column_stats_df, "column_name"),
        ["column_name", "value", "overall_rate"],
        applicants="row_count + IF(value = mode, null_rows, 0)",
        imputed_rows="IF(value = mode, null_rows, 0)",
        defaults="defaulted + IF(value = mode, null_defaults, 0)",
    )
    rates_df = with_columns(
        imputed_df,
        default_rate="defaults / applicants",
        lift="try_divide(defaults / applicants, overall_rate)",
    )
    return rates_df.drop("overall_rate")


def get_usable_histories(inputs: Inputs) -> dict[str, DataFrame]:
    """Return each source's history table, filtered to the rows that its scorer uses."""
    tables = inputs.tables(HISTORY_TABLES)
    return {
        "bureau": tables["bureau"],
        "card": tables["credit_card_balance"].where(f"{CONTRACT_ID} IS NOT NULL"),
        "pos": tables["pos_cash_balance"].where(f"{CONTRACT_ID} IS NOT NULL"),
        "previous": filter_final_applications(tables["previous_application"]),
        "installment": tables["installments_payments"],
    }


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and default rates of applicants with and without each history (the latter get the default score)."""
    inputs = Inputs(spark, data_dir)
    histories = get_usable_histories(inputs)
    applicants_df = inputs.applications().select(*APPLICATION_KEY, LABEL)
    for source, history_df in histories.items():
        covered_ids_df = with_columns(
            history_df.select(APPLICANT_ID).distinct(), **{f"in_{source}": "true"}
        )
        applicants_df = applicants_df.join(covered_ids_df, APPLICANT_ID, "left")

    flag_exprs = {
        source: {"has_history": f"in_{source} IS NOT NULL"} for source in histories
    }
    flags_df = stack(applicants_df, ["population", LABEL], "source", flag_exprs)
    group_cols = ["population", "source", "has_history"]
    counts_df = aggregate(flags_df, group_cols, size="count(*)", rate=f"avg({LABEL})")
    share_expr = "size / sum(size) OVER (PARTITION BY population, source)"
    return project(
        counts_df,
        group_cols,
        applicants="size",
        applicant_share=share_expr,
        default_rate="rate",
    )
