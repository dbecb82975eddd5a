"""Referential integrity and uniqueness audits: orphan rows and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import text
from riskloom.functions.numbers import total
from riskloom.operators.frames import aggregate, with_columns, union_all, union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    RECEIVED_AT,
    CONTRACT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    MODEL_INPUTS,
)

# Primary key columns of each table.
TABLE_GRAINS = {
    "application_train": [APPLICANT_ID],
    "application_test": [APPLICANT_ID],
    "bureau": [CREDIT_ID],
    "bureau_balance": [CREDIT_ID, "months_balance"],
    "previous_application": [CONTRACT_ID],
    "credit_card_balance": [APPLICANT_ID, CONTRACT_ID, "months_balance"],
    "pos_cash_balance": [APPLICANT_ID, CONTRACT_ID, "months_balance"],
    "installments_payments": [
        APPLICANT_ID,
        CONTRACT_ID,
        "num_instalment_version",
        "num_instalment_number",
    ],
}

# Tables that use each column as a foreign key.
CHILD_TABLES_BY_KEY = {
    APPLICANT_ID: HISTORY_TABLES,
    CONTRACT_ID: ("credit_card_balance", "pos_cash_balance", "installments_payments"),
    CREDIT_ID: ("bureau_balance",),
}


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a single row with counts of null-key rows, orphan rows and orphan keys.

    Rows are pre-aggregated by key, so hot or null keys cannot skew the join.
    """
    key_counts_df = aggregate(child_df, [key], key_rows="count(*)")
    joined_df = key_counts_df.join(
        with_columns(parent_df.select(key).distinct(), found="true"), key, "left"
    )
    is_orphan = f"{key} IS NOT NULL AND found IS NULL"
    return aggregate(
        joined_df,
        [],
        row_count=total("key_rows"),
        null_key_rows=total(f"IF({key} IS NULL, key_rows, 0)"),
        orphan_rows=total(f"IF({is_orphan}, key_rows, 0)"),
        orphan_keys=f"count_if({is_orphan})",
    )


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row with counts of duplicate keys and of those whose rows conflict."""
    distinct_rows_df = aggregate(df, df.columns, copies="count(*)")
    key_counts_df = aggregate(
        distinct_rows_df, key_columns, key_rows="sum(copies)", variants="count(*)"
    )
    return aggregate(
        key_counts_df,
        [],
        row_count=total("key_rows"),
        distinct_rows=total("variants"),
        distinct_keys="count(*)",
        repeated_keys="count_if(key_rows > 1)",
        conflicting_keys="count_if(variants > 1)",
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows with a null or unmatched applicant, contract or credit id, which joins would drop."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.tables(MODEL_INPUTS)
    parent_dfs = {
        APPLICANT_ID: inputs.applications(),
        CONTRACT_ID: tables["previous_application"],
        CREDIT_ID: tables["bureau"],
    }
    return union_all(
        count_orphans(tables[name], parent_dfs[key], key).selectExpr(
            f"{text(name)} AS table_name", f"{text(key)} AS key_column", "*"
        )
        for key, child_tables in CHILD_TABLES_BY_KEY.items()
        for name in child_tables
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain of each input table, distinguishing exact duplicates from keys with conflicting rows."""
    tables = Inputs(spark, data_dir).tables(TABLE_GRAINS)
    duplicate_counts = {
        name: count_duplicate_keys(df.drop(RECEIVED_AT), TABLE_GRAINS[name])
        for name, df in tables.items()
    }
    return union_tagged("table_name", duplicate_counts)
