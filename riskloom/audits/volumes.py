"""Cardinality and heavy-hitter estimates for the history tables, computed with fixed-size sketches.

Each table is scanned once, and only sketches are shuffled, never raw ids.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import utc_month
from riskloom.functions.numbers import total
from riskloom.operators.frames import aggregate, with_columns, project, union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    RECEIVED_AT,
    CONTRACT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
)

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

HEAVY_HITTER_SHARE = 0.01

# This many counters keep the error of an estimated count below 0.1% of the table's rows.
MAX_TRACKED_APPLICANTS = 3_000

# A single task merges all of a table's sketches, so their number must not grow with table size.
MAX_SKETCHES = 4_096


def estimate_cardinality(history_df: DataFrame) -> DataFrame:
    """Return exact ``row_count`` and estimated ``applicants`` and ``contracts``, per ``load_month`` and for ``all``."""
    id_columns = {
        "applicants": APPLICANT_ID,
        "contracts": CREDIT_ID if CREDIT_ID in history_df.columns else CONTRACT_ID,
    }
    monthly_df = aggregate(
        with_columns(history_df, month=utc_month(RECEIVED_AT)),
        ["month"],
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({key}, {SKETCH_BITS})"
            for name, key in id_columns.items()
        },
    )
    overall_df = aggregate(
        monthly_df,
        [],
        row_count=total("row_count"),
        **{name: f"hll_union_agg({name})" for name in id_columns},
    )
    return project(
        monthly_df.unionByName(overall_df, allowMissingColumns=True),
        [],
        load_month="coalesce(substring_index(string(month), '-', 2), 'all')",
        row_count="row_count",
        **{name: f"hll_sketch_estimate({name})" for name in id_columns},
    )


def estimate_heavy_applicants(
    history_df: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every applicant with at least ``share`` of the rows, and none with less than half that share."""
    top_k_df = aggregate(
        history_df.where(f"{APPLICANT_ID} IS NOT NULL")
        .select(APPLICANT_ID)
        .coalesce(MAX_SKETCHES),
        [],
        table_rows="count(*)",
        heaviest=f"approx_top_k({APPLICANT_ID}, {int(2 / share)}, {MAX_TRACKED_APPLICANTS})",
    )
    candidates_df = top_k_df.selectExpr(
        "table_rows", f"inline(heaviest) AS ({APPLICANT_ID}, estimated_rows)"
    )
    heavy_hitters_df = candidates_df.where(
        f"estimated_rows >= {0.75 * share} * double(table_rows)"
    )
    return heavy_hitters_df.select(APPLICANT_ID, "table_rows", "estimated_rows")


def approx_history_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct applicants and contracts in each history table, per load month and overall."""
    tables = Inputs(spark, data_dir).tables(HISTORY_TABLES)
    return union_tagged(
        "table_name", {name: estimate_cardinality(df) for name, df in tables.items()}
    )


def approx_heavy_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter applicants whose share of a history table would distort its summed features."""
    tables = Inputs(spark, data_dir).tables(HISTORY_TABLES)
    return union_tagged(
        "table_name",
        {name: estimate_heavy_applicants(df) for name, df in tables.items()},
    )
