"""Credit bureau features: an applicant's credits with other lenders and their repayment history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.statuses import BUREAU_BALANCE_WEIGHTS, CREDIT_ACTIVE_WEIGHTS
from riskloom.functions.literals import quoted
from riskloom.functions.numbers import total
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.joins import find_hot_keys, lookup_join
from riskloom.sources.inputs import Inputs, undeclared_columns
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from riskloom.storage.sinks import publish
from riskloom.storage.workspace import resolve_output_dir

BUREAU_CATEGORIES = ("credit_currency", "credit_type")

# Credit-level columns, grouped by how they are aggregated to the applicant level.
SUM_COLUMNS = (
    "status",
    "credit_active",
    "credit_type",
    "credit_day_overdue",
    "cnt_credit_prolong",
    "amt_credit_max_overdue",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "amt_annuity",
)
AVG_COLUMNS = ("credit_currency", "credit_active_amount", "amt_credit_sum_limit")
MAX_DAY_COLUMNS = ("days_credit", "days_credit_update")
ZERO_FILLED_MAX_DAY_COLUMNS = ("days_credit_enddate", "days_enddate_fact")


def fit_bureau_encoder(credits_df: DataFrame) -> CategoryEncoder:
    """Fit an encoder (modes and category codes) on credit currency and type."""
    return CategoryEncoder.fit(credits_df, BUREAU_CATEGORIES)


def add_credit_status(
    credits_df: DataFrame,
    balances_df: DataFrame,
    hot_credit_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Add each credit's mean monthly status, ``credit_active`` weight and amount at risk.

    Monthly balances are pre-aggregated to one row per credit, so the larger table is never joined directly.
    They compress so well that Spark would broadcast the aggregate, hence the sort-merge join hint.
    """
    status_df = aggregate(
        with_columns(balances_df, worth=BUREAU_BALANCE_WEIGHTS.weight),
        [CREDIT_ID],
        rated_months="count(worth)",
        status="avg(worth)",
    )
    return with_columns(
        lookup_join(
            credits_df, status_df.hint("merge"), [CREDIT_ID], hot_keys=hot_credit_ids
        ),
        rated_months="coalesce(rated_months, 0)",
        status="coalesce(status, 0)",
        credit_active=CREDIT_ACTIVE_WEIGHTS.weight,
        credit_active_amount="IF(credit_active IN ('Active', 'Bad debt'), coalesce(amt_credit_sum, 0), 0)",
    )


def roll_up_bureau(
    credits_df: DataFrame, balances_df: DataFrame, encoder: CategoryEncoder
) -> DataFrame:
    """Return one feature row per applicant. A null end date counts as day 0, which is later than any past day."""
    valid_df = credits_df.where(f"{APPLICANT_ID} IS NOT NULL")
    enriched_df = add_credit_status(
        encoder.transform(valid_df), balances_df, find_hot_keys(valid_df, [CREDIT_ID])
    )
    return aggregate(
        enriched_df,
        [APPLICANT_ID],
        **{name: total(name) for name in SUM_COLUMNS},
        **{name: f"avg(coalesce({name}, 0))" for name in AVG_COLUMNS},
        **{name: f"max({name})" for name in MAX_DAY_COLUMNS},
        **{name: f"max(coalesce({name}, 0))" for name in ZERO_FILLED_MAX_DAY_COLUMNS},
        **{
            name: total(quoted(name))
            for name in undeclared_columns(credits_df, "bureau")
        },
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's bureau credits and their monthly statuses into 16 features."""
    target_dir = resolve_output_dir(spark, output_dir)
    credits_df, balances_df = (
        Inputs(spark, data_dir).tables(["bureau", "bureau_balance"]).values()
    )
    encoder = fit_bureau_encoder(credits_df)
    encoder.save(spark, f"{target_dir}/bureau_encoder")
    return publish(
        roll_up_bureau(credits_df, balances_df, encoder), "bureau_features", target_dir
    )


def bureau_credit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bureau credit with its mean monthly status, credit_active weight and amount at risk."""
    credits_df, balances_df = (
        Inputs(spark, data_dir).tables(["bureau", "bureau_balance"]).values()
    )
    enriched_df = add_credit_status(credits_df, balances_df)
    return enriched_df.select(
        CREDIT_ID,
        APPLICANT_ID,
        "rated_months",
        "status",
        "credit_active",
        "credit_active_amount",
    )
