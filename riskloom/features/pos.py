"""Features from monthly point-of-sale and cash loan balances, aggregated by loan and then averaged by applicant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.statuses import POS_STATUS_WEIGHTS
from riskloom.functions.literals import quoted
from riskloom.functions.numbers import total
from riskloom.operators.frames import aggregate, with_columns, numeric_columns
from riskloom.sources.inputs import Inputs, undeclared_columns
from riskloom.sources.schemas import APPLICANT_ID, CONTRACT_ID
from riskloom.storage.sinks import publish

LOAN_KEYS = [APPLICANT_ID, CONTRACT_ID]
SUM_COLUMNS = ("name_contract_status", "sk_dpd", "sk_dpd_def", "cnt_instalment")


def aggregate_by_loan(balances: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the sums, the ``months`` count and the latest month, grouped by loan and ``extra_keys``.

    Rows with a null loan ID are dropped. A null month is treated as month 0, so it ranks later than any past month.
    """
    sum_columns = [
        *SUM_COLUMNS,
        *(
            name
            for name in undeclared_columns(balances, "pos_cash_balance")
            if name not in extra_keys
        ),
    ]
    return aggregate(
        with_columns(
            balances.where(f"{CONTRACT_ID} IS NOT NULL"),
            name_contract_status=POS_STATUS_WEIGHTS.weight,
        ),
        [*LOAN_KEYS, *extra_keys],
        **{name: total(quoted(name)) for name in sum_columns},
        months="count(*)",
        months_balance="max(coalesce(months_balance, 0))",
    )


def merge_loan_totals(totals_df: DataFrame) -> DataFrame:
    """Merge the :func:`aggregate_by_loan` results of several periods into one row per loan."""
    sum_exprs = {
        name: total(quoted(name))
        for name in numeric_columns(totals_df, without=[*LOAN_KEYS, "months_balance"])
    }
    return aggregate(
        totals_df, LOAN_KEYS, **sum_exprs, months_balance="max(months_balance)"
    )


def aggregate_loans_by_applicant(loans_df: DataFrame) -> DataFrame:
    """Aggregate per-loan totals into each applicant's ``loans`` count and features."""
    metrics_df = with_columns(loans_df, cnt_instalment="cnt_instalment / months").drop(
        "months"
    )
    avg_exprs = {
        name: f"avg({quoted(name)})"
        for name in numeric_columns(metrics_df, without=LOAN_KEYS)
    }
    return aggregate(metrics_df, [APPLICANT_ID], loans="count(*)", **avg_exprs)


def roll_up_loans(balances: DataFrame) -> DataFrame:
    """Return one feature row for each applicant who has a loan."""
    return aggregate_loans_by_applicant(aggregate_by_loan(balances)).drop("loans")


def pos_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances by loan, then by applicant, into five features."""
    return publish(
        roll_up_loans(Inputs(spark, data_dir)["pos_cash_balance"]),
        "pos_features",
        output_dir,
    )
