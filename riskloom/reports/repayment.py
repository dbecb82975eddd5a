"""Repayment summary for each previous contract."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.installments import (
    DELAY_COLUMNS,
    payment_totals,
    with_delay_features,
)
from riskloom.operators.frames import aggregate, union_all
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, CONTRACT_ID


def contract_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join previous applications to their repayment statistics, to trace payment delays to individual contracts."""
    table_names = [
        "previous_application",
        "installments_payments",
        "pos_cash_balance",
        "credit_card_balance",
    ]
    previous_df, payments_df, *balance_dfs = (
        Inputs(spark, data_dir).tables(table_names).values()
    )
    join_keys = [CONTRACT_ID, APPLICANT_ID]

    contracts_df = previous_df.select(
        *join_keys, "name_contract_status"
    ).dropDuplicates(join_keys)
    payment_stats = with_delay_features(payment_totals(payments_df, join_keys)).select(
        *join_keys, "payment_rows", *DELAY_COLUMNS
    )
    balance_stats = aggregate(
        union_all(
            df.select(*join_keys, "sk_dpd", "months_balance") for df in balance_dfs
        ),
        join_keys,
        month_rows="count(*)",
        sk_dpd_sum="sum(sk_dpd)",
        last_month="max(months_balance)",
    )
    summary_df = contracts_df.join(payment_stats, join_keys, "left").join(
        balance_stats, join_keys, "left"
    )
    return summary_df.fillna(0, ["payment_rows", "month_rows", "sk_dpd_sum"])
