"""Features from monthly card statements: summed per card, then averaged over the applicant's cards."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.statuses import CARD_STATUS_WEIGHTS
from riskloom.functions.numbers import total
from riskloom.operators.frames import aggregate, with_columns
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, CONTRACT_ID
from riskloom.storage.sinks import publish

# Drawing amounts and counts by channel: ATM, total, other and point of sale.
DRAWING_COLUMNS = tuple(
    f"{measure}_drawings_{channel}current"
    for measure in ("amt", "cnt")
    for channel in ("atm_", "", "other_", "pos_")
)
SUM_COLUMNS = (
    *DRAWING_COLUMNS,
    "sk_dpd",
    "sk_dpd_def",
    "name_contract_status",
    "net_amt_diff",
)
MAX_COLUMNS = ("months_balance", "cnt_instalment_mature_cum")


def aggregate_by_card(statements: DataFrame) -> DataFrame:
    """Aggregate batch or streaming statements to one row per card, dropping those with a null card id."""
    monthly_df = with_columns(
        statements.where(f"{CONTRACT_ID} IS NOT NULL"),
        name_contract_status=CARD_STATUS_WEIGHTS.weight,
        net_amt_diff="coalesce(amt_inst_min_regularity, 0) - coalesce(amt_payment_total_current, 0)",
    )
    return aggregate(
        monthly_df,
        [APPLICANT_ID, CONTRACT_ID],
        **{name: total(name) for name in SUM_COLUMNS},
        **{name: f"max({name})" for name in MAX_COLUMNS},
        credit_limit="avg(amt_credit_limit_actual)",
    )


def aggregate_cards_by_applicant(cards_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`aggregate_by_card` into each applicant's ``cards`` count and features.

    The margin is the limit of the card with the highest id minus that of the lowest id, so it can be negative.
    """
    return aggregate(
        cards_df,
        [APPLICANT_ID],
        cards="count(*)",
        **{name: f"avg({name})" for name in SUM_COLUMNS},
        credit_limit_margin=f"max_by(credit_limit, {CONTRACT_ID}) - min_by(credit_limit, {CONTRACT_ID})",
        **{name: f"avg({name})" for name in MAX_COLUMNS},
    )


def roll_up_cards(statements: DataFrame) -> DataFrame:
    """Return one feature row per applicant with a card."""
    return aggregate_cards_by_applicant(aggregate_by_card(statements)).drop("cards")


def card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll monthly card balances up per card, then per applicant, into 15 features."""
    return publish(
        roll_up_cards(Inputs(spark, data_dir)["credit_card_balance"]),
        "card_features",
        output_dir,
    )
