"""Roll rates: month-over-month transitions of accounts between delinquency states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.statuses import BUREAU_BALANCE_WEIGHTS
from riskloom.functions.literals import quoted
from riskloom.operators.frames import aggregate, with_columns, project, union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT, CONTRACT_ID, CREDIT_ID

CLOSED_STATE = -1
DAYS_PER_STATE = 30
WORST_STATE = 5

# Mirrors the bureau statuses: closed, or else the number of months past due, rounded up and capped at WORST_STATE.
CONTRACT_STATE_EXPR = f"""CASE
    WHEN name_contract_status = 'Completed' THEN {CLOSED_STATE}
    WHEN sk_dpd IS NOT NULL THEN int(least(greatest(ceil(sk_dpd / {DAYS_PER_STATE}), 0), {WORST_STATE}))
END"""

# Maps each source to (table name, account key columns, state expression).
MONTHLY_HISTORIES = {
    "bureau": ("bureau_balance", [CREDIT_ID], BUREAU_BALANCE_WEIGHTS.weight),
    "card": ("credit_card_balance", [APPLICANT_ID, CONTRACT_ID], CONTRACT_STATE_EXPR),
    "pos": ("pos_cash_balance", [APPLICANT_ID, CONTRACT_ID], CONTRACT_STATE_EXPR),
}


def get_monthly_states(
    df: DataFrame, account_keys: Sequence[str], state_expr: str
) -> DataFrame:
    """Return the most recently received ``state`` per account and ``month``, breaking ties by highest state.

    Rows with a null account key, month or state are dropped.
    """
    states_df = project(
        df,
        [*account_keys, RECEIVED_AT],
        month="bigint(months_balance)",
        state=state_expr,
    )
    valid_df = states_df.dropna(subset=[*account_keys, "month", "state"])
    # Pack the arrival time (high digits) and state into one number. Unlike a struct, it avoids a sort-based aggregate.
    sort_key = f"CAST(coalesce(unix_micros({RECEIVED_AT}), 0) AS DECIMAL(19)) * 100 + state - {CLOSED_STATE}"
    return aggregate(
        valid_df,
        [*account_keys, "month"],
        state=f"int(pmod(max({sort_key}), 100)) + {CLOSED_STATE}",
    )


def compute_roll_rates(states_df: DataFrame, account_keys: Sequence[str]) -> DataFrame:
    """Compute ``moves``, ``accounts`` and ``roll_rate`` per state transition from :func:`get_monthly_states` output.

    Only transitions between consecutive months count. The roll rate is a transition's share of all transitions out of
    the same state. The input is already deduplicated, so the window processes only one row per account and month.
    """
    lead_expr = f"lead(struct(month, state)) OVER (PARTITION BY {', '.join(map(quoted, account_keys))} ORDER BY month)"
    consecutive_df = with_columns(states_df, following=lead_expr).where(
        "following.month = month + 1"
    )
    transition_cols = ["from_state", "to_state"]
    transitions_df = project(
        consecutive_df, account_keys, from_state="state", to_state="following.state"
    )
    account_counts = aggregate(
        transitions_df, [*account_keys, *transition_cols], moves="count(*)"
    )
    transition_counts = aggregate(
        account_counts, transition_cols, moves="sum(moves)", accounts="count(*)"
    )
    return with_columns(
        transition_counts, roll_rate="moves / sum(moves) OVER (PARTITION BY from_state)"
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates per source, showing the delinquencies, cures and closures that summed arrears hide."""
    inputs = Inputs(spark, data_dir)
    rates_by_source = {
        source: compute_roll_rates(
            get_monthly_states(inputs[table], account_keys, state_expr), account_keys
        )
        for source, (table, account_keys, state_expr) in MONTHLY_HISTORIES.items()
    }
    return union_tagged("source", rates_by_source)
