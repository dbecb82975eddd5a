"""Instalment payment features: each applicant's payment delays and shortfalls.

The features are differences of sums, not sums of differences, so an unpaid instalment still contributes
to the totals due. Late payments and underpayments produce negative values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import quoted
from riskloom.functions.numbers import finite_or_zero, total
from riskloom.operators.cleaning import zero_non_finite
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import find_hot_keys, lookup_join
from riskloom.sources.inputs import Inputs, undeclared_columns
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_KEY,
    RECEIVED_AT,
    CONTRACT_ID,
)
from riskloom.storage.sinks import publish

MEASURE_COLUMNS = (
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)
DELAY_COLUMNS = ("days_delayed", "amt_delayed", "delayed_amt_per_day")
DECISION_HOURS = 48
RECENCY_WINDOWS = (180, 365, 730)


def payment_totals(
    payments: DataFrame, by: Sequence[str] = (APPLICANT_ID,), /, **others: str
) -> DataFrame:
    """Group batch or streaming payments and compute ``payment_rows``, each measure's sum and any extra aggregates."""
    sum_columns = [
        *MEASURE_COLUMNS,
        *(
            name
            for name in undeclared_columns(payments, "installments_payments")
            if name not in by
        ),
    ]
    return aggregate(
        payments,
        by,
        payment_rows="count(*)",
        **{name: total(quoted(name)) for name in sum_columns},
        **others,
    )


def with_delay_features(totals_df: DataFrame) -> DataFrame:
    """Add the three delay features to payment totals. The ratio is 0 when ``days_delayed`` is 0."""
    delays_df = with_columns(
        totals_df,
        days_delayed="days_instalment - days_entry_payment",
        amt_delayed="amt_payment - amt_instalment",
    )
    per_day_expr = finite_or_zero("try_divide(amt_delayed, days_delayed)")
    return with_columns(
        zero_non_finite(delays_df, ["days_delayed", "amt_delayed"]),
        delayed_amt_per_day=per_day_expr,
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Return one feature row per applicant, aggregated across all contracts."""
    return with_delay_features(payment_totals(payments)).drop(
        "payment_rows", *MEASURE_COLUMNS
    )


def compute_delays_at_decision(
    applications_df: DataFrame, payments: DataFrame, hours: int = DECISION_HOURS
) -> DataFrame:
    """Compute delay features from payments received up to ``hours`` after each application; null if there are none."""
    decisions_df = project(
        applications_df,
        APPLICATION_KEY,
        decided_at=f"{RECEIVED_AT} + INTERVAL {hours} HOURS",
    )
    # An applicant's payments arrive in a few nightly batches, so pre-aggregating per batch shrinks the join input.
    batch_totals_df = payment_totals(payments, [APPLICANT_ID, RECEIVED_AT])
    joined_df = lookup_join(
        batch_totals_df,
        decisions_df,
        [APPLICANT_ID],
        "inner",
        find_hot_keys(payments, [APPLICANT_ID]),
    )
    totals_df = aggregate(
        with_columns(joined_df, known=f"{RECEIVED_AT} <= decided_at"),
        APPLICATION_KEY,
        known_rows="sum(IF(known, payment_rows, 0))",
        late_rows="sum(IF(known, 0, payment_rows))",
        **{name: f"sum(IF(known, {name}, 0))" for name in MEASURE_COLUMNS},
    )
    return project(
        decisions_df.join(
            with_delay_features(totals_df), list(APPLICATION_KEY), "left"
        ),
        APPLICATION_KEY,
        known_rows="coalesce(known_rows, 0)",
        late_rows="coalesce(late_rows, 0)",
        **{name: f"IF(known_rows > 0, {name}, NULL)" for name in DELAY_COLUMNS},
    )


def _recency_predicate(windows: Sequence[int]) -> str:
    return f"days_instalment BETWEEN {-max(windows)} AND 0"


def compute_delays_by_recency(
    payments: DataFrame, windows: Sequence[int] = RECENCY_WINDOWS
) -> DataFrame:
    """Compute delay features per applicant for the instalments due within each lookback window, given in days."""
    recent_df = payments.where(_recency_predicate(windows))
    windowed_df = recent_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, windows))})) AS window_days"
    )
    contract_totals_df = payment_totals(
        windowed_df.where("days_instalment >= -window_days"),
        [APPLICANT_ID, "window_days", CONTRACT_ID],
    )
    sum_exprs = {name: total(name) for name in ("payment_rows", *MEASURE_COLUMNS)}
    totals_df = aggregate(
        contract_totals_df,
        [APPLICANT_ID, "window_days"],
        contracts=f"count({CONTRACT_ID})",
        **sum_exprs,
    )
    return with_delay_features(totals_df).select(
        APPLICANT_ID, "window_days", "payment_rows", "contracts", *DELAY_COLUMNS
    )


def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute payment delay and shortfall features for each applicant."""
    features_df = roll_up_payments(Inputs(spark, data_dir)["installments_payments"])
    return publish(features_df, "installment_features", output_dir)


def installment_features_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time delay features as of each decision, so late-arriving data cannot leak into training."""
    inputs = Inputs(spark, data_dir)
    return compute_delays_at_decision(
        inputs.applications(), inputs["installments_payments"]
    )


def installment_features_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay features over 180-, 365- and 730-day lookback windows to separate recent from older behaviour."""
    return compute_delays_by_recency(
        Inputs(spark, data_dir).scan(
            "installments_payments", _recency_predicate(RECENCY_WINDOWS)
        )
    )
