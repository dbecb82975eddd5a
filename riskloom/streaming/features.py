"""Feature tables that are updated incrementally from a stream.

The finest-grained aggregates are kept in Spark's state store, after a partial aggregation that mitigates key skew.
For two-level aggregations, the changed aggregates are upserted and only the affected parent keys are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.cards import aggregate_cards_by_applicant, aggregate_by_card
from riskloom.features.installments import (
    DELAY_COLUMNS,
    payment_totals,
    with_delay_features,
)
from riskloom.features.statuses import BUREAU_BALANCE_WEIGHTS
from riskloom.operators.frames import aggregate, with_columns
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT, CONTRACT_ID, CREDIT_ID
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import resolve_output_dir
from riskloom.streaming.feeds import replay_as_stream, start_foreach_batch_query


def start_payment_features_query(
    payments_df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each applicant's payment-delay features into the ``features`` table."""
    features_df = with_delay_features(payment_totals(payments_df)).select(
        APPLICANT_ID, "payment_rows", *DELAY_COLUMNS
    )
    return start_foreach_batch_query(
        features_df,
        store,
        lambda batch_df: store.upsert("features", batch_df, [APPLICANT_ID]),
        trigger_interval,
    )


def start_card_features_query(
    statements_df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert per-card aggregates into the ``cards`` table, and per-applicant card features into ``features``."""

    def write_batch(batch_df: DataFrame) -> None:
        applicant_ids_df = (
            store.upsert("cards", batch_df, [APPLICANT_ID, CONTRACT_ID])
            .select(APPLICANT_ID)
            .distinct()
        )
        store.upsert(
            "features",
            aggregate_cards_by_applicant(store.read("cards", only=applicant_ids_df)),
            [APPLICANT_ID],
        )

    return start_foreach_batch_query(
        aggregate_by_card(statements_df), store, write_batch, trigger_interval
    )


def start_bureau_status_query(
    balances_df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest status per credit and month into the ``months`` table, and per-credit status into ``credits``.

    Reports for the same credit and month are deduplicated by keeping the latest, with ties going to the worst status.
    """
    weighted_df = with_columns(balances_df, worth=BUREAU_BALANCE_WEIGHTS.weight).where(
        "worth IS NOT NULL AND months_balance IS NOT NULL"
    )
    latest_df = aggregate(
        weighted_df,
        [CREDIT_ID, "months_balance"],
        worth=f"max(struct({RECEIVED_AT}, worth)).worth",
    )

    def write_batch(batch_df: DataFrame) -> None:
        credit_ids_df = (
            store.upsert("months", batch_df, [CREDIT_ID, "months_balance"])
            .select(CREDIT_ID)
            .distinct()
        )
        history_df = store.read("months", only=credit_ids_df)
        status_df = aggregate(
            history_df,
            [CREDIT_ID],
            months="count(*)",
            status="avg(worth)",
            worst_status="max(worth)",
        )
        store.upsert("credits", status_df, [CREDIT_ID])

    return start_foreach_batch_query(latest_df, store, write_batch, trigger_interval)


def stream_installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each applicant's payment-delay features from a stream of payments."""
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/installment_stream"
    )
    start_payment_features_query(
        replay_as_stream(Inputs(spark, data_dir), "installments_payments", store), store
    ).awaitTermination()
    return store.read("features")


def stream_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the card-level and applicant-level card features from a stream of monthly statements."""
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/card_stream")
    start_card_features_query(
        replay_as_stream(Inputs(spark, data_dir), "credit_card_balance", store), store
    ).awaitTermination()
    return store.read("features")


def stream_bureau_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each bureau credit's mean status from a stream of monthly records with duplicates and corrections."""
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/bureau_status_stream"
    )
    start_bureau_status_query(
        replay_as_stream(Inputs(spark, data_dir), "bureau_balance", store), store
    ).awaitTermination()
    return store.read("credits")
