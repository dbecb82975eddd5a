"""Combine the four history feature tables in wide, labelled or long format."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features.application import (
    get_feature_groups,
    build_training_application_features,
)
from riskloom.features.bureau import fit_bureau_encoder, roll_up_bureau
from riskloom.features.cards import roll_up_cards
from riskloom.features.installments import roll_up_payments
from riskloom.features.pos import roll_up_loans
from riskloom.features.previous import (
    encode_previous,
    filter_final_applications,
    fit_previous_encoder,
    get_refusal_feature_names,
)
from riskloom.features.statuses import REFUSAL_WEIGHTS
from riskloom.functions.literals import quoted
from riskloom.functions.numbers import finite_array
from riskloom.operators.frames import (
    aggregate,
    numeric_columns,
    project,
    union_tagged,
    move_columns_first,
)
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_KEY, LABEL
from riskloom.storage.sinks import publish

COLUMN_PREFIXES = {
    "bureau": "bureau_",
    "card": "card_",
    "pos": "pos_",
    "installment": "inst_",
}


def get_feature_names(features_df: DataFrame) -> list[str]:
    """Return the numeric columns of a feature table, excluding the applicant id and the label."""
    return numeric_columns(features_df, without=[APPLICANT_ID, LABEL])


def history_features(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the history feature tables, keyed by source name."""
    table_names = [
        "bureau",
        "bureau_balance",
        "credit_card_balance",
        "pos_cash_balance",
        "installments_payments",
    ]
    credits_df, bureau_balances_df, statements_df, pos_balances_df, payments_df = (
        inputs.tables(table_names).values()
    )
    return {
        "bureau": roll_up_bureau(
            credits_df, bureau_balances_df, fit_bureau_encoder(credits_df)
        ),
        "card": roll_up_cards(statements_df),
        "pos": roll_up_loans(pos_balances_df),
        "installment": roll_up_payments(payments_df),
    }


def build_model_input_tables(inputs: Inputs) -> dict[str, tuple[DataFrame, list[str]]]:
    """Return each source's feature table and its scorer's candidate columns, including undeclared ones."""
    previous_df = inputs["previous_application"]
    application_features_df, previous_features_df, history_dfs = run_concurrently(
        inputs.spark,
        lambda: build_training_application_features(inputs),
        lambda: encode_previous(previous_df, fit_previous_encoder(previous_df)),
        lambda: history_features(inputs),
    )
    return {
        "application": (
            application_features_df,
            [
                name
                for group in get_feature_groups(application_features_df).values()
                for name in group
            ],
        ),
        "previous": (
            previous_features_df,
            get_refusal_feature_names(previous_features_df),
        ),
        **{
            source: (features_df, get_feature_names(features_df))
            for source, features_df in history_dfs.items()
        },
    }


def with_history_features(applicants_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Left-join each history source's prefixed features and add ``histories``, the number of matching sources.

    Each feature table is already partitioned by applicant after its final aggregation, so the joins do not reshuffle it.
    """
    wide_df, feature_columns = applicants_df, []
    for source, features_df in history_features(inputs).items():
        aliases = {
            COLUMN_PREFIXES[source] + name: quoted(name)
            for name in get_feature_names(features_df)
        }
        wide_df = wide_df.join(
            project(features_df, [APPLICANT_ID], **aliases, **{f"_in_{source}": "1"}),
            APPLICANT_ID,
            "left",
        )
        feature_columns += aliases
    history_count_expr = " + ".join(
        f"coalesce(_in_{source}, 0)" for source in COLUMN_PREFIXES
    )
    return project(
        wide_df,
        [*applicants_df.columns, *feature_columns],
        histories=history_count_expr,
    )


def applicant_feature_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one wide row per applicant with the label and the features of all five history sources."""
    inputs = Inputs(spark, data_dir)
    applicants_df = inputs.applications().select("population", APPLICANT_ID, LABEL)
    previous_stats_df = aggregate(
        filter_final_applications(inputs["previous_application"]),
        [APPLICANT_ID],
        prev_count="count(*)",
        prev_refused_share=f"avg({REFUSAL_WEIGHTS.weight})",
    )
    wide_df = (
        with_history_features(applicants_df, inputs)
        .drop("histories")
        .join(previous_stats_df, APPLICANT_ID, "left")
    )
    reordered_df = move_columns_first(wide_df, APPLICATION_KEY)
    mart_df = publish(
        reordered_df.fillna(0, ["prev_count"]), "applicant_feature_mart", output_dir
    )

    written_count, expected_count = run_concurrently(
        spark, mart_df.count, applicants_df.count
    )
    if written_count != expected_count:
        raise RuntimeError(
            f"the feature mart has {written_count} rows for {expected_count} applications"
        )
    return mart_df


def history_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to the four history feature tables and assemble their feature arrays for training."""
    inputs = Inputs(spark, data_dir)
    labelled_dfs = {
        source: project(
            features_df.join(inputs.labels(), APPLICANT_ID),
            [APPLICANT_ID, LABEL],
            features=finite_array(sorted(get_feature_names(features_df))),
        )
        for source, features_df in history_features(inputs).items()
    }
    return union_tagged("source", labelled_dfs)
