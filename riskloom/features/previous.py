"""Features from previous applications with this lender, and the label for the refusal model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.statuses import REFUSAL_WEIGHTS
from riskloom.operators.cleaning import fill_missing
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import with_columns, numeric_columns, project
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, CONTRACT_ID
from riskloom.storage.sinks import publish
from riskloom.storage.workspace import resolve_output_dir

REFUSED = "refused"

# Categorical feature columns, in schema order.
PREVIOUS_CATEGORIES = (
    "name_contract_type",
    "name_cash_loan_purpose",
    "name_payment_type",
    "code_reject_reason",
    "name_type_suite",
    "name_client_type",
    "name_goods_category",
    "channel_type",
    "name_seller_industry",
    "name_yield_group",
    "product_combination",
)

# Loan terms and dates that default to 0 when the contract was never drawn.
ZERO_FILL_COLUMNS = (
    "amt_annuity",
    "amt_credit",
    "cnt_payment",
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Loan terms where 0 is a valid value, so -1 is the sentinel for missing values.
SENTINEL_FILL_COLUMNS = (
    "amt_down_payment",
    "amt_goods_price",
    "rate_down_payment",
    "rate_interest_primary",
    "rate_interest_privileged",
    "nflag_insured_on_approval",
)

# Numeric metadata about how the application was processed, excluded from the features.
PROCESSING_COLUMNS = (
    "hour_appr_process_start",
    "nflag_last_appl_in_day",
    "sellerplace_area",
)


def filter_final_applications(previous_df: DataFrame) -> DataFrame:
    """Keep the last application for each contract unless it was cancelled. Rows with a null status are kept."""
    return previous_df.where(
        "flag_last_appl_per_contract = 'Y' AND NOT (name_contract_status <=> 'Canceled')"
    )


def fit_previous_encoder(previous_df: DataFrame) -> CategoryEncoder:
    """Fit the category encoder's modes and codes on the final applications."""
    return CategoryEncoder.fit(
        filter_final_applications(previous_df), PREVIOUS_CATEGORIES
    )


def get_refusal_feature_names(features_df: DataFrame) -> list[str]:
    """Return the names of the feature columns in the output of :func:`encode_previous`."""
    return numeric_columns(
        features_df, without=[CONTRACT_ID, APPLICANT_ID, REFUSED, *PROCESSING_COLUMNS]
    )


def encode_previous(previous_df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Return the IDs, ``refused`` label (null for an unmapped status) and features of each final application."""
    labelled_df = with_columns(
        encoder.transform(filter_final_applications(previous_df)),
        refused=REFUSAL_WEIGHTS.weight,
    )
    imputed_df = fill_missing(
        fill_missing(labelled_df, 0, ZERO_FILL_COLUMNS), -1, SENTINEL_FILL_COLUMNS
    )
    return project(
        imputed_df,
        [CONTRACT_ID, APPLICANT_ID, REFUSED, *get_refusal_feature_names(imputed_df)],
    )


def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter, label, encode and impute previous applications to build the refusal model's 27 features."""
    output_path = resolve_output_dir(spark, output_dir)
    previous_df = Inputs(spark, data_dir)["previous_application"]
    encoder = fit_previous_encoder(previous_df)
    encoder.save(spark, f"{output_path}/previous_application_encoder")
    return publish(
        encode_previous(previous_df, encoder),
        "previous_application_features",
        output_path,
    )
