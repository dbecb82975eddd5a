"""Application features: encoded categoricals, imputed numeric columns and three amount-to-income ratios."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numbers import finite_array
from riskloom.operators.cleaning import fill_missing
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import with_columns, numeric_columns, project
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    RECEIVED_AT,
    DOCUMENT_FLAGS,
    ENQUIRY_COUNTS,
    LABEL,
    EXTERNAL_RATINGS,
    PROPERTY_STATISTICS,
    SOCIAL_CIRCLE_COUNTS,
)
from riskloom.storage.sinks import publish
from riskloom.storage.workspace import resolve_output_dir

# Categorical columns, in schema order.
APPLICATION_CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_type_suite",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "organization_type",
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)

# Numeric columns whose missing values are filled with 0.
ZERO_FILL_COLUMNS = (
    "amt_annuity",
    "amt_goods_price",
    "own_car_age",
    "cnt_fam_members",
    "totalarea_mode",
    "days_last_phone_change",
    *EXTERNAL_RATINGS,
    *PROPERTY_STATISTICS,
    *SOCIAL_CIRCLE_COUNTS,
    *ENQUIRY_COUNTS,
)

# Amount columns that also get a ratio-to-income feature.
INCOME_RATIO_COLUMNS = ("amt_credit", "amt_annuity", "amt_goods_price")

# Application and ingestion times, which must be excluded from the model inputs.
TIMING_COLUMNS = ("weekday_appr_process_start", "hour_appr_process_start", RECEIVED_AT)


def fit_application_encoder(applications_df: DataFrame) -> CategoryEncoder:
    """Fit an encoder (modes and category codes) on the categorical application columns."""
    return CategoryEncoder.fit(applications_df, APPLICATION_CATEGORIES)


def encode_applications(
    applications_df: DataFrame, encoder: CategoryEncoder
) -> DataFrame:
    """Return one feature row per application. Ratios are null when income is 0 or missing."""
    filled_df = fill_missing(
        encoder.transform(applications_df.drop(*TIMING_COLUMNS)), 0, ZERO_FILL_COLUMNS
    )
    ratio_exprs = {
        f"perc_{column}": f"try_divide({column}, amt_income_total)"
        for column in INCOME_RATIO_COLUMNS
    }
    return with_columns(filled_df, **ratio_exprs)


def get_feature_groups(features_df: DataFrame) -> dict[str, list[str]]:
    """Return the feature names for the document, property and general models."""
    general_columns = numeric_columns(
        features_df,
        without=[APPLICANT_ID, LABEL, *DOCUMENT_FLAGS, *PROPERTY_STATISTICS],
    )
    return {
        "doc": list(DOCUMENT_FLAGS),
        "realty": list(PROPERTY_STATISTICS),
        "app": sorted(general_columns),
    }


def build_training_application_features(inputs: Inputs) -> DataFrame:
    """Fit an encoder on the training applications and return their encoded features with the label."""
    train_df = inputs["application_train"]
    return encode_applications(train_df, fit_application_encoder(train_df))


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and impute the training applications to produce the inputs of the application models."""
    target_dir = resolve_output_dir(spark, output_dir)
    train_df = Inputs(spark, data_dir)["application_train"]
    encoder = fit_application_encoder(train_df)
    encoder.save(spark, f"{target_dir}/application_encoder")
    return publish(
        encode_applications(train_df, encoder), "application_features", target_dir
    )


def application_scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode new applications for scoring, using an encoder fitted on the training data."""
    inputs = Inputs(spark, data_dir)
    encoder = fit_application_encoder(inputs["application_train"])
    features_df = encode_applications(inputs["application_test"].drop(LABEL), encoder)
    return publish(features_df, "application_scoring_features", output_dir)


def application_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the application features into input arrays for the document, property and general models."""
    features_df = build_training_application_features(Inputs(spark, data_dir))
    group_exprs = {
        group: finite_array(columns)
        for group, columns in get_feature_groups(features_df).items()
    }
    return project(features_df, [APPLICANT_ID, LABEL], **group_exprs)
