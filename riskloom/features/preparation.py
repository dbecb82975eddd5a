"""Standalone preprocessing jobs: category vocabularies, missing-value imputation and full-table label encoding."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.features.application import APPLICATION_CATEGORIES
from riskloom.features.bureau import BUREAU_CATEGORIES
from riskloom.features.previous import PREVIOUS_CATEGORIES, filter_final_applications
from riskloom.operators.cleaning import fill_missing
from riskloom.operators.encoding import value_counts, vocabulary
from riskloom.operators.frames import union_tagged
from riskloom.operators.rank_encoding import rank_encode
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from riskloom.storage.sinks import publish

MISSING_SENTINEL = -1


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the vocabularies of the three encoders: each category's code and the mode used to impute nulls."""
    tables = Inputs(spark, data_dir).tables(
        ["application_train", "bureau", "previous_application"]
    )
    category_counts = [
        value_counts(tables["application_train"], APPLICATION_CATEGORIES),
        value_counts(tables["bureau"], BUREAU_CATEGORIES),
        value_counts(
            filter_final_applications(tables["previous_application"]),
            PREVIOUS_CATEGORIES,
        ),
    ]
    vocabularies = dict(
        zip(tables, map_concurrently(spark, vocabulary, category_counts))
    )
    return publish(
        union_tagged("table_name", vocabularies), "category_vocabulary", output_dir
    )


def fill_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with -1 in every numeric non-key column of the bureau table, selecting columns by type."""
    return fill_missing(
        Inputs(spark, data_dir)["bureau"],
        MISSING_SENTINEL,
        without=[CREDIT_ID, APPLICANT_ID],
    )


def label_encode_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every bureau column in sort order, without imputation. Numeric columns sort numerically."""
    bureau_df = Inputs(spark, data_dir)["bureau"]
    return rank_encode(
        bureau_df.selectExpr(f"{CREDIT_ID} AS credit_id", "*"), keep=["credit_id"]
    )
