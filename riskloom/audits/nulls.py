"""Missing-value audit of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import count_missing
from riskloom.operators.frames import union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import MODEL_INPUTS


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column of the eight input tables to show which columns need imputation."""
    tables = Inputs(spark, data_dir).tables(MODEL_INPUTS)
    return union_tagged(
        "table_name", {name: count_missing(df) for name, df in tables.items()}
    ).select("table_name", "column_name", "has_missing", "missing_count", "row_count")
