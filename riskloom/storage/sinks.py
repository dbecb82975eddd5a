"""Sinks that publish results as Parquet tables or CSV files with headers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.checksums import checksum
from riskloom.storage.files import (
    exists,
    recover_interrupted_replace,
    read_json,
    replacing,
    write_json,
)
from riskloom.storage.workspace import scratch_scope, checkpoint_rows

# RFC 4180 quoting, preserving whitespace and full timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_LINEAGE_FILE = "_built_from.json"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing any previous version, and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def derive_table(
    spark: SparkSession,
    source: str,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform one Parquet table into another, skipping the work if it was already built from the same source files.

    The transformation's intermediate data is deleted as soon as the output is written.
    """
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    source_checksum = files_df.selectExpr(
        checksum("xxhash64(path, length, modificationTime)")
    ).first()[0]
    recover_interrupted_replace(spark, path)
    if (
        exists(spark, f"{path}/{_LINEAGE_FILE}")
        and read_json(spark, f"{path}/{_LINEAGE_FILE}") == source_checksum
    ):
        return
    with scratch_scope(spark), replacing(spark, path) as staging_path:
        transform(spark.read.parquet(source)).write.parquet(staging_path)
        write_json(spark, f"{staging_path}/{_LINEAGE_FILE}", source_checksum)


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a job's result as the table ``name`` in ``output_dir``, or to scratch space if None, and read it back."""
    return (
        checkpoint_rows(df)
        if output_dir is None
        else write_table(df, f"{output_dir}/{name}")
    )


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, notes: dict | None = None
) -> None:
    """Write a directory of CSV files with uppercase headers, replacing any previous version.

    ``single_file`` sends every row through one task. Use it only if the consumer cannot read multiple part files.
    ``notes`` maps sidecar file names to JSON values, which are committed together with the data.
    """
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    with replacing(df.sparkSession, path) as staging_path:
        (renamed_df.repartition(1) if single_file else renamed_df).write.csv(
            staging_path, **_CSV_OPTIONS
        )
        for name, content in (notes or {}).items():
            write_json(df.sparkSession, f"{staging_path}/{name}", content)
