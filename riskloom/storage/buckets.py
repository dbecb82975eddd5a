"""Parquet tables bucketed and sorted by a key, for shuffle-free joins and lookups by ID.

Spark reads bucketing metadata only from its catalog. A table is registered there only while it is being written or
opened, so its directory is self-contained and can be moved or read by any session.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import quoted
from riskloom.storage.files import exists, qualify_path, read_json, write_json

MIN_BUCKETS = 8
BUCKET_ROWS = 1_000_000
# Small row groups, each with a Bloom filter, limit a lookup to little more than one page per ID.
ROW_GROUP_ROWS = 50_000

# Spark ignores files with a leading underscore when it reads the directory.
_LAYOUT_FILE = "_buckets.json"


def choose_num_buckets(row_count: int) -> int:
    """Return a power of two, so that similarly sized tables get the same bucket count and can use a bucketed join."""
    return max(MIN_BUCKETS, 1 << (max(row_count - 1, 0) // BUCKET_ROWS).bit_length())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    table_name = f"riskloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write a DataFrame to a new directory with one sorted file per bucket, and read it back."""
    spark = df.sparkSession
    schema_ddl = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)
    if exists(spark, path):
        raise FileExistsError(f"{path} was written by another run")
    writer = (
        df.repartition(buckets, quoted(key)).write.bucketBy(buckets, key).sortBy(key)
    )
    options = dict.fromkeys(
        ["parquet.block.row.count.limit", f"parquet.bloom.filter.expected.ndv#{key}"],
        ROW_GROUP_ROWS,
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(spark, path), **options
        )
    write_json(
        spark,
        f"{path}/{_LAYOUT_FILE}",
        {"columns": schema_ddl, "key": key, "buckets": buckets},
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, falling back to plain Parquet if it has no bucket metadata."""
    if not exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return spark.read.parquet(path)
    layout = read_json(spark, f"{path}/{_LAYOUT_FILE}")
    key = quoted(layout["key"])
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout["buckets"]} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)
