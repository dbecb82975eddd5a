"""Split a table into contiguous shards of roughly equal byte size using global prefix sums.

Rows are range-partitioned and sorted, and each task computes running totals for its partition. Only the partition
totals are collected to the driver; their prefix sums give every row its global byte offset. The total byte range is
split into equal intervals, and each row is assigned to the shard that contains its midpoint.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from riskloom.functions.literals import quoted
from riskloom.llm.ragged import lengths_to_offsets
from riskloom.llm.tasks import Columns, map_batches
from riskloom.operators.frames import aggregate, project
from riskloom.storage.files import replacing
from riskloom.storage.workspace import checkpoint_rows

# Text length in bytes, plus one for the end-of-text marker.
TEXT_SIZE = "coalesce(octet_length(text), 0) + 1"


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    bytes_before = rows_before = 0
    for batch in batches:
        offsets = bytes_before + lengths_to_offsets(batch["size"].to_numpy())
        yield [*batch.columns, offsets[:-1], rows_before + np.arange(len(batch))]
        bytes_before = offsets[-1]
        rows_before = rows_before + len(batch)


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[str], size: str
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id (``part``) and the byte and row offsets within it."""
    sort_keys = {f"key_{index}": quoted(name) for index, name in enumerate(order_by)}
    # Break ties by size, then by source partition, so that rows with equal keys can span several partitions.
    sort_keys |= {"size": f"CAST({size} AS BIGINT)", "origin": "spark_partition_id()"}
    sorted_df = (
        project(df, [], row="struct(*)", **sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df = project(sorted_df, ["row", "size"], part="spark_partition_id()")
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("bytes_before long, rows_before long")]
    )
    # Range boundaries are resampled on every evaluation, so checkpoint before computing the partition totals.
    return checkpoint_rows(map_batches(sorted_df, _running_totals, schema))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: str = TEXT_SIZE,
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based), ``slot`` (0-based row number in the shard) and the global ``byte_offset``.

    Shards are contiguous in ``order_by`` order. Each deviates from an equal share by at most the largest row size,
    so a row larger than one share may leave a shard empty. ``size`` is a SQL expression for a row's positive size;
    by default, null or empty text has size 1. Null keys sort first, tied and duplicate rows each get their own slot,
    and existing columns with any of the four output names are replaced. Very long texts are only measured and
    copied a few times.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    partitioned_df = _range_partition_with_offsets(df, order_by, size)

    totals = sorted(
        aggregate(
            partitioned_df, ["part"], bytes="sum(size)", rows="count(*)"
        ).collect()
    )
    bytes_before = list(accumulate((total.bytes for total in totals), initial=0))
    rows_before = accumulate((total.rows for total in totals), initial=0)
    partition_offsets = list(
        zip((total.part for total in totals), bytes_before, rows_before)
    )
    offsets_df = spark.createDataFrame(
        partition_offsets, "part int, earlier_bytes long, earlier_rows long"
    )

    doubled_midpoint = "CAST(2 * (earlier_bytes + bytes_before) + size AS DECIMAL(20))"
    sharded_df = project(
        partitioned_df.join(broadcast(offsets_df), "part"),
        ["row", "size"],
        shard=f"CAST({doubled_midpoint} * {num_shards} DIV {2 * max(bytes_before[-1], 1)} AS INT)",
        position="earlier_rows + rows_before",
        byte_offset="earlier_bytes + bytes_before",
    )
    shard_starts_df = aggregate(sharded_df, ["shard"], first_position="min(position)")
    new_cols = {
        "size": "size",
        "shard": "shard",
        "slot": "position - first_position",
        "byte_offset": "byte_offset",
    }
    passthrough_cols = {
        name: f"row.{quoted(name)}"
        for name in df.columns
        if name.lower() not in new_cols
    }
    return project(
        sharded_df.join(broadcast(shard_starts_df), "shard"),
        [],
        **passthrough_cols,
        **new_cols,
    )


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Write the documents as Parquet, with one ``shard=<n>`` partition per shard from :func:`assign_shards`.

    Each shard is written by multiple tasks, so readers that depend on row order must sort by ``slot``.
    """
    with replacing(documents.sparkSession, path) as staging_path:
        assign_shards(documents, num_shards, order_by).write.partitionBy(
            "shard"
        ).parquet(staging_path)
