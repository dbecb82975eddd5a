"""Helpers for reading an input table as a stream and writing each micro-batch to a store exactly once."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.incremental.loads import RowsRemovedError
from riskloom.sources.inputs import Inputs, conform_to_schema
from riskloom.sources.schemas import SCHEMAS
from riskloom.storage.files import is_folder, list_names, replacing
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, scratch_scope

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_STREAM_SOURCE = "stream"
_REBUILD_HINT = (
    "a stream takes nothing back, so build its tables anew in another folder"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    ddl: str | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, using the table's declared schema or a wider one given in ``ddl``."""
    reader = spark.readStream.schema(ddl or SCHEMAS[table].ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(path), table)


def _append_new_rows(df: DataFrame, path: str, num_files: int, description: str) -> str:
    """Write the rows not yet stored under ``path`` to a new ``delivery-*`` directory, and return that glob pattern."""
    spark = df.sparkSession
    pattern = f"{path}/delivery-*"
    deliveries = [
        name for name in list_names(spark, path) if name.startswith("delivery-")
    ]
    row_count = df.count()
    if deliveries:
        existing_df = spark.read.schema(df.schema).parquet(pattern)
        df = checkpointed(df.exceptAll(existing_df))
        row_count = row_count - existing_df.count()
        if df.count() != row_count:
            raise RowsRemovedError(
                f"{description} were altered or removed; {_REBUILD_HINT}"
            )
    if row_count or not deliveries:
        with replacing(spark, f"{path}/delivery-{len(deliveries)}") as staging_path:
            df.write.option("maxRecordsPerFile", ceil(row_count / num_files)).parquet(
                staging_path
            )
    return pattern


def replay_as_stream(
    inputs: Inputs, table: str, store: TableStore, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream of about ``num_batches`` micro-batches, or more if it is very large.

    A Parquet directory, partitioned or not, is read in place, and only its file listing is saved with the store.
    A single file or CSV input cannot be read in batches, so its rows are copied there as several files. In both
    cases, later runs process only new data, and fail if previously streamed data has changed.
    """
    spark = inputs.spark
    df = inputs[table]
    source_path = inputs.parquet_path(table)
    tracking_mode = (
        "files" if source_path is not None and is_folder(spark, source_path) else "rows"
    )
    tracking_dir = f"{store.folder}/feed/{table}"
    if set(list_names(spark, tracking_dir)) - {tracking_mode}:
        raise RowsRemovedError(
            f"{table} has changed between a folder and a file; {_REBUILD_HINT}"
        )
    if tracking_mode == "files":
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source_path)
        )
        _append_new_rows(
            files_df.select("path", "length"),
            f"{tracking_dir}/{tracking_mode}",
            1,
            f"files of {table}",
        )
    else:
        source_path = _append_new_rows(
            df, f"{tracking_dir}/{tracking_mode}", num_batches, f"rows of {table}"
        )
    source_df = spark.read.parquet(source_path)
    files_per_batch = min(
        ceil(len(source_df.inputFiles()) / num_batches), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(
        spark, source_path, table, files_per_batch, source_df.schema.toDDL()
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch`` in one load transaction.

    The transaction records the batch ID, so a batch that Spark replays after a restart is not written twice.
    The query stops once it has caught up, unless a ``trigger_interval`` such as ``"1 hour"`` is given.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            last_batch_id := store.mark_of(_STREAM_SOURCE)
        ) is not None and batch_id <= last_batch_id:
            # An already committed batch must still be consumed, or Spark's state store would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.loading(_STREAM_SOURCE, batch_id):
            write_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.folder}/checkpoint").start()
