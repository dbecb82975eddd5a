"""Shared scratch space that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import remove_scratch

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Directories created in the innermost active scratch scope.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints and scratch directories created in the block on exit, even if it fails.

    Data needed afterwards must be written to an explicit path, or to one resolved before entering the block.
    """
    created_paths = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            remove_scratch(spark, path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path under the shared directory."""
    if output_dir:
        return output_dir
    scratch_dir = f"{shared_folder(spark)}/riskloom-{uuid4().hex}"
    if (created_paths := _scratch_paths.get()) is not None:
        created_paths.append(scratch_dir)
    return scratch_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (created_paths := _scratch_paths.get()) is not None:
        created_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_rows(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in the shared directory.

    Unlike a Spark checkpoint, it supports column pruning, can be counted without a scan, and gives the planner
    accurate size statistics. It is cleaned up only by a :func:`scratch_scope`.
    """
    path = resolve_output_dir(df.sparkSession, path)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
