"""Laying labelled rows out for MLlib."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.storage.workspace import checkpointed

FEATURES_COL = "_features"
MIN_VALUES_PER_TASK = 300_000
MAX_ROWS_PER_TASK = 500_000
# Rows are spread thinly over this many tasks at most; more are added only as the tasks fill up.
WIDE_TASKS = 64


def with_feature_vector(rows: DataFrame, array: str) -> DataFrame:
    """Add an expression of type ``array<double>`` as the vector column that MLlib reads."""
    return rows.withColumn(FEATURES_COL, array_to_vector(expr(array)))


def num_training_partitions(row_count: int, width: int) -> int:
    """Over how many tasks rows of ``width`` features are spread. It follows from the data, not from any setting."""
    return max(
        1,
        min(row_count * width // MIN_VALUES_PER_TASK, WIDE_TASKS),
        ceil(row_count / MAX_ROWS_PER_TASK),
    )


@contextmanager
def held_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the many passes of a fit, and release them afterwards.

    The checkpoint keeps the rows' lineage out of every task, and is where a lost cache block is read from again.
    """
    held = checkpointed(rows).persist()
    try:
        yield held
    finally:
        held.unpersist()


def cached_for_training(
    rows: DataFrame, key: str, row_count: int, width: int
) -> AbstractContextManager[DataFrame]:
    """:func:`held_in_memory`, in a layout that depends on the rows alone.

    MLlib seeds its bootstrap by partition and position. Partitioning and sorting by key therefore
    makes a model independent of the order of the input, and of the session that fits it.
    """
    return held_in_memory(
        rows.repartition(
            num_training_partitions(row_count, width), key
        ).sortWithinPartitions(key)
    )
