"""Running array code on the executors, over slices of a bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from itertools import pairwise
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.llm.corpus import VALID_TEXT_SQL
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.operators.frames import project
from riskloom.storage.files import write_bytes
from riskloom.storage.workspace import shared_folder

Columns = Sequence[pa.Array | np.ndarray]

SLICE_BYTES = 1 << 20

# An executor holds several copies of a batch outside its heap. This limit applies unless the session sets its own.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors once per session, so that it need not be installed on them."""
    packed = BytesIO()
    with ZipFile(packed, "w") as archive:
        for name, source in _sources(files("riskloom"), "riskloom"):
            archive.writestr(name, source)
    path = f"{shared_folder(spark)}/riskloom-{uuid4().hex}.zip"
    write_bytes(spark, path, packed.getvalue())
    spark.sparkContext.addPyFile(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query in the block as soon as it ends, unless the session says no.

    They would otherwise wait for a garbage collection, so steps that store their results would need the disk of
    all their shuffles together instead of that of the largest. A frame that is evaluated twice shuffles twice.
    """
    if spark.conf.get(CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_SETTING)


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and their allocators would keep the peak of every operator that they have run."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their last column holds about ``size`` bytes or elements. A longer row stays whole."""
    for batch in batches:
        column = batch.columns[-1]
        lengths = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )(column)
        _, firsts = np.unique(
            lengths_to_offsets(lengths.to_numpy())[:-1] // size, return_index=True
        )
        for first, stop in pairwise([*firsts.tolist(), len(batch)]):
            yield batch[first:stop]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Let ``work`` turn the batches of each partition into batches of columns in the order of ``schema``."""
    ship_library(spark := rows.sparkSession)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        yield from (pa.record_batch(list(columns), names) for columns in work(batches))
        _release_unused_memory()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_last_column(
    rows: DataFrame,
    work: Callable[[pa.Array], Columns],
    added: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the last column with the ``added`` ones, which ``work`` makes of it slice by slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, size):
            *kept, last = batch.columns
            yield [*kept, *work(last)]

    run.__name__ = work.__name__
    return map_batches(
        rows, run, StructType([*rows.schema.fields[:-1], *StructType.fromDDL(added)])
    )


def map_texts(
    documents: DataFrame,
    keep: Sequence[str],
    work: Callable[[Ragged], Columns],
    added: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Per document, the kept columns and the ``added`` ones, which ``work`` makes of the texts' UTF-8 bytes."""

    def run(texts: pa.Array) -> Columns:
        return work(Ragged.from_binary(texts))

    run.__name__ = work.__name__
    return map_last_column(
        project(documents, keep, _whole_text=VALID_TEXT_SQL), run, added, size
    )
