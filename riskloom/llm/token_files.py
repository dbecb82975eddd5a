"""Read and write a corpus as a single stream of token ids, stored in compressed, checksummed blocks.

A token directory contains Parquet files with one row per block, plus the ``_stream.json`` manifest. A block holds
the token ids of whole documents, encoded by :mod:`riskloom.llm.range_coder`. Its row also stores the document ids
and lengths, the partition (``part``) and the block's offset within that partition. The manifest is written last and
records each partition's offset in the stream. Blocks are independent, so they can be written and read in parallel.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import VALID_TEXT_SQL
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.range_coder import CorruptBlockError, decode_block, encode_block
from riskloom.llm.tasks import Columns, map_batches, slice_batches
from riskloom.llm.tokenizing import CachingTokenizer
from riskloom.llm.vocabulary import broadcast_vocabulary
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.storage.files import read_json, replacing, write_json

BLOCK_IDS = 1 << 20
# Encode texts in slices small enough that their arrays fit in the CPU cache and need no new memory pages.
ENCODE_SLICE_BYTES = 1 << 18

_BLOCK_SCHEMA = "start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
# Blocks are already compressed, and small row groups limit how many of them a reader holds in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _group_into_blocks(
    encoded: Iterable[tuple[pa.Array, Ragged]], block_ids: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Buffer document slices and yield a block whenever they reach ``block_ids`` tokens, then flush the remainder."""
    doc_ids, token_ids = [], []
    for slice_doc_ids, slice_token_ids in encoded:
        doc_ids.append(pa.concat_arrays([slice_doc_ids]))
        token_ids.append(slice_token_ids)
        if sum(len(chunk.values) for chunk in token_ids) >= block_ids:
            yield pa.concat_arrays(doc_ids), Ragged.joined(token_ids)
            doc_ids, token_ids = [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), Ragged.joined(token_ids)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(path)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize the documents with a ``tokenizers`` file, and write their token ids in ascending ``doc_id`` order.

    Each document ends with ``eos_token_id``, so a null or empty text produces only that token. Rows with a null id
    come first, rows that share an id are adjacent, and duplicate rows are all written. A very long text produces an
    oversized block. Sorting shuffles the texts once.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_vocabulary(spark, tokenizer_file, CachingTokenizer)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            (
                batch["doc_id"],
                tokenizer.value.tool.encode(
                    Ragged.from_binary(batch["text"]), eos_token_id
                ),
            )
            for batch in slice_batches(batches, min(block_ids, ENCODE_SLICE_BYTES))
        )
        start = 0
        for doc_ids, token_ids in _group_into_blocks(encoded, block_ids):
            list_columns = [
                pa.ListArray.from_arrays([0, len(token_ids)], column)
                for column in (doc_ids, token_ids.lengths)
            ]
            yield [
                np.int64([start]),
                np.int64([len(token_ids.values)]),
                *list_columns,
                pa.array([encode_block(token_ids.values)]),
            ]
            start += len(token_ids.values)

    # The last two keys avoid skew by letting rows with the same id, or a null id, span several partitions.
    sort_keys = {
        "doc_id": "CAST(doc_id AS BIGINT)",
        "variant": "xxhash64(text)",
        "origin": "spark_partition_id()",
    }
    sorted_df = (
        project(documents, ["text"], **sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = map_batches(
        project(sorted_df, ["doc_id"], text=VALID_TEXT_SQL),
        encode_blocks,
        _BLOCK_SCHEMA,
    )
    with replacing(spark, path) as staging_path:
        with_columns(blocks, part="spark_partition_id()").write.options(
            **_PARQUET_OPTIONS
        ).parquet(staging_path)
        part_sizes = dict(
            aggregate(
                _read_blocks(spark, staging_path), ["part"], n_ids="sum(n_ids)"
            ).collect()
        )
        part_starts = accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
            initial=0,
        )
        manifest = {
            "end_id": eos_token_id,
            "n_ids": sum(part_sizes.values()),
            "part_starts": list(part_starts),
        }
        write_json(spark, f"{staging_path}/_stream.json", manifest)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (its token offset in the stream) and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set. A missing file or
    a corrupt block fails the job.
    """
    manifest = read_json(spark, f"{path}/_stream.json")
    blocks = _read_blocks(spark, path)
    if blocks.selectExpr("coalesce(sum(n_ids), 0)").first()[0] != manifest["n_ids"]:
        raise CorruptBlockError(f"{path} does not hold the blocks that were written")

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            token_ids = Ragged(
                decode_block(row["block"].as_py()),
                lengths_to_offsets(row["lengths"].values.to_numpy()),
            )
            if token_ids.offsets[-1] != len(token_ids.values):
                raise CorruptBlockError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            start = (
                manifest["part_starts"][row["part"].as_py()]
                + row["start_in_part"].as_py()
            )
            yield [
                row["doc_ids"].values,
                start + token_ids.offsets[:-1],
                token_ids.to_binary() if packed else token_ids.to_lists(),
            ]

    return map_batches(
        blocks,
        decode_blocks,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )
