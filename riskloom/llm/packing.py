"""Pack tokenised documents into fixed-capacity training sequences.

The whole corpus is treated as one bin-packing problem without collecting any chunks to the driver: Spark builds a
histogram of chunk lengths, :mod:`riskloom.llm.bin_plan` packs that histogram, and each chunk's position is derived
from its rank among the chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.literals import quoted
from riskloom.llm.bin_plan import Pattern, plan_bins
from riskloom.llm.corpus import VALID_TEXT_SQL
from riskloom.llm.ragged import Ragged, concat_ranges
from riskloom.llm.tasks import Columns, map_batches, slice_batches
from riskloom.llm.tokenizing import CachingTokenizer
from riskloom.llm.vocabulary import broadcast_vocabulary
from riskloom.operators.frames import aggregate, project
from riskloom.storage.workspace import checkpoint_rows

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = "length long, first_rank long, stop_rank long, per_sequence long, first_sequence long, lead long"


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode each document with a ``tokenizers`` file, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (binary, little-endian 32-bit integers). A null or empty text yields one chunk containing only the end id.
    Every row is chunked independently, regardless of its id. A very long text needs about 32 times its size in memory.
    """
    tokenizer = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, CachingTokenizer
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids = tokenizer.value.tool.encode(Ragged.from_binary(batch["text"]), end_id)
            chunk_counts = -(-ids.lengths // capacity)
            doc_index = np.repeat(np.arange(len(ids)), chunk_counts)
            chunk_index = concat_ranges(0, chunk_counts)
            chunks = Ragged(
                ids.values,
                np.r_[ids.offsets[doc_index] + chunk_index * capacity, len(ids.values)],
            )
            doc_ids = batch["doc_id"].take(doc_index)
            yield [
                doc_ids,
                np.int32(chunk_index),
                chunk_index * capacity,
                chunks.lengths,
                chunks.to_binary(),
            ]

    texts_df = project(
        documents, [], doc_id="CAST(doc_id AS BIGINT)", text=VALID_TEXT_SQL
    )
    return map_batches(
        texts_df,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _iter_placements(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """For each pattern and chunk length, yield the range of chunk ranks assigned to it and their target position."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def pack_pieces(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace ``sequence_id`` (0-based) and ``offset`` (contiguous from 0) in any DataFrame with a ``length``.

    A null length, or one outside 1 to ``capacity``, is an error. Tied and duplicate rows each get their own position.
    Ranks are computed per input partition and then offset, so a frequent length does not skew a single task.
    The size of the broadcast plan depends on the capacity, not on the row count.
    """
    position_columns = {
        "part": "spark_partition_id()",
        "number": "monotonically_increasing_id()",
    }
    numbered_df = checkpoint_rows(
        project(
            chunks_df,
            [],
            row="struct(*)",
            length="CAST(length AS BIGINT)",
            **position_columns,
        )
    )
    counts_df = checkpoint_rows(
        aggregate(numbered_df, ["length", "part"], pieces="count(*)")
    )
    plan = plan_bins(
        dict(aggregate(counts_df, ["length"], pieces="sum(pieces)").collect()), capacity
    )
    placements_df = chunks_df.sparkSession.createDataFrame(
        list(_iter_placements(plan)), _PLACEMENT_SCHEMA
    )

    rank_offsets_df = project(
        counts_df,
        ["length", "part"],
        earlier="sum(pieces) OVER (PARTITION BY length ORDER BY part) - pieces",
    )
    rank_sql = (
        "earlier + row_number() OVER (PARTITION BY length, part ORDER BY number) - 1"
    )
    ranked_df = project(
        numbered_df.join(rank_offsets_df, ["length", "part"]),
        ["row", "length"],
        rank=rank_sql,
    )
    placed_df = ranked_df.join(broadcast(placements_df), "length").where(
        "rank >= first_rank AND rank < stop_rank"
    )
    new_columns = {
        "sequence_id": "first_sequence + (rank - first_rank) DIV per_sequence",
        "offset": "lead + (rank - first_rank) % per_sequence * length",
    }
    passthrough_columns = {
        name: f"row.{quoted(name)}"
        for name in chunks_df.columns
        if name.lower() not in new_columns
    }
    return project(placed_df, [], **passthrough_columns, **new_columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks_sql = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    return project(
        aggregate(packed_df, ["sequence_id"], pieces=sorted_chunks_sql),
        ["sequence_id"],
        doc_ids="pieces.doc_id",
        lengths="pieces.length",
        ids="aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more))",
    )
