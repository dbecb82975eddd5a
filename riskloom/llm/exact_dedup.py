"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each level splits every bucket by the next chunk of bytes (the radix digit)
and drops singleton buckets immediately. A bucket whose texts are fully consumed is a group of identical texts.
Equality is decided on the raw bytes, so a hash collision cannot merge different texts.

Most documents are unique after the first chunk, and only the remaining texts are ever shuffled. These are split
into chunks once, and each level reads only its own partition. Chunks grow with each level, so the longest string
Spark supports needs eight. Buckets are counted by partial aggregation and large ones are spread across tasks,
so no duplicate group is collected in a single task.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from riskloom.llm.corpus import (
    ROW_KEY,
    VALID_TEXT_SQL,
    ascii_lower,
    join_group_totals,
    keep_group_representatives,
    semi_join_keys,
)
from riskloom.operators.frames import aggregate, project, union_all
from riskloom.storage.workspace import checkpointed, checkpoint_rows

FIRST_CHUNK_BYTES = 128
CHUNK_GROWTH_FACTOR = 8

_MEMBER_COLUMNS = ["row_key", "first_row", "repeats", "keeper", "group_size"]


def _refine_buckets(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Bucket rows by ``bucket_cols`` and drop singletons. Each new bucket is identified by its ``keeper``."""
    buckets = aggregate(
        df, bucket_cols, next_keeper="max(row_key)", next_size="count(*)"
    ).where("next_size > 1")
    bucketed = join_group_totals(
        df, checkpointed(buckets), bucket_cols, "next_size"
    ).drop("digit", "keeper", "group_size")
    return bucketed.withColumnsRenamed(
        {"next_keeper": "keeper", "next_size": "group_size"}
    )


def _hash_first_chunks(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Checkpoint each row's key, row id, text size and first chunk, along with the ``carry`` columns.

    The size is part of the first bucket key, so all texts in a bucket end at the same level.
    """
    prefix_sql = ascii_lower(f"left({VALID_TEXT_SQL}, {FIRST_CHUNK_BYTES})")
    return checkpoint_rows(
        documents.select(
            expr(ROW_KEY).alias("row_key"),
            monotonically_increasing_id().alias("row"),
            expr(f"octet_length({VALID_TEXT_SQL})").alias("size"),
            expr(
                f"substring(CAST({prefix_sql} AS BINARY), 1, {FIRST_CHUNK_BYTES})"
            ).alias("digit"),
            *(documents[name].alias(f"carried_{i}") for i, name in enumerate(carry)),
        )
    )


def _hash_remaining_chunks(
    documents: DataFrame, keys: DataFrame, end_offsets: Sequence[int]
) -> DataFrame:
    """Split the texts for ``keys`` at byte ``end_offsets`` and checkpoint all but the first chunk, partitioned by ``level``."""
    lowercased = project(
        semi_join_keys(documents, keys),
        [],
        row_key=ROW_KEY,
        text=f"binary({ascii_lower(VALID_TEXT_SQL)})",
    )
    chunks_sql = ", ".join(
        f"substring(text, {start + 1}, {stop - start})"
        for start, stop in pairwise(end_offsets)
    )
    chunks = lowercased.selectExpr(
        "row_key", f"posexplode_outer(array({chunks_sql})) AS (level, digit)"
    )
    return checkpoint_rows(chunks.where("length(digit) > 0"), partition_by=["level"])


def _copies(documents: DataFrame, first_chunks: DataFrame) -> DataFrame:
    """Return the group, row count (``repeats``) and first row id for each row key whose text is duplicated."""
    candidates = _refine_buckets(
        first_chunks.select("row_key", "row", "size", "digit"), ["size", "digit"]
    )
    members = checkpoint_rows(
        aggregate(
            candidates,
            ["row_key", "size", "keeper", "group_size"],
            first_row="min(row)",
            repeats="count(*)",
        )
    )
    end_offsets = [FIRST_CHUNK_BYTES]
    max_size = members.selectExpr("coalesce(max(size), 0)").first()[0]
    while end_offsets[-1] < max_size:
        end_offsets.append(
            min(end_offsets[-1] * CHUNK_GROWTH_FACTOR + FIRST_CHUNK_BYTES, max_size)
        )
    confirmed = [members.where(f"size <= {end_offsets[0]}")]
    pending = members.where(f"size > {end_offsets[0]}")
    chunks = (
        _hash_remaining_chunks(documents, pending, end_offsets)
        if len(end_offsets) > 1
        else None
    )
    for level, end_offset in enumerate(end_offsets[1:]):
        level_chunks = join_group_totals(
            chunks.where(f"level = {level}"), pending, ["row_key"], "repeats"
        )
        members = checkpoint_rows(
            _refine_buckets(level_chunks, ["keeper", "digit"])
            .select(*_MEMBER_COLUMNS, "size")
            .distinct()
        )
        confirmed.append(members.where(f"size <= {end_offset}"))
        pending = members.where(f"size > {end_offset}")
    return union_all(df.select(_MEMBER_COLUMNS) for df in confirmed)


def find_exact_duplicates(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII case.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    the columns named in ``carry``. Null and empty texts form one group. Exactly one row per group is kept, even
    if the largest id is duplicated; a row with a null id is kept only if all ids in its group are null. A very long
    text is copied a few times on the executor heap, but is never loaded into Python.
    """
    first_chunks = _hash_first_chunks(documents, carry)
    duplicates = checkpoint_rows(_copies(documents, first_chunks))
    return project(
        join_group_totals(first_chunks, duplicates, ["row_key"], "repeats", "left"),
        [],
        doc_id="row_key.doc_id",
        keep_id="coalesce(keeper, row_key).doc_id",
        group_size="coalesce(group_size, 1)",
        kept="keeper IS NULL OR keeper = row_key AND row = first_row",
        **{name: f"carried_{i}" for i, name in enumerate(carry)},
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return keep_group_representatives(
        documents, _copies(documents, _hash_first_chunks(documents))
    )
