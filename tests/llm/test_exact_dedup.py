"""Tests that compare radix-partitioned exact deduplication with a simple group-by on the full text."""

from collections import Counter

import pytest

from riskloom.llm.corpus import read_documents
from riskloom.llm.exact_dedup import (
    CHUNK_GROWTH_FACTOR,
    FIRST_CHUNK_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskloom.llm.queries import exact_duplicate_groups
from riskloom.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import CONFLICTING_COLUMNS, collect_multiset, lower, run_sql


def test_duplicate_groups_match_sql(spark, corpus):
    assert_same_rows(
        exact_duplicate_groups(spark, corpus.folder),
        run_sql(EXACT_DUPLICATE_GROUPS, corpus.folder),
    )


def test_detects_single_byte_difference_at_chunk_boundary(documents):
    lengths = [
        boundary + offset
        for boundary in (
            FIRST_CHUNK_BYTES,
            FIRST_CHUNK_BYTES * (1 + CHUNK_GROWTH_FACTOR),
        )
        for offset in (-1, 0, 1)
    ]
    prefixes = ["x" * length for length in lengths]
    texts = [
        text
        for prefix in prefixes
        for text in (prefix, f"{prefix[:-1]}y", f"{prefix}y".ljust(1_200, "x"))
    ]
    result_df = find_exact_duplicates(documents(*texts, *map(str.upper, texts)))
    count = len(texts)
    assert rows_of(result_df) == [
        (doc_id, count + doc_id % count, 2, doc_id >= count)
        for doc_id in range(2 * count)
    ]


def test_handles_skewed_duplicate_group(spark, as_if_large):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "concat(repeat('same ', 40), lpad(IF(id % 3 = 0, 0, id), 6, '0')) AS text",
    )
    duplicate_condition = "keep_id = 89997 AND group_size = 30000"
    unique_condition = "keep_id = doc_id AND group_size = 1"
    expected_condition = f"IF(doc_id % 3 = 0, {duplicate_condition}, {unique_condition}) AND kept = (keep_id = doc_id)"
    assert find_exact_duplicates(df).where(expected_condition).count() == 90_000


@pytest.mark.parametrize("limit", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_deduplication_keeps_one_full_row_per_text(
    spark, odd, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr("riskloom.llm.corpus.MAX_BROADCAST_ENTRIES", limit)
    input_df = read_documents(spark, odd.folder)
    deduped_df = drop_exact_duplicates(input_df)
    sorted_rows = sorted(odd.rows, key=lambda row: (row[0] is not None, row[0] or 0))
    expected = {lower(text): doc_id for doc_id, text in sorted_rows}
    assert Counter(
        (lower(row.text), row.doc_id) for row in deduped_df.collect()
    ) == Counter(expected.items())
    assert deduped_df.dtypes == input_df.dtypes and set(
        collect_multiset(deduped_df.drop(*input_df.columns[:5]))
    ) == {tuple(CONFLICTING_COLUMNS)}
