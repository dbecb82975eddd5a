"""Tests for joining results back to documents with each size-based strategy: broadcast, Bloom filter and shuffle."""

from collections import Counter

import pytest

from riskloom.llm.corpus import (
    join_results,
    select_keyed_text,
    bloom_filter_documents,
    read_documents,
)
from riskloom.storage.workspace import checkpoint_rows
from tests.comparing import get_physical_plan
from tests.llm.made_up import collect_multiset


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.corpus.FILTER_WORDS", 2_500)
    df = spark.range(100_000).selectExpr(
        "id AS doc_id", "concat('text ', id % 7) AS text", "id AS own_cell"
    )
    filtered_df = bloom_filter_documents(
        df, select_keyed_text(df.where("doc_id % 10 = 0"))
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(own_cell % 10 = 0)", "count_if(own_cell % 10 > 0)"
    ).first()
    assert (
        filtered_df.dtypes == df.dtypes
        and true_positives == 10_000
        and false_positives < 0.02 * 90_000
    )


@pytest.mark.parametrize(
    "limit, words, filters",
    [(1_000, 1_000, False), (0, 1_000, True), (0, 2, True), (0, 1, False)],
    ids=["broadcast", "filtered", "crowded filter", "shuffled"],
)
def test_all_join_strategies_return_same_documents(
    spark, odd, as_if_large, monkeypatch, limit, words, filters
):
    monkeypatch.setattr("riskloom.llm.corpus.MAX_BROADCAST_ENTRIES", limit)
    monkeypatch.setattr("riskloom.llm.corpus.FILTER_WORDS", words)
    input_df = read_documents(spark, odd.folder)
    results = checkpoint_rows(
        select_keyed_text(input_df.where("doc_id IS NULL OR doc_id < 120"))
        .select("row_key")
        .distinct()
    )
    matched_rows = Counter(row for row in odd.rows if row[0] is None or row[0] < 120)
    all_rows = Counter(odd.rows)
    expected = {
        "inner": matched_rows,
        "left_semi": matched_rows,
        "left": all_rows,
        "left_anti": all_rows - matched_rows,
    }
    joined = {how: join_results(input_df, results, how)[0] for how in expected}
    assert {
        how: collect_multiset(df, "doc_id text") for how, df in joined.items()
    } == expected
    assert ("bit_or" in get_physical_plan(joined["inner"])) == filters
