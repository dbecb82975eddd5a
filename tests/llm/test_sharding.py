"""Test prefix-sum shard assignment against a global window function."""

from collections import Counter
from zlib import crc32

from riskloom.llm.corpus import read_documents
from riskloom.llm.queries import shard_assignment
from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.llm.sql import SHARD_ASSIGNMENT
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import collect_multiset, run_sql


def test_shard_assignment_matches_reference_sql(spark, corpus):
    assigned_df = shard_assignment(spark, corpus.folder)
    assert_same_rows(
        assigned_df.drop("text_crc32", "law", "grown_shard"),
        run_sql(SHARD_ASSIGNMENT, corpus.folder),
    )
    expected = Counter(
        (doc_id, crc32((text or "").encode()), "bytes", None)
        for doc_id, text in corpus.rows
    )
    assert (
        collect_multiset(assigned_df, "doc_id text_crc32 law grown_shard") == expected
    )


def test_shards_are_balanced_and_contiguous_with_skewed_keys(spark, as_if_large):
    input_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS doc_id",
        "repeat('x', IF(id % 3 = 0, id % 100, 5)) AS text",
    )
    assigned_df = assign_shards(input_df, 7)
    assert "SinglePartition" not in get_physical_plan(assigned_df)
    shards = assigned_df.toPandas().groupby("shard")
    sizes = shards["size"].sum()
    assert (
        list(sizes.index) == list(range(7))
        and (sizes - sizes.mean()).abs().max() <= 100
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])


def test_write_shards_preserves_rows_and_columns(spark, odd, tmp_path):
    write_shards(read_documents(spark, odd.folder), f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_multiset(written_df, "doc_id text row `a.b`") == Counter(
        (*row, "row", "a.b") for row in odd.rows
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
