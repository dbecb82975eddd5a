"""Test the inverted multi-index against brute-force nearest neighbour search."""

import logging
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import multi_index
from riskloom.llm.codebooks import Codebooks
from riskloom.llm.multi_index import MultiIndex, find_nearest_neighbours
from riskloom.llm.queries import embedding_neighbours
from tests.comparing import rows_of

COLUMNS = [
    ("query_id", "bigint"),
    ("rank", "int"),
    ("vec_id", "bigint"),
    ("score", "double"),
]


def compute_exact_scores(matrix: np.ndarray, query_index: int) -> np.ndarray:
    return np.cumsum(np.float64(matrix) * np.float64(matrix[query_index]), axis=1)[
        :, -1
    ]


def brute_force_top_k(
    ids: np.ndarray, matrix: np.ndarray, size: int = 20
) -> list[tuple]:
    rows = []
    for query_index in np.flatnonzero(ids % 20 == 0):
        scores = compute_exact_scores(matrix, query_index)
        nearest = [
            i for i in np.lexsort((ids, -scores))[: size + 1] if i != query_index
        ][:size]
        rows += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(nearest, 1)
        ]
    return sorted(rows)


def compute_recall(actual: list[tuple], ids: np.ndarray, matrix: np.ndarray) -> float:
    """Return recall against brute force, asserting that each query has all ranks in order with exact scores."""
    expected = brute_force_top_k(ids, matrix)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    scores = {
        query_id: compute_exact_scores(matrix, index_by_id[query_id])
        for query_id in {row[0] for row in expected}
    }
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == scores[query_id][index_by_id[vec_id]] and vec_id != query_id
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def create_embeddings_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )


def search(vectors_df, **options) -> list[tuple]:
    return rows_of(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 20 = 0"), **options
        )
    )


def test_walk_visits_each_cell_once_by_descending_inner_product():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 4)))
    query = rng.normal(size=7)
    inner_products = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.walk(query)) == np.argsort(-inner_products).tolist()


@pytest.mark.parametrize("folder", ["tiny_dir", "large_dir"])
def test_recall_on_sample_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    result_df = embedding_neighbours(spark, data_dir)
    assert result_df.dtypes == COLUMNS
    assert (
        compute_recall(
            rows_of(result_df),
            table["vec_id"].to_numpy(),
            np.float32(table["embedding"].to_pylist()),
        )
        > 0.95
    )


def test_clustered_unnormalized_vectors_need_few_candidates(
    spark, as_if_large, monkeypatch, caplog
):
    monkeypatch.setattr(multi_index, "SHARD_VALUES", 16 * 900)
    monkeypatch.setattr(multi_index, "BLOCK_VALUES", 16 * 100)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(150, 16))[rng.integers(150, size=20_000)]
    matrix = np.float32(
        (centroids + 0.2 * rng.normal(size=centroids.shape))
        * rng.uniform(0.8, 1.2, (20_000, 1))
    )
    with caplog.at_level(logging.INFO, multi_index.__name__):
        actual = search(create_embeddings_df(spark, matrix))
    assert compute_recall(actual, np.arange(20_000), matrix) > 0.93
    assert int(re.search(r"takes (\d+) of 20000", caplog.text)[1]) < 1_000


def test_handles_skew_from_duplicate_vectors(spark, as_if_large):
    matrix = np.random.default_rng(3).normal(size=(3_000, 9))
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_embeddings_df(spark, matrix)
    index = MultiIndex.build(vectors_df)
    assert index.entries.count() == 3_000 and index._contenders(20)[1].sum() == 2_021
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"), recall=1)
    assert rows_of(result_df) == brute_force_top_k(np.arange(3_000), matrix)


def test_searches_only_probed_cells(spark):
    matrix = np.random.default_rng(4).normal(size=(2_000, 32))
    vectors_df = create_embeddings_df(spark, matrix)
    result_df = MultiIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0"), candidates=100
    )
    assert 0.15 < compute_recall(rows_of(result_df), np.arange(2_000), matrix) < 0.6


def test_saved_index_supports_upserts_and_deletes(spark, tmp_path):
    path = f"{tmp_path}/index"
    rng = np.random.default_rng(5)
    initial = rng.normal(size=(300, 7))
    updated = 1 + rng.normal(size=(400, 7))
    (original_index := MultiIndex.build(create_embeddings_df(spark, initial))).save(
        path
    )
    upserts_df = create_embeddings_df(spark, updated).where("vec_id >= 250")
    deletes_df = spark.range(200, 250).selectExpr("id AS vec_id", "NULL AS embedding")
    MultiIndex.load(spark, path).updated(upserts_df.union(deletes_df)).save(path)

    index = MultiIndex.load(spark, path)
    ids = np.r_[:200, 250:400]
    assert np.array_equal(index.codebooks.second, original_index.codebooks.second)
    assert rows_of(index.entries, "vec_id") == [(vec_id,) for vec_id in ids]
    queries_df = (
        create_embeddings_df(spark, initial[:200])
        .union(upserts_df)
        .where("vec_id % 20 = 0")
    )
    assert rows_of(index.search(queries_df, recall=1)) == brute_force_top_k(
        ids, np.r_[initial[:200], updated[250:]]
    )
    with pytest.raises(ValueError, match="at most 7 components"):
        index.updated(create_embeddings_df(spark, np.ones((1, 8))))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid = {
        0: [1.0, 2.0, 0.0],
        -20: [3e38, -3e38, 1e-40],
        3: [1.0, 2.0, 0.0],
        2: [1.0, 2.0],
        2**62: [-1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid.items(),
        *valid.items(),
        (None, [9.0, 9.0]),
        *((40 + 20 * i, vec) for i, vec in enumerate(invalid)),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    conflicting_df = vectors_df.selectExpr(
        "*",
        *(f"'x' AS {name}" for name in ("cell", "vector", "score", "rank", "query_id")),
    )
    matrix = np.float32([[*vec, 0, 0][:3] for vec in valid.values()])
    assert search(conflicting_df) == brute_force_top_k(np.int64(list(valid)), matrix)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = find_nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"))
    assert result_df.dtypes == COLUMNS and result_df.isEmpty()
