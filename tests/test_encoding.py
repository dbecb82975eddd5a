"""Tests for categorical encoding with in-memory and out-of-memory vocabularies."""

import pytest

from riskloom.features.sql import LABEL_ENCODE_ALL
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.rank_encoding import rank_encode
from riskloom.sources.inputs import Inputs
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, run_sql
from tests.odd_tables import STRING_VALUES


def column(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "position int, kind string")


def encode_values(spark, encoder, values):
    return [code for _, code in rows_of(encoder.transform(column(spark, values)))]


@pytest.mark.parametrize("max_inline", [1, 100])
@pytest.mark.parametrize(
    ("fitted", "applied", "expected"),
    [
        (["b", None, "a", "b", "c"], ["a", "b", "c", None, "z"], [0, 1, 2, 1, 3]),
        (["c", "b", None, None], [None], [0]),
        ([None], [None, "a"], [0, 0]),
    ],
    ids=["unseen value", "tied mode", "no values"],
)
def test_encodes_using_fitted_vocabulary(spark, max_inline, fitted, applied, expected):
    encoder = CategoryEncoder.fit(column(spark, fitted), ["kind"], max_inline)
    assert encode_values(spark, encoder, applied) == expected


@pytest.mark.parametrize("max_inline", [3, 100])
def test_save_and_load_preserve_codes_for_arbitrary_strings(
    spark, tmp_path, max_inline
):
    values = [*STRING_VALUES, "long " * 400 + "er", "x" * 63, "x" * 64]
    CategoryEncoder.fit(column(spark, values), ["kind"], max_inline).save(
        spark, f"{tmp_path}/encoder"
    )
    encoder = CategoryEncoder.load(spark, f"{tmp_path}/encoder")
    assert encode_values(spark, encoder, values) == [
        sorted(set(values)).index(value) for value in values
    ]


def test_in_memory_vocabulary_is_capped_at_max_inline(spark, as_if_large):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, lpad(string(id), 80, '0'), 'usual') AS note",
        "IF(id % 2 = 0, 'no', 'yes') AS flag",
    )
    encoder = CategoryEncoder.fit(df, ["note", "flag"], max_inline=10)
    assert sum(len(vocabulary.inline) for vocabulary in encoder.columns.values()) == 10

    encoded = encoder.transform(df)
    assert get_physical_plan(encoded).count("Join") == 1
    assert (
        encoded.where(
            "note = IF(id % 3 = 0, id DIV 3, 30000) AND flag = id % 2"
        ).count()
        == 90_000
    )


def test_large_vocabulary_uses_broadcast_join_without_skew_detection(
    spark, as_if_large, monkeypatch
):
    monkeypatch.delattr("riskloom.operators.joins.find_hot_keys")
    values = [*STRING_VALUES, *(f"value {number}" for number in range(1_200))]
    encoder = CategoryEncoder.fit(column(spark, values), ["kind"])
    vocabulary = sorted(set(values))
    assert (
        get_physical_plan(encoder.transform(column(spark, values))).count(
            "BroadcastHashJoin"
        )
        == 1
    )
    expected = [*map(vocabulary.index, values), vocabulary.index("a"), len(vocabulary)]
    assert encode_values(spark, encoder, [*values, None, "unseen"]) == expected


def test_rank_encode_orders_numeric_columns_numerically(spark):
    df = spark.createDataFrame(
        [
            (0, 10, -0.0, 2**62),
            (1, 2, 0.0, 2**62 + 1),
            (2, 2, float("nan"), None),
            (3, None, -1.0, 2**62),
        ],
        "position int, whole int, real double, huge bigint",
    )
    encoded = rank_encode(df, keep=["position"])
    assert rows_of(encoded) == [
        (0, 1, 1, 0),
        (1, 0, 1, 1),
        (2, 0, None, None),
        (3, None, 0, 0),
    ]


def test_rank_encode_matches_sql_without_broadcast(spark, odd_dir, as_if_large):
    credits = Inputs(spark, odd_dir)["bureau"].selectExpr(
        "sk_id_bureau AS credit_id", "*"
    )
    encoded = rank_encode(credits, keep=["credit_id"], max_broadcast_bytes=0)
    assert "Broadcast" not in get_physical_plan(encoded)
    assert_same_rows(encoded, run_sql(LABEL_ENCODE_ALL, odd_dir))
