"""Test cleaning, scaling, joins, running totals and metrics against brute-force results."""

from itertools import accumulate, product
from random import Random
from statistics import fmean

import pytest

from riskloom.operators.cleaning import count_missing, fill_missing, zero_non_finite
from riskloom.operators.joins import find_hot_keys, lookup_join
from riskloom.operators.metrics import (
    mean_absolute_percentage_error,
    ranking_metrics,
    squared_error,
)
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.scaling import clip_negative, min_max_scale, percentile_scale
from tests.comparing import assert_same_rows, rows_of

INF, NAN = float("inf"), float("nan")


def create_numeric_df(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "position int, x double")


def collect_column(df, column):
    return [value for _, value in rows_of(df, f"position {column}")]


def test_non_finite_values_become_zero(spark):
    assert collect_column(
        zero_non_finite(create_numeric_df(spark, INF, -INF, NAN, None, 3.0), ["x"]), "x"
    ) == [0, 0, 0, 0, 3]


def test_null_and_nan_are_treated_as_missing(spark):
    df = create_numeric_df(spark, None, NAN, 1.0)
    assert collect_column(fill_missing(df, -1), "x") == [-1, -1, 1]
    assert rows_of(count_missing(df)) == [("position", 3, 0, 0), ("x", 3, 2, 1)]


def test_clip_negative_returns_null_for_missing_values(spark):
    assert collect_column(
        clip_negative(create_numeric_df(spark, -1.0, None, NAN, 3.0), "x", "y"), "y"
    ) == [0, None, None, 3]


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ((-1.0, 1.0, 3.0), [0, 0.5, 1]),
        ((7.0, 7.0), [0, 0]),
        ((None, 2.0, NAN, 4.0), [None, 0, None, 1]),
        ((), []),
    ],
)
def test_min_max_scale_maps_to_unit_range(spark, given, expected):
    assert (
        collect_column(min_max_scale(create_numeric_df(spark, *given), "x", "y"), "y")
        == expected
    )


def test_percentile_scale_counts_ties_and_preserves_nulls(spark):
    population_df = create_numeric_df(spark, 1.0, 2.0, 2.0, 4.0, None)
    df = create_numeric_df(spark, 0.0, 1.0, 2.0, 3.0, 9.0, None)
    assert collect_column(percentile_scale(df, population_df, "x", "y"), "y") == [
        0,
        0.25,
        0.75,
        0.75,
        1,
        None,
    ]
    assert (
        collect_column(
            percentile_scale(df, create_numeric_df(spark, None), "x", "y"), "y"
        )
        == [None] * 6
    )


def test_error_metrics_skip_missing_values_and_mape_skips_zero_labels(spark):
    df = spark.createDataFrame(
        [(1, 0.5), (0, 0.5), (1, NAN), (None, 0.5)], "truth int, guess double"
    )
    assert rows_of(squared_error(df, "truth", "guess")) == [(2, 0.25, 0.25)]
    assert rows_of(mean_absolute_percentage_error(df, "truth", "guess")) == [(1, 1, 50)]


def test_roc_auc_and_ks_statistic_match_brute_force(spark, as_if_large):
    rng = Random(5)
    samples = [
        (int(rng.random() < 0.3), rng.choice([0.5, rng.randrange(40) / 40]))
        for _ in range(300)
    ]
    rows = [
        *(("mixed", *pair) for pair in samples),
        ("mixed", 1, None),
        ("one label", 1, 0.5),
        ("no score", 0, NAN),
    ]
    df = spark.createDataFrame(rows, "model string, label int, score double")

    positives, negatives = (
        [score for label, score in samples if label == class_label]
        for class_label in (1, 0)
    )
    auc = (
        sum(
            (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
        )
        / len(positives)
        / len(negatives)
    )
    ks = max(
        abs(
            fmean(s <= cutoff for s in positives)
            - fmean(s <= cutoff for s in negatives)
        )
        for _, cutoff in samples
    )
    assert rows_of(ranking_metrics(df, "label", "score", ["model"])) == [
        (
            "mixed",
            len(positives),
            len(negatives),
            pytest.approx(auc),
            pytest.approx(ks),
        ),
        ("no score", 0, 0, None, None),
        ("one label", 1, 0, None, None),
    ]


def test_running_totals_carry_across_partitions(spark, as_if_large):
    df = spark.range(3_000).selectExpr(
        "IF(id % 100 = 0, 'small', 'large') AS team", "id", "id % 7 AS points"
    )
    totals_df = with_running_totals(df, ["team"], ["id"], points="points")
    for team in ("small", "large"):
        team_rows = rows_of(
            totals_df.where(f"team = '{team}'"), "id points points_before points_total"
        )
        _, points, points_before, points_total = zip(*team_rows)
        assert list(points_before) == list(accumulate(points, initial=0))[:-1]
        assert set(points_total) == {sum(points)}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    return spark.range(120_000, numPartitions=8).selectExpr(f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(1, 120_000, 2).selectExpr(
        "int(id) AS key", "id * 2 AS value"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    assert len(find_hot_keys(skewed, ["key"])) == 2

    joined_df = lookup_join(
        skewed, spark.range(120_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 120_000 / 6
