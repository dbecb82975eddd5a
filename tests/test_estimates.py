"""Tests that compare the output of approximate jobs with exact results."""

from itertools import pairwise

import numpy as np
import pytest

from riskloom.audits.volumes import (
    approx_heavy_applicants,
    approx_history_cardinality,
    estimate_heavy_applicants,
)
from riskloom.features.sql import (
    HISTORY_FEATURE_NAMES,
    HISTORY_FEATURE_VIEWS,
    nan_to_null_sql,
)
from riskloom.reports.feature_statistics import approx_feature_quantiles
from riskloom.reports.ratings import approx_risk_percentile
from riskloom.sources.schemas import HISTORY_TABLES
from tests.comparing import to_pandas_by_applicant, rows_of, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    estimates = (
        approx_feature_quantiles(spark, data_dir).toPandas().sort_values("percentile")
    )
    assert len(estimates) == 39 * 5
    tables = {
        source: run_sql(
            f"WITH {HISTORY_FEATURE_VIEWS} FROM {source}_features", data_dir
        ).to_pandas()
        for source in HISTORY_FEATURE_NAMES
    }
    for (source, feature), quantiles in estimates.groupby(["source", "feature"]):
        values = tables[source][feature].dropna()
        assert (quantiles.value_count == len(values)).all() and (
            quantiles.value.isna() == values.empty
        ).all()
        assert all(low <= high for low, high in pairwise(quantiles.value.dropna()))
        for row in quantiles.dropna().itertuples():
            value_tol = 1e-9 * max(1, abs(row.value))
            rank_tol = 0.001 * len(values) + 1
            min_rank = (values < row.value - value_tol).sum() + 1
            max_rank = (values <= row.value + value_tol).sum()
            assert (
                min_rank <= max_rank
                and min_rank - rank_tol
                <= len(values) * row.percentile / 100
                <= max_rank + rank_tol
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_history_cardinality(spark, data_dir))
    }
    for name in HISTORY_TABLES:
        exact_sql = f"""
            SELECT coalesce(month, 'all'), count(*), count(DISTINCT sk_id_curr),
                   count(DISTINCT {"sk_id_bureau" if name == "bureau" else "sk_id_prev"})
            FROM (SELECT *, strftime(received_at, '%Y-%m') AS month FROM {name}) GROUP BY ROLLUP (month)
        """
        for month, row_count, *exact_distinct in zip(
            *run_sql(exact_sql, data_dir).to_pydict().values()
        ):
            actual_row_count, *approx_distinct = estimates.pop((name, month))
            assert actual_row_count == row_count and approx_distinct == pytest.approx(
                exact_distinct, rel=0.05
            )
    assert not estimates


def test_heavy_hitters_include_frequent_applicants_and_exclude_infrequent_ones(
    spark, data_dir
):
    heavy_hitters = {
        row[:2]: row[2:] for row in rows_of(approx_heavy_applicants(spark, data_dir))
    }
    for name in HISTORY_TABLES:
        exact = run_sql(
            f"SELECT sk_id_curr, count(*) FROM {name} WHERE sk_id_curr IS NOT NULL GROUP BY 1",
            data_dir,
        )
        counts = dict(zip(*exact.to_pydict().values()))
        total_rows = sum(counts.values())
        for applicant, count in counts.items():
            if count >= 0.01 * total_rows or (
                count >= 0.005 * total_rows and (name, applicant) in heavy_hitters
            ):
                assert heavy_hitters.pop((name, applicant)) == (
                    total_rows,
                    pytest.approx(count, abs=0.001 * total_rows),
                )
    assert not heavy_hitters


def test_detects_heavy_hitter_at_threshold_in_long_tailed_data(spark):
    applicant_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS sk_id_curr"
    actual = rows_of(
        estimate_heavy_applicants(
            spark.range(1_000_000, numPartitions=16).selectExpr(applicant_expr)
        )
    )
    assert actual == [(-1, 1_000_000, pytest.approx(10_000, abs=1_000))]


def test_approx_risk_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    risk_sql = "SELECT sk_id_curr, 1 - least(ext_source_1, ext_source_2, ext_source_3) AS risk FROM {}"
    train_risk, test_risk = (
        to_pandas_by_applicant(
            run_sql(risk_sql.format(nan_to_null_sql(name)), data_dir)
        ).risk
        for name in ("application_train", "application_test")
    )
    estimates = to_pandas_by_applicant(approx_risk_percentile(spark, data_dir))
    assert estimates.risk.equals(test_risk) and estimates.risk_percentile.isna().equals(
        test_risk.isna()
    )

    estimates = estimates.dropna().sort_values("risk")
    exact = np.sort(train_risk.dropna()).searchsorted(
        estimates.risk, side="right"
    ) / max(train_risk.count(), 1)
    assert np.allclose(estimates.risk_percentile, exact, rtol=0, atol=0.002)
    assert estimates.risk_percentile.is_monotonic_increasing
