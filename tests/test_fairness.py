"""Tests for the fairness audit of decline decisions, with metrics recomputed in pandas from its evidence table."""

import numpy as np
import pytest

from riskloom.plans.fairness import (
    AUDIT_ATTRIBUTES,
    compare_segments,
    decline_riskiest,
    score_fairness_audit,
)
from tests.comparing import assert_same_rows, roc_auc, rows_of, run_sql

SEGMENTS_SQL = """
    SELECT sk_id_curr, target, coalesce(code_gender, 'unknown') AS code_gender,
           coalesce(name_family_status, 'unknown') AS name_family_status,
           coalesce((10 * floor(-days_birth / 3652.5))::BIGINT::TEXT, 'unknown') AS age,
           (SELECT count(*) FROM (
                SELECT 1, sk_id_curr FROM bureau
                UNION SELECT 2, sk_id_curr FROM installments_payments
                UNION SELECT 3, sk_id_curr FROM credit_card_balance WHERE sk_id_prev IS NOT NULL
                UNION SELECT 4, sk_id_curr FROM pos_cash_balance WHERE sk_id_prev IS NOT NULL
                UNION SELECT 5, sk_id_curr FROM previous_application
                WHERE flag_last_appl_per_contract = 'Y' AND name_contract_status IS DISTINCT FROM 'Canceled'
           ) held WHERE held.sk_id_curr = application_train.sk_id_curr)::TEXT AS histories
    FROM application_train WHERE sk_id_curr % 5 = 0
"""


def test_declines_top_risk_quintile_breaking_ties_by_lowest_id(spark, as_if_large):
    blended = spark.range(14).selectExpr("id AS sk_id_curr", "double(id % 4) AS blend")
    assert rows_of(decline_riskiest(blended).where("is_declined"), "sk_id_curr") == [
        (3,),
        (7,),
    ]


def test_undefined_segment_metrics_are_null(spark):
    rows = [(1, 0.5, True, "a"), (0, 0.5, False, "b")]
    decisions = spark.createDataFrame(
        rows, "target int, blend double, is_declined boolean, kind string"
    )
    assert rows_of(compare_segments(decisions, ["kind"])) == [
        ("all", "all", 2, 1, 1, 0, 1.0, 0.0, 0.25, 0.5),
        ("kind", "a", 1, 1, 1, 0, 0.0, None, 0.25, None),
        ("kind", "b", 1, 0, 0, 0, 2.0, 0.0, 0.25, None),
    ]
    assert compare_segments(decisions.limit(0), ["kind"]).isEmpty()


def test_audit_matches_metrics_recomputed_from_evidence(spark, large_dir, tmp_path):
    audit = (
        score_fairness_audit(spark, large_dir, str(tmp_path))
        .toPandas()
        .set_index(["attribute", "segment"])
    )
    stored_evidence = spark.read.parquet(f"{tmp_path}/fairness_evidence")
    assert_same_rows(
        stored_evidence.drop("blend", "is_declined"), run_sql(SEGMENTS_SQL, large_dir)
    )
    evidence = (
        stored_evidence.toPandas()
        .assign(all="all")
        .sort_values(["blend", "sk_id_curr"], ascending=[False, True])
    )
    assert list(evidence.is_declined) == [
        rank < len(evidence) // 5 for rank in range(len(evidence))
    ]

    groups = {
        (name, segment): rows
        for name in ("all", *AUDIT_ATTRIBUTES)
        for segment, rows in evidence.groupby(name)
    }
    assert set(audit.index) == set(groups)
    for group_key, rows in groups.items():
        non_defaulters = rows[rows.target == 0]
        counts = [
            len(rows),
            rows.target.sum(),
            rows.is_declined.sum(),
            non_defaulters.is_declined.sum(),
        ]
        rates = [
            (~rows.is_declined).mean() / (~evidence.is_declined).mean(),
            non_defaulters.is_declined.mean(),
        ]
        auc = (
            roc_auc(rows.target, rows.blend)
            if 0 < len(non_defaulters) < len(rows)
            else np.nan
        )
        expected = [*counts, *rates, ((rows.target - rows.blend) ** 2).mean(), auc]
        assert list(audit.loc[group_key]) == pytest.approx(expected, nan_ok=True)
    assert (
        audit.roc_auc["all", "all"] > 0.70
        and evidence.is_declined[evidence.target == 1].mean() > 0.35
    )
