"""Tests for the feature tables, using small inputs with hand-computed expected values."""

import pytest

from riskloom.features.application import (
    encode_applications,
    get_feature_groups,
    fit_application_encoder,
)
from riskloom.features.bureau import fit_bureau_encoder, roll_up_bureau
from riskloom.features.cards import roll_up_cards
from riskloom.features.installments import roll_up_payments
from riskloom.features.pos import roll_up_loans
from riskloom.features.previous import (
    encode_previous,
    fit_previous_encoder,
    get_refusal_feature_names,
)
from riskloom.sources.inputs import conform_to_schema
from tests.comparing import rows_of


def test_payment_delays_are_differences_of_column_sums(table):
    payments = table(
        "installments_payments",
        "sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment",
        (1, -60, -65, 100, 100),
        (1, -30, -15, 100, 80),
        (2, -30, -30, 100, 50),
        (3, -30, -30, 100, 100),
        (4, -20, None, 100, float("nan")),
    )
    assert rows_of(roll_up_payments(payments)) == [
        (1, -10, -20, 2),
        (2, 0, -50, 0),
        (3, 0, 0, 0),
        (4, -20, -100, 5),
    ]


def test_bureau_fills_nulls_before_aggregating(table):
    balances = table(
        "bureau_balance",
        "sk_id_bureau status",
        *zip([10, 10, 10, 10, 11, 11, 99], "C05XC01", strict=True)
    )
    credits = table(
        "bureau",
        "sk_id_curr sk_id_bureau credit_active credit_type amt_credit_sum days_enddate_fact",
        (1, 10, "Closed", "loan", 400, -200),
        (1, 11, "Active", "card", 1000.5, None),
        (2, 12, "Bad debt", "loan", 300, -50),
        (2, 13, "Sold", None, 700, -10),
    )
    features = roll_up_bureau(credits, balances, fit_bureau_encoder(credits))
    assert rows_of(
        features,
        "sk_id_curr status credit_active credit_type credit_active_amount days_enddate_fact",
    ) == [
        (1, 0.5, 9, 1, 500.25, 0),
        (2, 0, -99, 2, 150, -10),
    ]


def test_card_with_null_values_is_included_in_sums_but_not_maxima(table):
    statements = table(
        "credit_card_balance",
        """sk_id_curr sk_id_prev months_balance amt_credit_limit_actual amt_drawings_atm_current
           cnt_instalment_mature_cum amt_inst_min_regularity amt_payment_total_current name_contract_status""",
        (1, 10, -3, 1000, 100, 1, 50, 20, "Active"),
        (1, 10, -2, 3000, 200, 2, None, 10, "Active"),
        (1, 11, -1, 500, None, None, 40, 40, "Refused"),
        (2, 12, -5, 700, 60, 4, 10, None, "Completed"),
        (3, None, -1, 700, 60, 4, 10, None, "Active"),
    )
    columns = """sk_id_curr amt_drawings_atm_current net_amt_diff name_contract_status credit_limit_margin
                 months_balance cnt_instalment_mature_cum"""
    assert rows_of(roll_up_cards(statements), columns) == [
        (1, 150, 10, -0.5, -1500, -1.5, 2),
        (2, 60, 10, 0, 0, -5, 4),
    ]


def test_loans_are_weighted_equally_regardless_of_month_count(table):
    balances = table(
        "pos_cash_balance",
        "sk_id_curr sk_id_prev months_balance cnt_instalment sk_dpd name_contract_status",
        (1, 10, -3, 12, 0, "Active"),
        (1, 10, -2, None, 4, "Completed"),
        (1, 11, -1, 24, 2, "Active"),
        (2, 12, -7, 6, 0, "Other"),
    )
    assert rows_of(roll_up_loans(balances)) == [
        (1, 0.5, 3, 0, 15, -1.5),
        (2, 0, 0, 0, 6, -7),
    ]


def test_only_final_uncancelled_applications_are_kept(table):
    applications = table(
        "previous_application",
        "sk_id_prev flag_last_appl_per_contract name_contract_status",
        (1, "Y", "Approved"),
        (2, "Y", "Canceled"),
        (3, "N", "Refused"),
        (4, "Y", None),
        (5, "Y", "Refused"),
    )
    features = encode_previous(applications, fit_previous_encoder(applications))
    assert len(get_refusal_feature_names(features)) == 27
    assert rows_of(
        features, "sk_id_prev refused amt_credit amt_goods_price amt_application"
    ) == [
        (1, 0, 0, -1, None),
        (4, None, 0, -1, None),
        (5, 1, 0, -1, None),
    ]


def test_income_ratios_use_imputed_values_and_are_null_for_zero_income(table):
    applications = table(
        "application_train",
        "sk_id_curr amt_income_total amt_credit amt_annuity",
        (1, 200, 500, None),
        (2, -0.0, 500, 20),
        (3, 200, None, 20),
    )
    features = encode_applications(applications, fit_application_encoder(applications))
    ratios = rows_of(features, "sk_id_curr perc_amt_credit perc_amt_annuity")
    assert ratios == [(1, 2.5, 0), (2, None, None), (3, None, 0.1)]
    assert [
        len(get_feature_groups(features)[group]) for group in ("doc", "realty", "app")
    ] == [20, 42, 42]


@pytest.mark.parametrize(
    ("name", "roll_up", "expected"),
    [
        ("installments_payments", roll_up_payments, 6),
        ("pos_cash_balance", roll_up_loans, 3),
    ],
)
def test_extra_numeric_column_becomes_feature(table, name, roll_up, expected):
    df = table(name, "sk_id_curr sk_id_prev", (1, 10), (1, 10), (1, 11))
    extended_df = conform_to_schema(
        df.selectExpr("*", "2 AS `Late Fee`", "'x' AS remark"), name
    )
    features = roll_up(extended_df).first()
    assert features["late fee"] == expected
    assert "remark" not in features


def test_extra_numeric_application_column_is_in_app_feature_group(table):
    df = table("application_train", "sk_id_curr", (1,)).selectExpr(
        "*", "2 AS region_rating"
    )
    assert (
        "region_rating"
        in get_feature_groups(encode_applications(df, fit_application_encoder(df)))[
            "app"
        ]
    )
