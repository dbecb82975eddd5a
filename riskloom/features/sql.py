"""Reference implementations of the feature tables in DuckDB SQL. The tests compare the Spark jobs against these."""

from collections.abc import Iterable

from riskloom.sources.schemas import DOCUMENT_FLAGS, PROPERTY_STATISTICS, SCHEMAS


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def union_sql(template: str, names: Iterable[object]) -> str:
    """Render the query template once per name and combine the queries with ``UNION ALL``."""
    return each(f"({template})", names, " UNION ALL ")


def get_declared_columns(table: str, *kinds: str) -> list[str]:
    """Return the columns declared in a table's schema, optionally filtered by data type."""
    return [
        name
        for name, data_type in SCHEMAS[table].types.items()
        if not kinds or data_type in kinds
    ]


def nan_to_null_sql(table: str) -> str:
    """Build a table expression that replaces NaN and infinity with null in double columns."""
    replace_exprs = each(
        "CASE WHEN isfinite({0}) THEN {0} END AS {0}",
        get_declared_columns(table, "double"),
    )
    return (
        f"(SELECT * REPLACE ({replace_exprs}) FROM {table})" if replace_exprs else table
    )


def label_encode_sql(rows: str, fitted: str, columns: Iterable[str]) -> str:
    """Build a subquery that label-encodes ``columns`` of ``rows`` using the modes and codes from ``fitted``."""
    mode_query = f"SELECT {{0}} FROM {fitted} WHERE {{0}} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    impute_exprs = each(f"coalesce({{0}}, ({mode_query})) AS {{0}}", columns)
    codes_query = f"SELECT DISTINCT {{0}} AS value, dense_rank() OVER (ORDER BY {{0}}) - 1 AS code FROM {fitted}"
    joins = each(
        f"LEFT JOIN ({codes_query}) {{0}}_codes ON {{0}}_codes.value = filled.{{0}}",
        columns,
        " ",
    )
    encode_exprs = each(
        f"coalesce({{0}}_codes.code, (SELECT count(DISTINCT {{0}}) FROM {fitted}))::INT AS {{0}}",
        columns,
    )
    return f"(SELECT filled.* REPLACE ({encode_exprs}) FROM (SELECT * REPLACE ({impute_exprs}) FROM {rows}) filled {joins})"


APPLICANTS = """(
    SELECT 'train' AS population, sk_id_curr, target, received_at FROM application_train
    UNION ALL SELECT 'test', sk_id_curr, NULL, received_at FROM application_test
)"""

FORM_CATEGORIES = [
    name
    for name in get_declared_columns("application_test", "string")
    if name != "weekday_appr_process_start"
]
_FORM_KEPT = [
    "amt_income_total",
    "amt_credit",
    "cnt_children",
    "days_birth",
    "days_employed",
    *DOCUMENT_FLAGS,
]
_FORM_FILLED = [
    name
    for name in get_declared_columns("application_test", "double")
    if name not in _FORM_KEPT
]
_FORM_RATIOS = ["perc_amt_credit", "perc_amt_annuity", "perc_amt_goods_price"]
FORM_FEATURES = [*FORM_CATEGORIES, *_FORM_KEPT, *_FORM_FILLED, *_FORM_RATIOS]


def _application_features_sql(table: str, keys: str) -> str:
    return f"""
        SELECT {keys}, {each("{0}", FORM_CATEGORIES + _FORM_KEPT)}, {each("coalesce({0}, 0) AS {0}", _FORM_FILLED)},
               amt_credit / nullif(amt_income_total, 0) AS perc_amt_credit,
               coalesce(amt_annuity, 0) / nullif(amt_income_total, 0) AS perc_amt_annuity,
               coalesce(amt_goods_price, 0) / nullif(amt_income_total, 0) AS perc_amt_goods_price
        FROM {label_encode_sql(nan_to_null_sql(table), "application_train", FORM_CATEGORIES)}
    """


APPLICATION_FEATURES = _application_features_sql(
    "application_train", "sk_id_curr, target"
)
APPLICATION_SCORING_FEATURES = _application_features_sql(
    "application_test", "sk_id_curr"
)


def _finite_list_sql(names: Iterable[str]) -> str:
    return f"[{each('CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE ELSE 0 END', names)}]"


APPLICATION_FEATURE_GROUPS = f"""
    SELECT sk_id_curr, target, {_finite_list_sql(DOCUMENT_FLAGS)} AS doc, {_finite_list_sql(PROPERTY_STATISTICS)} AS realty,
           {_finite_list_sql(sorted(set(FORM_FEATURES) - {*DOCUMENT_FLAGS, *PROPERTY_STATISTICS}))} AS app
    FROM ({APPLICATION_FEATURES})
"""

MONTH_WORTH = """
    CASE WHEN status = 'C' THEN -1 WHEN status = 'X' THEN 0 WHEN status SIMILAR TO '[0-9]' THEN status::INT END
"""
CREDIT_WEIGHT = """
    CASE credit_active WHEN 'Closed' THEN 10 WHEN 'Sold' THEN 1 WHEN 'Active' THEN -1 WHEN 'Bad debt' THEN -100 END
"""


def _credit_status_sql(credits: str) -> str:
    return f"""(
        SELECT credits.* REPLACE ({CREDIT_WEIGHT} AS credit_active),
               coalesce(rated_months, 0) AS rated_months, coalesce(mean_worth, 0) AS status,
               CASE WHEN {CREDIT_WEIGHT} < 0 THEN coalesce(amt_credit_sum, 0) ELSE 0 END AS credit_active_amount
        FROM {credits} credits LEFT JOIN (
            SELECT sk_id_bureau, count({MONTH_WORTH}) AS rated_months, avg({MONTH_WORTH}) AS mean_worth
            FROM bureau_balance GROUP BY ALL
        ) USING (sk_id_bureau)
    )"""


BUREAU_CREDIT_STATUS = f"""
    SELECT sk_id_bureau, sk_id_curr, rated_months, status, credit_active, credit_active_amount
    FROM {_credit_status_sql(nan_to_null_sql("bureau"))}
"""

_BUREAU_CATEGORIES = ["credit_type", "credit_currency"]
_BUREAU_COUNTS = [
    "credit_active",
    "credit_type",
    "credit_day_overdue",
    "cnt_credit_prolong",
]
_BUREAU_SUMS = [
    "status",
    "amt_credit_max_overdue",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "amt_annuity",
]
_BUREAU_MEANS = ["credit_currency", "credit_active_amount", "amt_credit_sum_limit"]
_BUREAU_DAYS = ["days_credit", "days_credit_update"]
_BUREAU_ENDS = ["days_credit_enddate", "days_enddate_fact"]


def bureau_rollup_sql(fitted: str) -> str:
    """Build the bureau feature query over all rows, using the category codes from ``fitted``."""
    return f"""
        SELECT sk_id_curr, {each("sum(coalesce({0}, 0))::BIGINT AS {0}", _BUREAU_COUNTS)},
               {each("sum(coalesce({0}, 0)) AS {0}", _BUREAU_SUMS)},
               {each("avg(coalesce({0}, 0)) AS {0}", _BUREAU_MEANS)},
               {each("max({0}) AS {0}", _BUREAU_DAYS)}, {each("max(coalesce({0}, 0)) AS {0}", _BUREAU_ENDS)}
        FROM {_credit_status_sql(label_encode_sql(nan_to_null_sql("bureau"), fitted, _BUREAU_CATEGORIES))}
        WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    """


BUREAU_FEATURES = bureau_rollup_sql("bureau")

_CARD_SUMS = [
    name
    for name in get_declared_columns("credit_card_balance")
    if "drawings" in name or "dpd" in name
]
_CARD_MAXIMA = ["months_balance", "cnt_instalment_mature_cum"]
_CARD_MEANS = [*_CARD_SUMS, "name_contract_status", "net_amt_diff", *_CARD_MAXIMA]

CARD_FEATURES = f"""
    SELECT sk_id_curr, {each("avg({0}) AS {0}", _CARD_MEANS)},
           last(card_limit ORDER BY sk_id_prev) - first(card_limit ORDER BY sk_id_prev) AS credit_limit_margin
    FROM (
        SELECT sk_id_curr, sk_id_prev, {each("sum(coalesce({0}, 0)) AS {0}", _CARD_SUMS)},
               {each("max({0}) AS {0}", _CARD_MAXIMA)}, avg(amt_credit_limit_actual) AS card_limit,
               -count(*) FILTER (name_contract_status = 'Refused') AS name_contract_status,
               sum(coalesce(amt_inst_min_regularity, 0) - coalesce(amt_payment_total_current, 0)) AS net_amt_diff
        FROM {nan_to_null_sql("credit_card_balance")} WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_curr, sk_id_prev
    ) GROUP BY sk_id_curr
"""

_LOAN_MEANS = [
    "name_contract_status",
    "sk_dpd",
    "sk_dpd_def",
    "cnt_instalment",
    "months_balance",
]


def loan_rollup_sql(balances: str, keys: str) -> str:
    """Build the query for the loan count and point-of-sale features, grouped by ``keys``."""
    return f"""
        SELECT {keys}, count(*) AS loans, {each("avg({0}) AS {0}", _LOAN_MEANS)} FROM (
            SELECT {keys}, sum(coalesce(sk_dpd, 0)) AS sk_dpd, sum(coalesce(sk_dpd_def, 0)) AS sk_dpd_def,
                   sum(CASE name_contract_status WHEN 'Completed' THEN 1 WHEN 'Refused' THEN -1 ELSE 0 END)
                       AS name_contract_status,
                   avg(coalesce(cnt_instalment, 0)) AS cnt_instalment,
                   max(coalesce(months_balance, 0)) AS months_balance
            FROM {balances} WHERE sk_id_prev IS NOT NULL GROUP BY {keys}, sk_id_prev
        ) GROUP BY {keys}
    """


POS_FEATURES = f"SELECT * EXCLUDE (loans) FROM ({loan_rollup_sql(nan_to_null_sql('pos_cash_balance'), 'sk_id_curr')})"

PAYMENTS = nan_to_null_sql("installments_payments")
_DAYS_DELAYED = (
    "sum(coalesce(days_instalment, 0)) - sum(coalesce(days_entry_payment, 0))"
)
_AMOUNT_DELAYED = "sum(coalesce(amt_payment, 0)) - sum(coalesce(amt_instalment, 0))"
DELAY_COLUMNS = f"""
    {_DAYS_DELAYED} AS days_delayed, {_AMOUNT_DELAYED} AS amt_delayed,
    coalesce(({_AMOUNT_DELAYED}) / nullif({_DAYS_DELAYED}, 0), 0) AS delayed_amt_per_day
"""

INSTALLMENT_FEATURES = (
    f"SELECT sk_id_curr, {DELAY_COLUMNS} FROM {PAYMENTS} GROUP BY sk_id_curr"
)

INSTALLMENT_FEATURES_AT_DECISION = f"""
    WITH timed AS (
        SELECT population, p.*, epoch_us(p.received_at) <= epoch_us(a.received_at) + 48 * 3600000000 AS known
        FROM {APPLICANTS} a JOIN {PAYMENTS} p USING (sk_id_curr)
    )
    SELECT population, sk_id_curr, coalesce(known_rows, 0) AS known_rows, coalesce(late_rows, 0) AS late_rows,
           days_delayed, amt_delayed, delayed_amt_per_day
    FROM {APPLICANTS}
    LEFT JOIN (
        SELECT population, sk_id_curr, count(*) AS known_rows, {DELAY_COLUMNS} FROM timed WHERE known GROUP BY 1, 2
    ) USING (population, sk_id_curr)
    LEFT JOIN (
        SELECT population, sk_id_curr, count(*) AS late_rows FROM timed WHERE NOT known GROUP BY 1, 2
    ) USING (population, sk_id_curr)
"""

INSTALLMENT_FEATURES_BY_RECENCY = union_sql(
    f"""SELECT sk_id_curr, {{0}} AS window_days, count(*) AS payment_rows, count(DISTINCT sk_id_prev) AS contracts,
               {DELAY_COLUMNS}
        FROM {PAYMENTS} WHERE days_instalment BETWEEN -{{0}} AND 0 GROUP BY sk_id_curr""",
    (180, 365, 730),
)

FINAL_APPLICATIONS = f"""(
    SELECT * FROM {nan_to_null_sql("previous_application")}
    WHERE flag_last_appl_per_contract = 'Y' AND name_contract_status IS DISTINCT FROM 'Canceled'
)"""
_UNCODED = (
    "weekday_appr_process_start",
    "flag_last_appl_per_contract",
    "name_contract_status",
    "name_portfolio",
    "name_product_type",
)
_PREVIOUS_CATEGORIES = [
    name
    for name in get_declared_columns("previous_application", "string")
    if name not in _UNCODED
]
_PREVIOUS_DOUBLES = [
    name
    for name in get_declared_columns("previous_application", "double")
    if name != "amt_application"
]
_PREVIOUS_MARKED = [
    name
    for name in _PREVIOUS_DOUBLES
    if name.startswith(("rate_", "nflag_", "amt_down", "amt_goods"))
]

PREVIOUS_APPLICATION_FEATURES = f"""
    WITH kept AS {FINAL_APPLICATIONS}
    SELECT sk_id_prev, sk_id_curr, amt_application, days_decision, {each("{0}", _PREVIOUS_CATEGORIES)},
           CASE name_contract_status WHEN 'Refused' THEN 1 WHEN 'Approved' THEN 0 WHEN 'Unused offer' THEN 0 END
               AS refused,
           {each("coalesce({0}, -1) AS {0}", _PREVIOUS_MARKED)},
           {each("coalesce({0}, 0) AS {0}", (name for name in _PREVIOUS_DOUBLES if name not in _PREVIOUS_MARKED))}
    FROM {label_encode_sql("kept", "kept", _PREVIOUS_CATEGORIES)}
"""

HISTORY_FEATURE_NAMES = {
    "bureau": [
        *_BUREAU_COUNTS,
        *_BUREAU_SUMS,
        *_BUREAU_MEANS,
        *_BUREAU_DAYS,
        *_BUREAU_ENDS,
    ],
    "card": [*_CARD_MEANS, "credit_limit_margin"],
    "pos": _LOAN_MEANS,
    "installment": ["days_delayed", "amt_delayed", "delayed_amt_per_day"],
}
HISTORY_FEATURE_VIEWS = f"""
    bureau_features AS MATERIALIZED ({BUREAU_FEATURES}), card_features AS MATERIALIZED ({CARD_FEATURES}),
    pos_features AS MATERIALIZED ({POS_FEATURES}), installment_features AS MATERIALIZED ({INSTALLMENT_FEATURES})
"""

APPLICANT_FEATURE_MART = f"""
    WITH {HISTORY_FEATURE_VIEWS}
    SELECT population, sk_id_curr, target,
           {each("bureau_features.{0} AS bureau_{0}", HISTORY_FEATURE_NAMES["bureau"])},
           {each("card_features.{0} AS card_{0}", HISTORY_FEATURE_NAMES["card"])},
           {each("pos_features.{0} AS pos_{0}", HISTORY_FEATURE_NAMES["pos"])},
           {each("installment_features.{0} AS inst_{0}", HISTORY_FEATURE_NAMES["installment"])},
           coalesce(earlier, 0) AS prev_count, prev_refused_share
    FROM {APPLICANTS} {each("LEFT JOIN {0}_features USING (sk_id_curr)", HISTORY_FEATURE_NAMES, " ")}
    LEFT JOIN (
        SELECT sk_id_curr, count(*) AS earlier, avg(refused) AS prev_refused_share
        FROM ({PREVIOUS_APPLICATION_FEATURES}) GROUP BY ALL
    ) USING (sk_id_curr)
"""

HISTORY_TRAINING_SETS = f"WITH {HISTORY_FEATURE_VIEWS} " + " UNION ALL ".join(
    f"""SELECT '{source}' AS source, sk_id_curr, target, {_finite_list_sql(sorted(names))} AS features
        FROM {source}_features JOIN (SELECT sk_id_curr, target FROM application_train) USING (sk_id_curr)"""
    for source, names in HISTORY_FEATURE_NAMES.items()
)


def _vocabulary(table: str, rows: str, columns: Iterable[str]) -> str:
    return union_sql(
        f"""SELECT '{table}' AS table_name, '{{0}}' AS column_name, {{0}} AS value, count(*) AS row_count,
                   (row_number() OVER (ORDER BY {{0}}) - 1)::INT AS code,
                   row_number() OVER (ORDER BY count(*) DESC, {{0}}) = 1 AS is_mode
            FROM {rows} WHERE {{0}} IS NOT NULL GROUP BY {{0}}""",
        columns,
    )


CATEGORY_VOCABULARY = f"""
    WITH kept AS {FINAL_APPLICATIONS}
    {_vocabulary("application_train", "application_train", FORM_CATEGORIES)}
    UNION ALL {_vocabulary("bureau", "bureau", _BUREAU_CATEGORIES)}
    UNION ALL {_vocabulary("previous_application", "kept", _PREVIOUS_CATEGORIES)}
"""

FILL_ALL_NUMERIC = f"""
    SELECT * REPLACE ({each("coalesce({0}, -1) AS {0}", get_declared_columns("bureau", "int", "double"))})
    FROM {nan_to_null_sql("bureau")}
"""

_RANK = (
    "CASE WHEN b.{0} IS NOT NULL THEN dense_rank() OVER (ORDER BY b.{0}) - 1 END AS {0}"
)

LABEL_ENCODE_ALL = f"""
    SELECT b.sk_id_bureau AS credit_id, {each(_RANK, get_declared_columns("bureau"))} FROM {nan_to_null_sql("bureau")} b
"""
