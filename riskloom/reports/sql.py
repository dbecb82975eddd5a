"""Reference implementations of the reports in DuckDB SQL, used by the tests to verify the Spark jobs."""

from riskloom.features.sql import (
    APPLICANTS,
    APPLICATION_FEATURES,
    APPLICATION_SCORING_FEATURES,
    DELAY_COLUMNS,
    FINAL_APPLICATIONS,
    FORM_CATEGORIES,
    FORM_FEATURES,
    HISTORY_FEATURE_NAMES,
    HISTORY_FEATURE_VIEWS,
    MONTH_WORTH,
    PAYMENTS,
    each,
    union_sql,
    nan_to_null_sql,
)
from riskloom.sources.schemas import EXTERNAL_RATINGS

_RATED = "(SELECT sk_id_curr, target, {0} AS rating FROM application_train WHERE isfinite({0}))"

MEAN_SQUARED_ERROR = union_sql(
    f"""SELECT '{{0}}' AS score_name, count(*) AS rows_used, avg(pow(target - (1 - rating), 2)) AS mse,
               avg(target) * (1 - avg(target)) AS constant_mse
        FROM {_RATED}""",
    EXTERNAL_RATINGS,
)

MEAN_ABS_PCT_ERROR = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(*) FILTER (y != 0) AS rows_used, count(*) FILTER (y = 0) AS zero_rows,
               100 * avg(abs((y - p) / y)) FILTER (y != 0) AS mape
        FROM (SELECT {actual} AS y, {predicted} AS p FROM {relation}) WHERE p IS NOT NULL"""
    for measure, actual, predicted, relation in (
        *(
            (name, "target", f"1 - {name}", nan_to_null_sql("application_train"))
            for name in EXTERNAL_RATINGS
        ),
        ("amt_payment", "amt_instalment", "amt_payment", PAYMENTS),
    )
)

SCORE_RANKING_QUALITY = union_sql(
    f"""SELECT '{{0}}' AS score_name,
               count(*) FILTER (target = 1) AS defaults, count(*) FILTER (target = 0) AS non_defaults,
               (sum(mid_rank) FILTER (target = 0) - non_defaults * (non_defaults + 1) / 2)
                   / nullif(defaults * non_defaults, 0) AS roc_auc,
               max(abs(gap)) AS ks
        FROM (
            SELECT target, (rank() OVER lower + count(*) OVER lower) / 2 AS mid_rank,
                   sum(target) OVER lower / nullif(sum(target) OVER (), 0)
                       - sum(1 - target) OVER lower / nullif(sum(1 - target) OVER (), 0) AS gap
            FROM {_RATED} WINDOW lower AS (ORDER BY rating)
        )""",
    EXTERNAL_RATINGS,
)

SCORE_DECILE_GAINS = union_sql(
    f"""SELECT '{{0}}' AS score_name, decile, count(*) AS applicants, sum(target)::BIGINT AS defaults,
               avg(target) AS default_rate, avg(1 - rating) AS mean_risk,
               sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
        FROM (
            SELECT *, (10 * (row_number() OVER (ORDER BY rating, sk_id_curr) - 1) // count(*) OVER () + 1)::INT
                AS decile
            FROM {_RATED}
        ) GROUP BY decile""",
    EXTERNAL_RATINGS,
)

FEATURE_PROFILE = f"WITH {HISTORY_FEATURE_VIEWS} " + " UNION ALL ".join(
    union_sql(
        f"""SELECT '{source}' AS source, '{{0}}' AS feature, count({{0}}) AS value_count,
                   count(*) - count({{0}}) AS null_count, count(*) FILTER (abs({{0}}) <= 1e-9) AS zero_count,
                   avg({{0}}) AS mean_value, stddev_samp({{0}}) AS stddev_value,
                   min({{0}})::DOUBLE AS min_value, max({{0}})::DOUBLE AS max_value
            FROM {source}_features""",
        feature_names,
    )
    for source, feature_names in HISTORY_FEATURE_NAMES.items()
)

FEATURE_TARGET_CORRELATION = f"""
    WITH {HISTORY_FEATURE_VIEWS}, application_features AS MATERIALIZED ({APPLICATION_FEATURES})
""" + " UNION ALL ".join(
    union_sql(
        f"""SELECT '{source}' AS source, '{{0}}' AS feature, count(*) AS rows_used,
                   CASE WHEN count(DISTINCT f.{{0}}) > 1 AND count(DISTINCT a.target) > 1
                        THEN corr(f.{{0}}, a.target) END AS correlation
            FROM {source}_features f JOIN application_train a USING (sk_id_curr) WHERE f.{{0}} IS NOT NULL""",
        feature_names,
    )
    for source, feature_names in (
        HISTORY_FEATURE_NAMES | {"application": FORM_FEATURES}
    ).items()
)

APPLICATION_DRIFT = f"""
    WITH features AS (
        SELECT true AS training, {each("{0}::DOUBLE AS {0}", FORM_FEATURES)} FROM ({APPLICATION_FEATURES})
        UNION ALL SELECT false, {each("{0}", FORM_FEATURES)} FROM ({APPLICATION_SCORING_FEATURES})
    ), cells AS MATERIALIZED (
        FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN ({each("{0}", FORM_FEATURES)}))
    ), cuts AS MATERIALIZED (
        SELECT feature, [{each("sorted[({0} * len(sorted) + 9) // 10]", range(1, 10))}] AS points
        FROM (SELECT feature, list(value ORDER BY value) AS sorted
              FROM cells WHERE training AND value IS NOT NULL GROUP BY 1)
    ), binned AS (
        SELECT feature, training,
               CASE WHEN value IS NULL OR feature IN ({each("'{0}'", FORM_CATEGORIES)}) THEN value
                    ELSE coalesce({each("(points[{0}] < value)::INT", range(1, 10), " + ")}, 0) END AS bin
        FROM cells LEFT JOIN cuts USING (feature)
    ), shares AS (
        SELECT feature,
               greatest(count(*) FILTER (training) / (SELECT nullif(count(*), 0) FROM application_train), 0.0001) AS a,
               greatest(count(*) FILTER (NOT training) / (SELECT nullif(count(*), 0) FROM application_test),
                        0.0001) AS b
        FROM binned GROUP BY feature, bin
    )
    SELECT feature, count(*)::INT AS bins, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY feature
"""

CATEGORY_DEFAULT_RATES = union_sql(
    """SELECT '{0}' AS column_name, value, count(*) AS applicants, count(*) - count({0}) AS imputed_rows,
              sum(target)::BIGINT AS defaults, avg(target) AS default_rate,
              avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
       FROM (
           SELECT {0}, target, coalesce({0}, (
               SELECT {0} FROM application_train WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
           )) AS value FROM application_train
       ) WHERE value IS NOT NULL GROUP BY value""",
    FORM_CATEGORIES,
)

_USABLE_HISTORIES = {
    "bureau": "bureau WHERE sk_id_curr IS NOT NULL",
    "card": "credit_card_balance WHERE sk_id_prev IS NOT NULL",
    "pos": "pos_cash_balance WHERE sk_id_prev IS NOT NULL",
    "previous": FINAL_APPLICATIONS,
    "installment": "installments_payments",
}

HISTORY_COVERAGE = " UNION ALL ".join(
    f"""SELECT population, '{source}' AS source, has_history, count(*) AS applicants,
               count(*) / sum(count(*)) OVER (PARTITION BY population) AS applicant_share, avg(target) AS default_rate
        FROM (SELECT *, sk_id_curr IN (SELECT sk_id_curr FROM {relation}) AS has_history FROM {APPLICANTS})
        GROUP BY population, has_history"""
    for source, relation in _USABLE_HISTORIES.items()
)

CONTRACT_REPAYMENT_SUMMARY = f"""
    SELECT * REPLACE ({each("coalesce({0}, 0)::BIGINT AS {0}", ("payment_rows", "month_rows", "sk_dpd_sum"))})
    FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, name_contract_status FROM previous_application)
    LEFT JOIN (SELECT sk_id_prev, sk_id_curr, count(*) AS payment_rows, {DELAY_COLUMNS} FROM {PAYMENTS} GROUP BY 1, 2)
        USING (sk_id_prev, sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_prev, sk_id_curr, count(*) AS month_rows, sum(sk_dpd) AS sk_dpd_sum,
               max(months_balance) AS last_month
        FROM (FROM pos_cash_balance UNION ALL BY NAME FROM credit_card_balance) GROUP BY 1, 2
    ) USING (sk_id_prev, sk_id_curr)
"""

_CONTRACT_MONTHS = """
    sk_id_curr, sk_id_prev, months_balance, received_at,
    CASE WHEN name_contract_status = 'Completed' THEN -1 WHEN sk_dpd <= 0 THEN 0 WHEN sk_dpd > 120 THEN 5
         ELSE (sk_dpd + 29) // 30 END
"""

DELINQUENCY_ROLL_RATES = f"""
    WITH stated(source, holder, account, month, received_at, state) AS (
        SELECT 'bureau', 0, sk_id_bureau, months_balance, received_at, {MONTH_WORTH} FROM bureau_balance
        UNION ALL SELECT 'card', {_CONTRACT_MONTHS} FROM credit_card_balance
        UNION ALL SELECT 'pos', {_CONTRACT_MONTHS} FROM pos_cash_balance
    ), months AS (
        SELECT source, holder, account, month, first(state ORDER BY received_at DESC, state DESC)::INT AS state
        FROM stated WHERE state IS NOT NULL GROUP BY ALL
    )
    SELECT *, moves / sum(moves) OVER (PARTITION BY source, from_state) AS roll_rate FROM (
        SELECT source, one.state AS from_state, other.state AS to_state, count(*) AS moves,
               count(DISTINCT (holder, account)) AS accounts
        FROM months one JOIN months other USING (source, holder, account)
        WHERE other.month = one.month::BIGINT + 1 GROUP BY ALL
    )
"""
