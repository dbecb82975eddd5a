"""DuckDB reference queries for the expected tables after all loads. The tests compare the Spark jobs against them."""

from riskloom.features.sql import (
    DELAY_COLUMNS,
    PAYMENTS,
    bureau_rollup_sql,
    get_declared_columns,
    each,
    loan_rollup_sql,
    nan_to_null_sql,
)
from riskloom.sources.sql import PAYMENT_FILES_INGEST

_QUARTER = "date_trunc('quarter', make_timestamp(epoch_us(received_at)))"
_IS_NEW = "make_timestamp(epoch_us(received_at)) >= TIMESTAMP '2024-10-01'"

INSTALLMENT_FEATURES_UPSERT = f"""
    SELECT sk_id_curr, {DELAY_COLUMNS}, count(*) AS payment_rows, count(DISTINCT {_QUARTER})::INT AS loads,
           max(received_at) AS last_received_at
    FROM {PAYMENTS} GROUP BY sk_id_curr
"""

PAYMENT_FILES_FEATURE_MERGE = f"""
    SELECT sk_id_curr, count(file_id) AS new_rows, {DELAY_COLUMNS},
           CASE WHEN new_rows = 0 THEN 'keep' WHEN bool_and(file_id IS NOT NULL) THEN 'insert' ELSE 'update' END
               AS action
    FROM (FROM {PAYMENTS} UNION ALL BY NAME FROM ({PAYMENT_FILES_INGEST})) GROUP BY sk_id_curr
"""

BUREAU_FEATURES_REFRESH = f"""
    SELECT * FROM ({bureau_rollup_sql(f"(FROM bureau WHERE NOT {_IS_NEW})")}) JOIN (
        SELECT sk_id_curr, CASE
            WHEN bool_and({_IS_NEW}) THEN 'insert'
            WHEN bool_or({_IS_NEW} OR sk_id_bureau IN (SELECT sk_id_bureau FROM bureau_balance WHERE {_IS_NEW}))
                THEN 'update'
            ELSE 'keep' END AS action
        FROM bureau GROUP BY sk_id_curr
    ) USING (sk_id_curr)
"""

BUREAU_LATEST_UPSERT = f"""
    SELECT * FROM {nan_to_null_sql("bureau")}
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau
        ORDER BY {each("{0} DESC NULLS LAST", ["received_at", "days_credit_update", *get_declared_columns("bureau")])}
    ) = 1
"""

POS_FEATURES_BACKFILL = loan_rollup_sql(
    f"""(
        FROM {nan_to_null_sql("pos_cash_balance")}
        JOIN (SELECT DISTINCT ({_QUARTER} + INTERVAL 3 MONTH)::DATE AS as_of FROM pos_cash_balance)
            ON {_QUARTER} < as_of
    )""",
    "as_of, sk_id_curr",
)
