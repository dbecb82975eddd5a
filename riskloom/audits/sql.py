"""Reference implementations of the audits in DuckDB SQL, used by the tests to validate the Spark jobs."""

from riskloom.features.sql import (
    APPLICANTS,
    CREDIT_WEIGHT,
    FORM_CATEGORIES,
    MONTH_WORTH,
    union_sql,
    nan_to_null_sql,
)
from riskloom.sources.schemas import HISTORY_TABLES, MODEL_INPUTS

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (present < row_count)::INT AS has_missing,
               row_count - present AS missing_count, row_count
        FROM (
            UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {nan_to_null_sql(table)})
            ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE present
        )"""
    for table in MODEL_INPUTS
)


def _orphan_counts_sql(key: str, parents: str, tables: tuple[str, ...]) -> str:
    return union_sql(
        f"""SELECT '{{0}}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
                   count(*) - count({key}) AS null_key_rows,
                   count({key}) FILTER (orphan) AS orphan_rows, count(DISTINCT {key}) FILTER (orphan) AS orphan_keys
            FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parents}) AS orphan FROM {{0}})""",
        tables,
    )


ORPHAN_KEY_AUDIT = f"""
    {_orphan_counts_sql("sk_id_curr", APPLICANTS, HISTORY_TABLES)}
    UNION ALL {_orphan_counts_sql("sk_id_prev", "previous_application", HISTORY_TABLES[2:])}
    UNION ALL {_orphan_counts_sql("sk_id_bureau", "bureau", ("bureau_balance",))}
"""

_KEYS = {
    "application_train": "sk_id_curr",
    "application_test": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "bureau_balance": "sk_id_bureau, months_balance",
    "previous_application": "sk_id_prev",
    "credit_card_balance": "sk_id_curr, sk_id_prev, months_balance",
    "pos_cash_balance": "sk_id_curr, sk_id_prev, months_balance",
    "installments_payments": "sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number",
}

REPEATED_KEY_AUDIT = " UNION ALL ".join(
    f"""(WITH content AS (SELECT * EXCLUDE (received_at) FROM {nan_to_null_sql(table)}),
              different AS (SELECT DISTINCT * FROM content)
        SELECT '{table}' AS table_name, (SELECT count(*) FROM content) AS row_count,
               (SELECT count(*) FROM different) AS distinct_rows,
               (SELECT count(*) FROM (SELECT DISTINCT {key} FROM content)) AS distinct_keys,
               (SELECT count(*) FROM (SELECT 1 FROM content GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
               (SELECT count(*) FROM (SELECT 1 FROM different GROUP BY {key} HAVING count(*) > 1))
                   AS conflicting_keys)""" for table, key in _KEYS.items()
)

_NEUTRAL = "name_contract_status IN ('Approved', 'Active', 'Completed', 'Sent proposal', 'Demand', 'Signed')"
_CARD_WEIGHT = (
    f"CASE WHEN name_contract_status = 'Refused' THEN -1 WHEN {_NEUTRAL} THEN 0 END"
)
_STATUS_WEIGHTS = (
    ("bureau", "credit_active", CREDIT_WEIGHT),
    ("bureau_balance", "status", MONTH_WORTH),
    ("credit_card_balance", "name_contract_status", _CARD_WEIGHT),
    (
        "pos_cash_balance",
        "name_contract_status",
        f"IF(name_contract_status = 'Completed', 1, {_CARD_WEIGHT})",
    ),
    (
        "previous_application",
        "name_contract_status",
        """CASE WHEN name_contract_status = 'Refused' THEN 1
                WHEN name_contract_status IN ('Approved', 'Canceled', 'Unused offer') THEN 0 END""",
    ),
)

STATUS_RECODE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {column} AS value, {weight} AS weight, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, weight in _STATUS_WEIGHTS
)

UNSEEN_CATEGORY_REPORT = union_sql(
    """SELECT '{0}' AS column_name, {0} AS value, (SELECT count(DISTINCT {0}) FROM application_train)::INT AS code,
              count(*) AS row_count, min(received_at) AS first_received_at
       FROM application_test ANTI JOIN application_train USING ({0}) WHERE {0} IS NOT NULL GROUP BY {0}""",
    FORM_CATEGORIES,
)
