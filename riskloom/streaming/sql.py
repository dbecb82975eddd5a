"""DuckDB reference queries that give the tests the expected output of each streaming job once it has caught up."""

from riskloom.features.sql import (
    CARD_FEATURES,
    DELAY_COLUMNS,
    MONTH_WORTH,
    PAYMENTS,
    nan_to_null_sql,
)

STREAM_INSTALLMENT_FEATURES = f"""
    SELECT sk_id_curr, count(*) AS payment_rows, {DELAY_COLUMNS} FROM {PAYMENTS} GROUP BY sk_id_curr
"""

STREAM_CARD_FEATURES = f"""
    SELECT * FROM ({CARD_FEATURES})
    JOIN (SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS cards FROM credit_card_balance GROUP BY 1) USING (sk_id_curr)
"""

STREAM_BUREAU_STATUS = f"""
    SELECT sk_id_bureau, count(*) AS months, avg(worth) AS status, max(worth) AS worst_status FROM (
        SELECT sk_id_bureau, {MONTH_WORTH} AS worth FROM bureau_balance
        WHERE worth IS NOT NULL AND months_balance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sk_id_bureau, months_balance ORDER BY received_at DESC, worth DESC) = 1
    ) GROUP BY sk_id_bureau
"""

STREAM_APPLICATION_BUREAU_MATCH = """
    SELECT a.sk_id_curr, count(DISTINCT b.sk_id_bureau) AS credits, min(b.received_at) AS first_report_at
    FROM application_test a LEFT JOIN bureau b
        ON a.sk_id_curr = b.sk_id_curr AND b.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 168 HOUR
    GROUP BY a.sk_id_curr
"""

STREAM_NULL_AUDIT = f"""
    SELECT load_day, column_name, row_count, row_count - present AS missing_count,
           (present < row_count)::INT AS has_missing
    FROM (
        UNPIVOT (
            SELECT make_timestamp(epoch_us(received_at))::DATE AS load_day, count(*) AS row_count,
                   count(COLUMNS(* EXCLUDE received_at))
            FROM {nan_to_null_sql("credit_card_balance")} GROUP BY 1
        ) ON COLUMNS(* EXCLUDE (load_day, row_count)) INTO NAME column_name VALUE present
    )
"""

STREAM_REQUEST_COVERAGE = """
    WITH requests AS (
        SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day, applicant_ids,
               CASE WHEN score_type IN ('train', 'test', 'actual') THEN score_type ELSE 'invalid' END AS mode
        FROM score_requests
    ), entries AS (
        SELECT request_id, mode, CASE WHEN entry SIMILAR TO ' *[0-9]{1,18} *' THEN trim(entry, ' ')::BIGINT END AS id
        FROM (SELECT request_id, mode, unnest(applicant_ids) AS entry FROM requests)
    ), per_request AS (
        SELECT request_id, count(DISTINCT id) AS ids, count(*) - count(id) AS bad_entries,
               count(DISTINCT id) FILTER (unknown_id) AS unknown_ids
        FROM (
            SELECT *, CASE mode WHEN 'invalid' THEN true
                                WHEN 'train' THEN id NOT IN (SELECT sk_id_curr FROM application_train)
                                ELSE id NOT IN (SELECT sk_id_curr FROM application_test) END AS unknown_id
            FROM entries
        ) GROUP BY request_id
    )
    SELECT request_day, mode, count(*) AS requests, coalesce(sum(ids), 0)::BIGINT AS ids,
           coalesce(sum(unknown_ids), 0)::BIGINT AS unknown_ids, coalesce(sum(bad_entries), 0)::BIGINT AS bad_entries
    FROM requests LEFT JOIN per_request USING (request_id) GROUP BY request_day, mode
"""
