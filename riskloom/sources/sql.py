"""Reference DuckDB SQL for payment file ingestion. The tests compare the Spark jobs against these queries."""

from riskloom.sources.schemas import RECEIVED_AT, SCHEMAS

_TYPES = {
    name: kind
    for name, kind in SCHEMAS["installments_payments"].types.items()
    if name != RECEIVED_AT
}
_SHAPES = {"bigint": "-?[0-9]+", "int": "-?[0-9]+", "double": "-?[0-9]+([.][0-9]+)?"}


def _field_expr(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _is_valid_type_expr(name: str, kind: str) -> str:
    cast_expr = f"try_cast({_field_expr(name)} AS {kind})"
    return f"coalesce({_field_expr(name)} SIMILAR TO '{_SHAPES[kind]}' AND isfinite({cast_expr}), false)"


_SOUND_HEADER = " AND ".join(
    f"len([n FOR n IN names IF n = '{name}']) = 1" for name in _TYPES
)
_SOUND_VALUES = " AND ".join(
    f"({_field_expr(name)} IN ('', 'NA', 'NaN', 'null') OR {_is_valid_type_expr(name, kind)})"
    for name, kind in _TYPES.items()
)
_VALUES = ", ".join(
    f"CASE WHEN {_is_valid_type_expr(name, kind)} THEN try_cast({_field_expr(name)} AS {kind}) END AS {name}"
    for name, kind in _TYPES.items()
)

_CHECKED_LINES = rf"""(
    WITH lines AS (
        SELECT DISTINCT file_id, line_no, line_text,
               [regexp_replace(trim(f, ' ' || chr(13)), '(?s)^"(.*)"$', '\1')
                FOR f IN string_split(line_text, ',')] AS fields
        FROM payment_file_lines
    ), headers AS (
        SELECT file_id, [IF(f SIMILAR TO '[A-Za-z_]+', lower(f), f) FOR f IN fields] AS names
        FROM lines WHERE line_no = 1
    ), typed AS (
        SELECT *, coalesce({_SOUND_HEADER}, false) AS header_ok, {_VALUES} FROM lines LEFT JOIN headers USING (file_id)
    )
    SELECT *, CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN line_text IS NULL OR trim(line_text, ' ' || chr(13)) = '' THEN 'skipped'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN len(fields) != len(names) THEN 'bad_field_count'
        WHEN NOT ({_SOUND_VALUES}) THEN 'bad_value'
        WHEN sk_id_curr IS NULL THEN 'missing_key'
        ELSE 'accepted' END AS verdict
    FROM typed
)"""

PAYMENT_FILES_INGEST = f"SELECT file_id, line_no, {', '.join(_TYPES)} FROM {_CHECKED_LINES} WHERE verdict = 'accepted'"

_VERDICTS = (
    "skipped",
    "bad_header",
    "bad_field_count",
    "bad_value",
    "missing_key",
    "accepted",
)

PAYMENT_FILES_REPORT = f"""
    SELECT file_id, header_ok, {", ".join(f"count(*) FILTER (verdict = '{name}') AS {name}" for name in _VERDICTS)}
    FROM {_CHECKED_LINES} GROUP BY file_id, header_ok
"""
