"""Validate and ingest payment files that arrive as raw lines, each file with its own header.

Spark's CSV reader requires the same column order in all files and does not report why it rejects a line, so lines
are split and cast in SQL. Work is parallelized by line rather than by file, so a huge file does not cause a straggler.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.functions.checksums import row_hash
from riskloom.functions.numbers import is_finite
from riskloom.operators.frames import aggregate, with_columns, project, union_all
from riskloom.operators.joins import find_hot_keys, lookup_join, restrict
from riskloom.sources.csv_files import is_missing_token
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT, SCHEMAS
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, resolve_output_dir, scratch_scope

PAYMENT_TYPES = {
    name: dtype
    for name, dtype in SCHEMAS["installments_payments"].types.items()
    if name != RECEIVED_AT
}
REJECTION_REASONS = ("bad_header", "bad_field_count", "bad_value", "missing_key")
LINE_STATUSES = ("skipped", *REJECTION_REASONS, "accepted")

_LINE_COLUMNS = ["file_id", "line_no", "line_text"]
_FIELDS_EXPR = "split(line_text, ',', -1)"


def _trim_expr(value: str) -> str:
    return rf"btrim({value}, ' \r')"


def _content(field: str) -> str:
    """Return SQL that trims spaces and carriage returns from a field, then strips one pair of enclosing quotes."""
    trimmed = _trim_expr(field)
    return f"""IF({trimmed} LIKE '"%"', substring({trimmed}, 2, length({trimmed}) - 2), {trimmed})"""


def _number(field: str, dtype: str) -> str:
    """Return SQL that casts a plain decimal number to ``dtype``, yielding null if it is invalid or out of range."""
    cast_expr = f"try_cast({field} AS {dtype})"
    if dtype == "double":
        return rf"IF({field} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' AND {is_finite(cast_expr)}, {cast_expr}, NULL)"
    return rf"IF({field} RLIKE r'\A-?[0-9]+\z', {cast_expr}, NULL)"


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each header's ``width``, column positions, and whether every required column appears exactly once."""
    # Avoid lower(), which would also map non-ASCII letters such as the Kelvin sign to a valid column name.
    name_expr = (
        f"translate({_content('field')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    headers_df = lines_df.where("line_no = 1").select(_LINE_COLUMNS).distinct()
    required_names = ", ".join(f"'{column}'" for column in sorted(PAYMENT_TYPES))
    return project(
        with_columns(
            headers_df, names=f"transform({_FIELDS_EXPR}, field -> {name_expr})"
        ),
        ["file_id"],
        width="size(names)",
        header_ok=f"sort_array(filter(names, name -> name IN ({required_names}))) = array({required_names})",
        **{
            f"at_{column}": f"int(array_position(names, '{column}')) - 1"
            for column in PAYMENT_TYPES
        },
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``header_ok``, the typed values and a ``verdict`` status, which is null for headers."""
    hot_files = find_hot_keys(lines_df, ["file_id"])
    joined_df = lookup_join(
        lines_df.select(_LINE_COLUMNS).distinct(),
        _parse_headers(lines_df),
        ["file_id"],
        "left",
        hot_files,
    )
    split_df = with_columns(
        joined_df, fields=_FIELDS_EXPR, header_ok="coalesce(header_ok, false)"
    )
    text_df = with_columns(
        split_df,
        **{
            f"text_{name}": _content(f"get(fields, at_{name})")
            for name in PAYMENT_TYPES
        },
    )
    typed_df = with_columns(
        text_df,
        **{
            name: _number(f"text_{name}", dtype)
            for name, dtype in PAYMENT_TYPES.items()
        },
    )

    has_invalid_value = " OR ".join(
        f"({name} IS NULL AND NOT {is_missing_token(f'text_{name}')})"
        for name in PAYMENT_TYPES
    )
    status_expr = f"""CASE
        WHEN line_no <= 1 THEN NULL
        WHEN coalesce({_trim_expr("line_text")}, '') = '' THEN 'skipped'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN size(fields) != width THEN 'bad_field_count'
        WHEN {has_invalid_value} THEN 'bad_value'
        WHEN {APPLICANT_ID} IS NULL THEN 'missing_key'
        ELSE 'accepted'
    END"""
    return project(
        typed_df, [*_LINE_COLUMNS, "header_ok", *PAYMENT_TYPES], verdict=status_expr
    )


def count_line_statuses(validated_df: DataFrame) -> DataFrame:
    """Return each file's header validity and line count per status."""
    count_exprs = {
        status: f"count_if(verdict = '{status}')" for status in LINE_STATUSES
    }
    return aggregate(
        validated_df, ["file_id"], header_ok="bool_or(header_ok)", **count_exprs
    )


def _fingerprint_lines(lines_df: DataFrame) -> DataFrame:
    return project(
        lines_df, ["file_id"], fingerprint=row_hash(["line_no", "line_text"])
    )


def ingest_files(store: TableStore, lines_df: DataFrame) -> DataFrame:
    """Ingest new or corrected files within an open load, and return the distinct affected applicant ids.

    Accepted lines go to the ``payments`` table and rejected lines, with their text and reason, to ``quarantine``;
    ``files`` stores per-file counts. A file is skipped if all its incoming lines were already ingested. Otherwise it
    must be supplied in full, and replaces all rows from its previous version.
    """
    changed_files_df, previous_payment_dfs = None, []
    if store.has_table("lines"):
        new_lines_df = _fingerprint_lines(lines_df).join(
            store.read("lines"), ["file_id", "fingerprint"], "left_anti"
        )
        changed_files_df = checkpointed(new_lines_df.select("file_id").distinct())
        lines_df = restrict(lines_df, changed_files_df)
        previous_payment_dfs = [store.read("payments", only=changed_files_df)]
    validated_df = checkpointed(validate_lines(lines_df))
    accepted_df = validated_df.where("verdict = 'accepted'").select(
        "file_id", "line_no", *PAYMENT_TYPES
    )
    rejected_df = project(
        validated_df.where(validated_df.verdict.isin(*REJECTION_REASONS)),
        _LINE_COLUMNS,
        reason="verdict",
    )
    payments_df, *_ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "payments",
            accepted_df,
            [APPLICANT_ID, "file_id", "line_no"],
            changed_files_df,
        ),
        lambda: store.replace(
            "quarantine", rejected_df, ["file_id", "line_no"], changed_files_df
        ),
        lambda: store.replace(
            "lines",
            _fingerprint_lines(validated_df),
            ["file_id", "fingerprint"],
            changed_files_df,
        ),
        lambda: store.upsert("files", count_line_statuses(validated_df), ["file_id"]),
    )
    return (
        union_all([payments_df, *previous_payment_dfs]).select(APPLICANT_ID).distinct()
    )


def payment_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw payment CSV files with varying headers into typed rows, and quarantine invalid lines."""
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/payment_files")
    with scratch_scope(spark), store.loading():
        ingest_files(store, Inputs(spark, data_dir)["payment_file_lines"])
    return store.read("payments")


def payment_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report for each payment file's sender, counting accepted lines and rejected lines by reason."""
    return count_line_statuses(
        validate_lines(Inputs(spark, data_dir)["payment_file_lines"])
    )
