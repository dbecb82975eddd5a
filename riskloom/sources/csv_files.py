"""Read CSV files with headers, matching columns by name and casting them to a declared schema."""

import csv
import logging
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.literals import quoted, text
from riskloom.functions.numbers import finite_or_null
from riskloom.operators.frames import aggregate, project, union_all
from riskloom.sources.csv_records import (
    HAS_QUOTES,
    MAY_HAVE_MULTILINE_FIELD,
    RecordSplitter,
)
from riskloom.sources.schemas import SchemaError, TableSchema
from riskloom.storage.files import FILE_PATH, FILE_STAMP, qualify_path

log = logging.getLogger(__name__)

# Tokens treated as null in any column of a delivery.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# Column that identifies each row's source file.
FILE_COLUMN = "_file"

_PARSING = {"escape": '"', "mode": "FAILFAST"}

# Paths grouped by read strategy: line by line, one task per file, or split into records first.
_FileGroups = tuple[list[str], list[str], list[str]]


def is_missing_token(field: str) -> str:
    """Return a SQL predicate that is true if a string field is null or a missing-value token."""
    return f"coalesce({field}, '') IN ({', '.join(map(text, MISSING_TOKENS))})"


def _parsed(field: str, kind: str) -> str:
    """Return SQL that casts the field to ``kind``, yielding null for invalid values."""
    cast_expr = f"try_cast({field} AS {kind})"
    if kind == "double":
        return finite_or_null(cast_expr)
    if kind in ("int", "bigint"):
        # Tools without nullable integers export 3 as 3.0.
        return f"coalesce({cast_expr}, try_cast(regexp_replace({field}, '[.]0+$', '') AS {kind}))"
    return cast_expr


def _cast_field_expr(table: str, name: str, kind: str) -> str:
    field = quoted(name)
    if kind == "string":
        return f"IF({is_missing_token(field)}, NULL, {field})"
    error_expr = f"raise_error(concat({text(f'{table}.{name} holds a value that is no {kind}: ')}, {field}))"
    return f"IF({is_missing_token(field)}, NULL, coalesce({_parsed(field, kind)}, {error_expr}))"


def _numeric_among(fields: DataFrame, table: str, names: list[str]) -> list[str]:
    """Return the columns whose values are all numeric or missing. Requires one scan of those columns."""
    if not names:
        return []

    def build_stats_expr(field: str) -> str:
        is_number = f"{_parsed(field, 'double')} IS NOT NULL"
        invalid_value = (
            f"IF({is_missing_token(field)} OR {is_number}, NULL, left({field}, 100))"
        )
        return f"struct(count_if({is_number}), count({invalid_value}), min({invalid_value}))"

    numeric_cols = []
    for name, (numeric_count, invalid_count, example) in zip(
        names, fields.selectExpr(*map(build_stats_expr, map(quoted, names))).first()
    ):
        if not invalid_count:
            numeric_cols.append(name)
        elif numeric_count > invalid_count:
            raise SchemaError(
                f"{table}.{name} is mostly numeric, but {invalid_count} of its values are not: {example}"
            )
        else:
            log.warning(
                "the undeclared column %s.%s holds text, and is left out", table, name
            )
    return numeric_cols


def _parse_header(header: str) -> list[str]:
    return [
        name.lower()
        for name in next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    ]


def escape_glob_path(spark: SparkSession, address: str) -> str:
    """Convert a file URI to a qualified path with glob characters escaped, so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", qualify_path(spark, unquote(address)))


def _extract_field_expr(at: int, width: int) -> str:
    """Return SQL for field ``at`` of a single-line record with ``width`` fields. Only quoted lines need the parser."""
    schema_ddl = ", ".join(f"c{index} string" for index in range(width))
    parsed_expr = f"from_csv(value, '{schema_ddl}', map('escape', {text(_PARSING['escape'])})).c{at}"
    return f"IF({HAS_QUOTES}, {parsed_expr}, substring_index(substring_index(value, ',', {at + 1}), ',', -1))"


def _inspect_lines(
    lines_df: DataFrame, first_line: str, undeclared_cols: list[str]
) -> tuple[dict[str, bool], list[str]]:
    """Detect multiline fields and non-numeric values in undeclared columns in a single scan.

    Returns a mapping from each multiline file to whether it exceeds one input split, and the undeclared columns that
    may contain text. All undeclared columns are returned unless every file has one header and one record per line.
    """
    header = _parse_header(first_line)
    header_line = first_line.removesuffix("\r")
    field_exprs = {
        f"field_{index}": _extract_field_expr(header.index(name), len(header))
        for index, name in enumerate(undeclared_cols)
    }
    file_exprs = {
        "file": FILE_PATH,
        "large": "_metadata.file_block_length < _metadata.file_size",
    }
    annotated_df = project(
        lines_df,
        ["value"],
        **file_exprs,
        breaks=MAY_HAVE_MULTILINE_FIELD,
        **field_exprs,
    )
    if not undeclared_cols:
        return (
            dict(annotated_df.where("breaks").select(*file_exprs).distinct().collect()),
            [],
        )

    def may_contain_text(field: str) -> str:
        is_valid = f"is_header OR {is_missing_token(field)} OR {_parsed(field, 'double')} IS NOT NULL"
        return (
            f"bool_or(breaks) OR count_if(is_header) != 1 OR NOT bool_and({is_valid})"
        )

    flagged_df = annotated_df.withColumn("is_header", col("value") == header_line)
    file_stats_df = aggregate(
        flagged_df,
        list(file_exprs),
        breaks="bool_or(breaks)",
        **{name: may_contain_text(name) for name in field_exprs},
    )
    flagged_files = file_stats_df.where(" OR ".join(field_exprs)).collect()
    suspect_cols = [
        name
        for name, field in zip(undeclared_cols, field_exprs)
        if any(row[field] for row in flagged_files)
    ]
    return {row.file: row.large for row in flagged_files if row.breaks}, suspect_cols


def _group_files_by_line_breaks(
    lines_df: DataFrame, paths: list[str], is_large_by_file: dict[str, bool]
) -> _FileGroups:
    """Group paths into files without multiline fields, multiline files within one split, and larger multiline files."""
    if not is_large_by_file:
        return paths, [], []
    spark = lines_df.sparkSession
    file_paths = sorted(escape_glob_path(spark, uri) for uri in lines_df.inputFiles())
    is_large_by_path = {
        escape_glob_path(spark, uri): is_large
        for uri, is_large in is_large_by_file.items()
    }
    return tuple(
        [path for path in file_paths if is_large_by_path.get(path) is group]
        for group in (None, False, True)
    )


def _read_raw_fields(
    spark: SparkSession, table: str, files: _FileGroups, header: list[str]
) -> DataFrame:
    """Read all records as string columns, with the source file in ``FILE_COLUMN``."""
    string_schema = StructType([StructField(name, StringType()) for name in header])
    dfs = []
    single_line_paths, single_task_paths, splitter_paths = files
    if splitter_paths:
        splitter = RecordSplitter(spark, splitter_paths)
        if any(_parse_header(line) != header for line in splitter.headers()):
            raise SchemaError(f"the files of {table} have different headers")
        for name in splitter.irregular:
            log.warning("%s has stray quotes, and is read by a single task", name)
            single_task_paths.append(escape_glob_path(spark, name))
        parsed_df = splitter.records().withColumn(
            "fields", from_csv("record", string_schema.toDDL(), _PARSING)
        )
        dfs.append(parsed_df.selectExpr("fields.*", f"stamp AS {FILE_COLUMN}"))
    options = {"header": True, "enforceSchema": False, **_PARSING}
    for paths, multi_line in ((single_line_paths, False), (single_task_paths, True)):
        if paths:
            records_df = spark.read.csv(
                paths, string_schema, multiLine=multi_line, **options
            )
            dfs.append(project(records_df, header, **{FILE_COLUMN: FILE_STAMP}))
    return union_all(dfs)


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: TableSchema,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read multiple paths like :func:`read_csv`, adding each row's source file stamp as ``FILE_COLUMN``."""
    first_line = spark.read.text(paths := list(paths), lineSep="\n").first()
    if first_line is None:
        raise SchemaError(f"{paths[0]} has no header")
    header = _parse_header(first_line.value)
    declared_types, undeclared_cols = schema.match(header)
    may_contain_text = undeclared_cols or "string" in declared_types.values()
    if may_contain_text and multi_line is None:
        lines_df = spark.read.text(paths)
        is_large_by_file, suspect_cols = _inspect_lines(
            lines_df, first_line.value, undeclared_cols
        )
        file_groups = _group_files_by_line_breaks(lines_df, paths, is_large_by_file)
    else:
        suspect_cols = undeclared_cols
        file_groups = (
            ([], [], paths) if may_contain_text and multi_line else (paths, [], [])
        )
    raw_df = _read_raw_fields(spark, schema.name, file_groups, header)
    dropped_cols = set(suspect_cols).difference(
        _numeric_among(raw_df, schema.name, suspect_cols)
    )
    types = declared_types | {
        name: "double" for name in undeclared_cols if name not in dropped_cols
    }
    return project(
        raw_df,
        [FILE_COLUMN],
        **{
            name: _cast_field_expr(schema.name, name, dtype)
            for name, dtype in types.items()
        },
    )


def read_csv(
    spark: SparkSession, path: str, schema: TableSchema, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, ignoring column order and case.

    A missing column raises immediately; a wrong field count or a value that cannot be cast fails the job
    that reads it. An undeclared column is read as double if it is fully numeric, raises immediately if it is
    only mostly numeric, and is otherwise dropped with a warning.

    Files are split across tasks even if they have multiline fields, at the cost of shuffling the splits that contain
    them. ``multi_line`` declares whether such fields exist; if it is None, an extra scan detects them per file.
    """
    return read_csv_files(spark, [path], schema, multi_line).drop(FILE_COLUMN)
