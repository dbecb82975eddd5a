"""Test helpers for comparing Spark results with DuckDB and computing model metrics."""

import math
import os
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, float(f"{value:.6g}") if abs(value) > 1e-7 else 0.0)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _base_type_name(field: pa.Field) -> str:
    return str(field.type).partition("[")[0].partition("<")[0]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    dtypes = {field.name: _base_type_name(field) for field in actual.schema}
    assert dtypes == {field.name: _base_type_name(field) for field in expected.schema}
    assert actual.num_rows == expected.num_rows

    columns = sorted(
        dtypes, key=lambda name: (dtypes[name] in ("double", "list"), name)
    )
    actual_rows, expected_rows = (
        sorted(
            map(list, zip(*table.select(columns).to_pydict().values())), key=_sort_key
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert (
            not differences
        ), f"{differences} in the row {dict(zip(columns, expected_row))}"


def roc_auc(labels, scores) -> float:
    """Compute the area under the ROC curve, using average ranks for ties."""
    labels = pd.Series(list(labels))
    ranks = pd.Series(list(scores)).rank()
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def rows_of(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated ``columns`` of a small DataFrame as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(columns.split()).collect()),
        key=lambda row: _sort_key(list(row)),
    )


def to_pandas_by_applicant(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame, indexed and sorted by applicant id."""
    return (
        (data.toArrow() if isinstance(data, DataFrame) else data)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
    )


def read_labels(data_dir: str) -> pd.Series:
    """Read the target label of each training applicant."""
    return to_pandas_by_applicant(
        run_sql("SELECT sk_id_curr, target FROM application_train", data_dir)
    ).target


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def corrupt_file_data(path: Path) -> None:
    """Corrupt a file's data, preserving its size, timestamps and any Parquet footer so only a scan can detect it."""
    file_stat = path.stat()
    content = path.read_bytes()
    start, stop = 0, len(content)
    if path.suffix == ".parquet":
        start = 4
        stop = stop - pq.read_metadata(path).serialized_size - 8
    path.write_bytes(content[:start] + b"\xff" * (stop - start) + content[stop:])
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
