"""Input tables for a run, validated against their declared schemas."""

from collections.abc import Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.checksums import checksum, row_hash
from riskloom.functions.literals import quoted
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    numeric_columns,
    project,
    union_tagged,
)
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LABEL,
    SCHEMAS,
    SchemaError,
)
from riskloom.storage.files import exists, find_case_insensitive
from riskloom.storage.workspace import checkpoint_rows


def conform_to_schema(rows: DataFrame, table: str, /, **extra_exprs: str) -> DataFrame:
    """Apply the table's declared column names, types and order, append ``extra_exprs``, and convert NaN to null.

    Undeclared numeric columns follow the declared ones, and other undeclared columns are dropped.
    All downstream code expects inputs in this form.
    """
    declared_types, undeclared_cols = SCHEMAS[table].match(rows.columns)
    numeric_cols = {name.lower() for name in numeric_columns(rows)}
    actual_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    types = declared_types | {
        name: actual_types[name] for name in undeclared_cols if name in numeric_cols
    }
    cast_exprs = {
        name: f"CAST({quoted(name)} AS {dtype})" for name, dtype in types.items()
    }
    return nan_to_null(project(rows, [], **cast_exprs, **extra_exprs))


def undeclared_columns(rows: DataFrame, table: str) -> list[str]:
    """Return the numeric columns that are not in the table's declared schema."""
    return numeric_columns(rows, without=list(SCHEMAS[table].types))


def require_unique_applicants(applications: DataFrame, repeats: str = "1") -> None:
    """Raise if any applicant id is null or duplicated, since it is the join key between scores and labels.

    ``repeats`` is a SQL expression for the number of applications that each row represents.
    """
    counts_df = aggregate(applications, [APPLICANT_ID], forms=f"sum({repeats})")
    invalid_row = counts_df.where(f"forms > 1 OR {APPLICANT_ID} IS NULL").first()
    if invalid_row is not None:
        raise SchemaError(
            f"application ids must be present and unique, unlike {invalid_row[APPLICANT_ID]}"
        )


def read_csv_input(
    spark: SparkSession, folder: str, table: str, multi_line: bool | None = None
) -> DataFrame:
    """Read an input table from ``<table>.csv`` in a folder, matching the file name case-insensitively."""
    path = find_case_insensitive(spark, folder, f"{table}.csv")
    if path is None:
        raise FileNotFoundError(f"{folder} has no table {table}")
    return read_csv(spark, path, SCHEMAS[table], multi_line)


class Inputs:
    """Provides tables by name, from ``<name>.parquet`` or ``<name>.csv`` in a folder, or from supplied DataFrames.

    Tables are loaded lazily, so a job needs only the tables that it reads. CSV is parsed once and checkpointed
    to the shared folder, since a run reads most tables several times and selects few columns.
    ``multi_line`` declares whether CSV fields contain line breaks, which skips the detection scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        multi_line: bool | None = None,
        **dfs: DataFrame,
    ):
        self.spark = spark
        self.folder = folder
        self.multi_line = multi_line
        self._given = dfs
        self._tables = {
            table: conform_to_schema(df, table) for table, df in dfs.items()
        }
        self._checksums: dict[str, int | list[int]] = {}
        self._unique: set[str] = set()
        self._opening, self._summing = (
            {table: Lock() for table in SCHEMAS} for _ in range(2)
        )

    def __getitem__(self, table: str) -> DataFrame:
        with self._opening[table]:
            if table not in self._tables:
                self._tables[table] = conform_to_schema(self._open(table), table)
        return self._tables[table]

    def scan(self, table: str, condition: str) -> DataFrame:
        """Return the rows matching a condition, applied before NaN-to-null conversion to allow predicate pushdown."""
        return conform_to_schema(self._open(table).where(condition), table)

    def parquet_path(self, table: str) -> str | None:
        """Return the table's Parquet path, or None if it was supplied as a DataFrame or does not exist as Parquet."""
        path = f"{self.folder}/{table}.parquet"
        return (
            path
            if self.folder is not None
            and table not in self._given
            and exists(self.spark, path)
            else None
        )

    def csv_path(self, table: str) -> str | None:
        """Return the table's CSV path, or None if it was supplied as a DataFrame or also exists as Parquet."""
        if (
            self.folder is None
            or table in self._given
            or self.parquet_path(table) is not None
        ):
            return None
        return find_case_insensitive(self.spark, self.folder, f"{table}.csv")

    def checksum(self, table: str) -> int | list[int]:
        """Return a checksum of the table's rows for change detection. Computed in one scan and cached."""
        df = self[table]
        with self._summing[table]:
            if table not in self._checksums:
                hashed_df = project(df, [], hashed=row_hash(df.columns))
                self._checksums[table] = hashed_df.selectExpr(
                    checksum("hashed")
                ).first()[0]
        return self._checksums[table]

    def set_checksum(self, table: str, value: int | list[int]) -> None:
        """Cache a precomputed checksum to avoid scanning the table."""
        self._checksums[table] = value

    def require_unique(self, table: str) -> None:
        """Validate that applicant ids are non-null and unique, once per table."""
        if table not in self._unique:
            require_unique_applicants(self[table])
            self._unique.add(table)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables, listing their files concurrently."""
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.__getitem__, names)))

    def replacing(self, **dfs: DataFrame) -> "Inputs":
        """Return a copy with some tables overridden, e.g. for a holdout set or an earlier snapshot."""
        inputs = Inputs(self.spark, self.folder, self.multi_line, **dfs)
        inputs._given, inputs._tables = self._given | dfs, self._tables | inputs._tables
        inputs._checksums = {
            table: value for table, value in self._checksums.items() if table not in dfs
        }
        inputs._unique = self._unique - dfs.keys()
        return inputs

    def labels(self) -> DataFrame:
        """Return the id and label of each training applicant."""
        return self["application_train"].select(APPLICANT_ID, LABEL)

    def applications(self) -> DataFrame:
        """Union the train and test applications, tagged by ``population``. The label is null for test rows."""
        train_df, test_df = self.tables(APPLICATION_TABLES.values()).values()
        test_df = with_columns(test_df, target="CAST(NULL AS INT)")
        common_cols = [name for name in train_df.columns if name in test_df.columns]
        return union_tagged(
            "population",
            {
                "train": project(train_df, common_cols),
                "test": project(test_df, common_cols),
            },
        )

    def _open(self, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table]
        if self.folder is None:
            raise FileNotFoundError(f"the table {table} was not given")
        if (path := self.parquet_path(table)) is not None:
            return self.spark.read.parquet(path)
        return checkpoint_rows(
            read_csv_input(self.spark, self.folder, table, self.multi_line)
        )
