"""File-level access to input tables, so that a subset of files can be read without scanning the rest."""

from collections.abc import Sequence
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import is_in, quoted, text
from riskloom.operators.frames import with_columns, project, union_all
from riskloom.operators.joins import build_id_filter
from riskloom.sources.csv_files import FILE_COLUMN, escape_glob_path, read_csv_files
from riskloom.sources.inputs import Inputs, conform_to_schema
from riskloom.sources.schemas import SCHEMAS
from riskloom.storage.files import FILE_PATH, FILE_STAMP, is_folder
from riskloom.storage.journal import CommitLog

# Maximum number of paths listed in a scan filter. Above this, the filter uses a min/max path range instead.
MAX_NAMED_FILES = 20_000


class InputFiles(Protocol):
    """An input table's files. ``listing`` has each file's ``path`` and a ``file`` fingerprint for change detection."""

    listing: DataFrame

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """Return schema-conformed rows with ``FILE_COLUMN``, from all files or from a superset of ``files``."""


def _list_files(spark: SparkSession, path: str, nested: bool) -> DataFrame:
    # Only metadata (path, size, modification time) is selected, so no file is opened.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=nested)
    return project(files_df, [], file=FILE_STAMP, path=FILE_PATH)


class ParquetFiles:
    """Parquet input files, read in place."""

    def __init__(self, spark: SparkSession, table: str, path: str):
        self._table = table
        self._source = spark.read.parquet(path)
        self._is_folder = is_folder(spark, path)
        self.listing = _list_files(spark, path, nested=True)

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """See :class:`InputFiles`."""
        selected_df = (
            self._source.where(self._naming(files))
            if files is not None and self._is_folder
            else self._source
        )
        return conform_to_schema(selected_df, self._table, **{FILE_COLUMN: FILE_STAMP})

    @staticmethod
    def _naming(files: DataFrame) -> str:
        paths = [
            path
            for [path] in files.select("path")
            .distinct()
            .limit(MAX_NAMED_FILES + 1)
            .collect()
        ]
        if len(paths) <= MAX_NAMED_FILES:
            return is_in(FILE_PATH, paths)
        min_path, max_path = map(
            text, files.selectExpr("min(path)", "max(path)").first()
        )
        return f"{FILE_PATH} >= {min_path} AND {FILE_PATH} <= {max_path}"


class CsvFiles:
    """CSV input files, parsed once and cached as typed Parquet in ``cache_dir`` for later reads.

    New and modified files are parsed on initialization. If their schema differs from the cached one, all files are
    parsed again and must share a schema. A parse error fails the run and leaves the cache unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        cache_dir: str,
        multi_line: bool | None = None,
    ):
        self._spark = spark
        self._table = table
        self._path = path
        self._folder = cache_dir
        self._multi_line = multi_line
        self._journal = CommitLog(spark, cache_dir)
        self.listing = _list_files(spark, path, nested=False)
        if self._journal.latest is None:
            self._copy(self._parsed([path]), self.listing)
        else:
            self._follow(self._copies())

    def _follow(self, cached_files: DataFrame) -> None:
        new_files = self.listing.join(cached_files, "file", "anti")
        unchanged_files = cached_files.join(self.listing, "file", "semi")
        if paths := [
            escape_glob_path(self._spark, path)
            for [path] in new_files.select("path").collect()
        ]:
            parsed_df = self._parsed(paths)
            if dict(parsed_df.dtypes) == dict(self._journal.latest["columns"]):
                self._copy(parsed_df, new_files, unchanged_files)
            else:
                self._copy(self._parsed([self._path]), self.listing)

    def _parsed(self, paths: Sequence[str]) -> DataFrame:
        return read_csv_files(
            self._spark, paths, SCHEMAS[self._table], self._multi_line
        )

    def _copy(
        self, df: DataFrame, files: DataFrame, *unchanged_files: DataFrame
    ) -> None:
        """Cache the rows parsed from ``files`` and commit a file index that also includes ``unchanged_files``."""
        version = uuid4().hex
        with_columns(df, _copy=f"xxhash64({FILE_COLUMN}, '{version}')").write.parquet(
            f"{self._folder}/{version}/rows"
        )
        file_index = union_all(
            [project(files, ["file"], parsed_in=text(version)), *unchanged_files]
        )
        file_index.write.parquet(f"{self._folder}/{version}/files")
        self._journal.record({"version": version, "columns": df.dtypes})

    def _copies(self) -> DataFrame:
        path = f"{self._folder}/{self._journal.latest['version']}/files"
        return self._spark.read.schema("file string, parsed_in string").parquet(path)

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """See :class:`InputFiles`."""
        commit = self._journal.latest
        requested_files = self._copies().join(
            (self.listing if files is None else files).select("file"), "file", "semi"
        )
        versions = requested_files.selectExpr("collect_set(parsed_in)").first()[0] or [
            commit["version"]
        ]
        schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in commit["columns"]
        )
        paths = [f"{self._folder}/{version}/rows" for version in versions]
        cached_df = self._spark.read.schema(f"{schema}, _copy bigint").parquet(*paths)
        file_filter = build_id_filter(
            project(requested_files, [], _copy="xxhash64(file, parsed_in)")
        )
        return conform_to_schema(
            file_filter(cached_df).drop("_copy"),
            self._table,
            **{FILE_COLUMN: FILE_COLUMN},
        )


class DataFrameInput:
    """A DataFrame exposed as a single file. ``stamp`` is its checksum, which needs a scan unless ``inputs`` has it."""

    def __init__(self, inputs: Inputs, table: str):
        self.stamp = fingerprint = text(str(inputs.checksum(table)))
        self._rows = with_columns(inputs[table], **{FILE_COLUMN: fingerprint})
        self.listing = inputs.spark.sql(f"SELECT {fingerprint} AS file, '' AS path")

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """See :class:`InputFiles`."""
        return self._rows


def is_dataframe_input(inputs: Inputs, table: str) -> bool:
    """Return whether the table has no Parquet or CSV path, so :func:`open_files` treats it as a DataFrame."""
    return inputs.parquet_path(table) is None and inputs.csv_path(table) is None


def open_files(inputs: Inputs, table: str, cache_dir: str) -> InputFiles:
    """Return the :class:`InputFiles` for the table's format. Parsed CSV files are cached in ``cache_dir``."""
    if (path := inputs.parquet_path(table)) is not None:
        return ParquetFiles(inputs.spark, table, path)
    if (path := inputs.csv_path(table)) is not None:
        return CsvFiles(inputs.spark, table, path, cache_dir, inputs.multi_line)
    return DataFrameInput(inputs, table)
