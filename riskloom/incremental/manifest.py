"""A persisted manifest of an input's files, used to detect added, corrected and deleted loads.

Each new file is scanned once to compute a checksum per load and key. After that it is identified by its path, size
and modification time. Checksums can be subtracted, so the manifest alone determines which keys a correction affects,
including keys whose rows were deleted. Files rewritten with the same content cancel out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from riskloom.functions.checksums import combined_checksum, row_hash
from riskloom.functions.literals import is_in, text
from riskloom.incremental.input_files import is_dataframe_input, open_files
from riskloom.incremental.loads import Load
from riskloom.operators.frames import aggregate, with_columns, project, union_all
from riskloom.operators.joins import RowFilter, build_id_filter, restrict
from riskloom.sources.csv_files import FILE_COLUMN
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import RECEIVED_AT, SchemaError
from riskloom.storage.files import FILE_PATH
from riskloom.storage.journal import CommitLog
from riskloom.storage.workspace import checkpointed, checkpoint_rows

# The state that a store saves for a merged load: its name, its checksum and the manifest version.
Checkpoint = dict
# The checksum of each non-empty load, keyed by load name.
LoadChecksums = dict[str | None, list[int]]

_FILES_SCHEMA = "file string, path string, seen_in string, load string, rows bigint, mixed bigint, summed bigint"

# The sum detects changes that cancel out in the XOR. It uses only the top 20 bits of each hash to avoid overflow.
_CHECKSUM_AGGS = {
    "rows": "count(*)",
    "mixed": "bit_xor(hashed)",
    "summed": "sum(shiftright(hashed, 44))",
}
_CHECKSUM_MERGE_AGGS = {
    "rows": "sum(rows)",
    "mixed": "bit_xor(mixed)",
    "summed": "sum(summed)",
}
_EMPTY_CHECKSUM = [0, 0, 0]


@dataclass(frozen=True)
class ChangeSet:
    """A load's pending changes: the current ``rows`` of the affected ``keys``. ``keys`` is None for a new load."""

    mark: Checkpoint
    rows: DataFrame
    keys: DataFrame | None


@dataclass(frozen=True)
class _DataFrameChecksums:
    """The checksums of an input table provided as a DataFrame."""

    by_key: DataFrame
    by_load: DataFrame
    totals: LoadChecksums


class Manifest:
    """The current state of an input table by file, load and ``key``, stored in ``base_dir`` and refreshed on init.

    ``loads`` is a SQL expression for each row's load name; see :mod:`riskloom.incremental.loads`. Parquet and CSV
    files are read only when they are new or needed; see :mod:`riskloom.incremental.input_files`. A DataFrame is
    scanned once, both to detect changes and to build its manifest.
    """

    def __init__(self, inputs: Inputs, table: str, key: str, loads: str, base_dir: str):
        self.table = table
        self.key = key
        self._load_name = loads
        self._spark = inputs.spark
        self._folder = f"{base_dir}/manifests/{table}"
        df_checksums = (
            self._sum_up(inputs) if is_dataframe_input(inputs, table) else None
        )
        self._source = open_files(inputs, table, f"{self._folder}/parsed")
        self._all_rows = self._source.rows()
        self.columns = self.rows().schema.simpleString()

        commit_log = CommitLog(self._spark, self._folder)
        layout = [self.columns, key, loads]
        last_commit = commit_log.latest or {"layout": None, "loads": {}}
        if df_checksums is None:
            known_files = (
                self._files(last_commit["version"])
                if last_commit["layout"] == layout
                else None
            )
            version = self._record(self._source.listing, known_files)
        else:
            previous_totals = {
                load: checksum
                for load, checksum in last_commit["loads"].items()
                if checksum != _EMPTY_CHECKSUM
            }
            version = (
                None
                if last_commit["layout"] == layout
                and previous_totals == df_checksums.totals
                else self._record_sums(df_checksums)
            )
        if version:
            totals = (
                self._totals(version) if df_checksums is None else df_checksums.totals
            )
            if None in totals:
                raise SchemaError(
                    f"a row of {table} without {RECEIVED_AT} belongs to no load"
                )
            checksums = dict.fromkeys(last_commit["loads"], _EMPTY_CHECKSUM) | totals
            commit_log.record(
                {"version": version, "layout": layout, "loads": checksums}
            )
        self._version = commit_log.latest["version"]
        self._checksums = commit_log.latest["loads"]

    def _by_key(self, df: DataFrame, columns: Sequence[str], **file: str) -> DataFrame:
        """Compute the checksum of ``columns`` per load and key, and per file if a ``file`` expression is given."""
        hashed_df = project(
            df, [self.key], **file, load=self._load_name, hashed=row_hash(columns)
        )
        return aggregate(
            hashed_df, [*file, "load", self.key], **_CHECKSUM_AGGS
        ).sortWithinPartitions("load", self.key)

    def _sum_up(self, inputs: Inputs) -> _DataFrameChecksums:
        """Compute a DataFrame input's checksums in one scan, deriving the table checksum from the per-load ones."""
        df = inputs[self.table]
        by_key = checkpointed(self._by_key(df, df.columns))
        by_load = checkpointed(aggregate(by_key, ["load"], **_CHECKSUM_MERGE_AGGS))
        totals, table_checksum = by_load.selectExpr(
            "collect_list(struct(*))", combined_checksum(*_CHECKSUM_MERGE_AGGS)
        ).first()
        inputs.set_checksum(self.table, table_checksum)
        return _DataFrameChecksums(
            by_key, by_load, {load: checksum for load, *checksum in totals}
        )

    def _record_sums(self, checksums: _DataFrameChecksums) -> str:
        """Write a new manifest version for a DataFrame input and return its ID."""
        version = uuid4().hex
        fingerprint = self._source.stamp
        with_columns(checksums.by_key, file=fingerprint).write.parquet(
            f"{self._folder}/{version}/keys"
        )
        files = with_columns(
            checksums.by_load, file=fingerprint, path="''", seen_in=text(version)
        )
        files.write.parquet(f"{self._folder}/{version}/files")
        return version

    def _record(self, listing: DataFrame, known_files: DataFrame | None) -> str | None:
        """Scan new files and write a new manifest version. Return its ID, or None if no file has changed."""
        version, unchanged_files = uuid4().hex, []
        if known_files is not None:
            comparison_df = listing.join(
                known_files.select("file", "seen_in").distinct(), "file", "full"
            )
            if comparison_df.where("path IS NULL OR seen_in IS NULL").isEmpty():
                return None
            listing, unchanged_files = listing.join(known_files, "file", "anti"), [
                known_files.join(listing, "file", "semi")
            ]

        df = self._all_rows if known_files is None else self._source.rows(listing)
        by_key = self._by_key(df, self.rows().columns, file=FILE_COLUMN)
        by_load = aggregate(
            checkpoint_rows(by_key, f"{self._folder}/{version}/keys"),
            ["file", "load"],
            **_CHECKSUM_MERGE_AGGS,
        )
        new_files = with_columns(listing, seen_in=text(version)).join(
            by_load, "file", "left"
        )
        union_all([new_files, *unchanged_files]).write.parquet(
            f"{self._folder}/{version}/files"
        )
        return version

    def _totals(self, version: str) -> LoadChecksums:
        totals = aggregate(
            self._files(version).where("rows > 0"), ["load"], **_CHECKSUM_MERGE_AGGS
        ).collect()
        return {load: checksum for load, *checksum in totals}

    def _files(self, version: str, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the file index of a manifest version, with one row per file and load."""
        files = self._spark.read.schema(_FILES_SCHEMA).parquet(
            f"{self._folder}/{version}/files"
        )
        return files if loads is None else files.where(is_in("load", loads))

    def _keys_in(self, files: DataFrame) -> DataFrame:
        """Read the per-key checksums for the given rows of :meth:`_files`."""
        files = files.select("file", "load", "seen_in").distinct()
        entry_count, versions, loads = files.selectExpr(
            "count(*)", "collect_set(seen_in)", "collect_set(load)"
        ).first()
        schema = f"file string, load string, {self.key} bigint, rows bigint, mixed bigint, summed bigint"
        paths = [
            f"{self._folder}/{version}/keys" for version in versions or [self._version]
        ]
        keys = (
            self._spark.read.schema(schema).parquet(*paths).where(is_in("load", loads))
        )
        keys_with_origin = with_columns(
            keys,
            _origin=f"xxhash64(file, load, element_at(split({FILE_PATH}, '/'), -3))",
        )
        return restrict(
            keys_with_origin,
            project(files, [], _origin="xxhash64(file, load, seen_in)"),
            entry_count,
        )

    def _rows_in(self, files: DataFrame) -> DataFrame:
        return self._source.rows(files).drop(FILE_COLUMN)

    @property
    def loads(self) -> list[Load]:
        """All current and deleted loads of the table, in chronological order."""
        return [Load.named(name) for name in sorted(self._checksums)]

    def mark(self, load: Load) -> Checkpoint:
        """Return the checkpoint to save after merging the load in its current state."""
        return {
            "load": load.name,
            "checksum": self._checksums.get(load.name, _EMPTY_CHECKSUM),
            "version": self._version,
        }

    def is_merged(self, load: Load, checkpoint: Checkpoint | None) -> bool:
        """Return whether the load's rows are unchanged since ``checkpoint``."""
        return (
            checkpoint is not None
            and checkpoint["checksum"] == self.mark(load)["checksum"]
        )

    def has_rows(self, load: Load) -> bool:
        """Return whether the load currently has any rows."""
        return self.mark(load)["checksum"] != _EMPTY_CHECKSUM

    def row_counts(self) -> DataFrame:
        """Return the row count (``rows``) per file, load and key, including the null key."""
        return self._keys_in(self._files(self._version).where("rows > 0")).select(
            self.key, "rows"
        )

    def rows(self, load: Load | None = None) -> DataFrame:
        """Return all rows, or the rows of one load, reading only the files that contain it."""
        if load is None:
            return self._all_rows.drop(FILE_COLUMN)
        return load.of(self._rows_in(self._files(self._version, [load.name])))

    def rows_of_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Return the rows of several loads in a single scan of only the files that contain them."""
        load_names = [load.name for load in loads]
        return self._rows_in(self._files(self._version, load_names)).where(
            is_in(self._load_name, load_names)
        )

    def rows_of(self, key_filter: RowFilter) -> DataFrame:
        """Return the rows that match ``key_filter`` across all loads, reading only the files that contain them."""
        files = self._files(self._version).where("rows > 0")
        matching_files = key_filter(self._keys_in(files)).select("file").distinct()
        return key_filter(self._rows_in(files.join(matching_files, "file", "semi")))

    def keys_under(self, checkpoints: Sequence[Checkpoint]) -> DataFrame:
        """Return the distinct keys that the loads contained at the given checkpoints."""
        versions = {checkpoint["version"] for checkpoint in checkpoints} or {
            self._version
        }
        files = (
            self._files(
                version,
                [
                    checkpoint["load"]
                    for checkpoint in checkpoints
                    if checkpoint["version"] == version
                ],
            )
            for version in versions
        )
        return self._keys_in(union_all(files)).select(self.key).dropna().distinct()

    def changed_keys(self, load: Load, checkpoint: Checkpoint | None) -> DataFrame:
        """Return the distinct keys whose rows in the load changed since ``checkpoint``, including deleted keys."""
        if checkpoint is None:
            return self.keys_under([self.mark(load)])
        current_files, previous_files = (
            self._files(state["version"], [state["load"]])
            for state in (self.mark(load), checkpoint)
        )
        retractions = with_columns(
            self._keys_in(previous_files.subtract(current_files)),
            rows="-rows",
            summed="-summed",
        )
        net_changes = aggregate(
            self._keys_in(current_files.subtract(previous_files)).unionByName(
                retractions
            ),
            [self.key],
            **_CHECKSUM_MERGE_AGGS,
        )
        return (
            net_changes.where("rows != 0 OR mixed != 0 OR summed != 0")
            .select(self.key)
            .dropna()
        )

    def change(self, load: Load, checkpoint: Checkpoint | None) -> ChangeSet:
        """Return the load's changes since ``checkpoint``, or the full load if it has never been merged."""
        if checkpoint is None:
            return ChangeSet(self.mark(load), self.rows(load), None)
        keys = checkpointed(self.changed_keys(load, checkpoint))
        return ChangeSet(self.mark(load), build_id_filter(keys)(self.rows(load)), keys)
