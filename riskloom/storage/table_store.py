"""Parquet tables with atomic, exactly-once loads."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.literals import quoted
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import restrict
from riskloom.storage.files import list_names
from riskloom.storage.journal import CommitLog

MAX_PARTS = 16
KEY_BUCKETS = 256

_BOOKKEEPING = (
    StructType()
    .add("_part", "integer")
    .add("_bucket", "integer")
    .add("_deleted", "boolean")
)


def _bucket(key: Sequence[str]) -> str:
    return (
        f"int(pmod(xxhash64(string({quoted(key[0])})), {KEY_BUCKETS}))" if key else "0"
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where("_deleted IS NOT TRUE").drop("_deleted")


class TableStore:
    """A directory of merge-on-read tables that are updated together, in one transaction per load.

    A load writes only its new rows, changed rows and tombstones, as an additional Parquet part, and reads keep
    the latest row per key. Once a table has ``MAX_PARTS`` parts, its newer parts are compacted into one, which
    bounds both the file count and the row versions per key. Files are never deleted, so active readers are unaffected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, folder)
        self._state = self._committed()

    def _committed(self) -> dict:
        return deepcopy(self._journal.latest) or {"loads": {}, "tables": {}}

    def mark_of(self, load: str) -> Any:
        """Return the latest marker recorded for the named load, or None if there is none."""
        return self._state["loads"].get(load)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the store."""
        return table in self._state["tables"]

    @contextmanager
    def loading(
        self, name: str | None = None, marker: Any = True, afresh: bool = False
    ) -> Iterator[None]:
        """Open a load transaction: commit the block's writes atomically, or roll them back if it fails.

        ``marker`` is a JSON value that identifies the merged data, such as a checksum or a batch ID.
        ``afresh`` performs a full refresh, replacing all tables and the load history.
        """
        try:
            if afresh:
                self._state = {"loads": {}, "tables": {}}
            yield
            if name is not None:
                self.note(name, marker)
            self._journal.record(self._state)
        finally:
            self._state = self._committed()

    def note(self, name: str, marker: Any) -> None:
        """Record an additional marker in the open load transaction."""
        self._state["loads"][name] = marker

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], deleted: str = "false"
    ) -> DataFrame:
        """Insert or update rows, which must be unique by ``key``, and read them back.

        Rows that match the SQL predicate ``deleted`` are written as tombstones, which delete their keys.
        """
        parts = self._compacted_parts(table) if self.has_table(table) else []
        flagged_df = with_columns(rows, _deleted=deleted)
        parts = [*parts, self._write_part(table, flagged_df, key, len(parts), loads=1)]
        schema = flagged_df.drop("_deleted").schema.jsonValue()
        self._state["tables"][table] = {
            "key": list(key),
            "schema": schema,
            "parts": parts,
        }
        return _drop_tombstones(self._newest(table, parts[-1:]))

    def replace(
        self, table: str, rows: DataFrame, key: Sequence[str], scope: DataFrame | None
    ) -> DataFrame:
        """:meth:`upsert` rows and delete all others in ``scope`` (distinct key column values; None deletes nothing)."""
        if scope is None or not self.has_table(table):
            return self.upsert(table, rows, key)
        joined_df = with_columns(rows, _deleted="false").join(
            project(self.read(table, only=scope), key), list(key), "full"
        )
        return self.upsert(
            table,
            project(joined_df, [*rows.columns, "_deleted"]),
            key,
            deleted="_deleted IS NULL",
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table, and read them back."""
        return self.upsert(table, rows, key=[])

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, including uncommitted writes from the open load transaction.

        ``only`` holds distinct values to filter on, using key columns if the table has a key, and should be cheap to
        evaluate twice. The filter is applied before the shuffle. Parts are sorted by the hash bucket of their first
        key column, so filtering on a few keys also skips Parquet pages.
        """
        if not self.has_table(table):
            raise FileNotFoundError(f"{self.folder} has no table {table}")
        return _drop_tombstones(
            self._newest(table, self._state["tables"][table]["parts"], only)
        )

    def plus_stored(
        self, table: str, counts_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Sum new counts with the stored counts for the same keys. ``counts_df`` should be cheap to recompute."""
        if not self.has_table(table):
            return counts_df
        sum_exprs = {
            name: f"sum({quoted(name)})"
            for name in counts_df.columns
            if name not in key
        }
        return aggregate(
            counts_df.unionByName(self.read(table, only=project(counts_df, key))),
            key,
            **sum_exprs,
        )

    def unused_parts(self) -> list[str]:
        """List the part directories orphaned by compactions and failed loads, which can be deleted between loads."""
        return [
            f"{self.folder}/{table}/{name}"
            for table, metadata in self._state["tables"].items()
            for name in list_names(self.spark, f"{self.folder}/{table}")
            if all(part["name"] != name for part in metadata["parts"])
        ]

    def _compacted_parts(self, table: str) -> list[dict]:
        """Compact if needed. To limit rewrites, an old part is included only once newer parts hold as many loads."""
        key = self._state["tables"][table]["key"]
        parts = self._state["tables"][table]["parts"]
        if len(parts) < MAX_PARTS:
            return parts
        load_counts = [part["loads"] for part in parts]
        start = next(
            (
                i
                for i in range(len(parts))
                if load_counts[i] <= sum(load_counts[i + 1 :])
            ),
            len(parts) - 2,
        )
        compacted_part = self._write_part(
            table,
            self._newest(table, parts[start:]),
            key,
            start,
            sum(load_counts[start:]),
        )
        return [*parts[:start], compacted_part]

    def _write_part(
        self, table: str, rows: DataFrame, key: Sequence[str], position: int, loads: int
    ) -> dict:
        name = uuid4().hex
        part_df = with_columns(rows, _part=str(position), _bucket=_bucket(key))
        (part_df.sortWithinPartitions("_bucket") if key else part_df).write.parquet(
            f"{self.folder}/{table}/{name}"
        )
        return {"name": name, "loads": loads}

    def _newest(
        self, table: str, parts: Sequence[dict], only: DataFrame | None = None
    ) -> DataFrame:
        key = self._state["tables"][table]["key"]
        schema = self._state["tables"][table]["schema"]
        schema = StructType([*StructType.fromJson(schema), *_BOOKKEEPING])
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{table}/{part['name']}" for part in parts)
        )
        if only is not None:
            bucket_key = key[:1] if key and key[0] in only.columns else []
            key_count, buckets = only.selectExpr(
                "count(*)", f"collect_set({_bucket(bucket_key)})"
            ).first()
            if bucket_key and 0 < len(buckets) <= KEY_BUCKETS // 2:
                df = df.where(f"_bucket IN ({', '.join(map(str, buckets))})")
            df = restrict(df, only, key_count)
        if key and len(parts) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, key))} ORDER BY _part DESC)"
            # Repartition explicitly, or Spark adds a pre-shuffle sort to deduplicate parts that are already unique.
            df = with_columns(
                df.repartition(*map(quoted, key)), _age=row_number_expr
            ).where("_age = 1")
        return df.drop("_part", "_bucket", "_age")
