"""Incremental tables that store each load's partial aggregate alongside the final result for each key.

The result depends only on the partial aggregates, so merging a load never reads the source rows of another load.
A corrected or deleted load replaces its own partial aggregates, and a key with none left is deleted.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.concurrency import map_concurrently
from riskloom.functions.literals import quoted, text
from riskloom.incremental.loads import Load
from riskloom.incremental.manifest import ChangeSet, Manifest
from riskloom.operators.frames import project
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalTableSpec:
    """Definition of the incrementally maintained table ``name``.

    ``contribute`` aggregates a load to one row per ``key``. ``combine`` adds the result columns, computed from
    ``by_load``, a map from each load's name to a struct holding its partial aggregate.
    """

    name: str
    key: str
    contribute: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def _set(
        self,
        store: TableStore,
        load_name: str,
        partial_agg_df: DataFrame,
        keys: DataFrame | None,
    ) -> DataFrame:
        struct_fields = ", ".join(
            quoted(name) for name in partial_agg_df.columns if name != self.key
        )
        updates_df = project(
            partial_agg_df,
            [self.key],
            by_load=f"map({text(load_name)}, struct({struct_fields}))",
        )
        if store.has_table(self.name):
            existing_df = store.read(
                self.name,
                only=partial_agg_df.select(self.key) if keys is None else keys,
            )
            other_loads_df = project(
                existing_df,
                [self.key],
                others=f"map_filter(by_load, (name, own) -> name != {text(load_name)})",
            )
            merged_map_expr = "coalesce(map_concat(others, by_load), others, by_load)"
            joined_df = updates_df.join(
                other_loads_df, self.key, "left" if keys is None else "full"
            )
            updates_df = project(joined_df, [self.key], by_load=merged_map_expr)
        return store.upsert(
            self.name, self.combine(updates_df), [self.key], deleted="size(by_load) = 0"
        )

    def merge(
        self,
        store: TableStore,
        load_name: str,
        df: DataFrame,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Replace an open load's partial aggregates for the distinct ``keys`` with those computed from ``df``.

        ``keys`` defaults to the keys in ``df``. Returns the stored rows for the keys that were not deleted.
        """
        return self._set(store, load_name, checkpointed(self.contribute(df)), keys)

    def follow(
        self, store: TableStore, manifest: Manifest, loads: Iterable[Load] | None = None
    ) -> None:
        """Merge new, corrected and deleted loads sequentially, skipping unchanged ones.

        A change to the source columns triggers a full rebuild of the table.
        """
        loads = list(loads or manifest.loads or [Load()])
        needs_rebuild = store.mark_of("columns") != manifest.columns
        if needs_rebuild and store.has_table(self.name):
            log.warning(
                "the columns of %s have changed, so the table %s is built anew",
                manifest.table,
                self.name,
            )
        checkpoints = {
            load: None if needs_rebuild else store.mark_of(load.name) for load in loads
        }

        def aggregate_changes(load: Load) -> tuple[Load, ChangeSet, DataFrame]:
            change_set = manifest.change(load, checkpoints[load])
            return load, change_set, checkpointed(self.contribute(change_set.rows))

        pending_loads = [
            load for load in loads if not manifest.is_merged(load, checkpoints[load])
        ]
        for load, change_set, partial_agg_df in map_concurrently(
            store.spark, aggregate_changes, pending_loads
        ):
            with store.loading(
                load.name,
                change_set.mark,
                afresh=needs_rebuild and load == pending_loads[0],
            ):
                store.note("columns", manifest.columns)
                self._set(store, load.name, partial_agg_df, change_set.keys)
