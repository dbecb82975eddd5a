"""Incremental maintenance of the four history feature tables as monthly loads are added, corrected and deleted.

A delivery is a full snapshot of the five history tables. Applying one compares each month with its committed version,
recomputes the applicants found in either version of a changed month, and commits all four tables atomically.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.features.bureau import fit_bureau_encoder, roll_up_bureau
from riskloom.features.cards import roll_up_cards
from riskloom.features.histories import get_feature_names
from riskloom.features.installments import roll_up_payments
from riskloom.features.pos import roll_up_loans
from riskloom.functions.numbers import finite_array
from riskloom.incremental.bureau import BureauHistory
from riskloom.incremental.loads import MONTHLY_LOADS
from riskloom.incremental.manifest import Manifest, Checkpoint
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import with_columns, project, union_tagged
from riskloom.operators.joins import build_id_filter
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, scratch_scope

# The sources whose features come from a single table.
CONTRACT_HISTORIES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "card": ("credit_card_balance", roll_up_cards),
    "pos": ("pos_cash_balance", roll_up_loans),
    "installment": ("installments_payments", roll_up_payments),
}
SOURCES = ("bureau", *CONTRACT_HISTORIES)

_TABLE_KEYS = {"bureau": APPLICANT_ID, "bureau_balance": CREDIT_ID} | {
    table: APPLICANT_ID for table, _ in CONTRACT_HISTORIES.values()
}


def _to_feature_array(features: DataFrame, output_col: str) -> DataFrame:
    return project(
        features,
        [APPLICANT_ID],
        **{output_col: finite_array(sorted(get_feature_names(features)))},
    )


class _SourceTables:
    """The five source tables of a delivery, compared against the checkpoints of the committed loads."""

    def __init__(
        self,
        inputs: Inputs,
        base_dir: str,
        checkpoints: dict[str, dict[str, Checkpoint]],
    ):
        manifests = map_concurrently(
            inputs.spark,
            lambda table: Manifest(
                inputs, table, _TABLE_KEYS[table], MONTHLY_LOADS, base_dir
            ),
            _TABLE_KEYS,
        )
        self.tables = dict(zip(_TABLE_KEYS, manifests))
        self.bureau = BureauHistory(
            self.tables["bureau"], self.tables["bureau_balance"]
        )
        self._before = {table: checkpoints.get(table, {}) for table in _TABLE_KEYS}
        self._changed = {
            table: {
                load.name: manifest.mark(load)
                for load in manifest.loads
                if not manifest.is_merged(load, self._before[table].get(load.name))
            }
            for table, manifest in self.tables.items()
        }

    @property
    def changes_anything(self) -> bool:
        return any(self._changed.values())

    @property
    def marks(self) -> dict[str, dict[str, Checkpoint]]:
        return {
            table: self._before[table] | self._changed[table] for table in _TABLE_KEYS
        }

    def _touched(self, table: str) -> DataFrame:
        """Return the keys in the old or new version of the table's changed loads."""
        old_checkpoints = [
            checkpoint
            for load_name, checkpoint in self._before[table].items()
            if load_name in self._changed[table]
        ]
        return self.tables[table].keys_under(
            [*old_checkpoints, *self._changed[table].values()]
        )

    def concerned(self, source: str) -> DataFrame:
        if source == "bureau":
            return self.bureau.concerned(
                self._touched("bureau"), self._touched("bureau_balance")
            )
        return checkpointed(self._touched(CONTRACT_HISTORIES[source][0]))

    def features(
        self,
        source: str,
        encoder: CategoryEncoder,
        applicant_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Compute a source's features over all its loads, optionally restricted to ``applicant_ids``."""
        if source == "bureau":
            bureau_dfs = (
                (manifest.rows() for manifest in self.bureau)
                if applicant_ids is None
                else self.bureau.rows_of(applicant_ids)
            )
            return roll_up_bureau(*bureau_dfs, encoder)
        table, roll_up = CONTRACT_HISTORIES[source]
        return roll_up(
            self.tables[table].rows()
            if applicant_ids is None
            else self.tables[table].rows_of(build_id_filter(applicant_ids))
        )


class HistoryFeatureStore:
    """Stores each source's features, their change log and the committed version of each load in one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._store = TableStore(spark, base_dir)

    @property
    def deliveries(self) -> int:
        """The number of deliveries that have changed the tables."""
        return (self._store.mark_of("delivery") or {"number": 0})["number"]

    def apply(self, inputs: Inputs) -> None:
        """Apply a delivery to the feature tables atomically and idempotently.

        The bureau encoder's modes and codes are fitted on the first delivery only, since models are trained on them.
        """
        store = self._store
        last_delivery = store.mark_of("delivery") or {
            "number": 0,
            "loads": {},
            "encoder": f"encoders/{uuid4().hex}",
        }
        delivery_number = last_delivery["number"] + 1
        encoder_dir = f"{store.folder}/{last_delivery['encoder']}"
        with scratch_scope(store.spark):
            # Copy the inputs so that the caller's instance does not cache data parsed into this scratch scope.
            delivery = _SourceTables(
                inputs.replacing(), store.folder, last_delivery["loads"]
            )
            if delivery_number == 1:
                fit_bureau_encoder(delivery.bureau.credits.rows()).save(
                    store.spark, encoder_dir
                )
            elif not delivery.changes_anything:
                return
            encoder = CategoryEncoder.load(store.spark, encoder_dir)
            with store.loading(
                "delivery",
                last_delivery | {"number": delivery_number, "loads": delivery.marks},
            ):
                map_concurrently(
                    store.spark,
                    lambda source: self._restate(
                        source, delivery, encoder, delivery_number
                    ),
                    SOURCES,
                )

    def _restate(
        self,
        source: str,
        delivery: _SourceTables,
        encoder: CategoryEncoder,
        delivery_number: int,
    ) -> None:
        if delivery_number == 1:
            self._store.upsert(
                source, delivery.features(source, encoder), [APPLICANT_ID]
            )
            return
        affected_ids = delivery.concerned(source)
        old_df = _to_feature_array(
            self._store.read(source, only=affected_ids), "old_features"
        )
        new_df = self._store.replace(
            source,
            delivery.features(source, encoder, affected_ids),
            [APPLICANT_ID],
            affected_ids,
        )
        action_expr = "CASE WHEN old_features IS NULL THEN 'insert' WHEN remains THEN 'update' ELSE 'delete' END"
        joined_df = old_df.join(
            project(new_df, [APPLICANT_ID], remains="true"), APPLICANT_ID, "full"
        )
        change_log = project(
            joined_df,
            [APPLICANT_ID, "old_features"],
            action=action_expr,
            delivery=str(delivery_number),
        )
        self._store.append(f"{source}_changes", change_log)

    def features(self, source: str) -> DataFrame:
        """Return the stored features of one of the ``SOURCES``."""
        return self._store.read(source)

    def loads_in_force(self) -> DataFrame:
        """Return the ``row_count`` (0 if deleted) and manifest ``version`` of each committed load, per table."""
        rows = [
            (table, load_name, checkpoint["checksum"][0], checkpoint["version"])
            for table, checkpoints in (
                self._store.mark_of("delivery") or {"loads": {}}
            )["loads"].items()
            for load_name, checkpoint in checkpoints.items()
        ]
        return self._store.spark.createDataFrame(
            rows, "table_name string, load string, row_count long, version string"
        )

    def last_changes(self) -> DataFrame:
        """Return the last delivery's ``action`` and the old and new features, per source and applicant.

        Covers every applicant stored before or after that delivery. Features are sorted by name, with 0 for missing
        values. The array is null if that version of the row does not exist.
        """
        return union_tagged(
            "source", {source: self._last_changes(source) for source in SOURCES}
        )

    def _last_changes(self, source: str) -> DataFrame:
        current_df = _to_feature_array(self.features(source), "new_features")
        if self.deliveries == 1:
            changes_df = with_columns(
                current_df,
                action="'insert'",
                old_features="CAST(NULL AS ARRAY<DOUBLE>)",
            )
        else:
            change_log = self._store.read(f"{source}_changes").where(
                f"delivery = {self.deliveries}"
            )
            fill_unchanged_exprs = {
                "action": "coalesce(action, 'keep')",
                "old_features": "nvl2(action, old_features, new_features)",
            }
            changes_df = with_columns(
                current_df.join(change_log, APPLICANT_ID, "full"),
                **fill_unchanged_exprs,
            )
        return changes_df.select(APPLICANT_ID, "action", "old_features", "new_features")
