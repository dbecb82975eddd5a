"""Manifest-based change detection and file pruning for the applicants to be scored."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.incremental.loads import SINGLE_LOAD, Load
from riskloom.incremental.manifest import Manifest, Checkpoint
from riskloom.operators.frames import union_all
from riskloom.operators.joins import build_id_filter, sort_merge_join
from riskloom.sources.inputs import Inputs, require_unique_applicants
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, HISTORY_TABLES
from riskloom.storage.workspace import checkpointed

_FORMS = "application_test"
_MONTHS = "bureau_balance"
_APPLICANT_KEYED_TABLES = (_FORMS, *HISTORY_TABLES)
_FULL_LOAD = Load()


class ScoringInputs:
    """The current new applications and history tables. Initialization updates their manifests in ``manifest_dir``.

    Monthly bureau balances have a credit ID but no applicant ID. The bureau table is therefore indexed twice: by
    applicant, and by credit so that a changed balance can be mapped to its applicant without a full scan.
    """

    def __init__(self, inputs: Inputs, manifest_dir: str):
        key_by_table = dict.fromkeys(_APPLICANT_KEYED_TABLES, APPLICANT_ID) | {
            _MONTHS: CREDIT_ID
        }
        *manifests, self._credits = run_concurrently(
            inputs.spark,
            *(
                partial(Manifest, inputs, table, key, SINGLE_LOAD, manifest_dir)
                for table, key in key_by_table.items()
            ),
            partial(
                Manifest,
                inputs,
                "bureau",
                CREDIT_ID,
                SINGLE_LOAD,
                f"{manifest_dir}/by_credit",
            ),
        )
        self._inputs = inputs
        self._sources = dict(zip(key_by_table, manifests))
        self.columns = {manifest.table: manifest.columns for manifest in manifests}
        self.marks = {
            manifest.table: manifest.mark(_FULL_LOAD) for manifest in manifests
        }

    def changed_tables(self, checkpoints: dict[str, Checkpoint]) -> list[str]:
        """Return the tables whose rows have changed since ``checkpoints``, an earlier value of :attr:`marks`."""
        return [
            table
            for table, manifest in self._sources.items()
            if not manifest.is_merged(_FULL_LOAD, checkpoints[table])
        ]

    def require_unique(self) -> None:
        """Raise an error unless every application has a unique ID."""
        require_unique_applicants(self._sources[_FORMS].row_counts(), repeats="rows")

    def concerned(self, checkpoints: dict[str, Checkpoint] | None) -> DataFrame:
        """Return the distinct applicants, current or deleted, with changes since ``checkpoints``, or all if None."""
        application_manifest = self._sources[_FORMS]
        if checkpoints is None:
            return checkpointed(application_manifest.keys_under([self.marks[_FORMS]]))

        def get_changed_applicants(table: str) -> DataFrame:
            changed_keys_df = self._sources[table].changed_keys(
                _FULL_LOAD, checkpoints[table]
            )
            if table != _MONTHS:
                return changed_keys_df
            return (
                self._credits.rows_of(build_id_filter(checkpointed(changed_keys_df)))
                .select(APPLICANT_ID)
                .distinct()
            )

        applicants_df = application_manifest.keys_under(
            [checkpoints[_FORMS], self.marks[_FORMS]]
        )
        changed_dfs = map_concurrently(
            self._inputs.spark, get_changed_applicants, self.changed_tables(checkpoints)
        )
        return checkpointed(
            sort_merge_join(
                applicants_df,
                union_all([applicants_df.limit(0), *changed_dfs]),
                APPLICANT_ID,
                "semi",
            )
        )

    def of(self, applicants_df: DataFrame) -> Inputs:
        """Filter the inputs to the given distinct applicants, reading only the files that contain their rows."""
        applicant_filter = build_id_filter(applicants_df)
        filtered_dfs = map_concurrently(
            self._inputs.spark,
            lambda table: self._sources[table].rows_of(applicant_filter),
            _APPLICANT_KEYED_TABLES,
        )
        tables = dict(zip(_APPLICANT_KEYED_TABLES, filtered_dfs))
        credit_filter = build_id_filter(
            checkpointed(tables["bureau"].select(CREDIT_ID).distinct())
        )
        return self._inputs.replacing(
            **tables, **{_MONTHS: self._sources[_MONTHS].rows_of(credit_filter)}
        )
