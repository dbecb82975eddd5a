"""Point-in-time snapshots of the point-of-sale features as of the end of each quarter."""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.features.pos import (
    aggregate_loans_by_applicant,
    aggregate_by_loan,
    merge_loan_totals,
)
from riskloom.functions.dates import utc_quarter
from riskloom.incremental.loads import QUARTERLY_LOADS, Load
from riskloom.incremental.manifest import Manifest
from riskloom.operators.frames import with_columns, project, union_all
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT
from riskloom.storage.files import (
    exists,
    recover_interrupted_replace,
    read_json,
    replacing,
    write_json,
)
from riskloom.storage.journal import CommitLog
from riskloom.storage.workspace import resolve_output_dir

_LINEAGE_FILE = "_built_from.json"


def _aggregate_by_quarter(balances: DataFrame) -> DataFrame:
    return aggregate_by_loan(
        with_columns(balances, quarter=utc_quarter(RECEIVED_AT)), ["quarter"]
    )


class QuarterlyTotals:
    """Stored totals per loan and UTC quarter of arrival. ``quarters`` lists the quarters that have monthly rows.

    New and changed quarters are aggregated on initialization, in a single scan of only the files that contain them.
    """

    def __init__(self, inputs: Inputs, base_dir: str):
        self.spark, self._folder = inputs.spark, base_dir
        self._source = manifest = Manifest(
            inputs, "pos_cash_balance", APPLICANT_ID, QUARTERLY_LOADS, base_dir
        )
        self.quarters = [load for load in manifest.loads if manifest.has_rows(load)]
        self._schema = _aggregate_by_quarter(manifest.rows()).schema

        commit_log = CommitLog(self.spark, base_dir)
        self._parts = dict(commit_log.latest or {})
        stored_lineage = {
            name: partition["built_from"] for name, partition in self._parts.items()
        }
        if stale_quarters := [
            quarter
            for quarter in self.quarters
            if stored_lineage.get(quarter.name) != self._content(quarter)
        ]:
            version = uuid4().hex
            _aggregate_by_quarter(manifest.rows_of_loads(stale_quarters)).write.parquet(
                self._path(version), partitionBy="quarter"
            )
            self._parts |= {
                quarter.name: {"version": version, "built_from": self._content(quarter)}
                for quarter in stale_quarters
            }
            commit_log.record(self._parts)

    def _path(self, version: str) -> str:
        return f"{self._folder}/totals/{version}"

    def _content(self, quarter: Load) -> list:
        return [self._source.columns, self._source.mark(quarter)["checksum"]]

    def _ended_by(self, as_of: date) -> list[Load]:
        return [quarter for quarter in self.quarters if quarter.end.date() <= as_of]

    def content_before(self, as_of: date) -> dict[str, list]:
        """Return JSON-serializable lineage that changes whenever the source rows of :meth:`before` change."""
        return {
            quarter.name: self._content(quarter) for quarter in self._ended_by(as_of)
        }

    def before(self, as_of: date) -> DataFrame:
        """Return the totals of the quarters that ended by the start of ``as_of``."""
        quarters_by_version = {}
        dfs = [self.spark.createDataFrame([], self._schema).limit(0)]
        for quarter in self._ended_by(as_of):
            quarters_by_version.setdefault(
                self._parts[quarter.name]["version"], []
            ).append(quarter.start.date())
        for version, quarter_starts in quarters_by_version.items():
            totals = self.spark.read.schema(self._schema).parquet(self._path(version))
            dfs.append(totals.where(totals.quarter.isin(quarter_starts)))
        return union_all(dfs)


def snapshot_path(base_dir: str, as_of: date) -> str:
    """Return the Parquet partition directory of one snapshot, which can be read independently."""
    return f"{base_dir}/as_of={as_of}"


def _is_current(spark: SparkSession, path: str, lineage: dict[str, list]) -> bool:
    """Return whether a snapshot is complete and its stored lineage matches ``lineage``."""
    recover_interrupted_replace(spark, path)
    return (
        exists(spark, f"{path}/{_LINEAGE_FILE}")
        and read_json(spark, f"{path}/{_LINEAGE_FILE}") == lineage
    )


def build_snapshots(
    totals: QuarterlyTotals, base_dir: str, rebuild: Collection[date] = ()
) -> DataFrame:
    """Write the snapshots that are incomplete, stale or listed in ``rebuild``, and return all snapshots.

    Each snapshot is built from the stored quarterly totals, without reading monthly rows. A row counts from its
    arrival time onward, so inserts, updates and deletes in a quarter invalidate its snapshot and all later ones, but
    no earlier ones. A quarter whose rows were all deleted has no snapshot; its directory remains but is not read.
    """
    spark = totals.spark
    as_of_dates = [quarter.end.date() for quarter in totals.quarters]
    paths = {as_of: snapshot_path(base_dir, as_of) for as_of in as_of_dates}

    def compute_features(as_of: date) -> DataFrame:
        return aggregate_loans_by_applicant(merge_loan_totals(totals.before(as_of)))

    def update_snapshot(as_of: date) -> None:
        if as_of in rebuild or not _is_current(
            spark, paths[as_of], totals.content_before(as_of)
        ):
            with replacing(spark, paths[as_of]) as staging_dir:
                compute_features(as_of).write.parquet(staging_dir)
                write_json(
                    spark,
                    f"{staging_dir}/{_LINEAGE_FILE}",
                    totals.content_before(as_of),
                )

    map_concurrently(spark, update_snapshot, as_of_dates)
    schema = compute_features(date.min).selectExpr("date(NULL) AS as_of", "*").schema
    if not as_of_dates:
        return spark.createDataFrame([], schema)
    return project(
        spark.read.schema(schema).option("basePath", base_dir).parquet(*paths.values()),
        schema.names,
    )


def pos_features_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill quarterly point-in-time snapshots of the point-of-sale features for backtesting."""
    base_dir = resolve_output_dir(spark, output_dir)
    totals = QuarterlyTotals(Inputs(spark, data_dir), f"{base_dir}/pos_quarters")
    return build_snapshots(totals, f"{base_dir}/pos_snapshots")
