"""Tests that incremental runs on a partial and then a complete input match a single run on the complete input."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.incremental import sql as incremental_sql
from riskloom.incremental.installments import rescore_changed_applicants
from riskloom.incremental.loads import RowsRemovedError
from riskloom.incremental.snapshots import pos_features_backfill
from riskloom.incremental.submission import refresh_submission
from riskloom.jobs import find_jobs
from riskloom.models.search import NO_SEARCH
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import Ensemble
from riskloom.scoring.submission import read_submission
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICATION_TABLES, MODEL_INPUTS
from riskloom.streaming import sql as stream_sql
from riskloom.streaming.applications import stream_application_scoring
from riskloom.streaming.features import stream_installment_features
from riskloom.streaming.monitors import stream_request_coverage
from tests.comparing import assert_same_rows, to_pandas_by_applicant, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables

CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def write_table_subset(
    directory: Path, is_excluded, whole=("application_train",)
) -> str:
    """Write the edge-case tables, omitting rows for which ``is_excluded(index, received_at)`` is true.

    Tables listed in ``whole`` are written unfiltered.
    """
    full_tables = generate_edge_case_rows(seed=1)
    tables = {
        table: [
            row
            for i, row in enumerate(rows)
            if not is_excluded(i, row.get("received_at") or CUTOFF)
        ]
        for table, rows in full_tables.items()
        if table != "payment_file_lines"
    }
    return write_tables(
        directory, **tables | {table: full_tables[table] for table in whole}
    )


@pytest.fixture(scope="module")
def ragged_dir(tmp_path_factory) -> str:
    """Omit rows after the cutoff, plus every third row to simulate late arrivals with older or tied timestamps."""
    return write_table_subset(
        tmp_path_factory.mktemp("ragged"), lambda i, ts: ts > CUTOFF or i % 3 == 0
    )


@pytest.fixture(scope="module")
def settled_dir(tmp_path_factory) -> str:
    """Include all rows before the cutoff and half of the rows at or after it."""
    return write_table_subset(
        tmp_path_factory.mktemp("settled"), lambda i, ts: ts >= CUTOFF and i % 2 == 0
    )


def list_files(directory: Path, pattern: str = "*") -> set[Path]:
    return set(Path(directory).rglob(pattern))


@pytest.mark.parametrize(
    ("name", "first"),
    [
        ("installment_features_upsert", "ragged_dir"),
        ("bureau_features_refresh", "ragged_dir"),
        ("bureau_features_refresh", "settled_dir"),
        ("bureau_latest_upsert", "ragged_dir"),
        ("pos_features_backfill", "ragged_dir"),
    ],
)
def test_merge_handles_late_arriving_rows_and_rerun_is_noop(
    spark, request, odd_dir, tmp_path, name, first
):
    job = find_jobs()[name]
    for data_dir in (request.getfixturevalue(first), odd_dir):
        job(spark, data_dir, str(tmp_path))
    files_before = list_files(tmp_path)
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        run_sql(getattr(incremental_sql, name.upper()), odd_dir),
    )
    assert list_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "name",
    [
        "payment_files_feature_merge",
        "stream_installment_features",
        "stream_card_features",
        "stream_bureau_status",
        "stream_application_bureau_match",
        "stream_null_audit",
    ],
)
def test_processes_rows_added_to_source_file_between_runs(
    spark, ragged_dir, odd_dir, tmp_path, name
):
    for data_dir in (ragged_dir, odd_dir):
        actual = find_jobs()[name](spark, data_dir, str(tmp_path))
    sql_module = stream_sql if name.startswith("stream") else incremental_sql
    assert_same_rows(actual, run_sql(getattr(sql_module, name.upper()), odd_dir))


def test_requests_and_retries_added_to_source_file_are_counted_once(
    spark, odd_dir, tmp_path
):
    partial_dir = write_table_subset(
        tmp_path / "first", lambda i, _: i % 3 == 0, whole=APPLICATION_TABLES.values()
    )
    for data_dir in (partial_dir, odd_dir):
        counts = stream_request_coverage(spark, data_dir, str(tmp_path))
    assert_same_rows(counts, run_sql(stream_sql.STREAM_REQUEST_COVERAGE, odd_dir))


def test_applications_added_to_source_file_are_scored_once(
    spark, small_dir, trained, tmp_path
):
    (tmp_path / "previous_application.parquet").symlink_to(
        f"{small_dir}/previous_application.parquet"
    )
    applications = pq.read_table(f"{small_dir}/application_test.parquet")
    for rows in (applications[100:200], applications):
        pq.write_table(rows, tmp_path / "application_test.parquet")
        streamed = stream_application_scoring(
            spark, str(tmp_path), trained.models.folder, f"{tmp_path}/out"
        )
    assert_same_rows(
        streamed,
        trained.ensemble().score(
            trained.applications("actual"), ["sk_id_curr", "received_at"]
        ),
    )


def test_partitioned_table_is_streamed_without_copying(spark, odd_dir, tmp_path):
    payments = Inputs(spark, odd_dir)["installments_payments"].selectExpr(
        "*", "date(received_at) AS night"
    )
    source_path = f"{tmp_path}/installments_payments.parquet"
    output_dir = tmp_path / "out"
    for bucket in range(2):
        payments.where(f"pmod(hash(amt_payment), 2) = {bucket}").write.parquet(
            source_path, "append", "night"
        )
        features = stream_installment_features(spark, str(tmp_path), str(output_dir))
    assert_same_rows(features, run_sql(stream_sql.STREAM_INSTALLMENT_FEATURES, odd_dir))
    assert not any(
        "amt_payment" in pq.read_schema(path).names
        for path in list_files(output_dir, "*.parquet")
    )

    payments.write.parquet(source_path, "overwrite", "night")
    with pytest.raises(RowsRemovedError):
        stream_installment_features(spark, str(tmp_path), str(output_dir))


def test_stream_raises_when_source_rows_are_removed(
    spark, ragged_dir, odd_dir, tmp_path
):
    stream_installment_features(spark, odd_dir, str(tmp_path))
    with pytest.raises(RowsRemovedError):
        stream_installment_features(spark, ragged_dir, str(tmp_path))


def test_late_arriving_rows_rebuild_snapshots_from_affected_quarter_onward(
    spark, odd_dir, tmp_path
):
    partial_dir = write_table_subset(
        tmp_path / "first", lambda i, ts: (ts.year, ts.month, i % 2) == (2024, 1, 0)
    )
    pos_features_backfill(spark, partial_dir, str(tmp_path))
    files_before = list_files(tmp_path, "as_of=*/*.parquet")
    snapshots = pos_features_backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(snapshots, run_sql(incremental_sql.POS_FEATURES_BACKFILL, odd_dir))
    assert {path.parent.name for path in files_before & list_files(tmp_path)} == {
        "as_of=2024-01-01"
    }


def test_rescoring_includes_added_payments_and_refits_only_for_pre_cutoff_rows(
    spark, ragged_dir, settled_dir, odd_dir, tmp_path
):
    model_counts = []
    for data_dir in (ragged_dir, settled_dir, odd_dir):
        actual = rescore_changed_applicants(
            spark, data_dir, str(tmp_path), budget=NO_SEARCH
        )
        model_counts.append(len(list_files(tmp_path, "forest.json")))
    assert model_counts == [1, 2, 2]
    assert_same_rows(
        actual, rescore_changed_applicants(spark, odd_dir, budget=NO_SEARCH)
    )


def test_incremental_submission_refresh_matches_full_rescore(
    spark, small_dir, trained, tmp_path, monkeypatch
):
    def create_run() -> Run:
        return Run.at(spark, small_dir, trained.models.folder, str(tmp_path))

    def interrupt(*_):
        raise InterruptedError

    model_files = list_files(trained.models.folder)
    on_time_filter = "received_at < '2024-11-01' AND day(received_at) != 15"
    partial_inputs = {
        name: df.where(on_time_filter)
        for name, df in trained.inputs.tables(MODEL_INPUTS).items()
    }
    initial_scores = to_pandas_by_applicant(
        refresh_submission(create_run().replacing(**partial_inputs))
    )
    initial_files = list_files(tmp_path, "*.parquet")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("riskloom.incremental.submission.write_submission", interrupt)
        refresh_submission(create_run())
    new_files = list_files(tmp_path, "*.parquet") - initial_files
    actual = refresh_submission(create_run())
    assert (
        list_files(tmp_path, "*.parquet") == initial_files | new_files
        and list_files(trained.models.folder) == model_files
    )

    expected = (
        Ensemble.load(trained.models)
        .refreshed(trained.inputs)
        .score(trained.applications("actual"))
    )
    assert_same_rows(actual.select(expected.columns), expected)
    scores = to_pandas_by_applicant(actual)
    unchanged = scores[scores.action == "keep"]
    assert set(scores.action) == {
        "keep",
        "update",
        "insert",
    } and unchanged.blend.equals(unchanged.first_blend)
    assert scores.first_blend.dropna().equals(initial_scores.blend)
    rescored_files = new_files - list_files(tmp_path, "manifests/**/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in rescored_files) == len(
        scores
    ) - len(unchanged)
    assert to_pandas_by_applicant(
        read_submission(spark, create_run().submission_path)
    ).target.equals(scores.preds)
