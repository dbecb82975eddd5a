"""Test failure recovery, idempotency and out-of-order data handling for stored tables and streams."""

from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import numpy as np
import pytest

from riskloom.features.sql import INSTALLMENT_FEATURES
from riskloom.incremental import sql as incremental_sql
from riskloom.incremental.bureau import (
    CREDITS_TABLE,
    BureauHistory,
    refresh_features,
    store_initial_features,
)
from riskloom.incremental.installments import rescore_changed_applicants
from riskloom.incremental.loads import (
    DEFAULT_CUTOFF,
    QUARTERLY_LOADS,
    Load,
    split_loads_at,
)
from riskloom.incremental.manifest import Manifest
from riskloom.incremental.snapshots import (
    QuarterlyTotals,
    build_snapshots,
    snapshot_path,
)
from riskloom.jobs import find_jobs
from riskloom.scoring.ensemble import Ensemble
from riskloom.sources.inputs import Inputs
from riskloom.storage.journal import CommitLog
from riskloom.storage.table_store import TableStore
from riskloom.streaming import sql as stream_sql
from riskloom.streaming.applications import (
    start_bureau_match_query,
    stream_application_scoring,
)
from riskloom.streaming.features import stream_card_features
from riskloom.streaming.feeds import read_parquet_stream
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    read_labels,
    roc_auc,
    run_sql,
)

RESUMABLE_JOBS = {
    "installment_features_upsert": incremental_sql.INSTALLMENT_FEATURES_UPSERT,
    "bureau_features_refresh": incremental_sql.BUREAU_FEATURES_REFRESH,
    "bureau_latest_upsert": incremental_sql.BUREAU_LATEST_UPSERT,
    "payment_files_feature_merge": incremental_sql.PAYMENT_FILES_FEATURE_MERGE,
    "stream_installment_features": stream_sql.STREAM_INSTALLMENT_FEATURES,
    "stream_card_features": stream_sql.STREAM_CARD_FEATURES,
    "stream_bureau_status": stream_sql.STREAM_BUREAU_STATUS,
    "stream_application_bureau_match": stream_sql.STREAM_APPLICATION_BUREAU_MATCH,
    "stream_request_coverage": stream_sql.STREAM_REQUEST_COVERAGE,
    "stream_null_audit": stream_sql.STREAM_NULL_AUDIT,
}


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that interrupts a job just before and just after its second load commits, then resumes it."""
    original_record = CommitLog.record
    call_counter = count(1)

    def record_with_failures(commit_log, state):
        call_number = next(call_counter) if "tables" in state else 0
        if call_number != 2:
            original_record(commit_log, state)
        if call_number in (2, 3):
            raise InterruptedError("stopped by the test")

    def run(job):
        monkeypatch.setattr(CommitLog, "record", record_with_failures)
        for _ in range(2):
            with pytest.raises(Exception, match="stopped by the test"):
                job()
        return job()

    return run


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_job_is_resumable_and_idempotent(spark, odd_dir, tmp_path, with_stops, name):
    def run_job():
        return find_jobs()[name](spark, odd_dir, output_dir=str(tmp_path))

    expected = run_sql(RESUMABLE_JOBS[name], odd_dir)
    assert_same_rows(with_stops(run_job), expected)
    assert_same_rows(run_job(), expected)


def test_stream_scoring_is_exactly_once_and_matches_batch(
    spark, small_dir, trained, tmp_path, with_stops
):
    streamed_df = with_stops(
        lambda: stream_application_scoring(
            spark, small_dir, trained.models.folder, str(tmp_path)
        )
    )
    batch_df = Ensemble.load(trained.models).score(
        trained.applications("actual"), ["sk_id_curr", "received_at"]
    )
    assert_same_rows(streamed_df, batch_df)


def test_restarted_stream_processes_new_files(spark, odd_dir, tmp_path):
    statements_df = Inputs(spark, odd_dir)["credit_card_balance"]
    for remainder in range(2):
        batch_df = statements_df.where(
            f"pmod(hash(months_balance, amt_balance), 2) = {remainder}"
        )
        batch_df.write.parquet(f"{tmp_path}/credit_card_balance.parquet", mode="append")
        features_df = stream_card_features(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(features_df, run_sql(stream_sql.STREAM_CARD_FEATURES, odd_dir))


@pytest.mark.parametrize(
    "order", [("application_test", "bureau"), ("bureau", "application_test")]
)
def test_stream_join_is_independent_of_arrival_order(spark, odd_dir, tmp_path, order):
    for name in order:
        (tmp_path / name).mkdir()
    store = TableStore(spark, f"{tmp_path}/store")
    for name in order:
        Inputs(spark, odd_dir)[name].write.parquet(f"{tmp_path}/{name}", mode="append")
        streams = (
            read_parquet_stream(spark, f"{tmp_path}/{table}", table)
            for table in ("application_test", "bureau")
        )
        start_bureau_match_query(*streams, store).awaitTermination()
    assert_same_rows(
        store.read("matches"),
        run_sql(stream_sql.STREAM_APPLICATION_BUREAU_MATCH, odd_dir),
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("installment_features_upsert", "installments_payments"),
        ("bureau_latest_upsert", "bureau"),
        ("pos_features_backfill", "pos_cash_balance"),
    ],
)
def test_rerun_processes_new_rows_in_partially_loaded_quarter(
    spark, odd_dir, tmp_path, name, source
):
    partial_load = Load(end=datetime(2024, 1, 2, tzinfo=UTC))
    partial_load.of(Inputs(spark, odd_dir)[source]).write.parquet(
        f"{tmp_path}/{source}.parquet"
    )
    for data_dir in (str(tmp_path), odd_dir):
        result_df = find_jobs()[name](spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        result_df, run_sql(getattr(incremental_sql, name.upper()), odd_dir)
    )


def test_older_report_does_not_overwrite_newer_report(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    manifest = Manifest(
        Inputs(spark, odd_dir), "bureau", "sk_id_bureau", QUARTERLY_LOADS, store.folder
    )
    CREDITS_TABLE.follow(store, manifest, reversed(manifest.loads))
    with store.loading():
        CREDITS_TABLE.merge(store, "sent again", manifest.rows(manifest.loads[0]))
    latest_df = store.read("credits").select("sk_id_bureau", "report.*")
    assert_same_rows(latest_df, run_sql(incremental_sql.BUREAU_LATEST_UPSERT, odd_dir))


@pytest.mark.parametrize("limit", [0, 1_000_000], ids=["many credits", "few credits"])
def test_refreshes_accumulate_and_write_only_affected_applicants(
    spark, small_dir, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("riskloom.operators.joins.MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr("riskloom.operators.joins.MAX_LISTED_KEYS", limit)
    store = TableStore(spark, str(tmp_path))
    november = datetime(2024, 11, 1, tzinfo=UTC)
    history = BureauHistory.open(
        Inputs(spark, small_dir), split_loads_at(DEFAULT_CUTOFF, november), store.folder
    )
    store_initial_features(store, history, Load(end=DEFAULT_CUTOFF))
    initial_files = store.read("features").inputFiles()
    refresh_features(store, history, Load(DEFAULT_CUTOFF, november))
    refresh_features(store, history, Load(november))

    expected = run_sql(incremental_sql.BUREAU_FEATURES_REFRESH, small_dir)
    assert_same_rows(store.read("features"), expected)
    rewritten_df = spark.read.parquet(
        *set(store.read("features").inputFiles()) - set(initial_files)
    )
    unchanged_count = (
        expected.num_rows - rewritten_df.select("sk_id_curr").distinct().count()
    )
    assert unchanged_count == expected["action"].to_pylist().count("keep") > 0


def test_rebuilds_only_incomplete_and_requested_snapshots(spark, odd_dir, tmp_path):
    totals = QuarterlyTotals(Inputs(spark, odd_dir), f"{tmp_path}/quarters")
    output_dir = str(tmp_path)
    build_snapshots(totals, output_dir)
    initial_files = set(tmp_path.glob("as_of=*/*.parquet"))
    incomplete_date = date(2024, 1, 1)
    requested_date = date(2025, 1, 1)
    Path(snapshot_path(output_dir, incomplete_date), "_built_from.json").unlink()

    snapshots_df = build_snapshots(totals, output_dir, rebuild=[requested_date])
    rewritten_partitions = {
        path.parent.name
        for path in set(tmp_path.glob("as_of=*/*.parquet")) - initial_files
    }
    assert rewritten_partitions == {
        f"as_of={incomplete_date}",
        f"as_of={requested_date}",
    }
    assert_same_rows(
        snapshots_df, run_sql(incremental_sql.POS_FEATURES_BACKFILL, odd_dir)
    )
    partition_df = spark.read.parquet(snapshot_path(output_dir, requested_date))
    assert_same_rows(
        partition_df, snapshots_df.where(f"as_of = '{requested_date}'").drop("as_of")
    )


def test_new_payments_update_scores_without_retraining(spark, small_dir, tmp_path):
    first_run, second_run = (
        rescore_changed_applicants(spark, small_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    expected_sql = f"""
        FROM ({INSTALLMENT_FEATURES}) JOIN (
            SELECT sk_id_curr, CASE WHEN max(received_at) < '2024-10-01' THEN 'keep'
                                    WHEN min(received_at) < '2024-10-01' THEN 'update' ELSE 'insert' END AS action
            FROM installments_payments GROUP BY 1
        ) USING (sk_id_curr)
    """
    assert_same_rows(
        first_run.drop_columns(["old_score", "new_score"]),
        run_sql(expected_sql, small_dir),
    )

    scores = to_pandas_by_applicant(first_run).join(read_labels(small_dir))
    changed_by_action = (
        (scores.old_score != scores.new_score).groupby(scores.action).any()
    )
    assert changed_by_action.to_dict() == {
        "insert": True,
        "keep": False,
        "update": True,
    }
    assert (scores.old_score[scores.action == "insert"] == 0.5).all()
    assert np.all(
        scores.groupby(["days_delayed", "amt_delayed"]).new_score.nunique() == 1
    )
    assert roc_auc(scores.dropna().target, scores.dropna().new_score) > 0.65
