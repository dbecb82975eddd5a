"""Tests for table publishing, the table store and the shared workspace."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.concurrency import run_concurrently
from riskloom.incremental.installments import installment_features_upsert
from riskloom.models.search import NO_SEARCH
from riskloom.operators.joins import with_ids
from riskloom.plans.production import default_risk_end_to_end
from riskloom.scoring.submission import read_submission, write_submission
from riskloom.storage import files, table_store
from riskloom.storage.buckets import choose_num_buckets, read_bucketed, write_bucketed
from riskloom.storage.sinks import write_table
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import (
    checkpointed,
    resolve_output_dir,
    scratch_scope,
    shared_folder,
    checkpoint_rows,
)
from tests.comparing import get_physical_plan, rows_of


def pairs(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)"
    )


def upsert(store, load_name, *rows):
    with store.loading(load_name):
        store.upsert("pairs", pairs(store.spark, *rows), ["key"])


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    path = f"{tmp_path}/table"
    original_df = write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(3).selectExpr("IF(id = 2, raise_error('stopped'), id) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3

    assert rows_of(write_table(original_df.where("id > 0"), path)) == [(1,), (2,)]
    assert len(list(tmp_path.glob("_table.replaced-*"))) == 1


def test_interrupted_first_write_is_not_published(spark, tmp_path):
    with pytest.raises(InterruptedError), files.replacing(
        spark, f"{tmp_path}/table"
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise InterruptedError
    assert not (tmp_path / "table").exists()


@pytest.mark.parametrize(("renames", "applicants"), [(0, 2), (1, 3), (2, 3)])
def test_interruption_between_renames_leaves_complete_submission(
    spark, tmp_path, monkeypatch, renames, applicants
):
    path = f"{tmp_path}/submission"
    original_rename = files.rename_to_new
    allowed_renames = iter([True] * renames)

    def submit(num_rows):
        write_submission(
            spark.range(num_rows).selectExpr("id AS sk_id_curr", "double(id) AS blend"),
            path,
        )

    def rename_or_raise(*args):
        if not next(allowed_renames, False):
            raise InterruptedError
        original_rename(*args)

    submit(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename_to_new", rename_or_raise)
        submit(3)
    assert read_submission(spark, path).count() == applicants
    submit(4)
    assert (
        spark.read.csv(path, header=True).count()
        == read_submission(spark, path).count()
        == 4
    )


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    upsert(TableStore(spark, str(tmp_path)), "first", (1, 10), (2, 20))
    upsert(TableStore(spark, str(tmp_path)), "second", (2, 21), (3, 30))

    store = TableStore(spark, str(tmp_path))
    assert rows_of(store.read("pairs")) == [(1, 10), (2, 21), (3, 30)]
    assert rows_of(store.read("pairs", only=spark.sql("SELECT 2 AS key"))) == [(2, 21)]
    assert rows_of(
        store.plus_stored("pairs", pairs(spark, (2, 4), (5, 5)), ["key"])
    ) == [(2, 25), (5, 5)]
    assert store.mark_of("first") and store.mark_of("third") is None


def test_interrupted_load_rolls_back_all_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    upsert(store, "first", (1, 10))
    with pytest.raises(KeyboardInterrupt), store.loading("second"):
        store.upsert("pairs", pairs(spark, (1, 11)), ["key"])
        store.append("log", pairs(spark, (1, 11)))
        assert rows_of(store.read("pairs")) == [(1, 11)]
        assert rows_of(TableStore(spark, str(tmp_path)).read("pairs")) == [(1, 10)]
        raise KeyboardInterrupt

    assert rows_of(store.read("pairs")) == [(1, 10)]
    assert store.mark_of("second") is None and not store.has_table("log")
    assert len(store.unused_parts()) == 1


def test_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "MAX_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    for i in range(1, 7):
        upsert(store, None, (0, i), (i, i))
    assert rows_of(store.read("pairs")) == [(0, 6), *((i, i) for i in range(1, 7))]
    assert (
        len({path.rpartition("/")[0] for path in store.read("pairs").inputFiles()}) <= 3
    )


def test_deleted_key_stays_deleted_after_compacting_newer_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    for value in range(3):
        upsert(store, None, (1, value), (2, value), (3, value))
    with store.loading():
        remaining_df = store.replace(
            "pairs",
            pairs(spark, (2, 20)),
            ["key"],
            pairs(spark, (1, 0), (2, 0)).select("key"),
        )
    for value in range(2):
        upsert(store, None, (4, value))
    assert rows_of(remaining_df) == [(2, 20)] and rows_of(store.read("pairs")) == [
        (2, 20),
        (3, 2),
        (4, 1),
    ]


def test_id_lookup_scans_small_fraction_of_bucketed_table(spark, tmp_path):
    write_bucketed(
        spark.range(4_000_000).selectExpr("id", "id % 7 AS `a.b`"),
        f"{tmp_path}/first",
        "id",
        8,
    )
    moved_path = (tmp_path / "first").rename(tmp_path / "it's moved")
    ids = range(5, 4_000_000, 700_000)
    matched_df = with_ids(read_bucketed(spark, str(moved_path)), "id", ids)
    assert sorted(matched_df.collect()) == [
        (key, key % 7) for key in ids
    ] and not spark.catalog.listTables(pattern="risk*")
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 4_000_000 / 20
    assert [
        choose_num_buckets(num_rows) for num_rows in (0, 8_000_000, 8_000_001, 10**10)
    ] == [8, 8, 16, 16_384]


def test_compaction_limits_part_count_and_write_amplification(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch in range(40):
        with store.loading("stream", batch):
            store.append("log", pairs(spark, (batch % 2, batch)))
    assert rows_of(store.read("log"), "value") == [(batch,) for batch in range(40)]
    assert (
        len({path.rpartition("/")[0] for path in store.read("log").inputFiles()})
        <= table_store.MAX_PARTS
    )
    assert spark.read.parquet(f"{tmp_path}/log/*").count() < 2 * 40


def test_merge_prunes_and_filters_stored_rows_before_shuffle(
    spark, tmp_path, as_if_large
):
    store = TableStore(spark, str(tmp_path))
    for value in range(2):
        upsert(store, None, (1, value), (2, value))
    plan = get_physical_plan(store.plus_stored("pairs", pairs(spark, (2, 4)), ["key"]))
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*(Project|Filter).*\n)*.*FileScan", plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(_bucket", plan)


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    slow_writer = TableStore(spark, str(tmp_path))
    fast_writer = TableStore(spark, str(tmp_path))
    upsert(fast_writer, "fast", (1, 10))
    with pytest.raises(FileExistsError):
        upsert(slow_writer, "slow", (1, 11))


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark).startswith(shared_folder(spark))
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


@pytest.fixture
def shared_files(spark, tmp_path_factory, monkeypatch):
    """Isolate the shared directory from other tests and sessions, and yield a function that lists its contents."""
    original_dir = shared_folder(spark)
    isolated_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "riskloom.storage.workspace.shared_folder", lambda _: str(isolated_dir)
    )
    spark.sparkContext.setCheckpointDir(str(isolated_dir))
    yield lambda: set(isolated_dir.rglob("*"))
    spark.sparkContext.setCheckpointDir(original_dir)


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark, shared_files):
    df = spark.range(3)
    existing_dfs = [checkpoint_rows(df), checkpointed(df)]
    output_dir = resolve_output_dir(spark)
    files_before = shared_files()
    with pytest.raises(InterruptedError), scratch_scope(spark):
        outer_df = checkpointed(df)
        result_df = checkpoint_rows(df, output_dir)
        with scratch_scope(spark):
            run_concurrently(
                spark, lambda: checkpoint_rows(df), lambda: checkpointed(df)
            )
        assert outer_df.count() == 3
        raise InterruptedError
    assert all(
        Path(output_dir).name in path.parts for path in shared_files() - files_before
    )
    assert [retained_df.count() for retained_df in (*existing_dfs, result_df)] == [
        3,
        3,
        3,
    ]


def test_completed_job_leaves_no_files_in_shared_dir(
    spark, odd_dir, tmp_path, shared_files
):
    files_before = shared_files()
    scores_df = default_risk_end_to_end(
        spark, odd_dir, output_dir=str(tmp_path), budget=NO_SEARCH
    )
    delays_df = installment_features_upsert(spark, odd_dir, str(tmp_path))
    assert (
        shared_files() == files_before
        and scores_df.count() > 0
        and delays_df.count() > 0
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_run_concurrently_preserves_result_order_and_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "scoring")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.scheduler.pool")
        )
        assert results == [1, "scoring"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_read_deduplicates_parts_with_single_sort(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for load_id in range(3):
        with store.loading():
            store.upsert(
                "rows",
                spark.range(load_id, 4).selectExpr("id", f"{load_id} AS load"),
                ["id"],
            )
    latest_df = store.read("rows")
    assert len(re.findall(r"- Sort\b", get_physical_plan(latest_df))) == 1
    assert rows_of(latest_df) == [(0, 0), (1, 1), (2, 2), (3, 2)]
