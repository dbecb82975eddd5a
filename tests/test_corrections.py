"""Tests for merge results and file pruning after inputs are corrected or deleted. The faulty rows are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.incremental import sql as incremental_sql
from riskloom.incremental.installments import (
    installment_features_upsert,
    rescore_changed_applicants,
)
from riskloom.incremental.loads import (
    DEFAULT_CUTOFF,
    QUARTERLY_LOADS,
    Load,
    split_loads_at,
)
from riskloom.incremental.manifest import Manifest
from riskloom.jobs import find_jobs
from riskloom.models.search import NO_SEARCH
from riskloom.operators.joins import with_ids
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import SchemaError
from tests.comparing import assert_same_rows, corrupt_file_data, rows_of, run_sql
from tests.odd_tables import to_arrow_table, generate_edge_case_rows, write_tables

PAYMENTS = "installments_payments"
ERRONEOUS_LOAD_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def write_tables_with_errors(data_dir: Path, since: datetime) -> str:
    """Write uncorrected edge-case tables, with wrong keys and amounts from ``since`` onward and one erroneous load."""
    tables = generate_edge_case_rows(seed=1)

    def inject_error(index: int, row: dict) -> dict:
        errors = [
            {"sk_id_curr": 5_000 + index % 3},
            {"sk_id_curr": 7},
            {"sk_id_bureau": 60 + index % 50},
            {"amt_payment": 1},
        ]
        overrides = (
            errors[index % 6]
            if index % 6 < len(errors) and row["received_at"] >= since
            else {}
        )
        return {name: overrides.get(name, value) for name, value in row.items()}

    for table in (PAYMENTS, "bureau", "bureau_balance"):
        erroneous_rows = [
            row | {"received_at": ERRONEOUS_LOAD_TIME} for row in tables[table][:12]
        ]
        tables[table] = [
            inject_error(index, row)
            for index, row in enumerate(tables[table] + erroneous_rows)
        ]
    tables["payment_file_lines"] = [
        (
            line | {"line_text": line["line_text"].replace("7", "9")}
            if line["line_text"] and line["file_id"] % 2
            else line
        )
        for line in tables["payment_file_lines"]
    ]
    return write_tables(data_dir, **tables)


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    return write_tables_with_errors(
        tmp_path_factory.mktemp("faulty"), datetime(2024, 1, 1, tzinfo=UTC)
    )


@pytest.fixture(scope="module")
def lately_faulty_dir(tmp_path_factory) -> str:
    return write_tables_with_errors(
        tmp_path_factory.mktemp("lately_faulty"), DEFAULT_CUTOFF
    )


def deliver(data_dir: Path, name: str, *payments: tuple[int, int, float]) -> Path:
    """Write a Parquet file of payments from (applicant ID, arrival month, amount) tuples."""
    rows = [
        {
            "sk_id_curr": applicant_id,
            "received_at": datetime(2024, month, 9, tzinfo=UTC),
            "amt_payment": amount,
        }
        for applicant_id, month, amount in payments
    ]
    path = data_dir / f"{PAYMENTS}.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(PAYMENTS, rows), path)
    return path


@pytest.mark.parametrize(
    ("name", "first"),
    [
        ("installment_features_upsert", "faulty_dir"),
        ("payment_files_feature_merge", "faulty_dir"),
        ("bureau_latest_upsert", "faulty_dir"),
        ("bureau_features_refresh", "lately_faulty_dir"),
    ],
)
def test_merge_after_corrections_matches_full_recompute(
    spark, request, odd_dir, tmp_path, name, first
):
    job = find_jobs()[name]
    statement = getattr(incremental_sql, name.upper())
    expected = {
        data_dir: run_sql(statement, data_dir)
        for data_dir in (request.getfixturevalue(first), odd_dir)
    }
    keys_before, keys_after = (
        set(rows.column(0).to_pylist()) for rows in expected.values()
    )
    assert keys_before - keys_after, "some keys must vanish"
    for data_dir, rows in expected.items():
        assert_same_rows(job(spark, data_dir, str(tmp_path)), rows)


def test_corrected_new_payments_are_rescored_without_retraining(
    spark, lately_faulty_dir, odd_dir, tmp_path
):
    for data_dir in (lately_faulty_dir, odd_dir):
        scores_df = rescore_changed_applicants(
            spark, data_dir, str(tmp_path), budget=NO_SEARCH
        )
    assert len(list(tmp_path.rglob("forest.json"))) == 1
    assert_same_rows(
        scores_df, rescore_changed_applicants(spark, odd_dir, budget=NO_SEARCH)
    )


@pytest.mark.parametrize("limit", [0, 10], ids=["by range", "by name"])
def test_merge_does_not_read_rows_from_unchanged_loads(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("riskloom.incremental.input_files.MAX_NAMED_FILES", limit)
    data_dir = tmp_path / "nightly loads 100%"

    def run_upsert() -> list[tuple]:
        return rows_of(
            installment_features_upsert(spark, str(data_dir), f"{data_dir}/out"),
            "sk_id_curr amt_delayed loads",
        )

    winter_path = deliver(data_dir, "winter", (1, 1, 10.0), (2, 2, 20.0))
    spring_path = deliver(data_dir, "spring", (1, 4, 1.0), (3, 5, 30.0))
    assert run_upsert() == [(1, 11, 2), (2, 20, 1), (3, 30, 1)]
    for path in (winter_path, spring_path):
        corrupt_file_data(path)
    assert run_upsert() == [(1, 11, 2), (2, 20, 1), (3, 30, 1)]
    deliver(data_dir, "summer", (2, 7, 2.0))
    spring_path.unlink()
    assert run_upsert() == [(1, 10, 1), (2, 22, 2)]


def test_manifest_reports_only_changed_keys(spark, tmp_path):
    def build_manifest() -> Manifest:
        return Manifest(
            Inputs(spark, str(tmp_path)),
            PAYMENTS,
            "sk_id_curr",
            QUARTERLY_LOADS,
            f"{tmp_path}/out",
        )

    small_files = [
        deliver(tmp_path, "a", (1, 1, 1.0), (2, 1, 2.0), (2, 1, 2.0)),
        deliver(tmp_path, "b", (3, 2, 3.0)),
    ]
    [load], merge_marker = build_manifest().loads, build_manifest().mark(
        Load.named("2024-01-01..2024-04-01")
    )
    for path in small_files:
        path.unlink()
    deliver(tmp_path, "compacted", (3, 2, 3.0), (2, 1, 2.0), (1, 1, 1.0), (2, 1, 2.0))
    assert build_manifest().is_merged(load, merge_marker)

    corrected_path = deliver(
        tmp_path, "compacted", (3, 2, 3.0), (4, 1, 2.0), (1, 1, 1.0), (4, 1, 2.0)
    )
    deliver(tmp_path, "late", (5, 3, 5.0))
    manifest = build_manifest()
    corrupt_file_data(corrected_path)
    assert rows_of(manifest.changed_keys(load, merge_marker)) == [(2,), (4,), (5,)]
    assert rows_of(
        manifest.rows_of(lambda df: with_ids(df, "sk_id_curr", [2, 5])), "amt_payment"
    ) == [(5,)]


def test_new_column_triggers_full_rebuild(spark, tmp_path):
    path = deliver(tmp_path, "all", (1, 1, 10.0), (2, 4, 20.0))
    installment_features_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(pq.read_table(path)[:1].append_column("fee", [[0.5]]), path)
    assert rows_of(
        installment_features_upsert(spark, str(tmp_path), f"{tmp_path}/out"),
        "amt_delayed",
    ) == [(10,)]


def test_loads_split_at_any_timestamp_and_null_arrival_time_is_rejected(
    spark, table, tmp_path
):
    cutoff = datetime(2024, 3, 1, 12, 0, 0, 500, tzinfo=UTC)

    def build_manifest(*arrival_times) -> Manifest:
        inputs = Inputs(
            spark,
            **{
                PAYMENTS: table(
                    PAYMENTS, "sk_id_curr received_at", *enumerate(arrival_times)
                )
            },
        )
        return Manifest(
            inputs, PAYMENTS, "sk_id_curr", split_loads_at(cutoff), str(tmp_path)
        )

    manifest = build_manifest(cutoff.replace(microsecond=499), cutoff)
    assert manifest.loads == [Load(end=cutoff), Load(start=cutoff)]
    assert [rows_of(manifest.changed_keys(load, None)) for load in manifest.loads] == [
        [(0,)],
        [(1,)],
    ]
    with pytest.raises(SchemaError, match="belongs to no load"):
        build_manifest(cutoff, None)
