"""Tests for incremental merges over CSV directories, parsing each file only once. The malformed files are synthetic."""

from pathlib import Path

import pytest

from riskloom.incremental.input_files import CsvFiles
from riskloom.incremental.installments import installment_features_upsert
from riskloom.sources.csv_files import FILE_COLUMN
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import SCHEMAS
from tests.comparing import assert_same_rows, corrupt_file_data, rows_of

PAYMENTS = "installments_payments"


def deliver(
    data_dir: Path,
    name: str,
    *payments: tuple[int, int, object],
    **extra_columns: object,
) -> Path:
    """Write a CSV file of payments from (applicant ID, arrival month, amount) tuples."""
    header = [*SCHEMAS[PAYMENTS].types, *extra_columns]
    rows = [
        {
            "sk_id_curr": applicant_id,
            "received_at": f"2024-{month:02}-09T00:00:00Z",
            "amt_payment": amount,
            **extra_columns,
        }
        for applicant_id, month, amount in payments
    ]
    lines = [
        header,
        *([str(row.get(column, "NA")) for column in header] for row in rows),
    ]
    path = data_dir / f"{PAYMENTS}.csv" / f"{name}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    return path


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: CsvFiles(
        spark, PAYMENTS, f"{tmp_path}/{PAYMENTS}.csv", f"{tmp_path}/copies"
    )


def test_merge_handles_added_modified_and_deleted_files_and_skips_unchanged(
    spark, tmp_path
):
    data_dir = tmp_path / "nightly loads 100%"

    def run_upsert() -> list[tuple]:
        return rows_of(
            installment_features_upsert(spark, str(data_dir), f"{data_dir}/out"),
            "sk_id_curr amt_delayed loads",
        )

    unchanged_path = deliver(data_dir, "january", (1, 1, 10), (2, 1, 20))
    deleted_path = deliver(data_dir, "february", (1, 2, 1), (3, 2, 30))
    deliver(data_dir, "march", (4, 3, 40))
    assert run_upsert() == [(1, 11, 1), (2, 20, 1), (3, 30, 1), (4, 40, 1)]

    corrupt_file_data(unchanged_path)
    deleted_path.unlink()
    deliver(data_dir, "march", (55, 3, 40))
    deliver(data_dir, "april [late]", (2, 4, 2))
    assert run_upsert() == [(1, 10, 1), (2, 22, 2), (55, 40, 1)]


def test_unchanged_directory_is_not_read_or_copied_again(spark, tmp_path, opened):
    paths = [
        deliver(tmp_path, "a", (1, 1, 10), (1, 1, 10), (2, 2, "NaN")),
        deliver(tmp_path, "only a header"),
    ]
    expected = Inputs(spark, str(tmp_path))[PAYMENTS].toArrow()
    opened()
    paths_before = set(tmp_path.rglob("*"))
    for path in paths:
        corrupt_file_data(path)
    assert_same_rows(opened().rows().drop(FILE_COLUMN), expected)
    assert set(tmp_path.rglob("*")) == paths_before

    for path in paths:
        path.unlink()
    assert opened().rows().isEmpty()


def test_malformed_file_fails_run_and_is_ingested_once_fixed(tmp_path, opened):
    ingested_path = deliver(tmp_path, "a", (1, 1, 10))
    opened()
    corrupt_file_data(ingested_path)
    deliver(tmp_path, "b", (2, 1, 20), (3, 1, "thirty"))
    with pytest.raises(Exception, match="no double: thirty"):
        opened()
    deliver(tmp_path, "b", (2, 1, 20), (3, 1, 30))
    assert rows_of(opened().rows(), "sk_id_curr amt_payment") == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]


def test_new_column_is_rejected_until_present_in_all_files(tmp_path, opened):
    deliver(tmp_path, "a", (1, 1, 10))
    opened()
    deliver(tmp_path, "b", (2, 1, 20), fee=0.5)
    with pytest.raises(Exception, match="(?i)header"):
        opened()
    deliver(tmp_path, "a", (1, 1, 10), fee=0.25)
    assert rows_of(opened().rows(), "sk_id_curr fee") == [(1, 0.25), (2, 0.5)]
