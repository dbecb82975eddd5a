"""Tests that incremental refreshes and snapshot backfills skip unaffected files, verified by corrupting those files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.incremental.applicants import ScoringInputs
from riskloom.incremental.snapshots import pos_features_backfill
from riskloom.incremental.sql import POS_FEATURES_BACKFILL
from riskloom.incremental.submission import refresh_submission
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import Ensemble
from riskloom.scoring.submission import read_submission
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    SchemaError,
)
from tests.comparing import (
    assert_same_rows,
    to_pandas_by_applicant,
    corrupt_file_data,
    rows_of,
    run_sql,
)
from tests.odd_tables import to_arrow_table, generate_edge_case_rows, write_tables

FORMS = "application_test"
MONTHS = "bureau_balance"
LOANS = "pos_cash_balance"
SCORING_INPUT_TABLES = (FORMS, MONTHS, *HISTORY_TABLES)


def deliver(
    data_dir: Path, table: str, file_stem: str, rows: pa.Table | list[dict]
) -> Path:
    path = data_dir / f"{table}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows) if isinstance(rows, list) else rows, path
    )
    return path


def split_by_id_parity(data_dir: str) -> list[dict[str, pa.Table]]:
    """Split the input tables by even and odd applicant ID, excluding credits that appear in both splits."""
    tables = {
        table: pq.read_table(f"{data_dir}/{table}.parquet")
        for table in SCORING_INPUT_TABLES
    }
    bureau_balance = tables.pop(MONTHS)
    is_even = pc.bit_wise_and(pc.field(APPLICANT_ID), 1) == 0
    splits = [
        {table: rows.filter(predicate) for table, rows in tables.items()}
        for predicate in (is_even, ~is_even)
    ]
    in_split = [
        pc.field(CREDIT_ID).isin(split["bureau"][CREDIT_ID].unique())
        for split in splits
    ]
    for split, is_exclusive in zip(
        splits, (in_split[0] & ~in_split[1], in_split[1] & ~in_split[0])
    ):
        split |= {
            "bureau": split["bureau"].filter(is_exclusive),
            MONTHS: bureau_balance.filter(is_exclusive),
        }
    return splits


def test_refresh_reads_only_files_of_affected_applicants(
    spark, small_dir, trained, tmp_path
):
    def refresh():
        return refresh_submission(
            Run.at(spark, str(tmp_path), trained.models.folder, f"{tmp_path}/out")
        )

    static_tables, changing_tables = split_by_id_parity(small_dir)
    static_paths = [
        deliver(tmp_path, table, "settled", rows)
        for table, rows in static_tables.items()
    ]
    for table, rows in changing_tables.items():
        deliver(tmp_path, table, "early", rows[: len(rows) // 2])
    deleted_id = changing_tables[FORMS][APPLICANT_ID][0].as_py()
    assert deleted_id in to_pandas_by_applicant(refresh()).index

    for path in static_paths:
        corrupt_file_data(path)
    for table, rows in changing_tables.items():
        deliver(tmp_path, table, "early", rows[1 : len(rows) // 2])
        deliver(tmp_path, table, "late", rows[len(rows) // 2 :])
        deliver(
            tmp_path / "whole",
            table,
            "all",
            pa.concat_tables([static_tables[table], rows[1:]]),
        )
    refresh()
    for path in tmp_path.glob("*.parquet/*.parquet"):
        corrupt_file_data(path)

    stored_df = refresh()
    full_inputs = Inputs(spark, f"{tmp_path}/whole")
    expected_df = (
        Ensemble.load(trained.models).refreshed(full_inputs).score(full_inputs[FORMS])
    )
    assert_same_rows(stored_df.select(expected_df.columns), expected_df)
    rows = to_pandas_by_applicant(stored_df)
    assert deleted_id not in rows.index and set(rows.action) == {
        "keep",
        "update",
        "insert",
    }
    assert set(rows.action[rows.index % 2 == 0]) == {"keep"}
    assert to_pandas_by_applicant(
        read_submission(spark, f"{tmp_path}/out/submission")
    ).target.equals(rows.preds)


def test_only_applicants_with_an_application_and_changed_rows_are_affected(
    spark, tmp_path
):
    def load_inputs() -> ScoringInputs:
        return ScoringInputs(Inputs(spark, str(tmp_path)), f"{tmp_path}/out")

    initial_rows = {
        FORMS: [{APPLICANT_ID: key} for key in range(1, 7)],
        "bureau": [
            {APPLICANT_ID: 1, CREDIT_ID: 10},
            {APPLICANT_ID: 5, CREDIT_ID: 50},
            {APPLICANT_ID: None, CREDIT_ID: 10},
        ],
        LOANS: [{APPLICANT_ID: 2}, {APPLICANT_ID: 6}],
    }
    for table in SCORING_INPUT_TABLES:
        deliver(tmp_path, table, "first", initial_rows.get(table, []))
    before = load_inputs()
    before.require_unique()

    deliver(tmp_path, MONTHS, "late", [{CREDIT_ID: 10}, {CREDIT_ID: 99}])
    deliver(
        tmp_path,
        LOANS,
        "first",
        [{APPLICANT_ID: 6}, {APPLICANT_ID: 3}, {APPLICANT_ID: 99}],
    )
    deliver(
        tmp_path, FORMS, "first", [{APPLICANT_ID: key} for key in (1, 2, 3, 5, 6, 7)]
    )
    deliver(tmp_path, FORMS, "late", [{APPLICANT_ID: 7}])
    after = load_inputs()
    assert set(after.changed_tables(before.marks)) == {FORMS, MONTHS, LOANS}
    assert rows_of(after.concerned(before.marks)) == [(1,), (2,), (3,), (4,), (7,)]
    with pytest.raises(SchemaError, match="unlike 7"):
        after.require_unique()


def test_backfill_handles_corrected_and_deleted_quarters_without_reading_others(
    spark, tmp_path
):
    quarters = {}
    for row in generate_edge_case_rows(seed=1)[LOANS]:
        quarters.setdefault(
            f"{row['received_at'].year}-{(row['received_at'].month - 1) // 3}", []
        ).append(row)
    paths = {
        quarter: deliver(tmp_path, LOANS, quarter, quarters[quarter])
        for quarter in sorted(quarters)
    }
    pos_features_backfill(spark, str(tmp_path), f"{tmp_path}/out")

    _, corrected, deleted, *later_quarters = paths
    assert later_quarters
    for path in paths.values():
        corrupt_file_data(path)
    paths[deleted].unlink()
    quarters |= {
        deleted: [],
        corrected: [row | {APPLICANT_ID: 7} for row in quarters[corrected][::2]],
    }
    deliver(tmp_path, LOANS, corrected, quarters[corrected])

    full_data_dir = write_tables(
        tmp_path / "whole",
        **{LOANS: [row for rows in quarters.values() for row in rows]},
    )
    snapshots_df = pos_features_backfill(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(snapshots_df, run_sql(POS_FEATURES_BACKFILL, full_data_dir))
