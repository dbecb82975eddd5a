"""Test restatement of stored history features after added, corrected and deleted loads, using synthetic bad rows."""

from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.features import sql
from riskloom.incremental.loads import MONTHLY_LOADS
from riskloom.incremental.manifest import Manifest
from riskloom.incremental.restatement import SOURCES, HistoryFeatureStore
from riskloom.sources.inputs import Inputs
from riskloom.storage.table_store import TableStore
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.odd_tables import TIMESTAMP_BOUNDARIES, generate_edge_case_rows, write_tables

CONTRACT_TABLES = ("credit_card_balance", "pos_cash_balance", "installments_payments")
DECEMBER, JANUARY, OCTOBER = TIMESTAMP_BOUNDARIES
PAYMENTS = "installments_payments"
PAYMENT_COLUMNS = "sk_id_curr received_at amt_payment"
EDGE_CASE_PAYMENTS = [
    (1, DECEMBER, 1.0),
    (1, DECEMBER, 1.0),
    (None, JANUARY, 2.0),
    (2, JANUARY, None),
]


def assert_features_match_sql(store: HistoryFeatureStore, data_dir: str) -> None:
    for source in SOURCES:
        assert_same_rows(
            store.features(source),
            run_sql(getattr(sql, f"{source.upper()}_FEATURES"), data_dir),
        )


def test_restatement_is_atomic_across_tables_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    def inject_errors(row: dict) -> list[dict]:
        key = "sk_id_curr" if "sk_id_curr" in row else "sk_id_bureau"
        month = row["received_at"].month
        spurious_row = row | {
            key: row[key] + 30,
            "received_at": JANUARY.replace(month=5),
        }
        return {12: [], 1: [row | {key: row[key] + 1}], 10: [row, spurious_row]}.get(
            month, [row]
        )

    def fail_append(*_):
        raise InterruptedError

    tables = generate_edge_case_rows(seed=1)
    store_dir = tmp_path / "store"
    for table in ("bureau_balance", *CONTRACT_TABLES):
        tables[table] = [
            initial_row for row in tables[table] for initial_row in inject_errors(row)
        ]
    initial_dir = write_tables(tmp_path / "first", **tables)
    HistoryFeatureStore(spark, str(store_dir)).apply(Inputs(spark, initial_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "append", fail_append)
        HistoryFeatureStore(spark, str(store_dir)).apply(Inputs(spark, odd_dir))
    assert_features_match_sql(
        store := HistoryFeatureStore(spark, str(store_dir)), initial_dir
    )

    store.apply(Inputs(spark, odd_dir))
    paths_before = set(Path(store_dir).rglob("*"))
    store.apply(Inputs(spark, odd_dir))
    assert_features_match_sql(store, odd_dir)
    assert store.deliveries == 2 and set(Path(store_dir).rglob("*")) == paths_before
    assert (
        rows_of(store.loads_in_force().where("row_count = 0"), "load")
        == [("2024-05-01..2024-06-01",)] * 4
    )


def test_restatement_reports_changes_with_old_and_new_values(spark, tmp_path, capsys):
    def restate(*payments: tuple) -> None:
        rows = [
            dict(zip(("sk_id_curr", "received_at", "amt_payment"), payment))
            for payment in payments
        ]
        main(
            [
                "restate",
                "--input",
                write_tables(tmp_path, installments_payments=rows),
                "--output",
                f"{tmp_path}/out",
            ]
        )

    restate(
        (1, DECEMBER, 1.0), (2, DECEMBER, 2.0), (3, JANUARY, 3.0), (2, OCTOBER, 20.0)
    )
    restate((1, DECEMBER, 1.0), (2, DECEMBER, 2.0), (4, JANUARY, 3.0))
    assert "installment|delete|1" in capsys.readouterr().out
    assert rows_of(
        HistoryFeatureStore(spark, f"{tmp_path}/out/history_features").last_changes()
    ) == [
        ("installment", 1, "keep", [1, 0, 0], [1, 0, 0]),
        ("installment", 2, "update", [22, 0, 0], [2, 0, 0]),
        ("installment", 3, "delete", [3, 0, 0], None),
        ("installment", 4, "insert", None, [3, 0, 0]),
    ]


@pytest.mark.parametrize(
    "payments", [EDGE_CASE_PAYMENTS, []], ids=["odd rows", "no rows"]
)
def test_manifest_and_checksum_share_single_dataframe_scan(
    spark, table, tmp_path, payments
):
    df = table(PAYMENTS, PAYMENT_COLUMNS, *payments)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    inputs = Inputs(spark, **{PAYMENTS: df.mapInArrow(count_rows, df.schema)})
    manifest = Manifest(inputs, PAYMENTS, "sk_id_curr", MONTHLY_LOADS, str(tmp_path))
    assert inputs.checksum(PAYMENTS) == Inputs(spark, **{PAYMENTS: df}).checksum(
        PAYMENTS
    )
    assert rows_of(manifest.row_counts().selectExpr("coalesce(sum(rows), 0)")) == [
        (len(payments),)
    ]
    assert rows_scanned.value == len(payments)


def test_restatement_is_idempotent_with_null_keys_duplicates_or_empty_input(
    spark, table, empty_dir, tmp_path
):
    store = HistoryFeatureStore(spark, str(tmp_path))

    def restate(*payments: tuple) -> list[tuple]:
        store.apply(
            Inputs(
                spark,
                empty_dir,
                **{PAYMENTS: table(PAYMENTS, PAYMENT_COLUMNS, *payments)},
            )
        )
        return rows_of(
            store.last_changes().where("sk_id_curr IS NOT NULL"),
            "sk_id_curr action new_features",
        )

    assert restate(*EDGE_CASE_PAYMENTS) == [
        (1, "insert", [2, 0, 0]),
        (2, "insert", [0, 0, 0]),
    ]
    assert restate(*EDGE_CASE_PAYMENTS[1:]) == [
        (1, "update", [1, 0, 0]),
        (2, "keep", [0, 0, 0]),
    ]
    paths_before = set(tmp_path.rglob("*"))
    restate(*EDGE_CASE_PAYMENTS[:0:-1])
    assert store.deliveries == 2 and set(tmp_path.rglob("*")) == paths_before

    assert restate() == [(1, "delete", None), (2, "delete", None)]
    paths_before = set(tmp_path.rglob("*"))
    restate()
    assert store.deliveries == 3 and set(tmp_path.rglob("*")) == paths_before
