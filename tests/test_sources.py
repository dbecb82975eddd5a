"""Tests for CSV reading, declared schemas, payment files and score requests. Malformed inputs are synthetic."""

import pytest

from riskloom.sources.csv_files import MISSING_TOKENS, read_csv
from riskloom.sources.deliveries import load_delivery
from riskloom.sources.inputs import Inputs, conform_to_schema, require_unique_applicants
from riskloom.sources.payment_files import validate_lines, payment_files_ingest
from riskloom.sources.requests import parse_requests
from riskloom.sources.schemas import MODEL_INPUTS, SchemaError, TableSchema
from riskloom.storage.sinks import write_csv
from riskloom.storage.table_store import TableStore
from tests.comparing import assert_same_rows, rows_of
from tests.odd_tables import PAYMENT_HEADER

LOANS_SCHEMA = TableSchema(
    "loans", {"id": "bigint", "amount": "double", "note": "string"}
)


@pytest.fixture
def read(spark, tmp_path):
    def read_csv_text(content: str):
        (tmp_path / "loans.csv").write_bytes(content.encode())
        return read_csv(spark, f"{tmp_path}/loans.csv", LOANS_SCHEMA)

    return read_csv_text


@pytest.mark.parametrize(
    "start", ["", "\N{BYTE ORDER MARK}"], ids=["plain", "byte order mark"]
)
@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["unix", "windows"])
def test_columns_are_matched_by_name(read, start, ending):
    lines = [
        'NOTE,"Id",AMOUNT',
        '" a, ""b"" ",1,2.5',
        "NA,2.0,NaN",
        " NA,3,null",
        ",4,",
        "",
    ]
    df = read(start + ending.join(lines))
    assert rows_of(df) == [
        (1, 2.5, ' a, "b" '),
        (2, None, None),
        (3, None, " NA"),
        (4, None, None),
    ]


def test_undeclared_columns_are_kept_only_if_numeric(read):
    df = read("id,amount,note,fee,remark\n1,2,a,3,4\n2,2,a,NA,four\n")
    assert df.dtypes[3:] == [("fee", "double")]
    assert rows_of(df, "id fee") == [(1, 3), (2, None)]


def test_invalid_value_in_undeclared_numeric_column_raises(read):
    lines = "".join(f"{i},1,a,{'1O.5' if i == 700 else i}\n" for i in range(1_000))
    with pytest.raises(
        SchemaError,
        match="loans.fee is mostly numeric, but 1 of its values are not: 1O.5",
    ):
        read("id,amount,note,fee\n" + lines)


@pytest.mark.parametrize(
    "content",
    ["id,note\n1,a\n", "id,amount,note,ID\n", ""],
    ids=["absent", "doubled", "empty"],
)
def test_invalid_header_is_rejected(read, content):
    with pytest.raises(SchemaError):
        read(content)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("1,much,a", "no double: much"),
        ("1.5,2,a", "no bigint: 1.5"),
        ("1,1e999,a", "no double"),
        ("1,2", "MALFORMED"),
    ],
)
def test_schema_violation_fails_the_job(read, line, message):
    with pytest.raises(Exception, match=message):
        read(f"id,amount,note\n{line}\n").collect()


@pytest.mark.parametrize("note", ['a, "b"', "two\nlines", "lone\rreturn"])
def test_file_with_quotes_or_line_breaks_is_split_into_partitions(
    read, configure, as_if_large, note
):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})
    field = '"' + note.replace('"', '""') + '"'
    df = read("id,amount,note\n" + "".join(f"{i},1,{field}\n" for i in range(500)))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert rows_of(df) == [(i, 1, note) for i in range(500)]


def test_multiline_file_does_not_prevent_splitting_other_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})
    (tmp_path / "a broken one.csv").write_text('id,amount,note\n-1,1,"two\nlines"\n')
    (tmp_path / "a plain one.csv").write_text(
        "id,amount,note\n" + "".join(f"{n},1,a\n" for n in range(999))
    )
    df = read_csv(spark, str(tmp_path), LOANS_SCHEMA)
    assert df.where("id >= 0").selectExpr("spark_partition_id()").distinct().count() > 1
    assert rows_of(df) == [(-1, 1, "two\nlines"), *((i, 1, "a") for i in range(999))]
    assert_same_rows(df, read_csv(spark, str(tmp_path), LOANS_SCHEMA, multi_line=True))


def test_delivery_round_trip_preserves_values(spark, odd_dir, tmp_path):
    source_tables = Inputs(spark, odd_dir).tables(MODEL_INPUTS)
    for name, df in source_tables.items():
        write_csv(
            df.select(df.columns[::-1]),
            f"{tmp_path}/csv/{name.replace('pos_cash', 'POS_CASH')}.csv",
        )
    for _ in range(2):
        totals_df = load_delivery(spark, f"{tmp_path}/csv", f"{tmp_path}/tables")

    assert totals_df.count() == sum(len(df.columns) for df in source_tables.values())
    for name, loaded_df in (
        Inputs(spark, f"{tmp_path}/tables").tables(MODEL_INPUTS).items()
    ):
        assert_same_rows(
            loaded_df, source_tables[name].replace(list(MISSING_TOKENS), None)
        )


def test_table_is_conformed_to_declared_schema(spark):
    df = spark.createDataFrame(
        [("C", 3, 1)], "STATUS string, Months_Balance bigint, SK_ID_BUREAU int"
    )
    conformed_df = conform_to_schema(df, "bureau_balance")
    assert conformed_df.dtypes == [
        ("sk_id_bureau", "bigint"),
        ("months_balance", "int"),
        ("status", "string"),
    ]
    with pytest.raises(SchemaError, match="lacks these columns: status"):
        conform_to_schema(df.drop("status"), "bureau_balance")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau"):
        Inputs(spark, str(tmp_path))["bureau"]


@pytest.mark.parametrize("second", [1, None])
def test_duplicate_and_null_applicant_ids_are_rejected(table, second):
    with pytest.raises(SchemaError):
        require_unique_applicants(
            table("application_test", "sk_id_curr", (1,), (second,))
        )


def test_payment_lines_are_classified_by_first_matching_rule(table):
    expected_verdicts = {
        "1,2,0,1,-5.5,NA,10,10": "accepted",
        ' "1" ,,0,1,-5,null,10,""\r': "accepted",
        " \r": "skipped",
        "1,2,0,1,x,-4,10": "bad_field_count",
        ",2,0,1,1e3,-4,10,10": "bad_value",
        "1,2,2147483648,1,-5,-4,10,10": "bad_value",
        "NA,2,0,1,-5,-4,10,10": "missing_key",
    }
    lines_df = table(
        "payment_file_lines",
        "file_id line_no line_text",
        (1, 1, ",".join(PAYMENT_HEADER).upper()),
        *(
            (1, line_no, line)
            for line_no, line in enumerate(expected_verdicts, start=2)
        ),
        (2, 2, "1,2,0,1,-5,-4,10,10"),
    )
    validated_df = validate_lines(lines_df.union(lines_df)).where("line_no > 1")
    assert [row[-1] for row in rows_of(validated_df, "file_id line_no verdict")] == [
        *expected_verdicts.values(),
        "bad_header",
    ]


def test_payment_ingest_is_idempotent_and_quarantines_rejected_lines(
    spark, odd_dir, tmp_path
):
    lines_df = Inputs(spark, odd_dir)["payment_file_lines"]
    lines_df.where("file_id % 2 = 0").write.parquet(
        f"{tmp_path}/first/payment_file_lines.parquet"
    )
    for data_dir in (f"{tmp_path}/first", odd_dir, odd_dir):
        payments_df = payment_files_ingest(spark, data_dir, f"{tmp_path}/out")

    assert_same_rows(payments_df, payment_files_ingest(spark, odd_dir))
    rejected_df = validate_lines(lines_df).where(
        "verdict NOT IN ('accepted', 'skipped')"
    )
    quarantine_df = TableStore(spark, f"{tmp_path}/out/payment_files").read(
        "quarantine"
    )
    assert_same_rows(
        quarantine_df,
        rejected_df.selectExpr("file_id", "line_no", "line_text", "verdict AS reason"),
    )


def test_parse_requests_accepts_only_digit_strings_as_ids(table):
    invalid_entries = ["", None, "7\n", "\t7", "+7", "-7", "7.0", "9" * 19]
    retried = (1, "actual", [" 7 ", "007", "8", *invalid_entries])
    requests_df = table(
        "score_requests",
        "request_id score_type applicant_ids",
        retried,
        retried,
        (2, "Test", []),
    )
    parsed = rows_of(
        parse_requests(requests_df), "request_id population ids bad_entries"
    )
    assert parsed == [(1, "test", [7, 8], invalid_entries), (2, None, [], [])]
