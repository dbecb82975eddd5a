"""Tests for type inference on undeclared CSV columns and the scans it requires. The files are synthetic."""

import pytest

from riskloom.sources import csv_files
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import SchemaError, TableSchema

NOTES_SCHEMA = TableSchema("notes", {"id": "bigint", "note": "string"})


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_csv(*contents: str):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_text(content, newline="")
        return read_csv(spark, str(tmp_path), NOTES_SCHEMA)

    return write_and_read_csv


@pytest.fixture
def scanned_again(monkeypatch) -> list[str]:
    """Record the columns that need an extra scan for type inference."""
    rescanned_columns = []
    original = csv_files._numeric_among

    def record_scan(fields, table, names):
        rescanned_columns.extend(names)
        return original(fields, table, names)

    monkeypatch.setattr(csv_files, "_numeric_among", record_scan)
    return rescanned_columns


def test_numeric_column_is_not_rescanned(read, scanned_again):
    df = read(
        'NOTE,FEE,ID\n"a,""b","1.5",1\nc,NA,2\nc,NA,2\n\n,,\n',
        "NOTE,FEE,ID\r\nd,-2,3\r\n",
        "NOTE,FEE,ID\n",
    )
    expected = [
        (1, 'a,"b', 1.5),
        (2, "c", None),
        (2, "c", None),
        (3, "d", -2.0),
        (None, None, None),
    ]
    assert sorted(map(tuple, df.collect()), key=str) == expected
    assert not scanned_again


def test_only_columns_with_text_are_rescanned(read, scanned_again, caplog):
    df = read('fee,id,note,flag,2024\n1,1,"a,2,3",flag,x\n2,2,b,,\n')
    assert df.columns == ["id", "note", "fee"] and scanned_again == ["flag", "2024"]
    assert "notes.flag holds text" in caplog.text


@pytest.mark.parametrize(
    "record", ["3,c,Infinity", '3,"c,4,d",x', '3,"c\nd",x', "id,note,fee"]
)
def test_single_invalid_value_in_numeric_column_fails_fast(read, record):
    with pytest.raises(SchemaError, match="notes.fee is mostly numeric, but 1 of"):
        read(f"id,note,fee\n1,a,1\n2,b,2\n{record}\n")


def test_infers_numeric_column_next_to_multiline_field(read):
    assert list(map(tuple, read('id,note,fee\n1,"a\nb,c,d",2\n').collect())) == [
        (1, "a\nb,c,d", 2.0)
    ]


def test_undeclared_column_in_header_only_file_defaults_to_double(read):
    df = read("id,note,fee\n")
    assert df.dtypes[-1] == ("fee", "double") and df.isEmpty()
