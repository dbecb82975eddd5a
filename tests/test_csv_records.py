"""Tests for parallel reads of CSV files with multiline fields. The notes and malformed lines are synthetic."""

import csv
from collections import Counter
from random import Random

import pytest

from riskloom.sources.csv_files import MISSING_TOKENS, read_csv
from riskloom.sources.schemas import SchemaError, TableSchema
from tests.comparing import assert_same_rows

NOTES_SCHEMA = TableSchema(
    "notes", {"first": "string", "id": "bigint", "last": "string"}
)
CSV_FRAGMENTS = [
    "a",
    "note",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "é",
    "first,id,last",
]


@pytest.fixture(autouse=True)
def small_splits(configure, as_if_large):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})


def read_csv_in_single_task(spark, path):
    df = spark.read.csv(
        str(path),
        "first string, id bigint, last string",
        header=True,
        multiLine=True,
        escape='"',
    )
    return df.replace(list(MISSING_TOKENS), None)


def write_notes(path, line_ending: str = "\n", more: str = "") -> None:
    rng = Random(1)
    notes = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 3, 12])))
        for _ in range(1_000)
    ]
    notes[500] = "longer than several splits\n" * 300
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [NOTES_SCHEMA.types, *zip(notes[::2], range(500), notes[1::2])]
        )
        file.write(more)


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["unix", "windows"])
def test_parallel_read_matches_single_task_read(spark, tmp_path, ending):
    write_notes(
        path := tmp_path / "typed notes.csv",
        ending,
        more=f'{ending}no,500,"line{ending}end"',
    )
    df = read_csv(spark, str(path), NOTES_SCHEMA)
    assert_same_rows(df, read_csv_in_single_task(spark, path))
    partition_sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 501 and max(partition_sizes) < 100


@pytest.mark.parametrize(
    "with_breaks", [True, False], ids=["beside line breaks", "alone"]
)
def test_file_with_quotes_in_unquoted_fields_is_splittable(
    spark, tmp_path, caplog, with_breaks
):
    rng = Random(2)

    def random_field() -> str:
        if with_breaks and rng.random() < 0.4:
            return (
                '"'
                + "".join(
                    rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 3, 12]))
                ).replace('"', '""')
                + '"'
            )
        return rng.choice(
            ['5" disk', 'tape 7"', 'a "so-called" loan', 'twice ""', "plain", ""]
        )

    path = tmp_path / "sizes.csv"
    path.write_text(
        "first,id,last\n"
        + "".join(f"{random_field()},{key},{random_field()}\n" for key in range(1_000)),
        newline="",
    )
    actual = (
        read_csv(spark, str(path), NOTES_SCHEMA)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert_same_rows(actual.drop_columns("task"), read_csv_in_single_task(spark, path))
    assert (
        len(actual) == 1_000
        and max(Counter(actual["task"].to_pylist()).values()) < 300
        and not caplog.text
    )


def test_detects_single_multiline_field_when_every_line_has_even_quote_count(
    spark, tmp_path
):
    schema = TableSchema(
        "sizes", {"disk": "string", "note": "string", "tape": "string"}
    )
    lines = [f"a,{key},b" for key in range(1_000)]
    (tmp_path / "sizes [1].csv").write_text(
        "\n".join(["disk,note,tape", *lines, '5","two\nlines",7"', *lines])
    )
    expected = Counter(tuple(line.split(",")) for line in lines * 2) + Counter(
        [('5"', "two\nlines", '7"')]
    )
    assert (
        Counter(map(tuple, read_csv(spark, str(tmp_path), schema).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "more",
    ['"a 5" disk",500,a\n', 'a,500,"never closed\n'],
    ids=["undoubled", "unclosed"],
)
def test_file_with_malformed_quotes_falls_back_to_sequential_read(
    spark, tmp_path, caplog, more
):
    write_notes(tmp_path / "regular.csv")
    write_notes(tmp_path / "typed by hand.csv", more=more)
    assert_same_rows(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA),
        read_csv_in_single_task(spark, tmp_path),
    )
    assert (
        "hand.csv has stray quotes" in caplog.text and "regular.csv" not in caplog.text
    )


def test_rejects_ragged_records_and_mismatched_headers(spark, tmp_path):
    write_notes(tmp_path / "a.csv", more='"too\nshort",500\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()
    (tmp_path / "b.csv").write_text("last,id,first\n" + 'a,1,"b\nc"\n' * 300)
    with pytest.raises(SchemaError, match="different headers"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)
