"""Small input tables of edge-case rows. All content, including the corrupted text, is synthetic test data."""

from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

STRING_VALUES = [
    *("a", "a", "b", "b", "B", "", " ", "a ", " a", "NA", "null", "NaN", " NA"),
    *("\u00e9", "e\u0301", "\uff5e", "\U0001f600"),
    *("it's", 'say "x", y', '"', "#hash", "back\\slash\\", "${env:HOME}"),
    *("two\nlines", "cr\rlf\r\nend", "tab\t", "long " * 400),
]
CONTRACT_STATUSES = [
    "Active",
    "Completed",
    "Refused",
    "Approved",
    "Canceled",
    "Unused offer",
    "Signed",
    "refused",
    "Active ",
]
CATEGORICAL_VALUES = {
    "credit_active": ["Closed", "Active", "Sold", "Bad debt", "closed", ""],
    "status": [
        "C",
        "X",
        "0",
        "1",
        "5",
        "9",
        "10",
        "c",
        "X ",
        "?",
        "\u0663",
        "-1",
        "1\n",
    ],
    "name_contract_status": CONTRACT_STATUSES,
    "flag_last_appl_per_contract": ["Y", "Y", "Y", "Y", "N", "y"],
    "months_balance": [-3, -2, -1, 0],
    "days_instalment": [
        -731.0,
        -730.0,
        -365.5,
        -365.0,
        -180.0,
        -20.0,
        -0.0,
        0.5,
        float("nan"),
    ],
    "score_type": ["train", "test", "actual", "actual", "Actual", "train "],
    "emergencystate_mode": [None],
    "rate_interest_primary": [None],
    "flag_document_7": [0],
}
NUMERIC_VALUES = {
    "int": [0, 0, 1, 2, -1, -250, 99_999, 2**31 - 1],
    "double": [
        0.0,
        -0.0,
        0.25,
        0.5,
        1.0,
        -3.5,
        100.0,
        40_000.75,
        99_999.0,
        float("nan"),
    ],
}
APPLICANT_IDS = [-5, -1, 0, *range(1, 60), 2**40, 2**40 + 1, 2**62, 2**62 + 1]
TIMESTAMP_BOUNDARIES = [
    datetime(2023, 12, 25, tzinfo=UTC),
    *(datetime(2024, month, 1, tzinfo=UTC) for month in (1, 10)),
]

EDGE_CASE_ID_ENTRIES = [
    " 7 ",
    "007",
    "7",
    "",
    None,
    "7\n",
    "\t7",
    "+7",
    "7.0",
    "\u0667",
    "9" * 18,
    "9" * 19,
]

PAYMENT_HEADER = list(SCHEMAS["installments_payments"].types)[:-1]
EDGE_CASE_CSV_FIELDS = [
    *("", "NA", "NaN", "null", "na", '""', '"', '"NA"'),
    *(' "7" ', '" 7"', '""7""', "7\r", "7\n", "\t7", "+7", "-0", "007"),
    *(
        "1.",
        ".5",
        "1.50",
        "1e3",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "9" * 400,
        "\u0667",
        "-",
    ),
]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].types.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to a directory as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def _random_timestamp(source: Random) -> datetime:
    offset = timedelta(
        hours=source.choice([-48, 0, 0, 48, 168]),
        microseconds=source.choice([-1, 0, 0, 1]),
    )
    return source.choice(TIMESTAMP_BOUNDARIES) + offset


def _random_row(source: Random, table: str, **fixed) -> dict:
    def random_value(name: str, dtype: str):
        if dtype == "timestamp":
            return _random_timestamp(source)
        if source.random() < 0.15:
            return None
        if name.startswith("ext_source"):
            return source.choice(
                [0.0, 0.25, 0.5, 0.875, 1.0, source.random(), float("nan")]
            )
        return source.choice(
            CATEGORICAL_VALUES.get(name) or NUMERIC_VALUES.get(dtype) or STRING_VALUES
        )

    return {
        name: fixed[name] if name in fixed else random_value(name, dtype)
        for name, dtype in SCHEMAS[table].types.items()
    }


def _add_duplicates_and_skew(source: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicated and one making up about a third of the result."""
    skewed_rows = (
        rows
        + source.sample(rows, len(rows) // 8)
        + [source.choice(rows)] * (len(rows) // 2)
    )
    return source.sample(skewed_rows, len(skewed_rows))


def _random_payment_file(source: Random, file_id: int) -> list[dict]:
    columns = source.sample(PAYMENT_HEADER, len(PAYMENT_HEADER))
    header = source.choice(
        [
            *[columns] * 4,
            [f' "{name.upper()}"\r' for name in columns],
            ["till", *columns, "till"],
            columns[1:],
            [*columns, columns[0]],
            [columns[0], *columns[:-1]],
            [name.replace("k", "\N{KELVIN SIGN}") for name in columns],
        ]
    )

    def random_field(name: str) -> str:
        if source.random() < 0.08:
            return source.choice(EDGE_CASE_CSV_FIELDS)
        return str(
            source.choice(
                [*APPLICANT_IDS, 777, 778] if "curr" in name.lower() else range(-9, 30)
            )
        )

    def random_line() -> str | None:
        record = ",".join(map(random_field, header))
        return source.choice(
            [
                *[record] * 12,
                None,
                "",
                " \r",
                "\t",
                record + ",",
                record[:9],
                ",".join(header),
            ]
        )

    header_line = source.choice([*[",".join(header)] * 9, None])
    lines = [
        "before the header",
        header_line,
        *(random_line() for _ in range(source.randrange(28))),
    ]
    return [
        _random_row(
            source,
            "payment_file_lines",
            file_id=file_id,
            line_no=line_no,
            line_text=text,
        )
        for line_no, text in enumerate(lines)
        if source.random() < 0.93
    ]


def _random_request(source: Random, request_id: int) -> dict:
    entries = [*map(str, APPLICANT_IDS), *EDGE_CASE_ID_ENTRIES]
    ids = source.choices(entries, k=source.choice([0, 1, 3, 30]))
    return _random_row(
        source, "score_requests", request_id=request_id, applicant_ids=ids
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table that satisfy its data contract but are otherwise arbitrary."""
    source = Random(seed)
    make_row = partial(_random_row, source)
    contract_owners = {
        contract_id: source.choice([*APPLICANT_IDS[:50], *[7] * 25, 999])
        for contract_id in range(100, 190)
    }

    def make_history_row(table: str) -> dict:
        contract_id = source.choice([*contract_owners, None, None, 5])
        use_owner = contract_id in contract_owners and source.random() < 0.9
        return make_row(
            table,
            sk_id_prev=contract_id,
            sk_id_curr=(
                contract_owners[contract_id]
                if use_owner
                else source.choice(APPLICANT_IDS[:55])
            ),
        )

    debtor_ids = source.choices([*APPLICANT_IDS[9:], None, 999], k=160)
    tables_to_skew = {
        "bureau": [
            make_row("bureau", sk_id_bureau=source.randrange(90), sk_id_curr=key)
            for key in debtor_ids
        ],
        "bureau_balance": [
            make_row("bureau_balance", sk_id_bureau=source.randrange(50, 100))
            for _ in range(300)
        ],
        "previous_application": [
            make_row(
                "previous_application", sk_id_prev=c, sk_id_curr=contract_owners[c]
            )
            for c in contract_owners
        ],
        "credit_card_balance": [
            make_history_row("credit_card_balance") for _ in range(300)
        ],
        "pos_cash_balance": [make_history_row("pos_cash_balance") for _ in range(300)],
        "installments_payments": [
            make_history_row("installments_payments") for _ in range(300)
        ],
        "score_requests": [
            _random_request(source, request_id) for request_id in range(40)
        ],
        "payment_file_lines": [
            line
            for file_id in range(40)
            for line in _random_payment_file(source, file_id)
        ],
    }
    # Some applicant IDs appear in both application tables.
    labels = {
        key: int(source.random() < 0.3)
        for key in [*APPLICANT_IDS[:48], *APPLICANT_IDS[-3:-1]]
    }
    return {
        "application_train": [
            make_row("application_train", sk_id_curr=key, target=labels[key])
            for key in labels
        ],
        "application_test": [
            make_row("application_test", sk_id_curr=key)
            for key in [7, *APPLICANT_IDS[44:]]
        ],
        **{
            table: _add_duplicates_and_skew(source, rows)
            for table, rows in tables_to_skew.items()
        },
    }
