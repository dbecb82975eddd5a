"""Shared dataset and tokenizer fixtures for the corpus operator tests."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import CONFLICTING_COLUMNS, odd_documents

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@dataclass(frozen=True)
class Corpus:
    folder: str
    rows: list[tuple[int | None, str | None]]


def write_corpus(data_dir: Path, rows: list[tuple[int | None, str | None]]) -> Corpus:
    """Write documents as three Parquet files, with null metadata and extra columns that conflict with internal names."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    base_columns = {
        "doc_id": ids,
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": nulls.cast(pa.int64()),
    }
    table = pa.table(
        base_columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        row_indices = pa.array(range(part, len(rows), 3), pa.int64())
        pq.write_table(
            table.take(row_indices), data_dir / "documents.parquet" / f"{part}.parquet"
        )
    return Corpus(str(data_dir), rows)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("odd_documents"), odd_documents())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(scope="session")
def sample(tiny_dir) -> Corpus:
    table = pq.read_table(f"{tiny_dir}/documents.parquet")
    return Corpus(
        tiny_dir, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> Corpus:
    """Parametrize a test over each corpus. The edge-case corpus is planned like a large table."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""

    def build_documents(*texts: str | None):
        return spark.createDataFrame(
            pa.table(
                {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
            )
        )

    return build_documents


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
