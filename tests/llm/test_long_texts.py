"""Test every operator and pipeline stage on a synthetic text larger than any slice or batch."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from riskloom.llm import queries
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.tasks import BATCH_BYTES
from riskloom.storage import workspace
from tests.comparing import rows_of
from tests.llm.conftest import write_corpus
from tests.llm.made_up import generate_text

LICENSE_NOTICE = "Released under the MIT License."


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = Random(1)
    words = generate_text(1, 5_000).replace(".", "").split()
    return [
        " ".join(rng.choices(words, k=100)) + f". {LICENSE_NOTICE}"
        for _ in range(11_500)
    ]


@pytest.fixture(scope="module")
def text(lines) -> str:
    assert len((joined := "\n".join(lines)).encode()) > BATCH_BYTES
    return joined


@pytest.fixture(scope="module")
def folder(text, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("long_text"), [(1, text)]).folder


def encode_lines(tokenizer, lines: list[str], eos_id: int) -> np.ndarray:
    encoded = tokenizer.encode_batch_fast(
        [lines[0], *(f"\n{line}" for line in lines[1:])], add_special_tokens=False
    )
    return np.concatenate([*(line.ids for line in encoded), [eos_id]]).astype("<u4")


def test_long_text_is_encoded_counted_and_stored_without_truncation(
    spark, folder, text, lines, byte_tokenizer
):
    ids = encode_lines(byte_tokenizer, lines, queries.STREAM_END_ID)
    data = text.encode()
    digests = [sha256(content).hexdigest() for content in (ids[:-1], data)]
    assert rows_of(queries.bpe_digests(spark, folder)) == [(1, len(ids) - 1, *digests)]
    assert rows_of(queries.document_token_counts(spark, folder)) == [
        (1, len(data), len(ids) - 1, True)
    ]
    assert rows_of(queries.token_file_contents(spark, folder)) == [
        (1, 0, len(ids), crc32(ids))
    ]
    assert rows_of(queries.shard_assignment(spark, folder), "size text_crc32") == [
        (len(data) + 1, crc32(data))
    ]


def test_long_text_is_searched_without_truncation(spark, folder, text, lines):
    word_count = len(re.findall(r"\w+", text))
    labels_df = queries.license_labels(spark, folder)
    assert rows_of(labels_df, "n_words n_base last_word") == [
        (word_count, len(lines), word_count - 4)
    ]
    expected = [
        (phrase, len(lines), word_count)
        for phrase in ("released under the mit", "under the mit license")
    ]
    assert rows_of(queries.top_collocations(spark, folder), "phrase a n") == expected


def test_every_stage_treats_long_text_as_one_document(
    spark, text, lines, word_tokenizer, tmp_path
):
    unique_text = generate_text(2, 60)
    rows = [
        (1, text),
        (2, text),
        (3, f"{text[:-1]}!"),
        (4, f"{lines[-2]}\n{unique_text}"),
    ]
    packed_df = run(spark, write_corpus(tmp_path, rows).folder, f"{tmp_path}/out")
    outputs = [
        dict(rows_of(spark.read.parquet(f"{tmp_path}/out/{name}"), "doc_id text"))
        for name, _ in STAGES[:-1]
    ]
    assert list(map(list, outputs)) == [
        [1, 2, 3, 4],
        [2, 3, 4],
        [2, 4],
        [2, 4],
    ] and outputs[-1] == {2: text, 4: unique_text}
    pieces = rows_of(packed_df.where("doc_id = 2"), "piece ids")
    assert (
        b"".join(ids for _, ids in pieces)
        == encode_lines(word_tokenizer, lines, queries.PACKING_END_ID).tobytes()
    )


def test_exact_deduplication_scratch_usage_is_linear_in_text_length(
    spark, documents, text
):
    def measure_write_amplification(doc_text: str) -> float:
        with workspace.scratch_scope(spark):
            assert (
                find_exact_duplicates(documents(doc_text, doc_text))
                .where("kept")
                .count()
                == 1
            )
            scratch_dirs = [
                Path(uri.removeprefix("file:"))
                for uri in workspace._scratch_paths.get()
            ]
            return sum(
                path.stat().st_size for root in scratch_dirs for path in root.rglob("*")
            ) / len(2 * doc_text.encode())

    short_ratio, long_ratio = map(
        measure_write_amplification, (text[: len(text) // 3], text)
    )
    assert long_ratio < 1.1 * short_ratio < 2
