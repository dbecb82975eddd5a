"""Test the token-counting transducer against the tokenizers library."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given

from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, document_token_counts
from riskloom.llm.token_counts import CHUNK_BYTES, count_batch
from riskloom.llm.transducer import CountingTransducer
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import collect_multiset, texts_of, edge_case_texts


def compile_transducer(tokenizer_name: str = BYTE_TOKENIZER) -> CountingTransducer:
    return CountingTransducer(Path(resolve_tokenizer_path(tokenizer_name)).read_bytes())


@pytest.fixture(scope="module")
def transducer():
    return compile_transducer()


def assert_token_counts(transducer, tokenizer, texts):
    assert count_batch(transducer, texts_of(texts)).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


@given(texts=edge_case_texts)
def test_counts_match_reference_tokenizer_on_arbitrary_text(
    transducer, byte_tokenizer, texts
):
    assert_token_counts(transducer, byte_tokenizer, texts)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "abc", "-", "0", " ", "\n", "世", "\U0001f600"]
)
def test_state_is_preserved_across_chunk_boundaries(transducer, byte_tokenizer, unit):
    sizes = (CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 20_001)
    assert_token_counts(
        transducer,
        byte_tokenizer,
        [prefix + unit * size for prefix in ("", "b", "x =") for size in sizes],
    )


def test_counts_are_correct_when_state_limit_is_exceeded(byte_tokenizer, monkeypatch):
    monkeypatch.setattr("riskloom.llm.transducer.MAX_STATES", 100)
    transducer = compile_transducer()
    for ids in np.random.default_rng(1).integers(50_256, size=(2, 1_000, 12)).tolist():
        assert_token_counts(
            transducer, byte_tokenizer, byte_tokenizer.decode_batch(ids)
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        compile_transducer(WORD_TOKENIZER)


def test_document_token_counts_match_reference_tokenizer(spark, corpus, byte_tokenizer):
    def build_expected_row(doc_id, text):
        token_count = len(byte_tokenizer.encode(text))
        return doc_id, len(text.encode()), token_count, token_count > 512

    actual = collect_multiset(document_token_counts(spark, corpus.folder))
    assert actual == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in corpus.rows
    )
