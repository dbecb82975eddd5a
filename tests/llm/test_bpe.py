"""Tests for BPE encoding and decoding, using tiktoken as the reference."""

from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given

from riskloom.llm.bpe import RankedVocabulary, bpe_decode, bpe_encode
from riskloom.llm.pretokens import SPLIT_PATTERN
from riskloom.llm.queries import BPE_RANK_FILE, bpe_digests
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import collect_multiset, texts_of, edge_case_texts


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BPE_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request):
    return RankedVocabulary(
        Path(resolve_tokenizer_path(request.param)).read_bytes()
    ), load_tiktoken_encoding(request.param)


@given(texts=edge_case_texts)
def test_encoding_matches_tiktoken_and_round_trips(both, texts):
    vocabulary, reference = both
    ids = vocabulary.encode(texts_of(texts))
    assert ids.to_lists().to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(ids).to_strings().to_pylist() == texts


def test_encoding_of_concatenated_tokens_matches_tiktoken(both):
    vocabulary, reference = both
    texts = [
        reference.decode(ids)
        for ids in np.random.default_rng(1).integers(50_256, size=(3_000, 12)).tolist()
    ]
    assert vocabulary.encode(texts_of(texts)).to_lists().to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_bpe_digests_match_reference(spark, corpus):
    reference = load_tiktoken_encoding(BPE_RANK_FILE)

    def build_expected_row(doc_id, text):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_multiset(bpe_digests(spark, corpus.folder)) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in corpus.rows
    )


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, documents):
    ranks_path = resolve_tokenizer_path(BPE_RANK_FILE)
    [row] = bpe_decode(
        bpe_encode(documents("Hello world"), ranks_path), ranks_path
    ).collect()
    assert (row.ids, row.decoded) == ([15496, 995], b"Hello world")

    null_ids_df = spark.sql(
        "SELECT *, 1 AS decoded FROM VALUES (NULL), (array(NULL, 995)) AS given(ids)"
    )
    assert collect_multiset(bpe_decode(null_ids_df, ranks_path), "decoded") == Counter(
        [(b"",), (b" world",)]
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        bpe_decode(spark.sql("SELECT array(50256) AS ids"), ranks_path).collect()


def test_invalid_utf8_becomes_replacement_character(spark):
    ranks_path = resolve_tokenizer_path(BPE_RANK_FILE)
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe_decode(bpe_encode(invalid_df, ranks_path), ranks_path).first().decoded
        == "a�b".encode()
    )
