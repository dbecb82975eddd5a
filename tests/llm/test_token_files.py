"""Tests for the caching tokenizer, the range coder and token files."""

import json
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given, strategies
from tokenizers import Tokenizer

from riskloom.llm import tokenizing
from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_contents
from riskloom.llm.range_coder import (
    LANE_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokenizing import CachingTokenizer
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import generate_text, texts_of, edge_case_texts


def assert_same_ids(
    cached: CachingTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    assert cached.encode(texts_of(texts), 2).to_lists().to_pylist() == [
        [*reference.encode(t).ids, 2] for t in texts
    ]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request):
    content = Path(resolve_tokenizer_path(request.param)).read_bytes()
    return CachingTokenizer(content), Tokenizer.from_buffer(content)


@given(texts=edge_case_texts)
@example(texts=["so it ends.\n\n", "a\n\n<|endoftext|>b", "x.'s ^ y"])
def test_caching_preserves_token_ids(both, texts):
    assert_same_ids(*both, texts)


@given(texts=edge_case_texts)
@example(texts=["", "À la carte ÀÀ", "it's " * 200 + "a" * 999])
def test_pre_tokenization_preserves_token_ids(both, texts):
    # Avoid special tokens: words that contain one fall back to the library's own pre-tokenizer.
    assert_same_ids(*both, [text.replace("<|", "<") for text in texts])


def test_small_cache_preserves_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr("riskloom.llm.tokenizing.CACHE_SLOT_BITS", 4)
    monkeypatch.setattr("riskloom.llm.tokenizing.CACHED_IDS", 500)
    cached = CachingTokenizer(byte_tokenizer.to_str().encode())
    for seed, word_count in enumerate([30, 30, 900, 30]):
        assert_same_ids(
            cached,
            byte_tokenizer,
            [generate_text(0, 30), generate_text(seed, word_count)],
        )


def test_cross_word_normalizer_falls_back_to_full_text_encoding(byte_tokenizer):
    normalizer = {"type": "Replace", "pattern": {"String": "new york"}, "content": "NY"}
    content = json.dumps(
        json.loads(byte_tokenizer.to_str()) | {"normalizer": normalizer}
    ).encode()
    assert_same_ids(
        CachingTokenizer(content), Tokenizer.from_buffer(content), ["in new york", ""]
    )


@given(
    ids=strategies.lists(
        strategies.integers(0, 5) | strategies.integers(0, 60_000), max_size=40
    )
)
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decode_block(encode_block(np.int32(ids))).tolist() == ids


@pytest.mark.parametrize("count", [LANE_IDS - 1, LANE_IDS, LANE_IDS + 1, 300_000])
@pytest.mark.parametrize("alphabet", [1, 3, MAX_ID + 1])
def test_range_coder_round_trips_across_block_and_alphabet_sizes(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count, dtype=np.int32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize(
    ("rule", "bits"),
    [
        (lambda prev2, prev1: 0, 1.3),
        (lambda prev2, prev1: 5 * prev1 + 1, 1.5),
        (lambda prev2, prev1: prev2 + prev1, 2),
    ],
    ids=["order 0", "order 1", "order 2"],
)
def test_range_coder_learns_each_context_order(rule, bits):
    """One ID in ten is sampled from 64 values (six bits each); the rest are determined by their context."""
    rng, ids = np.random.default_rng(1), [0, 1]
    for is_random, random_id in zip(
        rng.random(200_000) < 0.1, rng.integers(64, size=200_000).tolist()
    ):
        ids.append(random_id if is_random else rule(*ids[-2:]) % 64)
    block = encode_block(np.int32(ids))
    assert decode_block(block).tolist() == ids and 8 * len(block) / len(ids) < bits


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(50, dtype=np.int32))
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="between"):
        encode_block(np.int32([MAX_ID + 1]))


def test_all_documents_round_trip_in_order(spark, corpus, byte_tokenizer):
    def build_expected_row(doc_id, text):
        ids = np.array([*byte_tokenizer.encode(text).ids, 2], "<u4")
        return doc_id, len(ids), crc32(ids)

    rows = sorted(
        token_file_contents(spark, corpus.folder).collect(), key=lambda row: row.start
    )
    actual = Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
    assert actual == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in corpus.rows
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)


def test_multi_block_part_round_trips_and_missing_file_raises(
    spark, documents, byte_tokenizer, tmp_path
):
    texts = [generate_text(seed, 60) for seed in range(30)]
    token_dir = tmp_path / "tokens"
    write_token_files(
        documents(*texts),
        str(token_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
        block_ids=500,
    )
    assert spark.read.parquet(str(token_dir)).count() > 5

    expected_ids = [
        token_id for text in texts for token_id in (*byte_tokenizer.encode(text).ids, 2)
    ]
    rows = read_token_files(spark, str(token_dir)).collect()
    assert len(rows) == 30 and all(
        row.ids == expected_ids[row.start : row.start + len(row.ids)] for row in rows
    )

    for path in token_dir.glob("*.parquet"):
        path.unlink()
    with pytest.raises(CorruptBlockError):
        read_token_files(spark, str(token_dir))


def test_hash_collision_does_not_affect_other_texts(both):
    # Including the leading space, both words are 16 bytes long and have the same hash.
    for text in (
        "x nhfdvrn*]eNI_4;",
        "known internationally",
        "x nhfdvrn*]eNI_4; known internationally",
    ):
        assert_same_ids(*both, [text])


def test_library_encodes_each_piece_only_once(byte_tokenizer, monkeypatch):
    cached = CachingTokenizer(byte_tokenizer.to_str().encode())
    cache_misses = []
    original = tokenizing._ask
    assert_same_ids(cached, byte_tokenizer, ["north-south east/west"])
    monkeypatch.setattr(
        tokenizing,
        "_ask",
        lambda library, texts: cache_misses.extend(texts) or original(library, texts),
    )
    assert_same_ids(cached, byte_tokenizer, ["south/north east-west"])
    assert not cache_misses
    assert_same_ids(cached, byte_tokenizer, ["west-north", "up<|endoftext|>down"])
    assert cache_misses == ["up<|endoftext|>down"]


def test_encoding_is_backward_compatible_with_stored_blocks():
    ids = (np.arange(100_000) ** 2 // 7 % 1_009 % 600).astype(np.int32)
    block = encode_block(ids)
    assert sha256(block[-20_004:-4]).hexdigest().startswith("b4b7ca8a0d46ce53")
    assert np.array_equal(decode_block(block), ids)
