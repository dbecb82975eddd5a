"""Token ID encoding with a word-level cache, so the tokenizers library encodes each word only once."""

import json
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.pretokens import (
    CODE_POINT_TO_BYTE,
    is_plain_byte_level,
    find_pretoken_boundaries,
)
from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.words import byte_lookup_table, pack_spans_as_uint64, span_hashes

CACHE_SLOT_BITS = 22
# The cache is cleared once its token IDs and word bytes exceed this many 32-bit integers.
CACHED_IDS = 20_000_000

# Split pattern and normalizers of CLIP-style tokenizers, which use end-of-word markers.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEADS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_SEPARATOR = " ^"
_WORDS_PER_CALL = 64
# This byte never occurs in valid UTF-8, so no trained merge contains it.
_PIECE_END = 0xC0
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[list(CODE_POINT_TO_BYTE.values())] = list(CODE_POINT_TO_BYTE)


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])


def _encodes_words_independently(tokenizer: dict) -> bool:
    """Return whether the tokenizer config is known to encode each word independently of its context."""
    normalizers = _steps(tokenizer["normalizer"], "normalizers")
    *splitters, last_step = _steps(tokenizer["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = ([], [], True)
    word_level = (_WORD_NORMALIZERS, [word_splitter], False)
    is_supported = (normalizers, splitters, last_step.get("use_regex")) in (
        byte_level,
        word_level,
    )
    has_contextual_tokens = any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(" \n.,")
        for token in tokenizer["added_tokens"]
    )
    return is_supported and not (
        last_step["add_prefix_space"]
        or has_contextual_tokens
        or tokenizer["model"].get("dropout")
    )


def _merges_respect_piece_boundaries(tokenizer: dict) -> bool:
    """Return whether joining pre-tokens with ``_PIECE_END`` leaves their encoding unchanged."""
    delimiter = chr(_PIECE_END)
    return is_plain_byte_level(tokenizer) and [
        token for token in tokenizer["model"]["vocab"] if delimiter in token
    ] == [delimiter]


def _ask(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    ids, offsets = array("i"), [0]
    for text in texts:
        ids.fromlist(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.int32), np.int64(offsets))


def _gather_word_bytes(words: Ragged, indices: np.ndarray) -> Ragged:
    """Return the bytes of the selected words, packed into 32-bit integers."""
    packed = pack_spans_as_uint64(
        words.values, words.offsets[indices], words.offsets[indices + 1]
    )
    return Ragged(packed.values.view(np.int32), 2 * packed.offsets)


class CachingTokenizer:
    """A ``tokenizers`` wrapper with a fixed-size word cache. Special tokens, truncation and padding are not applied.

    Falls back to encoding whole texts if the tokenizer is not known to encode words independently.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._separator = _ask(self._library, [_SEPARATOR]).values
        self._by_word = (
            _encodes_words_independently(config) and len(self._separator) == 1
        )
        self._model = (
            Tokenizer(self._library.model)
            if _merges_respect_piece_boundaries(config)
            else None
        )
        self._specials = [token["content"].encode() for token in config["added_tokens"]]
        self._opens_word = ~byte_lookup_table(
            _SPACE_LEADS + bytes(special[0] for special in self._specials)
        )
        self._clear()

    def _clear(self) -> None:
        # Pool entry layout: word bytes, token count, token IDs. A slot's "place" is the offset of the token count.
        self._slots = np.zeros(
            1 << CACHE_SLOT_BITS, [("hash", "u8"), ("size", "u4"), ("place", "u4")]
        )
        self._pool = np.zeros(CACHED_IDS * 5 // 4, np.int32)
        self._used = 0

    def _ask_model(self, pieces: Ragged) -> Ragged:
        """Encode batches of pre-tokens directly with the model, skipping pre-tokenization, the library's main cost."""
        boundaries = pieces.offsets
        joined = (
            _BYTE_CHARACTERS[np.insert(pieces.values, boundaries[1:], _PIECE_END)]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (boundaries + np.arange(len(boundaries)))[
            :-1:_WORDS_PER_CALL
        ].tolist()
        tokens = _ask(
            self._model,
            [
                joined[start:stop]
                for start, stop in pairwise([*batch_starts, len(joined)])
            ],
        ).values
        is_end = tokens == self._model.token_to_id(chr(_PIECE_END))
        return Ragged(tokens, np.r_[0, np.flatnonzero(is_end) + 1]).where(~is_end)

    def _ask_words(self, words: Ragged) -> Ragged:
        """Encode words in batches joined by a separator token, to amortize the per-call overhead.

        The separator only preserves a word's encoding if the word has leading whitespace and no trailing whitespace.
        """
        strings = words.to_strings()
        is_trimmed = (
            pc.binary_length(pc.utf8_rtrim_whitespace(strings)).to_numpy()
            == words.lengths
        )
        batched_idx = np.flatnonzero(
            is_trimmed & np.isin(words.values[words.offsets[:-1]], list(b" \n"))
        )
        batch_offsets = np.r_[: len(batched_idx) : _WORDS_PER_CALL, len(batched_idx)]
        batches = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, strings.take(batched_idx)),
            _SEPARATOR,
        )
        batch_ids = _ask(
            self._library, [batch + _SEPARATOR for batch in batches.to_pylist()]
        )
        batch_sizes = np.diff(batch_offsets)
        # If a word contains the separator token, its batch cannot be split and is encoded word by word instead.
        is_splittable = (
            batch_ids.sums(batch_ids.values == self._separator) == batch_sizes
        )
        batched_idx = batched_idx[np.repeat(is_splittable, batch_sizes)]
        tokens = batch_ids.values[batch_ids.each(is_splittable)]
        is_separator = tokens == self._separator
        word_ids = Ragged(tokens, np.r_[0, np.flatnonzero(is_separator) + 1]).where(
            ~is_separator
        )

        unbatched_idx = np.setdiff1d(
            np.arange(len(words)), batched_idx, assume_unique=True
        )
        encoded = Ragged.joined(
            [word_ids, _ask(self._library, strings.take(unbatched_idx).to_pylist())]
        )
        return encoded.take(np.argsort(np.r_[batched_idx, unbatched_idx]))

    def _encode_by_piece(self, words: Ragged) -> Ragged:
        """Encode words via their pre-tokens, which are usually cached. A pre-token is a valid word, so both share the cache."""
        boundaries = np.flatnonzero(find_pretoken_boundaries(words))
        ids = self._through_cache(Ragged(words.values, boundaries), self._ask_model)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, words.offsets)]
        )

    def _encode_new(self, words: Ragged) -> Ragged:
        if self._model is None:
            return self._ask_words(words)
        raw_bytes = words.values.tobytes()
        present_specials = [
            special for special in self._specials if special in raw_bytes
        ]
        if not present_specials:
            return self._encode_by_piece(words)
        has_special = np.any(
            [
                pc.match_substring(words.to_binary(), special)
                for special in present_specials
            ],
            axis=0,
        )
        plain_idx = np.flatnonzero(~has_special)
        special_idx = np.flatnonzero(has_special)
        encoded = Ragged.joined(
            [
                self._encode_by_piece(words.take(plain_idx)),
                self._ask_words(words.take(special_idx)),
            ]
        )
        return encoded.take(np.argsort(np.r_[plain_idx, special_idx]))

    def _words(self, texts: Ragged) -> Ragged:
        """Split before the last space or newline preceding a word, and between a lowercase letter and a period or comma."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[:-1] - np.uint8(ord("a")) < 26) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        whitespace_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_idx] = self._opens_word[data[whitespace_idx + 1]]
        # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return Ragged(data, np.flatnonzero(is_boundary))

    def _remember(self, words: Ragged, ids: Ragged) -> np.ndarray:
        word_bytes = _gather_word_bytes(words, np.arange(len(words)))
        starts = self._used + lengths_to_offsets(word_bytes.lengths + 1 + ids.lengths)
        self._used, pool_offsets = starts[-1], starts[:-1] + word_bytes.lengths
        if self._used > len(self._pool):
            self._pool.resize(self._used, refcheck=False)
        self._pool[concat_ranges(starts[:-1], word_bytes.lengths)] = word_bytes.values
        self._pool[pool_offsets] = ids.lengths
        self._pool[concat_ranges(pool_offsets + 1, ids.lengths)] = ids.values
        return pool_offsets

    def _is_known(
        self, words: Ragged, hashes: np.ndarray, found: np.ndarray
    ) -> np.ndarray:
        """Return a mask of cache hits. Hash and size suffice up to eight bytes; longer words are compared bytewise."""
        is_hit = (found["hash"] == hashes) & (found["size"] == words.lengths)
        long_idx = np.flatnonzero(is_hit & (words.lengths > 8))
        word_bytes = _gather_word_bytes(words, long_idx)
        cached_bytes = self._pool[
            concat_ranges(
                found["place"][long_idx] - word_bytes.lengths, word_bytes.lengths
            )
        ]
        is_hit[
            long_idx[
                np.searchsorted(
                    word_bytes.offsets,
                    np.flatnonzero(cached_bytes != word_bytes.values),
                    "right",
                )
                - 1
            ]
        ] = False
        return is_hit

    def _through_cache(
        self, words: Ragged, encode_misses: Callable[[Ragged], Ragged]
    ) -> Ragged:
        """Return the token IDs of each word, calling ``encode_misses`` on the deduplicated cache misses."""
        hashes = span_hashes(words.values, words.offsets[:-1], words.offsets[1:])
        slots = (hashes >> 64 - CACHE_SLOT_BITS).view(np.int64)
        found = self._slots.take(slots)

        miss_idx = np.flatnonzero(~self._is_known(words, hashes, found))
        missed_words = words.take(miss_idx)
        new_words, inverse_idx = missed_words.distinct()
        entries = np.empty(len(miss_idx), found.dtype)
        entries["hash"], entries["size"] = hashes[miss_idx], missed_words.lengths
        entries["place"] = self._remember(new_words, encode_misses(new_words))[
            inverse_idx
        ]
        self._slots.put(slots[miss_idx], entries)

        pool_offsets = found["place"].astype(np.int64)
        pool_offsets[miss_idx] = entries["place"]
        counts = self._pool.take(pool_offsets).astype(np.int64)
        offsets = lengths_to_offsets(counts)
        pool_offsets -= offsets[:-1]
        pool_offsets = np.repeat(pool_offsets, counts)
        pool_offsets += np.arange(1, len(pool_offsets) + 1)
        return Ragged(self._pool.take(pool_offsets), offsets)

    def _encode_by_word(self, texts: Ragged) -> Ragged:
        if self._used > CACHED_IDS:
            self._clear()
        words = self._words(texts)
        ids = self._through_cache(words, self._encode_new)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token IDs of each text, with ``end_id`` appended."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else _ask(self._library, texts.to_strings().to_pylist())
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )
