"""Find and hash the words, lines and word n-grams in a batch of texts."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_PREFIX_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


class Spans(NamedTuple):
    """Byte ranges within a batch of texts. Text ``i`` has the spans from ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        texts.values | (texts.values - np.uint8(ord("A")) < 26) * np.uint8(32),
        texts.offsets,
    )


def find_byte_runs(texts: Ragged, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask`` within each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def word_spans(texts: Ragged) -> Spans:
    """Return word spans, delimited by space, tab, line feed, vertical tab, form feed or carriage return."""
    return find_byte_runs(
        texts, (texts.values != ord(" ")) & (texts.values - np.uint8(ord("\t")) > 4)
    )


def line_spans(texts: Ragged) -> Spans:
    """Return the spans of non-empty lines, excluding line feeds."""
    return find_byte_runs(texts, texts.values != ord("\n"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def _sliding_uint64_view(values: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def pack_spans_as_uint64(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Ragged:
    """Pack the bytes of each ``values[start:stop]`` into uint64 chunks, zero-padding the last chunk."""
    chunk_counts = (stops - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + (
        concat_ranges(0, chunk_counts) << 3
    )
    chunk_sizes = np.minimum(np.repeat(stops, chunk_counts) - chunk_starts, 8)
    return Ragged(
        _sliding_uint64_view(values)[chunk_starts] & _PREFIX_BYTE_MASKS[chunk_sizes],
        lengths_to_offsets(chunk_counts),
    )


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:stop]`` in eight-byte chunks.

    Equal-length spans of up to eight bytes never collide. Collisions can be constructed for longer spans.
    """
    uint64_view = _sliding_uint64_view(values)
    starts, sizes = starts * values.itemsize, (stops - starts) * values.itemsize
    hashes = mix64(
        uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)

    long_idx = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_idx] - 1) >> 3
    chunk_offsets = concat_ranges(1, extra_chunk_counts) << 3
    remaining_bytes = np.repeat(sizes[long_idx], extra_chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(starts[long_idx], extra_chunk_counts) + chunk_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(chunks ^ mix64(chunk_offsets)),
        lengths_to_offsets(extra_chunk_counts)[:-1],
    )
    return mix64(hashes)


def word_hashes(texts: Ragged, words: Spans) -> Ragged:
    """Return the word hashes of each text."""
    return Ragged(span_hashes(texts.values, words.starts, words.stops), words.offsets)


def window_starts(words: Ragged, window_size: int) -> np.ndarray:
    """Return the start index in ``words.values`` of every window of ``window_size`` words within a single text."""
    return concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - window_size + 1, 0)
    )


def window_hashes(
    words: Ragged, window_size: int, base: np.uint64 = _FIRST_FACTOR
) -> Ragged:
    """Return the rolling hash of every window of ``window_size`` consecutive words in each text."""
    num_windows = max(len(words.values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        hashes *= base
        hashes += words.values[shift : shift + num_windows]
    return Ragged(
        hashes[window_starts(words, window_size)],
        lengths_to_offsets(np.maximum(words.lengths - window_size + 1, 0)),
    )
