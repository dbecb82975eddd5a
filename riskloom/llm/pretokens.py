"""Vectorised pre-tokenisation with the byte-level BPE split pattern. No token crosses a pre-token boundary.

The pattern never looks further than three characters, so all boundaries in a batch can be found by comparing the
character classes of adjacent bytes, which is many times faster than running the regex.
"""

from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from riskloom.llm.ragged import Ragged

# The split pattern of GPT-2-style vocabularies, and the contraction suffixes that stay attached to their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODE_POINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def is_plain_byte_level(config: dict) -> bool:
    """Check that a ``tokenizers`` config only matches special tokens, splits on ``SPLIT_PATTERN`` and merges bytes."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return not (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point using the tokenizer's own Unicode tables, which differ from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    table = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = Replace(Regex(f"[^{pattern}]+"), "")
        for start in range(0, len(all_chars), 1 << 16):
            table[
                _code_points(
                    class_filter.normalize_str(all_chars[start : start + (1 << 16)])
                )
            ] = char_class
    return table


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    classes[non_ascii] = table[_code_points(data[non_ascii].tobytes().decode())][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def find_pretoken_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the byte positions, including the end, where a ``SPLIT_PATTERN`` match starts or ends."""
    data = texts.values
    classes = _classify_bytes(texts.values)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    boundaries = is_text_boundary.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run followed by text. A plain space attaches to that text.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 0b10
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries
