"""Compile a byte-level BPE vocabulary into a deterministic transducer that counts tokens.

BPE encodes a pre-token as the unique token sequence in which no two adjacent tokens would have merged across their
boundary (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A state therefore only
needs to track the token ending at the current byte and the partially matched longer tokens that may still complete.
Each transition consumes one byte and is labeled with the net number of tokens it emits: 1 if the byte starts
a token, 0 if it extends one, and a negative number if it merges several.

The full transducer would be far too large, so transitions are compiled lazily on first use.
"""

import json
from collections import defaultdict

import numpy as np

from riskloom.llm.pretokens import CODE_POINT_TO_BYTE, is_plain_byte_level

START_STATE = 0
# Each state uses 1 KB. Above this limit, the compiled states are evicted between batches.
MAX_STATES = 120_000

_EMITTED_BIAS = 128

# A partially matched token: (prefix read so far, bitmask of candidate tokens, number of preceding tokens
# minus the number already counted).
_PendingToken = tuple[bytes, int, int]
_State = tuple[bytes, tuple[_PendingToken, ...]]


class CountingTransducer:
    """Token-counting transducer built from a ``tokenizers`` file. Resets to ``START_STATE`` after each pre-token."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        if not is_plain_byte_level(config):
            raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            [side.translate(CODE_POINT_TO_BYTE).encode("latin-1") for side in pair]
            for pair in pairs
        ]
        self._made_by = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        if len(self._made_by) < len(merges):
            raise ValueError("each token must come from a single merge")

        # Sorting makes tokens with a common prefix contiguous, so any subset of them fits in a short bitmask.
        self._tokens = sorted([*(bytes([byte]) for byte in range(256)), *self._made_by])
        self._range: dict[bytes, list[int]] = {}
        for index, token in enumerate(self._tokens):
            for prefix_len in range(1, len(token) + 1):
                self._range.setdefault(token[:prefix_len], [index, 0])[1] += 1

        # The merge (x, y) forbids x from preceding y, or any token that extends y through later merges.
        self._forbidden = defaultdict(list)
        extension_masks = defaultdict(lambda: 1)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            extension_masks[left] |= (
                extension_masks[left + right]
                << self._range[left + right][0] - self._range[left][0]
            )
            self._forbidden[left, right[:1]].append(
                (rank, self._range[right][0], extension_masks[right])
            )
        self._clear()

    def _clear(self) -> None:
        self._states: list[_State] = [(b"", ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        # Transition table: state * 256 + byte -> next state * 256 + biased token count, or 0 if not yet compiled.
        self._table = np.zeros(MAX_STATES * 2 << 8, np.int32)

    def release_states(self) -> None:
        """Clear the compiled states if they exceed ``MAX_STATES``. This invalidates previously returned state IDs."""
        if len(self._states) > MAX_STATES:
            self._clear()

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return the bitmask of tokens starting with ``byte`` that may follow ``token``."""
        range_start, count = self._range[byte]
        allowed = (1 << count) - 1
        merge_rank = len(self._made_by)
        while token:
            for rank, index, mask in self._forbidden.get((token, byte), ()):
                if rank < merge_rank:
                    allowed &= ~(mask << index - range_start)
            # Before the merge that created this token, its right operand was at the boundary.
            merge_rank, token = self._made_by.get(token, (0, b""))
        return allowed

    def _compile(self, transition: int) -> int:
        (last_token, pending), byte = self._states[transition >> 8], bytes(
            [transition & 0xFF]
        )
        candidates = [(byte, self._followers(last_token, byte), 0)]
        for prefix, mask, count_delta in pending:
            if (token_range := self._range.get(prefix + byte)) is not None:
                candidates.append(
                    (
                        prefix + byte,
                        mask >> token_range[0] - self._range[prefix][0]
                        & (1 << token_range[1]) - 1,
                        count_delta,
                    )
                )

        remaining = []
        for prefix, mask, count_delta in candidates:
            if mask & 1 and self._tokens[self._range[prefix][0]] == prefix:
                last_token, emitted, mask = prefix, count_delta + 1, mask - 1
            if mask:
                remaining.append((prefix, mask, count_delta))
        state = last_token, tuple(
            (prefix, mask, count_delta - emitted)
            for prefix, mask, count_delta in remaining
        )
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << 8 | emitted + _EMITTED_BIAS

    def _moves(self, transitions: np.ndarray) -> np.ndarray:
        entries = self._table.take(transitions)
        if entries.all():
            return entries
        uncompiled = np.unique(transitions[entries == 0])
        self._table[uncompiled] = [
            self._compile(transition) for transition in uncompiled.tolist()
        ]
        if len(self._states) << 8 > len(self._table):
            self._table.resize(len(self._states) * 2 << 8, refcheck=False)
        return self._table.take(transitions)

    def run(
        self, states: np.ndarray, chunks: np.ndarray, piece_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``chunks`` in lockstep, each from its own state. Return the final states and token counts."""
        state_offsets = states << 8
        emitted = np.zeros(len(states), np.int32)
        state_masks = ~np.ascontiguousarray(piece_ends.T) * np.int32(~0xFF)
        for column, state_mask in zip(np.ascontiguousarray(chunks.T), state_masks):
            entries = self._moves(state_offsets | column)
            emitted += entries & 0xFF
            state_offsets = entries & state_mask
        return state_offsets >> 8, emitted - _EMITTED_BIAS * chunks.shape[1]
