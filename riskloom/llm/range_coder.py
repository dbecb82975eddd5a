"""An adaptive, context-mixing range coder for blocks of token ids.

The model mixes three predictions. Order 0 uses the running frequency of each id. Orders 1 and 2 each predict the
id that recently followed the previous one or two ids, with a confidence level. The mixture weights are learnt
online by expectation-maximisation, separately for each combination of confidence levels.

A block is split into lanes of ``LANE_IDS`` ids. Each lane has its own coder state and context, but all lanes share
the model and advance in lockstep, so every operation is vectorised over thousands of ids. The model is reset for
each block.

Block layout (little-endian): ``MAGIC``; the id count, the CRC-32 of the ids and the byte size of the alphabet, 32
bits each; the alphabet, a zlib-compressed bitmap of the ids that occur; 24-bit code words in decoding order; and
the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAGIC = b"RLT1"
LANE_IDS = 256
MAX_ID = (1 << 20) - 1

_HEADER = struct.Struct("<4sIII")
_WORD_BITS = 24
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = 1 << 2 * _WORD_BITS
_WEIGHT_BITS = 12
_PAIR_SLOTS = 1 << 18
_MIXERS = 32
_STRIP_ROWS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def _take_clipped(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``, clipping out-of-range indices because that is faster than bounds checking."""
    return table.take(indices, mode="clip")


def _widening_multiply(wide: np.ndarray, narrow: np.ndarray) -> np.ndarray:
    """Multiply an int64 array by a narrower one. Upcasting first is faster than mixed-dtype arithmetic."""
    product = narrow.astype(np.int64)
    product *= wide
    return product


class _Predictor:
    """Tracks a predicted id and a confidence from 0 to 3 for each context.

    Hits raise the confidence, and a miss at confidence 0 replaces the id. Each slot stores ``4 * id + confidence``.
    """

    def __init__(self, num_contexts: int, lanes: int):
        self._slots = np.zeros(num_contexts, np.int32)
        self.enter(np.zeros(lanes, np.int64))

    def enter(self, context: np.ndarray) -> None:
        """Set each lane's context and look up the prediction for its next id."""
        self._context, self.slot = context, _take_clipped(self._slots, context)
        self.confidence = self.slot.astype(np.int8) & 3

    def learn(self, observed_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update from the observed ids and return masks of the predictions that were too low and that were correct.

        The ids are passed as slots with zero confidence. When lanes share a context, the last write wins.
        """
        delta = self.slot - observed_slots
        too_low = delta < 0
        hit = delta.view(np.uint32) < 4
        delta += (
            (hit & (self.confidence < 3)).view(np.int8) - (~hit).view(np.int8)
        ).astype(np.int32)
        delta *= (hit | (self.confidence > 0)).view(np.int8).astype(np.int32)
        delta += observed_slots
        self._slots[self._context] = delta
        return too_low.view(np.int8), hit.view(np.int8)


class _MixtureModel:
    """Splits a range into symbol intervals by frequency, and widens the intervals of the two predicted symbols."""

    def __init__(self, alphabet_size: int, lanes: int):
        self._bits = max(16, alphabet_size.bit_length() + 2)
        self._first = _Predictor(alphabet_size, lanes)
        self._second = _Predictor(_PAIR_SLOTS, lanes)
        self._previous = np.zeros(lanes, np.int64)
        self._counts = np.zeros(alphabet_size, np.int64)
        # EM responsibilities for the observed symbols, per order and mixer. Integer arithmetic keeps them portable.
        self._credit = np.repeat([[4], [1], [1]], _MIXERS, axis=1) << _WEIGHT_BITS
        self._unseen: list[np.ndarray] = []
        self._steps = 0
        self._rebuild()

    def _rebuild(self) -> None:
        frequency_budget = (1 << self._bits) - len(self._counts)
        smoothed_counts = 4 * self._counts + 1
        self._frequency = (
            1 + smoothed_counts * frequency_budget // smoothed_counts.sum()
        )
        # Pack the cumulative frequency (high 32 bits) with the symbol's own (low 32 bits) so one lookup returns both.
        self._spans = (
            np.cumsum(self._frequency) - self._frequency << 32 | self._frequency
        )
        self._symbol_at = None
        # Reserve enough weight for order 0 that every symbol gets a non-empty interval, even in the narrowest range.
        weight_budget = (1 << _WEIGHT_BITS) - (
            1 << self._bits + _WEIGHT_BITS - _WORD_BITS
        )
        responsibilities = self._credit + (1 << _WEIGHT_BITS)
        _, first_weight, second_weight = (
            responsibilities * weight_budget // responsibilities.sum(axis=0)
        )
        self._weights = (second_weight << 16 | first_weight).astype(np.int32)

    def divide(self, width: np.ndarray) -> None:
        """Split each lane's range: orders 1 and 2 get shares proportional to their weights, and order 0 the rest."""
        order1, order2 = self._first, self._second
        same_prediction = (order1.slot ^ order2.slot < 4).view(np.int8)
        self._mixer = (
            order1.confidence + 4 * order2.confidence + 16 * same_prediction
        ).astype(np.int64)
        weights = _take_clipped(self._weights, self._mixer)
        self._first_weight, self._second_weight = weights.astype(np.int16), (
            weights >> 16
        ).astype(np.int16)
        self._unit = width >> _WEIGHT_BITS
        self._guessed = _widening_multiply(
            self._unit, self._first_weight + self._second_weight
        )
        self._scale = width - self._guessed
        self._scale >>= self._bits

    def symbols_at(self, code_values: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the code values.

        Order 0 gives a candidate for each case: the value lies below both predictions, between them, or above both.
        If no candidate is consistent with its case, the value lies in the interval of a predicted symbol.
        """
        if self._symbol_at is None:
            alphabet_size = len(self._counts)
            self._symbol_at = np.repeat(
                np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
                self._frequency,
            )
        pred1, pred2 = (
            (order.slot >> 2).astype(self._symbol_at.dtype)
            for order in (self._first, self._second)
        )
        lower_weight = self._second_weight + (
            self._first_weight - self._second_weight
        ) * (pred1 <= pred2)
        scale = self._scale.astype(np.float64)

        def lookup_order0(offsets: np.ndarray) -> np.ndarray:
            # Float division is exact (both operands are far below 2 ** 53) and several times faster than integer.
            indices = offsets.astype(np.float64)
            indices /= scale
            return _take_clipped(self._symbol_at, indices.astype(np.int64))

        symbols = np.maximum(
            lookup_order0(code_values - self._guessed), np.maximum(pred1, pred2)
        )
        symbols = np.minimum(
            lookup_order0(code_values - _widening_multiply(self._unit, lower_weight)),
            symbols,
        )
        return np.minimum(
            lookup_order0(code_values), np.maximum(symbols, np.minimum(pred1, pred2))
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model with the symbols."""
        order1 = self._first
        order2 = self._second
        indices = symbols.astype(np.int64)
        observed_slots = symbols << 2
        (order1_low, order1_hit), (order2_low, order2_hit) = order1.learn(
            observed_slots
        ), order2.learn(observed_slots)
        order1_units = self._first_weight * order1_hit
        order2_units = self._second_weight * order2_hit
        start = _take_clipped(self._spans, indices)
        order0_width = start & 0xFFFFFFFF
        order0_width *= self._scale
        start >>= 32
        start *= self._scale
        start += _widening_multiply(
            self._unit,
            self._first_weight * order1_low + self._second_weight * order2_low,
        )
        width = _widening_multiply(self._unit, order1_units + order2_units)
        width += order0_width

        bigram_hashes = self._previous * 0x9E3779B1
        bigram_hashes >>= 14
        bigram_hashes += indices
        bigram_hashes &= _PAIR_SLOTS - 1
        order2.enter(bigram_hashes)
        order1.enter(indices)
        self._previous = indices
        self._unseen.append(indices)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % 16 == 0:
            self._counts += np.bincount(
                np.concatenate(self._unseen), minlength=len(self._counts)
            )
            self._credit >>= 1
            for responsibility, share in zip(
                self._credit,
                (order0_width, self._unit * order1_units, self._unit * order2_units),
            ):
                np.add.at(responsibility, self._mixer, (share << _WEIGHT_BITS) // width)
            self._unseen = []
            self._rebuild()
        return start, width


def _compute_lane_shape(num_symbols: int) -> tuple[int, int]:
    lanes = max(-(-num_symbols // LANE_IDS), 1)
    return lanes, -(-num_symbols // lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix, copying it in blocks of rows that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP_ROWS):
        transposed[:, start : start + _STRIP_ROWS] = matrix[
            start : start + _STRIP_ROWS
        ].T
    return transposed


def _encode(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    lanes, steps = _compute_lane_shape(len(symbols))
    model = _MixtureModel(alphabet_size, lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, _FULL_RANGE)
    shifts = []
    for step_symbols in _blocked_transpose(
        np.pad(symbols, (0, lanes * steps - len(symbols))).reshape(lanes, steps)
    ):
        model.divide(width)
        start, width = model.advance(step_symbols)
        low += start
        [renorm_lanes] = (width <= _WORD_MASK).nonzero()
        saved_low = _take_clipped(low, renorm_lanes)
        shifts.append((renorm_lanes, saved_low & ~_WORD_MASK))
        low[renorm_lanes] = (saved_low & _WORD_MASK) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    # Undo the renormalisation shifts in reverse to propagate carries and get the word the decoder reads at each shift.
    words = []
    for renorm_lanes, saved_low in reversed(shifts):
        window = _take_clipped(low, renorm_lanes)
        words.append(window & _WORD_MASK)
        low[renorm_lanes] = saved_low + (window >> _WORD_BITS)
    return np.concatenate([low >> _WORD_BITS, low & _WORD_MASK, *reversed(words)])


def _decode(words: np.ndarray, num_symbols: int, alphabet_size: int) -> np.ndarray:
    lanes, steps = _compute_lane_shape(num_symbols)
    model = _MixtureModel(alphabet_size, lanes)
    code_values = words[:lanes] << _WORD_BITS | words[lanes : 2 * lanes]
    width = np.full(lanes, _FULL_RANGE)
    symbols = np.empty((steps, lanes), np.int32)
    cursor = 2 * lanes
    for step_symbols in symbols:
        model.divide(width)
        step_symbols[:] = model.symbols_at(code_values)
        start, width = model.advance(step_symbols)
        code_values -= start
        [renorm_lanes] = (width <= _WORD_MASK).nonzero()
        code_values[renorm_lanes] = (
            code_values[renorm_lanes] << _WORD_BITS
            | words[cursor : cursor + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= _WORD_BITS
        cursor += len(renorm_lanes)
    return _blocked_transpose(symbols).ravel()[:num_symbols]


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block. The ids must be between 0 and ``MAX_ID``."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    indices = ids.astype(np.int64)
    is_present = np.bincount(indices, minlength=1) > 0
    is_present[0] = True
    words = _encode(
        _take_clipped(np.cumsum(is_present, dtype=np.int32) - 1, indices),
        int(is_present.sum()),
    )
    packed = np.empty(len(words), [("low", "<u2"), ("high", "u1")])
    packed["low"], packed["high"] = words, words >> 16
    compressed_bitmap = zlib.compress(np.packbits(is_present).tobytes())
    header = _HEADER.pack(
        MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(compressed_bitmap)
    )
    body = header + compressed_bitmap + packed.tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises :class:`CorruptBlockError` if either checksum does not match."""
    body = block[:-4]
    if not body.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, num_ids, checksum, bitmap_size = _HEADER.unpack_from(body)
    bitmap = zlib.decompress(body[_HEADER.size : _HEADER.size + bitmap_size])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        "<i4"
    )
    words_offset = _HEADER.size + bitmap_size
    words = (
        np.ndarray(
            (len(body) - words_offset) // 3, "<u4", block, words_offset, 3
        ).astype(np.int64)
        & _WORD_MASK
    )
    ids = _take_clipped(alphabet, _decode(words, num_ids, len(alphabet)))
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids
