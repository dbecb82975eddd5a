"""Byte-level BPE encoding and decoding. Encoding replays the merges over a batch of the corpus.

Merging word by word repeats the same search for every word. Instead, each task concatenates the distinct words
in its batch and maintains an inverted index from each mergeable token pair to its positions. It then processes
the merges in rank order, applies each at all its positions at once, and indexes only the newly created pairs.
Texts are never shuffled.
"""

from base64 import b64decode
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from riskloom.llm.pretokens import find_pretoken_boundaries
from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.tasks import Columns, map_last_column, map_texts
from riskloom.llm.vocabulary import broadcast_vocabulary
from riskloom.operators.frames import project

# Bytes of text per batch. Larger batches amortise each merge over more words, but need about 20x their size in memory.
REPLAY_BYTES = 8 << 20

_NONE = -1


class _PairIndex:
    """Inverted index from token pairs to start positions. Pairs are keyed by merge rank and popped lowest first."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def forget(self, positions: np.ndarray) -> None:
        """Invalidate the pairs starting at these positions."""
        self._rank_at[positions] = _NONE

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index each position under the rank of the pair that now starts there."""
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and return it with the sorted positions where its pair is still valid."""
        rank = heappop(self._waiting)
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(positions[self._rank_at[positions] == rank])
        return rank, positions[np.diff(positions, prepend=_NONE) > 0]


class RankedVocabulary:
    """A trained vocabulary parsed from a rank file. Each line holds a token's Base64 bytes and its rank (its id)."""

    def __init__(self, rank_file: bytes):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.strip().splitlines())
        }
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "a rank file must hold all 256 bytes, and rank its tokens from 0 without gaps"
            )
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.int32([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs = sorted(merges)
        self._pairs = np.int64([*pairs, np.iinfo(np.int64).max])
        self._merged = np.int32([*map(merges.get, pairs), _NONE])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def _replay(self, words: Ragged) -> Ragged:
        """Apply the merges and return each word's token ids. Words share one linked list, delimited by sentinels."""
        bounds = words.offsets + np.arange(len(words) + 1)
        tokens = np.full(bounds[-1] + 1, _NONE, np.int32)
        tokens[concat_ranges(bounds[:-1] + 1, words.lengths)] = self._byte_ids[
            words.values
        ]
        # A word found in the vocabulary maps directly to that token, regardless of what the merges would produce.
        word_ids = (
            pc.index_in(words.to_binary(), self._tokens).fill_null(_NONE).to_numpy()
        )
        in_vocab = np.flatnonzero(word_ids != _NONE)
        tokens[concat_ranges(bounds[in_vocab] + 1, words.lengths[in_vocab])] = _NONE
        tokens[bounds[in_vocab] + 1] = word_ids[in_vocab]

        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        index = _PairIndex(len(tokens))
        index.file(positions[:-1], self._ranks(tokens[:-1], tokens[1:]))
        while index:
            rank, left = index.pop()
            if not len(left):
                continue
            if (overlaps := next_pos[left[:-1]] == left[1:]).any():
                # In a run such as "aaaa" the leftmost pair merges first, so only alternate pairs merge.
                indices = np.arange(len(left))
                left = left[
                    (
                        indices
                        - np.maximum.accumulate(
                            np.where(np.r_[False, overlaps], 0, indices)
                        )
                    )
                    % 2
                    == 0
                ]
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _NONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            index.forget(right)
            affected = np.concatenate([prev_pos[left], left])
            index.file(
                affected, self._ranks(tokens[affected], tokens[next_pos[affected]])
            )
        return Ragged(tokens[:-1], bounds).where(tokens[:-1] != _NONE)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids."""
        boundaries = np.flatnonzero(find_pretoken_boundaries(texts))
        words, inverse_indices = Ragged(texts.values, boundaries).distinct()
        encoded_words = self._replay(words).take(inverse_indices)
        return Ragged(
            encoded_words.values,
            encoded_words.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes."""
        if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= len(
            self._tokens
        ):
            raise ValueError("an id is not in the vocabulary")
        tokens = Ragged.from_binary(self._tokens.take(ids.values))
        return Ragged(tokens.values, lengths_to_offsets(ids.sums(tokens.lengths)))


def bpe_encode(documents: DataFrame, rank_file: str, packed: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken with ``SPLIT_PATTERN`` and no special tokens.

    The ids are an array or, if ``packed`` is set, a binary value of little-endian 32-bit integers. Null or empty
    text produces no ids, and every row is encoded regardless of its ``doc_id``.
    """
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, rank_file, RankedVocabulary
    )

    def encode(texts: Ragged) -> Columns:
        ids = vocabulary.value.tool.encode(texts)
        return [ids.to_binary() if packed else ids.to_lists()]

    return map_texts(
        documents,
        ["doc_id"],
        encode,
        "ids binary" if packed else "ids array<int>",
        REPLAY_BYTES,
    )


def bpe_decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode the ``ids`` column (array or packed binary) into ``decoded``, replacing that column if it exists.

    Null ids decode to empty bytes, null elements are skipped, and an out-of-vocabulary id fails the job. The result
    is binary because arbitrary ids may not form valid UTF-8; a complete decoded text can be cast to a string.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, rank_file, RankedVocabulary)
    is_packed = isinstance(df.schema["ids"].dataType, BinaryType)

    def decode(column: pa.Array) -> Columns:
        ids = (
            Ragged.from_binary(column, "<u4")
            if is_packed
            else Ragged.from_lists(column)
        )
        return [vocabulary.value.tool.decode(ids).to_binary()]

    passthrough_columns = [name for name in df.columns if name.lower() != "decoded"]
    ids_sql = (
        "coalesce(ids, X'')" if is_packed else "coalesce(array_compact(ids), array())"
    )
    return map_last_column(
        project(df, passthrough_columns, decoded=ids_sql), decode, "decoded binary"
    )


def bpe_encode_and_decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Run packed :func:`bpe_encode` and :func:`bpe_decode` in one pass, avoiding a JVM round trip for the ids."""
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, rank_file, RankedVocabulary
    )

    def encode_and_decode(texts: Ragged) -> Columns:
        ids = vocabulary.value.tool.encode(texts)
        return [ids.to_binary(), vocabulary.value.tool.decode(ids).to_binary()]

    return map_texts(
        documents,
        ["doc_id"],
        encode_and_decode,
        "ids binary, decoded binary",
        REPLAY_BYTES,
    )
