"""N-gram counting with the stripes pattern: each prefix maps to counts of the next word (Lin and Dyer, 2010).

Stripes are nested as a trie. Each language maps to its word counts, and each entry is in turn the prefix of a
stripe on the next level, so a prefix is stored only once. Words are compared by their bytes. Hashes are used
only for partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.parcels import Parcels, assign_buckets, narrowed, pack, unpack
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.words import (
    byte_lookup_table,
    lower_ascii,
    mix64,
    find_byte_runs,
    span_hashes,
)

# Phrases never cross a piece delimiter. Spaces and tabs only separate words.
_IS_PIECE_DELIMITER = byte_lookup_table(b".,;:!?\n\v\f\r")
_IS_WORD_BYTE = ~(_IS_PIECE_DELIMITER | byte_lookup_table(b" \t"))


class Level(NamedTuple):
    """One trie level: the entries of all stripes with the same prefix length, sorted by prefix."""

    prefixes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def tally(
        cls, prefixes: np.ndarray, words: np.ndarray, counts: np.ndarray | int
    ) -> tuple["Level", np.ndarray]:
        """Sum counts by (prefix, word), and return the level and the entry index of each input row."""
        keys, entry_ids = np.unique(
            np.int64(prefixes) << 32 | words, return_inverse=True
        )
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, entry_ids, counts)
        return cls(np.int32(keys >> 32), keys.astype(np.int32), sums), entry_ids


def _dictionary_encode_words(
    vocabulary: pa.Array, words: np.ndarray
) -> list[np.ndarray]:
    """Return word codes, dictionary lengths and dictionary bytes. A code is 0 on first use, then a 1-based index."""
    encoded = pa.array(words).dictionary_encode()
    indices = encoded.indices.to_numpy()
    dictionary = Ragged.from_binary(vocabulary.take(encoded.dictionary))
    is_repeat = np.diff(np.maximum.accumulate(indices), prepend=-1) == 0
    return [
        narrowed((indices + 1) * is_repeat),
        narrowed(dictionary.lengths),
        dictionary.values,
    ]


@dataclass(frozen=True)
class Stripes:
    """A trie of phrase counts. Level 0 holds the word total per language, and level k the counts of k-word phrases."""

    vocabulary: Ragged
    levels: Sequence[Level]

    @classmethod
    def of_texts(cls, languages: Ragged, texts: Ragged, max_words: int) -> "Stripes":
        """Count phrases of up to ``max_words`` words, after lowercasing ASCII letters."""
        texts = lower_ascii(texts)
        in_word = _IS_WORD_BYTE[texts.values]
        starts, stops, text_offsets = find_byte_runs(texts, in_word)
        words = Ragged(texts.values[in_word], lengths_to_offsets(stops - starts))
        vocabulary, word_ids = Ragged.joined([words, languages]).distinct()

        is_piece_start = np.zeros(len(starts) + 1, bool)
        is_piece_start[
            np.searchsorted(starts, np.flatnonzero(_IS_PIECE_DELIMITER[texts.values]))
        ] = is_piece_start[text_offsets] = True
        root, entry_ids = Level.tally(
            np.zeros(len(texts), np.int64),
            word_ids[len(words) :],
            np.diff(text_offsets),
        )
        levels = [root]
        positions = np.arange(len(words))
        prefixes = np.repeat(entry_ids, np.diff(text_offsets))
        for _ in range(max_words):
            level, entry_ids = Level.tally(prefixes, word_ids[positions], 1)
            levels.append(level)
            has_next = ~is_piece_start[positions + 1]
            positions = positions[has_next] + 1
            prefixes = entry_ids[has_next]
        return cls(vocabulary, levels)

    @classmethod
    def _unpacked(cls, payload: bytes) -> "Stripes":
        level_sizes, prefix_deltas, counts, codes, word_lengths, word_bytes = unpack(
            payload
        )
        words = (
            np.where(codes == 0, np.cumsum(codes == 0, dtype=np.int32), np.int32(codes))
            - 1
        )
        columns = (
            np.split(column, lengths_to_offsets(level_sizes)[1:-1])
            for column in (prefix_deltas, words, counts)
        )
        levels = [
            Level(np.cumsum(deltas, dtype=np.int32), *rest)
            for deltas, *rest in zip(*columns)
        ]
        return cls(Ragged(word_bytes, lengths_to_offsets(word_lengths)), levels)

    @classmethod
    def merged(cls, payloads: Sequence[bytes]) -> "Stripes":
        """Deserialize stripes and merge them by summing their counts elementwise."""
        partials = list(map(cls._unpacked, payloads))
        vocabulary, word_ids = Ragged.joined(
            [partial.vocabulary for partial in partials]
        ).distinct()
        word_id_maps = np.split(
            word_ids,
            lengths_to_offsets([len(partial.vocabulary) for partial in partials])[1:-1],
        )
        levels, prefix_id_maps = [], [np.zeros(1, np.int64)] * len(partials)
        for partial_levels in zip(*(partial.levels for partial in partials)):
            level, entry_ids = Level.tally(
                np.concatenate(
                    [
                        id_map[level.prefixes]
                        for id_map, level in zip(prefix_id_maps, partial_levels)
                    ]
                ),
                np.concatenate(
                    [
                        id_map[level.words]
                        for id_map, level in zip(word_id_maps, partial_levels)
                    ]
                ),
                np.concatenate(
                    [level.counts for level in partial_levels],
                    dtype=np.int64,
                    casting="unsafe",
                ),
            )
            levels.append(level)
            prefix_id_maps = np.split(
                entry_ids,
                lengths_to_offsets([len(level.words) for level in partial_levels])[
                    1:-1
                ],
            )
        return cls(vocabulary, levels)

    def phrase_hashes(self) -> Iterator[np.ndarray]:
        """For each level, yield a hash of every entry's language and phrase."""
        vocabulary = self.vocabulary
        word_hashes = span_hashes(
            vocabulary.values, vocabulary.offsets[:-1], vocabulary.offsets[1:]
        )
        hashes = np.zeros(1, np.uint64)
        for level in self.levels:
            yield (hashes := mix64(hashes[level.prefixes] ^ word_hashes[level.words]))

    def _homes(self, buckets: int, hot_prefixes: np.ndarray) -> Iterator[np.ndarray]:
        """For each level, yield every entry's bucket, inherited from its prefix unless that is a language or hot."""
        assignments = np.zeros(1, np.int64)
        is_split = np.ones(1, bool)
        for depth, (level, hashes) in enumerate(zip(self.levels, self.phrase_hashes())):
            assignments = assignments[level.prefixes]
            is_split = is_split[level.prefixes]
            split_hashes = hashes[is_split]
            assignments[is_split] = assign_buckets(split_hashes, buckets)
            if depth:
                is_split[is_split] = np.searchsorted(
                    hot_prefixes, split_hashes
                ) < np.searchsorted(hot_prefixes, split_hashes, "right")
            yield assignments

    def parcels(self, buckets: int, hot_prefixes: np.ndarray) -> Parcels:
        """Partition and serialize the stripes so that all counts for a phrase go to the same bucket.

        A stripe stays in one bucket with its whole subtree. Only stripes of ``hot_prefixes``, given as sorted
        :meth:`phrase_hashes`, are split by next word. The prefix is then replicated to each split with a zero count.
        """
        levels = self.levels
        assignments = list(self._homes(buckets, hot_prefixes))
        # Pack (bucket, entry) into one integer key, so that sorting orders the entries within each bucket.
        level_keys = []
        parent_keys = np.zeros(0, np.int64)
        for level, owners in zip(reversed(levels), reversed(assignments)):
            replica_keys = np.unique(
                parent_keys[parent_keys >> 32 != owners[parent_keys.astype(np.int32)]]
            )
            keys = np.sort(np.r_[owners << 32 | np.arange(len(owners)), replica_keys])
            parent_keys = keys >> 32 << 32 | level.prefixes[keys.astype(np.int32)]
            level_keys.insert(0, (keys, parent_keys))

        used_buckets = np.unique(level_keys[0][0] >> 32)
        columns = []
        for depth, (level, owners, (keys, parent_keys)) in enumerate(
            zip(levels, assignments, level_keys)
        ):
            bucket = keys >> 32
            entry_ids = keys.astype(np.int32)
            previous_keys = level_keys[depth - 1][0] if depth else used_buckets << 32
            bucket_starts, prefixes = np.searchsorted(
                bucket, used_buckets
            ), np.searchsorted(previous_keys, parent_keys)
            prefixes -= np.repeat(
                np.searchsorted(previous_keys, used_buckets << 32),
                np.diff(bucket_starts, append=len(keys)),
            )
            level_columns = (
                prefixes,
                level.counts[entry_ids] * (bucket == owners[entry_ids]),
                level.words[entry_ids],
            )
            columns.append(
                zip(*(np.split(column, bucket_starts[1:]) for column in level_columns))
            )

        vocabulary = self.vocabulary.to_binary()
        for bucket, *bucket_levels in zip(used_buckets.tolist(), *columns):
            prefixes, counts, words = zip(*bucket_levels)
            prefix_deltas = np.concatenate(
                [np.diff(level_prefixes, prepend=0) for level_prefixes in prefixes]
            )
            arrays = (
                np.int64(list(map(len, words))),
                prefix_deltas,
                np.concatenate(counts),
            )
            yield bucket, pack(
                *map(narrowed, arrays),
                *_dictionary_encode_words(vocabulary, np.concatenate(words)),
            )

    def frequent(self, min_count: int) -> list[pa.Array]:
        """Return stripes pruned to ``min_count`` as columns: language, prefix, word count, total, next-word counts."""
        retained, parent_ids = [], np.zeros(0, np.int32)
        for level in reversed(self.levels):
            retained.insert(
                0, np.union1d(np.flatnonzero(level.counts >= min_count), parent_ids)
            )
            parent_ids = level.prefixes[retained[0]]

        vocabulary = self.vocabulary.to_strings()
        level_columns = []
        for depth, (level, next_level, entry_ids) in enumerate(
            zip(self.levels, self.levels[1:], retained)
        ):
            words = vocabulary.take(level.words[entry_ids])
            if depth == 0:
                languages = words
                phrases = pa.repeat("", len(entry_ids))
            else:
                parent_rows = np.searchsorted(
                    retained[depth - 1], level.prefixes[entry_ids]
                )
                languages = languages.take(parent_rows)
                phrases = (
                    words
                    if depth == 1
                    else pc.binary_join_element_wise(
                        phrases.take(parent_rows), words, " "
                    )
                )
            child_ids = np.flatnonzero(next_level.counts >= min_count)
            offsets = np.int32(
                np.r_[
                    np.searchsorted(next_level.prefixes[child_ids], entry_ids),
                    len(child_ids),
                ]
            )
            counters = pa.MapArray.from_arrays(
                offsets,
                vocabulary.take(next_level.words[child_ids]),
                next_level.counts[child_ids],
            )
            lengths = pa.array(np.full(len(entry_ids), depth, np.int32))
            level_columns.append(
                [
                    languages,
                    phrases,
                    lengths,
                    pa.array(level.counts[entry_ids]),
                    counters,
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*level_columns)]
