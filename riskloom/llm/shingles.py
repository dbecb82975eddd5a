"""Word shingle sets, and overlap bounds for pruning candidates before comparing them."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.corpus import VALID_TEXT_SQL
from riskloom.llm.parcels import (
    PARCEL_SCHEMA,
    Exchange,
    Parcels,
    assign_buckets,
    bucket_counts_per_level,
    narrowed,
    pack,
    unpack,
)
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.tasks import Columns, map_batches, slice_batches
from riskloom.llm.words import (
    lower_ascii,
    mix64,
    span_hashes,
    window_hashes,
    word_hashes,
    word_spans,
)
from riskloom.operators.frames import project

# Input text per shuffle bucket. This gives each task about 4 million shingles, and at most 12 million.
BUCKET_TEXT_BYTES = 24 << 20
FAN_OUT = 4_096
# Sketch size in 64-bit words. A sketch distinguishes sets as long as it has roughly one bit per shingle.
SKETCH_WORDS = 16

_POSTED_SLICE_BYTES = 4 << 20


def compute_shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words, and a text with no words yields none.
    """
    texts = lower_ascii(texts)
    words = word_hashes(texts, word_spans(texts))
    shingles = window_hashes(words, width)
    is_short = (words.lengths > 0) & (words.lengths < width)
    short_hashes = span_hashes(
        words.values, words.offsets[:-1][is_short], words.offsets[1:][is_short]
    )
    hashes = mix64(
        np.insert(shingles.values, shingles.offsets[:-1][is_short], short_hashes)
    ).view(np.int64)
    sorted_hashes = Ragged(
        hashes, lengths_to_offsets(shingles.lengths + is_short)
    ).sorted()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
    is_first[sorted_hashes.offsets] = True
    return sorted_hashes.where(is_first[:-1])


def compute_set_digests(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit digest of each set as two 64-bit halves."""
    return sets.sums(sets.values), sets.sums(mix64(sets.values).view(np.int64))


def compute_set_sketches(sets: Ragged) -> np.ndarray:
    """Return a bit sketch for each set, one per column, in which each shingle toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    sketches = np.zeros((SKETCH_WORDS, len(sets)), np.int64)
    indices = (sets.values >> 6) % SKETCH_WORDS * len(sets) + sets.each(
        np.arange(len(sets))
    )
    np.bitwise_xor.at(sketches.reshape(-1), indices, np.int64(1) << (sets.values & 63))
    return sketches


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs, in ascending order."""
    order = np.argsort(narrowed(keys), kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1)).tolist()
    return (
        (int(keys[order[start]]), order[start:stop])
        for start, stop in pairwise([*group_starts, len(order)])
    )


class Postings(NamedTuple):
    """Inverted index entries: each shingle's final bucket, its hash's low 32 bits, and its owning set's digest."""

    buckets: np.ndarray
    tails: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, sets: Ragged, buckets: int) -> "Postings":
        """Build postings for the distinct sets in a batch slice.

        A shingle that occurs in several of these sets is already known to be shared, so its postings use a hash
        salted per slice. Its unsalted bucket receives a single posting with no owner, which prevents frequent
        shingles from skewing that bucket.
        """
        digests, first_indices = np.unique(
            compute_set_digests(sets)[0], return_index=True
        )
        sets = sets.take(first_indices)
        shingles, inverse, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shuffle_keys = np.where(counts > 1, shingles ^ digests.sum(), shingles)
        hashes = np.r_[shuffle_keys[inverse], shingles[counts > 1]]
        owners = np.pad(sets.each(digests), (0, len(hashes) - len(inverse)))
        return cls(assign_buckets(hashes, buckets), hashes.astype(np.int32), owners)

    def parcels(self, num_ranges: int, buckets: int) -> Parcels:
        """Partition the postings into ``num_ranges`` bucket ranges and serialise them, run-length encoding owners."""
        buckets_per_range = buckets // num_ranges
        for range_id, indices in _group_indices(
            np.int64(self.buckets) // buckets_per_range
        ):
            owners = self.owners[indices]
            run_offsets = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1], True])
            shingles = narrowed(self.buckets[indices]), self.tails[indices]
            yield range_id, pack(
                *shingles, owners[run_offsets[:-1]], narrowed(np.diff(run_offsets))
            )

    @classmethod
    def merged(cls, payloads: Sequence[bytes]) -> "Postings":
        """Deserialise the payloads and concatenate their postings."""
        buckets, tails, owners, run_lengths = map(
            np.concatenate, zip(*map(unpack, payloads))
        )
        return cls(buckets, tails, np.repeat(owners, run_lengths))

    def shared(self) -> "Tallies":
        """Count the shingles that each owner shares with another. All postings must belong to a single bucket."""
        entries = np.empty(len(self.tails), [("place", "<u4"), ("tail", "<i4")])
        entries["place"], entries["tail"] = (
            np.arange(len(entries), dtype=np.uint32),
            self.tails,
        )
        entries.view("<i8").sort()
        matches_next = entries["tail"][1:] == entries["tail"][:-1]
        entries = entries[np.r_[False, matches_next] | np.r_[matches_next, False]]

        _, group_starts = np.unique(entries["tail"], return_index=True)
        owners = Ragged(
            self.owners[entries["place"]], np.r_[group_starts, len(entries)]
        )
        has_multiple_owners = (
            owners.sums(owners.values != owners.each(owners.values[group_starts])) > 0
        )
        return Tallies(
            *np.unique(
                owners.values[owners.each(has_multiple_owners)], return_counts=True
            )
        )


class Tallies(NamedTuple):
    """Counts keyed by distinct set digest."""

    owners: np.ndarray
    counts: np.ndarray

    def parcels(self, buckets: int) -> Parcels:
        """Partition the counts by owner and serialise each bucket."""
        for bucket, indices in _group_indices(assign_buckets(self.owners, buckets)):
            yield bucket, pack(self.owners[indices], narrowed(self.counts[indices]))

    @classmethod
    def merged(cls, payloads: Sequence[bytes]) -> "Tallies":
        """Deserialise the payloads and sum their counts by owner."""
        owners, counts = map(np.concatenate, zip(*map(unpack, payloads)))
        owners, inverse = np.unique(owners, return_inverse=True)
        return cls(owners, np.int64(np.bincount(inverse, counts)))


def count_shared_shingles(
    documents: DataFrame, width: int, text_bytes: int
) -> DataFrame:
    """Return ``n_shared``, an upper bound on the number of each set's shingles that also occur in another set.

    Sets are keyed by ``digest``, the first half of their full digest, and sets that share no shingles are omitted.
    This is the only shuffle of every shingle in the corpus, so the hashes are truncated and packed. Hash collisions
    count as shared shingles, and duplicates of a set in other slices are counted again, so the result may
    overestimate but never underestimates.
    """
    num_buckets = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        -(-text_bytes // BUCKET_TEXT_BYTES),
    )
    levels = bucket_counts_per_level(num_buckets, FAN_OUT)
    postings_exchange = Exchange(
        levels, partial(Postings.parcels, buckets=levels[-1]), Postings.merged
    )
    counts_exchange = Exchange(levels, Tallies.parcels, Tallies.merged)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, _POSTED_SLICE_BYTES):
            yield postings_exchange.send(
                Postings.of(
                    compute_shingle_sets(Ragged.from_binary(batch["text"]), width),
                    levels[-1],
                )
            )

    postings_df = map_batches(
        project(documents, [], text=VALID_TEXT_SQL), emit_postings, PARCEL_SCHEMA
    )
    counts_df = postings_exchange.deliver(
        postings_df,
        lambda postings: counts_exchange.send(postings.shared()),
        PARCEL_SCHEMA,
    )
    return counts_exchange.deliver(counts_df, list, "digest long, n_shared long")
