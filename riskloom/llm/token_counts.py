"""Exact token counting with a finite-state transducer, without tokenizing.

Texts are split into fixed-width chunks that are processed in parallel. Each chunk is reduced to a map from entry
state to exit state and token count, and a parallel prefix scan composes the maps for each text. One huge text
therefore vectorizes as well as many short ones.
"""

import re

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.pretokens import find_pretoken_boundaries
from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.tasks import Columns, map_texts
from riskloom.llm.transducer import START_STATE, CountingTransducer
from riskloom.llm.vocabulary import broadcast_vocabulary

CHUNK_BYTES = 128
# Transducer states converge quickly, so a few bytes before a chunk almost always determine its entry state.
LOOKBACK_BYTES = 16

_STATE_BITS = 32


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, pretoken_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state map, covering every exit state of the previous chunk's map.

    An entry packs a chunk index and a state into one integer. Returns the sorted entries, the entry in the next
    chunk that each one transitions to, and the number of tokens emitted by each transition.
    """
    num_chunks = len(chunks)
    lookback = np.s_[:-1, -LOOKBACK_BYTES:]
    predicted_states, _ = transducer.run(
        np.full(num_chunks - 1, START_STATE), chunks[lookback], pretoken_ends[lookback]
    )
    boundary_chunks = np.flatnonzero(pretoken_ends.any(axis=1))

    entries = exits = emitted = np.zeros(0, np.int64)
    pending = (
        np.arange(num_chunks) << _STATE_BITS | np.r_[START_STATE, predicted_states]
    )
    lookahead = 1
    while len(pending):
        chunk, state = np.divmod(pending, 1 << _STATE_BITS)
        exit_state, token_counts = transducer.run(
            state, chunks[chunk], pretoken_ends[chunk]
        )
        next_entries = chunk + 1 << _STATE_BITS | exit_state
        entries = np.r_[entries, pending]
        exits = np.r_[exits, next_entries]
        emitted = np.r_[emitted, token_counts]
        # An unpredicted state persists in a run like "aaaa...", so try it on exponentially more chunks of its pretoken.
        chunk, state = np.divmod(
            np.setdiff1d(next_entries[chunk + 1 < num_chunks], entries),
            1 << _STATE_BITS,
        )
        run_lengths = np.minimum(
            lookahead,
            boundary_chunks[np.searchsorted(boundary_chunks, chunk)] - chunk + 1,
        )
        pending = np.setdiff1d(
            concat_ranges(chunk, run_lengths) << _STATE_BITS
            | np.repeat(state, run_lengths),
            entries,
        )
        lookahead = min(lookahead * 4, num_chunks)
    order = np.argsort(entries)
    return entries[order], exits[order], emitted[order]


def _compose_state_maps(successors: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Compose maps by pointer doubling. Returns the token count from each entry to the sentinel ``len(successors)``."""
    sentinel = len(successors)
    successors = np.r_[successors, sentinel]
    totals = np.r_[emitted, 0]
    while (successors != sentinel).any():
        totals = totals + totals[successors]
        successors = successors[successors]
    return totals


def _count_ordinary_tokens(transducer: CountingTransducer, texts: Ragged) -> np.ndarray:
    """Count tokens per text, padding to whole chunks. Each padding byte is its own pretoken, and so one token."""
    chunk_offsets = lengths_to_offsets(texts.lengths // CHUNK_BYTES + 1)
    padding = np.diff(chunk_offsets) * CHUNK_BYTES - texts.lengths
    is_text = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([texts.lengths, padding]).ravel(),
    )
    chunks = np.zeros(len(is_text), np.uint8)
    pretoken_ends = np.ones(len(is_text), bool)
    chunks[is_text], pretoken_ends[is_text] = (
        texts.values,
        find_pretoken_boundaries(texts)[1:],
    )

    shape = (-1, CHUNK_BYTES)
    entries, exits, emitted = _build_state_maps(
        transducer, chunks.reshape(shape), pretoken_ends.reshape(shape)
    )
    successors = np.where(
        np.isin(exits >> _STATE_BITS, chunk_offsets),
        len(entries),
        np.searchsorted(entries, exits),
    )
    return (
        _compose_state_maps(successors, emitted)[
            np.searchsorted(entries, chunk_offsets[:-1] << _STATE_BITS | START_STATE)
        ]
        - padding
    )


def count_batch(transducer: CountingTransducer, texts: Ragged) -> np.ndarray:
    """Return the token count of each text. A special token counts as one and splits the surrounding text."""
    transducer.release_states()
    special_pattern = "|".join(
        map(re.escape, sorted(transducer.special_strings, key=len, reverse=True))
    )
    if not special_pattern or not re.search(
        special_pattern.encode(), texts.values.data
    ):
        return _count_ordinary_tokens(transducer, texts)
    segments = pc.split_pattern_regex(texts.to_strings(), special_pattern)
    counts = _count_ordinary_tokens(transducer, Ragged.from_binary(segments.flatten()))
    return np.add.reduceat(counts + 1, segments.offsets.to_numpy()[:-1]) - 1


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level BPE ``tokenizers`` file.

    Counts match the ``tokenizers`` library with no tokens added and special strings in the text treated as special
    tokens. Null and empty texts have 0 bytes and 0 tokens. Every row is counted regardless of its id. No shuffle
    is required.
    """
    transducer = broadcast_vocabulary(
        documents.sparkSession, tokenizer_file, CountingTransducer
    )

    def count(texts: Ragged) -> Columns:
        return [texts.lengths, count_batch(transducer.value.tool, texts)]

    return map_texts(documents, ["doc_id"], count, "n_bytes long, n_tokens long")
