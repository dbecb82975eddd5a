"""Test dominance reduction against exact bin packing, and packed pieces against the tokenizers library."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from riskloom.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from riskloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from riskloom.llm.queries import WORD_TOKENIZER, packed_pieces
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.made_up import generate_text

CAPACITY = 20
packing_instances = strategies.lists(
    strategies.integers(1, CAPACITY) | strategies.integers(4, 10), max_size=11
)


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    choices = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


def count_packed_items(plan: Counter) -> Counter:
    item_counts = Counter()
    for pattern, num_bins in plan.items():
        item_counts.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    return item_counts


def assert_contiguous_packing(rows, capacity: int) -> int:
    """Assert that each sequence is filled from offset 0 without gaps or overflow, and return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return len(sequences)


@settings(max_examples=500)
@given(sizes=packing_instances)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, residual = reduce_by_dominance(Counter(sizes), CAPACITY)
    assert count_packed_items(fixed) + Counter(residual) == Counter(sizes) and all(
        sum(pattern) <= CAPACITY for pattern in fixed
    )
    residual_sizes = tuple(sorted(Counter(residual).elements(), reverse=True))
    assert fixed.total() + fewest_bins(residual_sizes) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, residual = reduce_by_dominance(Counter([19, 14, 6, 9, 7, 4]), CAPACITY)
    assert (fixed, residual) == (Counter([(19,), (14, 6), (9, 7, 4)]), {})


@given(sizes=strategies.lists(strategies.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    plan = best_fit_decreasing(Counter(sizes), CAPACITY)
    assert sorted(map(sum, plan.elements())) == sorted(loads) and count_packed_items(
        plan
    ) == Counter(sizes)


def test_plan_for_100_billion_pieces_is_compact_and_near_optimal():
    counts = {
        size: int(3e8 * np.exp(-size / 400)) + size % 7 for size in range(1, 2049)
    }
    plan = plan_bins(counts, 2048)
    assert count_packed_items(plan) == counts and len(plan) < 10_000
    assert plan.total() * 2048 < 1.001 * sum(
        size * count for size, count in counts.items()
    )


def test_packed_pieces_match_reference_tokenizer(spark, corpus, word_tokenizer):
    expected = Counter(
        (doc_id, piece_index, piece_index * 2048, len(ids), crc32(np.array(ids, "<u4")))
        for doc_id, text in corpus.rows
        for piece_index, ids in enumerate(
            batched([*word_tokenizer.encode(text or "").ids, 0], 2048)
        )
    )
    rows = packed_pieces(spark, corpus.folder).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert (
        assert_contiguous_packing(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_skewed_piece_lengths_are_ranked_across_partitions(spark, as_if_large):
    pieces_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 10, 5) AS length", "'x' AS offset"
    )
    assert (
        assert_contiguous_packing(pack_pieces(pieces_df, CAPACITY).collect(), CAPACITY)
        == 10_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(pieces_df, 8)


def test_assembled_sequences_contain_piece_token_ids(documents):
    pieces_df = chunk_documents(
        documents(*(generate_text(seed, 5 * seed) for seed in range(9))),
        resolve_tokenizer_path(WORD_TOKENIZER),
        0,
        64,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())
