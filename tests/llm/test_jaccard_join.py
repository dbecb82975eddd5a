"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, starmap
from random import Random

import numpy as np
import pytest

from riskloom.llm import jaccard_join, shingles
from riskloom.llm.components import merge_components
from riskloom.llm.corpus import read_documents
from riskloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from riskloom.llm.parcels import bucket_counts_per_level
from riskloom.llm.prefix_signatures import ordered_token, compute_prefix_signatures
from riskloom.llm.queries import near_duplicate_components
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.shingles import Postings, compute_set_sketches, compute_shingle_sets
from riskloom.llm.sql import NEAR_DUPLICATE_COMPONENTS
from riskloom.storage.workspace import checkpoint_rows
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import (
    collect_multiset,
    generate_text,
    replace_random_words,
    run_sql,
    texts_of,
)


def links_of(
    texts: list[str], shingle_size: int, threshold: float
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        set(zip(*(text.split()[shift:] for shift in range(shingle_size))))
        for text in texts
    ]
    columns = {
        shingle: column for column, shingle in enumerate(set().union(*shingle_sets))
    }
    membership = np.zeros((len(shingle_sets), len(columns)))
    for row, shingle_set in zip(membership, shingle_sets):
        row[[columns[shingle] for shingle in shingle_set]] = 1
    overlaps = membership @ membership.T
    sizes = membership.sum(axis=1)
    similarities = np.triu(overlaps / (sizes + sizes[:, None] - overlaps), 1)
    return {
        (i, j): similarities[i, j]
        for i, j in np.argwhere(similarities >= threshold).tolist()
    }


def find_connected_components(num_nodes: int, edges) -> list[tuple[int, int]]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def test_components_match_reference_sql(spark, corpus):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS, corpus.folder)
    assert_same_rows(near_duplicate_components(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 2), Fraction(3, 5), Fraction(3, 4), Fraction(9, 10), Fraction(1)],
)
@pytest.mark.parametrize(
    "frequencies", [[2], [100], [1_000], [2, 9, 100, 1_000]], ids=str
)
def test_similar_sets_share_signature_with_valid_overlap_bound(
    spark, threshold, frequencies
):
    rng = Random(1)
    token_args = [
        (f"{rng.getrandbits(63)}L", str(rng.choice(frequencies))) for _ in range(14)
    ]
    universe = spark.sql(
        f"SELECT {', '.join(starmap(ordered_token, token_args))}"
    ).first()
    sets = [set(rng.sample(universe, rng.randint(1, 14))) for _ in range(200)]
    sizes = np.int64(list(map(len, sets)))
    tokens = np.int64([token for members in sets for token in sorted(members)])
    signatures, overlap_bounds = compute_prefix_signatures(
        sizes, Ragged(tokens, lengths_to_offsets(sizes)), threshold
    )
    bounds_per_set = Ragged(overlap_bounds, signatures.offsets).to_lists().to_pylist()
    signature_bounds = [
        dict(zip(*entry))
        for entry in zip(signatures.to_lists().to_pylist(), bounds_per_set)
    ]
    for (a, a_bounds), (b, b_bounds) in combinations(zip(sets, signature_bounds), 2):
        if Fraction(len(a & b), len(a | b)) >= threshold:
            assert any(
                min(a_bounds[sig], b_bounds[sig]) >= len(a & b)
                for sig in a_bounds.keys() & b_bounds.keys()
            )


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Generate chains of near-duplicate texts with similarities on both sides of the threshold."""
    rng = Random(2)
    texts = [f"{generate_text(0, 30)} {generate_text(seed, 40)}" for seed in (1, 2, 3)]
    for edit_seed in range(300):
        texts.append(
            replace_random_words(rng.choice(texts), edit_seed, rng.randint(1, 3))
        )
    return texts


def test_components_match_brute_force(documents, families, monkeypatch):
    monkeypatch.setattr(shingles, "FAN_OUT", 3)
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 10_000)
    expected = find_connected_components(len(families), links_of(families, 5, 0.75))
    assert 20 < len({label for _, label in expected}) < 250
    assert (
        rows_of(find_similar_components(documents(*families)), "doc_id component_id")
        == expected
    )


def test_finds_all_pairs_in_tiled_buckets(documents, families, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    pairs_df, members_df = find_similar_pairs(
        documents(*families, families[0].upper().replace("É", "é")), 3, 0.7
    )
    assert {
        (a, b): similarity for a, b, similarity in pairs_df.collect()
    } == pytest.approx(links_of(families, 3, 0.7))
    assert rows_of(members_df.where("doc_id != class_id")) == [(len(families), 0)]


def test_similarity_threshold_is_inclusive(documents):
    words = generate_text(1, 104).split()
    texts = [" ".join(words[:size]) for size in (104, 79, 60)]
    assert rows_of(find_similar_components(documents(*texts))) == [
        (0, 100, 0, 2),
        (1, 75, 0, 2),
        (2, 56, 2, 1),
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified per join key. Each key is processed by a single task."""
    verify, pair_counts = jaccard_join._verified, []

    def count_and_verify(probes, partners, on, threshold):
        counts_df = probes.select(on).join(partners.select(on), on).groupBy(on).count()
        pair_counts.extend(row["count"] for row in counts_df.collect())
        return verify(probes, partners, on, threshold)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return pair_counts


def test_large_near_duplicate_clusters_need_linear_comparisons_without_skew(
    documents, compared
):
    originals = [
        f"{generate_text(0, 110)} {generate_text(seed, 40)}" for seed in (1, 2)
    ]
    result_df = find_similar_components(
        documents(*(replace_random_words(originals[i % 2], i, 1) for i in range(3_000)))
    )
    assert (
        result_df.where("component_id = doc_id % 2 AND component_size = 1500").count()
        == 3_000
    )
    assert sum(compared) < 10 * 3_000 and max(compared) < 2 * jaccard_join.TILE_SETS


def test_templated_pages_yield_few_candidate_pairs(documents, compared):
    rng = Random(3)
    slots = [
        (generate_text(slot, 12), generate_text(100 + slot, 12)) for slot in range(24)
    ]
    texts = [" ".join(map(rng.choice, slots)) for _ in range(2_000)]
    expected = find_connected_components(len(texts), links_of(texts, 5, 0.75))
    assert 1_900 < len({label for _, label in expected}) < 1_990
    assert (
        rows_of(find_similar_components(documents(*texts)), "doc_id component_id")
        == expected
    )
    assert sum(compared) < 0.001 * 2_000 * 1_999 / 2


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference(families):
    shingle_sets = compute_shingle_sets(
        texts_of([*families[:60], generate_text(1, 9_000), ""]), 5
    )
    sets = map(set, shingle_sets.to_lists().to_pylist())
    sketches = compute_set_sketches(shingle_sets).view("u8").T
    for (left, left_bits), (right, right_bits) in combinations(zip(sets, sketches), 2):
        assert np.bitwise_count(left_bits ^ right_bits).sum() <= len(left ^ right)


def test_shingle_shuffle_stays_compact_at_100_tb():
    texts = texts_of([generate_text(seed, 500) for seed in range(1_100)])
    shingle_sets = compute_shingle_sets(texts, 5)

    def estimate_shuffle_ratio(corpus_bytes: int) -> float:
        levels = bucket_counts_per_level(
            corpus_bytes // shingles.BUCKET_TEXT_BYTES, shingles.FAN_OUT
        )
        postings, shuffle_bytes = Postings.of(shingle_sets, levels[-1]), 0
        for num_ranges in levels:
            shuffle_bytes += sum(
                len(payload) + 40
                for _, payload in postings.parcels(num_ranges, levels[-1])
            )
            # Simulate the next level's input: a single bucket range whose shingles rarely share a document.
            postings = Postings(
                postings.buckets % (levels[-1] // num_ranges),
                postings.tails,
                shingle_sets.values,
            )
        return shuffle_bytes / len(texts.values)

    assert (
        estimate_shuffle_ratio(30 * 10**9) < 1.9
        and estimate_shuffle_ratio(10**14) < 3.8
    )


@pytest.mark.parametrize("limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_long_chain_merges_into_one_component(spark, monkeypatch, limit):
    monkeypatch.setattr("riskloom.llm.components.MAX_BROADCAST_KEYS", limit)
    nodes = Random(1).sample(range(100), 100)
    edges_df = checkpoint_rows(
        spark.createDataFrame(list(zip(nodes, nodes[1:])), "one long, other long")
    )
    roots_df = merge_components(edges_df.toDF("node", "root").limit(0), edges_df)
    assert rows_of(roots_df) == [(node, 0) for node in range(1, 100)]


def test_drop_near_duplicates_keeps_schema_and_one_row_per_component(spark, odd):
    input_df = read_documents(spark, odd.folder)
    deduplicated_df = drop_near_duplicates(input_df)
    expected = Counter()
    for row in run_sql(NEAR_DUPLICATE_COMPONENTS, odd.folder).to_pylist():
        expected[row["component_id"],] += Fraction(1, row["component_size"])
    assert (
        deduplicated_df.dtypes == input_df.dtypes
        and collect_multiset(deduplicated_df, "doc_id") == expected
    )
