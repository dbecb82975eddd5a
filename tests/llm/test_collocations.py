"""Tests that compare stripe counts with Python counters, and mined collocations with SQL and brute-force references."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given

from riskloom.llm import collocations
from riskloom.llm.collocations import (
    FAN_OUT,
    STRIPE_SCHEMA,
    mine_collocations,
    build_phrase_stripes,
    rank_collocations,
)
from riskloom.llm.parcels import bucket_counts_per_level
from riskloom.llm.queries import top_collocations
from riskloom.llm.sql import TOP_COLLOCATIONS
from riskloom.llm.stripes import Stripes
from tests.comparing import assert_same_rows, rows_of
from tests.llm.made_up import lower, generate_text, run_sql, texts_of, edge_case_texts


def count_phrases(rows: list[tuple[str | None, str | None]]) -> Counter:
    """Count occurrences per language and phrase. The empty phrase holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", lower(text)):
            words = tuple(re.findall("[^ \t]+", clause))
            spans = (
                (i, i + size)
                for i in range(len(words))
                for size in range(5)
                if i + size <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, words[start:stop])
                for start, stop in spans
            )
    return counts


def rank_top_phrases(
    rows: list[tuple[str | None, str | None]], top_k: int, min_count: int
) -> list[tuple]:
    counts, scored_by_lang = count_phrases(rows), {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for subphrase in {
            words[start:stop] for start in range(4) for stop in range(start + 2, 5)
        }
        - {words}
        if 100 * count >= 80 * counts[lang, subphrase]
    }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        row = (
            " ".join(words),
            count,
            left,
            right,
            counts[lang, ()],
            2_000_000 * count // (left + right),
        )
        scored_by_lang.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :top_k
            ],
            1,
        )
    )


def counts_in(stripes: Stripes) -> Counter:
    totals, entries = Counter(), Counter()
    for lang, prefix, size, total, next_counts in zip(
        *(column.to_pylist() for column in stripes.frequent(1))
    ):
        words = tuple(prefix.split(" "))[:size]
        totals[lang, words] += total
        entries.update({(lang, (*words, word)): count for word, count in next_counts})
    assert all(
        totals[key] == count for key, count in entries.items() if len(key[1]) < 4
    )
    return +(totals | entries)


@pytest.fixture(scope="module")
def chatter() -> list[tuple[str | None, str | None]]:
    """Generate texts from a small vocabulary and fixed phrases to produce many candidates, ties and subsumed phrases."""
    rng = Random(1)
    parts = [
        *"a a a b B c é z ~ \U0001f600 ～ . , ; : ! ?".split(),
        "\n",
        "\t",
        "\r",
        " ",
    ]
    parts += [
        "new york",
        "new york city",
        "New York City Hall",
        "san jose",
        "ha ha ha",
        "as well as",
    ]
    rows = [
        (rng.choice(["en", "en", "und", None, ""]), " ".join(rng.choices(parts, k=80)))
        for _ in range(150)
    ]
    return [*rows, *rows[:5], ("en", None), (None, ""), ("xx", "too rare")]


def test_top_collocations_match_sql(spark, corpus):
    assert_same_rows(
        top_collocations(spark, corpus.folder), run_sql(TOP_COLLOCATIONS, corpus.folder)
    )


@given(edge_case_texts, edge_case_texts)
def test_merged_stripe_counts_are_independent_of_partitioning(first, second):
    batches = [
        [("ab"[i % 2], text) for i, text in enumerate(texts)]
        for texts in (first, second)
    ]
    partial_stripes = [
        Stripes.of_texts(*map(texts_of, zip(*rows)), 4) for rows in batches
    ]
    hot_keys = np.sort(np.concatenate(list(partial_stripes[0].phrase_hashes()))[::2])
    payloads_by_bucket, actual = {}, Counter()
    for bucket, payload in (
        entry for stripes in partial_stripes for entry in stripes.parcels(5, hot_keys)
    ):
        payloads_by_bucket.setdefault(bucket, []).append(payload)
    for bucket_counts in map(
        counts_in, map(Stripes.merged, payloads_by_bucket.values())
    ):
        assert not bucket_counts.keys() & actual.keys()
        actual += bucket_counts
    assert actual == count_phrases([*batches[0], *batches[1]])


@pytest.mark.parametrize("fan_out", [256, 3], ids=["one level", "three levels"])
def test_handles_ties_overlaps_and_subsumed_phrases(
    spark, chatter, as_if_large, monkeypatch, fan_out
):
    monkeypatch.setattr(collocations, "FAN_OUT", fan_out)
    monkeypatch.setattr(collocations, "BUCKET_TEXT_BYTES", 2_500)
    monkeypatch.setattr(collocations, "PROBE_FRACTION", 0.5)
    result_df = mine_collocations(
        spark.createDataFrame(chatter, "lang string, text string"), top=150, min_count=4
    )
    expected = rank_top_phrases(chatter, 150, 4)
    assert (
        max(rank for _, rank, *_ in expected) == 150 and rows_of(result_df) == expected
    )


def test_skewed_prefix_is_split_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PROBE_FRACTION", 0.1)
    texts_df = spark.range(4_000).selectExpr(
        "'en' AS lang", "concat('order number ', id) AS text"
    )
    stripes_df = (
        build_phrase_stripes(texts_df, min_count=1)
        .where("prefix = 'order number'")
        .selectExpr("total", "size(next)")
    )
    totals, sizes = zip(*stripes_df.collect())
    assert sum(totals) == sum(sizes) == 4_000 and len(sizes) == 8 and max(sizes) < 700


def test_scores_are_exact_beyond_64_bits(spark):
    count = 2**62 + 1
    left = 2**63 - 1
    right = 2**62 + 3
    stripes = [
        ("en", "", 0, left, {"x": left, "y": right}),
        ("en", "x", 1, left, {"y": count}),
        ("en", "y", 1, right, {}),
    ]
    expected = (
        "en",
        1,
        "x y",
        count,
        left,
        right,
        left,
        2_000_000 * count // (left + right),
    )
    assert rows_of(
        rank_collocations(spark.createDataFrame(stripes, STRIPE_SCHEMA))
    ) == [expected]


def test_shuffle_fan_out_and_payload_overhead_are_bounded():
    assert [bucket_counts_per_level(buckets, 256) for buckets in (1, 256, 257)] == [
        [1],
        [256],
        [17, 289],
    ]
    assert bucket_counts_per_level(
        10**14 // collocations.BUCKET_TEXT_BYTES, FAN_OUT
    ) == [252, 252**2, 252**3]
    stripes = Stripes.of_texts(
        texts_of(["en"]), texts_of([generate_text(1, 200_000)]), 4
    )
    baseline_bytes, max_fan_out_bytes = (
        sum(map(len, dict(stripes.parcels(buckets, np.uint64([]))).values()))
        for buckets in (8, FAN_OUT)
    )
    assert max_fan_out_bytes < 1.6 * baseline_bytes
