"""Test license detection by diagonal voting against a naive phrase search and on reworded notices."""

import re
from collections import Counter
from random import Random

import pytest

from riskloom.llm.license_templates import LICENSE_NOTICES, STANDARD_TEMPLATES, Template
from riskloom.llm.licenses import NGRAM_WORDS, MAX_DRIFT, scan_licenses
from riskloom.llm.queries import license_labels
from tests.llm.made_up import lower, generate_text

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_phrase_positions(text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def lcs_length(left: list[str], right: list[str]) -> int:
    """Return the length of the longest common subsequence, evaluating the full dynamic programming table."""
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def brute_force_matches(text: str) -> list[tuple]:
    """Compare every text n-gram with every template n-gram and verify all diagonal bands without pruning."""
    words, matches = tokenize_words(text), []
    ngrams = list(enumerate(zip(*(words[shift:] for shift in range(NGRAM_WORDS)))))
    for template_index, template in enumerate(STANDARD_TEMPLATES):
        template_words, bands = tokenize_words(template.text), []
        drift = (
            0 if template.min_score == 1 else min(MAX_DRIFT, len(template_words) // 4)
        )
        template_ngrams = enumerate(
            zip(*(template_words[shift:] for shift in range(NGRAM_WORDS)))
        )
        for diagonal, i in sorted(
            (i - j, i)
            for j, target in template_ngrams
            for i, ngram in ngrams
            if ngram == target
        ):
            if not bands or diagonal - bands[-1][-1][0] > drift:
                bands.append([])
            bands[-1].append((diagonal, i))
        for band in bands:
            covered = sorted(
                {i + shift for _, i in band for shift in range(NGRAM_WORDS)}
            )
            score = lcs_length([words[i] for i in covered], template_words) / len(
                template_words
            )
            if score >= template.min_score:
                matches.append(
                    (covered[0], covered[-1] + 1, template_index, template.label, score)
                )
    return sorted(matches)


def collect_license_matches(documents, *texts, **options) -> list[list]:
    return [
        row.matches
        for row in sorted(scan_licenses(documents(*texts), **options).collect())
    ]


def test_base_phrases_match_reference(spark, corpus):
    rows = license_labels(spark, corpus.folder).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (doc_id, *reference_phrase_positions(text)) for doc_id, text in corpus.rows
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_all_matches_equal_brute_force_on_sample_texts_and_edited_notices(
    documents, sample
):
    rng = Random(1)
    texts = [text for _, text in sample.rows]
    # Apply synthetic edits: word deletions, substitutions and insertions.
    for seed, notice in enumerate(LICENSE_NOTICES * 10):
        words = tokenize_words(notice.text)
        for _ in range(rng.randrange(len(words) // 4 + 1)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice(
                [[], ["other"], [words[i], rng.choice(words)]]
            )
        texts.append(
            " ".join([generate_text(seed, 15), *words, generate_text(-seed, 15)])
        )
    expected = [brute_force_matches(text) for text in texts]
    assert [
        list(map(tuple, matches))
        for matches in collect_license_matches(documents, *texts)
    ] == expected
    assert sum(score < 1 for matches in expected for *_, score in matches) > len(
        LICENSE_NOTICES
    )


def test_reworded_notice_matches_once_across_adjacent_diagonals(documents):
    notice = tokenize_words(
        next(template.text for template in LICENSE_NOTICES if template.label == "mit")
    )
    edited = [*notice[:12], "quite", "freely", *notice[12:30], *notice[31:]]
    scrambled = [
        word
        for start in range(0, len(notice), 6)
        for word in (notice[start + 3 :][:3] + notice[start:][:3])
    ]
    texts = [
        " ".join([generate_text(1, 10), *words, generate_text(2, 10)])
        for words in (edited, notice * 2, notice[:20], scrambled)
    ]
    [reworded], repeated, fragment, shuffled = collect_license_matches(
        documents, *texts
    )

    assert (reworded.label, reworded.first_word, reworded.stop_word) == (
        "mit",
        10,
        10 + len(edited),
    )
    assert reworded.score == pytest.approx(1 - 1 / len(notice))
    assert [(match.first_word, match.score) for match in repeated] == [
        (10, 1),
        (10 + len(notice), 1),
    ]
    assert fragment == shuffled == []


def test_verbatim_template_requires_all_words_and_allows_overlapping_matches(documents):
    actual = collect_license_matches(
        documents,
        "a b a b a b",
        "a b a x b a b",
        templates=[Template("own", "A, b; a-b")],
    )
    assert [[match.first_word for match in matches] for matches in actual] == [
        [0, 2],
        [],
    ]
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(""), [Template("short", "two words")])
