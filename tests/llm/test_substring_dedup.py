"""Test hash-based line deduplication against a pure-Python reference, and removal of repeated inline passages."""

import re
import unicodedata
from collections import Counter
from itertools import accumulate, count, pairwise
from random import Random

import pytest

from riskloom.llm.corpus import read_documents
from riskloom.llm.queries import repeated_text_removal
from riskloom.llm.substring_dedup import (
    LONG_REPEAT_WORDS,
    MIN_WORDS,
    PASSAGE_WORDS,
    drop_repeated_text,
    find_repeated_text,
)
from riskloom.llm.tasks import CLEANUP_SETTING, releasing_shuffles
from tests.comparing import rows_of
from tests.llm.made_up import CONFLICTING_COLUMNS, collect_multiset, generate_text


def collect_deduplicated_texts(docs_df, **options) -> list[str]:
    return [
        text
        for _, text in rows_of(find_repeated_text(docs_df, **options), "doc_id text")
    ]


def test_output_text_equals_input_minus_removed_spans(spark, corpus):
    expected_keys = Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in corpus.rows
    )
    texts = {(doc_id, len((text or "").encode())): text for doc_id, text in corpus.rows}
    rows = repeated_text_removal(spark, corpus.folder).collect()
    keys = [
        (row.doc_id, len((row.text or "").encode()) + row.removed_bytes) for row in rows
    ]
    assert Counter(keys) == expected_keys
    for key, row in zip(keys, rows):
        data = (texts[key] or "").encode()
        for span in reversed(row.removed):
            data = data[: span.start] + data[span.stop :]
        assert row.text == (None if texts[key] is None else data.decode())


def test_line_deduplication_matches_sequential_scan_in_id_order(spark, sample):
    seen, expected = set(), []

    def drop_if_duplicate(line: re.Match) -> str:
        words = tuple(unicodedata.normalize("NFKC", line[0]).lower().split())
        is_duplicate = len(words) >= 5 and words in seen
        seen.add(words)
        return "" if is_duplicate else line[0]

    for _, text in sorted(sample.rows):
        expected.append(re.sub(r"\S[^\n]*\s*", drop_if_duplicate, text))
    assert (
        collect_deduplicated_texts(
            read_documents(spark, sample.folder), passage_words=None
        )
        == expected
    )
    assert sum(map(len, expected)) < 0.95 * sum(len(text) for _, text in sample.rows)


@pytest.fixture(scope="module")
def removed(spark, sample) -> dict[int, list]:
    """Return the spans removed from each sample document, with no minimum span length."""
    return {
        row.doc_id: row.removed
        for row in find_repeated_text(read_documents(spark, sample.folder)).collect()
    }


def test_default_mode_removes_only_duplicate_text(sample, removed):
    seen, removed_count, duplicate_count = set(), 0, 0

    def find_duplicates(kind: str, words: list[str], units: list[range]) -> list[range]:
        keys = ((kind, *words[unit.start : unit.stop]) for unit in units)
        return [unit for unit, key in zip(units, keys) if key in seen or seen.add(key)]

    for doc_id, text in sorted(sample.rows):
        word_matches = list(re.finditer(rb"\S+", text.encode()))
        words = [
            unicodedata.normalize("NFKC", word[0].decode()).lower()
            for word in word_matches
        ]
        line_offsets = accumulate(
            (len(line.split()) for line in text.encode().split(b"\n")), initial=0
        )
        lines = [
            range(start, stop)
            for start, stop in pairwise(line_offsets)
            if stop - start >= MIN_WORDS
        ]
        dup_line_indices = set().union(*find_duplicates("line", words, lines))
        short_spans, long_spans = (
            find_duplicates(
                "stretch",
                words,
                [range(start, start + size) for start in range(len(words) - size + 1)],
            )
            for size in (PASSAGE_WORDS, 2 * PASSAGE_WORDS - 1)
        )
        must_remove = dup_line_indices | {
            span[PASSAGE_WORDS - 1] for span in long_spans
        }
        may_remove = dup_line_indices.union(*short_spans)
        removed_offsets = set().union(
            *(range(span.start, span.stop) for span in removed[doc_id])
        )
        removed_indices = {
            i for i, word in enumerate(word_matches) if word.start() in removed_offsets
        }
        assert must_remove <= removed_indices <= may_remove, doc_id
        removed_count = removed_count + len(removed_indices)
        duplicate_count = duplicate_count + len(may_remove)
    assert removed_count > 0.98 * duplicate_count > 0


def test_job_removes_only_long_duplicate_spans(spark, sample, removed):
    expected = {
        doc_id: [
            span
            for span in removed[doc_id]
            if len(text.encode()[span.start : span.stop].split()) >= LONG_REPEAT_WORDS
        ]
        for doc_id, text in sample.rows
    }
    assert {
        row.doc_id: row.removed
        for row in repeated_text_removal(spark, sample.folder).collect()
    } == expected
    assert any(expected.values()) and expected != removed


def test_min_span_words_keeps_shared_footer_but_removes_block_of_short_lines(documents):
    footer, *block = (generate_text(seed, 10) + "\n" for seed in range(5))
    too_short = generate_text(5, LONG_REPEAT_WORDS - 1) + "\n"
    long_enough = generate_text(6, LONG_REPEAT_WORDS) + "\n"
    shared = [footer, too_short, long_enough, "".join(reversed(block))]
    unique = [generate_text(seed, 30) + "\n" for seed in range(10, 14)]
    texts = [
        "".join([footer, too_short, long_enough, *block]),
        *map(str.__add__, unique, shared),
    ]
    assert collect_deduplicated_texts(
        documents(*texts), min_span_words=LONG_REPEAT_WORDS
    ) == [*texts[:3], *unique[2:]]


def test_line_matching_normalizes_case_whitespace_and_unicode(documents):
    first = "Hi.\nThe café is open today.\nBye."
    second = "Hi.\nthe  CAFÉ is\topen today. \r\nBye."
    assert collect_deduplicated_texts(documents(first, second)) == [first, "Hi.\nBye."]
    assert collect_deduplicated_texts(documents(first, second), rank="-doc_id") == [
        "Hi.\nBye.",
        second,
    ]


def test_paragraph_mode_removes_only_whole_paragraphs(documents):
    line_a, line_b, line_c = (generate_text(seed, 6) for seed in range(3))
    texts = [f"{line_a}\n{line_b}", f"{line_a}\n{line_c}\n\n{line_a} {line_b}"]
    assert collect_deduplicated_texts(documents(*texts), unit="paragraph") == [
        texts[0],
        f"{line_a}\n{line_c}\n\n",
    ]


def test_removes_inline_duplicate_passage_and_keeps_surrounding_text(documents):
    passages = [generate_text(seed, 51, line=seed % 3 * 17) for seed in range(60)]
    contexts = [
        (generate_text(1_000 + i, 30), generate_text(2_000 + i, 30)) for i in range(120)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2)
    ]
    actual = collect_deduplicated_texts(documents(*texts))
    assert actual[:60] == texts[:60]
    assert actual[60:] == [f"{prefix}  {suffix}" for prefix, suffix in contexts[60:]]


@pytest.mark.parametrize("broadcast_entries", [0, 1_000_000])
def test_long_duplicate_removal_matches_sliding_window_reference(
    documents, as_if_large, monkeypatch, broadcast_entries
):
    monkeypatch.setattr("riskloom.llm.corpus.MAX_BROADCAST_ENTRIES", broadcast_entries)
    rng = Random(1)
    passages = [
        generate_text(seed, rng.randint(2 * PASSAGE_WORDS, 90)) for seed in range(25)
    ]
    unique_texts = (generate_text(seed, rng.randint(1, 30)) for seed in count(100))
    texts = [
        " ".join(
            rng.choice([rng.choice(passages), next(unique_texts)]) for _ in range(4)
        )
        for _ in range(150)
    ]

    seen, expected = set(), []
    for words in map(str.split, texts):
        removed_indices = set()
        for start in range(len(words) - PASSAGE_WORDS + 1):
            if (ngram := tuple(words[start : start + PASSAGE_WORDS])) in seen:
                removed_indices.update(range(start, start + PASSAGE_WORDS))
            seen.add(ngram)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    assert [
        text.split() for text in collect_deduplicated_texts(documents(*texts))
    ] == expected


def test_high_frequency_line_is_kept_once(spark, as_if_large):
    input_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "concat('this is line number ', IF(id % 3 = 0, 0, id), '\\nend') AS text",
    )
    assert (
        find_repeated_text(input_df)
        .where("(text = 'end') = (doc_id % 3 = 0 AND doc_id > 0)")
        .count()
        == 90_000
    )


def test_drop_repeated_text_drops_only_fully_duplicated_documents(spark, odd):
    input_df = read_documents(spark, odd.folder)
    result_df = drop_repeated_text(input_df)
    assert result_df.dtypes == input_df.dtypes and set(
        collect_multiset(result_df.drop(*input_df.columns[:5]))
    ) == {tuple(CONFLICTING_COLUMNS)}
    dropped_ids = Counter((doc_id,) for doc_id, _ in odd.rows) - collect_multiset(
        result_df, "doc_id"
    )
    assert dropped_ids == Counter({(13,): 2, (5,): 1, (None,): 1})


@pytest.mark.parametrize("chosen", [None, "false"])
def test_shuffle_cleanup_is_scoped_and_respects_session_config(
    spark, configure, chosen
):
    configure({CLEANUP_SETTING: chosen} if chosen else {})
    with pytest.raises(InterruptedError), releasing_shuffles(spark):
        assert spark.conf.get(CLEANUP_SETTING) == (chosen or "true")
        raise InterruptedError
    assert spark.conf.get(CLEANUP_SETTING, None) == chosen
