"""Quality filtering by weak supervision.

Each rule is a labelling function that checks one text metric and votes good or junk, or abstains. No rule is trusted
outright: expectation-maximisation estimates each rule's accuracy from the agreement between rules across the corpus,
without labels, and a document is kept if its posterior probability of being good is high enough. A good text that
fails a single rule is therefore kept, whereas a filter requiring every rule to pass would drop it.

Texts are read once and never shuffled. Fitting needs only the count of each vote pattern. Within a text, words,
windows and lines are compared by their 64-bit hashes.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.literals import number
from riskloom.llm.corpus import select_keyed_text, anti_join_keys
from riskloom.llm.ragged import Ragged
from riskloom.llm.tasks import Columns, map_texts
from riskloom.llm.words import (
    Spans,
    line_spans,
    mix64,
    span_hashes,
    window_hashes,
    window_starts,
    word_hashes,
    word_spans,
)
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.storage.workspace import checkpoint_rows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Hard filter: texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

QUALITY_METRICS = {
    "n_words": "stretches without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends a sentence",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_plain_words": "words with a letter other than A to Z, and at most two characters that are no letters",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
}

# Priors, and their weight as a pseudo-count of documents.
_PRIOR_ACCURACY = 0.9
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_WEIGHT = 20
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FitLimits:
    """Limits for fitting the label model.

    ``accuracy`` caps each vote's accuracy so that other votes can still outweigh it. Fitting stops with a warning
    after ``iterations``, and fails rather than truncating if there are more than ``patterns`` distinct vote patterns.
    """

    accuracy: float = 0.99
    iterations: int = 1_000
    patterns: int = 2_000_000


@dataclass(frozen=True)
class Rule:
    """SQL conditions on ``QUALITY_METRICS``. The rule abstains if neither holds, and votes junk if both do."""

    name: str
    junk_if: str
    good_if: str = "false"


STANDARD_RULES = (
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("duplicate_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repetition", "n_repeat_words > 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.5 * n_letters"),
    Rule("digits", "n_digits > 0.3 * word_chars"),
    Rule("one_word_dominates", "n_top_word > 0.25 * n_words AND n_top_word > 2"),
    Rule("small_vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
    Rule("stutter", "n_echo_words > 0.2 * n_words"),
    Rule(
        "letters",
        "n_letters < 0.7 * word_chars",
        good_if="n_letters > 0.9 * word_chars",
    ),
    Rule(
        "plain_words",
        "n_plain_words - n_echo_words < 0.65 * n_words",
        good_if="n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "sentences",
        "n_closed_lines < 0.2 * n_lines AND n_lines > 2",
        good_if="n_closed_lines > 0.95 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and the accuracy of each rule's junk vote and good vote.

    Accuracy is how often a vote would be correct with balanced classes. A rule that targets a rare kind of junk is
    therefore not penalised for class imbalance, which ``good_share`` already captures.
    """

    good_share: float
    accuracies: dict[Rule, tuple[float, float]]

    def posterior(self) -> str:
        """Return SQL for the posterior probability that a document is good, given its ``QUALITY_METRICS``."""
        evidence = [
            f"CASE {_vote_sql(rule)} WHEN -1 THEN {_log_odds(1 - junk)} WHEN 1 THEN {_log_odds(good)} ELSE 0 END"
            for rule, (junk, good) in self.accuracies.items()
        ]
        return (
            f"1 / (1 + exp(-({' + '.join([_log_odds(self.good_share), *evidence])})))"
        )


def _log_odds(probability: float) -> str:
    return number(log(probability / (1 - probability)))


def _vote_sql(rule: Rule) -> str:
    return f"CASE WHEN {rule.junk_if} THEN -1 WHEN {rule.good_if} THEN 1 ELSE 0 END"


def _count_occurrences(hashes: Ragged) -> np.ndarray:
    """Return the number of times each hash occurs within its own row."""
    row_salted_hashes = hashes.values ^ hashes.each(mix64(np.arange(len(hashes))))
    _, inverse, counts = np.unique(
        row_salted_hashes, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _count_distinct(hashes: Ragged, occurrences: np.ndarray) -> np.ndarray:
    return hashes.sums(1 / occurrences, np.float64).round().astype(np.int64)


def _compute_repetition_metrics(words: Ragged) -> dict[str, np.ndarray]:
    repeat_starts = window_starts(words, REPEAT_WINDOW)[
        _count_occurrences(window_hashes(words, REPEAT_WINDOW)) > 1
    ]
    in_repeat = np.zeros(len(words.values), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + shift] = True
    occurrences = _count_occurrences(words)
    top_word_counts = np.zeros(len(words), np.int64)
    np.maximum.at(top_word_counts, words.each(np.arange(len(words))), occurrences)
    bigram_starts = window_starts(words, 2)
    equals_next = np.zeros(len(words.values), bool)
    equals_next[bigram_starts] = (
        words.values[bigram_starts] == words.values[bigram_starts + 1]
    )
    return {
        "n_repeat_words": words.sums(in_repeat),
        "n_distinct_words": _count_distinct(words, occurrences),
        "n_echo_words": words.sums(equals_next),
        "n_top_word": top_word_counts,
    }


def _compute_line_metrics(texts: Ragged, words: Spans) -> dict[str, np.ndarray]:
    spans = line_spans(texts)
    cumulative_words = np.searchsorted(words.starts, spans.stops)
    has_words = cumulative_words > np.searchsorted(words.starts, spans.starts)
    lines = Ragged(
        span_hashes(texts.values, spans.starts, spans.stops), spans.offsets
    ).where(has_words)
    num_distinct = _count_distinct(lines, _count_occurrences(lines))
    ends_sentence = np.isin(
        texts.values[words.stops[cumulative_words[has_words] - 1] - 1], list(b".!?\"'")
    )
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - num_distinct,
        "n_closed_lines": lines.sums(ends_sentence),
    }


def _compute_character_metrics(texts: Ragged, words: Spans) -> dict[str, np.ndarray]:
    data = texts.values
    words_by_text = Ragged(words.starts, words.offsets)

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.starts, dtype=np.int32)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    characters = words.stops - words.starts - count_per_word(data >> 6 == 0b10)
    capitals = count_per_word(data - np.uint8(ord("A")) < 26)
    other_letters = count_per_word((data - np.uint8(ord("a")) < 26) | (data >= 0xC0))
    return {
        "n_words": words_by_text.lengths,
        "word_chars": words_by_text.sums(characters),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_digits": count_per_text(data - np.uint8(ord("0")) < 10),
        "n_letters": words_by_text.sums(capitals + other_letters),
        "n_capitals": words_by_text.sums(capitals),
        "n_plain_words": words_by_text.sums(
            (other_letters > 0) & (characters - capitals - other_letters <= 2)
        ),
    }


def _measure(texts: Ragged) -> Columns:
    words = word_spans(texts)
    metrics = _compute_character_metrics(texts, words) | _compute_line_metrics(
        texts, words
    )
    metrics |= _compute_repetition_metrics(word_hashes(texts, words))
    return [metrics[name] for name in QUALITY_METRICS]


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Compute and checkpoint each row's ``row_key`` and ``QUALITY_METRICS``."""
    return checkpoint_rows(
        map_texts(
            select_keyed_text(documents),
            ["row_key"],
            _measure,
            ", ".join(f"{name} long" for name in QUALITY_METRICS),
        )
    )


def _estimate_vote_rates(
    vote_masks: np.ndarray, class_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the smoothed fraction of the given documents receiving each vote per rule, assuming 50% prior coverage."""
    vote_counts = (
        np.einsum("vpr,vp->vr", vote_masks, class_counts) + _PRIOR_WEIGHT * prior / 2
    )
    return vote_counts / (class_counts.sum(axis=1, keepdims=True) + _PRIOR_WEIGHT)


def fit_label_model(
    metrics_df: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    limits: FitLimits = FitLimits(),
) -> LabelModel:
    """Estimate rule accuracies from the votes on all documents not rejected by ``BASE_FAILURE_SQL``.

    Rules are assumed to make independent errors and to be no worse than chance. Abstentions carry no evidence.
    An empty input returns the prior.
    """
    if not rules or not 0.5 <= limits.accuracy < 1:
        raise ValueError(
            "there must be a rule, and the highest accuracy must be 0.5 or more and below 1"
        )
    votes_df = project(
        metrics_df.where(f"NOT ({BASE_FAILURE_SQL})"),
        [],
        votes=f"array({', '.join(map(_vote_sql, rules))})",
    )
    patterns = sorted(
        aggregate(votes_df, ["votes"], documents="count(*)")
        .limit(limits.patterns + 1)
        .collect()
    )
    if len(patterns) > limits.patterns:
        raise ValueError(f"the rules vote in more than {limits.patterns} patterns")
    votes = np.array([pattern.votes for pattern in patterns]).reshape(-1, len(rules))
    doc_counts = np.array([pattern.documents for pattern in patterns])

    # The first axis of these arrays is the class or the vote: junk, then good.
    vote_masks = np.stack([votes < 0, votes > 0])
    good_share = _PRIOR_GOOD_SHARE
    accuracies = np.full((2, len(rules)), _PRIOR_ACCURACY)
    for _ in range(limits.iterations):
        junk_evidence, good_evidence = np.einsum(
            "vpr,vr->vp", vote_masks, np.log(accuracies / (1 - accuracies))
        )
        good_counts = doc_counts / (
            1 + (1 - good_share) / good_share * np.exp(junk_evidence - good_evidence)
        )
        class_counts = np.stack([doc_counts - good_counts, good_counts])
        previous_params = np.append(accuracies, good_share)
        tpr = _estimate_vote_rates(vote_masks, class_counts, _PRIOR_ACCURACY)
        fpr = _estimate_vote_rates(vote_masks, class_counts[::-1], 1 - _PRIOR_ACCURACY)
        accuracies = np.clip(tpr / (tpr + fpr), 0.5, limits.accuracy)
        good_share = float(
            (good_counts.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD_SHARE)
            / (doc_counts.sum() + _PRIOR_WEIGHT)
        )
        if (
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        ):
            break
    else:
        logging.getLogger(__name__).warning(
            "the accuracies still change after %d iterations", limits.iterations
        )
    return LabelModel(good_share, dict(zip(rules, map(tuple, accuracies.T.tolist()))))


def _classify_documents(
    documents: DataFrame, rules: Sequence[Rule], min_quality: float, limits: FitLimits
) -> DataFrame:
    metrics_df = compute_quality_metrics(documents)
    scored_df = with_columns(
        metrics_df,
        base_failed=BASE_FAILURE_SQL,
        quality=fit_label_model(metrics_df, rules, limits).posterior(),
    )
    return with_columns(
        scored_df, kept=f"NOT base_failed AND quality >= {number(min_quality)}"
    )


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    min_quality: float = 0.5,
    limits: FitLimits = FitLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``QUALITY_METRICS``, ``base_failed``, posterior ``quality`` and ``kept``.

    A row is kept if it does not match ``BASE_FAILURE_SQL`` and its quality is at least ``min_quality``. A null or
    empty text has all-zero metrics and is rejected. Each row is scored on its text alone, and duplicate rows each count
    towards the fit. A very long text is processed whole, which needs about 22 times its size in memory.
    """
    classified_df = with_columns(
        _classify_documents(documents, rules, min_quality, limits),
        doc_id="row_key.doc_id",
    )
    return classified_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "quality", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    min_quality: float = 0.5,
    limits: FitLimits = FitLimits(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all their original columns."""
    rejected_df = _classify_documents(documents, rules, min_quality, limits).where(
        "NOT kept"
    )
    return anti_join_keys(
        documents, checkpoint_rows(rejected_df.select("row_key").distinct())
    )
