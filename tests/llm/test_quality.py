"""Test quality metrics against a pure-Python reference, and the label model against known accuracies and labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.llm.corpus import read_documents
from riskloom.llm.quality import (
    FitLimits,
    Rule,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from riskloom.llm.queries import quality_verdicts
from tests.comparing import rows_of
from tests.llm.made_up import collect_multiset, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_quality_metrics_match_reference(spark, corpus):
    rows = quality_verdicts(spark, corpus.folder).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in corpus.rows
    )
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]
    true_labels = np.where(rng.random(40_000) < 0.6, 1, -1)
    votes = {
        f"vote_{i}": true_labels
        * np.where(rng.random(40_000) < accuracy, 1, -1)
        * (rng.random(40_000) < 0.7)
        for i, accuracy in enumerate(accuracies)
    }
    metrics_df = spark.createDataFrame(
        pd.DataFrame(votes).assign(n_words=100, n_repeat_words=0)
    )
    model = fit_label_model(
        metrics_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in votes]
    )
    assert model.good_share == pytest.approx(0.6, abs=0.015)
    for estimated_accuracies in zip(*model.accuracies.values()):
        assert estimated_accuracies == pytest.approx(accuracies, abs=0.015)


def test_fit_limits_are_enforced_and_reported(spark, caplog):
    metrics_df = spark.range(64).selectExpr(
        "id", "100 AS n_words", "0 AS n_repeat_words"
    )
    rules = [
        Rule(f"rule_{i}", f"id % {i + 2} = 0", f"id % {i + 2} = 1") for i in range(15)
    ]
    model = fit_label_model(metrics_df, rules, FitLimits(accuracy=0.6, iterations=1))
    assert (
        max(map(max, model.accuracies.values())) == 0.6
        and "after 1 iterations" in caplog.text
    )
    with pytest.raises(ValueError, match="more than 5 patterns"):
        fit_label_model(metrics_df, rules, FitLimits(patterns=5))


def test_predictions_match_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions_pdf = (
        quality_verdicts(spark, large_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    pass_rates = predictions_pdf.groupby("good").kept.mean()
    assert pass_rates[True] > 0.995 and pass_rates[False] < 0.02


def test_single_rule_violation_does_not_drop_good_document(documents):
    repetitive_text = "".join(
        f"{generate_text(seed, 25)}\nThank you.\n" for seed in range(100, 106)
    )
    noisy_text = generate_text(200, 80).replace(" ", "### ")
    scored_df = score_quality(
        documents(
            repetitive_text,
            noisy_text,
            *(generate_text(seed, 90, line=30) for seed in range(40)),
        )
    )
    assert rows_of(scored_df.where("n_dup_lines > 0.3 * n_lines"), "doc_id") == [(0,)]
    assert rows_of(scored_df.where("NOT kept"), "doc_id") == [(1,)]


def test_drop_low_quality_matches_predictions_and_keeps_schema(spark, odd):
    input_df = read_documents(spark, odd.folder)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        score_quality(input_df).where("kept"), "doc_id"
    )
    assert (
        collect_multiset(filtered_df, "doc_id")[None,]
        == collect_multiset(filtered_df, "doc_id")[4,]
        == 3
    )
