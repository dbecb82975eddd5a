"""Corpus-wide deduplication of lines and passages.

Texts are split into units (lines or paragraphs), and each unit is hashed to a digest of its normalized words.
Digests are grouped across the corpus. The earliest occurrence of each is kept, and the others are removed from
their documents at their original offsets. Only digests and offsets are shuffled.

A passage pasted into the middle of a line changes that line's digest, so line-level matching alone would miss it.
Selected windows of ``PASSAGE_WORDS`` words are therefore units too: those whose first or last bigram has the
minimum hash in the window. Selection depends only on the window's content and leaves no gaps between windows, so
they cover any duplicate of twice that length except for a few words at its boundaries. A second pass catches those
by hashing every window just past a boundary, in both the duplicate and the retained occurrence.

Digests are 64-bit: among a trillion units, about one in twenty million has a hash collision.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from riskloom.llm.corpus import (
    ROW_KEY,
    VALID_TEXT_SQL,
    join_group_totals,
    join_results,
    unique_column_name,
)
from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    releasing_shuffles,
    slice_batches,
)
from riskloom.llm.words import (
    Spans,
    mix64,
    span_hashes,
    window_starts,
    word_hashes,
    word_spans,
)
from riskloom.operators.frames import aggregate, with_columns, project, union_all
from riskloom.storage.workspace import checkpointed, checkpoint_rows

# Shorter lines, such as headings and greetings, repeat by chance.
MIN_WORDS = 5
PASSAGE_WORDS = 20
# Duplicates of at least this length are always found. Shorter ones are mostly footers, notices and boilerplate.
LONG_REPEAT_WORDS = 2 * PASSAGE_WORDS

# Minimum number of line feeds that separate two units.
_MIN_LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNIT_ARRAYS_SCHEMA = (
    "digest array<long>, start array<int>, stop array<int>, whole array<boolean>"
)


def _normalized_word_hashes(texts: Ragged, spans: Spans) -> Ragged:
    """Return each text's word hashes after NFKC normalization and lowercasing."""
    _, first_indices, inverse = np.unique(
        word_hashes(texts, spans).values, return_index=True, return_inverse=True
    )
    unique_words = Ragged.cut(
        texts.values, spans.starts[first_indices], spans.stops[first_indices]
    ).to_strings()
    normalized = Ragged.from_binary(
        pc.utf8_lower(pc.utf8_normalize(unique_words, "NFKC"))
    )
    return Ragged(
        span_hashes(normalized.values, normalized.offsets[:-1], normalized.offsets[1:])[
            inverse
        ],
        spans.offsets,
    )


def _line_or_paragraph_bounds(
    texts: Ragged, spans: Spans, min_breaks: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of each line or paragraph."""
    words_before_newline = np.searchsorted(
        spans.starts, np.flatnonzero(texts.values == ord("\n"))
    )
    bounds = np.union1d(
        np.flatnonzero(np.bincount(words_before_newline) >= min_breaks), spans.offsets
    )
    long_enough = np.diff(bounds) >= min_words
    return bounds[:-1][long_enough], bounds[1:][long_enough]


def _passage_bounds(words: Ragged, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of each selected window."""
    bigram_hashes = mix64(words.values[:-1] + mix64(words.values[1:]))
    rolling_min, width = bigram_hashes, 1
    while width < size - 1:
        step = min(width, size - 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = window_starts(words, size)
    starts = starts[
        rolling_min[starts]
        == np.minimum(bigram_hashes[starts], bigram_hashes[starts + size - 2])
    ]
    return starts, starts + size


def _adjacent_window_starts(
    texts: Ragged, spans: Spans, boundaries: Ragged, directions: np.ndarray, size: int
) -> np.ndarray:
    """Return the start word indices of windows overlapping those at byte offsets ``boundaries``, in ``directions``."""
    boundary_words = np.searchsorted(
        spans.starts, boundaries.values + boundaries.each(texts.offsets[:-1])
    )
    min_start = np.maximum(
        np.where(directions < 0, boundary_words - size + 1, boundary_words + 1),
        boundaries.each(spans.offsets[:-1]),
    )
    max_start = np.minimum(
        np.where(directions < 0, boundary_words - 1, boundary_words + size - 1),
        boundaries.each(spans.offsets[1:]) - size,
    )
    return np.unique(concat_ranges(min_start, np.maximum(max_start - min_start + 1, 0)))


def _build_unit_arrays(
    texts: Ragged,
    spans: Spans,
    words: Ragged,
    starts: np.ndarray,
    stops: np.ndarray,
    whole: int,
) -> Columns:
    """Build per-text unit arrays from word ranges. The first ``whole`` ranges are lines or paragraphs."""
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_whole = np.arange(len(starts)) < whole
    # A line includes its trailing whitespace. A passage does not, because that whitespace may be a line break.
    whitespace_stops = np.minimum(
        np.r_[spans.starts, len(texts.values)][stops], texts.offsets[text_indices + 1]
    )
    bounds = np.stack(
        [
            spans.starts[starts],
            np.where(is_whole, whitespace_stops, spans.stops[stops - 1]),
        ]
    )
    columns = (
        span_hashes(words.values, starts, stops).view(np.int64),
        *np.int32(bounds - texts.offsets[text_indices]),
        is_whole,
    )
    order = np.argsort(text_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return [Ragged(column[order], offsets).to_lists() for column in columns]


def _explode_units(unit_arrays: DataFrame) -> DataFrame:
    return checkpointed(unit_arrays).selectExpr(
        "row_key", "rank", "inline(arrays_zip(digest, start, stop, whole))"
    )


def _extract_units(
    documents: DataFrame,
    unit: str,
    min_words: int,
    passage_words: int | None,
    rank: str,
) -> DataFrame:
    """Return one row per unit with its ``digest``, byte offsets, ``whole`` flag, and its document's key and rank."""
    if (
        unit not in _MIN_LINE_BREAKS
        or min_words < 1
        or (passage_words is not None and passage_words < 2)
    ):
        raise ValueError(
            "a unit is a line or paragraph of one word or more, and a passage has two words or more"
        )

    def hash_units(texts: Ragged) -> Columns:
        spans = word_spans(texts)
        words = _normalized_word_hashes(texts, spans)
        starts, stops = _line_or_paragraph_bounds(
            texts, spans, _MIN_LINE_BREAKS[unit], min_words
        )
        num_whole_units = len(starts)
        if passage_words is not None:
            starts, stops = map(
                np.concatenate,
                zip((starts, stops), _passage_bounds(words, passage_words)),
            )
        return _build_unit_arrays(texts, spans, words, starts, stops, num_whole_units)

    ranked = project(documents, ["text"], row_key=ROW_KEY, rank=rank)
    return _explode_units(
        map_texts(ranked, ["row_key", "rank"], hash_units, _UNIT_ARRAYS_SCHEMA)
    )


def _merged(spans: DataFrame, group_keys: list[str], **aggregations: str) -> DataFrame:
    """Merge adjacent or overlapping byte ranges within each group, computing ``aggregations`` per merged range."""
    window_prefix = f"PARTITION BY {', '.join(group_keys)} ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = with_columns(
        spans.distinct(), opens=f"start > max(stop) OVER ({window_prefix} 1 PRECEDING)"
    )
    numbered = with_columns(
        flagged, span=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    return aggregate(
        numbered,
        [*group_keys, "span"],
        start="min(start)",
        stop="max(stop)",
        **aggregations,
    ).drop("span")


def _merge_consecutive_units(occurrences: DataFrame) -> DataFrame:
    """Collapse each run of consecutive duplicate units of the same kind into a row with its ``first`` and ``last``.

    A copied page has hundreds of units but only a few runs, and downstream steps need only the runs.
    """
    located = project(
        occurrences,
        ["row_key", "whole", "start", "stop"],
        at="struct(earliest.row_key, earliest.start)",
    )
    boundary_aggs = {
        "first": "min_by(struct(start, at), start)",
        "last": "max_by(struct(start, at), start)",
    }
    return checkpoint_rows(_merged(located, ["row_key", "whole"], **boundary_aggs))


def _find_passage_boundaries(runs: DataFrame) -> DataFrame:
    """Collect ``ends`` per row key: the first and last window of each duplicate run, and their earliest occurrences.

    Each boundary has a ``start`` offset and a ``step`` of -1 or 1 that points away from the run.
    """
    run_boundaries = runs.where("NOT whole").selectExpr(
        "row_key", "stack(2, first, -1, last, 1) AS (own, step)"
    )
    all_boundaries = run_boundaries.selectExpr(
        "inline(array(struct(row_key, own.start), own.at))", "step"
    )
    return checkpoint_rows(
        aggregate(all_boundaries, ["row_key"], ends="collect_set(struct(start, step))")
    )


def _extract_boundary_units(
    documents: DataFrame, boundaries: DataFrame, passage_words: int, rank: str
) -> DataFrame:
    """Like :func:`_extract_units`, for the windows past each boundary. Only documents with a boundary are rehashed."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = Ragged.from_binary(batch["text"])
            boundary_offsets = Ragged.from_lists(batch["starts"])
            spans = word_spans(texts)
            starts = _adjacent_window_starts(
                texts,
                spans,
                boundary_offsets,
                batch["steps"].flatten().to_numpy(),
                passage_words,
            )
            unit_arrays = _build_unit_arrays(
                texts,
                spans,
                _normalized_word_hashes(texts, spans),
                starts,
                starts + passage_words,
                whole=0,
            )
            yield [batch["row_key"], batch["rank"], *unit_arrays]

    joined, result = join_results(
        project(documents, ["doc_id", "text"], rank=rank),
        boundaries,
        "inner",
        "size(ends)",
    )
    boundary_columns = result["ends"]["start"].alias("starts"), result["ends"][
        "step"
    ].alias("steps")
    candidates = joined.select(
        result["row_key"].alias("row_key"),
        "rank",
        *boundary_columns,
        expr(VALID_TEXT_SQL).alias("text"),
    )
    schema = StructType(
        [*candidates.schema[:2], *StructType.fromDDL(_UNIT_ARRAYS_SCHEMA)]
    )
    return _explode_units(map_batches(candidates, hash_windows, schema))


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    """Return the units that are not the ``earliest`` occurrence of their digest. Expects checkpointed input."""
    sort_key = "named_struct('unranked', rank IS NULL, 'rank', rank, 'row_key', row_key, 'start', start)"
    digests = aggregate(
        units, ["digest"], earliest=f"min({sort_key})", occurrences="count(*)"
    )
    earliest = checkpoint_rows(digests.where("occurrences > 1"))
    return join_group_totals(units, earliest, ["digest"], "occurrences").where(
        f"{sort_key} != earliest"
    )


def _filter_duplicated_units(units: DataFrame) -> DataFrame:
    """Drop unique units, which are the majority, before building the wide rows used to rank duplicates."""
    duplicate_digests = checkpoint_rows(
        aggregate(units, ["digest"], occurrences="count(*)").where("occurrences > 1")
    )
    return checkpoint_rows(
        join_group_totals(
            units, duplicate_digests, ["digest"], "occurrences", "left_semi"
        )
    )


def _merge_spans(span_dfs: list[DataFrame]) -> DataFrame:
    """Merge the byte ranges from all passes into a sorted ``removed`` array per row key."""
    spans = _merged(
        union_all(df.select("row_key", "start", "stop") for df in span_dfs), ["row_key"]
    )
    return checkpoint_rows(
        aggregate(
            spans, ["row_key"], removed="array_sort(collect_list(struct(start, stop)))"
        )
    )


def _apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    # The single-element array binds the text's bytes to a lambda variable, so they are not recomputed for each span.
    return transform(array(expr(VALID_TEXT_SQL).cast("binary")), func)[0]


def _byte_substring(data: Column, start: Column, stop: Column) -> Column:
    return data.substr(start + 1, stop - start).cast("string")


def _filter_long_spans(spans: Column, min_words: int) -> Column:
    """Keep the spans that contain at least ``min_words`` words."""
    if min_words <= 1:
        return spans
    pattern = rf"\A(?:\S++\s++){{{min_words - 1}}}+\S"
    return _apply_to_text_bytes(
        lambda data: F.filter(
            spans,
            lambda span: _byte_substring(data, span["start"], span["stop"]).rlike(
                pattern
            ),
        )
    )


def _remove_spans(removed: Column) -> Column:
    def concat_remaining_text(data: Column) -> Column:
        starts = concat(array(lit(0)), removed["stop"])
        stops = concat(removed["start"], array(length(data)))
        return array_join(
            zip_with(
                starts, stops, lambda start, stop: _byte_substring(data, start, stop)
            ),
            "",
        )

    return when(F.size(removed) == 0, col("text")).otherwise(
        _apply_to_text_bytes(concat_remaining_text)
    )


def _build_deduplication(
    documents: DataFrame,
    unit: str,
    min_words: int,
    passage_words: int | None,
    rank: str,
    min_span_words: int,
) -> tuple[DataFrame, Column, Column]:
    """Return the documents joined to their duplicate spans, plus the deduplicated text and removed span columns."""
    with releasing_shuffles(documents.sparkSession):
        runs = _merge_consecutive_units(
            _find_later_occurrences(
                _filter_duplicated_units(
                    _extract_units(documents, unit, min_words, passage_words, rank)
                )
            )
        )
        span_dfs = [runs]
        if passage_words is not None:
            span_dfs.append(
                _find_later_occurrences(
                    _extract_boundary_units(
                        documents, _find_passage_boundaries(runs), passage_words, rank
                    )
                )
            )
        joined, result = join_results(
            documents, _merge_spans(span_dfs), "left", entries="size(removed)"
        )
    spans = when(result.isNull(), array()).otherwise(
        _filter_long_spans(result["removed"], min_span_words)
    )
    removed_col = unique_column_name(joined, "removed_spans")
    return (
        joined.withColumn(removed_col, spans),
        _remove_spans(col(removed_col)),
        col(removed_col),
    )


def find_repeated_text(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    rank: str = "doc_id",
    min_span_words: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed`` spans and ``removed_bytes``.

    A span has ``start`` and ``stop`` (exclusive) UTF-8 byte offsets into the original text. Matching ignores case,
    whitespace and Unicode normalization form. ``unit`` is "line" or "paragraph", and ``passage_words=None``
    matches only these whole units. Adjacent or overlapping duplicates are merged into one span, and spans shorter
    than ``min_span_words`` words are kept: use ``LONG_REPEAT_WORDS`` to preserve texts that share only a footer.

    The retained occurrence is the first one in the document with the lowest ``rank``, a SQL expression over the
    input columns. Null ranks sort last, and ties are broken by id and then by text hash. Duplicate rows count as
    one document and all get the same result. Null and empty texts are unchanged. A very long text is hashed without
    being split, which takes about 35 times its size in memory.
    """
    joined, text, removed = _build_deduplication(
        documents, unit, min_words, passage_words, rank, min_span_words
    )
    deduplicated = joined.select("doc_id", text.alias("text"), removed.alias("removed"))
    return with_columns(
        deduplicated,
        removed_bytes="aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)",
    )


def drop_repeated_text(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    rank: str = "doc_id",
    min_span_words: int = 1,
) -> DataFrame:
    """Deduplicate texts as in :func:`find_repeated_text`, and drop documents that lose all their words as a result."""
    joined, text, removed = _build_deduplication(
        documents, unit, min_words, passage_words, rank, min_span_words
    )
    unchanged_col = unique_column_name(joined, "untouched")
    deduplicated = joined.withColumns(
        {"text": text, unchanged_col: F.size(removed) == 0}
    )
    return project(
        deduplicated.where(col(unchanged_col) | col("text").rlike(r"\S")),
        documents.columns,
    )
