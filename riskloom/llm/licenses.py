"""License text detection by n-gram diagonal voting.

The rolling hash of each word trigram is joined to the template positions with the same hash. Each hit votes
for the diagonal ``document position - template position``, so a verbatim copy puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals
are merged into a band, and a band with enough votes is verified by aligning it with the template.

Words are encoded as ids in the template vocabulary, which makes the hash collision-free. The matched words
can therefore be reconstructed from the hits, so verification does not reread the text: texts are scanned once,
and only hits are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.llm.license_templates import STANDARD_TEMPLATES, Template
from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.tasks import Columns, map_last_column, map_texts
from riskloom.llm.words import lower_ascii, find_byte_runs, window_hashes
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.storage.workspace import checkpoint_rows

NGRAM_WORDS = 3
# Maximum gap between consecutive diagonals in a band. Verbatim templates allow no gap, and short ones a smaller gap.
MAX_DRIFT = 8
# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000


def _words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on ASCII punctuation and whitespace, returning the lowercased words and each text's offsets into them."""
    data = lower_ascii(texts).values
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    spans = find_byte_runs(texts, is_word_byte)
    return (
        Ragged(
            data[is_word_byte], lengths_to_offsets(spans.stops - spans.starts)
        ).to_binary(),
        spans.offsets,
    )


class _TemplateIndex:
    """Templates encoded as word ids. Out-of-vocabulary words map to id 0."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        texts = Ragged.from_binary(
            pa.array([template.text for template in templates], pa.string())
        )
        self._vocabulary = pa.concat_arrays(
            [pa.array([b""]), _words(texts)[0].unique()]
        )
        self._words = self.numbered(texts)
        if (
            not templates
            or self._words.lengths.min() < NGRAM_WORDS
            or len(self._words.values) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need {NGRAM_WORDS} words each, and at most {MAX_TEMPLATE_WORDS} in all"
            )

    def numbered(self, texts: Ragged) -> Ragged:
        """Encode each text as a sequence of word ids."""
        words, offsets = _words(texts)
        return Ragged(
            pc.index_in(words, self._vocabulary)
            .fill_null(0)
            .to_numpy()
            .astype(np.uint64),
            offsets,
        )

    def grams(self, word_ids: Ragged) -> Ragged:
        """Compute each text's n-gram rolling hashes, using word ids as digits and the vocabulary size as the base."""
        hashes = window_hashes(word_ids, NGRAM_WORDS, np.uint64(len(self._vocabulary)))
        return Ragged(hashes.values.view(np.int64), hashes.offsets)

    def positions(self) -> Iterator[tuple[int, int, int]]:
        """Yield the hash, template id and position of every template n-gram."""
        for template_id, ngrams in enumerate(
            self.grams(self._words).to_lists().to_pylist()
        ):
            yield from (
                (ngram, template_id, position) for position, ngram in enumerate(ngrams)
            )

    def demands(self) -> Iterator[tuple[int, str, int, float, int]]:
        """Yield each template's id, label, word count, minimum score and maximum drift."""
        for template_id, (template, word_count) in enumerate(
            zip(self._templates, self._words.lengths.tolist())
        ):
            max_drift = (
                0 if template.min_score >= 1 else min(MAX_DRIFT, word_count // 4)
            )
            yield template_id, template.label, word_count, float(
                template.min_score
            ), max_drift

    def aligned_words(self, hits: list[dict]) -> int:
        """Compute the bit-parallel longest common subsequence length of a template and the words a band's hits cover."""
        start, stop = self._words.offsets[hits[0]["template"] :][:2]
        template_words = self._words.values[start:stop].tolist()
        position_masks = dict.fromkeys(template_words, 0)
        for position, word in enumerate(template_words):
            position_masks[word] |= 1 << position
        covered_words = {
            hit["word"] + k: template_words[hit["position"] + k]
            for hit in hits
            for k in range(NGRAM_WORDS)
        }
        unmatched_mask = full_mask = (1 << len(template_words)) - 1
        for _, word in sorted(covered_words.items()):
            match_mask = unmatched_mask & position_masks[word]
            unmatched_mask = (
                unmatched_mask + match_mask | unmatched_mask - match_mask
            ) & full_mask
        return len(template_words) - unmatched_mask.bit_count()


def _find_hits(documents: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return all n-gram hits, always keeping a row at word 0 so that documents without hits are retained."""

    def compute_rolling_hashes(texts: Ragged) -> Columns:
        word_ids = index.numbered(texts)
        return [word_ids.lengths, index.grams(word_ids).to_lists()]

    hashed = map_texts(
        documents, ["doc_id"], compute_rolling_hashes, "n_words long, grams array<long>"
    )
    with_row_ids = with_columns(hashed, row="monotonically_increasing_id()")
    ngrams = with_row_ids.selectExpr(
        "row", "doc_id", "n_words", "posexplode_outer(grams) AS (word, gram)"
    )
    template_ngrams = documents.sparkSession.createDataFrame(
        list(index.positions()), "gram long, template int, position int"
    )
    joined = with_columns(
        ngrams.join(broadcast(template_ngrams), "gram", "left"),
        word="coalesce(word, 0L)",
    )
    return checkpoint_rows(
        joined.where("template IS NOT NULL OR word = 0").drop("gram")
    )


def _verify_spans(hits: DataFrame, index: _TemplateIndex) -> DataFrame:
    match_criteria = hits.sparkSession.createDataFrame(
        list(index.demands()),
        "template int, label string, size int, min_score double, drift int",
    )
    diagonals = aggregate(
        with_columns(hits.where("template IS NOT NULL"), diagonal="word - position"),
        ["row", "template", "diagonal"],
        hits="collect_list(struct(template, word, position))",
    ).join(broadcast(match_criteria), "template")

    window_sql = "OVER (PARTITION BY row, template ORDER BY diagonal)"
    with_band_starts = with_columns(
        diagonals, opens=f"diagonal - lag(diagonal) {window_sql} > drift"
    )
    bands = aggregate(
        with_columns(with_band_starts, band=f"count_if(opens) {window_sql}"),
        ["row", "template", "label", "size", "min_score", "band"],
        hits="flatten(collect_list(hits))",
    )
    # Each hit covers at most NGRAM_WORDS words, and a verbatim match must hit every n-gram in the template.
    candidate_bands = bands.where(
        f"size(hits) >= IF(min_score < 1, min_score * size / {NGRAM_WORDS}, size - {NGRAM_WORDS - 1})"
    )
    spans = project(
        candidate_bands,
        ["row", "template", "label", "size", "min_score"],
        first_word="array_min(hits.word)",
        stop_word=f"array_max(hits.word) + {NGRAM_WORDS}",
        hits="hits",
    )

    def count_aligned_words(hits_per_band: pa.Array) -> Columns:
        return [
            np.int64(
                [
                    index.aligned_words(band_hits)
                    for band_hits in hits_per_band.to_pylist()
                ]
            )
        ]

    return with_columns(
        map_last_column(spans, count_aligned_words, "aligned long"),
        score="aligned / size",
    ).where("score >= min_score")


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, ignoring punctuation and ASCII case.

    A match has ``first_word`` and ``stop_word`` (zero-based, end-exclusive), ``template`` (an index into
    ``templates``), ``label`` and ``score`` (the fraction of template words found in order). Matches are sorted by
    position and may overlap. A null or empty text has no words and no matches. Each row is scanned
    independently, regardless of its id. A very long text takes about eight times its size in memory.
    """
    index = _TemplateIndex(templates)
    hits = _find_hits(documents, index)
    sorted_matches_sql = "array_sort(collect_list(struct(first_word, stop_word, template, label, score)))"
    matches = aggregate(_verify_spans(hits, index), ["row"], matches=sorted_matches_sql)
    document_rows = hits.where("word = 0").select("row", "doc_id", "n_words").distinct()
    return project(
        document_rows.join(matches, "row", "left"),
        ["doc_id", "n_words"],
        matches="coalesce(matches, array())",
    )
