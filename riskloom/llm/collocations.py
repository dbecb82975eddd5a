"""Collocation mining with the stripes pattern: find phrases whose words occur together far more often than apart.

Each task aggregates its texts into :mod:`riskloom.llm.stripes`, and a single exchange sums the stripes elementwise.
The merged stripes contain everything needed for scoring: a stripe's entries are the candidates, its total is the
count of a subphrase, and its largest entry determines whether the prefix is subsumed by a longer phrase.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.llm.corpus import VALID_TEXT_SQL
from riskloom.llm.parcels import PARCEL_SCHEMA, Exchange, bucket_counts_per_level
from riskloom.llm.ragged import Ragged
from riskloom.llm.stripes import Stripes
from riskloom.llm.tasks import Columns, map_batches, slice_batches
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import find_hot_keys, lookup_join
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.workspace import checkpoint_rows

MAX_WORDS = 4
MIN_COUNT = 30
SUBSUMING_SHARE = 0.8
PHRASES_PER_LANGUAGE = 2_000
UNKNOWN_LANGUAGE = "und"

# Bytes of input text per reduce-side bucket, and per slice that is pre-aggregated before the shuffle.
BUCKET_TEXT_BYTES = 6 << 20
SLICE_TEXT_BYTES = 4 << 20
FAN_OUT = 256

# A prefix is a heavy hitter if it occurs at least once per this many bytes of a bucket's text (about one word in ten).
HEAVY_PREFIX_BYTES = 64
PROBE_FRACTION = 1 / 256
MAX_HEAVY_PREFIXES = 1 << 20

STRIPE_SCHEMA = (
    "lang string, prefix string, prefix_words int, total long, next map<string, long>"
)


def _count_phrases(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[Stripes]:
    for batch in slice_batches(batches, SLICE_TEXT_BYTES):
        yield Stripes.of_texts(*map(Ragged.from_binary, batch.columns), max_words)


def _find_heavy_prefixes(
    texts: DataFrame, max_words: int, min_count: float
) -> np.ndarray:
    """Return sorted hashes of heavy prefixes, estimated from a sample. They affect partitioning, never the counts."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for stripes in _count_phrases(batches, max_words - 1):
            for level, hashes in zip(stripes.levels, stripes.phrase_hashes()):
                yield [hashes.view(np.int64), level.counts]

    counts = map_batches(
        texts.sample(PROBE_FRACTION, seed=0), count_prefixes, "prefix long, seen long"
    )
    heavy = aggregate(counts, ["prefix"], seen="sum(seen)").where(
        f"seen >= {max(min_count * PROBE_FRACTION, 2)}"
    )
    top_prefixes = heavy.orderBy(desc("seen"), "prefix").limit(MAX_HEAVY_PREFIXES)
    return np.sort(top_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def build_phrase_stripes(
    documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build phrase count stripes over all texts, dropping entries with fewer than ``min_count`` occurrences.

    Each row has ``lang``, ``prefix`` (words joined by spaces), ``prefix_words``, the prefix's ``total`` count, and
    ``next``, a map from each following word to the count of the extended phrase. The empty prefix holds unigram
    counts. Its stripe and those of heavy prefixes are split across several rows, all but one with a total of 0.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases need two words or more, and a count of at least 1")
    spark = documents.sparkSession
    texts = project(
        documents,
        [],
        lang=f"coalesce(make_valid_utf8(lang), '{UNKNOWN_LANGUAGE}')",
        text=VALID_TEXT_SQL,
    )
    text_bytes = documents.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), FAN_OUT)
    num_buckets = max(num_tasks, -(-text_bytes // BUCKET_TEXT_BYTES))
    heavy_prefixes = spark.sparkContext.broadcast(
        _find_heavy_prefixes(
            texts, max_words, text_bytes / num_buckets / HEAVY_PREFIX_BYTES
        )
    )
    levels = bucket_counts_per_level(num_buckets, FAN_OUT)
    exchange = Exchange(
        levels,
        lambda stripes, parts: stripes.parcels(parts, heavy_prefixes.value),
        Stripes.merged,
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(exchange.send, _count_phrases(batches, max_words))

    partial_counts = map_batches(texts, count_phrases, PARCEL_SCHEMA)
    return exchange.deliver(
        partial_counts, lambda stripes: stripes.frequent(min_count), STRIPE_SCHEMA
    )


def _drop_subsumed_phrases(stripes: DataFrame, subsuming_share: Fraction) -> DataFrame:
    """Return ``phrase``, ``words`` and count ``a``, dropping phrases with an extension at ``subsuming_share`` of ``a``.

    A phrase is at least as frequent as any phrase containing it, so only one-word extensions need to be checked.
    """
    entries = stripes.where("prefix_words > 0").selectExpr(
        "lang", "prefix", "prefix_words", "explode(next)"
    )
    phrase_sql = "struct(concat(prefix, ' ', key) AS phrase, prefix_words + 1 AS words, value AS a, 0L AS longer)"
    suffix_sql = "struct(substring_index(concat(prefix, ' ', key), ' ', -prefix_words), prefix_words, 0L, value)"
    struct_type = "struct<phrase: string, words: int, a: bigint, longer: bigint>"
    extended_left = entries.selectExpr(
        "lang", f"inline(array({phrase_sql}, CAST({suffix_sql} AS {struct_type})))"
    )
    extended_right = project(
        stripes,
        ["lang"],
        phrase="prefix",
        words="prefix_words",
        a="0L",
        longer="array_max(map_values(next))",
    ).where("longer > 0")
    counts = extended_left.unionByName(extended_right).where("words > 1")
    phrases = aggregate(
        counts, ["lang", "phrase", "words"], a="max(a)", longer="max(longer)"
    )
    return phrases.where(
        f"{subsuming_share.denominator}BD * longer < {subsuming_share.numerator}BD * a"
    ).drop("longer")


def _score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each phrase's minimum Dice ``score`` over all splits, and the counts ``l`` and ``r`` of that split's parts."""
    splits = with_columns(phrases, cut="explode(sequence(1, words - 1))")
    joined = splits = with_columns(
        splits,
        l_part="substring_index(phrase, ' ', cut)",
        r_part="substring_index(phrase, ' ', cut - words)",
    )
    for side in "lr":
        join_keys = ["lang", f"{side}_part"]
        part_counts = project(
            totals, ["lang"], **{f"{side}_part": "prefix", side: "total"}
        )
        joined = lookup_join(
            joined, part_counts, join_keys, "inner", find_hot_keys(splits, join_keys)
        )
    min_split_sql = "min(struct(2000000BD * a DIV (CAST(l AS DECIMAL(20)) + r) AS score, cut, l, r))"
    return aggregate(joined, ["lang", "phrase", "a"], weakest=min_split_sql).select(
        "lang", "phrase", "a", "weakest.*"
    )


def rank_collocations(
    stripes: DataFrame,
    top: int = PHRASES_PER_LANGUAGE,
    subsuming_share: float = SUBSUMING_SHARE,
) -> DataFrame:
    """Compute the result of :func:`mine_collocations` from the materialised output of :func:`build_phrase_stripes`."""
    totals = stripes.where("total > 0")
    phrases = checkpoint_rows(
        _drop_subsumed_phrases(
            stripes, Fraction(subsuming_share).limit_denominator(10_000)
        )
    )
    scored = with_columns(
        _score_phrases(phrases, totals), by_score="-score", by_count="-a"
    )
    ranked = with_running_totals(
        scored, ["lang"], ["by_score", "by_count", "phrase"], phrases="1"
    )
    top_phrases = with_columns(ranked, rank="phrases_before + 1").where(
        f"rank <= {top}"
    )
    word_counts = project(totals.where("prefix_words = 0"), ["lang"], n="total")
    return top_phrases.join(word_counts, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    documents: DataFrame,
    top: int = PHRASES_PER_LANGUAGE,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsuming_share: float = SUBSUMING_SHARE,
) -> DataFrame:
    """Return the ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lowercased (A to Z only), split into clauses at ``.,;:!?`` and line breaks, and then into words at
    spaces and tabs. A candidate has two to ``max_words`` words within one clause and occurs ``a >= min_count`` times
    among its language's ``n`` words, including overlaps. A split into parts that occur ``l`` and ``r`` times scores
    the Dice coefficient 2a / (l + r) in integer millionths; the lowest-scoring split is used, the first on ties. A
    candidate is dropped if a longer one contains it and has at least ``subsuming_share`` of its count. Ranking ties
    are broken by descending ``a``, then by phrase in ascending byte order.

    A null ``lang`` becomes ``und``, null text has no words, duplicate rows are all counted, and ``doc_id`` is not
    required. A very long text is processed whole, which takes about twenty times its size in memory.
    """
    return rank_collocations(
        checkpoint_rows(build_phrase_stripes(documents, max_words, min_count)),
        top,
        subsuming_share,
    )
