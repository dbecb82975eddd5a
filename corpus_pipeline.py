"""Prepare training sequences from raw documents: filter, deduplicate (exact, near, substring), tokenise and pack.

Each stage reads the previous stage's output. All but the last preserve their input columns, and all accept
nulls in any column, duplicate rows and empty tables, as documented by their operators in :mod:`riskloom.llm`.
Every stage loads long texts in full, so a Python worker needs about 35 times the longest text's size in memory.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.packing import chunk_documents, pack_pieces
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import PACKING_END_ID, WORD_TOKENIZER
from riskloom.llm.substring_dedup import LONG_REPEAT_WORDS, drop_repeated_text
from riskloom.llm.vocabulary import resolve_tokenizer_path
from riskloom.operators.frames import with_columns
from riskloom.session import build_session
from riskloom.storage.sinks import derive_table
from riskloom.storage.workspace import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including all null, empty and very short texts."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and rows, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 40 or more words that duplicate earlier text, and drop documents left empty as a result.

    Null and empty texts pass through unchanged. ``n_chars`` is recomputed if the column exists.
    """
    deduped_df = drop_repeated_text(docs, min_span_words=LONG_REPEAT_WORDS)
    dtype = dict(deduped_df.dtypes).get("n_chars")
    return (
        deduped_df
        if dtype is None
        else with_columns(
            deduped_df,
            n_chars=f"IF(text IS NULL, n_chars, CAST(length(text) AS {dtype}))",
        )
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. A null text yields only the end token."""
    return pack_pieces(
        chunk_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as a Parquet table named after the stage and read back as the next stage's input.
    A rerun with the same directories resumes after the last stage that completed on the same input files.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    source_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        derive_table(
            spark,
            source_path,
            f"{target_dir}/{name}",
            partial(stage, spark, sf_dir=sf_dir),
        )
        source_path = f"{target_dir}/{name}"
    return spark.read.parquet(source_path)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="folder to write each stage's table to"
    )
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.input, given.output)
