"""Row keys for a corpus, and helpers that join results back to documents while avoiding text shuffles."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct

from riskloom.operators.frames import aggregate, project
from riskloom.operators.joins import hot_keys_from_counts, lookup_join
from riskloom.storage.workspace import checkpoint_rows

VALID_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"

# The hash only disambiguates rows with duplicate or null ids. Unlike a row number, it is stable across scans.
ROW_KEY = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'variant', xxhash64(text))"
# Sort key that orders rows by id, nulls last.
ID_ORDER = "named_struct('unnamed', row_key.doc_id IS NULL, 'row_key', row_key)"

MAX_BROADCAST_ENTRIES = 1_000_000

# Bloom filter size in 64-bit words. The false positive rate is about 1% at 4 keys per word, and 50% at 32.
FILTER_WORDS = 1_000_000
MAX_KEYS_PER_WORD = 32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select each document's ``row_key`` and ``text``."""
    return project(documents, ["text"], row_key=ROW_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_group_totals(
    df: DataFrame, totals: DataFrame, on: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their checkpointed group totals, spreading hot keys (those with a large ``size``) across tasks."""
    return lookup_join(df, totals, on, how, hot_keys_from_counts(totals, on, size))


def _bloom_filter_slot(row_key: str) -> str:
    """Return SQL for a key's Bloom filter ``word`` index and the mask of three ``bits`` it sets in that word."""
    hash_sql = f"xxhash64({row_key})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return f"named_struct('word', pmod({hash_sql}, {FILTER_WORDS}), 'bits', {mask_sql})"


def bloom_filter_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``row_key`` is in ``keys``, plus some false positives, without shuffling documents.

    Only a Bloom filter is broadcast, which has at most ``FILTER_WORDS`` rows regardless of the number of keys.
    """
    probe_col = unique_column_name(documents, "own_cell")
    filter_col = unique_column_name(documents, "known_cell")
    key_slots = project(keys, [], cell=_bloom_filter_slot("row_key")).select("cell.*")
    bloom_filter = aggregate(key_slots, ["word"], bits="bit_or(bits)").select(
        struct("*").alias(filter_col)
    )
    might_contain = expr(
        f"{probe_col}.word = {filter_col}.word AND ({probe_col}.bits & {filter_col}.bits) = {probe_col}.bits"
    )
    with_slots = documents.withColumn(probe_col, expr(_bloom_filter_slot(ROW_KEY)))
    return with_slots.join(broadcast(bloom_filter), might_contain, "left_semi").drop(
        probe_col
    )


def join_results(
    documents: DataFrame, results: DataFrame, how: str, entries: str = "1"
) -> tuple[DataFrame, Column]:
    """Join documents to checkpointed results, and return the joined DataFrame and the result struct column.

    ``results`` must have at most one row per ``row_key``. ``entries`` is SQL for the number of fixed-size entries
    in each row. Results with at most ``MAX_BROADCAST_ENTRIES`` entries in total are broadcast, which avoids
    shuffling the texts; otherwise the texts are shuffled once. Inner and semi joins prefilter with
    :func:`bloom_filter_documents` before that shuffle, unless there are too many keys for the filter.
    """
    result_col = unique_column_name(documents, "result")
    result_structs = results.select(struct("*").alias(result_col))
    key_count, entry_count = results.selectExpr(
        "count(*)", f"coalesce(sum({entries}), 0)"
    ).first()
    if entry_count <= MAX_BROADCAST_ENTRIES:
        result_structs = broadcast(result_structs)
    elif (
        how in ("inner", "left_semi") and key_count <= MAX_KEYS_PER_WORD * FILTER_WORDS
    ):
        documents = bloom_filter_documents(documents, results)
    return documents.join(
        result_structs, expr(f"{ROW_KEY} = {result_col}.row_key"), how
    ), col(result_col)


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``row_key`` is in the checkpointed ``keys``."""
    return join_results(documents, keys.select("row_key"), "left_semi")[0]


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``row_key`` is not in the checkpointed ``keys``."""
    return join_results(documents, keys.select("row_key"), "left_anti")[0]


def keep_group_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate documents to one row per group.

    ``members`` maps each grouped ``row_key`` to its row count (``repeats``) and its group's representative (``keeper``).
    """
    flagged = project(members, ["row_key", "repeats"], stays="row_key = keeper")
    duplicate_keys = checkpoint_rows(flagged.where("NOT stays OR repeats > 1"))
    unique_documents = anti_join_keys(documents, duplicate_keys)
    repeated_keys = duplicate_keys.where("stays")
    if repeated_keys.isEmpty():
        return unique_documents
    key_col = unique_column_name(documents, "row_key")
    return unique_documents.union(
        semi_join_keys(documents, repeated_keys)
        .withColumn(key_col, expr(ROW_KEY))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
