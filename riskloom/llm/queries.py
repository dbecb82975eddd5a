"""Entry points that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import bpe_encode_and_decode
from riskloom.llm.collocations import mine_collocations
from riskloom.llm.corpus import VALID_TEXT_SQL, ascii_lower, read_documents
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard_join import find_similar_components
from riskloom.llm.license_templates import BASE_PHRASES, STANDARD_TEMPLATES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.multi_index import find_nearest_neighbours
from riskloom.llm.packing import chunk_documents, pack_pieces
from riskloom.llm.quality import score_quality
from riskloom.llm.sharding import TEXT_SIZE, assign_shards
from riskloom.llm.substring_dedup import LONG_REPEAT_WORDS, find_repeated_text
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.vocabulary import resolve_tokenizer_path
from riskloom.operators.frames import with_columns, project
from riskloom.storage.workspace import resolve_output_dir

BPE_RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
STREAM_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
NUM_SHARDS = 16
TOKEN_LIMIT = 512
QUERY_STRIDE = 20


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 40 or more words that duplicate earlier text, and report their positions per document."""
    return find_repeated_text(
        read_documents(spark, data_dir), min_span_words=LONG_REPEAT_WORDS
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return SHA-256 digests of its token ids and decoded bytes."""
    decoded_df = bpe_encode_and_decode(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BPE_RANK_FILE, tokenizer_dir),
    )
    digest_exprs = {
        "ids_sha256": "sha2(ids, 256)",
        "decoded_sha256": "sha2(decoded, 256)",
    }
    return project(decoded_df, ["doc_id"], n_tokens="length(ids) DIV 4", **digest_exprs)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, with a digest of its normalised text."""
    documents = with_columns(
        read_documents(spark, data_dir),
        text_sha256=f"sha2({ascii_lower(VALID_TEXT_SQL)}, 256)",
    )
    return find_exact_duplicates(documents, carry=["text_sha256"])


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's offset and checksum."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), tokens_dir, tokenizer_path, STREAM_END_ID
    )
    tokens_df = read_token_files(spark, tokens_dir, packed=True)
    return project(
        tokens_df,
        ["doc_id", "start"],
        n_tokens="length(ids) DIV 4",
        ids_crc32="crc32(ids)",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards with contiguous id ranges and roughly equal byte sizes."""
    checksum_expr = "crc32(CAST(coalesce(text, '') AS BINARY))"
    sizes_df = project(
        read_documents(spark, data_dir),
        ["doc_id"],
        size=TEXT_SIZE,
        text_crc32=checksum_expr,
    )
    sharded_df = with_columns(
        assign_shards(sizes_df, NUM_SHARDS, size="size"),
        law="'bytes'",
        grown_shard="CAST(NULL AS INT)",
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "byte_offset",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_similar_components(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk the documents and return each chunk's checksum and position in a packed training sequence."""
    chunks_df = chunk_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    return pack_pieces(
        project(
            chunks_df, ["doc_id", "piece", "start", "length"], ids_crc32="crc32(ids)"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its probability of being high quality, and whether it is kept."""
    scored_df = score_quality(read_documents(spark, data_dir))
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return scored_df.select(*base_columns, "kept", "quality")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return with_columns(counts_df, over_limit=f"n_tokens > {TOKEN_LIMIT}")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score, and first and last base phrase positions."""
    base_template_ids = ", ".join(
        str(STANDARD_TEMPLATES.index(phrase)) for phrase in BASE_PHRASES
    )
    matches_df = scan_licenses(read_documents(spark, data_dir))
    return project(
        with_columns(
            matches_df,
            base=f"filter(matches, found -> found.template IN ({base_template_ids}))",
        ),
        ["doc_id", "n_words"],
        n_base="CAST(size(base) AS BIGINT)",
        first_word="array_min(base.first_word)",
        last_word="array_max(base.first_word)",
        base_labels="array_join(array_sort(array_distinct(base.label)), ',')",
        labels="array_join(array_sort(array_distinct(matches.label)), ',')",
        score="coalesce(array_max(matches.score), 0D)",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id in ``embeddings``, excluding self-matches."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings, embeddings.where(f"vec_id % {QUERY_STRIDE} = 0")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated collocations for each language."""
    return mine_collocations(read_documents(spark, data_dir))
