"""Reference DuckDB queries for the corpus jobs expressible in plain SQL. Tests compare the Spark output with these."""

from riskloom.llm.collocations import MIN_COUNT, PHRASES_PER_LANGUAGE
from riskloom.llm.corpus import ascii_lower
from riskloom.llm.queries import NUM_SHARDS

_LOWER_TEXT = ascii_lower("coalesce(text, '')")

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (PARTITION BY normal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(normal) AS text_sha256
    FROM (SELECT doc_id, {_LOWER_TEXT} AS normal FROM documents)
    WINDOW copies AS (PARTITION BY normal)
"""

# Omits the constant columns and the checksum, which DuckDB does not support.
SHARD_ASSIGNMENT = f"""
    SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY byte_offset) - 1 AS slot, byte_offset
    FROM (
        SELECT *, ((2 * byte_offset + size) * {NUM_SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
        FROM (
            SELECT *, (sum(size) OVER (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING) - size)::BIGINT
                      AS byte_offset
            FROM (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents)
        )
    )
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE worded AS MATERIALIZED (
        SELECT row_number() OVER () AS node, doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT node, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ), shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY node) AS size FROM (
            SELECT DISTINCT node, concat_ws(' ', {", ".join(f"lead(word, {k}) OVER own" for k in range(5))}) AS shingle
            FROM placed WINDOW own AS (PARTITION BY node ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
        )
    ), links AS MATERIALIZED (
        SELECT one.node, other.node AS partner FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY one.node, other.node, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ), reached AS (
        SELECT node, node AS source, doc_id AS source_id FROM worded
        UNION SELECT partner, source, source_id FROM reached JOIN links USING (node)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(source_id) AS component_id, count(*) AS component_size
    FROM worded JOIN reached USING (node) LEFT JOIN (SELECT DISTINCT node, size FROM shingles) USING (node)
    GROUP BY node, doc_id, size
"""

TOP_COLLOCATIONS = rf"""
    WITH pieces AS MATERIALIZED (
        SELECT row_number() OVER () AS piece, lang, regexp_extract_all(text, '[^\x20\x09]+') AS words FROM (
            SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) text
            FROM documents
        )
    ), windows AS (
        SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) ahead
        FROM (SELECT piece, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
    ), counts AS MATERIALIZED (
        SELECT lang, ahead[:size] AS words, count(*) AS a
        FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM windows)
        GROUP BY ALL HAVING a >= {MIN_COUNT}
    ), subsumed AS (
        SELECT inside.lang, inside.words
        FROM (SELECT *, unnest(range(first, len(words) + 1)) AS last
              FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM counts)) longer
        JOIN counts inside ON inside.lang = longer.lang AND inside.words = longer.words[first:last]
        WHERE len(inside.words) < len(longer.words) AND 100 * longer.a >= 80 * inside.a
    ), scored AS (
        SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, cut.a, one.a AS l, other.a AS r,
               (2000000::HUGEINT * cut.a // (l + r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN subsumed USING (lang, words)) cut
        JOIN counts one ON one.lang = cut.lang AND one.words = cut.words[:k]
        JOIN counts other ON other.lang = cut.lang AND other.words = cut.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.words ORDER BY score, k) = 1
    )
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
    FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY rank <= {PHRASES_PER_LANGUAGE}
"""
