"""Memory-safe joins for large tables and skewed join keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from riskloom.functions.literals import quoted
from riskloom.operators.frames import with_columns, project

HOT_KEY_MIN_ROWS = 20_000
PROBE_FRACTION = 0.005
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 1_024
MAX_BROADCAST_KEYS = 2_000_000
MAX_LISTED_KEYS = 1_000
# A filter is reused across many tables, and every query on each of them broadcasts its own copy of the keys.
MAX_FILTER_KEYS = 100_000

# Hot key hash for a null key: Spark's hash returns its seed when all inputs are null.
NULL_KEY_HASH = 42

RowFilter = Callable[[DataFrame], DataFrame]


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that grow with the input, so that neither is broadcast.

    Spark automatically broadcasts a side it estimates to be small. The estimate uses compressed size and the fraction
    of columns selected, counting an array as one value, so hundreds of megabytes can be mistaken for a few.
    """
    return left.join(right.hint("merge"), on, how)


def _key_hash_expr(rows: DataFrame, on: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quoted(name)} AS {dtypes[name]})' for name in on)})"


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys with roughly ``HOT_KEY_MIN_ROWS`` rows or more.

    Counts are estimated from a sample of the key columns only. A key left off the list accounts for at
    most about 0.1% of the rows. The list only affects partitioning, never the join result.
    """
    sample_df = project(rows, [], key=_key_hash_expr(rows, on)).sample(
        PROBE_FRACTION, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .where(f"count >= {HOT_KEY_MIN_ROWS * PROBE_FRACTION}")
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def hot_keys_from_counts(
    counts_df: DataFrame, on: Sequence[str], size: str
) -> list[int]:
    """Return hot key hashes like :func:`find_hot_keys`, using the per-key row counts in the ``size`` column."""
    hot_keys_df = (
        counts_df.where(col(size) >= HOT_KEY_MIN_ROWS)
        .orderBy(desc(size))
        .limit(MAX_HOT_KEYS)
    )
    return [
        row.key
        for row in project(hot_keys_df, [], key=_key_hash_expr(counts_df, on)).collect()
    ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, salting hot keys to avoid skew.

    Rows with a hot key are spread across salt buckets, and only that key's lookup row is replicated
    to each bucket. Adaptive query execution cannot handle the skew when ``lookup_df`` comes directly from an
    aggregation, as it usually does here. Pass ``hot_keys`` when they are cheaper to compute
    upstream of ``rows``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    hot_keys = find_hot_keys(rows, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)

    num_buckets = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALT_BUCKETS,
    )
    is_hot = (
        f"{_key_hash_expr(rows, on)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    )
    # Salting by partition ID spreads even identical rows, and is stable across task retries.
    salted_df = with_columns(
        rows, _salt=f"IF({is_hot}, spark_partition_id() % {num_buckets}, 0)"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_buckets - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _filter_join(rows: DataFrame, keys: DataFrame, size: int, how: str) -> DataFrame:
    if size <= MAX_BROADCAST_KEYS:
        return rows.join(keys.hint("broadcast"), keys.columns, how).select(
            *map(quoted, rows.columns)
        )
    return lookup_join(rows, keys, keys.columns, how).select(*map(quoted, rows.columns))


def with_ids(rows: DataFrame, column: str, ids: Iterable[int]) -> DataFrame:
    """Filter to a small set of IDs. The predicate is pushed down, so the scan skips non-matching buckets and pages."""
    id_literals = ", ".join(f"{key:d}L" for key in sorted(ids))
    return rows.where(
        f"{quoted(column)} IN ({id_literals})" if id_literals else "false"
    )


def restrict(rows: DataFrame, keys: DataFrame, size: int | None = None) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, which must be distinct and short. ``size`` is the key count, if known.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, which avoids shuffling ``rows``.
    """
    return _filter_join(rows, keys, keys.count() if size is None else size, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, size: int | None = None) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`restrict`."""
    return _filter_join(rows, keys, keys.count() if size is None else size, "left_anti")


def build_id_filter(ids: DataFrame) -> RowFilter:
    """Build the cheapest filter for ``ids``, a single column of distinct IDs that must be cheap to recompute.

    Uses a pushed-down predicate for up to ``MAX_LISTED_KEYS`` IDs, a broadcast join (:func:`restrict`) for up to
    ``MAX_FILTER_KEYS``, and a shuffle join as in :func:`sort_merge_join` beyond that.
    """
    [column] = ids.columns
    collected_ids = [key for [key] in ids.dropna().limit(MAX_LISTED_KEYS + 1).collect()]
    if len(collected_ids) <= MAX_LISTED_KEYS:
        return partial(with_ids, column=column, ids=collected_ids)
    if (num_ids := ids.count()) <= MAX_FILTER_KEYS:
        return partial(restrict, keys=ids, size=num_ids)
    return lambda rows: project(
        lookup_join(rows, ids.hint("merge"), [column], "left_semi"), rows.columns
    )
