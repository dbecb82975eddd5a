"""Dense-rank encoding for columns of mixed types and any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.literals import text
from riskloom.operators.cleaning import null_if_missing_exprs
from riskloom.operators.frames import aggregate, with_columns, project, stack
from riskloom.operators.joins import find_hot_keys, lookup_join
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.workspace import checkpoint_rows

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_ENTRY_BYTES = 48

# Each value goes in the typed column (slot) that preserves its sort order. The other slots hold these defaults.
_SLOT_DEFAULTS = {"_whole": "0L", "_real": "0D", "_text": "''"}


def _slot_for_type(dtype: str, expr: str) -> tuple[str, str]:
    if dtype in ("boolean", "tinyint", "smallint", "int", "bigint"):
        return "_whole", f"bigint({expr})"
    if dtype == "timestamp":
        return "_whole", f"unix_micros({expr})"
    if dtype == "date":
        return "_whole", f"bigint(unix_date({expr}))"
    if dtype in ("float", "double"):
        # Adding zero normalises -0.0 to 0.0.
        return "_real", f"double({expr}) + 0D"
    if dtype == "string":
        return "_text", expr
    raise TypeError(f"values of type {dtype} cannot be rank encoded")


def rank_encode(
    df: DataFrame,
    keep: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace each value with its 0-based dense rank within its column. Missing values become null.

    Columns in ``keep`` pass through unchanged. The distinct values of all columns are ranked in a single pass.
    A column's lookup table is then broadcast if it fits within ``max_broadcast_bytes``, so the data
    is shuffled only for high-cardinality columns.
    """
    value_exprs = null_if_missing_exprs(df)
    slots = {
        name: _slot_for_type(dtype, value_exprs[name])
        for name, dtype in df.dtypes
        if name not in keep
    }
    unpivoted_df = stack(
        df,
        [],
        "_column",
        {name: _SLOT_DEFAULTS | {slot: expr} for name, (slot, expr) in slots.items()},
    )
    ranked_df = with_running_totals(
        unpivoted_df.dropna().distinct(), ["_column"], list(_SLOT_DEFAULTS), values="1"
    )
    codes_df = checkpoint_rows(ranked_df, partition_by=["_column"])
    bytes_by_column = dict(
        aggregate(
            codes_df, ["_column"], bytes=f"sum({_ENTRY_BYTES} + octet_length(_text))"
        ).collect()
    )

    encoded_df = df
    for name, (slot, expr) in slots.items():
        lookup_df = project(
            codes_df.where(f"_column = {text(name)}"),
            [],
            _value=slot,
            _code="values_before",
        )
        keyed_df = with_columns(encoded_df, _value=expr)
        if bytes_by_column.get(name, 0) <= max_broadcast_bytes:
            joined_df = keyed_df.join(lookup_df.hint("broadcast"), "_value", "left")
        else:
            joined_df = lookup_join(
                keyed_df,
                lookup_df,
                ["_value"],
                "left",
                find_hot_keys(project(df, [], _value=expr), ["_value"]),
            )
        encoded_df = joined_df.drop(name, "_value").withColumnRenamed("_code", name)
    return project(encoded_df, df.columns)
