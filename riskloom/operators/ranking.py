"""Exact running totals and ranks over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.literals import quoted
from riskloom.operators.frames import aggregate, project
from riskloom.operators.joins import sort_merge_join
from riskloom.storage.workspace import checkpointed

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    **weights: str,
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the group's preceding rows) and ``<name>_total`` for each weight.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    each partition is summed independently, and the totals of earlier partitions are added as offsets.
    ``group_cols`` must not be null, and ``order_cols`` must be unique within a group, so aggregate ties
    first. With a weight of ``1``, ``<name>_before`` is the row's 0-based position.
    """
    group_sql = ", ".join(map(quoted, group_cols))
    order_sql = ", ".join(map(quoted, order_cols))
    # Range boundaries are resampled on every evaluation; checkpoint so that both uses below see the same partitions.
    partitioned_df = checkpointed(
        rows.repartitionByRange(*group_cols, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )

    partition_sums_df = aggregate(
        partitioned_df,
        [*group_cols, "_range"],
        **{name: f"sum({weight})" for name, weight in weights.items()},
    )
    offset_window = (
        f"(PARTITION BY {group_sql} ORDER BY _range {_PRECEDING_ROWS_FRAME})"
    )
    offsets_df = project(
        partition_sums_df,
        [*group_cols, "_range"],
        **{
            f"{name}_carried": f"coalesce(sum({name}) OVER {offset_window}, 0)"
            for name in weights
        },
        **{
            f"{name}_total": f"sum({name}) OVER (PARTITION BY {group_sql})"
            for name in weights
        },
    )

    row_window = f"(PARTITION BY {group_sql}, _range ORDER BY {order_sql} {_PRECEDING_ROWS_FRAME})"
    running_total_exprs = {
        f"{name}_before": f"{name}_carried + coalesce(sum({weight}) OVER {row_window}, 0)"
        for name, weight in weights.items()
    }
    joined_df = sort_merge_join(partitioned_df, offsets_df, [*group_cols, "_range"])
    return project(
        joined_df,
        [*rows.columns, *(f"{name}_total" for name in weights)],
        **running_total_exprs,
    )
