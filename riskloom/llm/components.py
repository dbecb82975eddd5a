"""Distributed connected components."""

from pyspark.sql import DataFrame

from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import MAX_BROADCAST_KEYS, find_hot_keys, lookup_join
from riskloom.storage.workspace import checkpoint_rows

# Pointer jumps per path compression pass, excluding the extra jump that checks for convergence.
POINTER_JUMPS = 3


def relabel_nodes(df: DataFrame, columns: list[str], roots: DataFrame) -> DataFrame:
    """Replace nodes in ``columns`` with their ``root``, if listed in ``roots``. Both inputs must be materialised."""
    can_broadcast = roots.count() <= MAX_BROADCAST_KEYS
    relabelled = df
    for column in columns:
        lookup = project(roots, [], **{column: "node"}, new_root="root")
        if can_broadcast:
            joined = relabelled.join(lookup.hint("broadcast"), column, "left")
        else:
            joined = lookup_join(
                relabelled, lookup, [column], hot_keys=find_hot_keys(df, [column])
            )
        relabelled = with_columns(
            joined, **{column: f"coalesce(new_root, {column})"}
        ).drop("new_root")
    return relabelled.select(df.columns)


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at the root of its tree, using pointer jumping."""
    while True:
        compressed = with_columns(
            relabel_nodes(forest, ["root"] * POINTER_JUMPS, forest), before="root"
        )
        compressed = checkpoint_rows(relabel_nodes(compressed, ["root"], forest))
        forest = compressed.drop("before")
        if compressed.where("root != before").isEmpty():
            return forest


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components whose roots are connected by the materialised ``edges`` (``one``, ``other``).

    Input and output components map each non-root ``node`` to its ``root``, the smallest node in the component. Each
    iteration hooks every root to its smallest neighbour and contracts the edges, which converges in logarithmically
    many iterations for any graph. The edges of high-degree nodes are combined map-side before the shuffle.
    """
    while not edges.isEmpty():
        directed_edges = project(
            edges, [], node="greatest(one, other)", root="least(one, other)"
        )
        roots = _compress_paths(
            checkpoint_rows(
                roots.unionByName(aggregate(directed_edges, ["node"], root="min(root)"))
            )
        )
        edges = checkpoint_rows(
            relabel_nodes(edges, ["one", "other"], roots).where("one != other")
        )
    return roots
