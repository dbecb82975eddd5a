"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. Documents with identical shingle sets form an equivalence class, and only one representative is processed.
2. Sets with too many unique shingles cannot reach the threshold and are pruned. This removes nearly all sets.
3. The rest are indexed by :mod:`riskloom.llm.prefix_signatures`, and sets that share a signature are candidates.
4. Candidates whose bit sketches differ too much are pruned within their bucket. The rest are verified.

A large cluster of near duplicates would produce quadratically many candidate pairs, nearly all between sets
already known to be connected. To avoid this, each index bucket is first compared only with its pivot (its most
central member). Shingles are then recounted by component, so text shared only within a cluster counts as unique,
and sets that still share a bucket with another component are reindexed. Once few cross-component pairs remain,
or iterating stops helping, all remaining pairs are verified. No edge that connects two components is ever skipped.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.components import merge_components, relabel_nodes
from riskloom.llm.corpus import (
    ID_ORDER,
    join_group_totals,
    join_results,
    keep_group_representatives,
    select_keyed_text,
)
from riskloom.llm.prefix_signatures import ordered_token, compute_prefix_signatures
from riskloom.llm.ragged import Ragged
from riskloom.llm.shingles import (
    SKETCH_WORDS,
    compute_set_digests,
    compute_set_sketches,
    count_shared_shingles,
    compute_shingle_sets,
)
from riskloom.llm.tasks import Columns, map_batches, map_texts, slice_batches
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import lookup_join, restrict
from riskloom.storage.workspace import checkpointed, checkpoint_rows

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75

# At or below this many pairs per index entry, verifying all remaining pairs is cheaper than rebuilding the index.
CHEAP_PAIRS_PER_ENTRY = 8
# Buckets and components with more sets than this are split into tiles, which are compared in separate tasks.
TILE_SETS = 256

_CLASS = ["digest", "digest_rest"]
_ENTRY = ["node", "component", "size", "reach"]
_SKETCH = [f"bits_{i}" for i in range(SKETCH_WORDS)]


def _similarity_predicate(overlap: str, sizes: str, threshold: Fraction) -> str:
    """Return SQL that tests whether two sets with the given ``overlap`` and summed ``sizes`` meet the threshold."""
    return f"{threshold.numerator + threshold.denominator}L * {overlap} >= {threshold.numerator}L * ({sizes})"


def _candidate_predicate(threshold: Fraction) -> str:
    return _similarity_predicate(
        "least(reach, other.reach)", "size + other.size", threshold
    )


def _sketch_predicate(threshold: Fraction) -> str:
    """Return SQL that is false if a set's sketch rules out a match with every set in a group.

    The group is summarized by its ``largest`` set size and the bitwise AND (``all_*``) and OR (``any_*``) of its sketches.
    """
    min_distance_sql = " + ".join(
        f"bit_count(all_{word} & ~{word} | ~any_{word} & {word})" for word in _SKETCH
    )
    return _similarity_predicate(
        f"(size + largest - ({min_distance_sql}))", "2 * (size + largest)", threshold
    )


class _ShingleSetClasses:
    """Equivalence classes of documents with identical shingle sets. Those that may match another get a ``node`` id."""

    def __init__(self, documents: DataFrame, width: int, similarity: float):
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "shingles need a word or more, and the similarity must be above 0 and at most 1"
            )
        self.threshold = threshold = Fraction(similarity).limit_denominator(10_000)

        def summarize_sets(texts: Ragged) -> Columns:
            sets = compute_shingle_sets(texts, width)
            return [texts.lengths, sets.lengths, *compute_set_digests(sets)]

        def build_sets_and_sketches(texts: Ragged) -> Columns:
            sets = compute_shingle_sets(texts, width)
            return [sets.to_lists(), *compute_set_sketches(sets)]

        summary_schema = "n_bytes long, size long, digest long, digest_rest long"
        self.members = checkpoint_rows(
            map_texts(
                select_keyed_text(documents),
                ["row_key"],
                summarize_sets,
                summary_schema,
            )
        )
        text_bytes = self.members.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        classes = aggregate(
            self.members.where("size > 0"),
            [*_CLASS, "size"],
            row_key=f"min({ID_ORDER}).row_key",
            copies="count(*)",
        ).join(count_shared_shingles(documents, width, text_bytes), "digest", "left")
        linkable_sql = f"{threshold.denominator} * coalesce(n_shared, 0) >= {threshold.numerator} * size"
        classes = with_columns(classes, linkable=linkable_sql).where(
            "linkable OR copies > 1"
        )
        self.classes = checkpoint_rows(
            with_columns(classes, node="monotonically_increasing_id()")
        )

        texts = project(documents, ["doc_id", "text"])
        joined, result_col = join_results(
            texts, self.classes.where("linkable").select("row_key", "node"), "inner"
        )
        linkable_texts = joined.select(result_col["node"].alias("node"), "text")
        set_schema = ", ".join(
            ["shingles array<long>", *(f"{word} long" for word in _SKETCH)]
        )
        shingle_sets = map_texts(
            linkable_texts, ["node"], build_sets_and_sketches, set_schema
        )
        self.sets = checkpointed(shingle_sets.dropDuplicates(["node"]))


def _build_signature_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an index with one entry per set and signature. Shingles confined to one ``component`` count as unique."""
    postings = sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_counts = aggregate(
        postings,
        ["shingle"],
        frequency="count(*)",
        crosses="min(component) < max(component)",
    )
    shared_postings = join_group_totals(
        postings,
        checkpoint_rows(shingle_counts.where("crosses").drop("crosses")),
        ["shingle"],
        "frequency",
    )
    tokens_sql = f"collect_list({ordered_token('shingle', 'frequency')})"
    token_lists = aggregate(
        shared_postings, ["node", "component", "size"], tokens=tokens_sql
    )

    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            node, component, size = (column.to_numpy() for column in batch.columns[:3])
            signatures, max_overlap = compute_prefix_signatures(
                size, Ragged.from_lists(batch["tokens"]).sorted(), threshold
            )
            yield [
                signatures.values,
                *map(signatures.each, (node, component, size)),
                max_overlap,
            ]

    return checkpoint_rows(
        map_batches(
            token_lists,
            generate_signatures,
            "signature long, node long, component long, size long, reach long",
        )
    )


def _get_candidate_entries(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the index entries of buckets that may contain a cross-component edge.

    Each entry is annotated with its bucket's entry count (``entries``), the bucket's pivot (``other``) and the
    pivot's component (``central``).
    """
    buckets = aggregate(
        index,
        ["signature"],
        entries="count(*)",
        crosses="min(component) < max(component)",
        promising=f"bool_or({_similarity_predicate('reach', '2 * size', threshold)})",
        other=f"max_by(struct({', '.join(_ENTRY)}), struct(reach / size, node))",
    )
    # The smaller set of a matching pair could also match a set of its own size, so buckets with no such set have no edges.
    buckets = with_columns(
        buckets.where("crosses AND promising"), central="other.component"
    ).drop("crosses", "promising")
    return checkpoint_rows(
        join_group_totals(index, checkpoint_rows(buckets), ["signature"], "entries")
    )


def _update_candidate_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Relabel entries with their merged components, and drop buckets left with a single component."""
    relabeled = relabel_nodes(entries.drop("other"), ["component", "central"], roots)
    return checkpoint_rows(
        restrict(
            relabeled,
            checkpointed(
                relabeled.where("component != central").select("signature").distinct()
            ),
        )
    )


def _estimate_max_pairs(entries: DataFrame) -> float:
    return (
        entries.where("component != central")
        .selectExpr("coalesce(sum(double(entries)), 0)")
        .first()[0]
    )


def _verified(
    probes: DataFrame, partners: DataFrame, on: list[str], threshold: Fraction
) -> DataFrame:
    """Join probes to partners by ``on`` and keep pairs that meet the threshold.

    Each resulting edge has both nodes, both components and the exact Jaccard similarity.
    """
    partner_sets = project(
        partners, on, partner="node", other="component", partner_shingles="shingles"
    )
    pairs = project(
        probes.join(partner_sets, on),
        ["node", "partner", "other"],
        one="component",
        overlap="size(array_intersect(shingles, partner_shingles))",
        sizes="size(shingles) + size(partner_shingles)",
    )
    return with_columns(
        pairs.where(_similarity_predicate("overlap", "sizes", threshold)),
        similarity="overlap / (sizes - overlap)",
    )


def _find_pivot_edges(
    entries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges to each bucket's pivot, replicating the pivot to every tile of its candidates."""
    candidates = entries.where(
        f"component != central AND {_candidate_predicate(threshold)}"
    )
    candidate_pairs = checkpoint_rows(
        project(candidates, ["node", "size"], target="other.node").distinct()
    )
    pivot_counts = aggregate(
        candidate_pairs,
        ["target"],
        visitors="count(*)",
        tiles=f"ceil(count(*) / {TILE_SETS})",
    )
    pivots = checkpoint_rows(
        with_columns(sets, target="node").join(pivot_counts, "target")
    )
    sketch_cols = {
        f"{prefix}_{word}": word for prefix in ("all", "any") for word in _SKETCH
    }
    pivot_sketches = project(
        pivots, ["target", "visitors", "tiles"], largest="size(shingles)", **sketch_cols
    )
    sketch_matches = (
        join_group_totals(candidate_pairs, pivot_sketches, ["target"], "visitors")
        .join(sets, "node")
        .where(_sketch_predicate(threshold))
    )
    probes = with_columns(sketch_matches, tile="pmod(xxhash64(node), tiles)")
    return _verified(
        probes,
        with_columns(pivots, tile="explode(sequence(0, tiles - 1))"),
        ["target", "tile"],
        threshold,
    )


def _find_cross_component_edges(
    entries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all edges between different components.

    Within a bucket, a set is paired with another component's size bands (its sets of similar size) rather than
    with each individual set. It is then replicated once to each tile of the band and compared with the sets there.
    """
    band_template = "named_struct('component', component, 'size', floor(log(1.02, {})))"
    salt_count_sql = f"ceil(entries / {TILE_SETS})"
    with_sketches = entries.join(sets.select("node", *_SKETCH), "node")
    salted_entries = with_columns(
        with_sketches,
        target=band_template.format("size"),
        lane=f"pmod(xxhash64(component), {salt_count_sql})",
    )
    band_bounds = aggregate(
        salted_entries,
        ["signature", "lane", "target"],
        other="struct(min(size) AS size, max(reach) AS reach)",
        largest="max(size)",
        **{f"all_{word}": f"bit_and({word})" for word in _SKETCH},
        **{f"any_{word}": f"bit_or({word})" for word in _SKETCH},
    )
    non_pivot_entries = with_columns(
        with_sketches.where("component != central").drop("other"), lanes=salt_count_sql
    )
    entry_band_pairs = with_columns(
        non_pivot_entries, lane="explode(sequence(0, lanes - 1))"
    ).join(band_bounds, ["signature", "lane"])
    # Two non-pivot components only need to be compared in one direction.
    candidates = entry_band_pairs.where(
        f"(target.component = central OR target.component > component) AND {_candidate_predicate(threshold)}"
    )

    band_members = with_columns(sets, target=band_template.format("size(shingles)"))
    bands = checkpoint_rows(
        aggregate(
            band_members,
            ["target"],
            sets="count(*)",
            tiles=f"ceil(count(*) / {TILE_SETS})",
        )
    )
    candidate_pairs = checkpoint_rows(
        candidates.where(_sketch_predicate(threshold))
        .select("node", "target")
        .distinct()
    )
    probes = lookup_join(candidate_pairs, bands, ["target"], "inner").join(sets, "node")
    partners = with_columns(
        join_group_totals(band_members, bands, ["target"], "sets"),
        tile="pmod(xxhash64(node), tiles)",
    )
    return _verified(
        with_columns(probes, tile="explode(sequence(0, tiles - 1))"),
        partners,
        ["target", "tile"],
        threshold,
    )


def _find_component_roots(classes: _ShingleSetClasses) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller one, directly or transitively."""
    sets = with_columns(classes.sets, component="node")
    threshold = classes.threshold
    roots, previous_pair_count = project(sets, ["node"], root="node").limit(0), inf

    def merge_edges(edges: DataFrame) -> DataFrame:
        return merge_components(roots, checkpoint_rows(edges.select("one", "other")))

    while True:
        index = _build_signature_index(sets, threshold)
        entries = _get_candidate_entries(index, threshold)
        pair_budget = CHEAP_PAIRS_PER_ENTRY * index.count()
        if (pair_count := _estimate_max_pairs(entries)) > pair_budget:
            roots = merge_edges(_find_pivot_edges(entries, sets, threshold))
            entries = _update_candidate_entries(entries, roots)
            sets = relabel_nodes(sets, ["component"], roots)
            sets = checkpointed(
                restrict(sets, checkpointed(entries.select("node").distinct()))
            )
            pair_count = _estimate_max_pairs(entries)
        if pair_count <= pair_budget or 2 * pair_count > previous_pair_count:
            return (
                merge_edges(_find_cross_component_edges(entries, sets, threshold))
                if pair_count
                else roots
            )
        previous_pair_count = pair_count


def _get_component_members(classes: _ShingleSetClasses) -> DataFrame:
    """Return each row's key and set size, plus its component's ``keeper`` and row count (may be null for singletons)."""
    labeled = with_columns(
        classes.classes.join(_find_component_roots(classes), "node", "left"),
        root="coalesce(root, node)",
    )
    components = aggregate(
        labeled,
        ["root"],
        keeper=f"min({ID_ORDER}).row_key",
        rows="sum(copies)",
        sets="count(*)",
    )
    class_components = join_group_totals(
        labeled, checkpoint_rows(components), ["root"], "sets"
    ).select(*_CLASS, "copies", "keeper", "rows")
    return join_group_totals(
        classes.members, checkpoint_rows(class_components), _CLASS, "copies", "left"
    )


def find_similar_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``min_similarity``,
    ignoring ASCII case. Each connected component is identified by its smallest id, which is null only if all its
    ids are null. A text shorter than a shingle counts as one shingle. A text that is null or has no words has no
    shingles and is always a singleton. Duplicate rows are all returned. A very long text is shingled in one
    piece, which takes about twelve times its size in memory.
    """
    return project(
        _get_component_members(
            _ShingleSetClasses(documents, shingle_words, min_similarity)
        ),
        [],
        doc_id="row_key.doc_id",
        n_shingles="size",
        component_id="coalesce(keeper, row_key).doc_id",
        component_size="coalesce(rows, 1)",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep one row with the smallest id per component of :func:`find_similar_components`, with all its columns."""
    duplicates = _get_component_members(
        _ShingleSetClasses(documents, shingle_words, min_similarity)
    ).where("rows > 1")
    return keep_group_representatives(
        documents, aggregate(duplicates, ["row_key", "keeper"], repeats="count(*)")
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of :func:`find_similar_components` between classes of identical sets, and class membership.

    The first DataFrame has ``class_id``, ``partner_id`` and ``similarity`` for each edge; a near-duplicate cluster
    has quadratically many. The second has each row's ``doc_id`` and ``class_id``, the smallest id in its class.
    """
    classes = _ShingleSetClasses(documents, shingle_words, min_similarity)
    sets = with_columns(classes.sets, component="node")
    threshold = classes.threshold
    entries = _get_candidate_entries(_build_signature_index(sets, threshold), threshold)
    edges = checkpoint_rows(_find_cross_component_edges(entries, sets, threshold))
    for endpoint in ("node", "partner"):
        edges = edges.join(
            project(
                classes.classes, [], **{endpoint: "node", f"{endpoint}_key": "row_key"}
            ),
            endpoint,
        )
    endpoint_cols = {
        "class_id": "least(node_key, partner_key).doc_id",
        "partner_id": "greatest(node_key, partner_key).doc_id",
    }
    representatives = project(classes.classes, [*_CLASS, "copies"], leader="row_key")
    members = join_group_totals(
        classes.members, representatives, _CLASS, "copies", "left"
    )
    membership = project(
        members,
        [],
        doc_id="row_key.doc_id",
        class_id="coalesce(leader, row_key).doc_id",
    )
    return project(edges, [], **endpoint_cols, similarity="similarity"), membership
