"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

1. Fit :mod:`riskloom.llm.codebooks` on a bounded sample and assign every vector to a cell.
2. Concatenate the cells and split them into equal-sized shards, so that a skewed cell spans several shards.
3. Each query probes cells, nearest first, until it has enough candidates, and is routed to the matching shards.
4. Each shard computes exact scores for the query's probed cells only, and the per-shard top-k results are merged.

The number of candidates needed depends on the data, so it is calibrated: a few trial queries are answered by brute
force, and all queries use the probe depth that those needed to reach the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.llm.codebooks import Codebooks
from riskloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.reranking import TopKCandidates, Vectors
from riskloom.llm.tasks import Columns, map_batches, map_last_column, slice_batches
from riskloom.operators.frames import aggregate, with_columns, project
from riskloom.operators.joins import (
    anti_join,
    hot_keys_from_counts,
    lookup_join,
    restrict,
    with_ids,
)
from riskloom.storage.files import latest_version_path, read_json, replacing, write_json
from riskloom.storage.workspace import checkpoint_rows

log = logging.getLogger(__name__)

NEIGHBOURS = 20
RECALL = 0.96
TRIAL_QUERIES = 256

# Codebooks are sized for about this many entries per cell on average, up to the centroid limit.
CELL_ENTRIES = 16
MAX_CENTROIDS = 1_024
SAMPLE_PER_CENTROID = 64

# Each task holds one shard and one block of its queries, each limited to roughly this many vector components.
SHARD_VALUES = 4 << 20
BLOCK_VALUES = 1 << 20
# A cell with more than this multiple of the average size is treated as skewed and checked for duplicate vectors.
CROWDING = 16

_FOUND = "query_id long, vec_id long, score double"
_WALKS_AT_ONCE = 64


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    element = (
        "FLOAT" if rows.select("embedding").dtypes[0][1] == "array<float>" else "DOUBLE"
    )
    typed_df = project(
        rows,
        [],
        vec_id="CAST(vec_id AS BIGINT)",
        embedding=f"CAST(embedding AS ARRAY<{element}>)",
    )
    # array_contains is false only if there is neither a NaN nor a null. Infinities are dropped because 1 / inf is 0.
    non_null_df = typed_df.where(
        f"vec_id IS NOT NULL AND NOT array_contains(embedding, {element}('nan'))"
    )
    return non_null_df.where(
        "try_divide(1D, greatest(array_max(embedding), -array_min(embedding))) > 0"
    )


def _to_dense_matrix(embeddings: pa.Array, width: int, element: str) -> np.ndarray:
    """Convert embeddings to a dense matrix, zero-padding or truncating each to ``width``."""
    ragged = Ragged.from_lists(embeddings)
    matrix = np.zeros((len(embeddings), width), element)
    ragged = ragged.where(concat_ranges(0, ragged.lengths) < width)
    matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return matrix


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def _get_element_dtype(vectors: DataFrame) -> str:
    return "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"


def _sample_vectors(vectors: DataFrame, rows: int, size: int, width: int) -> Vectors:
    """Deterministically sample between one and ``size`` of the ``rows`` vectors by hashing their ids."""
    hashed_df = with_columns(vectors, lot=f"pmod(xxhash64(vec_id), {rows})")
    # Fall back to the full table if the filter matches nothing, which only happens with few distinct ids.
    for candidates in (hashed_df.where(f"lot < {2 * size}"), hashed_df):
        if (
            sample := candidates.distinct()
            .orderBy("lot", "vec_id", "embedding")
            .limit(size)
            .toArrow()
        ):
            break
    return Vectors(
        sample["vec_id"].to_numpy(),
        _to_dense_matrix(sample["embedding"].combine_chunks(), width, "<f8"),
    )


def _assign_cells(
    vectors: DataFrame, codebooks: Codebooks, width: int, element: str
) -> DataFrame:
    def assign_batch(embeddings: pa.Array) -> Columns:
        matrix = _to_dense_matrix(embeddings, width, element)
        return [codebooks.cell_of(matrix), _pack_matrix(matrix)]

    return checkpoint_rows(
        map_last_column(vectors, assign_batch, "cell int, vector binary")
    )


def _rank_neighbours(found: DataFrame, neighbours: int) -> DataFrame:
    rank_sql = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    top_k_df = with_columns(found, rank=rank_sql).where(f"rank <= {neighbours}")
    return top_k_df.select("query_id", "rank", "vec_id", "score").distinct()


@dataclass(frozen=True)
class _IndexLayout:
    """Entry counts per cell and the shard boundaries. Non-empty cells are numbered consecutively as inverted lists."""

    codebooks: Codebooks
    sizes: np.ndarray
    shard_rows: int

    @cached_property
    def cells(self) -> np.ndarray:
        return np.flatnonzero(self.sizes)

    @cached_property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes[self.cells])

    @cached_property
    def _size_of(self) -> list[int]:
        return self.sizes.tolist()

    def lists_in(self, shard: int) -> slice:
        first, last = (
            np.searchsorted(
                self.starts,
                np.int64([shard, shard + 1]) * self.shard_rows - [0, 1],
                "right",
            )
            - 1
        )
        return slice(first, last + 1)

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the number of entries the query scans before reaching each of the given cells."""
        scanned = 0
        depth_by_cell = {}
        target_cells = set(cells)
        for cell in self.codebooks.walk(query):
            if cell in target_cells:
                depth_by_cell[cell] = scanned
            if len(depth_by_cell) == len(target_cells):
                break
            scanned += self._size_of[cell]
        return [depth_by_cell[cell] for cell in cells]

    def visits(self, query: np.ndarray, entries: int) -> Iterator[tuple[int, bytes]]:
        """Yield the shards probed to reach ``entries`` candidates, each with a bitmask of its probed lists."""
        cell_sizes, probed_cells = self._size_of, []
        for cell in self.codebooks.walk(query):
            if size := cell_sizes[cell]:
                probed_cells.append(cell)
                if (entries := entries - size) <= 0:
                    break
        list_ids = np.searchsorted(self.cells, probed_cells)
        is_probed = np.zeros(len(self.cells), bool)
        is_probed[list_ids] = True
        first = self.starts[list_ids] // self.shard_rows
        last = (self.starts[list_ids + 1] - 1) // self.shard_rows
        for shard in np.unique(concat_ranges(first, last - first + 1)).tolist():
            yield shard, np.packbits(
                is_probed[self.lists_in(shard)], bitorder="little"
            ).tobytes()


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` (``vec_id``, ``cell``, packed ``vector``) and the codebooks that assign their cells."""

    entries: DataFrame
    codebooks: Codebooks
    width: int
    element: str

    @classmethod
    def build(
        cls, vectors: DataFrame, max_centroids: int = MAX_CENTROIDS
    ) -> "MultiIndex":
        """Index the rows that pass :func:`filter_valid_vectors`, training on ``SAMPLE_PER_CENTROID`` per centroid."""
        valid_df = filter_valid_vectors(vectors)
        rows, width = valid_df.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 2)"
        ).first()
        size = min(isqrt(rows // CELL_ENTRIES) + 1, max_centroids)
        element = _get_element_dtype(valid_df)
        sample = (
            _sample_vectors(valid_df, rows, size * SAMPLE_PER_CENTROID, width).values
            if rows
            else np.zeros((1, width))
        )
        codebooks = Codebooks.fit(sample, size)
        return cls(
            _assign_cells(valid_df, codebooks, width, element),
            codebooks,
            width,
            element,
        )

    def updated(self, vectors: DataFrame) -> "MultiIndex":
        """Return a new index with the given rows upserted by ``vec_id``, reusing the existing codebooks.

        A row with an invalid vector, such as a null, deletes its id. Vectors that would lose components or precision
        are rejected. If the data drifts from the codebooks, searches keep their recall but probe more entries.
        """
        valid_df = filter_valid_vectors(vectors)
        loses_precision = (_get_element_dtype(valid_df), self.element) == ("<f8", "<f4")
        if (
            loses_precision
            or not valid_df.where(f"size(embedding) > {self.width}").isEmpty()
        ):
            raise ValueError(
                f"the index holds at most {self.width} components of type {np.dtype(self.element)}"
            )
        ids_df = checkpoint_rows(
            project(vectors, [], vec_id="CAST(vec_id AS BIGINT)").distinct()
        )
        new_entries = _assign_cells(valid_df, self.codebooks, self.width, self.element)
        return replace(
            self, entries=anti_join(self.entries, ids_df).unionByName(new_entries)
        )

    def save(self, path: str) -> None:
        """Write the index to a directory. If it was loaded from the same directory, reload it before further use."""
        spark = self.entries.sparkSession
        centroids = [self.codebooks.first.tolist(), self.codebooks.second.tolist()]
        metadata = {
            "centroids": centroids,
            "width": self.width,
            "element": self.element,
        }
        with replacing(spark, path) as staging_path:
            self.entries.write.parquet(f"{staging_path}/entries")
            write_json(spark, f"{staging_path}/index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MultiIndex":
        """Load the latest version of the index saved at ``path``."""
        version_path = latest_version_path(spark, path)
        metadata = read_json(spark, f"{version_path}/index.json")
        codebooks = Codebooks(*map(np.array, metadata["centroids"]))
        return cls(
            spark.read.parquet(f"{version_path}/entries"),
            codebooks,
            metadata["width"],
            metadata["element"],
        )

    def _cell_sizes(self, entries: DataFrame) -> np.ndarray:
        counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(self.codebooks.cells, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return sizes

    def _contenders(self, neighbours: int) -> tuple[DataFrame, np.ndarray]:
        """Prune duplicate vectors from skewed cells, and return the remaining entries and their count per cell.

        Duplicates tie, so only their smallest ids can reach the top k. One extra is kept in case it is the query.
        """
        sizes = self._cell_sizes(self.entries)
        is_skewed = sizes > CROWDING * max(sizes.mean(), CELL_ENTRIES)
        if not (num_skewed := int(is_skewed.sum())):
            return self.entries, sizes
        skewed_cells = self.entries.sparkSession.createDataFrame(
            pa.table({"cell": np.int32(np.flatnonzero(is_skewed))})
        )
        rank_sql = "dense_rank() OVER (PARTITION BY vector, lane ORDER BY vec_id)"
        pruned_df = restrict(self.entries, skewed_cells, num_skewed)
        for salt_sql in ("spark_partition_id()", "0"):
            ranked_df = with_columns(
                with_columns(pruned_df, lane=salt_sql), place=rank_sql
            )
            pruned_df = (
                ranked_df.where(f"place <= {neighbours + 1}")
                .distinct()
                .drop("lane", "place")
            )
        pruned_df = checkpoint_rows(pruned_df)
        sizes[is_skewed] = self._cell_sizes(pruned_df)[is_skewed]
        return (
            anti_join(self.entries, skewed_cells, num_skewed).unionByName(pruned_df),
            sizes,
        )

    def _brute_force(
        self, entries: DataFrame, queries: Vectors, neighbours: int
    ) -> DataFrame:
        element = self.element

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, SHARD_VALUES):
                distinct = pa.table(batch).group_by(["vec_id", "vector"]).aggregate([])
                top_k = TopKCandidates(
                    queries, Vectors.of(distinct, element), neighbours
                )
                top_k.offer(np.arange(len(queries.ids)), 0, len(distinct))
                yield top_k.columns()

        return _rank_neighbours(
            map_batches(entries.select("vec_id", "vector"), score_batches, _FOUND),
            neighbours,
        )

    def _entries_for(
        self,
        recall: float,
        entries: DataFrame,
        layout: _IndexLayout,
        trial: Vectors,
        neighbours: int,
    ) -> int:
        """Return the number of entries the trial queries must scan to reach the target ``recall``."""
        ground_truth = self._brute_force(entries, trial, neighbours).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        neighbour_ids = ground_truth["vec_id"].to_numpy()
        neighbours_df = with_ids(entries, "vec_id", set(neighbour_ids.tolist()))
        cell_by_id = dict(
            aggregate(neighbours_df, ["vec_id"], cell="min(cell)").collect()
        )
        depths = [
            depth
            for query_id, query in zip(*trial)
            for depth in layout.depths(
                query,
                [cell_by_id[vec_id] for vec_id in neighbour_ids[query_ids == query_id]],
            )
        ]
        return int(np.quantile(depths, recall, method="higher")) + 1 if depths else 1

    def _visits(
        self, queries: DataFrame, layout: "Broadcast[_Layout]", entries: int
    ) -> DataFrame:
        width = self.width
        element = _get_element_dtype(queries)

        def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, _WALKS_AT_ONCE * width):
                matrix = _to_dense_matrix(batch["embedding"], width, element)
                routes = (
                    layout.value.visits(query, entries) for query in np.float64(matrix)
                )
                rows, shards, masks = zip(
                    *(
                        (row, *probe)
                        for row, probes in enumerate(routes)
                        for probe in probes
                    )
                )
                rows = np.int64(rows)
                yield [
                    batch["vec_id"].take(rows),
                    _pack_matrix(matrix[rows]),
                    np.int64(shards),
                    pa.array(masks),
                ]

        return map_batches(
            queries, probe_cells, "vec_id long, vector binary, shard long, lists binary"
        )

    def _reranked(
        self,
        entries: DataFrame,
        probes_df: DataFrame,
        layout: "Broadcast[_Layout]",
        size: int,
        element: str,
    ) -> DataFrame:
        """Return each shard's top-k candidates. Hot shards are replicated so that query blocks stay bounded."""
        index_element = self.element
        block_size = max(BLOCK_VALUES // self.width, 1)
        index_layout = layout.value

        def rerank(
            key: tuple[pa.Scalar, ...], shard_entries: pa.Table, queries: pa.Table
        ) -> pa.Table:
            names = ["query_id", "vec_id", "score"]
            if not (shard_entries and queries):
                return pa.table([np.int64([]), np.int64([]), np.float64([])], names)
            shard_entries = (
                shard_entries.group_by(["list", "vec_id", "vector"])
                .aggregate([])
                .sort_by("list")
            )
            top_k = TopKCandidates(
                Vectors.of(queries, element),
                Vectors.of(shard_entries, index_element),
                size,
            )
            masks = (
                Ragged.from_binary(queries["lists"].combine_chunks())
                .values.reshape(len(queries), -1)
                .T.copy()
            )
            local_list_ids = (
                shard_entries["list"].to_numpy()
                - layout.value.lists_in(key[0].as_py()).start
            )
            list_ids, starts = np.unique(local_list_ids, return_index=True)
            for list_id, (start, stop) in zip(
                list_ids.tolist(), pairwise([*starts.tolist(), len(shard_entries)])
            ):
                top_k.offer(
                    np.flatnonzero(masks[list_id >> 3] & 1 << (list_id & 7)),
                    start,
                    stop,
                )
            return pa.table(top_k.columns(), names)

        lists = {
            "cell": index_layout.cells,
            "list": np.arange(len(index_layout.cells)),
            "start": index_layout.starts[:-1],
        }
        lists = entries.sparkSession.createDataFrame(
            pa.table(lists | {"size": index_layout.sizes[index_layout.cells]})
        )
        shard_sql = f"(start + pmod(xxhash64(vec_id, vector), size)) DIV {index_layout.shard_rows}"
        sharded_df = project(
            entries.join(broadcast(lists), "cell"),
            ["vec_id", "vector", "list"],
            shard=shard_sql,
        )

        hot_shards = aggregate(
            probes_df,
            ["shard"],
            visitors="count(*)",
            blocks=f"ceil(count(*) / {block_size})",
        )
        hot_shards = checkpoint_rows(hot_shards.where("blocks > 1"))
        sharded_df = with_columns(
            sharded_df.join(hot_shards, "shard", "left"),
            block="explode(sequence(0L, coalesce(blocks, 1) - 1))",
        )
        probes_df = lookup_join(
            probes_df,
            hot_shards,
            ["shard"],
            hot_keys=hot_keys_from_counts(hot_shards, ["shard"], "visitors"),
        )
        probes_df = with_columns(
            probes_df, block="pmod(xxhash64(vec_id, vector), coalesce(blocks, 1))"
        )
        sharded_df, probes_df = (
            df.drop("visitors", "blocks").groupBy("shard", "block")
            for df in (sharded_df, probes_df)
        )
        return sharded_df.cogroup(probes_df).applyInArrow(rerank, _FOUND)

    def search(
        self,
        queries: DataFrame,
        neighbours: int = NEIGHBOURS,
        recall: float = RECALL,
        trial_queries: int = TRIAL_QUERIES,
        candidates: int | None = None,
    ) -> DataFrame:
        """Search as in :func:`find_nearest_neighbours`. ``candidates`` fixes the probe depth and skips calibration."""
        if neighbours < 1 or trial_queries < 1 or not 0 < recall <= 1:
            raise ValueError(
                "a search needs a neighbour and a trial query, and a recall above 0 and at most 1"
            )
        spark = queries.sparkSession
        queries = filter_valid_vectors(queries)
        (entries, sizes), num_queries = self._contenders(neighbours), queries.count()
        if not (num_queries and (num_entries := int(sizes.sum()))):
            return _rank_neighbours(spark.createDataFrame([], _FOUND), neighbours)

        shard_rows = min(
            -(-num_entries // spark.sparkContext.defaultParallelism),
            max(SHARD_VALUES // self.width, 1),
        )
        layout = spark.sparkContext.broadcast(
            _IndexLayout(self.codebooks, sizes, shard_rows)
        )
        if candidates is None:
            trial = _sample_vectors(queries, num_queries, trial_queries, self.width)
            candidates = self._entries_for(
                recall, entries, layout.value, trial, neighbours
            )
            log.info(
                "a recall of %s takes %d of %d entries for each query",
                recall,
                candidates,
                num_entries,
            )
        # Queries are small but expensive to probe, so repartition them across all cores regardless of data size.
        repartitioned_df = queries.repartition(
            spark.sparkContext.defaultParallelism, "vec_id"
        ).distinct()
        probes_df = checkpoint_rows(
            self._visits(repartitioned_df, layout, max(candidates, neighbours + 1))
        )
        return _rank_neighbours(
            self._reranked(
                entries, probes_df, layout, neighbours, _get_element_dtype(queries)
            ),
            neighbours,
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """Return each query's nearest vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. The score is the
    inner product, summed sequentially in double precision, with ties broken by the smaller id. ``recall`` is the
    approximate fraction of true neighbours returned. A row with the query's own id is always excluded.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Duplicate rows count once, and results are merged for queries that share an id. Short vectors are
    zero-padded. If either input is empty, the result is empty.
    """
    return MultiIndex.build(vectors).search(queries, neighbours, recall)
