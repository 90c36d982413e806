"""Near-duplicate vector detection using collision-counting locality-sensitive hashing (LSH).

For unit vectors with cosine similarity ``c``, the difference between their Gaussian projections is
normally distributed with variance ``2 - 2c``. Two vectors *collide* in a projection if one falls in
a window centered on the other. The collision count is therefore binomial, and a minimum count can
be chosen for any target recall (Huang et al., PVLDB 2015). Pairs that reach it are verified.

A single window contains a fixed fraction of all vectors. Collisions are therefore counted within
bounded-size cells (LSH buckets) defined by random hyperplanes, using as many independent hash
tables as the target recall requires.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import build_list_array, sizes_to_offsets
from starforge.llm.corpus import deduplicate_by_key, find_connected_components, step
from starforge.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from starforge.operators.joins import lookup

# Window half-width, in standard deviations for a pair exactly at the similarity threshold.
_WINDOW_DEVIATIONS = 2.0
_CELL_COLUMNS = ("label", "width", "table", "cell")


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters. A pair at ``threshold`` is found with probability at least ``recall``."""

    threshold: float = 0.98
    recall: float = 0.9999
    n_projections: int = 32
    cell_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    @property
    def allowed_miss(self) -> float:
        """False negative rate allowed in each stage: cell assignment and collision counting."""
        return (1 - self.recall) / 2

    @property
    def least_collisions(self) -> int:
        """Highest collision cutoff whose miss rate at the threshold is within `allowed_miss`."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.n_projections
        miss_prob = 0.0
        for count in range(n):
            miss_prob += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if miss_prob > self.allowed_miss:
                return count
        return n

    def n_tables(self, depth: int) -> int:
        """Return how many hash tables of ``depth`` hyperplanes the target recall requires."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            math.ceil(math.log(self.allowed_miss) / math.log1p(-p_same_cell))
            if depth
            else 1
        )

    def cells(self, vectors: pa.Array, depths: pa.Array) -> pa.Array:
        """Return each vector's cell id in each of its hash tables."""
        shapes = np.column_stack((pc.list_value_length(vectors), depths))
        shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        n_tables = np.array([self.n_tables(depth) for _, depth in shapes])
        offsets = sizes_to_offsets(n_tables[shape_ids])
        cells = np.empty(offsets[-1], np.int64)
        for shape_id, (dim, depth) in enumerate(shapes):
            rows = np.flatnonzero(shape_ids == shape_id)
            normalized = _l2_normalize(vectors.take(rows))
            for table in range(n_tables[shape_id]):
                hash_bits = normalized @ self._directions(1 + table, dim, depth) > 0
                cells[offsets[rows] + table] = hash_bits @ (1 << np.arange(depth))
        return build_list_array(offsets, cells)

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections in which each target falls within each query's window."""
        directions = self._directions(0, queries.shape[1], self.n_projections)
        radius = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.n_projections)
        )
        ranks = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for centers, values in zip((queries @ directions).T, (targets @ directions).T):
            order = np.argsort(values)
            ranks[order] = np.arange(len(order))
            window = np.searchsorted(
                values[order], (centers - radius, centers + radius)
            )
            start, stop = window.astype(ranks.dtype)[:, :, None]
            counts += (start <= ranks) & (ranks < stop)
        return counts

    def _directions(self, stream: int, dim: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal((dim, count))


def find_near_duplicate_vectors(
    vectors: DataFrame, config: LSHConfig = LSHConfig()
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` values are near-duplicates.

    Two rows match if their cosine similarity, in double precision, is at least
    ``config.threshold``. Returns ``vec_id``, ``n_links`` (number of direct matches),
    ``component_id`` (smallest id in the connected component) and ``kept`` (true for that id).

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions never match. Identical vectors are searched
    only once. Rows with a null id are dropped, and duplicate ids keep only their greatest vector.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = deduplicate_by_key(
        vectors.select("vec_id", "label", vector), "vec_id", "vector"
    )
    valid = df.filter(F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector")))
    distinct = step(
        valid.groupBy("label", "vector").agg(
            F.min("vec_id").cast("bigint").alias("node"), F.count("*").alias("copies")
        )
    )
    edges = step(
        _build_tiles(distinct, config)
        .groupBy(*_CELL_COLUMNS, *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, config),
            "node bigint, root bigint, links bigint",
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = step(
        degrees.join(find_connected_components(edges.select("node", "root")), "node")
    )
    members = step(
        lookup(valid, distinct, ["label", "vector"]).select("vec_id", "node", "copies")
    )

    component_id = F.coalesce("component_id", "node", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return df.join(lookup(members, components, ["node"]), "vec_id", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_tiles(distinct: DataFrame, config: LSHConfig) -> DataFrame:
    """Assign each vector to one cell per hash table and split oversized cells into tiles."""
    df = distinct.withColumn("width", F.size("vector"))
    depth = F.greatest(F.ceil(F.log2(F.count("*") / config.cell_rows)), F.lit(0))
    depths = step(df.groupBy("label", "width").agg(depth.alias("depth")))

    @F.arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        return config.cells(vectors, depths)

    df = lookup(df, depths, ["label", "width"])
    df = step(df.withColumn("cells", assign_cells("vector", "depth")).drop("depth"))
    exploded = df.select("*", F.posexplode("cells").alias("table", "cell"))
    block_count = F.ceil(F.count("*") / (2 * config.cell_rows)).alias("n_blocks")
    oversized = step(
        exploded.groupBy(*_CELL_COLUMNS).agg(block_count).filter(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), n_blocks)
    return replicate_to_tiles(
        lookup(exploded, oversized, _CELL_COLUMNS), block, n_blocks, n_blocks
    )


def _find_tile_edges(tile: pa.Table, config: LSHConfig) -> pa.Table:
    """Return each matched ``node`` in a tile with its number of ``links`` and component ``root``.

    A pair is counted only in the first hash table where it shares a cell, so counts can be summed
    across tiles without double counting.
    """
    tile = tile.sort_by("node").combine_chunks()
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    table, low_block, high_block = (
        tile[name][0].as_py() for name in ("table", *TILE_COLUMNS)
    )
    queries = np.flatnonzero(blocks == low_block)
    targets = np.flatnonzero(blocks == high_block)
    vectors = _l2_normalize(tile["vector"])

    is_candidate = (
        config.collisions(vectors[queries], vectors[targets]) >= config.least_collisions
    )
    if low_block == high_block:
        is_candidate = np.triu(is_candidate, 1)
    for cells in (
        pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T[:table]
    ):
        is_candidate &= cells[queries, None] != cells[targets]

    degrees = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[row]
        candidates = targets[is_candidate[row]]
        matches = candidates[vectors[candidates] @ vectors[query] >= config.threshold]
        degrees[query] += copies[matches].sum()
        degrees[matches] += copies[query]
        roots_to_merge = roots[np.append(matches, query)]
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": degrees}).filter(
        degrees > 0
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
