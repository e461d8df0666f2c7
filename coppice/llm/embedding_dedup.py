"""Near-duplicate vector detection using E8 lattice LSH with exact verification.

1. Identical vectors with the same label are deduplicated into one weighted *point*.
2. Each point is hashed to its home cell and a few neighbouring cells in several hash tables (see ``lattice``). Only
   cell IDs are shuffled at first; vectors are joined in for cells with multiple points and at least one home entry.
3. Two points are a candidate pair if they share a cell that is the home cell of either. Their cosine similarity is
   computed there by matrix multiplication. Large cells are split into chunks, with one multiplication per *tile*
   (pair of chunks).
4. Each pair is counted only in the first cell where it is a candidate, which a task can determine from the cell IDs.
   Tasks therefore emit link counts and spanning forests without materializing the pairs as rows.
5. By the triangle inequality, points within half the threshold angle of a common centroid form a *clique*. Every
   oversized cell is checked for one. Links within a clique are counted from its size and only non-members are
   compared against it, so a tight cluster of near-duplicates takes linear work regardless of its size.

A looser cluster of n points still requires n * n comparisons, which are distributed over tiles of bounded size.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import to_list_array
from coppice.llm.components import connected_components, local_components
from coppice.llm.frames import Columns, column, frees_its_steps, map_groups, store
from coppice.llm.lattice import LatticeHash
from coppice.operators.joins import salted_join

CHUNK_POINTS = 1_024
# Keeps the lattice scale finite when the similarity threshold is 1.
MIN_RADIUS = 0.01
# Prevents rounding errors from adding a point to a clique. Points within this margin are compared pairwise.
CLIQUE_MARGIN = 1e-9

CELL_KEY = ["space", "cell"]
LINK_STATS_SCHEMA = "point long, links long, first long, least long"


@frees_its_steps
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    hashing: LatticeHash = LatticeHash(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Return each row's ID, ``n_links``, ``component_id`` (minimum ID in its connected component) and ``kept``.

    Two rows are linked if they have the same label and dimension, are an LSH candidate pair, and have a
    double-precision cosine similarity of at least ``threshold``. Identical vectors are always linked. If
    ``label_column`` is None, all rows are treated as having the same label.

    A row has no links if its ID, label or vector is null, or if its vector is empty, all zeros, or contains a null or
    non-finite value. Rows with a null ID get a null component and are kept. Duplicate rows count separately in
    ``n_links``, while rows with the same ID form a single graph node. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is above 0 and at most 1.")
    is_float32 = vectors.select(column(vector_column)).dtypes[0][1] == "array<float>"
    rows = vectors.select(
        column(id_column).cast("long").alias("id"),
        (column(label_column) if label_column else F.lit(0)).alias("label"),
        column(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_valid = F.expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))

    steps = _Steps(threshold, hashing)
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "label", "vector")
    points = grouped.agg(
        F.min("id").alias("first"), F.count("*").alias("weight")
    ).withColumns(
        {
            "space": F.xxhash64("label", F.size("vector")),
            "cells": F.arrow_udf(steps.locator(), "array<long>")("vector"),
            "point": F.monotonically_increasing_id(),
        }
    )
    points = store(points, "points")

    entries = store(_assign_cells(points, 1 + hashing.probes), "entries")
    cliques = store(_find_cliques(points, entries, threshold, chunk_points), "cliques")
    tiles = _assign_tiles(points, entries, cliques, chunk_points)
    tile_stats = store(
        map_groups(tiles, [*CELL_KEY, "tile"], LINK_STATS_SCHEMA, steps.link_tiles),
        "findings",
    )
    link_stats = tile_stats.unionByName(cliques.drop("clique"))

    degrees = link_stats.groupBy("point").agg(F.sum("links").alias("links"))
    totals = points.join(degrees, "point", "left").selectExpr(
        "digest", "first", "weight - 1 + nvl(links, 0) AS links"
    )
    digests = store(
        rows.select("id", "digest", F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    link_counts = store(
        salted_join(digests, totals, ["digest"], ["row"], "left").drop("digest", "row"),
        "link-counts",
    )

    components = connected_components(
        link_stats.select("first", "least").union(link_counts.select("id", "first"))
    )
    return link_counts.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def _assign_cells(points: DataFrame, cells_per_table: int) -> DataFrame:
    """Return one row per (point, cell) for cells with candidate pairs, with the cell size in ``points``."""
    entries = points.select(
        "point", "space", F.posexplode("cells").alias("slot", "cell")
    )
    cell_sizes = entries.groupBy(*CELL_KEY).agg(
        F.count("*").alias("points"),
        F.count_if(F.col("slot") % cells_per_table == 0).alias("homes"),
    )
    return salted_join(
        entries,
        cell_sizes.filter("points > 1 AND homes > 0").drop("homes"),
        CELL_KEY,
        ["point"],
    )


def _assign_coarse_clusters(entries: DataFrame) -> DataFrame:
    """Assign each point a coarse cluster (``crowd``), keeping near-duplicates in overlapping cells together.

    Each point votes for its largest cell, then adopts the most common vote among all points in that cell.
    """
    point_cells = entries.select("point", "points", F.struct(*CELL_KEY).alias("place"))
    largest_cells = point_cells.groupBy("point").agg(
        F.max_by("place", F.struct("points", "place")).alias("pick")
    )
    votes = point_cells.join(largest_cells, "point").groupBy("place", "pick").count()
    cell_clusters = (
        votes.groupBy("place")
        .agg(F.max_by("pick", F.struct("count", "pick")))
        .toDF("pick", "crowd")
    )
    return salted_join(largest_cells, cell_clusters, ["pick"], ["point"]).drop("pick")


def _find_cliques(
    points: DataFrame, entries: DataFrame, threshold: float, chunk_points: int
) -> DataFrame:
    """Return ``LINK_STATS_SCHEMA`` columns and ``clique`` (its minimum point ID) for cliques larger than a chunk."""

    def dot(one: str, other: str) -> Column:
        return F.aggregate(
            F.zip_with(one, other, operator.mul), F.lit(0.0), operator.add
        )

    unit = F.arrow_udf(
        lambda vectors: to_list_array(*_normalize_vectors(vectors)), "array<double>"
    )("vector").alias("unit")
    clustered = points.join(
        _assign_coarse_clusters(entries.filter(F.col("points") > chunk_points)), "point"
    )
    clustered = store(
        clustered.select("point", "crowd", "first", "weight", unit), "crowds"
    )
    sums = (
        clustered.select("crowd", F.posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centres = sums.groupBy("crowd").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )

    min_cosine = math.sqrt((1 + threshold) / 2) + CLIQUE_MARGIN
    is_member = dot("unit", "centre") > min_cosine * F.sqrt(dot("centre", "centre"))
    members = (
        salted_join(clustered, centres, ["crowd"], ["point"])
        .filter(is_member)
        .drop("unit", "centre")
    )
    members = store(members, "clique-members")
    clique_stats = members.groupBy("crowd").agg(
        F.count("*").alias("points"),
        F.sum("weight").alias("total"),
        F.min("point").alias("clique"),
        F.min("first").alias("least"),
    )
    large_cliques = salted_join(
        members,
        clique_stats.filter(F.col("points") > chunk_points),
        ["crowd"],
        ["point"],
    )
    return large_cliques.selectExpr(
        "point", "total - weight AS links", "first", "least", "clique"
    )


def _assign_tiles(
    points: DataFrame, entries: DataFrame, cliques: DataFrame, chunk_points: int
) -> DataFrame:
    """Join each entry to its vector and emit one row per tile. Points outside any clique become singleton cliques.

    The largest clique in a cell is ``main``. Its chunks are numbered last and paired only with non-member chunks.
    """
    with_cliques = entries.join(cliques.select("point", "clique"), "point", "left")
    clique_sizes = (
        with_cliques.filter("clique IS NOT NULL").groupBy(*CELL_KEY, "clique").count()
    )
    main_cliques = clique_sizes.groupBy(*CELL_KEY).agg(
        F.max(F.struct("count", "clique")).alias("main")
    )

    is_main = F.col("clique") == F.col("main.clique")
    n_main = F.zeroifnull("main.count")
    main_chunks = F.ceil(n_main / chunk_points)
    other_chunks = F.ceil((F.col("points") - n_main) / chunk_points)
    salt = F.xxhash64("point")
    chunked = salted_join(
        with_cliques, main_cliques, CELL_KEY, ["point"], "left"
    ).select(
        *CELL_KEY,
        "point",
        "slot",
        F.coalesce("clique", "point").alias("clique"),
        (other_chunks + main_chunks).alias("chunks"),
        F.when(is_main, other_chunks + F.pmod(salt, main_chunks))
        .otherwise(F.pmod(salt, other_chunks))
        .alias("chunk"),
        F.when(is_main, other_chunks)
        .otherwise(other_chunks + main_chunks)
        .alias("partners"),
    )
    return (
        chunked.filter("partners > 0")
        .join(points.select("point", "first", "weight", "vector", "cells"), "point")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn(
            "tile", F.expr("least(chunk, partner) * chunks + greatest(chunk, partner)")
        )
        .withColumn("side", F.expr("tinyint(sign(chunk - partner))"))
        .drop("chunk", "chunks", "partner", "partners")
    )


@dataclass(frozen=True)
class _Steps:
    """Executor-side hashing and comparison of batches of points."""

    threshold: float
    hashing: LatticeHash

    def locator(self):
        radius = max(math.sqrt(2 - 2 * self.threshold), MIN_RADIUS)
        cells_per_point = self.hashing.tables * (1 + self.hashing.probes)

        def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                values, offsets = _normalize_vectors(vectors)
                cells = np.empty((len(vectors), cells_per_point), np.int64)
                for dim in np.unique(np.diff(offsets)):
                    rows = np.flatnonzero(np.diff(offsets) == dim)
                    unit_vectors = values[np.add.outer(offsets[rows], np.arange(dim))]
                    cells[rows] = self.hashing.cells(unit_vectors, radius).reshape(
                        len(rows), cells_per_point
                    )
                yield to_list_array(
                    cells.ravel(), cells_per_point * np.arange(len(vectors) + 1)
                )

        return hash_vectors

    def link_tiles(self, rows: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        """Return the weighted count of new links and the minimum reachable ID for each linked point in each tile."""
        values, offsets = _normalize_vectors(rows["vector"])
        cells = (
            rows["cells"]
            .flatten()
            .to_numpy()
            .reshape(len(rows), self.hashing.tables, -1)
        )
        table, probe = np.divmod(rows["slot"].to_numpy(), cells.shape[2])
        side, weight, first_id, cell = (
            rows[name].to_numpy() for name in ("side", "weight", "first", "cell")
        )
        clique = rows["clique"].to_numpy()

        link_counts = np.zeros(len(rows), np.int64)
        min_id = first_id.copy()
        for start, end in pairwise(tile_offsets):
            size, tile = end - start, slice(start, end)
            unit_vectors = values[offsets[start] : offsets[end]].reshape(size, -1)
            left, right = self._similar_pairs(
                unit_vectors, side[tile], probe[tile] == 0, clique[tile]
            )
            if len(left):
                left, right = _deduplicate_pairs(
                    left, right, cells[tile], table[start], cell[start]
                )
            if len(left):
                np.add.at(
                    link_counts[tile],
                    np.append(left, right),
                    weight[tile][np.append(right, left)],
                )
                root = local_components(size, left, right)
                np.minimum.at(min_id[tile], root, first_id[tile])
                min_id[tile] = min_id[tile][root]
        link_stats = {
            "point": rows["point"].to_numpy(),
            "links": link_counts,
            "first": first_id,
            "least": min_id,
        }
        return {name: values[link_counts > 0] for name, values in link_stats.items()}

    def _similar_pairs(
        self,
        unit_vectors: np.ndarray,
        side: np.ndarray,
        is_home: np.ndarray,
        clique: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        mask = (unit_vectors[left] @ unit_vectors[right].T >= self.threshold) & (
            is_home[left, None] | is_home[right]
        )
        mask &= clique[left, None] != clique[right]
        if side[0] == 0:
            mask &= left[:, None] < right
        left_idx, right_idx = np.nonzero(mask)
        return left[left_idx], right[right_idx]


def _deduplicate_pairs(
    one: np.ndarray, other: np.ndarray, cells: np.ndarray, table: int, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that are also candidates in an earlier hash table or a lower-numbered cell of this table."""
    for table_idx in range(table + 1):
        for _ in range(2):
            home = cells[one, table_idx, 0]
            seen = (cells[other, table_idx] == home[:, None]).any(axis=1) & (
                (home < cell) | (table_idx < table)
            )
            one, other = other[~seen], one[~seen]
            if not len(one):
                return one, other
    return one, other


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, non-zero vectors into flat values and offsets. Max-abs scaling first avoids overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = vectors.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    sizes = np.diff(offsets)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    return values, offsets - offsets[0]
