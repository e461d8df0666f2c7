"""Train deep trees in a number of passes that is independent of their node count.

Aggregating per-node histograms across partitions is only efficient while nodes are few and large. It is therefore
used only for a tree's upper nodes, which have many rows, with one pass per level across all trees. Rows are then
shuffled once by the node they reached, and the whole *branch* (subtree) below each such node is trained in a single
task from a bounded number of rows.

Every split is chosen using all of its node's rows, and randomness comes from hashing the row or node. The result
depends on neither the physical data layout nor the cutoff between upper nodes and branches.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.functions.draws import random_bits
from coppice.functions.values import to_double_array, quoted
from coppice.models import mllib, splits
from coppice.models.settings import Settings
from coppice.models.task_memory import small_pages
from coppice.models.trees import ANCESTRY_SCHEMA, NODE_SCHEMA
from coppice.operators.categories import CategoryIndex
from coppice.operators.sampling import ROW_HASH
from coppice.sources.tables import create_small_table
from coppice.sources.workspace import materialize

# Number of values a task bins at once, and per-branch bounds on rows, rows * classes and rows * features.
VALUES_PER_BLOCK = 6_000_000
MIN_BRANCH_ROWS = 20_000
MAX_BRANCH_COUNTS = 2_000_000
MAX_BRANCH_VALUES = 16_000_000

# Most serialized matrices are small, so they are sent to the JVM in batches of about this size.
BYTES_PER_BATCH = 2**20

# As in MLlib, bin edges are quantiles of a random sample of this many rows, or ``max_bins`` squared if larger.
MIN_ROWS_FOR_EDGES = 10_000

_TRAINED_NODE_SCHEMA = f"{NODE_SCHEMA}, {ANCESTRY_SCHEMA}"
_MATRIX_SCHEMA = "key int, matrix binary"


class TreeSpec(NamedTuple):
    """Specification of a tree to train on the rows where the column named by ``subset`` is true."""

    model_id: int
    tree_no: int
    subset: str
    settings: Settings
    seed: int


def grow_trees(
    rows: DataFrame,
    layout: DataFrame,
    class_index: str,
    classes: int,
    features: Sequence[str],
    category_indexes: Mapping[str, CategoryIndex],
    subset_rows: Mapping[str, int],
    specs: Sequence[TreeSpec],
    partitions: int,
    seed: int,
) -> DataFrame:
    """Train all trees on tagged rows and return their nodes with ancestry columns.

    Branch training uses up to ``partitions`` tasks per tree. ``layout`` contains each row's ``_tag`` and subset
    flags, in the row order used to sample for bin edges.
    """
    binning_keys = sorted({(spec.subset, spec.settings.max_bins) for spec in specs})
    edges = _find_bin_edges(rows, layout, features, binning_keys, subset_rows, seed)
    trees = []
    for kind, (subset, max_bins) in enumerate(binning_keys):
        categories = {
            features.index(name): np.array(values)
            for name, values in category_indexes[subset].values.items()
        }
        binning = _build_binning(
            kind,
            subset,
            edges[kind],
            categories,
            classes,
            min(max_bins, subset_rows[subset]),
        )
        group_specs = [
            spec
            for spec in specs
            if (spec.subset, spec.settings.max_bins) == (subset, max_bins)
        ]
        trees += [
            _build_tree_config(spec, binning, index)
            for index, spec in enumerate(group_specs, len(features) + 1)
        ]

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_core = max(
        MIN_BRANCH_ROWS, sum(subset_rows[spec.subset] for spec in specs) // parallelism
    )
    max_branch_rows = min(
        rows_per_core, MAX_BRANCH_COUNTS // classes, MAX_BRANCH_VALUES // len(features)
    )
    max_histogram_bytes = min(spec.settings.max_memory_mb for spec in specs) * 2**20
    trees_bc = rows.sparkSession.sparkContext.broadcast(trees)
    blocks = _to_blocks(rows, class_index, features, trees_bc, seed).persist()
    try:
        node_sizes = {
            (tree_index, 1): subset_rows[tree.binning.subset]
            for tree_index, tree in enumerate(trees)
        }
        node_splits, counts = {}, {}
        while large_nodes := [
            node for node, size in node_sizes.items() if size > max_branch_rows
        ]:
            best_splits = _find_node_splits(
                blocks, trees_bc, node_splits, large_nodes, max_histogram_bytes
            )
            node_sizes = {
                node: size
                for node, size in node_sizes.items()
                if size <= max_branch_rows
            }
            for (tree_index, node), split in best_splits.items():
                counts[tree_index, node] = np.add(split.left, split.right).tolist()
                if split.slot >= 0:
                    node_splits[tree_index, node] = split
                    for child, child_counts in (
                        (2 * node, split.left),
                        (2 * node + 1, split.right),
                    ):
                        counts[tree_index, child] = child_counts
                        if (
                            np.count_nonzero(child_counts) > 1
                            and node.bit_length() < trees[tree_index].max_depth
                        ):
                            node_sizes[tree_index, child] = sum(child_counts)
        branch_roots = sorted(node_sizes, key=lambda node: (-node_sizes[node], node))
        num_tasks = max(1, min(len(branch_roots), partitions * len(trees)))
        branches = materialize(
            _grow_branches(blocks, trees_bc, node_splits, branch_roots, num_tasks),
            "branches",
        )
    finally:
        blocks.unpersist()
    return _attach_branches(branches, trees, node_splits, counts, branch_roots)


def _find_bin_edges(
    rows: DataFrame,
    layout: DataFrame,
    features: Sequence[str],
    binning_keys: Sequence[tuple],
    subset_rows: Mapping[str, int],
    seed: int,
) -> list[list[np.ndarray]]:
    """Compute MLlib-compatible bin edges for every feature slot and ``(subset, max_bins)`` pair."""
    fractions = [
        min(1.0, max(MIN_ROWS_FOR_EDGES, max_bins**2) / subset_rows[subset])
        for subset, max_bins in binning_keys
    ]

    def sample_values(kind: int) -> DataFrame:
        sample_df = rows.where(subset := binning_keys[kind][0])
        if fractions[kind] < 1:
            tags_df = mllib.sample_for_bin_edges(
                layout.where(subset).select("_tag"), fractions[kind], seed
            )
            sample_df = sample_df.join(
                F.broadcast(tags_df.toDF(ROW_HASH)), ROW_HASH, "left_semi"
            )
        return sample_df.select(
            F.lit(kind).alias("kind"),
            F.posexplode(to_double_array(features)).alias("slot", "value"),
        )

    def compute_edges(table: pa.Table) -> pa.Table:
        subset, max_bins = binning_keys[kind := table["kind"][0].as_py()]
        expected_rows = fractions[kind] * subset_rows[subset]
        edges = splits.compute_bin_edges(
            table["value"].to_numpy(),
            table["count"].to_numpy(),
            expected_rows,
            max_bins,
        )
        return table.select(["kind", "slot"])[:1].append_column(
            "edges", pa.array([edges], pa.list_(pa.float64()))
        )

    quantiles_df = (
        reduce(DataFrame.union, map(sample_values, range(len(binning_keys))))
        .where(F.col("value") != 0)
        .groupBy("kind", "slot", "value")
        .count()
        .groupBy("kind", "slot")
        .applyInArrow(compute_edges, "kind int, slot int, edges array<double>")
    )
    bin_edges = {(row.kind, row.slot): row.edges for row in quantiles_df.collect()}
    return [
        [np.array(bin_edges.get((kind, slot), [])) for slot in range(len(features))]
        for kind in range(len(binning_keys))
    ]


def _build_binning(
    kind: int, subset: str, edges: list, categories: dict, classes: int, bins: int
) -> SimpleNamespace:
    """Build the binning config for a subset.

    With three or more classes, ``subsets`` enumerates every candidate split of each low-cardinality categorical slot.
    """
    widths = np.array(
        [
            len(categories[slot]) if slot in categories else len(slot_edges) + 1
            for slot, slot_edges in enumerate(edges)
        ]
    )
    subsets = {
        slot: (
            np.arange(1, 2 ** (len(values) - 1))[:, None] >> np.arange(len(values)) & 1
        ).astype(float)
        for slot, values in categories.items()
        if classes > 2 and 1 < len(values) <= math.log2(bins // 2 + 1) + 1
    }
    dtype = np.min_scalar_type(max(classes, *widths))
    shape = {"widths": widths, "classes": classes, "dtype": dtype}
    return SimpleNamespace(
        kind=kind,
        subset=subset,
        edges=edges,
        categories=categories,
        subsets=subsets,
        **shape,
    )


def _build_tree_config(
    spec: TreeSpec, binning: SimpleNamespace, weight_line: int
) -> SimpleNamespace:
    """Build a tree config that executors can deserialize without this package installed."""
    return SimpleNamespace(
        **vars(spec.settings),
        model_id=spec.model_id,
        tree_no=spec.tree_no,
        is_random=spec.settings.num_trees > 1,
        key=np.random.SeedSequence([spec.tree_no, spec.seed % 2**64]).generate_state(
            1, np.uint64
        )[0],
        binning=binning,
        weight_line=weight_line,
    )


def _to_blocks(
    rows: DataFrame,
    class_index: str,
    features: Sequence[str],
    trees_bc: Broadcast,
    seed: int,
) -> DataFrame:
    """Bin the rows within each partition into compressed blocks keyed by ``binning.kind``.

    Features are passed to Python as a single array, which for wide rows costs half as much as separate columns.
    """
    num_features = len(features)
    subsets = sorted({tree.binning.subset for tree in trees_bc.value})
    rows_per_block = VALUES_PER_BLOCK // (num_features + len(trees_bc.value))

    def bin_batch(batch: pa.RecordBatch, group_trees: list) -> np.ndarray:
        values, labels, bootstrap_bits = batch.filter(
            batch[group_trees[0].binning.subset]
        ).columns[:3]
        columns = list(values.flatten().to_numpy().reshape(-1, num_features).T.copy())
        for slot, categories in group_trees[0].binning.categories.items():
            order = np.argsort(categories)
            columns[slot] = order[np.searchsorted(categories[order], columns[slot])]
        return splits.to_block(
            columns, labels.to_numpy(), bootstrap_bits.to_numpy(), group_trees
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees_by_kind = defaultdict(list)
        buffers = defaultdict(list)
        for tree in trees_bc.value:
            trees_by_kind[tree.binning.kind].append(tree)

        def flush(kind: int) -> pa.RecordBatch:
            block = splits.compress_matrix(np.hstack(buffers.pop(kind)))
            return pa.record_batch(
                {"key": pa.array([kind], pa.int32()), "matrix": [block]}
            )

        with small_pages():
            for batch in batches:
                for kind, group_trees in trees_by_kind.items():
                    if (chunk := bin_batch(batch, group_trees)).size:
                        buffers[kind].append(chunk)
                        if (
                            sum(chunk.shape[1] for chunk in buffers[kind])
                            >= rows_per_block
                        ):
                            yield flush(kind)
            yield from map(flush, list(buffers))

    bootstrap_bits = random_bits([ROW_HASH], seed, "bootstrap").alias("_bits")
    projected_df = rows.select(
        to_double_array(features).alias("_values"),
        class_index,
        bootstrap_bits,
        *subsets,
    )
    return projected_df.mapInArrow(bin_partition, _MATRIX_SCHEMA)


def _route_blocks(
    blocks: DataFrame,
    trees_bc: Broadcast,
    node_splits: Mapping,
    nodes: Sequence,
    to_matrices: Callable,
) -> DataFrame:
    """Route each block's rows through the existing splits to ``nodes`` and convert them to compressed matrices.

    ``to_matrices`` receives an iterator of ``(key, tree, node, block, rows)``, one per block and node reached, and
    yields ``(key, matrix)``. The key is the node's index in ``nodes``.
    """
    routes = defaultdict(lambda: ({}, {}))
    for key, (tree_index, node) in enumerate(nodes):
        path_splits, target_keys = routes[tree_index]
        target_keys[node] = key
        while (node := node // 2) and node not in path_splits:
            path_splits[node] = node_splits[tree_index, node].slot, np.frombuffer(
                node_splits[tree_index, node].goes_left, bool
            )
    routes = blocks.sparkSession.sparkContext.broadcast(dict(routes))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for kind, matrix in zip(*batch.columns):
                block = splits.decompress_matrix(matrix.as_py())
                for tree_index, (path_splits, target_keys) in routes.value.items():
                    if (
                        tree := trees_bc.value[tree_index]
                    ).binning.kind == kind.as_py():
                        for node, rows in splits.route_block(
                            tree, block, path_splits, target_keys
                        ):
                            yield target_keys[node], tree, node, block, rows

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, matrices, buffered_bytes = [], [], 0
        with small_pages():
            for key, matrix in to_matrices(route_batches(batches)):
                keys.append(key)
                matrices.append(splits.compress_matrix(matrix))
                if (
                    buffered_bytes := buffered_bytes + len(matrices[-1])
                ) >= BYTES_PER_BATCH:
                    yield pa.record_batch(
                        {"key": pa.array(keys, pa.int32()), "matrix": matrices}
                    )
                    keys, matrices, buffered_bytes = [], [], 0
        if keys:
            yield pa.record_batch(
                {"key": pa.array(keys, pa.int32()), "matrix": matrices}
            )

    return blocks.mapInArrow(process_partition, _MATRIX_SCHEMA)


def _find_node_splits(
    blocks: DataFrame,
    trees_bc: Broadcast,
    node_splits: Mapping,
    nodes: Sequence,
    max_bytes: int,
) -> dict:
    """Find each node's best split, with its ``left`` and ``right`` class counts, in a single pass."""
    schema = StructType.fromDDL(
        "key int, slot int, threshold double, goes_left binary, gain double, left array<bigint>, right array<bigint>"
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_histograms(routed_blocks: Iterator[tuple]) -> Iterator[tuple]:
        histograms, buffered_bytes = {}, 0
        for key, *histogram_args in routed_blocks:
            counts = splits.histogram(*histogram_args)
            buffered_bytes += 0 if key in histograms else counts.nbytes
            histograms[key] = histograms[key] + counts if key in histograms else counts
            if buffered_bytes > max_bytes:
                yield from histograms.items()
                histograms, buffered_bytes = {}, 0
        yield from histograms.items()

    def select_split(group: pa.Table) -> pa.Table:
        tree_index, node = nodes[key := group["key"][0].as_py()]
        counts = sum(
            splits.decompress_matrix(matrix.as_py()) for matrix in group["matrix"]
        )
        best = splits.find_best_split(trees_bc.value[tree_index], node, counts)
        left, right = (
            child_counts[:, 0].astype(np.int64)
            for child_counts in (best.left, best.totals - best.left)
        )
        split = {
            "slot": best.slot[0],
            "threshold": best.threshold[0],
            "goes_left": best.goes_left.tobytes(),
        }
        row = {"key": key, **split, "gain": best.gain[0], "left": left, "right": right}
        return pa.Table.from_pylist([row], arrow_schema)

    num_tasks = min(len(nodes), blocks.sparkSession.sparkContext.defaultParallelism)
    histograms_df = _route_blocks(
        blocks, trees_bc, node_splits, nodes, aggregate_histograms
    ).repartitionById(num_tasks, "key")
    return {
        nodes[split.key]: split
        for split in histograms_df.groupBy("key")
        .applyInArrow(select_split, schema)
        .collect()
    }


def _grow_branches(
    blocks: DataFrame,
    trees_bc: Broadcast,
    node_splits: Mapping,
    branch_roots: Sequence,
    num_tasks: int,
) -> DataFrame:
    """Shuffle rows by branch and train each branch. Its nodes are numbered from 0 and labeled with its ``key``."""
    schema = StructType.fromDDL(f"{_TRAINED_NODE_SCHEMA}, key int, size int")
    arrow_schema = to_arrow_schema(schema)

    def extract_rows(routed_blocks: Iterator[tuple]) -> Iterator[tuple]:
        for key, tree, _, block, rows in routed_blocks:
            bins_and_class = block[: len(tree.binning.widths) + 1].take(rows, axis=1)
            yield key, np.vstack([bins_and_class, block[tree.weight_line].take(rows)])

    def train_branch(group: pa.Table) -> pa.Table:
        tree_index, root = branch_roots[key := group["key"][0].as_py()]
        tree = trees_bc.value[tree_index]
        with small_pages():
            block = np.hstack(
                [splits.decompress_matrix(matrix.as_py()) for matrix in group["matrix"]]
            )
            nodes = splits.grow_branch(tree, root, block)
        id_fields = {"model_id": tree.model_id, "tree_no": tree.tree_no, "key": key}
        nodes |= {
            name: np.full(len(nodes["node_no"]), value)
            for name, value in id_fields.items()
        }
        return pa.table(nodes).select(arrow_schema.names).cast(arrow_schema)

    routed_df = _route_blocks(
        blocks, trees_bc, node_splits, branch_roots, extract_rows
    ).repartitionById(num_tasks, "key")
    return routed_df.groupBy("key").applyInArrow(train_branch, schema)


def _attach_branches(
    branches: DataFrame,
    trees: Sequence,
    node_splits: Mapping,
    counts: Mapping,
    branch_roots: Sequence,
) -> DataFrame:
    """Merge upper nodes and branches into pruned trees with all nodes numbered in preorder.

    The bootstrap sample of a tiny table may be empty. Such a tree gets a count of 1 for every class, so its
    prediction is uniform.
    """
    root_info = {
        branch_roots[root.key]: root
        for root in branches.where("node_no = 0")[
            "key", "size", "class_counts"
        ].collect()
    }
    upper_nodes, offsets = [], []

    def build_subtree(
        tree_index: int, node: int, node_no: int, least_gain: float
    ) -> tuple[int, int | None]:
        """Prune a subtree and number it from ``node_no``. Return its size and its class (None unless a leaf)."""
        tree = trees[tree_index]
        split = node_splits.get((tree_index, node))
        root = root_info.get((tree_index, node))
        if root:
            offsets.append((root.key, node_no, least_gain))
            return root.size, np.argmax(root.class_counts) if root.size == 1 else None
        class_counts = counts.get((tree_index, node), [1] * tree.binning.classes)
        node_key = (tree.model_id, tree.tree_no, node_no)
        stats = (class_counts, node.bit_length() - 1, least_gain)
        if split:
            saved_lengths = (len(upper_nodes), len(offsets))
            least_gain = min(least_gain, split.gain)
            left_size, left_class = build_subtree(
                tree_index, 2 * node, node_no + 1, least_gain
            )
            right_size, right_class = build_subtree(
                tree_index, 2 * node + 1, node_no + 1 + left_size, least_gain
            )
            if left_class is None or left_class != right_class:
                codes = splits.left_codes(
                    tree, split.slot, np.frombuffer(split.goes_left, bool)
                )
                condition = (
                    split.slot,
                    split.threshold if codes is None else None,
                    codes,
                )
                upper_nodes.append(
                    (
                        *node_key,
                        node_no + 1,
                        node_no + 1 + left_size,
                        *condition,
                        split.gain,
                        *stats,
                    )
                )
                return 1 + left_size + right_size, None
            del upper_nodes[saved_lengths[0] :], offsets[saved_lengths[1] :]
        upper_nodes.append((*node_key, -1, -1, -1, None, None, 0.0, *stats))
        return 1, np.argmax(class_counts)

    for tree_index in range(len(trees)):
        build_subtree(tree_index, 1, 0, math.inf)
    spark = branches.sparkSession
    offset = F.col("offset")
    upper_nodes_df = create_small_table(
        spark, upper_nodes, _TRAINED_NODE_SCHEMA
    ).coalesce(1)
    node_id_columns = ("node_no", "left_no", "right_no")
    shifted_ids = {
        name: F.when(F.col(name) >= 0, F.col(name) + offset).otherwise(-1)
        for name in node_id_columns
    }
    return (
        branches.join(
            F.broadcast(
                create_small_table(
                    spark, offsets, "key int, offset int, crown_gain double"
                )
            ),
            "key",
        )
        .withColumns(shifted_ids | {"least_gain": F.least("least_gain", "crown_gain")})
        .select(*upper_nodes_df.columns)
        .union(upper_nodes_df)
    )
