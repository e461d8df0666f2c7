"""Task-level routines for deep trees: bin a block of rows, build class histograms, and select the best splits.

Binning, gain, tie-breaking and pruning follow MLlib, so a tree trained without random sampling matches MLlib's.
A block is a matrix with one column per training row, holding its bin for each feature slot, its class, and its
weight in each tree. Nodes use heap numbering: the root is 1, and node k has children 2k and 2k + 1.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Poisson(1) CDF: the probability that a bootstrap sample includes a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, expected_count: float, bins: int
) -> np.ndarray:
    """Return thresholds between distinct values that give at most ``bins`` bins of roughly equal frequency.

    As in MLlib, the number of zeros is inferred as ``expected_count`` minus the count of nonzero values.
    """
    values, counts = values[values != 0], counts[values != 0]
    if (zero_count := expected_count - counts.sum()) > 0.5:
        values = np.append(values, 0.0)
        counts = np.append(counts, zero_count)
    values, counts = np.sort(values), counts[np.argsort(values)]
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_counts, edges = np.cumsum(counts).tolist(), []
    target = stride = expected_count / bins
    for midpoint, prev_count, next_count in zip(
        midpoints.tolist(), cum_counts, cum_counts[1:]
    ):
        if abs(prev_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _mix64(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def to_block(
    columns: list[np.ndarray], label: np.ndarray, random_bits: np.ndarray, trees: list
) -> np.ndarray:
    """Build a block for trees that share a binning. A row's bootstrap weights depend only on its ``random_bits``."""
    binning = trees[0].binning
    block = np.ones((len(columns) + 1 + len(trees), len(label)), binning.dtype)
    for slot, values in enumerate(columns):
        if np.isnan(values).any():
            raise ValueError("Some training rows have NaN for a feature.")
        block[slot] = (
            values
            if slot in binning.categories
            else np.searchsorted(binning.edges[slot], values)
        )
    block[len(columns)] = label
    for tree in trees:
        if tree.is_random:
            hashes = _mix64(random_bits.view(np.uint64) ^ tree.key) >> np.uint64(11)
            block[tree.weight_line] = np.searchsorted(_POISSON_CDF, hashes / 2**53)
    return block


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of small integers with zstd, after grouping its bytes by significance (byte shuffle)."""
    planes = b"".join(
        (matrix >> 8 * byte).astype(np.uint8).tobytes()
        for byte in range(matrix.itemsize)
    )
    return np.array([*matrix.shape, matrix.itemsize], np.int64).tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_matrix(compressed: bytes) -> np.ndarray:
    """Restore a matrix from the output of ``compress_matrix``."""
    height, width, size = np.frombuffer(compressed, np.int64, 3).tolist()
    planes = np.frombuffer(
        pa.decompress(compressed[24:], height * width * size, "zstd"), np.uint8
    ).reshape(size, -1)
    matrix = planes[-1].astype(f"u{size}")
    for plane in planes[-2::-1]:
        matrix <<= 8
        matrix |= plane
    return matrix.reshape(height, width)


def route_block(
    tree: SimpleNamespace, block: np.ndarray, splits: Mapping, target_nodes: Mapping
) -> Iterator[tuple]:
    """Route a block's rows through ``splits``, yielding each non-empty target node and its row indices."""
    stack = [(1, np.flatnonzero(block[tree.weight_line] != 0))]
    while stack:
        node, rows = stack.pop()
        if len(rows) and node in target_nodes:
            yield node, rows
        elif len(rows) and node in splits:
            slot, goes_left = splits[node]
            left_mask = goes_left.take(block[slot].take(rows))
            stack += [
                (2 * node, rows.compress(left_mask)),
                (2 * node + 1, rows.compress(~left_mask)),
            ]


def _feature_subset_mask(tree: SimpleNamespace, nodes: np.ndarray) -> np.ndarray:
    """Return a (slot, node) mask of candidate features. Each random forest node samples sqrt(num_slots) of them."""
    num_slots = len(tree.binning.widths)
    if not tree.is_random:
        return np.ones((num_slots, len(nodes)), bool)
    hashes = _mix64(
        _mix64(nodes.astype(np.uint64) + tree.key)
        + np.arange(num_slots, dtype=np.uint64)[:, None]
    )
    return hashes <= np.sort(hashes, axis=0)[math.ceil(math.sqrt(num_slots)) - 1]


def histogram(
    tree: SimpleNamespace, node: int, block: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum the weights of ``rows`` by class and bin, concatenating the bins of the node's candidate features."""
    widths = tree.binning.widths
    classes = tree.binning.classes
    label = block[len(widths)].take(rows).astype(np.intp)
    weight = (
        block[tree.weight_line].take(rows).astype(float) if tree.is_random else None
    )
    counts = [
        np.bincount(
            label * widths[slot] + block[slot].take(rows),
            weight,
            classes * widths[slot],
        ).reshape(classes, -1)
        for slot in np.flatnonzero(_feature_subset_mask(tree, np.array([node])))
    ]
    return np.hstack(counts).astype(np.uint64)


def find_best_split(
    tree: SimpleNamespace, node: int, counts: np.ndarray
) -> SimpleNamespace:
    """Run ``_select_best_splits`` for a single node, given its aggregated histogram."""
    slots = np.flatnonzero(_feature_subset_mask(tree, np.array([node])))
    histograms = np.split(
        counts.astype(float), np.cumsum(tree.binning.widths[slots])[:-1], axis=1
    )
    totals = histograms[0].sum(axis=1, keepdims=True)
    candidates = []
    for slot, slot_counts in zip(slots[:, None], histograms):
        bins = np.flatnonzero(slot_counts.any(axis=0))
        candidates += _candidates(
            tree,
            totals,
            slot,
            np.zeros_like(bins),
            bins,
            slot_counts.take(bins, axis=1),
        )
    return _select_best_splits(tree, totals, candidates)


def _impurity(counts: np.ndarray, rows: np.ndarray, kind: str) -> np.ndarray:
    impurity = np.full(len(rows), float(kind == "gini"))
    probs = counts / np.maximum(rows, 1)
    for term in probs * (
        probs if kind == "gini" else np.log(np.maximum(probs, 1e-300)) / math.log(2)
    ):
        impurity -= term
    return impurity


def _inverse_cumsum(values: np.ndarray) -> np.ndarray:
    """Return the array whose cumulative sum is ``values``."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    return deltas


def _find_runs(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    bounds = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _find_near_best_splits(
    kind: str, totals: np.ndarray, owner: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splits that score within rounding error of their node's best, and their left class counts.

    A split is identified by the last (node, bin) cell on its left. Moving it past a cell changes the impurity only
    through the classes in that cell, so all splits can be scored with cumulative sums over the nonzero counts.
    Deep in a tree, there is only about one such count per cell.
    """
    num_cells, (starts, sizes) = len(owner), _find_runs(owner)
    totals = totals.take(owner[starts], axis=1)
    nonzero_idx = np.flatnonzero(counts != 0)
    weight = counts.take(nonzero_idx)
    cell = nonzero_idx - nonzero_idx // num_cells * num_cells
    cum_weight = weight.cumsum()
    cum_totals = totals.cumsum()
    rows = totals.sum(axis=0)
    lengths = _inverse_cumsum(cum_weight.searchsorted(cum_totals, "right"))
    right = cum_totals.repeat(lengths) - cum_weight
    left = totals.repeat(lengths) - right

    def cell_cumsum(deltas: np.ndarray) -> np.ndarray:
        return np.bincount(cell, deltas, num_cells).cumsum()

    num_right = rows.cumsum().repeat(sizes) - cell_cumsum(weight)
    num_left = rows.repeat(sizes) - num_right
    if kind == "gini":
        squares = (totals * totals).sum(axis=0)
        score = (
            cell_cumsum(weight * (2 * left - weight))
            - (squares.cumsum() - squares).repeat(sizes)
        ) / num_left
        score += (
            squares.cumsum().repeat(sizes) - cell_cumsum(weight * (2 * right + weight))
        ) / np.maximum(num_right, 1)
    else:
        score = cell_cumsum(
            _inverse_cumsum(
                _n_log_n(left) + _n_log_n(right) - _n_log_n(totals).repeat(lengths)
            )
        )
        score -= _n_log_n(num_left) + _n_log_n(num_right)

    tolerance = rows * (1e-9 + 1e-13 * rows)
    split_idx = np.flatnonzero(
        score >= (np.maximum.reduceat(score, starts) - tolerance).repeat(sizes)
    )
    split_idx = split_idx[num_right[split_idx] > 0]
    end_idx = nonzero_idx.searchsorted(
        np.arange(len(counts))[:, None] * num_cells + split_idx, "right"
    )
    offsets = (cum_totals.reshape(totals.shape) - totals).take(
        starts.searchsorted(split_idx, "right") - 1, axis=1
    )
    return split_idx, cum_weight.take(end_idx - 1) * (end_idx > 0) - offsets


def _build_splits(
    owner: np.ndarray,
    slot: np.ndarray,
    left: np.ndarray,
    last_bin: np.ndarray,
    sets: np.ndarray | None = None,
) -> SimpleNamespace:
    """Build a batch of candidate splits with their ``left`` class counts.

    A split's left child gets the bins up to ``last_bin``, or the bins flagged in its row of ``sets``.
    """
    return SimpleNamespace(
        owner=owner, slot=slot, left=left, last_bin=last_bin, sets=sets
    )


def _candidates(
    tree: SimpleNamespace,
    totals: np.ndarray,
    slot: np.ndarray,
    owner: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
) -> Iterator[SimpleNamespace]:
    """Yield candidate splits on each node's ``slot``, given non-empty bin counts sorted by node and bin."""
    is_continuous = slot >= 0
    for cat_slot in tree.binning.categories.keys() & set(slot.tolist()):
        is_continuous &= slot != cat_slot
        idx = np.flatnonzero((slot == cat_slot).take(owner))
        yield _categorical_splits(
            tree,
            totals,
            cat_slot,
            owner.take(idx),
            bins.take(idx),
            counts.take(idx, axis=1),
        )
    if is_continuous.any():
        split_idx, left = _find_near_best_splits(tree.impurity, totals, owner, counts)
        mask = is_continuous[owner[split_idx]]
        split_idx = split_idx[mask]
        yield _build_splits(
            owner[split_idx],
            slot[owner[split_idx]],
            left.compress(mask, axis=1),
            bins[split_idx],
        )


def _categorical_splits(
    tree: SimpleNamespace,
    totals: np.ndarray,
    slot: int,
    owner: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
) -> SimpleNamespace:
    """Return candidate splits for a categorical feature.

    Low-cardinality features try every subset. Otherwise, categories are ordered and split like a continuous feature.
    """
    starts, sizes = _find_runs(owner)
    node_idx = np.arange(len(starts)).repeat(sizes)
    shape = (len(starts), tree.binning.widths[slot])
    if (subsets := tree.binning.subsets.get(slot)) is not None:
        dense = np.zeros((len(counts), *shape))
        splittable = np.flatnonzero(sizes > 1)
        dense[:, node_idx, bins] = counts
        left = np.einsum("cnb,sb->cns", dense[:, splittable], subsets).reshape(
            len(counts), -1
        )
        owner = owner[starts[splittable]].repeat(len(subsets))
        sets = np.tile(subsets > 0, (len(splittable), 1))
    else:
        sort_key = (
            _impurity(counts, counts.sum(axis=0), tree.impurity)
            if len(counts) > 2
            else counts[-1]
        )
        order = np.lexsort((sort_key, owner))
        split_idx, left = _find_near_best_splits(
            tree.impurity, totals, owner, counts.take(order, axis=1)
        )
        bin_rank = np.full(shape, len(order))
        bin_rank[node_idx, bins[order]] = np.arange(len(order))
        owner = owner[split_idx]
        sets = bin_rank[node_idx[split_idx]] <= split_idx[:, None]
    return _build_splits(
        owner, np.full(len(owner), slot), left, np.full(len(owner), -1), sets
    )


def _select_best_splits(
    tree: SimpleNamespace, totals: np.ndarray, candidates: Iterable[SimpleNamespace]
) -> SimpleNamespace:
    """Select the first split with the highest gain for each node (a column of ``totals``).

    Nodes without a valid split get slot -1.
    """
    binning, nodes = tree.binning, totals.shape[1]
    best = SimpleNamespace(
        totals=totals,
        left=np.zeros_like(totals),
        gain=np.zeros(nodes),
        slot=np.full(nodes, -1),
    )
    best.threshold, best.goes_left = np.full(nodes, np.nan), np.zeros(
        (nodes, binning.widths.max()), bool
    )
    if not (batches := [splits for splits in candidates if len(splits.owner)]):
        return best
    owner, slot, left, last_bin = (
        np.hstack([getattr(splits, name) for splits in batches])
        for name in ("owner", "slot", "left", "last_bin")
    )

    rows = totals.sum(axis=0)
    num_left = left.sum(axis=0)
    gain = _impurity(totals, rows, tree.impurity).take(owner)
    parent_rows = rows.take(owner)
    for child_counts, child_rows in (
        (left, num_left),
        (totals.take(owner, axis=1) - left, parent_rows - num_left),
    ):
        gain -= (
            child_rows
            / parent_rows
            * _impurity(child_counts, child_rows, tree.impurity)
        )
    max_gain = np.full(nodes, float(tree.min_info_gain))
    np.maximum.at(max_gain, owner, gain)
    tied = np.flatnonzero((gain == max_gain.take(owner)) & (gain > 0))
    tied = tied[slot[tied].argsort(kind="stable")]
    node_idx, first_idx = np.unique(owner[tied], return_index=True)
    best_idx = tied[first_idx]

    best.slot[node_idx], best.gain[node_idx], best.left[:, node_idx] = (
        slot[best_idx],
        gain[best_idx],
        left[:, best_idx],
    )
    cont_idx = best_idx[last_bin[best_idx] >= 0]
    edge_offsets = np.cumsum([0, *map(len, binning.edges)])
    best.threshold[owner[cont_idx]] = np.concatenate(binning.edges)[
        edge_offsets[slot[cont_idx]] + last_bin[cont_idx]
    ]
    all_bins = np.arange(binning.widths.max(), dtype=binning.dtype)
    best.goes_left[owner[cont_idx]] = all_bins <= last_bin[cont_idx, None].astype(
        binning.dtype
    )
    for splits in batches:
        if splits.sets is not None:
            local_idx = best_idx[(best_idx >= 0) & (best_idx < len(splits.owner))]
            best.goes_left[splits.owner[local_idx], : splits.sets.shape[1]] = (
                splits.sets[local_idx]
            )
        best_idx = best_idx - len(splits.owner)
    return best


def _sum_class_weights(
    cell: np.ndarray, size: int, label: np.ndarray, weight: np.ndarray, classes: int
) -> tuple:
    """Return the non-empty cells in ``range(size)``, in ascending order, and their total weight per class."""
    if size * classes < len(cell):
        counts = np.bincount(label * size + cell, weight, classes * size).reshape(
            classes, size
        )
        cells = np.flatnonzero(counts.any(axis=0))
        return cells, counts.take(cells, axis=1)
    is_occupied = np.zeros(size, bool)
    compact_idx = np.empty(size, np.int32)
    is_occupied[cell] = True
    cells = np.flatnonzero(is_occupied)
    compact_idx[cells] = np.arange(len(cells), dtype=np.int32)
    counts = np.bincount(
        label * len(cells) + compact_idx.take(cell), weight, classes * len(cells)
    )
    return cells, counts.reshape(classes, len(cells))


def _partition_slots_by_density(
    tree: SimpleNamespace, block: np.ndarray
) -> SimpleNamespace:
    """Separate a subtree's non-constant features into dense features and sparse binary indicators.

    ``dense`` lists the dense slots; ``slot`` and ``row`` are the coordinates of the indicators' nonzero entries.
    """
    dense, sparse = [], {}
    for slot, (width, bins) in enumerate(zip(tree.binning.widths, block)):
        if (
            width == 2
            and slot not in tree.binning.categories
            and 4 * np.count_nonzero(bins) < len(bins)
        ):
            sparse[slot] = np.flatnonzero(bins != 0)
        elif bins.min() < bins.max():
            dense.append(slot)
    slot = np.array(list(sparse), np.intp).repeat(
        [len(rows) for rows in sparse.values()]
    )
    return SimpleNamespace(
        dense=np.array(dense, np.intp),
        slot=slot,
        row=np.concatenate([slot[:0], *sparse.values()]),
    )


def _level_candidates(
    tree: SimpleNamespace,
    block: np.ndarray,
    slots: SimpleNamespace | None,
    front: SimpleNamespace,
) -> Iterator[SimpleNamespace]:
    """Yield candidate splits for a level's open nodes. Rows are counted only for their node's feature subset."""
    widths = tree.binning.widths
    classes = tree.binning.classes
    num_nodes = len(front.open)
    if tree.is_random:
        slots_by_pass = (
            np.nonzero(_feature_subset_mask(tree, front.nodes[front.open]).T)[1]
            .reshape(num_nodes, -1)
            .T
        )
    else:
        slots_by_pass = slots.dense[:, None].repeat(num_nodes, axis=1)
    for node_slots in slots_by_pass:
        if tree.is_random:
            bins = block.take(
                (node_slots * block.shape[1]).take(front.place) + front.rows
            )
        else:
            bins = block[node_slots[0]].take(front.rows)
        width = int(widths[node_slots].max())
        slot = np.full(len(front.nodes), -1)
        cells, counts = _sum_class_weights(
            front.place * width + bins,
            num_nodes * width,
            front.label,
            front.weight,
            classes,
        )
        node_idx, slot[front.open] = cells // width, node_slots
        yield from _candidates(
            tree,
            front.totals,
            slot,
            front.open.take(node_idx),
            cells - node_idx * width,
            counts,
        )

    if not tree.is_random and len(slots.row):
        # Count all sparse indicators in one pass over their nonzero entries.
        node_idx = np.full(block.shape[1], -1)
        node_idx[front.rows] = front.place
        active = np.flatnonzero(node_idx.take(slots.row) >= 0)
        rows = slots.row.take(active)
        cell = node_idx.take(rows) * len(widths) + slots.slot.take(active)
        label = block[-2].take(rows).astype(np.intp)
        cells, right = _sum_class_weights(
            cell, num_nodes * len(widths), label, block[-1].take(rows), classes
        )
        owner = front.open.take(cells // len(widths))
        left = front.totals.take(owner, axis=1) - right
        valid = np.flatnonzero(left.any(axis=0))
        yield _build_splits(
            owner[valid],
            cells[valid] % len(widths),
            left.take(valid, axis=1),
            np.zeros_like(valid),
        )


def grow_branch(
    tree: SimpleNamespace, top: int, block: np.ndarray
) -> dict[str, object]:
    """Grow the subtree rooted at ``top`` from all its rows. ``block[-2]`` holds classes and ``block[-1]`` weights.

    The frontier (``front``) tracks the current level's nodes, the indices of those still ``open`` for splitting,
    the active rows, and each row's index among the open nodes (``place``).
    """
    front = SimpleNamespace(
        nodes=np.array([top]), open=np.array([0]), rows=np.arange(block.shape[1])
    )
    front.place, front.label, front.weight = (
        np.zeros_like(front.rows),
        block[-2].astype(int),
        block[-1].astype(float),
    )
    front.totals = np.bincount(front.label, front.weight, tree.binning.classes)[:, None]
    slots = None if tree.is_random else _partition_slots_by_density(tree, block)
    levels = []
    for depth in range(top.bit_length() - 1, tree.max_depth + 1):
        can_split = depth < tree.max_depth and len(front.open)
        level = _select_best_splits(
            tree,
            front.totals,
            _level_candidates(tree, block, slots, front) if can_split else (),
        )
        level.depth, level.inner = np.full(len(front.nodes), depth), np.flatnonzero(
            level.slot >= 0
        )
        level.left_codes = [None] * len(front.nodes)
        for node in np.flatnonzero(
            (level.slot >= 0) & np.isnan(level.threshold)
        ).tolist():
            level.left_codes[node] = left_codes(
                tree, int(level.slot[node]), level.goes_left[node]
            )
        levels.append(level)
        if not len(level.inner):
            break
        left = level.left[:, level.inner]
        front.totals = np.stack(
            [left, front.totals[:, level.inner] - left], axis=2
        ).reshape(len(left), -1)
        front.nodes = (2 * front.nodes[level.inner, None] + np.arange(2)).ravel()
        if depth + 1 < tree.max_depth:
            _advance_frontier(front, level, block)
        del level.goes_left
    return _prune_and_flatten(levels)


def _advance_frontier(
    front: SimpleNamespace, level: SimpleNamespace, block: np.ndarray
) -> None:
    """Route the rows through a level's splits, dropping those that reach a leaf or a pure node."""
    parents, front.open = front.open, np.flatnonzero(
        np.count_nonzero(front.totals, axis=0) > 1
    )
    child_idx = np.full((len(level.slot), 2), -1)
    child_idx[level.inner[front.open // 2], front.open % 2] = np.arange(len(front.open))
    bins = block.take(
        (level.slot[parents].clip(min=0) * block.shape[1]).take(front.place)
        + front.rows
    )
    goes_left = level.goes_left[parents].take(
        front.place * level.goes_left.shape[1] + bins
    )
    front.place = child_idx[parents].take(2 * front.place + ~goes_left)
    if len(active := np.flatnonzero(front.place >= 0)) < len(front.place):
        for name in ("rows", "place", "label", "weight"):
            setattr(front, name, getattr(front, name).take(active))


def left_codes(
    tree: SimpleNamespace, slot: int, goes_left: np.ndarray
) -> list[float] | None:
    """Return the sorted category values that a split sends left, or None if the feature isn't categorical."""
    values = tree.binning.categories.get(slot)
    return None if values is None else sorted(values[goes_left[: len(values)]].tolist())


def _prune_and_flatten(levels: list[SimpleNamespace]) -> dict[str, object]:
    """Flatten a subtree into columns, collapsing any split whose leaves all predict the same class into a leaf.

    ``size`` is the number of nodes in each node's subtree.
    """
    for level, next_level in zip(levels[::-1], [None, *levels[::-1]]):
        level.size, level.verdict = np.ones(len(level.slot), int), level.totals.argmax(
            axis=0
        )
        if next_level is not None:
            left = next_level.verdict[::2]
            right = next_level.verdict[1::2]
            level.verdict[level.inner] = prediction = np.where(left == right, left, -1)
            level.size[level.inner] += (prediction < 0) * (
                next_level.size[::2] + next_level.size[1::2]
            )

    node_no = np.array([0])
    least_gain = np.array([np.inf])
    for level, next_level in zip(levels, [*levels[1:], None]):
        level.node_no, level.least_gain = node_no, least_gain
        is_internal = (node_no >= 0) & (level.size > 1)
        level.left_no = np.where(is_internal, node_no + 1, -1)
        level.right_no = level.left_no.copy()
        if next_level is not None:
            level.right_no[level.inner] += (
                is_internal[level.inner] * next_level.size[::2]
            )
        node_no = np.stack([level.left_no, level.right_no], axis=1)[level.inner].ravel()
        least_gain = np.minimum(least_gain, level.gain)[level.inner].repeat(2)

    reachable = np.flatnonzero(np.hstack([level.node_no for level in levels]) >= 0)

    def gather(name: str) -> np.ndarray:
        return np.hstack([getattr(level, name) for level in levels])[..., reachable]

    is_leaf = gather("left_no") < 0
    totals = gather("totals")
    threshold = gather("threshold")
    codes = pa.array(
        [codes for level in levels for codes in level.left_codes],
        pa.list_(pa.float64()),
    )
    return {
        name: gather(name)
        for name in ("node_no", "left_no", "right_no", "depth", "least_gain", "size")
    } | {
        "slot": np.where(is_leaf, -1, gather("slot")),
        "threshold": pa.array(threshold, mask=is_leaf | np.isnan(threshold)),
        "left_codes": codes.take(pa.array(reachable, mask=is_leaf)),
        "gain": np.where(is_leaf, 0.0, gather("gain")),
        "class_counts": pa.FixedSizeListArray.from_arrays(
            totals.T.astype(np.int64).ravel(), len(totals)
        ),
    }
