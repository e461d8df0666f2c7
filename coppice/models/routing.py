"""Vectorized traversal of broadcast trees within a task, advancing a batch of rows one level at a time."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The size of a node as a table row, and its minimum size when packed.
BYTES_PER_NODE = 48
BYTES_PER_PACKED_NODE = 24

# Probabilities within this tolerance of the maximum count as ties, so summation order can't change the prediction.
PROBABILITY_TOLERANCE = 1e-9

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_packed_parts(
    parts: Iterable[dict[str, np.ndarray]], max_bytes: int
) -> SimpleNamespace | None:
    """Concatenate ``pack_part`` results into flat arrays, or return None if they would exceed ``max_bytes``.

    Each row of ``steps`` holds a node's feature slot, split index and child indices. The split index is an index into
    ``thresholds`` for a continuous split, or the bitwise complement of a ``goes_right`` row index for a categorical
    split. Thresholds and class counts are deduplicated within each part.
    """
    chunks = defaultdict(list)
    offsets = Counter()
    total_bytes = 0
    for part in parts:
        steps = part["steps"]
        steps[:, 1] += np.where(
            steps[:, 1] < 0, -offsets["set_slot"], offsets["thresholds"]
        )
        steps[:, 2:] += offsets["steps"]
        for index_key, target_key in (
            ("roots", "steps"),
            ("count_no", "counts"),
            ("owner", "set_slot"),
        ):
            part[index_key] = part[index_key] + offsets[target_key]
        for name, values in part.items():
            chunks[name].append(values)
            offsets[name] += len(values)
            total_bytes += values.nbytes
        if total_bytes > max_bytes:
            return None
    trees = {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}
    order = np.lexsort((trees["tree_nos"], trees["model_ids"]))
    trees |= {name: trees[name][order] for name in ("roots", "model_ids", "tree_nos")}

    # ``goes_right`` has one row per categorical split and one column per code listed by any split on that slot.
    # The last column is the fallback for all other codes.
    split_slots, split_idx, left_codes = (
        trees.pop(name) for name in ("set_slot", "owner", "listed")
    )
    codes = {
        int(slot): np.unique(left_codes[split_slots[split_idx] == slot])
        for slot in np.unique(split_slots[split_idx])
    }
    goes_right = np.ones(
        (len(split_slots), max(map(len, codes.values()), default=0) + 1), bool
    )
    for slot, slot_codes in codes.items():
        slot_mask = split_slots[split_idx] == slot
        goes_right[
            split_idx[slot_mask], np.searchsorted(slot_codes, left_codes[slot_mask])
        ] = False
    return SimpleNamespace(**trees, codes=codes, goes_right=goes_right)


def pack_part(nodes: pa.Table, num_classes: int) -> dict[str, np.ndarray]:
    """Pack a batch of complete trees into arrays, with indices relative to the start of this part."""
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("model_id", "tree_no", "node_no")]
    )
    node_no = nodes["node_no"].to_numpy()
    slot = nodes["slot"].to_numpy()
    roots = np.flatnonzero(node_no == 0)

    tree_offset = np.cumsum(node_no == 0) << 32
    child_keys = np.stack(
        [tree_offset + nodes[side].to_numpy() for side in ("left_no", "right_no")],
        axis=1,
    )
    child_idx = np.searchsorted(tree_offset + node_no, child_keys)
    thresholds, threshold_idx = np.unique(
        nodes["threshold"].to_numpy(), return_inverse=True
    )
    is_categorical = nodes["left_codes"].is_valid().to_numpy()
    categorical_idx = np.cumsum(is_categorical) - 1
    split_idx = np.where(is_categorical, ~categorical_idx, threshold_idx)

    counts = pc.list_flatten(nodes["class_counts"]).to_numpy().astype(np.int64)
    binary_counts = pa.Array.from_buffers(
        pa.binary(8 * num_classes), len(nodes), [None, pa.py_buffer(counts)]
    )
    count_idx = binary_counts.dictionary_encode().indices.to_numpy()
    counts = counts.reshape(len(nodes), num_classes)[
        np.unique(count_idx, return_index=True)[1]
    ]
    count_dtype = np.min_scalar_type(counts.sum(axis=1).max(initial=0))
    return {
        "roots": roots,
        "model_ids": nodes["model_id"].to_numpy()[roots],
        "tree_nos": nodes["tree_no"].to_numpy()[roots],
        "node_no": node_no,
        "steps": np.column_stack([slot, split_idx, child_idx]).astype(np.int32),
        "thresholds": thresholds,
        "count_no": count_idx,
        "counts": counts.astype(count_dtype),
        "totals": counts.sum(axis=1, keepdims=True).astype(count_dtype),
        "set_slot": slot[is_categorical],
        "owner": categorical_idx[
            pc.list_parent_indices(nodes["left_codes"]).to_numpy()
        ].astype(np.int32),
        "listed": pc.list_flatten(nodes["left_codes"]).to_numpy(),
    }


def _class_probabilities(trees: SimpleNamespace, node_idx: np.ndarray) -> np.ndarray:
    """Return the class probabilities of the nodes at the given indices."""
    count_idx = trees.count_no.take(node_idx)
    return trees.counts.take(count_idx, axis=0) / trees.totals.take(count_idx, axis=0)


def _to_feature_matrix(columns: tuple[pa.Array, ...]) -> np.ndarray:
    """Stack the columns into a (rows, features) matrix, converting nulls to NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns],
        axis=1,
        dtype=np.float64,
    )


def _leaf_positions(trees: SimpleNamespace, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per tree with the index of the leaf that each row reaches."""
    code_columns = np.full(matrix.shape, -1)
    for slot, slot_codes in trees.codes.items():
        code_idx = np.searchsorted(slot_codes, matrix[:, slot]).clip(
            max=len(slot_codes) - 1
        )
        code_columns[:, slot] = np.where(
            slot_codes[code_idx] == matrix[:, slot], code_idx, -1
        )

    for root in trees.roots:
        node_idx = np.full(len(matrix), root)
        row_idx = np.arange(len(matrix))
        steps = trees.steps.take(node_idx, axis=0)
        while (active_idx := np.flatnonzero(steps[:, 0] >= 0)).size:
            if len(active_idx) < len(row_idx):
                row_idx = row_idx.take(active_idx)
                steps = steps.take(active_idx, axis=0)
            flat_idx = row_idx * matrix.shape[1] + steps[:, 0]
            split_idx = steps[:, 1].astype(np.intp)
            goes_right = matrix.take(flat_idx) > trees.thresholds.take(
                np.maximum(split_idx, 0)
            )
            categorical_idx = np.flatnonzero(split_idx < 0)
            goes_right[categorical_idx] = trees.goes_right[
                ~split_idx[categorical_idx],
                code_columns.take(flat_idx[categorical_idx]),
            ]
            node_idx[row_idx] = child_idx = steps.take(
                np.arange(2, steps.size, 4) + goes_right
            )
            steps = trees.steps.take(child_idx, axis=0)
        yield node_idx


def _argmax_class(probability: np.ndarray) -> np.ndarray:
    """Return each row's most probable class index, choosing the lowest on a tie within the tolerance."""
    return (
        probability >= probability.max(axis=1, keepdims=True) - PROBABILITY_TOLERANCE
    ).argmax(axis=1)


def _to_list_array(
    values: pa.Array, num_lists: int, list_size: int, null: np.ndarray | None = None
) -> pa.Array:
    """Split a flat array into ``num_lists`` lists of ``list_size`` elements."""
    offsets = pa.array(np.arange(num_lists + 1) * list_size, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if null is None else pa.array(null)
    )


def leaves(trees: SimpleNamespace, columns: tuple[pa.Array, ...]) -> pa.Array:
    """Return a list of ``model_id, tree_no, leaf_no`` structs per row. ``leaf_no`` is null if a feature is missing."""
    matrix = _to_feature_matrix(columns)
    leaf_no = np.empty((len(matrix), len(trees.roots)), np.int32)
    for tree_idx, leaf_idx in enumerate(_leaf_positions(trees, matrix)):
        leaf_no[:, tree_idx] = trees.node_no[leaf_idx]
    null_mask = np.isnan(matrix).any(axis=1).repeat(len(trees.roots))
    fields = {
        "model_id": np.tile(trees.model_ids, len(matrix)),
        "tree_no": np.tile(trees.tree_nos, len(matrix)),
        "leaf_no": pa.array(leaf_no.ravel(), mask=null_mask),
    }
    return _to_list_array(pa.record_batch(fields).to_struct_array(), *leaf_no.shape)


def votes(
    trees: SimpleNamespace,
    columns: tuple[pa.Array, ...],
    staged: bool,
    with_probability: bool,
) -> pa.Array:
    """Return a list of ``model_id, num_trees, class_index`` structs per row, optionally with ``probability``.

    There is one entry per model or, if ``staged``, one cumulative entry per tree. The class index and
    probabilities are null if a feature is missing.
    """
    matrix = _to_feature_matrix(columns)
    emit_mask = staged | (np.roll(trees.tree_nos, -1) == 0)
    shape = (len(matrix), int(emit_mask.sum()))
    class_index = np.empty(shape, np.int32)
    probability = np.empty((*shape, trees.counts.shape[1] if with_probability else 0))

    output_idx, probability_sum = 0, 0.0
    for tree_no, should_emit, leaf_idx in zip(
        trees.tree_nos, emit_mask, _leaf_positions(trees, matrix)
    ):
        probability_sum = _class_probabilities(trees, leaf_idx) + (
            probability_sum if tree_no else 0.0
        )
        if should_emit:
            mean_probability = probability_sum / (tree_no + 1)
            class_index[:, output_idx] = _argmax_class(mean_probability)
            if with_probability:
                probability[:, output_idx] = mean_probability
            output_idx += 1

    null_mask = np.isnan(matrix).any(axis=1).repeat(shape[1])
    fields = {
        "model_id": np.tile(trees.model_ids[emit_mask], len(matrix)),
        "num_trees": np.tile(trees.tree_nos[emit_mask] + 1, len(matrix)),
        "class_index": pa.array(class_index.ravel(), mask=null_mask),
    }
    if with_probability:
        values = pa.array(probability.ravel())
        fields["probability"] = _to_list_array(
            values, class_index.size, probability.shape[2], null=null_mask
        )
    return _to_list_array(pa.record_batch(fields).to_struct_array(), *shape)


def contributions(trees: SimpleNamespace, columns: tuple[pa.Array, ...]) -> pa.Array:
    """Return a list of ``model_id, class_index, probability, base_probability, credits`` structs per row.

    ``credits`` holds one contribution per feature slot. The class index is null if a feature is missing.
    """
    matrix = _to_feature_matrix(columns)
    model_ids, tree_counts = np.unique(trees.model_ids, return_counts=True)
    shape = (len(matrix), len(model_ids))
    class_index = np.empty(shape, np.int32)
    probability = np.empty(shape)
    base_probability = np.empty(shape)
    contribs = np.empty((*shape, matrix.shape[1]))

    leaf_iter = _leaf_positions(trees, matrix)
    for model_idx, (model_id, num_trees) in enumerate(zip(model_ids, tree_counts)):
        model_leaves = list(islice(leaf_iter, num_trees))
        mean_probability = (
            sum(_class_probabilities(trees, leaf_idx) for leaf_idx in model_leaves)
            / num_trees
        )
        class_index[:, model_idx] = predicted_class = _argmax_class(mean_probability)
        probability[:, model_idx] = mean_probability[
            np.arange(len(matrix)), predicted_class
        ]
        base_probability[:, model_idx] = _class_probabilities(
            trees, trees.roots[trees.model_ids == model_id]
        ).mean(axis=0)[predicted_class]
        contribs[:, model_idx] = (
            sum(
                _path_contributions(trees, leaf_idx, predicted_class, matrix.shape[1])
                for leaf_idx in model_leaves
            )
            / num_trees
        )

    fields = {
        "model_id": np.tile(model_ids, len(matrix)),
        "class_index": pa.array(
            class_index.ravel(), mask=np.isnan(matrix).any(axis=1).repeat(shape[1])
        ),
        "probability": probability.ravel(),
        "base_probability": base_probability.ravel(),
        "credits": _to_list_array(
            pa.array(contribs.ravel()), class_index.size, matrix.shape[1]
        ),
    }
    return _to_list_array(pa.record_batch(fields).to_struct_array(), *shape)


def _path_contributions(
    trees: SimpleNamespace,
    node_idx: np.ndarray,
    class_index: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Traverse from each row's leaf to the root, attributing each change in class probability to the split feature."""
    if not hasattr(trees, "parent"):
        internal_idx, trees.parent = np.flatnonzero(trees.steps[:, 0] >= 0), np.full(
            len(trees.steps), -1, np.int32
        )
        trees.parent[trees.steps[internal_idx, 2:]] = internal_idx[:, None]
    contribs = np.zeros((len(node_idx), num_features))
    row_idx = np.arange(len(node_idx))
    while (active_idx := np.flatnonzero(trees.parent[node_idx] >= 0)).size:
        row_idx = row_idx[active_idx]
        child_idx = node_idx[active_idx]
        node_idx = trees.parent[child_idx]
        class_selector = (np.arange(len(row_idx)), class_index[row_idx])
        contribs[row_idx, trees.steps[node_idx, 0]] += (
            _class_probabilities(trees, child_idx)[class_selector]
            - _class_probabilities(trees, node_idx)[class_selector]
        )
    return contribs
