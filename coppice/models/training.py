"""Reproducible, concurrent training of decision trees and random forests.

MLlib builds and shuffles a histogram for every open node in every partition, so a tree's cost scales with
nodes times partitions, even when partitions are small. Training data is therefore placed in a few large
partitions, and fits run concurrently to use the idle cores. Models whose ``max_depth`` allows too many nodes
for this approach are trained by ``deep_trees``. So is a single tree on a large dataset: the result is identical,
and it avoids shuffling, sorting and caching the rows as vectors.

A model depends only on its data, its settings and the seed; the cluster only affects how many fits run at once.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import groupby, product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.draws import DEFAULT_SEED, random_bits
from coppice.functions.values import all_not_null, is_missing, quoted
from coppice.models import deep_trees, mllib
from coppice.models.features import FeatureSet
from coppice.models.settings import DEFAULT_FOREST, DEFAULT_TREE, Settings
from coppice.models.trees import ANCESTRY_COLUMNS, NODE_SCHEMA, TREE_KEY, TreeModels
from coppice.operators.categories import CategoryIndex
from coppice.operators.sampling import ROW_HASH, add_row_hash
from coppice.sources.tables import create_small_table
from coppice.sources.workspace import (
    enable_checkpoints,
    materialize,
    create_scratch_folder,
)

# The partition count scales with the square root of the row count, balancing per-row cost against histogram cost,
# until partitions reach MAX_ROWS_PER_PARTITION.
MIN_PARTITIONS = 2
ROWS_PER_SQUARED_PARTITION = 15_000
MAX_ROWS_PER_PARTITION = 5_000_000

# Up to this depth, MLlib processes all nodes of a level in about one pass.
MAX_SHALLOW_DEPTH = 8

# Above this row count, building MLlib's vectors for a single tree costs more than binning the rows in place.
MAX_VECTOR_ROWS = 500_000


class _TrainingStats(NamedTuple):
    """Statistics from the first pass over the training data. Empty subsets are omitted."""

    classes: list
    rows: int
    subset_rows: dict[str, int]


class _TreeBatch(NamedTuple):
    """A contiguous range of one model's trees, trained in a single fit."""

    model_id: int
    subset: str
    settings: Settings
    trees: range


def fit_tree(
    train: DataFrame,
    label: str,
    features: FeatureSet,
    seed: int = DEFAULT_SEED,
    **overrides,
) -> TreeModels:
    """Fit one decision tree. Keyword arguments override fields of ``DEFAULT_TREE``."""
    return fit_models(
        train, label, features, [replace(DEFAULT_TREE, **overrides)], seed=seed
    )


def fit_forest(
    train: DataFrame,
    label: str,
    features: FeatureSet,
    seed: int = DEFAULT_SEED,
    **overrides,
) -> TreeModels:
    """Fit one random forest. Keyword arguments override fields of ``DEFAULT_FOREST``."""
    return fit_models(
        train, label, features, [replace(DEFAULT_FOREST, **overrides)], seed=seed
    )


def fit_models(
    train: DataFrame,
    label: str,
    features: FeatureSet,
    settings: Sequence[Settings],
    subsets: Sequence[Column] = (),
    seed: int = DEFAULT_SEED,
    *,
    fits_at_once: int | None = None,
    max_classes: int | None = None,
    keep_ancestry: bool = False,
) -> TreeModels:
    """Fit one model per combination of ``subsets`` and ``settings``, numbered from 0 in that order.

    ``subsets`` are filter conditions on ``train``; if none are given, all rows are used. Each model learns its
    categories from its own rows, and empty subsets are skipped. Raises ``ValueError`` if a label or feature
    value is missing, or if ``max_classes`` is set and the number of distinct labels exceeds it.

    The result is independent of the input's physical layout and of ``fits_at_once``, whose default targets two
    tasks per core. Rows stored with ``sampling.add_row_hash`` need one shuffle; other inputs need two.

    If ``keep_ancestry`` is set and all models are trained by ``deep_trees``, the nodes retain the columns
    that speed up ``prune_models``.
    """
    spark = train.sparkSession
    subset_flags = {
        f"_subset_{i}": condition
        for i, condition in enumerate(subsets or [F.lit(True)])
    }
    columns = [
        *features.names,
        label,
        *subset_flags,
        *({ROW_HASH} & set(train.columns)),
    ]
    rows = (
        features.prepare(train)
        .withColumns(subset_flags)
        .selectExpr(*map(quoted, columns))
    )
    stats = _collect_training_stats(
        rows, label, features, list(subset_flags), max_classes
    )
    batches = [
        _TreeBatch(
            model_id,
            subset,
            config,
            range(start, min(start + config.trees_per_fit, config.num_trees)),
        )
        for model_id, (subset, config) in enumerate(product(subset_flags, settings))
        if subset in stats.subset_rows
        for start in range(0, config.num_trees, config.trees_per_fit)
    ]
    label_type = rows.schema[label].dataType.simpleString()
    if not batches:
        return TreeModels(
            create_small_table(spark, [], NODE_SCHEMA),
            features,
            stats.classes,
            label_type,
        )

    partitions = _partition_count(stats.rows)
    threads = fits_at_once or math.ceil(
        2 * spark.sparkContext.defaultParallelism / partitions
    )
    indexes = _map_concurrently(
        spark,
        lambda name: features.learn_categories(rows.filter(name)),
        list(stats.subset_rows),
        threads,
    )
    _check_bins(batches, indexes)
    results = []
    if mllib_batches := [
        batch for batch in batches if _should_use_mllib(batch.settings, stats.rows)
    ]:
        partitioned_df = _repartition_deterministically(rows, partitions, seed)
        results.append(
            _fit_with_mllib(
                partitioned_df,
                label,
                stats.classes,
                features.names,
                indexes,
                mllib_batches,
                threads,
                seed,
            )
        )
    if deep_batches := [
        batch for batch in batches if not _should_use_mllib(batch.settings, stats.rows)
    ]:
        results.append(
            _fit_deep_trees(
                rows,
                label,
                stats,
                features.names,
                indexes,
                deep_batches,
                partitions,
                seed,
            )
        )
    drop_columns = [] if keep_ancestry and not mllib_batches else ANCESTRY_COLUMNS
    nodes = materialize(
        _union(table.drop(*drop_columns) for table, _ in results), "nodes"
    )
    batch_params = {
        batch: fit_params
        for _, by_batch in results
        for batch, fit_params in by_batch.items()
    }
    params = {
        model_id: mllib.model_params(
            [batch_params[batch] for batch in model_batches], partitions
        )
        for model_id, model_batches in groupby(batches, lambda batch: batch.model_id)
    }
    return TreeModels(nodes, features, stats.classes, label_type, params)


def _collect_training_stats(
    rows: DataFrame,
    label: str,
    features: FeatureSet,
    subsets: Sequence[str],
    max_classes: int | None,
) -> _TrainingStats:
    is_complete = all_not_null(features.names) & ~is_missing(rows.schema[label])
    counts_df = rows.groupBy(F.when(is_complete, F.col(label)).alias("value")).agg(
        F.count("*").alias("rows"), *(F.count_if(name).alias(name) for name in subsets)
    )
    class_counts = (
        counts_df.collect() if max_classes is None else counts_df.take(max_classes + 1)
    )
    if any(row.value is None for row in class_counts):
        raise ValueError(f"Some training rows lack {label} or a feature.")
    if max_classes is not None and len(class_counts) > max_classes:
        raise ValueError(
            f"{label} has more than {max_classes} values; it doesn't look like a class label."
        )
    subset_sizes = {name: sum(row[name] for row in class_counts) for name in subsets}
    return _TrainingStats(
        classes=sorted(row.value for row in class_counts),
        rows=sum(row.rows for row in class_counts),
        subset_rows={name: size for name, size in subset_sizes.items() if size},
    )


def _should_use_mllib(settings: Settings, rows: int) -> bool:
    is_large_tree = (
        settings.num_trees == 1 and settings.max_depth > 0 and rows > MAX_VECTOR_ROWS
    )
    return settings.max_depth <= MAX_SHALLOW_DEPTH and not is_large_tree


def _partition_count(rows: int) -> int:
    return math.ceil(
        max(
            MIN_PARTITIONS,
            math.sqrt(rows / ROWS_PER_SQUARED_PARTITION),
            rows / MAX_ROWS_PER_PARTITION,
        )
    )


def _repartition_deterministically(
    rows: DataFrame, partitions: int, seed: int
) -> DataFrame:
    """Repartition the rows evenly, including duplicates, and sort each partition by a content-based hash.

    MLlib samples by row position for bootstrapping and binning, so the layout is effectively part of the seed.
    """
    hashed_df = add_row_hash(rows).withColumn(
        ROW_HASH, random_bits([ROW_HASH], seed, "layout")
    )
    return (
        hashed_df.repartition(partitions, ROW_HASH)
        .sortWithinPartitions(ROW_HASH)
        .drop(ROW_HASH)
    )


def _check_bins(
    batches: Sequence[_TreeBatch], indexes: Mapping[str, CategoryIndex]
) -> None:
    for batch in batches:
        for name, values in indexes[batch.subset].values.items():
            if len(values) > batch.settings.max_bins:
                raise ValueError(
                    f"{name} has {len(values)} categories; max_bins must be at least that."
                )


def _fit_with_mllib(
    rows: DataFrame,
    label: str,
    classes: Sequence,
    features: Sequence[str],
    indexes: Mapping[str, CategoryIndex],
    batches: Sequence[_TreeBatch],
    fits_at_once: int,
    seed: int,
) -> tuple[DataFrame, dict[_TreeBatch, dict]]:
    """Fit the batches with MLlib, most expensive first, and return the combined node table and per-batch parameters.

    Each fit scans its input three times, so the feature vectors are built once and cached. Subsets with identical
    category indexes, as is typical for large subsets, share a vector column.
    """
    spark = rows.sparkSession
    enable_checkpoints(spark)
    scratch_dir = create_scratch_folder(spark, "fitted")

    category_indexes = list(indexes.values())
    vector_columns = {
        subset: f"_vector_{category_indexes.index(index)}"
        for subset, index in indexes.items()
    }
    vectors = {vector_columns[subset]: index for subset, index in indexes.items()}
    for column, index in vectors.items():
        rows = mllib.with_vector(rows, features, index, column)
    cached_df = (
        mllib.with_class_index(rows, label, classes, "_class")
        .select("_class", *vectors, *indexes)
        .persist()
    )

    def fit_batch(batch: _TreeBatch) -> mllib.FitResult:
        train_df = cached_df.filter(batch.subset).selectExpr(
            "_class AS label", f"{vector_columns[batch.subset]} AS features"
        )
        path = f"{scratch_dir}/model-{batch.model_id}-from-tree-{batch.trees.start}"
        return mllib.fit_trees(train_df, batch.settings, batch.trees, seed, path)

    try:
        cached_df.count()
        results = _map_concurrently(
            spark,
            fit_batch,
            sorted(batches, key=lambda batch: -batch.settings.max_bins),
            fits_at_once,
        )
    finally:
        cached_df.unpersist()

    node_dfs = {
        batch: result.nodes.withColumn("model_id", F.lit(batch.model_id))
        for batch, result in results.items()
    }
    tables = []
    for column, index in vectors.items():
        combined_df = _union(
            nodes
            for batch, nodes in node_dfs.items()
            if vector_columns[batch.subset] == column
        )
        tables.append(mllib.to_node_table(combined_df, classes, features, index))
    return _union(tables), {batch: result.params for batch, result in results.items()}


def _fit_deep_trees(
    rows: DataFrame,
    label: str,
    stats: _TrainingStats,
    features: Sequence[str],
    indexes: Mapping[str, CategoryIndex],
    batches: Sequence[_TreeBatch],
    partitions: int,
    seed: int,
) -> tuple[DataFrame, dict[_TreeBatch, dict]]:
    """Like ``_fit_with_mllib``, but all trees share each pass over the data.

    The returned parameters count only the trees actually present in the node table.
    """
    tree_specs = [
        deep_trees.TreeSpec(
            batch.model_id,
            tree_no,
            batch.subset,
            batch.settings,
            mllib.derive_fit_seed(seed, batch.trees),
        )
        for batch in batches
        for tree_no in batch.trees
    ]
    hashed_df = mllib.with_class_index(
        add_row_hash(rows), label, stats.classes, "_class"
    )
    layout_df = _repartition_deterministically(
        hashed_df.select(ROW_HASH, F.col(ROW_HASH).alias("_tag"), *indexes),
        partitions,
        seed,
    )
    nodes = deep_trees.grow_trees(
        hashed_df,
        layout_df,
        "_class",
        len(stats.classes),
        features,
        indexes,
        stats.subset_rows,
        tree_specs,
        partitions,
        seed,
    )
    tree_keys = set(map(tuple, nodes.filter("node_no = 0").select(*TREE_KEY).collect()))

    def get_params(batch: _TreeBatch) -> dict:
        num_trained = sum(
            (batch.model_id, tree_no) in tree_keys for tree_no in batch.trees
        )
        return mllib.estimator_params(batch.settings, batch.trees[:num_trained], seed)

    return nodes, {batch: get_params(batch) for batch in batches}


def _map_concurrently(
    spark: SparkSession, work: Callable, items: Sequence, threads: int
) -> dict:
    """Map each item to its result, submitting Spark jobs from threads that inherit the caller's job group."""
    pool = ThreadPoolExecutor(threads)
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(work), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)
