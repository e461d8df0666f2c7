"""Tree models stored as a table of nodes."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from io import BytesIO
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import array_literal
from coppice.models import routing
from coppice.models.features import FeatureSet
from coppice.models.task_memory import small_pages
from coppice.sources import filesystem
from coppice.sources.workspace import materialize

TREE_KEY = ["model_id", "tree_no"]
NODE_KEY = [*TREE_KEY, "node_no"]

NODE_SCHEMA = (
    "model_id bigint, tree_no int, node_no int, left_no int, right_no int, slot int, "
    "threshold double, left_codes array<double>, gain double, class_counts array<bigint>"
)

# Columns derived from a node's ancestors: the number of splits above it and their minimum gain.
ANCESTRY_COLUMNS = ["depth", "least_gain"]
ANCESTRY_SCHEMA = "depth int, least_gain double"

MAX_BROADCAST_BYTES = 256 * 2**20

# Nodes are much larger as rows than as packed arrays, so above this size they are packed on the executors,
# a few complete trees per task.
BYTES_PER_FETCH = 48 * 2**20
MAX_FETCHED_TREE_BYTES = 256 * 2**20

JUMPS_PER_PASS = 5
PATH_FIELDS = ("node_no", "slot", "threshold", "left_codes", "gain", "class_here")


def is_leaf() -> Column:
    """Return a condition that is true for nodes with no children."""
    return F.col("left_no") < 0


def node_row_count() -> Column:
    """Return the number of training rows that reached a node."""
    return F.aggregate(
        "class_counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )


def with_paths(nodes: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add each node's ``depth`` and ``path``, an array of ``fields`` and ``went_left`` per ancestor, root first.

    Uses pointer jumping: each node repeatedly prepends the previous pass's path of its highest known ancestor.
    The number of passes is logarithmic in the depth: one pass reaches depth 5, and two reach depth 30.
    """

    def build_edge(child_col: str, went_left: bool) -> Column:
        path = F.array(F.struct(*fields, F.lit(went_left).alias("went_left")))
        return F.struct(
            F.col(child_col).alias("node_no"),
            F.col("node_no").alias("top"),
            path.alias("path"),
        )

    edges = nodes.filter(~is_leaf()).select(
        *TREE_KEY,
        F.inline(F.array(build_edge("left_no", True), build_edge("right_no", False))),
    )
    paths = nodes.withColumns(
        {"top": F.col("node_no"), "path": F.array().cast(edges.schema["path"].dataType)}
    )
    prev_paths, prev_unresolved_count = edges, None
    while True:
        ancestors = prev_paths.selectExpr(
            *TREE_KEY, "node_no AS top", "top AS next_top", "path AS upper_path"
        )
        updates = {
            "top": F.coalesce("next_top", "top"),
            "path": F.coalesce(F.concat("upper_path", "path"), "path"),
        }
        for _ in range(JUMPS_PER_PASS):
            paths = (
                paths.join(ancestors, [*TREE_KEY, "top"], "left")
                .withColumns(updates)
                .drop("next_top", "upper_path")
            )
        paths = prev_paths = materialize(paths, "paths")
        unresolved_count = paths.filter(F.col("top") != 0).count()
        if not unresolved_count:
            return paths.drop("top").withColumn("depth", F.size("path"))
        if unresolved_count == prev_unresolved_count:
            raise ValueError(
                f"{unresolved_count} nodes aren't connected to the root of their tree."
            )
        prev_unresolved_count = unresolved_count


@dataclass(frozen=True, eq=False)
class TreeModels:
    """One or more trees or forests that share the same features and classes.

    Attributes:
        nodes: One row per node, matching ``NODE_SCHEMA``. Trees are numbered from 0 and node 0 is the root.
            A leaf has -1 for its children and slot. An internal node routes a row left if the feature in
            ``slot`` is at most ``threshold`` or, when that is null, is in ``left_codes``. Both hold raw
            feature values, so applying a model does not require a category index.
        features: The feature definitions that the slots refer to.
        classes: The label values in ascending order, matching the order of ``class_counts``.
        label_type: The Spark SQL type of the label and the predictions.
        params: The MLlib training parameters by model id, where known.
    """

    nodes: DataFrame
    features: FeatureSet
    classes: Sequence
    label_type: str = "int"
    params: Mapping[int, Mapping[str, object]] = field(default_factory=dict)

    @classmethod
    def from_table(
        cls, nodes: DataFrame, features: FeatureSet, classes: Sequence
    ) -> "TreeModels":
        """Build models from a node table with categorical splits on one-hot group codes and thresholds elsewhere."""
        is_categorical = F.col("slot") >= len(features.columns)
        split_cols = {
            "threshold": F.when(~is_leaf() & ~is_categorical, F.col("threshold")),
            "left_codes": F.when(
                is_categorical, F.col("left_codes").cast("array<double>")
            ),
        }
        return cls(nodes.withColumns(split_cols), features, classes)

    def to_table(self, classes: Sequence) -> DataFrame:
        """Return the nodes in ``from_table`` format, with nulls filled and a count for each of ``classes``."""
        if self.features.max_categories is not None or not set(self.classes) <= set(
            classes
        ):
            raise ValueError(
                "Such a table tests only one-hot codes by sets, and lists every class of its models."
            )
        counts = {
            value: F.col("class_counts")[index]
            for index, value in enumerate(self.classes)
        }
        filled_cols = {
            "threshold": F.coalesce("threshold", F.lit(0.0)),
            "left_codes": F.coalesce("left_codes", F.array()).cast("array<int>"),
            "class_counts": F.array(
                *(counts.get(value, F.lit(0)) for value in classes)
            ).cast("array<bigint>"),
        }
        return self.nodes.withColumns(filled_cols)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModels":
        """Load models from a folder written by ``save``."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes")
        params = {
            int(model_id): values for model_id, values in metadata["params"].items()
        }
        return cls(
            nodes,
            FeatureSet(**metadata["features"]),
            metadata["classes"],
            metadata["label_type"],
            params,
        )

    def save(self, folder: str) -> None:
        """Write the nodes and metadata (features, classes, label type and parameters) to a new folder."""
        metadata = {
            "features": asdict(self.features),
            "classes": self.classes,
            "label_type": self.label_type,
            "params": self.params,
        }
        self.nodes.write.parquet(f"{folder}/nodes")
        filesystem.write_text(
            self.nodes.sparkSession,
            f"{folder}/model.json",
            json.dumps(metadata, indent=2),
        )

    def only(self, model_id: int | None) -> "TreeModels":
        """Return the model with the given id."""
        params = {model_id: self.params[model_id]} if model_id in self.params else {}
        return replace(
            self, nodes=self.nodes.filter(F.col("model_id") == model_id), params=params
        )

    def newest(self) -> "TreeModels":
        """Return the model with the highest id."""
        return self.only(self.nodes.agg(F.max("model_id")).first()[0])

    def single_trees(self) -> "TreeModels":
        """Return the single-tree models, excluding forests."""
        forest_ids = self.nodes.filter("tree_no = 1 AND node_no = 0").select("model_id")
        return replace(self, nodes=self.nodes.join(forest_ids, "model_id", "left_anti"))

    def class_at(self, index: Column) -> Column:
        """Return the label value at a zero-based index into ``classes``."""
        return F.get(
            array_literal(self.classes, f"array<{self.label_type}>"), index.cast("int")
        )

    def feature_at(self, slot: Column) -> Column:
        """Return the feature name for a slot, or null for a leaf."""
        return F.get(array_literal(self.features.names), slot)

    def node_prediction(self) -> Column:
        """Return a node's majority training class, breaking ties by the lowest label value."""
        return self.class_at(
            F.array_position("class_counts", F.array_max("class_counts")) - 1
        )

    @cached_property
    def paths(self) -> DataFrame:
        """The nodes with their ``prediction``, ``depth`` and a ``path`` of ``PATH_FIELDS``, materialized on first use.

        In each path element, ``class_here`` is that ancestor's prediction.
        """
        nodes = self.nodes.withColumn("class_here", self.node_prediction())
        return with_paths(nodes, PATH_FIELDS).withColumnRenamed(
            "class_here", "prediction"
        )

    @cached_property
    def tested_slots(self) -> set[int]:
        """The feature slots used in at least one split."""
        return set(
            self.nodes.filter(F.col("slot") >= 0).agg(F.collect_set("slot")).first()[0]
        )

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """A broadcast of the nodes packed for in-memory routing, or None if they exceed ``MAX_BROADCAST_BYTES``."""
        row_bytes = (
            routing.BYTES_PER_NODE
            + 8 * len(self.classes)
            + 8 * F.zeroifnull(F.array_size("left_codes"))
        )
        tree_sizes = self.nodes.groupBy(*TREE_KEY).agg(
            F.count("*").alias("nodes"), F.sum(row_bytes).alias("bytes")
        )
        node_count, total_bytes, max_tree_bytes = (
            tree_sizes.agg(F.sum("nodes"), F.sum("bytes"), F.max("bytes"))
            .fillna(0)
            .first()
        )
        if (
            node_count * routing.BYTES_PER_PACKED_NODE > MAX_BROADCAST_BYTES
            or max_tree_bytes > MAX_FETCHED_TREE_BYTES
        ):
            return None
        if total_bytes < BYTES_PER_FETCH:
            packed_part = routing.pack_part(
                self.nodes.drop("gain").toArrow(), len(self.classes)
            )
            packed = routing.merge_packed_parts([packed_part], MAX_BROADCAST_BYTES)
        else:
            packed = _pack_in_tasks(
                self.nodes.drop("gain"),
                len(self.classes),
                total_bytes // BYTES_PER_FETCH + 1,
            )
        return (
            None
            if packed is None
            else self.nodes.sparkSession.sparkContext.broadcast(packed)
        )


def _pack_in_tasks(
    nodes: DataFrame, class_count: int, min_partitions: int
) -> SimpleNamespace | None:
    """Pack complete trees in parallel. The driver collects only the packed parts, and only if they fit a broadcast."""
    num_partitions = max(
        min_partitions, nodes.sparkSession.sparkContext.defaultParallelism
    )
    partition_id = F.pmod(
        F.pmod("model_id", num_partitions) + F.col("tree_no"), num_partitions
    ).cast("int")

    def pack_partition(trees: pa.Table) -> pa.Table:
        with small_pages():
            np.savez(archive := BytesIO(), **routing.pack_part(trees, class_count))
        return pa.table({"arrays": [archive.getvalue()]})

    partitioned = nodes.withColumn("_part", partition_id).repartitionById(
        num_partitions, "_part"
    )
    packed = (
        partitioned.groupBy("_part")
        .applyInArrow(pack_partition, "arrays binary")
        .persist()
    )
    try:
        if packed.agg(F.sum(F.octet_length("arrays"))).first()[0] > MAX_BROADCAST_BYTES:
            return None
        archives = packed.collect()
    finally:
        packed.unpersist()
    with small_pages():
        return routing.merge_packed_parts(
            (dict(np.load(BytesIO(row.arrays))) for row in archives),
            MAX_BROADCAST_BYTES,
        )
