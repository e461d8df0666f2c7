"""Near-duplicate document detection using an exact Jaccard self-join on shingle sets with grouped prefix filtering.

When shingles are sorted by ascending frequency, any two similar sets share a shingle in their short *prefixes*.

1. Shingles are sorted by estimated document frequency (see ``count_min``). Shingles that occur once cannot match
   and are only counted. Documents whose prefix contains only such shingles are pruned.
2. Identical sets are linked to their lowest-ID document, which acts as their representative. Sets with the same
   size and prefix form one *group*.
3. Groups with compatible sizes that share a prefix shingle are assigned to the same *cell*. The cell is keyed by the
   first group with that shingle, so a cluster of near-duplicates maps to a few cells rather than one per shingle.
4. Tasks filter the group pairs in each cell, expand the remaining candidates, and verify their members' overlap.
   They skip members that are already connected and emit a spanning forest instead of all matching pairs.
5. A cell too large for one task is first processed in chunks, with a few sets replicated to every chunk. Only sets
   outside its largest component are then compared against all chunks. This preserves the connected components,
   and a cluster of near-duplicates takes linear work to the extent that it is connected.

Shingles are compared by 64-bit hash. For two sets of 10,000 shingles, the collision probability is below 10^-11.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    counts_to_offsets,
    argsort_within_groups,
    concat_ranges,
    from_binary_array,
    segment_sums,
)
from coppice.llm.blocks import BLOCK_BYTES, Block, Blocks
from coppice.llm.components import connected_components
from coppice.llm.count_min import CountMinSketch, count_keys, create_sketch
from coppice.llm.frames import Columns, column, frees_its_steps, map_groups, store
from coppice.llm.text import hash_windows, hash_words, split_words
from coppice.operators.joins import salted_join
from coppice.operators.ordering import top_n_per_group

CHUNK_SETS = 512
# When sizing chunks, a large set counts as one set per this many shingles.
SHINGLES_PER_WEIGHT = 1_024

SHINGLE_SET_SCHEMA = "size long, digest binary, group binary, prefix array<long>, indexed int, shared binary"
LINK_SCHEMA = "one long, other long"


@frees_its_steps
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return each row's ID, ``n_shingles`` and ``component_id`` (minimum ID in its connected component).

    Documents are linked if their word shingle sets have a Jaccard similarity of at least ``threshold``. Text is split
    on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    A text that is null or has no words has no shingles or links. Rows with the same ID form a single graph node.
    Rows with a null ID have no links and a null component. Other columns are ignored.

    ``block_bytes`` and ``chunk_sets`` limit task memory and do not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles have at least one word, and the threshold is above 0 and at most 1."
        )
    rows = docs.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    blocks = Blocks.cut(rows, "id", "text", block_bytes)
    steps = _Steps(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        create_sketch(blocks),
    )
    estimates = count_keys(blocks, steps.sketch, lambda block: steps.shingles(block)[0])
    shingle_sets = store(
        blocks.extend(steps.describe, SHINGLE_SET_SCHEMA, estimates), "shingle-sets"
    )

    candidates = shingle_sets.filter("digest IS NOT NULL AND id IS NOT NULL")
    distinct = store(
        candidates.groupBy("digest", "group", "size").agg(F.min("id").alias("id")),
        "distinct-sets",
    )
    min_ids = distinct.select("digest", F.col("id").alias("first"))
    exact_links = salted_join(
        candidates.select("digest", "id"), min_ids, ["digest"], ["id"]
    ).select("id", "first")

    cells = _assign_cells(candidates, steps.threshold)
    weight = F.ceil(F.col("size") / SHINGLES_PER_WEIGHT).alias("weight")
    members = store(
        salted_join(distinct, cells, ["group"], ["digest"]).select(
            "cell", "digest", "id", weight
        ),
        "cells",
    )
    components = connected_components(
        _find_verified_links(members, candidates, steps, chunk_sets).union(exact_links)
    )

    labelled = shingle_sets.select("id", "size").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    return labelled.select("id", "size", F.coalesce("component", "id")).toDF(
        id_column, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **limits: int,
) -> DataFrame:
    """Keep the first row of each ``near_duplicates`` component unchanged, ordering by ID and then text.

    Rows with a null ID have no component and are all kept. ``limits`` accepts ``block_bytes`` and ``chunk_sets``.
    """
    components = near_duplicates(
        docs,
        shingle_words,
        threshold,
        id_column=id_column,
        text_column=text_column,
        **limits,
    )
    duplicate_ids = (
        components.toDF("id", "size", "component").filter("id > component").select("id")
    )
    rows = docs.select(column(id_column).alias("id"), F.struct("*").alias("row"))
    representatives = rows.filter("id IS NOT NULL").join(
        duplicate_ids, "id", "left_anti"
    )
    deduplicated = top_n_per_group(
        representatives, ["id"], [F.col("row")[text_column].asc_nulls_last()], 1
    )
    return deduplicated.select("row.*").union(rows.filter("id IS NULL").select("row.*"))


def _assign_cells(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(group, cell)`` assignments such that the groups of any two similar sets share a cell.

    For two similar sets, the smaller set's shorter *indexed* prefix contains a shingle from the other set's prefix.
    Each group therefore emits prefix postings for every size class that could contain a smaller matching set.
    """
    groups = candidates.groupBy("group", "size", "indexed").agg(
        F.min("id").alias("leader"),
        F.any_value("prefix").alias("prefix"),
        (F.min("digest") != F.max("digest")).alias("several"),
    )

    def to_size_class(size: Column) -> Column:
        return F.floor(F.log(max(1 / float(threshold), 1.05), size))

    min_match_size = F.greatest(
        F.floor(F.col("size") * threshold.numerator / threshold.denominator), F.lit(1)
    )
    size_classes = F.explode(
        F.sequence(to_size_class(min_match_size), to_size_class(F.col("size")))
    ).alias("class")
    is_indexed = (F.col("place") < F.col("indexed")) & (
        F.col("class") == to_size_class(F.col("size"))
    )
    postings = (
        store(groups, "prefix-groups")
        .select("*", size_classes)
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .select(
            F.xxhash64("shingle", "class").alias("key"),
            "group",
            (1 + F.col("several").cast("int")).alias("sets"),
            F.when(is_indexed, F.col("leader")).alias("leader"),
        )
    )
    key_stats = postings.groupBy("key").agg(
        F.min("leader").alias("cell"), F.sum("sets").alias("sets")
    )
    cells = key_stats.filter("cell IS NOT NULL AND sets > 1").drop("sets")
    return (
        salted_join(postings.select("key", "group"), cells, ["key"], ["group"])
        .select("group", "cell")
        .distinct()
    )


def _find_verified_links(
    members: DataFrame, candidates: DataFrame, steps: "_Steps", chunk_sets: int
) -> DataFrame:
    """Return verified links that yield the same connected components as all similar pairs within the cells."""

    def count_chunks(weight: Column) -> Column:
        return F.ceil(weight / chunk_sets)

    def hash_bucket(count_column: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("digest", F.lit(seed)), F.col(count_column))

    def verify(assignments: DataFrame) -> DataFrame:
        shingle_sets = candidates.select(
            "digest", "id", "size", "group", F.size("prefix").alias("prefix"), "shared"
        )
        joined = assignments.join(
            shingle_sets.dropDuplicates(["digest", "id"]), ["digest", "id"]
        )
        tiles = joined.select(
            "cell",
            F.explode("tiles").alias("tile"),
            "label",
            "size",
            "group",
            "prefix",
            "shared",
        )
        return store(
            map_groups(tiles, ["cell", "tile"], LINK_SCHEMA, steps.link_tiles), "links"
        )

    cell_sizes = members.groupBy("cell").agg(
        count_chunks(F.sum("weight")).alias("chunks")
    )
    entries = store(
        salted_join(members, cell_sizes, ["cell"], ["digest"]), "sized-cells"
    )
    is_replicated = (F.col("id") == F.col("cell")) | (hash_bucket("lots", 1) == 0)
    tiles = F.when(is_replicated, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(
        F.array(hash_bucket("chunks", 0))
    )
    links = verify(
        entries.withColumn("lots", 16 * F.col("chunks")).withColumns(
            {"tiles": tiles, "label": F.col("id")}
        )
    )

    chunked = entries.filter("chunks > 1").drop("chunks")
    if chunked.isEmpty():
        return links
    components = connected_components(links).withColumnRenamed("node", "id")
    labelled = store(
        chunked.join(components, "id", "left").withColumn(
            "label", F.coalesce("component", "id")
        ),
        "split",
    )
    component_weights = labelled.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    cell_stats = component_weights.groupBy("cell").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        count_chunks(F.max("weight")).alias("main_chunks"),
        count_chunks(F.sum("weight") - F.max("weight")).alias("stray_chunks"),
    )
    assignments = salted_join(
        labelled, cell_stats.filter("stray_chunks > 0"), ["cell"], ["digest"]
    )
    outside_main = F.col("label") != F.col("main")
    other_chunks = F.col("stray_chunks")
    n_chunks = other_chunks + F.col("main_chunks")
    chunk = F.when(outside_main, hash_bucket("stray_chunks", 2)).otherwise(
        other_chunks + hash_bucket("main_chunks", 2)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(outside_main, n_chunks).otherwise(other_chunks) - 1
    )
    tiles = F.transform(
        paired_chunks,
        lambda other: F.least(chunk, other) * n_chunks + F.greatest(chunk, other),
    )
    return links.union(verify(assignments.withColumn("tiles", tiles)))


class _PrefixGroup(NamedTuple):
    """Sets in a tile with the same size and prefix, as integer bitsets. ``members`` holds (label, bitset) pairs."""

    size: int
    shared: int
    prefix: int
    members: list[tuple[int, int]]


@dataclass(frozen=True)
class _Steps:
    """Executor-side shingling of blocks and verification of tiles."""

    shingle_words: int
    threshold: Fraction
    sketch: CountMinSketch

    def shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and row indices of each row's distinct shingles, sorted by row and hash."""
        texts = block.texts.ascii_lower()
        words = split_words(texts)
        word_hashes = hash_words(texts, words)
        window_starts, row = words.windows(self.shingle_words)
        parts = [(hash_windows(word_hashes, self.shingle_words)[window_starts], row)]
        for n_words in range(1, self.shingle_words):
            row = np.flatnonzero(words.counts == n_words)
            short_text_hashes = word_hashes[
                np.add.outer(words.offsets[row], np.arange(n_words)).ravel()
            ]
            parts.append((hash_windows(short_text_hashes, n_words)[::n_words], row))
        shingle, row = map(np.concatenate, zip(*parts))
        order = argsort_within_groups(row, shingle)
        shingle, row = shingle[order], row[order]
        is_first = run_start_mask(shingle) | run_start_mask(row)
        return shingle[is_first], row[is_first]

    def describe(self, block: Block, estimates: np.ndarray) -> Columns:
        """Return each set's size and, for candidate sets, their shared shingles in ascending frequency order."""
        shingle, row = self.shingles(block)
        frequency = self.sketch.estimates(shingle, estimates)
        size = np.bincount(row, minlength=len(block.ids))
        set_offsets = counts_to_offsets(size)
        n_singletons = segment_sums(frequency == 1, set_offsets)
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        prefix_len = np.clip(size - min_overlap + 1 - n_singletons, 0, size)

        indices = np.flatnonzero((frequency > 1) & (prefix_len > 0)[row])
        shared = shingle[
            indices[np.argsort(row[indices] << 16 | frequency[indices], kind="stable")]
        ].view(np.int64)
        offsets = counts_to_offsets((size - n_singletons) * (prefix_len > 0))
        digest = [None] * len(size)
        group = [None] * len(size)
        for i in np.flatnonzero(prefix_len):
            digest[i] = _digest(shingle[set_offsets[i] : set_offsets[i + 1]])
            group[i] = _digest(
                np.append(shared[offsets[i] : offsets[i] + prefix_len[i]], size[i])
            )
        return {
            "size": size,
            "digest": digest,
            "group": group,
            "prefix": to_list_array(
                shared[concat_ranges(offsets[:-1], prefix_len)],
                counts_to_offsets(prefix_len),
            ),
            "indexed": size - self.needed_overlap(size, size) + 1 - n_singletons,
            "shared": to_binary_array(shared, offsets),
        }

    def needed_overlap(self, size, other_size):
        """Return the minimum intersection size for sets of these sizes to meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def link_tiles(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        links = [
            link
            for start, end in pairwise(offsets)
            for link in self._spanning_links(_group_by_prefix(rows[start:end]))
        ]
        return {"one": [src for src, _ in links], "other": [dst for _, dst in links]}

    def _spanning_links(self, groups: list[_PrefixGroup]) -> list[tuple[int, int]]:
        component = {label: [label] for group in groups for label, _ in group.members}
        for group_a, group_b in combinations_with_replacement(groups, 2):
            if not group_a.prefix & group_b.prefix:
                continue
            min_overlap = self.needed_overlap(group_a.size, group_b.size)
            if min(group_a.shared, group_b.shared) < min_overlap:
                continue
            pairs = (
                combinations(group_a.members, 2)
                if group_a is group_b
                else product(group_a.members, group_b.members)
            )
            for (left, left_bits), (right, right_bits) in pairs:
                if (
                    component[left] is not component[right]
                    and (left_bits & right_bits).bit_count() >= min_overlap
                ):
                    smaller, larger = sorted(
                        (component[left], component[right]), key=len
                    )
                    larger += smaller
                    component.update(dict.fromkeys(smaller, larger))
        return [
            (label, min_label)
            for label, labels in component.items()
            if (min_label := min(labels)) < label
        ]


def _group_by_prefix(tile: pa.RecordBatch) -> list[_PrefixGroup]:
    shingles, offsets = from_binary_array(tile["shared"], np.int64)
    vocabulary, codes = np.unique(shingles, return_inverse=True)

    def to_bitset(indices: np.ndarray) -> int:
        mask = np.zeros(len(vocabulary), bool)
        mask[indices] = True
        return int.from_bytes(np.packbits(mask).tobytes())

    groups = {}
    for row, (start, end) in zip(
        tile.drop_columns("shared").to_pylist(), pairwise(offsets.tolist())
    ):
        if row["group"] not in groups:
            groups[row["group"]] = _PrefixGroup(
                row["size"],
                end - start,
                to_bitset(codes[start : start + row["prefix"]]),
                [],
            )
        groups[row["group"]].members.append((row["label"], to_bitset(codes[start:end])))
    return list(groups.values())


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
