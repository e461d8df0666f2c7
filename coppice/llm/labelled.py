"""Size-limited sampling of labelled texts for classifier training."""

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.frames import column, frees_its_steps, store, utf8_bytes
from coppice.sources.tables import create_small_table

MAX_DOCUMENTS = 12_000
MAX_BYTES = 32 << 20


@frees_its_steps
def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(draw, label, text)`` for up to ``max_documents`` untruncated texts totalling at most ``max_bytes``.

    Labels 0 and 1 each get half of both limits, which preserves minority-class examples and balances the classes
    of a large dataset. Sampling is hash-based and independent of partitioning and row order.

    Other labels and null IDs are ignored. An ID with both labels gets label 1. Texts are deduplicated within each
    label, and null text is treated as empty.
    """
    texts = docs.select(
        column(id_column).alias("id"), utf8_bytes(text_column).alias("text")
    )
    raw_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    targets = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    targets = targets.join(texts.select("id").distinct(), "id", "left_semi")

    quota = max_documents // 2
    negative, positive = (
        targets.filter(f"label = {label}").orderBy(F.xxhash64("id")).limit(quota)
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(negative.union(positive)), "id")
    candidates = store(
        sampled.select(F.xxhash64("label", "text").alias("draw"), "label", "text"),
        "labelled",
    )

    def select_within_budget(label: int):
        sizes = (
            candidates.filter(f"label = {label}")
            .select("draw", F.length("text"))
            .distinct()
        )
        remaining_bytes = max_bytes // 2
        for sample_hash, size in sizes.orderBy("draw").take(quota):
            if size <= remaining_bytes:
                remaining_bytes -= size
                yield (sample_hash,)

    hashes = create_small_table(
        docs.sparkSession,
        chain(select_within_budget(0), select_within_budget(1)),
        "draw long",
    )
    return candidates.join(F.broadcast(hashes), "draw").distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
