"""Unsupervised quality rules: two fixed thresholds, plus outlier detection within each group of documents."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import segment_ids, segment_sums, unique_counts
from coppice.llm.frames import (
    Columns,
    column,
    frees_its_steps,
    store,
    with_text_columns,
)
from coppice.llm.robust_covariance import chi_square_quantile, with_robust_distances
from coppice.llm.text import Texts, hash_words, repeated_word_mask, split_words

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each feature (a statistic transformed to be closer to normally distributed) to its standard deviation floor:
# the amount of variation that never indicates low quality.
FEATURE_SCALE_FLOORS = {
    "ln(n_words)": 0.25,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add per-document counts, overwriting columns with the same names. All counts are 0 for null text.

    - ``n_words`` (split on ASCII whitespace) and ``word_chars`` (code points in those words);
    - ``n_symbols`` (any of ``SYMBOLS``) and ``n_capitals`` (A-Z);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words`` (words in a trigram that occurs more than once in the text).
    """
    return with_text_columns(
        docs,
        text_column,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        lambda: _compute_text_counts,
    )


@frees_its_steps
def judge_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
    **estimation,
) -> DataFrame:
    """Return each row's id, ``with_text_statistics`` counts, ``base_failed``, ``kept`` and ``distance``.

    A document fails the base rules if it is null or empty, has fewer than ``min_words`` words, or has more than
    ``max_repeat_percent`` of its words in repeated trigrams. A robust estimate is fitted per group on the
    ``FEATURE_SCALE_FLOORS`` features of the remaining documents; ``estimation`` is forwarded to
    ``with_robust_distances``. These documents are kept unless their squared ``distance`` falls in the upper ``tail``
    of the chi-square distribution.

    Null is a valid group key. Duplicate rows are counted separately, and ids are passed through unchanged.
    """
    rows = docs.select(
        column(id_column).alias("id"),
        F.to_json(F.struct(*map(column, group_by))).alias("group"),
        column(text_column).alias("text"),
    )
    fail_condition = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    features = with_text_statistics(rows).selectExpr(
        "id",
        "group",
        *COUNT_COLUMNS,
        f"{fail_condition} AS base_failed",
        f"IF({fail_condition} OR word_chars = 0, NULL, array({', '.join(FEATURE_SCALE_FLOORS)})) AS vector",
        "monotonically_increasing_id() AS draw",
    )
    scored = with_robust_distances(
        store(features, "statistics"), list(FEATURE_SCALE_FLOORS.values()), **estimation
    )
    is_inlier = F.coalesce(
        F.col("distance") <= chi_square_quantile(1 - tail, len(FEATURE_SCALE_FLOORS)),
        F.lit(False),
    )
    return scored.select(
        F.col("id").alias(id_column),
        *COUNT_COLUMNS,
        "base_failed",
        is_inlier.alias("kept"),
        "distance",
    )


def _compute_text_counts(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = split_words(texts)
    lines = split_words(texts, b"\n")

    def count_bytes(targets: bytes) -> np.ndarray:
        is_match = np.frombuffer(
            texts.data.tobytes().translate(
                bytes(byte in targets for byte in range(256))
            ),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), texts.offsets))

    has_word = np.searchsorted(words.start, lines.start) < np.searchsorted(
        words.start, lines.end
    )
    line_codes = (
        texts.excerpts(lines.start, lines.end - lines.start)
        .dictionary_encode()
        .indices.to_numpy()
    )
    distinct_lines, _ = unique_counts(
        (segment_ids(lines.counts) << 32 | line_codes)[has_word]
    )
    n_lines = segment_sums(has_word, lines.offsets)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.end - words.start, words.offsets)
        - count_bytes(UTF8_CONTINUATIONS),
        "n_symbols": count_bytes(SYMBOLS),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(column)),
        "n_repeat_words": segment_sums(
            repeated_word_mask(words, hash_words(texts, words), 3), words.offsets
        ),
    }
