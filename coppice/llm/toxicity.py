"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so a rare insult can be learned from a few
examples. Its L1 regularization leaves most weights exactly zero, and only the non-zero weights are broadcast.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import (
    run_start_mask,
    to_list_array,
    counts_to_offsets,
    argsort_within_groups,
    segment_ids,
    unique_counts,
)
from coppice.llm.frames import Columns, with_text_columns
from coppice.llm.labelled import sigmoid
from coppice.llm.text import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    WHITESPACE,
    Texts,
    sliding_uint64_view,
    hash_words,
    mix64,
    split_words,
)

SEPARATORS = WHITESPACE + string.punctuation.encode()
OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
# Distance 1 gives bigrams; distances 2 and 3 give skip-grams that skip one and two words.
PAIR_DISTANCES = (1, 2, 3)
# Prefixes of longer words act as stems, so inflected forms of the same insult share features.
STEM_BYTES = (4, 5, 6, 7)
FILTER_BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores sorted feature ``hashes`` and their non-zero ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with a document-level toxicity score from 0 to 1.

        Each feature counts once per text, regardless of position. Null or empty texts are scored by the bias alone.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.hashes, self.weights, self.bias)
        )

        def init_task() -> Callable[[pa.Array], Columns]:
            hashes, weights, bias = broadcast_model.value
            lookup_features = _build_feature_lookup(hashes)

            def score_batch(texts: pa.Array) -> Columns:
                rows, feature_indices = lookup_features(texts)
                return {
                    "score": sigmoid(
                        bias + np.bincount(rows, weights[feature_indices], len(texts))
                    )
                }

            return score_batch

        return with_text_columns(docs, text_column, "score double", init_task)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer. ``alpha`` and ``beta`` set the learning rates; ``l1`` and ``l2`` set regularization.

    Each update drops a toxic example's features with probability ``dropout``. Toxic texts often contain many
    insults, and without dropout the first few learned would explain the label, leaving the rest with no weight.
    """

    epochs: int = 20
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    dropout: float = 0.4
    seed: int = 42

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit and return the weights and bias.

        Each example is an array of distinct feature indices, and feature ``i`` has the value ``scales[i]``.
        """
        bias_index = len(scales)
        feature_values = np.append(scales, 1.0)
        l1_penalty = np.append(np.full(bias_index, self.l1), 0.0)
        z, n = np.zeros(bias_index + 1), np.zeros(
            bias_index + 1
        )  # Linear and squared-gradient accumulators.

        def compute_weights(active) -> np.ndarray:
            thresholded = np.maximum(np.abs(z[active]) - l1_penalty[active], 0)
            return (
                -np.sign(z[active])
                * thresholded
                / ((self.beta + np.sqrt(n[active])) / self.alpha + self.l2)
            )

        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = examples[index]
                active = np.append(
                    features[rng.random(len(features)) >= self.dropout * labels[index]],
                    bias_index,
                )
                weights = compute_weights(active)
                x = feature_values[active]
                n_old = n[active]
                gradient = (sigmoid(weights @ x) - labels[index]) * x
                n[active] = n_new = n_old + gradient**2
                z[active] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        weights = compute_weights(slice(None))
        return weights[:bias_index], float(weights[bias_index])


def fit_toxicity(
    sample: DataFrame,
    learner: Ftrl = Ftrl(),
    *,
    max_features: int = 100_000,
    min_chi_square: float = 22.0,
) -> ToxicityModel:
    """Train a model on a ``labelled.labelled_sample``, whose size limits bound the data collected to the driver.

    Spark counts each feature by label and selects up to ``max_features`` with a chi-square statistic of at least
    ``min_chi_square``. Only features that are more common in toxic texts qualify, so benign padding can't outweigh
    an insult. Each is scaled by its log-count ratio (Wang and Manning, 2012), which is then folded into its weight.

    An empty sample produces a model that scores every text 0.5.
    """
    hashes, scales = _select_features(sample, max_features, min_chi_square)
    broadcast_hashes = sample.sparkSession.sparkContext.broadcast(hashes)

    def init_task() -> Callable[[pa.Array], Columns]:
        lookup_features = _build_feature_lookup(broadcast_hashes.value)
        return lambda texts: _feature_lists(*lookup_features(texts), len(texts))

    featurized = with_text_columns(sample, "text", "features array<int>", init_task)
    examples = featurized.select("draw", "label", "features").toArrow().sort_by("draw")
    features = [example.values.to_numpy() for example in examples["features"]]
    weights, bias = learner.fit(features, examples["label"].to_numpy(), scales)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(hashes[nonzero], (weights * scales)[nonzero], bias)


def _select_features(
    sample: DataFrame, max_features: int, min_chi_square: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by chi-square statistic and return their sorted hashes and log-count ratios."""

    def extract_distinct_features(texts: pa.Array) -> Columns:
        rows, features = map(np.concatenate, zip(*_extract_features(texts)))
        order = argsort_within_groups(rows, features)
        order = order[run_start_mask(features[order]) | run_start_mask(rows[order])]
        return _feature_lists(rows[order], features[order].view(np.int64), len(texts))

    prior = sample.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    featurized = with_text_columns(
        sample, "text", "features array<long>", lambda: extract_distinct_features
    )
    counts = (
        featurized.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    )
    residual = F.col("toxic") - prior * F.col("texts")
    chi_square = residual * residual / (F.col("texts") * prior * (1 - prior))
    significant = counts.filter(
        (F.col("texts") > 1) & (residual > 0) & (chi_square >= min_chi_square)
    )
    top_features = (
        significant.orderBy(chi_square.desc(), "feature").limit(max_features).toArrow()
    )
    hashes, doc_counts, toxic_counts = (
        top_features[name].to_numpy() for name in ("feature", "texts", "toxic")
    )
    log_ratios = np.log((toxic_counts + prior) / prior) - np.log(
        (doc_counts - toxic_counts + 1 - prior) / (1 - prior)
    )
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], log_ratios[order]


def _extract_features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and hashes of all feature occurrences, grouped by feature type."""
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in column.to_pylist()],
        pa.string(),
    )
    texts = Texts.of(pc.replace_substring_regex(lowercased, OTHER_SEPARATORS, " "))
    words = split_words(texts, SEPARATORS)
    rows = segment_ids(words.counts)
    hashes = hash_words(texts, words)
    feature_groups = [(rows, hashes)]
    prefixes = sliding_uint64_view(texts.data)[words.start]
    for length in STEM_BYTES:
        longer_words = np.flatnonzero(words.end - words.start > length)
        feature_groups.append(
            (rows[longer_words], mix64(prefixes[longer_words] & LOW_BYTE_MASKS[length]))
        )
    for distance in PAIR_DISTANCES:
        same_text = rows[:-distance] == rows[distance:]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + np.uint64(distance)
        )
        feature_groups.append((rows[distance:][same_text], pair_hashes[same_text]))
    return feature_groups


def _build_feature_lookup(
    hashes: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to distinct (row index, feature index in ``hashes``) pairs."""
    shift = np.uint64(64 - FILTER_BITS)
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[hashes >> shift] = True

    def lookup_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matches = []
        for rows, features in _extract_features(texts):
            candidates = np.flatnonzero(prefilter[(features >> shift).view(np.int64)])
            feature_indices = np.searchsorted(hashes, features[candidates], "right") - 1
            matches.append(
                (rows[candidates] << 32 | feature_indices)[
                    hashes[feature_indices] == features[candidates]
                ]
            )
        packed_pairs, _ = unique_counts(np.concatenate(matches))
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    return lookup_features


def _feature_lists(rows: np.ndarray, features: np.ndarray, num_rows: int) -> Columns:
    return {
        "features": to_list_array(
            features, counts_to_offsets(np.bincount(rows, minlength=num_rows))
        )
    }
