"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but the quality signal is in individual passages. Each passage is encoded, gated attention
weights the passages of a document, and the weighted mean of their encodings is scored. The encoder, attention and
scorer are trained jointly on the document labels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    segment_ids,
)
from coppice.llm.frames import Columns, with_text_columns
from coppice.llm.labelled import sigmoid
from coppice.llm.passages import NUM_FEATURES, extract_passage_features
from coppice.llm.text import Texts

Weights = dict[str, np.ndarray]

# Added to each feature's standard deviation so that features with low training variance can't dominate at inference.
MIN_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The network's few thousand ``weights``, and the ``centre`` and ``spread`` that standardise its inputs."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a document-level ``score`` from 0 to 1 and the per-passage ``attention`` weights.

        Overwrites existing columns with those names. Null or empty text is scored as one blank passage.
        """
        weights = self.weights
        mean = self.centre
        scale = self.spread

        def score_batch(texts: pa.Array) -> Columns:
            features, offsets = extract_passage_features(Texts.of(texts))
            outputs = _forward(weights, (features - mean) / scale, offsets)
            return {
                "score": sigmoid(outputs.logit),
                "attention": to_list_array(outputs.attention, offsets),
            }

        return with_text_columns(
            docs,
            text_column,
            "score double, attention array<double>",
            lambda: score_batch,
        )


def fit_quality(
    sample: DataFrame,
    *,
    hidden: int = 32,
    steps: int = 800,
    batch_documents: int = 48,
    learning_rate: float = 0.005,
    decay: float = 0.001,
    seed: int = 42,
) -> QualityModel:
    """Train the classifier on a ``labelled.labelled_sample``, whose size limits bound what the driver collects.

    Spark extracts the passage features. A network with ``hidden`` units is then trained for ``steps`` Adam steps on
    batches of ``batch_documents`` whole documents, with an L2 penalty of ``decay``. An empty sample yields a model
    that always scores 0.5.
    """
    examples = (
        with_text_columns(sample, "text", "passages binary", _build_feature_extractor)
        .drop("text")
        .toArrow()
    )
    order = np.argsort(examples["draw"].to_numpy())
    labels = examples["label"].to_numpy()[order]
    bags = [
        np.frombuffer(examples["passages"][i].as_buffer(), np.float32).reshape(
            -1, NUM_FEATURES
        )
        for i in order
    ]

    rng = np.random.default_rng(seed)
    weights = init_weights(NUM_FEATURES, hidden, rng)
    if not bags:
        return QualityModel(weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    sampled_passages = np.array([rng.choice(bag) for bag in bags], np.float64)
    mean = sampled_passages.mean(axis=0)
    scale = sampled_passages.std(axis=0) + MIN_SCALE

    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.integers(len(bags), size=batch_documents)
        inputs = (np.concatenate([bags[i] for i in batch]) - mean) / scale
        _, grads = loss_and_gradients(
            weights,
            inputs,
            counts_to_offsets([len(bags[i]) for i in batch]),
            labels[batch],
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            grad = grad + decay * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return QualityModel(weights, mean, scale)


def init_weights(n_features: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the encoder and attention weights randomly, and the scorer and biases to zero."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": init_layer(n_features, hidden),
        "encoder_bias": np.zeros(hidden),
        "content": init_layer(hidden, hidden // 2),
        "gate": init_layer(hidden, hidden // 2),
        "attention": init_layer(hidden // 2),
        "scorer": np.zeros(hidden),
        "scorer_bias": np.zeros(1),
    }


def loss_and_gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss over the documents and its gradient with respect to each weight."""
    outputs = _forward(weights, inputs, offsets)
    bag_ids = segment_ids(np.diff(offsets))
    grad_logit = (sigmoid(outputs.logit) - labels) / len(labels)
    weighted_grad = grad_logit[bag_ids] * outputs.attention
    grad_attention_logits = weighted_grad * (
        (outputs.encoded - outputs.pooled[bag_ids]) @ weights["scorer"]
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * outputs.gate * (1 - outputs.content**2)
    grad_gate = grad_gated * outputs.content * outputs.gate * (1 - outputs.gate)
    grad_encoded = (
        np.outer(weighted_grad, weights["scorer"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoder = grad_encoded * (1 - outputs.encoded**2)
    return float(np.mean(np.logaddexp(0, outputs.logit) - labels * outputs.logit)), {
        "encoder": inputs.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": outputs.encoded.T @ grad_content,
        "gate": outputs.encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (outputs.content * outputs.gate),
        "scorer": grad_logit @ outputs.pooled,
        "scorer_bias": grad_logit.sum(keepdims=True),
    }


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logit: np.ndarray


def _forward(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> _Activations:
    starts = offsets[:-1]
    bag_ids = segment_ids(np.diff(offsets))
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return _Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["scorer"] + weights["scorer_bias"],
    )


def _build_feature_extractor() -> Callable[[pa.Array], Columns]:
    def extract_features(texts: pa.Array) -> Columns:
        features, offsets = extract_passage_features(Texts.of(texts))
        return {"passages": to_binary_array(features.ravel(), offsets * NUM_FEATURES)}

    return extract_features
