"""Quality classifier: a calibrated two-layer network over pooled random-indexing vectors.

Temperature scaling calibrates the logits so that scores can be read as probabilities (Guo et al.,
"On calibration of modern neural networks", 2017). The temperature is fitted on out-of-fold logits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.llm.batches import iter_text_slices
from parcelproof.llm.training import Adam, Sample, sigmoid, with_scores
from parcelproof.llm.word_vectors import WordVectors

_CALIBRATION_FOLDS = 4
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


@dataclass(frozen=True)
class Network:
    """Feed-forward network with one ReLU hidden layer and a linear output."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return hidden @ self.output_weights + self.output_bias

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        weight_decay: float = 1.0,
        steps: int = 150,
    ) -> Network:
        """Minimise summed cross-entropy plus the L2 penalty ``weight_decay * sum(w**2) / 2``."""
        mean = inputs.mean(axis=0)
        std = inputs.std(axis=0) + 1e-3
        scaled = ((inputs - mean) / std).astype(np.float32)
        labels = labels.astype(np.float32)
        rng = np.random.default_rng(0)
        hidden_weights = rng.standard_normal(
            (len(mean), hidden_size), np.float32
        ) / len(mean)
        output_weights = rng.standard_normal(hidden_size, np.float32) / hidden_size
        hidden_biases = np.zeros(hidden_size, np.float32)
        output_bias = np.zeros(1, np.float32)

        optimiser = Adam(
            [hidden_weights, hidden_biases, output_weights, output_bias], rate=0.02
        )
        for _ in range(steps):
            hidden = np.maximum(scaled @ hidden_weights + hidden_biases, 0)
            errors = sigmoid(hidden @ output_weights + output_bias) - labels
            hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
            optimiser.step(
                scaled.T @ hidden_errors + weight_decay * hidden_weights,
                hidden_errors.sum(axis=0),
                errors @ hidden + weight_decay * output_weights,
                errors.sum(keepdims=True),
            )
        unscaled_weights = hidden_weights / std[:, None]
        return cls(
            unscaled_weights,
            hidden_biases - mean @ unscaled_weights,
            output_weights,
            float(output_bias[0]),
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier. ``network`` is None if there were no negative examples."""

    vectors: WordVectors
    network: Network | None
    temperature: float = 1.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        pooled = self.vectors.pool(texts)
        probs = (
            sigmoid(self.network.logits(pooled) / self.temperature)
            if self.network
            else 1.0
        )
        # Round off floating-point noise from the matrix product so identical texts score the same.
        return np.round(probs * pooled.any(axis=1), 9)


def fit_quality(sample: Sample, vectors: WordVectors) -> QualityModel:
    """Train and calibrate a quality model, where label 1 means high quality.

    With no negative examples, every text with in-vocabulary words scores 1.
    """
    if (sample.labels == 1).all():
        return QualityModel(vectors, None)
    inputs = np.vstack(
        [vectors.pool(texts) for texts in iter_text_slices(sample.texts)]
    )
    folds = np.arange(len(inputs)) % _CALIBRATION_FOLDS
    oof_logits = np.zeros(len(inputs))
    for fold in range(_CALIBRATION_FOLDS):
        is_train = folds != fold
        if is_train.any():
            oof_logits[~is_train] = Network.fit(
                inputs[is_train], sample.labels[is_train]
            ).logits(inputs[~is_train])
    temperature = fit_temperature(oof_logits, sample.labels)
    return QualityModel(vectors, Network.fit(inputs, sample.labels), temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    A weak prior regularises it towards 1. Otherwise, a perfectly classified sample would push the
    model towards infinite confidence.
    """
    losses = [
        (np.logaddexp(0, logits / t) - labels * logits / t).sum() + np.log(t) ** 2
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the full ``text``.

    A text scores 0 if it is null, blank or entirely out of vocabulary. All rows are preserved:
    duplicates get the same score, and empty input yields empty output.
    """
    return with_scores(docs, model.score)
