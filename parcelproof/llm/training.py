"""Shared classifier utilities: bounded sampling of labelled texts, an optimiser and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from parcelproof.functions import derive, summarize
from parcelproof.llm.batches import sizes_to_offsets, iter_text_slices

Model = TypeVar("Model")

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 24 * 2**20


class Sample(NamedTuple):
    """Untruncated training texts and the fraction of positive labels for each."""

    texts: pa.Array
    labels: np.ndarray


def fit_on_sample(
    fit: Callable[[Sample], Model],
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> Model:
    """Fit a model to a pseudo-random sample of ``docs`` (``doc_id``, ``text``) labelled 0 or 1.

    Training runs in a single task, and only the model is collected to the driver. The sample stops
    after ``max_rows`` texts, or after the text that brings its size to ``max_bytes`` or more.

    Other ``label`` values and null IDs are ignored, and multiple labels for an ID are averaged.
    Documents are deduplicated by ID, keeping the minimum text. Null texts are treated as empty.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [cloudpickle.dumps(fit(_take_sample(batches, max_bytes)))]}
        )

    valid = labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    doc_labels = derive(
        summarize(valid, ["doc_id"], label="avg(label)"), draw="xxhash64(doc_id)"
    )
    sampled_labels = broadcast(doc_labels.orderBy("draw").limit(max_rows))
    joined = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = summarize(joined, ["draw", "label"], text="ifnull(min(text), '')")
    fitted = (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "model binary")
    )
    # Spark launches no task when it knows the sample is empty.
    models = [cloudpickle.loads(row.model) for row in fitted.collect()]
    return models[0] if models else fit(_take_sample([], max_bytes))


def _take_sample(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Sample:
    texts = [pa.array([], pa.string())]
    labels = [np.empty(0)]
    bytes_read = 0
    for batch in batches:
        byte_offsets = bytes_read + sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy()
        )
        if bytes_read < max_bytes:
            selected = batch[: np.searchsorted(byte_offsets, max_bytes)]
            texts.append(selected["text"].cast(pa.string()))
            labels.append(selected["label"].to_numpy())
        bytes_read = byte_offsets[-1]
    return Sample(pa.concat_arrays(texts), np.concatenate(labels))


def with_scores(
    docs: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add or replace ``score`` by applying ``score_fn`` to ``text``. Requires no shuffle."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(score_fn, iter_text_slices(texts))])
        )

    return docs.withColumn("score", score_texts("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, params: list[np.ndarray], rate: float, epsilon: float = 1e-3):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._rate = rate
        self._epsilon = epsilon
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + self._epsilon
            param -= self._rate * exp_avg / (1 - 0.9**self._steps) / denominator
