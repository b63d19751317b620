"""Corpus operators with production settings, shared by the queries and the pipeline."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelproof.functions import derive, project
from parcelproof.llm.mixing import MixConfig, mix_sources
from parcelproof.llm.packing import (
    PackingConfig,
    pack_documents,
    explode_sequence_pieces,
)
from parcelproof.llm.quality import fit_quality, score_quality
from parcelproof.llm.toxicity import fit_toxicity, score_toxicity
from parcelproof.llm.training import fit_on_sample
from parcelproof.llm.word_vectors import build_word_vectors

SHARDS = 40
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2, shards=SHARDS)
WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(end_id=1, length=2048)


@dataclass(frozen=True)
class LabelConfig:
    """A classifier's column in ``labels``, held-out fold and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    @property
    def held_out(self) -> str:
        return (
            f"(crc32(BINARY(STRING(doc_id))) % {self.folds} <=> {self.held_out_fold})"
        )

    @property
    def predicted(self) -> str:
        return f"(score >= {self.threshold}D)"

    def for_training(self, labels: DataFrame) -> DataFrame:
        return project(
            labels.filter(f"NOT {self.held_out}"), "doc_id", label=self.column
        )


TOXICITY = LabelConfig("toxic", folds=5, held_out_fold=0, threshold=0.5)
QUALITY = LabelConfig("quality", folds=4, held_out_fold=2, threshold=0.7)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model on the labelled documents and add a ``score`` to every document."""
    return score_toxicity(
        docs, fit_on_sample(fit_toxicity, docs, TOXICITY.for_training(labels))
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labelled documents and add a ``score`` to every document.

    Word vectors are built from all documents, including unlabelled ones.
    """
    fit = partial(fit_quality, vectors=build_word_vectors(docs))
    return score_quality(docs, fit_on_sample(fit, docs, QUALITY.for_training(labels)))


def build_source_mix(docs: DataFrame) -> DataFrame:
    """Mix sources, assigning weights round-robin in source name order with nulls last."""
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(WEIGHT_CYCLE)}"
    )
    weights = derive(
        docs.select("source").distinct(), weight=f"array{WEIGHT_CYCLE}[{weight_index}]"
    )
    return mix_sources(docs, weights, MIX_CONFIG)


def build_packed_pieces(
    docs: DataFrame, order: str = "doc_id", tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = explode_sequence_pieces(
        pack_documents(docs, tokenizer_file, PACKING_CONFIG, order)
    )
    return derive(pieces, ids_crc32="crc32(token_ids)")
