"""Queries that run the corpus operators on a folder of tables and return verifiable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.functions import project
from parcelproof.llm import presets, warc
from parcelproof.llm.embedding_dedup import find_near_duplicate_vectors
from parcelproof.llm.jaccard_join import near_duplicates
from parcelproof.llm.presets import LabelConfig, read_table
from parcelproof.llm.sharding import shuffle_into_shards
from parcelproof.sources.folders import create_scratch_folder

# Storage size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 16


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle balanced by row count."""
    return project(
        shuffle_into_shards(read_table(spark, folder, "documents"), presets.SHARDS),
        "doc_id",
        size=f"ifnull(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}L",
        text_crc32="crc32(BINARY(ifnull(text, '')))",
        law="'rows'",
        shard="shard",
        slot="slot",
        grown_shard="INT(NULL)",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return _select_predictions(presets.with_toxicity(docs, labels), presets.TOXICITY)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return _select_predictions(presets.with_quality(docs, labels), presets.QUALITY)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = presets.build_packed_pieces(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = presets.build_source_mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through WARC, resolving revisit records to the original response payload."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    records = project(
        warc.read_archives(spark, archive_dir).filter("problem IS NULL"),
        *("page_id", "record_type", "record_id", "refers_to"),
        size="BIGINT(octet_length(payload))",
        digest="sha1(payload)",
    )
    return project(
        warc.resolve_revisits(records),
        "page_id",
        payload_bytes="IF(record_type = 'revisit', original.size, size)",
        payload_digest="IF(record_type = 'revisit', original.digest, digest)",
        record_type="record_type",
        refers_to="original.page_id",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def _select_predictions(scored: DataFrame, config: LabelConfig) -> DataFrame:
    return project(
        scored,
        "doc_id",
        held_out=config.held_out,
        score="score",
        predicted=f"INT({config.predicted})",
    )
