"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is written to Parquet and read back, so no stage is recomputed and an interrupted run can resume
after its last completed stage.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES OUTPUT_FOLDER [--resume]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelproof.functions import derive, project
from parcelproof.llm import presets
from parcelproof.llm.jaccard_join import drop_near_duplicates
from parcelproof.llm.mixing import select_whole_documents
from parcelproof.llm.presets import read_table
from parcelproof.session import get_session
from parcelproof.sources.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from parcelproof.sources.tables import Step, StoredTable

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Duplicate rows are kept or dropped together. If none is labelled bad, all with words are kept.
    """
    scored = presets.with_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter(presets.QUALITY.predicted).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Null and blank texts are kept.

    Duplicate rows are kept or dropped together. If none is labelled toxic, all are kept.
    """
    scored = presets.with_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter(f"NOT {presets.TOXICITY.predicted}").select(DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Null and blank texts are never clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, matches its weight.

    A document sampled twice yields two identical rows. Documents without words are dropped.
    """
    return select_whole_documents(
        presets.build_source_mix(docs.select(DOCUMENT_COLUMNS))
    ).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, and return each piece with its token ids.

    Rows are packed in a deterministic pseudo-random order, which interleaves sources and separates
    copies of the same document. A null or empty text yields only the end-of-document token.
    """
    hashed = project(docs, "doc_id", "text", draw="xxhash64(doc_id, text)")
    copy_number = "row_number() OVER (PARTITION BY draw ORDER BY doc_id)"
    numbered = materialize(derive(hashed, copy=copy_number))
    return presets.build_packed_pieces(numbered, order="xxhash64(draw, copy)")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Texts are never truncated, columns outside ``DOCUMENT_COLUMNS`` are dropped, and every stage
    returns empty output for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def materialize_stages(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> dict[str, StoredTable]:
    """Write each stage to a table of the same name in ``output``, and free its scratch space.

    With ``resume``, a stage is skipped if it was built from the same input directory and from the
    latest version of the upstream stage. The input tables must not have changed since.
    """
    docs = read_table(spark, sf_dir, "documents")
    upstream_version = 0
    tables = {}
    for name, stage in STAGES:
        table = tables[name] = StoredTable(spark, f"{output}/{name}")
        # Each step records the version it wrote, so we can check whether that is still the latest.
        latest = table.version()
        series = f"{str(sf_dir).rstrip('/')}@{upstream_version}"
        if not (resume and latest.includes(Step(series, latest.number))):
            with scratch_scope(spark):
                table.replace(
                    stage(spark, docs, sf_dir), step=Step(series, latest.number + 1)
                )
        docs = table.read()
        upstream_version = table.version().number
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )
    args = parser.parse_args(argv)
    tables = materialize_stages(get_session(), args.tables, args.output, args.resume)
    for name, table in tables.items():
        print(f"{name}: {table.read().count():,} rows in", *table.folders())


if __name__ == "__main__":
    main()
