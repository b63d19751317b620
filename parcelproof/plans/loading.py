"""Ingestion of contract files and raw landing-zone files into a folder of input tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelproof.audit.relations import Audit
from parcelproof.concurrency import parallel_map
from parcelproof.functions import project
from parcelproof.plans.results import Results
from parcelproof.quality.catalog import CONTRACT_CHECKS
from parcelproof.quality.report import QualityReport
from parcelproof.sources import files
from parcelproof.sources.schemas import COLUMNS, CONTRACT_TABLES, RAW_TABLES, ddl
from parcelproof.sources.tables import Step

log = logging.getLogger(__name__)

_BATCH_BYTES_PER_CORE = 128 * 2**20


def load_contract(
    source: str, target: Results, names: Mapping[str, str] | None = None
) -> QualityReport:
    """Overwrite the six contract tables from ``<source>/<table>.csv`` and run quality checks.

    If any value in any file does not match its type, ``SchemaError`` is raised and no table
    changes. ``names`` overrides the file name, without its extension, for individual tables.
    """
    spark = target.spark

    def read_table(table: str) -> DataFrame:
        return files.read_csv(
            spark, f"{source}/{(names or {}).get(table, table)}.csv", table
        )

    tables = dict(
        zip(CONTRACT_TABLES, parallel_map(spark, read_table, CONTRACT_TABLES))
    )
    parallel_map(spark, lambda table: target[table].replace(tables[table]), tables)
    report = QualityReport(Audit.of(spark, target.location), CONTRACT_CHECKS)
    report.log_failures()
    return report


def ingest_raw_files(
    landing: str, target: Results, bytes_per_batch: int | None = None
) -> dict[str, int]:
    """Append unprocessed JSON Lines files from ``<landing>/<table>`` to each raw table.

    Records that fail schema validation are quarantined in ``<table>_rejects`` with their source
    file and the reason. Returns the number of records rejected per table in this run.

    A backlog is processed in micro-batches of whole files, by default 128 MB per core.
    """
    limit = (
        bytes_per_batch
        or _BATCH_BYTES_PER_CORE * target.spark.sparkContext.defaultParallelism
    )
    reject_counts = parallel_map(
        target.spark, partial(_ingest, landing, target, limit), RAW_TABLES
    )
    return dict(zip(RAW_TABLES, reject_counts))


def _ingest(landing: str, target: Results, bytes_per_batch: int, table: str) -> int:
    raw_table = target[table]
    rejects_table = target[f"{table}_rejects"]
    reject_counts = []

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        step = Step("landed files", batch_id)
        # After parsing, only invalid records need their raw text and source file.
        source_cols = {
            name: expr(f"IF(problem IS NULL, NULL, {name})") for name in lines.columns
        }
        records = (
            files.parse_json_lines(lines, table).withColumns(source_cols).persist()
        )
        try:
            invalid = records.filter("problem IS NOT NULL").selectExpr(
                "file", "line", "problem"
            )
            reject_counts.append(invalid.count())
            if reject_counts[-1]:
                rejects_table.append(invalid, step)
                log.warning(
                    "%d records were rejected: see %s",
                    reject_counts[-1],
                    rejects_table.location,
                )
            raw_table.append(
                records.filter("problem IS NULL").selectExpr(*COLUMNS[table]), step
            )
        finally:
            records.unpersist()

    # The checkpoint tracks processed files; availableNow stops the stream once it has caught up.
    reader = files.create_file_stream_reader(target.spark).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    stream = reader.text(f"{landing}/{table}")
    (
        project(stream, file="_metadata.file_path", line="value")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{raw_table.location}/_progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not raw_table.exists():
        raw_table.replace(target.spark.createDataFrame([], ddl(table)))
    return sum(reject_counts)
