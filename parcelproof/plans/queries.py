"""Jobs that write data, exposed as queries over the input tables.

If no ``output`` folder is given, they write to scratch space that lasts until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit.parcels import summarize_conflicts
from parcelproof.audit.relations import Audit
from parcelproof.plans import export, history, views
from parcelproof.plans.results import Results
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.folders import create_scratch_folder
from parcelproof.sources.inputs import Source


def dispute_findings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return one claim per violation, with its amount, evidence and shipment."""
    table = _open_results(spark, output)["dispute_findings"]
    table.replace(Audit.of(spark, source, settings).dispute_findings)
    return table.read()


def dispute_packet_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export the claims to be filed as JSON documents and return the packet manifest."""
    findings = Audit.of(spark, source, settings).dispute_findings
    folder = export.export_packets(findings, _open_results(spark, output).location)
    return export.packet_manifest(export.read_packets(spark, folder))


def publish_views(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the cleaned and intermediate relations as SQL views, and return their sizes."""
    views.publish_views(Audit.of(spark, source, settings))
    return views.describe_views(spark)


def audit_status_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quarterly history of each parcel's status and recoverable amount."""
    return history.status_history(Audit.of(spark, source, settings))


def _open_results(spark: SparkSession, output: str | None) -> Results:
    return Results(spark, output or create_scratch_folder(spark, "results"))
