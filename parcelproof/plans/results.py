"""Output tables stored under one folder, chiefly the shipment audit and dispute findings."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit import findings
from parcelproof.audit.relations import LAYERS, Audit
from parcelproof.concurrency import parallel_map
from parcelproof.functions import summarize
from parcelproof.plans.views import VIEWS
from parcelproof.sources.folders import Folder
from parcelproof.sources.tables import Layout, Step, StoredTable

log = logging.getLogger(__name__)

# Tables exposed as views in every registered catalog schema.
_PUBLISHED_RELATIONS = (*VIEWS, *LAYERS["marts"])

# Lookups by status or reason code are pruned to one partition. Lookups by parcel or invoice use
# Bloom filters to skip row groups.
_LAYOUTS = {
    "shipment_audit": Layout(
        key=["tracking_id"],
        partition_by=["audit_status"],
        bloom_filters=["tracking_id", "primary_invoice_number"],
    ),
    "dispute_findings": Layout(
        key=["anomaly_id"], partition_by=["anomaly_code"], bloom_filters=["tracking_id"]
    ),
    "claim_ledger": Layout(key=["anomaly_id"]),
    "duplicate_alerts": Layout(key=["tracking_id"]),
    "current_invoice_lines": Layout(key=["source_channel", "invoice_line_id"]),
    "rate_card": Layout(
        key=[
            "carrier_code",
            "service_level",
            "zone",
            "weight_tier_min_lbs",
            "effective_date",
        ]
    ),
}


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def require_unique(df: DataFrame, *key_columns: str) -> None:
    """Raise ``DuplicateKeyError`` with up to five examples if any key is duplicated."""
    duplicates = (
        summarize(df, key_columns, copies="count(*)").filter("copies > 1").take(5)
    )
    if duplicates:
        examples = [row[:-1] for row in duplicates]
        raise DuplicateKeyError(f"{', '.join(key_columns)} is not unique: {examples}")


class Results:
    """The stored tables in one output folder, accessed by name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._schemas = Folder(spark, f"{self.location}/_registered")

    def __getitem__(self, name: str) -> StoredTable:
        layout = _LAYOUTS.get(name, Layout())
        on_commit = partial(self._point_views, name)
        return StoredTable(self.spark, f"{self.location}/{name}", layout, on_commit)

    def store(self, audit: Audit, resume: bool = False) -> Audit:
        """Overwrite the shipment audit, then the findings, and return an audit backed by them.

        With ``resume``, reuse the stored audit if a run was interrupted before writing findings.
        """
        if not (resume and self.is_interrupted()):
            audit = audit.sharing_aggregates()
            self.store_audit(audit.shipment_audit)
        self.store_findings()
        if self.keeps_relations():
            self.store_relations(audit)
        return self.as_stored(audit)

    def store_relations(self, audit: Audit) -> None:
        """Write the nine staging and intermediate relations. Later runs also refresh them."""
        parallel_map(
            self.spark, lambda name: self[name].replace(audit.relation(name)), VIEWS
        )

    def keeps_relations(self) -> bool:
        return any(self[name].exists() for name in VIEWS)

    def store_audit(self, shipment_audit: DataFrame) -> None:
        """Overwrite the shipment audit, failing on duplicate parcels to prevent double claims."""
        self["shipment_audit"].replace(
            shipment_audit,
            validate=lambda written_df: require_unique(written_df, "tracking_id"),
        )

    def store_findings(self) -> None:
        """Write the findings derived from the stored audit and record the audit version used."""
        step = self._audit_step()
        not_clean_df = (
            self["shipment_audit"].read(step.number).filter("audit_status != 'CLEAN'")
        )
        self["dispute_findings"].replace(findings.dispute_findings(not_clean_df), step)

    def is_interrupted(self) -> bool:
        """Return whether the latest audit was committed without its findings."""
        step = self._audit_step()
        return step.number > 0 and not self["dispute_findings"].version().includes(step)

    def as_stored(self, audit: Audit) -> Audit:
        """Return the audit backed by its two stored result tables, for checks and reports."""
        return audit.using(**{name: self[name].read() for name in LAYERS["marts"]})

    def register(self, schema: str) -> None:
        """Register the results and any stored relations as persistent views in a catalog schema.

        The schema name is saved in the output folder so that every later write updates the views.
        """
        if not self.spark.catalog.databaseExists(schema):
            raise ValueError(f"the catalog has no schema {schema}")
        if not self._schemas.has(schema):
            self._schemas.add_text(schema, "")
        for name in _PUBLISHED_RELATIONS:
            if self[name].exists():
                self._point_views(name)

    def _point_views(self, name: str) -> None:
        for schema in self._schemas.names() if name in _PUBLISHED_RELATIONS else ():
            if self.spark.catalog.databaseExists(schema):
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {schema}.{name} AS {self[name].as_sql()}"
                )
            else:
                log.warning(
                    "%s.%s is not updated: this session has no such schema",
                    schema,
                    name,
                )

    def _audit_step(self) -> Step:
        return Step("shipment_audit", self["shipment_audit"].version().number)
