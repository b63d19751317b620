"""Build all audit relations from the input tables and settings."""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelproof.audit import (
    billing,
    cleaning,
    fees,
    findings,
    gates,
    layouts,
    verdicts,
)
from parcelproof.audit.contract import Contract
from parcelproof.audit.parcels import deduplicate_scans
from parcelproof.concurrency import parallel_map
from parcelproof.functions import project, summarize
from parcelproof.operators.joins import bloom_split, lookup_join
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources import schemas
from parcelproof.sources.folders import materialize
from parcelproof.sources.inputs import Inputs, Source

# All published or validated relations, grouped by layer.
LAYERS = {
    "source": schemas.RAW_TABLES,
    "contract": schemas.CONTRACT_TABLES,
    "staging": (
        "clean_scans",
        "clean_edi_invoices",
        "clean_portal_invoices",
        "invoice_lines",
        "clean_fee_lines",
    ),
    "intermediate": (
        "rated_parcels",
        "priced_parcels",
        "invoice_fees",
        "shipment_billing",
    ),
    "marts": ("shipment_audit", "dispute_findings"),
}

# Fee columns that are null rather than zero until a parcel is billed.
_FEE_AMOUNTS = (
    "billed_accessorial_usd",
    "authorized_accessorial_usd",
    "unauthorized_accessorial_usd",
)


class Audit:
    """Audit relations as DataFrames. Each is built lazily and reads only the tables it needs."""

    def __init__(self, inputs: Inputs, settings: Settings = DEFAULTS):
        self.inputs = inputs
        self.settings = settings
        self.contract = Contract(inputs)
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> Audit:
        """Create an audit from an input folder or an existing ``Inputs`` instance."""
        inputs = (
            source if isinstance(source, Inputs) else Inputs.from_folder(spark, source)
        )
        return cls(inputs, settings)

    def relation(self, name: str) -> DataFrame:
        """Look up a relation in ``LAYERS`` by name."""
        return (
            self.inputs[name] if name in schemas.INPUT_TABLES else getattr(self, name)
        )

    def using(self, **relations: DataFrame) -> Audit:
        """Return a copy of the audit with the named relations overridden, e.g. by stored tables."""
        for name in relations:
            if not isinstance(vars(Audit).get(name), cached_property):
                raise ValueError(f"an audit has no relation {name}")
        audit = Audit(self.inputs, self.settings)
        audit._given = self._given | relations
        vars(audit).update(audit._given)
        return audit

    def computed_once(self) -> Audit:
        """Return an audit with its results materialized to scratch space, unless already stored."""
        if "shipment_audit" in self._given:
            return self
        return self.using(shipment_audit=materialize(self.shipment_audit))

    def sharing_aggregates(self) -> Audit:
        """Return an audit with fee totals, ``repeated_ids`` and their rows materialized.

        Only those rows are then sorted and aggregated. Other scans and lines are shuffled at most
        once, with only the required columns. This is a no-op if the results are already stored.
        """
        if self._given.keys() & {"shipment_audit", "repeated_ids"}:
            return self
        return self._storing("repeated_ids", "fee_totals")._storing(
            "rival_scans", "rival_lines"
        )

    def _storing(self, *names: str) -> Audit:
        relations = [getattr(self, name) for name in names]
        # Copy the context to propagate the caller's scratch scope to each thread.
        jobs = [partial(copy_context().run, materialize, df) for df in relations]
        materialized_dfs = parallel_map(
            relations[0].sparkSession, lambda job: job(), jobs
        )
        return self.using(**dict(zip(names, materialized_dfs)))

    @cached_property
    def clean_scans(self) -> DataFrame:
        return cleaning.clean_scans(self.inputs[schemas.SCANS], self.settings)

    @cached_property
    def clean_edi_invoices(self) -> DataFrame:
        return cleaning.clean_edi_invoices(
            self.inputs[schemas.EDI_INVOICES], self.settings
        )

    @cached_property
    def clean_portal_invoices(self) -> DataFrame:
        return cleaning.clean_portal_invoices(
            self.inputs[schemas.PORTAL_INVOICES], self.settings
        )

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Union of EDI and portal charge lines. Duplicates are retained as audit evidence."""
        return self.clean_edi_invoices.unionByName(self.clean_portal_invoices)

    @cached_property
    def clean_fee_lines(self) -> DataFrame:
        return cleaning.clean_fee_lines(self.inputs[schemas.FEES])

    @cached_property
    def repeated_ids(self) -> DataFrame:
        """Tracking IDs with multiple scans or multiple charge lines."""
        tagged_ids = project(
            self.clean_scans, "tracking_id", is_scan="true"
        ).unionByName(project(self.invoice_lines, "tracking_id", is_scan="false"))
        max_count_expr = "greatest(count_if(is_scan), count_if(NOT is_scan))"
        return (
            summarize(tagged_ids, ["tracking_id"], most=max_count_expr)
            .filter("most > 1")
            .drop("most")
        )

    @cached_property
    def rival_scans(self) -> DataFrame:
        """Scans for tracking IDs that may have duplicates."""
        if "repeated_ids" not in self._given:
            return self.clean_scans
        return bloom_split(self.clean_scans, self.repeated_ids)[0]

    @cached_property
    def rival_lines(self) -> DataFrame:
        """Charge lines for tracking IDs that may have duplicates."""
        if "repeated_ids" not in self._given:
            return self.invoice_lines
        return bloom_split(self.invoice_lines, self.repeated_ids)[0]

    @cached_property
    def parcels(self) -> DataFrame:
        """One scan per tracking ID, excluding IDs with conflicting scans."""
        deduplicated_df = deduplicate_scans(self.rival_scans)
        if "repeated_ids" not in self._given:
            return deduplicated_df
        return deduplicated_df.unionByName(
            bloom_split(self.clean_scans, self.repeated_ids)[1]
        )

    @cached_property
    def scanned_ids(self) -> DataFrame:
        """Distinct scanned tracking IDs, including those with conflicting scans."""
        return self.clean_scans.selectExpr("tracking_id").distinct()

    @cached_property
    def rated_parcels(self) -> DataFrame:
        """Parcels with their contract, zone, billable weight and delivery commitment."""
        return self.contract.rate(self.parcels).selectExpr(
            *layouts.RATED_PARCELS_COLUMNS
        )

    @cached_property
    def priced_parcels(self) -> DataFrame:
        """Parcels with their base rate and expected fuel surcharge."""
        return self.contract.price(self.parcels).selectExpr(
            *layouts.PRICED_PARCELS_COLUMNS
        )

    @cached_property
    def fee_rulings(self) -> DataFrame:
        """Fee lines with their tariff entry and authorization flag."""
        tariff = self.inputs["accessorial_tariff"]
        return fees.flag_authorized_fees(self.clean_fee_lines, self.parcels, tariff)

    @cached_property
    def fee_totals(self) -> DataFrame:
        """Fee totals per tracking ID and invoice, before authorization checks."""
        return fees.aggregate_fees(
            self.clean_fee_lines, self.inputs["accessorial_tariff"]
        )

    @cached_property
    def addressed_fee_totals(self) -> DataFrame:
        """``fee_totals`` left-joined to parcel addresses."""
        addresses = fees.select_address_columns(self.parcels)
        return lookup_join(
            self.fee_totals, addresses, ["tracking_id"], probe=self.clean_fee_lines
        )

    @cached_property
    def invoice_fees(self) -> DataFrame:
        """Authorized and unauthorized fee totals per tracking ID and invoice."""
        return fees.invoice_fees(self.addressed_fee_totals)

    @cached_property
    def shipment_billing(self) -> DataFrame:
        """One row per billed tracking ID, with its primary line and totals across all lines."""
        billing_df = billing.shipment_billing(
            self._charges(billing.BILLED_COLUMNS), self.parcels
        )
        renamed_df = billing_df.withColumnRenamed(
            "beyond_primary_usd", "duplicate_billed_amount_usd"
        )
        return renamed_df.selectExpr(*layouts.SHIPMENT_BILLING_COLUMNS)

    @cached_property
    def shipment_audit(self) -> DataFrame:
        """One row per parcel, with its measurements, contract terms, charges and audit outcome."""
        parcels = self.parcels
        if "repeated_ids" in self._given:
            # Repartition on the join key before pricing adds columns, to shuffle narrower rows.
            parcels = parcels.repartition("tracking_id")
        priced_df = self.contract.add_commitment(self.contract.price(parcels))
        audited_df = verdicts.audit_parcels(
            self.with_all_charges(priced_df), self.settings
        )
        fee_columns = {
            column: expr(f"IF(has_carrier_invoice, {column}, NULL)")
            for column in _FEE_AMOUNTS
        }
        return audited_df.withColumns(fee_columns).selectExpr(
            *layouts.SHIPMENT_AUDIT_COLUMNS
        )

    @cached_property
    def dispute_findings(self) -> DataFrame:
        """One claim per parcel and anomaly code."""
        return findings.dispute_findings(self.shipment_audit)

    @cached_property
    def weight_checked(self) -> DataFrame:
        """Parcels with only the weight check applied."""
        billable_weight_df = self.contract.add_billable_weight(self.parcels)
        return gates.weight(
            self.with_primary_charge(billable_weight_df, "billed_weight_lbs"),
            self.settings,
        )

    @cached_property
    def rate_checked(self) -> DataFrame:
        """Parcels with only the base rate check applied."""
        priced_df = self.contract.price_base(self.parcels)
        billed_df = self.with_primary_charge(priced_df, "billed_base_rate_usd")
        return gates.base_rate(billed_df, self.settings)

    @cached_property
    def delivery_checked(self) -> DataFrame:
        """Parcels with only the late delivery check applied."""
        commitment_df = self.contract.add_commitment(self.parcels)
        return gates.late_delivery(
            self.with_primary_charge(commitment_df), self.settings
        )

    def with_primary_charge(self, parcels: DataFrame, *claimed: str) -> DataFrame:
        """Join parcels to their billed totals and the ``claimed`` columns of their primary line."""
        return gates.join_charges(
            parcels, billing.aggregate_primary_charges(self.invoice_lines, claimed)
        )

    def with_all_charges(
        self, parcels: DataFrame, claimed: Sequence[str] = billing.BILLED_COLUMNS
    ) -> DataFrame:
        """Join parcels to all charge line, invoice and fee columns used by the audit checks."""
        has_repeated_ids = "repeated_ids" in self._given
        lookup_parcels = (
            deduplicate_scans(self.rival_scans) if has_repeated_ids else self.parcels
        )
        return gates.join_charges(parcels, self._charges(claimed, lookup_parcels))

    def _charges(
        self, claimed: Sequence[str], lookup_parcels: DataFrame | None = None
    ) -> DataFrame:
        lines = self.rival_lines
        fee_totals = self.fee_totals
        if "repeated_ids" not in self._given:
            return billing.aggregate_charges_across_invoices(
                lines, fee_totals, claimed, lookup_parcels
            )
        _, single_lines = bloom_split(self.invoice_lines, self.repeated_ids)
        fee_totals, single_line_fees = bloom_split(fee_totals, self.repeated_ids)
        aggregated_df = billing.aggregate_charges_across_invoices(
            lines, fee_totals, claimed, lookup_parcels
        )
        return billing.union_single_line_charges(
            aggregated_df, single_lines, single_line_fees, claimed
        )
