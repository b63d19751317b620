"""Normalize raw inputs. All transforms are row-wise, so they work in both batch and streaming.

Only rows with a null tracking id are dropped. Duplicates are kept as evidence of duplicate billing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import (
    literal,
    normalize_code,
    normalize_tracking_id,
    project,
)
from parcelproof.settings import DEFAULTS, Settings

# The two billing channel names, used for every carrier.
EDI_CHANNEL = "UPS_EDI"
PORTAL_CHANNEL = "PORTAL_PDF_AI"
CHANNELS = (EDI_CHANNEL, PORTAL_CHANNEL)


def drop_null_tracking_ids(raw: DataFrame) -> DataFrame:
    """Drop rows with a null tracking id. Blank ids are kept."""
    return raw.filter("tracking_id IS NOT NULL")


def clean_scans(
    raw: DataFrame, settings: Settings = DEFAULTS, **extra: str
) -> DataFrame:
    """Normalize scan codes, round measurements to two decimals, add volume, ZIP prefixes and date.

    ``extra`` adds columns computed from the raw row.
    """
    dimensions = ("package_length_in", "package_width_in", "package_height_in")
    return project(
        drop_null_tracking_ids(raw),
        package_id="trim(package_id)",
        tracking_id=normalize_tracking_id("tracking_id"),
        carrier_code=_normalize_carrier("carrier_code", settings),
        service_level=normalize_code("service_level"),
        actual_scale_weight_lbs=_cast_measurement("actual_scale_weight"),
        **{column: _cast_measurement(column) for column in dimensions},
        package_volume_cuin=f"CAST({' * '.join(dimensions)} AS DECIMAL(14, 2))",
        origin_warehouse=normalize_code("origin_warehouse"),
        **_zip_and_prefix("origin_zip"),
        **_zip_and_prefix("dest_zip"),
        dest_address_type=normalize_code("dest_address_type"),
        is_dest_address_cass_validated="dest_address_cass_validated IS TRUE",
        scan_timestamp="scan_timestamp",
        scan_date="CAST(scan_timestamp AS DATE)",
        dock_departure_timestamp="dock_departure_timestamp",
        legacy_expected_cost_usd="expected_cost",
        **extra,
    )


def clean_edi_invoices(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Map the default carrier's EDI feed to charge lines received at 00:00 on the invoice date."""
    return _normalize_charge_lines(
        raw,
        channel=EDI_CHANNEL,
        line_id="trim(edi_record_id)",
        invoice="carrier_invoice_id",
        carrier=literal(settings.audit_carrier_code),
        base="base_rate",
        total="total_billed_amount",
        received="CAST(invoice_date AS TIMESTAMP_NTZ)",
    )


def clean_portal_invoices(
    raw: DataFrame, settings: Settings = DEFAULTS, **extra: str
) -> DataFrame:
    """Map machine-extracted portal invoices to charge lines received at extraction time.

    ``extra`` adds columns computed from the raw row.
    """
    return _normalize_charge_lines(
        raw,
        channel=PORTAL_CHANNEL,
        line_id="concat('PORTAL-', portal_record_id)",
        invoice="invoice_number",
        carrier=_normalize_carrier("carrier_name", settings),
        base="base_charge",
        total="grand_total",
        received="extraction_timestamp",
        **extra,
    )


def clean_fee_lines(raw: DataFrame) -> DataFrame:
    """Normalize the ids and codes of accessorial fee lines."""
    return project(
        drop_null_tracking_ids(raw),
        accessorial_charge_id="trim(accessorial_charge_id)",
        tracking_id=normalize_tracking_id("tracking_id"),
        invoice_number=normalize_code("invoice_number"),
        source_channel=normalize_code("source_channel"),
        charge_line_number="charge_line_number",
        accessorial_code=normalize_code("accessorial_code"),
        accessorial_amount_usd="accessorial_amount",
        invoice_date="invoice_date",
    )


def _normalize_charge_lines(
    raw: DataFrame,
    *,
    channel: str,
    line_id: str,
    invoice: str,
    carrier: str,
    base: str,
    total: str,
    received: str,
    **extra: str,
) -> DataFrame:
    """Project raw rows to the shared charge line schema using channel-specific expressions."""
    return project(
        drop_null_tracking_ids(raw),
        invoice_line_id=line_id,
        tracking_id=normalize_tracking_id("tracking_id"),
        invoice_number=normalize_code(invoice),
        source_channel=literal(channel),
        carrier_code=carrier,
        service_level_billed=normalize_code("service_level_billed"),
        zone_billed="zone_billed",
        dest_zip="trim(dest_zip)",
        billed_weight_lbs="billed_weight",
        billed_base_rate_usd=base,
        billed_fuel_surcharge_usd="fuel_surcharge",
        billed_total_usd=total,
        invoice_date="invoice_date",
        delivery_timestamp="delivery_timestamp",
        invoice_received_at=received,
        **extra,
    )


def _normalize_carrier(column: str, settings: Settings) -> str:
    return f"coalesce({normalize_code(column)}, {literal(settings.audit_carrier_code)})"


def _cast_measurement(column: str) -> str:
    return f"CAST({column} AS DECIMAL(10, 2))"


def _zip_and_prefix(column: str) -> dict[str, str]:
    return {column: f"trim({column})", f"{column}3": f"substring(trim({column}), 1, 3)"}
