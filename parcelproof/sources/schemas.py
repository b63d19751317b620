"""Names, columns and types of the audit's ten input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, IntegralType

SCANS = "raw_package_scans"
EDI_INVOICES = "raw_edi_invoices"
PORTAL_INVOICES = "raw_portal_invoices"
FEES = "raw_accessorial_charges"

RAW_TABLES = (SCANS, EDI_INVOICES, PORTAL_INVOICES, FEES)
CONTRACT_TABLES = (
    "contract_terms",
    "service_levels",
    "zone_matrix",
    "rate_card",
    "fuel_index",
    "accessorial_tariff",
)
INPUT_TABLES = RAW_TABLES + CONTRACT_TABLES

# Each raw table's first column is the source record id. ZIPs are strings to keep leading zeros.
COLUMNS: dict[str, dict[str, str]] = {
    SCANS: {
        "package_id": "string",
        "tracking_id": "string",
        "carrier_code": "string",
        "service_level": "string",
        "actual_scale_weight": "decimal(10,3)",
        "package_length_in": "decimal(10,3)",
        "package_width_in": "decimal(10,3)",
        "package_height_in": "decimal(10,3)",
        "origin_warehouse": "string",
        "origin_zip": "string",
        "dest_zip": "string",
        "dest_address_type": "string",
        "dest_address_cass_validated": "boolean",
        "scan_timestamp": "timestamp_ntz",
        "dock_departure_timestamp": "timestamp_ntz",
        "expected_cost": "decimal(12,2)",
    },
    EDI_INVOICES: {
        "edi_record_id": "string",
        "tracking_id": "string",
        "carrier_invoice_id": "string",
        "service_level_billed": "string",
        "zone_billed": "int",
        "dest_zip": "string",
        "billed_weight": "decimal(10,2)",
        "base_rate": "decimal(12,2)",
        "fuel_surcharge": "decimal(12,2)",
        "total_billed_amount": "decimal(12,2)",
        "invoice_date": "date",
        "delivery_timestamp": "timestamp_ntz",
    },
    PORTAL_INVOICES: {
        "portal_record_id": "bigint",
        "tracking_id": "string",
        "invoice_number": "string",
        "carrier_name": "string",
        "service_level_billed": "string",
        "zone_billed": "int",
        "dest_zip": "string",
        "billed_weight": "decimal(10,2)",
        "base_charge": "decimal(12,2)",
        "fuel_surcharge": "decimal(12,2)",
        "grand_total": "decimal(12,2)",
        "invoice_date": "date",
        "delivery_timestamp": "timestamp_ntz",
        "extraction_timestamp": "timestamp_ntz",
        "extraction_source": "string",
    },
    FEES: {
        "accessorial_charge_id": "string",
        "tracking_id": "string",
        "invoice_number": "string",
        "source_channel": "string",
        "charge_line_number": "int",
        "accessorial_code": "string",
        "accessorial_amount": "decimal(12,2)",
        "invoice_date": "date",
    },
    "contract_terms": {
        "carrier_code": "string",
        "contract_id": "string",
        "dim_divisor": "int",
        "effective_date": "date",
        "expiration_date": "date",
        "billing_currency": "string",
    },
    "service_levels": {
        "carrier_code": "string",
        "service_level": "string",
        "guaranteed_transit_hours": "int",
        "is_gsr_eligible": "boolean",
        "service_description": "string",
    },
    "zone_matrix": {
        "carrier_code": "string",
        "origin_zip3": "string",
        "dest_zip3": "string",
        "zone": "int",
    },
    "rate_card": {
        "carrier_code": "string",
        "service_level": "string",
        "zone": "int",
        "weight_tier_min_lbs": "int",
        "weight_tier_max_lbs": "int",
        "contract_base_rate_usd": "decimal(12,2)",
        "effective_date": "date",
        "expiration_date": "date",
    },
    "fuel_index": {
        "carrier_code": "string",
        "week_start_date": "date",
        "week_end_date": "date",
        "fuel_surcharge_pct": "decimal(8,5)",
    },
    "accessorial_tariff": {
        "carrier_code": "string",
        "accessorial_code": "string",
        "contract_amount_usd": "decimal(12,2)",
        "authorization_rule": "string",
        "is_fuel_surchargeable": "boolean",
    },
}

# Event-time column of each raw table: when the record became known.
EVENT_TIME_COLUMNS = {
    SCANS: "scan_timestamp",
    EDI_INVOICES: "invoice_date",
    PORTAL_INVOICES: "extraction_timestamp",
    FEES: "invoice_date",
}


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


def ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{column} {dtype}" for column, dtype in COLUMNS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select an input table's declared columns and cast them to their declared types.

    Extra columns are dropped. Numeric columns may have any exact type that needs no rounding.
    Other type mismatches are rejected: a float or a numeric ZIP has already lost digits.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for column, declared_type in COLUMNS[table].items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif not _is_compatible_type(actual_types[column], declared_type):
            errors.append(
                f"{column} is {actual_types[column].simpleString()}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    if df.dtypes == list(COLUMNS[table].items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in COLUMNS[table].items()
        )
    )


def decimal_places(declared_type: str) -> int | None:
    """Return the scale of a declared type, or None if it is not an exact numeric type."""
    if declared_type in ("int", "bigint"):
        return 0
    return (
        int(declared_type[:-1].split(",")[1])
        if declared_type.startswith("decimal")
        else None
    )


def _is_compatible_type(actual_type: DataType, declared_type: str) -> bool:
    scale = decimal_places(declared_type)
    if scale is None:
        return actual_type.simpleString() == declared_type
    if isinstance(actual_type, DecimalType):
        return actual_type.scale <= scale
    return isinstance(actual_type, IntegralType)
