"""Test data builder for a synthetic shipper with a simple contract. Tests add the rows they need.

The default parcel is a 10-inch cube weighing 5 lb, shipped by ground to a validated commercial
address in zone 2 on 2026-01-05. Its billable weight is 7 lb, and it is correctly billed 11.60 plus
a 1.74 fuel surcharge on invoice INV. By next-day air it is due on 2026-01-06 at 11:00 and costs
34.80 plus 5.22.
"""

from decimal import Decimal
from itertools import count
from pathlib import Path

from parcelproof.sources.schemas import (
    COLUMNS,
    EDI_INVOICES,
    FEES,
    PORTAL_INVOICES,
    SCANS,
)
from tests.support.tables import write_tables

SERVICES = ("GROUND", "SECOND_DAY_AIR", "NEXT_DAY_AIR")
TIERS = [(pounds, pounds) for pounds in range(1, 11)] + [
    (n, n + 9) for n in range(11, 150, 10)
]


def make_rows(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(COLUMNS[table], row)) for row in rows]


def price(service: str, zone: int, tier_max: int) -> Decimal:
    cents = (700 + 90 * zone + (20 + 10 * zone) * tier_max) * (
        SERVICES.index(service) + 1
    )
    return Decimal(cents) / 100


def make_simple_contract() -> dict[str, list[dict]]:
    effective_dates = ("2026-01-01", "2026-12-31")
    rates = [
        ("UPS", service, zone, low, high, price(service, zone, high), *effective_dates)
        for service in SERVICES
        for zone in (2, 5)
        for low, high in TIERS
    ]
    tables = {
        "contract_terms": [("UPS", "C-2026", 166, *effective_dates, "USD")],
        "service_levels": [
            ("UPS", "GROUND", 120, False),
            ("UPS", "SECOND_DAY_AIR", 48, True),
            ("UPS", "NEXT_DAY_AIR", 24, True),
        ],
        "zone_matrix": [("UPS", "021", "010", 2), ("UPS", "021", "606", 5)],
        "rate_card": rates,
        "fuel_index": [
            ("UPS", "2026-01-05", "2026-01-11", "0.15"),
            ("UPS", "2026-01-12", "2026-01-18", "0.20"),
        ],
        "accessorial_tariff": [
            ("UPS", "RESIDENTIAL", "5.00", "DEST_ADDRESS_TYPE_RESIDENTIAL"),
            ("UPS", "ADDRESS_CORRECTION", "18.00", "DEST_ADDRESS_NOT_CASS_VALIDATED"),
            ("UPS", "REMOTE_AREA", "4.00", "ALWAYS"),
            ("UPS", "WAITING", "9.00", "BY_APPOINTMENT"),
        ],
    }
    return {table: make_rows(table, *rows) for table, rows in tables.items()}


class ShipmentDataBuilder:
    def __init__(self):
        self.tables = {SCANS: [], EDI_INVOICES: [], PORTAL_INVOICES: [], FEES: []}
        self.tables |= make_simple_contract()
        self._ids = count(1)

    def write(self, output_dir: Path) -> str:
        return write_tables(output_dir, self.tables)

    def agree(self, table: str, *rows: tuple) -> None:
        self.tables[table] += make_rows(table, *rows)

    def scan(self, tracking_id, **overrides) -> None:
        defaults = {
            "package_id": f"PKG-{tracking_id}",
            "tracking_id": tracking_id,
            "carrier_code": "UPS",
            "service_level": "GROUND",
            "actual_scale_weight": "5",
            "package_length_in": "10",
            "package_width_in": "10",
            "package_height_in": "10",
            "origin_warehouse": "WH-EAST",
            "origin_zip": "02101",
            "dest_zip": "01001",
            "dest_address_type": "COMMERCIAL",
            "dest_address_cass_validated": True,
            "scan_timestamp": "2026-01-05 08:00",
            "dock_departure_timestamp": "2026-01-05 11:00",
        }
        self.tables[SCANS].append(defaults | overrides)

    def edi(
        self,
        tracking_id,
        base="11.60",
        fuel="1.74",
        fees=(),
        invoice="INV",
        **overrides,
    ):
        """Add an EDI line with a consistent total and a fee line per (code, amount) in ``fees``."""
        total = (
            Decimal(base) + Decimal(fuel) + sum(Decimal(amount) for _, amount in fees)
        )
        fields = {
            "edi_record_id": f"E{next(self._ids):04}",
            "carrier_invoice_id": invoice,
            "base_rate": base,
            "total_billed_amount": total,
        }
        self.tables[EDI_INVOICES].append(
            _make_charge_line(tracking_id, fuel) | fields | overrides
        )
        for code, amount in fees:
            self.fee(tracking_id, code, amount, invoice)

    def portal(
        self, tracking_id, base="11.60", fuel="1.74", invoice="REBILL", **overrides
    ) -> None:
        fields = {
            "portal_record_id": next(self._ids),
            "invoice_number": invoice,
            "base_charge": base,
            "grand_total": Decimal(base) + Decimal(fuel),
            "extraction_timestamp": "2026-01-26 09:00",
        }
        self.tables[PORTAL_INVOICES].append(
            _make_charge_line(tracking_id, fuel) | fields | overrides
        )

    def fee(self, tracking_id, code, amount, invoice="INV") -> None:
        line = (f"F{next(self._ids)}", tracking_id, invoice, "UPS_EDI", 1, code, amount)
        self.tables[FEES] += make_rows(FEES, (*line, "2026-01-12"))


def _make_charge_line(tracking_id, fuel) -> dict:
    return {
        "tracking_id": tracking_id,
        "service_level_billed": "GROUND",
        "zone_billed": 2,
        "billed_weight": "7",
        "fuel_surcharge": fuel,
        "invoice_date": "2026-01-12",
        "delivery_timestamp": "2026-01-06 09:00",
    }
