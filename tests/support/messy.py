"""Generate synthetic tables with the data quality problems that the audit must handle.

Nullable columns are often null, and IDs and codes are deliberately malformed. Keys are skewed: one
scanned tracking ID has a third of the invoice lines and an unscanned one has a tenth. Contract rows
have overlapping, open-ended or invalid ranges.
"""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

from parcelproof.sources.schemas import COLUMNS, PORTAL_INVOICES, RAW_TABLES
from tests.support.shipper import SERVICES, TIERS, ShipmentDataBuilder, price

HOT_PARCEL = "T0000"
HOT_INVOICE_NUMBER = "HOUSE"

_PARCEL_COUNT = 900
_FIRST_MONDAY = date(2025, 11, 3)
_FEE_CODES = ["RESIDENTIAL"] * 3 + [
    "ADDRESS_CORRECTION",
    "REMOTE_AREA",
    "WAITING",
    "PÉAGE",
    "",
]
_COLUMNS_TO_CORRUPT = (
    "tracking_id",
    "service_level",
    "carrier_invoice_id",
    "invoice_number",
    "carrier_code",
)

_BOUNDARY_VALUES = {
    "decimal(12,2)": ["999999999.99", "-999999999.99", "0", "-0.01"],
    "decimal(10,2)": ["99999999.99", "-3.50", "0"],
    "decimal(10,3)": ["-2.005", "0", "999.995"],
    "int": [-1, 0, 2**31 - 1],
    "boolean": [],
    "date": ["1900-01-01", "2099-12-31"],
    "timestamp_ntz": ["1900-01-01", "2099-12-31 23:59:59.999999", "2026-03-08 02:30"],
    "string": [
        "",
        " ",
        "\t",
        "a | b",
        "o'r\\",
        "x\x00y",
        "\xa0",
        "\uffff",
        "Z" * 700,
        "a\r\nb",
    ],
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    builder = ShipmentDataBuilder()
    _add_contract_edge_cases(builder)
    for index in range(1, _PARCEL_COUNT):
        _add_random_shipment(
            builder, rng, f"T{index:04}{rng.choice(['', '', 'Ñ', '📦', chr(9)])}"
        )
    for tracking_id, line_count in (
        (HOT_PARCEL, 650),
        (HOT_INVOICE_NUMBER, 200),
        ("", 6),
    ):
        for _ in range(line_count):
            week = rng.randrange(40)
            builder.edi(
                tracking_id,
                base=Decimal(1160 + int(rng.paretovariate(1.2))) / 100,
                fees=_generate_fees(rng),
                invoice=f"H{len(tracking_id)}-{week}",
                invoice_date=_FIRST_MONDAY + timedelta(weeks=week),
            )

    for table in RAW_TABLES:
        rows = [_corrupt_row(row, rng) for row in builder.tables[table]]
        if table != PORTAL_INVOICES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        builder.tables[table] = rows
    for _ in range(300):
        builder.scan(HOT_PARCEL)
    builder.scan("  ")
    return builder.tables


def generate_boundary_tables(seed: int) -> dict[str, list[dict]]:
    """Generate messy tables and inject data type boundary values into half of the raw rows."""
    rng = random.Random(seed)
    tables = generate_messy_tables(seed)
    for table in RAW_TABLES:
        for row in tables[table][::2]:
            for column, data_type in list(COLUMNS[table].items())[1:]:
                if rng.random() < 0.25:
                    row[column] = rng.choice([None, None, *_BOUNDARY_VALUES[data_type]])
    return tables


def _fuel_surcharge_pct(day: date) -> Decimal:
    return Decimal(14000 + 125 * ((day - _FIRST_MONDAY).days // 7)) / 100_000


def _add_contract_edge_cases(builder: ShipmentDataBuilder) -> None:
    builder.agree(
        "contract_terms",
        ("UPS", "SUMMER", 150, "2026-06-01", "2026-06-30"),
        ("UPS", None, 0, "2026-06-10", "2026-06-16"),
        ("UPS", "UNDATED", 100, "2026-02-01", None),
        ("UPS", "BACKWARDS", 100, "2026-03-01", "2026-02-01"),
        ("UPS", "FOR-EVER", 140, "2027-01-01", "9999-12-31"),
        ("ZVX", "REGIONAL", 180, "2025-01-01", "9999-12-31"),
    )
    builder.agree("service_levels", ("ZVX", "GROUND", 70, True))
    builder.agree("zone_matrix", ("ZVX", "021", "010", 2))
    builder.agree(
        "rate_card",
        ("ZVX", "GROUND", 2, -5, 2**31 - 1, "9.99", "2025-01-01", "9999-12-31"),
        ("UPS", "GROUND", 2, 3, 14, "10.00", "2026-05-01", "2026-07-31"),
        ("UPS", "GROUND", 2, 8, 25, "12.00", "2026-05-01", "2026-06-15"),
        ("UPS", "GROUND", 5, 1, 99, "1.00", "2026-05-01", None),
        *(
            (
                "UPS",
                service,
                2,
                low,
                high,
                price(service, 2, high) + 2,
                "2027-01-01",
                "2027-12-31",
            )
            for service in SERVICES
            for low, high in TIERS
        ),
    )
    mondays = [
        _FIRST_MONDAY + timedelta(weeks=week) for week in range(52) if week % 13 != 5
    ]
    builder.tables["fuel_index"] = []
    builder.agree(
        "fuel_index",
        *(
            ("UPS", monday, monday + timedelta(6), _fuel_surcharge_pct(monday))
            for monday in mondays
        ),
        ("UPS", "2026-04-08", "2026-04-21", "0.11111"),
        ("ZVX", "2025-01-01", None, "0.1"),
    )


def _add_random_shipment(
    builder: ShipmentDataBuilder, rng: random.Random, tracking_id: str
) -> None:
    service = rng.choice(SERVICES)
    zone = rng.choice([2, 2, 5])
    scanned_at = datetime(2025, 12, 10) + timedelta(minutes=30 * rng.randrange(14_000))
    departed_at = scanned_at + timedelta(hours=2)
    weight = Decimal(rng.randrange(0, 12_000)) / 1000
    dims = [Decimal(rng.randrange(4_000, 15_000, 5)) / 1000 for _ in range(3)]
    scan = {
        "carrier_code": rng.choice(["UPS"] * 12 + ["ZVX", "", None]),
        "service_level": rng.choice([service] * 30 + ["PIGEON"]),
        "actual_scale_weight": weight,
        **dict(
            zip(("package_length_in", "package_width_in", "package_height_in"), dims)
        ),
        "origin_warehouse": rng.choice(["WH-EAST", "wh-peña"]),
        "dest_zip": rng.choice(
            [{2: "01001", 5: " 60601-1234"}[zone]] * 15 + ["99901", "1"]
        ),
        "dest_address_type": rng.choice(
            ["COMMERCIAL", "residential", "RESIDENTIAL", ""]
        ),
        "dest_address_cass_validated": rng.random() < 0.7,
        "scan_timestamp": scanned_at,
        "dock_departure_timestamp": departed_at,
        "expected_cost": rng.randrange(10, 40),
    }
    builder.scan(tracking_id, **scan)
    if rng.random() < 0.05:
        overrides = {
            "package_id": "REUSED",
            "scan_timestamp": scanned_at + timedelta(days=100),
        }
        builder.scan(tracking_id, **scan | overrides)

    dim_divisor = rng.choice([166] * 5 + [139])
    billed_weight = max(
        1, ceil(max(weight, round(dims[0] * dims[1] * dims[2] / dim_divisor, 2)))
    )
    due_at = departed_at + timedelta(hours=(120, 48, 24)[SERVICES.index(service)])
    for line_index in range(rng.choice([0] + [1] * 9 + [2, 2, 3])):
        invoice_date = scanned_at.date() + timedelta(
            days=rng.choice([0, 7, 7, 45, 46, 120])
        )
        billed_zone = rng.choice([zone] * 9 + [5])
        base = price(
            service,
            billed_zone,
            next(high for _, high in TIERS if high >= billed_weight),
        )
        base += Decimal(rng.choice(["0"] * 8 + ["0.05", "0.06", "2", "-1"]))
        base = rng.choice([base, -base, Decimal("-1")]) if line_index else base
        fuel = base * _fuel_surcharge_pct(
            rng.choice([scanned_at.date()] * 4 + [invoice_date])
        )
        fuel = fuel.quantize(Decimal("0.01"), ROUND_HALF_UP)
        delay = rng.choice([-7200] * 6 + [-3618, 900, 900.000001, 3618, 40_000])
        line_fields = {
            "service_level_billed": rng.choice([service] * 9 + ["NEXT_DAY_AIR"]),
            "zone_billed": billed_zone,
            "dest_zip": scan["dest_zip"],
            "billed_weight": billed_weight,
            "invoice_date": invoice_date,
            "delivery_timestamp": due_at + timedelta(seconds=delay),
        }
        invoice = f"INV-{invoice_date.toordinal()}-{rng.randrange(2)}"
        if rng.random() < 0.75:
            builder.edi(
                tracking_id, base, fuel, _generate_fees(rng), invoice, **line_fields
            )
        else:
            misread_ids = [tracking_id[1:], f"X{tracking_id}", "T9001"]
            extracted_id = rng.choice([tracking_id] * 6 + misread_ids)
            extraction_time = rng.choice(["00:00", "09:30:00.25"])
            line_fields["extraction_timestamp"] = f"{invoice_date} {extraction_time}"
            line_fields["extraction_source"] = rng.choice(
                ['paper:a,"b"\\\n:c', "mail_pdf", ":", ""]
            )
            builder.portal(extracted_id, base, fuel, invoice, **line_fields)


def _generate_fees(rng: random.Random) -> list[tuple[str, str]]:
    amounts = ["5.00", "5.00", "0", "-5.00", "18.00", "3.50"]
    return [
        (rng.choice(_FEE_CODES), rng.choice(amounts))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 3]))
    ]


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    corrupted = dict(row)
    for column, value in row.items():
        if column in (
            "package_id",
            "edi_record_id",
            "portal_record_id",
            "accessorial_charge_id",
        ):
            continue
        if rng.random() < 0.04:
            corrupted[column] = None
        elif column in _COLUMNS_TO_CORRUPT and value and rng.random() < 0.1:
            corrupted[column] = f" {value.lower()}  "
    return corrupted
