"""Aggregate carrier invoice lines by tracking id.

The first-billed line is the *primary* line, which the audit gates check. All later lines count as
duplicate exposure. The aggregates are minimums, maximums and sums that are partially aggregated
before the shuffle, so a skewed key (such as a placeholder id on a third of all lines) costs no more
than scanning its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelproof.audit import fees
from parcelproof.audit.cleaning import CHANNELS
from parcelproof.audit.fees import CHARGE_KEY
from parcelproof.functions import (
    case,
    derive,
    join_list,
    literal,
    money,
    nulls_last,
    project,
    summarize,
)
from parcelproof.operators.joins import key_join, lookup_join
from parcelproof.operators.ranking import add_row_number

_INVOICE_ORDER = (
    "invoice_received_at",
    "invoice_date",
    "source_channel",
    "invoice_number",
)
BILLING_ORDER = nulls_last(*_INVOICE_ORDER, "invoice_line_id")

# Parcel attributes and amounts as reported on an invoice line.
BILLED_COLUMNS = (
    "carrier_code",
    "service_level_billed",
    "zone_billed",
    "billed_weight_lbs",
    "billed_base_rate_usd",
    "billed_fuel_surcharge_usd",
)

_CHANNEL_BITS = {channel: 1 << bit for bit, channel in enumerate(sorted(CHANNELS))}

# Aggregates that merge partial summaries of a tracking id's lines, so they can be reapplied.
_LINE_AGGREGATES = {
    "first_line": "min(first_line)",
    "billed_line_count": "sum(billed_line_count)",
    "channel_bits": "bit_or(channel_bits)",
    "max_billed_weight_lbs": "max(max_billed_weight_lbs)",
    "billed_total_all_lines_usd": money("sum(billed_total_all_lines_usd)"),
    "earliest_delivery": "min(earliest_delivery)",
}

_ALL_INVOICES = (
    "IF(count(invoice_number) > 0, "
    f"{join_list(['sort_array(collect_list(invoice_number))'])}, NULL)"
)
_ONE_OR_TWO_INVOICES = case(
    [
        ("count(invoice_number) = 1", "min(invoice_number)"),
        (
            "count(invoice_number) = 2",
            join_list(["min(invoice_number)", "max(invoice_number)"]),
        ),
    ]
)

# Number of salt buckets: one tracking id's invoices are spread over up to this many tasks.
_INVOICE_SALTS = 2**12


def aggregate_primary_charges(
    lines: DataFrame, claimed: Sequence[str] = BILLED_COLUMNS
) -> DataFrame:
    """Return each tracking id's primary line and totals across all lines, using a single shuffle.

    List only the required primary-line columns in ``claimed`` so that the rest are pruned.
    """
    summaries = summarize(
        _project_line_summaries(lines, claimed), ["tracking_id"], **_LINE_AGGREGATES
    )
    return _flatten_primary_line(summaries, claimed)


def aggregate_charges_across_invoices(
    lines: DataFrame,
    fee_totals: DataFrame | None = None,
    claimed: Sequence[str] = BILLED_COLUMNS,
    full_list_ids: DataFrame | None = None,
) -> DataFrame:
    """Like ``aggregate_primary_charges``, but also count and list each tracking id's invoices.

    Lines are aggregated per invoice first, giving an exact distinct count without collecting a set.
    With ``fee_totals``, each row also gets its primary invoice's fees and ``fees_all_lines``.

    With ``full_list_ids``, lists of more than two invoices are built only for those tracking ids.
    This avoids collecting a carrier placeholder id's unbounded invoice list in a single task.
    """
    charges = summarize(
        _project_line_summaries(lines, claimed), CHARGE_KEY, **_LINE_AGGREGATES
    )
    aggregates = {
        **_LINE_AGGREGATES,
        "distinct_invoice_number_count": "count(invoice_number)",
        "all_invoice_numbers": (
            _ALL_INVOICES if full_list_ids is None else _ONE_OR_TWO_INVOICES
        ),
    }
    primary_columns = claimed
    if fee_totals is not None:
        charges = charges.join(fee_totals, list(CHARGE_KEY), "left")
        aggregates["first_line"] = "min(struct(first_line.*, fees))"
        sort_key = ", ".join(
            f"first_line.no_{name}, first_line.{name}" for name in _INVOICE_ORDER
        )
        # If the primary invoice has fees, it is also the earliest invoice with fees.
        aggregates["fee_kinds"] = (
            f"min_by(fee_kinds, IF(fees IS NULL, NULL, struct({sort_key})))"
        )
        aggregates["fees_all_lines"] = fees.sum_fees(times="billed_line_count")
        primary_columns = (*claimed, "fees")
    billed = _flatten_primary_line(
        summarize(charges, ["tracking_id"], **aggregates), primary_columns
    )
    if full_list_ids is None:
        return billed
    joined = billed.join(
        _collect_long_invoice_lists(lines, full_list_ids), "tracking_id", "left"
    )
    invoice_list = expr("coalesce(all_invoice_numbers, longer_list)")
    return joined.withColumn("all_invoice_numbers", invoice_list).drop("longer_list")


def union_single_line_charges(
    charges: DataFrame,
    lines: DataFrame,
    fee_totals: DataFrame,
    claimed: Sequence[str] = BILLED_COLUMNS,
) -> DataFrame:
    """Union ``aggregate_charges_across_invoices`` with other, single-line ids and their fees.

    These lines need no aggregation. Their fee join shuffles on tracking id alone, so the downstream
    join to parcels can reuse the partitioning.
    """
    summaries = derive(
        _project_line_summaries(lines, claimed),
        distinct_invoice_number_count="BIGINT(invoice_number IS NOT NULL)",
        all_invoice_numbers="invoice_number",
    )
    single_line_charges = _flatten_primary_line(
        summaries.drop("invoice_number"), claimed
    )
    fee_lookup = project(
        fee_totals,
        "tracking_id",
        invoice="invoice_number",
        own_fees="fees",
        own_kinds="fee_kinds",
    )
    # Use two inequalities because Spark would add a plain equality to the shuffle key.
    same_invoice = (
        "primary_invoice_number >= invoice AND primary_invoice_number <= invoice"
    )
    all_charges = charges.unionByName(single_line_charges, allowMissingColumns=True)
    coalesced_fees = {
        "fees": expr("coalesce(fees, own_fees)"),
        "fee_kinds": expr("coalesce(fee_kinds, own_kinds)"),
        "fees_all_lines": expr(
            f"coalesce(fees_all_lines, {fees.single_charge_fees('own_fees')})"
        ),
    }
    joined = key_join(all_charges, fee_lookup, ["tracking_id"], where=same_invoice)
    return joined.withColumns(coalesced_fees).selectExpr(*charges.columns)


def shipment_billing(charges: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return charges per billed tracking id, scanned or not, with fees split by authorization."""
    with_fee_split = fees.split_fees_by_authorization(
        charges.join(fees.select_address_columns(parcels), "tracking_id", "left")
    )
    return derive(
        with_fee_split,
        unauthorized_accessorial_all_lines_usd=fees.unauthorized_amount(
            "fees_all_lines"
        ),
    )


def build_billing_sequence(lines: DataFrame, fees_with_address: DataFrame) -> DataFrame:
    """Number each tracking id's lines in billing order and join each line to its invoice's fees."""
    numbered = add_row_number(
        lines, ["tracking_id"], f"struct({BILLING_ORDER})", "billing_sequence"
    )
    return fees.split_fees_by_authorization(
        lookup_join(numbered, fees_with_address, CHARGE_KEY, probe=lines)
    )


def _collect_long_invoice_lists(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    """Collect invoice numbers into ``longer_list`` for parcels with more than two invoices.

    Invoices are salted by invoice number, and each qualifying parcel is joined to its invoices on
    the salts it uses. Invoices of all other ids stay distributed across partitions.
    """
    charge_keys = (
        lines.selectExpr(*CHARGE_KEY).filter("invoice_number IS NOT NULL").distinct()
    )
    salted = derive(charge_keys, salt=f"hash(invoice_number) & {_INVOICE_SALTS - 1}")
    id_stats = summarize(
        salted, ["tracking_id"], invoices="count(*)", salts="collect_set(salt)"
    )
    rebilled = id_stats.filter("invoices > 2").join(parcels, "tracking_id", "left_semi")
    join_keys = project(rebilled, "tracking_id", salt="explode(salts)")
    matched = salted.join(join_keys, ["tracking_id", "salt"])
    return summarize(matched, ["tracking_id"], longer_list=_ALL_INVOICES)


def _project_line_summaries(lines: DataFrame, claimed: Sequence[str]) -> DataFrame:
    payload_columns = ", ".join(["billed_total_usd", "delivery_timestamp", *claimed])
    bits = (
        (f"source_channel = {literal(name)}", str(bit))
        for name, bit in _CHANNEL_BITS.items()
    )
    return project(
        lines,
        *CHARGE_KEY,
        first_line=f"struct({BILLING_ORDER}, {payload_columns})",
        billed_line_count="1L",
        channel_bits=case(bits),
        max_billed_weight_lbs="billed_weight_lbs",
        billed_total_all_lines_usd="billed_total_usd",
        earliest_delivery="delivery_timestamp",
    )


def _flatten_primary_line(
    summaries: DataFrame, primary_columns: Sequence[str]
) -> DataFrame:
    id_columns = ("invoice_line_id", "invoice_number", "source_channel", "invoice_date")
    return derive(
        summaries,
        **{f"primary_{column}": f"first_line.{column}" for column in id_columns},
        **{
            column: f"first_line.{column}"
            for column in ("billed_total_usd", *primary_columns)
        },
        actual_delivery_timestamp="coalesce(first_line.delivery_timestamp, earliest_delivery)",
        distinct_source_channel_count="CAST(bit_count(channel_bits) AS BIGINT)",
        all_source_channels=join_list(
            f"IF((channel_bits & {bit}) > 0, {literal(name)}, NULL)"
            for name, bit in _CHANNEL_BITS.items()
        ),
        beyond_primary_usd=money(
            "billed_total_all_lines_usd - first_line.billed_total_usd"
        ),
    ).drop("first_line", "channel_bits", "earliest_delivery")
