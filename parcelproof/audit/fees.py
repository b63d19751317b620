"""Determine which accessorial fees are authorized.

The tariff maps each fee code to a rule, which is evaluated against the warehouse's address record.
Fees are therefore pre-aggregated per rule, and the rules are evaluated once the totals are joined
to parcels. The audit never joins individual fee lines to scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import (
    case,
    derive,
    from_cents,
    join_list,
    literal,
    project,
    summarize,
    to_cents,
)
from parcelproof.operators.joins import dimension_join, lookup_join

# A charge is what one invoice bills for one tracking id. Fees are aggregated at this grain.
CHARGE_KEY = ("tracking_id", "invoice_number")

# Supported tariff rules and their SQL predicates. Unknown rules are never satisfied.
AUTHORIZATION_RULES = {
    "ALWAYS": "true",
    "DEST_ADDRESS_TYPE_RESIDENTIAL": "dest_address_type = 'RESIDENTIAL'",
    "DEST_ADDRESS_NOT_CASS_VALIDATED": "NOT is_dest_address_cass_validated",
}

# Fee codes that are disputed individually, mapped to the base name of their output columns.
ITEMIZED_FEES = {
    "RESIDENTIAL": "unauthorized_residential_fee",
    "ADDRESS_CORRECTION": "unauthorized_address_correction_fee",
}

_SUMMED_FIELDS = ("billed", *AUTHORIZATION_RULES)


def select_address_columns(parcels: DataFrame) -> DataFrame:
    """Select the tracking id and the address columns used by the authorization rules."""
    return parcels.selectExpr(
        "tracking_id", "dest_address_type", "is_dest_address_cass_validated"
    )


def flag_authorized_fees(
    fee_lines: DataFrame, parcels: DataFrame, tariff: DataFrame
) -> DataFrame:
    """Add the tariff entry and an ``is_authorized`` flag to each fee line."""
    with_address = lookup_join(
        fee_lines, select_address_columns(parcels), ["tracking_id"]
    )
    return derive(
        _with_tariff(with_address, tariff), is_authorized=_is_rule_met("rule")
    )


def aggregate_fees(fee_lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Aggregate fee lines to one row per charge, keeping what the authorization check needs.

    ``fees`` holds the total cents ``billed``, subtotals per rule and per itemized code, and the
    rule of each itemized code present. ``fee_kinds`` holds the distinct (code, rule) pairs. It is a
    separate column so that Spark can prune it from queries that do not list the codes.
    """
    fields = {"billed": "sum(cents)"}
    for rule_id, rule in enumerate(AUTHORIZATION_RULES, 1):
        fields[rule] = f"sum(IF(rule = {rule_id}, cents, 0))"
    for code in ITEMIZED_FEES:
        fields[code] = f"sum(IF(accessorial_code = {literal(code)}, cents, 0))"
        fields[f"{code}_rule"] = (
            f"max(IF(accessorial_code = {literal(code)}, rule, NULL))"
        )
    return summarize(
        derive(
            _with_tariff(fee_lines, tariff), cents=to_cents("accessorial_amount_usd")
        ),
        CHARGE_KEY,
        accessorial_line_count="count(*)",
        fees=_struct(fields),
        fee_kinds="collect_set(struct(accessorial_code AS code, rule))",
    )


def sum_fees(times: str) -> str:
    """Return a SQL aggregate that sums ``fees`` across charges, weighting each by ``times``."""
    return _struct({name: f"sum(fees.{name} * {times})" for name in _SUMMED_FIELDS})


def single_charge_fees(fees_column: str) -> str:
    """Return SQL equivalent to ``sum_fees`` for a single charge with a multiplier of 1."""
    return _struct({name: f"{fees_column}.{name}" for name in _SUMMED_FIELDS})


def unauthorized_amount(fees_column: str) -> str:
    """Return SQL for the USD amount in a ``fees`` struct not authorized for the row's address."""
    return from_cents(
        f"coalesce({fees_column}.billed, 0) - ({_authorized_cents(fees_column)})"
    )


def split_fees_by_authorization(df: DataFrame) -> DataFrame:
    """Split ``fees`` into authorized and unauthorized amounts based on each row's address.

    Rows without fees get zero amounts and false flags.
    """
    itemized = {}
    for code, base_name in ITEMIZED_FEES.items():
        unauthorized = (
            f"fees.{code}_rule IS NOT NULL AND NOT {_is_rule_met(f'fees.{code}_rule')}"
        )
        itemized[f"is_{base_name}"] = unauthorized
        itemized[f"{base_name}_usd"] = from_cents(
            f"IF({unauthorized}, coalesce(fees.{code}, 0), 0)"
        )
    codes = (
        f"sort_array(filter(fee_kinds, kind -> NOT {_is_rule_met('kind.rule')}).code)"
    )
    return derive(
        df,
        billed_accessorial_usd=from_cents("coalesce(fees.billed, 0)"),
        authorized_accessorial_usd=from_cents(_authorized_cents("fees")),
        unauthorized_accessorial_usd=unauthorized_amount("fees"),
        **itemized,
        refused_codes=f"IF(fees IS NULL, NULL, {codes})",
        unauthorized_accessorial_codes=(
            f"IF(array_max(refused_codes) IS NULL, NULL, {join_list(['refused_codes'])})"
        ),
    )


def invoice_fees(fees_with_address: DataFrame) -> DataFrame:
    """Return authorized and unauthorized fees per charge from fee totals joined to addresses.

    A value derived only from null amounts or null codes is null, not zero.
    """

    def null_if_unknown(column: str, covers_all_lines: str) -> dict[str, str]:
        return {
            column: f"IF(fees.billed IS NULL AND {covers_all_lines}, NULL, {column})"
        }

    itemized = {}
    for base_name in ITEMIZED_FEES.values():
        itemized[f"is_{base_name}"] = (
            f"IF(array_max(fee_kinds.code) IS NULL, NULL, is_{base_name})"
        )
        itemized |= null_if_unknown(
            f"{base_name}_usd", f"is_{base_name} AND size(fee_kinds) = 1"
        )
    return project(
        split_fees_by_authorization(fees_with_address),
        *CHARGE_KEY,
        "accessorial_line_count",
        billed_accessorial_usd=from_cents("fees.billed"),
        **null_if_unknown("authorized_accessorial_usd", "size(refused_codes) = 0"),
        **null_if_unknown(
            "unauthorized_accessorial_usd", "size(refused_codes) = size(fee_kinds)"
        ),
        **itemized,
        unauthorized_accessorial_codes="unauthorized_accessorial_codes",
    )


def _with_tariff(fee_lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Join each line to its tariff entry and encode ``rule`` as a 1-based id, or 0 if unknown."""
    entries = tariff.selectExpr(
        "accessorial_code", "contract_amount_usd", "authorization_rule"
    )
    rule_ids = (
        (f"authorization_rule = {literal(rule)}", str(rule_id))
        for rule_id, rule in enumerate(AUTHORIZATION_RULES, 1)
    )
    return derive(
        dimension_join(fee_lines, entries, ["accessorial_code"]),
        rule=case(rule_ids, "0"),
    )


def _is_rule_met(rule_column: str) -> str:
    """Return a SQL predicate: the row's address satisfies the rule id in ``rule_column``."""
    conditions = enumerate(AUTHORIZATION_RULES.values(), 1)
    met_ids = ", ".join(
        f"IF({condition}, {rule_id}, NULL)" for rule_id, condition in conditions
    )
    return f"array_contains(array_compact(array({met_ids})), {rule_column})"


def _authorized_cents(fees_column: str) -> str:
    rules = AUTHORIZATION_RULES.items()
    return " + ".join(
        f"IF({condition}, coalesce({fees_column}.{rule}, 0), 0)"
        for rule, condition in rules
    )


def _struct(fields: dict[str, str]) -> str:
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
