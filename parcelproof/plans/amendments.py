"""Backdated rate card amendments and their impact on previously audited parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit import verdicts
from parcelproof.audit.contract import Contract
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, money, project
from parcelproof.plans.results import require_unique
from parcelproof.sources.folders import materialize
from parcelproof.sources.schemas import SchemaError, conform_to_schema
from parcelproof.sources.tables import StoredTable

_COMPARED_COLUMNS = ("contract_base_rate_usd", "audit_status", "dispute_priority")


def amend_rate_card(
    card: StoredTable, amendment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert rates into a rate card and return its old and new versions. Both remain readable."""
    rates = materialize(conform_to_schema(amendment, "rate_card"))
    if not rates.filter(
        " OR ".join(f"{column} IS NULL" for column in card.layout.key)
    ).isEmpty():
        raise SchemaError(f"every amended rate needs {', '.join(card.layout.key)}")
    require_unique(rates, *card.layout.key)
    old_card = card.read()
    card.merge(rates)
    card.compact()
    return old_card, card.read()


def rate_change_effects(
    audit: Audit, old_card: DataFrame, new_card: DataFrame
) -> DataFrame:
    """Return the parcels that two rate cards price differently, with the audit result under each.

    Both rates are looked up first, so only repriced parcels are joined to charges and audited.
    """

    def add_base_rate(parcels: DataFrame, card: DataFrame, rate_col: str) -> DataFrame:
        contract = Contract(audit.inputs.replacing({"rate_card": card}))
        return contract.match_rates(
            parcels, "scan_date", **{rate_col: "best.contract_base_rate_usd"}
        )

    def audit_at_rate(billed: DataFrame, rate_col: str) -> DataFrame:
        rated = derive(
            billed,
            contract_base_rate_usd=rate_col,
            has_rate_card_match=f"{rate_col} IS NOT NULL",
        )
        return verdicts.audit_parcels(
            audit.contract.add_expected_fuel(rated), audit.settings
        )

    parcels = add_base_rate(audit.contract.rate(audit.parcels), old_card, "old_rate")
    repriced = add_base_rate(parcels, new_card, "new_rate").filter(
        "NOT old_rate <=> new_rate"
    )
    billed = audit.with_all_charges(repriced)
    old_cols = {
        f"old_{column}": column
        for column in (*_COMPARED_COLUMNS, "total_recoverable_usd")
    }
    compared = audit_at_rate(
        project(audit_at_rate(billed, "old_rate"), *billed.columns, **old_cols),
        "new_rate",
    )
    return compared.selectExpr(
        "tracking_id",
        *(
            expr
            for name in _COMPARED_COLUMNS
            for expr in (f"old_{name}", f"{name} AS new_{name}")
        ),
        f"{money('total_recoverable_usd - old_total_recoverable_usd')} AS recovery_change_usd",
    )
