"""Queries that train and apply each model on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit.relations import Audit
from parcelproof.models import fair_rates, lateness, outliers, overcharges
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.inputs import Source


def late_delivery_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each recent parcel's probability of missing its delivery commitment."""
    return lateness.late_delivery_model(Audit.of(spark, source, settings))


def overcharge_risk_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the overcharge probability for recent parcels and unscanned tracking ids."""
    return overcharges.overcharge_risk_model(Audit.of(spark, source, settings))


def unrateable_rate_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a fair base rate for parcels that the tariff does not cover."""
    return fair_rates.unrateable_rate_model(Audit.of(spark, source, settings))


def invoice_outlier_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank invoices by how anomalous their weights, rates, fees and rebills are."""
    return outliers.invoice_outlier_scores(Audit.of(spark, source, settings))
