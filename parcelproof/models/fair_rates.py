"""Estimate fair base rates for parcels the tariff does not cover, training on rated parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.audit.relations import Audit
from parcelproof.functions import case, derive, project, summarize
from parcelproof.models.linear import fit_regression
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize

# Hold out entire destinations, since unrated parcels are often on lanes unseen in training.
_DATASET_SPLITS = (
    ("NOT has_rate_card_match", "'UNRATED'"),
    ("right(dest_zip3, 1) IN ('0', '5')", "'HOLDOUT'"),
)

_INPUT_COLUMNS = {
    "service": "service_level",
    "card": "concat_ws('/', carrier_code, service_level, year(scan_date))",
    "log_weight": "ln(greatest(rating_weight_lbs, 1))",
    "region": "concat_ws('/', origin_zip3, left(dest_zip3, 1))",
    "district": "concat_ws('/', origin_zip3, left(dest_zip3, 2))",
}
_NUMERIC_FEATURES = ("weight", "weight_squared", "distance", "distance_by_weight")


def unrateable_rate_model(audit: Audit) -> DataFrame:
    """Estimate base rates for ``UNRATED`` parcels and for ``HOLDOUT`` parcels with known rates.

    The model predicts the log rate. Zone and tier are not features because unrated parcels lack
    them, so distance is inferred from the rates of nearby destinations. Above the maximum training
    weight, the rate is extrapolated using the slope at that weight.
    """
    priced = audit.contract.price_base(audit.parcels).filter(
        "rating_weight_lbs IS NOT NULL"
    )
    parcels = materialize(
        project(
            priced,
            "tracking_id",
            "contract_base_rate_usd",
            row_set=case(_DATASET_SPLITS, otherwise="'TRAINING'"),
            **_INPUT_COLUMNS,
        )
    )
    to_score = parcels.filter("row_set != 'TRAINING'")
    training = materialize(
        summarize(
            parcels.filter("row_set = 'TRAINING' AND contract_base_rate_usd > 0"),
            list(_INPUT_COLUMNS),
            parcels="DOUBLE(count(*))",
            log_rate="avg(ln(contract_base_rate_usd))",
        )
    )
    (max_log_weight,) = summarize(training, [], heaviest="max(log_weight)").first()
    output_cols = ("tracking_id", "row_set", "contract_base_rate_usd")
    if max_log_weight is None:
        return project(to_score, *output_cols, estimated_base_rate="DOUBLE(NULL)")

    districts = _district_premiums(training)
    training = materialize(_with_features(training, districts, max_log_weight))
    # Fit the base model separately, so that it still generalizes to a carrier, year or weight that
    # the residual model has never seen.
    base_model = fit_regression(
        training, ["service"], _NUMERIC_FEATURES, "log_rate", "parcels", "broad"
    )
    residuals = derive(base_model(training), residual="log_rate - broad")
    residual_model = fit_regression(
        residuals, ["card", "service_weight"], [], "residual", "parcels", "fine"
    )
    predictions = residual_model(
        base_model(_with_features(to_score, districts, max_log_weight))
    )
    return project(predictions, *output_cols, estimated_base_rate="exp(broad + fine)")


def _district_premiums(training: DataFrame) -> DataFrame:
    """Sum each district's log-rate premium over the mean for the same rate card and weight."""
    group_keys = ["card", "log_weight"]
    mean_rates = summarize(
        training, group_keys, usual="sum(parcels * log_rate) / sum(parcels)"
    )
    return materialize(
        summarize(
            lookup_join(training, mean_rates, group_keys),
            ["region", "district"],
            seen="sum(parcels)",
            premium="sum(parcels * (log_rate - usual))",
        )
    )


def _with_features(
    df: DataFrame, districts: DataFrame, max_log_weight: float
) -> DataFrame:
    """Add distance and weight features, using a route's mean premium as a proxy for distance.

    Districts with few parcels are shrunk toward their regional mean. Above ``max_log_weight``, the
    quadratic term is extrapolated linearly and the weight bucket is capped at the last one.
    """
    regions = summarize(districts, ["region"], regional="sum(premium) / sum(seen)")
    with_premiums = lookup_join(df, districts, ["region", "district"])
    return derive(
        lookup_join(with_premiums, regions, ["region"], probe=df),
        distance="(coalesce(premium, 0) + coalesce(regional, 0)) / (coalesce(seen, 0) + 1)",
        weight="log_weight",
        beyond=f"greatest(weight - {max_log_weight}D, 0)",
        weight_squared="weight * weight - beyond * beyond",
        distance_by_weight="distance * weight",
        service_weight="concat_ws('/', service, INT(2 * (weight - beyond)))",
    )
