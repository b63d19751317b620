"""Streaming jobs that clean and price incoming rows. Both are stateless and need no shuffle.

Both write plain Parquet through Spark's file sink, whose metadata log guarantees that
``spark.read.parquet`` sees every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelproof.audit.cleaning import clean_scans
from parcelproof.audit.contract import Contract
from parcelproof.audit.relations import Audit
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.inputs import Inputs
from parcelproof.sources.schemas import SCANS
from parcelproof.streaming.feeds import Feeds


def start_invoice_intake(
    feeds: Feeds, location: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append the cleaned charge lines of both invoice feeds to one table."""
    return _start_append_stream(
        feeds, Audit(Inputs(feeds.read), settings).invoice_lines, location
    )


def start_parcel_pricing(
    feeds: Feeds, contract_tables: Inputs, location: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append every scan with its contract price and delivery commitment, ahead of any invoice."""
    contract = Contract(contract_tables)
    priced_df = contract.add_commitment(
        contract.price(clean_scans(feeds.read(SCANS), settings))
    )
    output_df = priced_df.selectExpr(
        "tracking_id",
        "package_id",
        "scan_timestamp",
        "contract_id",
        "zone",
        "rating_weight_lbs",
        "contract_base_rate_usd",
        "expected_fuel_surcharge_usd",
        "guaranteed_delivery_timestamp",
        "has_rate_card_match",
    )
    return _start_append_stream(feeds, output_df, location)


def _start_append_stream(feeds: Feeds, df: DataFrame, location: str) -> StreamingQuery:
    return feeds.start(
        df.writeStream.format("parquet").option("path", location), location
    )
