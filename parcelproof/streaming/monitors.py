"""Streaming aggregations over the invoice feeds, with fixed-size state per key."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelproof.audit.cleaning import CHANNELS, clean_edi_invoices
from parcelproof.audit.fees import CHARGE_KEY
from parcelproof.audit.relations import Audit
from parcelproof.functions import derive, literal, sum_money, summarize, week_start
from parcelproof.plans.results import Results
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.inputs import Inputs
from parcelproof.sources.schemas import EDI_INVOICES
from parcelproof.streaming.feeds import Feeds


def start_duplicate_alerts(
    feeds: Feeds, results: Results, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Upsert a ``duplicate_alerts`` row for each tracking id seen on multiple invoices or channels.

    Invoices are deduplicated before counting, so no key's state holds an unbounded set.
    """
    lines_df = Audit(Inputs(feeds.read), settings).invoice_lines.filter(
        "tracking_id != ''"
    )
    new_charges_df = _deduplicate_stream(lines_df.selectExpr(*CHARGE_KEY), CHARGE_KEY)
    events_df = lines_df.drop("invoice_number").unionByName(
        new_charges_df, allowMissingColumns=True
    )
    channel_flags = (
        f"BIGINT(bool_or(source_channel <=> {literal(channel)}))"
        for channel in CHANNELS
    )
    alerts_df = summarize(
        events_df,
        ["tracking_id"],
        line_count="count(source_channel)",
        invoice_count="count(invoice_number)",
        channel_count=" + ".join(channel_flags),
        billed_usd=sum_money("billed_total_usd"),
        first_received_at="min(invoice_received_at)",
        last_received_at="max(invoice_received_at)",
    ).filter("invoice_count > 1 OR channel_count > 1")

    # Merge replayed batches too: the merge is idempotent, and Spark must run it to commit state.
    table = results["duplicate_alerts"]
    writer = alerts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return feeds.start(writer, table.location)


def start_weekly_spend(
    feeds: Feeds, results: Results, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain EDI totals by invoice week and billed service in ``weekly_spend``.

    Records resent by the carrier are deduplicated, however late they arrive.
    """
    records_df = feeds.read(EDI_INVOICES).filter("invoice_date IS NOT NULL")
    lines_df = clean_edi_invoices(
        _deduplicate_stream(records_df, ["edi_record_id"]), settings
    )
    weekly_totals_df = summarize(
        derive(lines_df, week_start_date=week_start("invoice_date")),
        ["week_start_date", "service_level_billed"],
        line_count="count(*)",
        credit_count="count_if(billed_total_usd < 0)",
        base_usd=sum_money("billed_base_rate_usd"),
        fuel_usd=sum_money("billed_fuel_surcharge_usd"),
        billed_usd=sum_money("billed_total_usd"),
    )

    table = results["weekly_spend"]
    writer = weekly_totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return feeds.start(writer, table.location)


def _deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Identical rows are first deduplicated map-side, as Spark would otherwise shuffle every copy.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            distinct_table = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_table.to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(keys))
