"""Streaming jobs that match scans, invoices and fees regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelproof.audit.cleaning import clean_edi_invoices, clean_scans
from parcelproof.audit.parcels import scan_digest
from parcelproof.audit.relations import Audit
from parcelproof.functions import keep, literal, one_of, project, summarize, week_start
from parcelproof.operators.joins import pair_join
from parcelproof.plans.incremental import reaudit_ids
from parcelproof.plans.results import Results
from parcelproof.settings import DEFAULTS, Settings
from parcelproof.sources.folders import materialized
from parcelproof.sources.inputs import Inputs
from parcelproof.sources.schemas import COLUMNS, EDI_INVOICES, RAW_TABLES, SCANS
from parcelproof.streaming.feeds import ArrivalLog, Feeds, batch_step, select_feed_rows

BILLING_WINDOW_DAYS = 45


def start_shipment_audit(
    feeds: Feeds,
    contract_tables: Inputs,
    results: Results,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Incrementally update ``shipment_audit`` to match a full audit of all rows received.

    Rows are logged in partitions by feed and week. Keyed state holds only a few values per tracking
    id: the weeks its rows span and whether its scans agree. Each micro-batch re-audits the affected
    parcels, reading only their weeks. Carrier house numbers and blank labels cause no reads.
    """
    table = results["shipment_audit"]
    arrival_log = ArrivalLog(feeds.spark, table.location)
    arrivals_df = feeds.read_together(RAW_TABLES)

    def reaudit_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = batch_step(batch_id)
        with materialized(batch_df, feeds.spark) as materialized_df:
            arrival_log.add(
                materialized_df.filter("feed IS NOT NULL").selectExpr(
                    *arrivals_df.columns
                ),
                step,
            )
            affected_ids_df = materialized_df.filter("feed IS NULL")
            parcels_df = keep(affected_ids_df, "is_parcel")
            history = {
                feed: arrival_log.rows(feed, week_filter)
                for feed, week_filter in _build_week_filters(parcels_df).items()
            }
            audit = Audit(contract_tables.replacing(history), settings)
            reaudit_ids(
                table,
                audit,
                parcels_df.selectExpr("tracking_id"),
                affected_ids_df,
                step,
            )

    combined_df = _summarize_id_spans(arrivals_df, settings).unionByName(
        arrivals_df, allowMissingColumns=True
    )
    return feeds.start(
        combined_df.writeStream.outputMode("update").foreachBatch(reaudit_batch),
        table.location,
    )


def start_scan_invoice_match(
    feeds: Feeds, results: Results, window_days: int = BILLING_WINDOW_DAYS
) -> StreamingQuery:
    """Append each matching pair of a scan and an EDI invoice line to ``scan_invoice_pairs``.

    A pair is written in the micro-batch in which its second record arrives. Each batch reads only
    the historical week partitions within the billing window of its own rows.
    """
    table = results["scan_invoice_pairs"]
    arrival_log = ArrivalLog(feeds.spark, table.location)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = batch_step(batch_id)
        with materialized(batch_df, feeds.spark) as new_df:
            arrival_log.add(new_df, step)
            new_scans_df = select_feed_rows(new_df, SCANS)
            new_lines_df = select_feed_rows(new_df, EDI_INVOICES)
            invoice_week_filter = _build_nearby_weeks_filter(
                new_scans_df, "scan_timestamp", 0, window_days
            )
            scan_week_filter = _build_nearby_weeks_filter(
                new_lines_df, "invoice_date", -window_days, 0
            )
            lines_df = arrival_log.rows(EDI_INVOICES, invoice_week_filter)
            prior_scans_df = arrival_log.rows(
                SCANS, f"{scan_week_filter} AND batch_id < {batch_id}"
            )
            pairs_df = scan_invoice_pairs(
                new_scans_df, lines_df, window_days
            ).unionByName(scan_invoice_pairs(prior_scans_df, new_lines_df, window_days))
            table.append(pairs_df, step)

    writer = feeds.read_together([SCANS, EDI_INVOICES]).writeStream.foreachBatch(
        match_batch
    )
    return feeds.start(writer, table.location)


def scan_invoice_pairs(
    raw_scans_df: DataFrame,
    raw_lines_df: DataFrame,
    window_days: int = BILLING_WINDOW_DAYS,
) -> DataFrame:
    """Join scans on tracking id to EDI lines received up to ``window_days`` after the scan."""
    scans_df = clean_scans(raw_scans_df).selectExpr(
        "tracking_id",
        "package_id",
        "scan_timestamp",
        "scan_date",
        "actual_scale_weight_lbs",
    )
    lines_df = clean_edi_invoices(raw_lines_df).selectExpr(
        "tracking_id",
        "invoice_line_id",
        "invoice_received_at",
        "invoice_date",
        "billed_weight_lbs",
    )
    has_tracking_id = "tracking_id != ''"
    window_end = f"scan_timestamp + make_dt_interval({window_days})"
    in_window = (
        f"invoice_received_at >= scan_timestamp AND invoice_received_at <= {window_end}"
    )
    return project(
        pair_join(
            scans_df.filter(has_tracking_id),
            lines_df.filter(has_tracking_id),
            ["tracking_id"],
            in_window,
        ),
        "tracking_id",
        "package_id",
        "invoice_line_id",
        "scan_timestamp",
        "invoice_received_at",
        billing_lag_days="datediff(invoice_date, scan_date)",
        weight_over_scale_lbs="CAST(billed_weight_lbs - actual_scale_weight_lbs AS DECIMAL(14, 2))",
    )


def _summarize_id_spans(arrivals_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each tracking id's ``is_parcel`` flag and its week range per feed (``spans``)."""
    raw_id_expr = (
        f"coalesce({', '.join(f'{table}.tracking_id' for table in RAW_TABLES)})"
    )
    scan_columns = (
        f"{SCANS}.{column}" for column in COLUMNS[SCANS] if column != "tracking_id"
    )
    flattened_df = project(
        arrivals_df, "feed", "week", *scan_columns, tracking_id=raw_id_expr
    )
    digest_expr = scan_digest(clean_scans(flattened_df, settings))
    cleaned_df = project(
        clean_scans(flattened_df, settings, feed="feed", week="week"),
        "tracking_id",
        "feed",
        "week",
        digest=f"IF(feed = {literal(SCANS)}, {digest_expr}, NULL)",
    )
    week_exprs = (
        f"IF(feed = {literal(table)}, unix_date(week), NULL)" for table in RAW_TABLES
    )
    span_exprs = (
        f"struct(min({week}) AS earliest, max({week}) AS latest)" for week in week_exprs
    )
    return summarize(
        cleaned_df,
        ["tracking_id"],
        is_parcel="min(digest) = max(digest)",
        has_undated="bool_or(week IS NULL)",
        spans=f"array({', '.join(span_exprs)})",
    )


def _build_week_filters(id_spans_df: DataFrame) -> dict[str, str]:
    """Build a partition filter per raw table for the weeks that the ids' rows span.

    The collected result is bounded by the number of calendar weeks, not by data volume.
    """
    spans_df = id_spans_df.selectExpr(
        "has_undated", "posexplode(spans) AS (feed, span)"
    )
    widest_spans = summarize(
        spans_df.selectExpr("has_undated", "feed", "span.*"),
        ["feed", "earliest"],
        latest="max(latest)",
        has_undated="bool_or(has_undated)",
    ).collect()
    null_week_clause = (
        " OR week IS NULL" if any(span.has_undated for span in widest_spans) else ""
    )
    weeks = {table: set() for table in RAW_TABLES}
    for span in widest_spans:
        if span.earliest is not None:
            weeks[RAW_TABLES[span.feed]].update(
                range(span.earliest, span.latest + 1, 7)
            )
    return {
        table: one_of("unix_date(week)", sorted(weeks[table])) + null_week_clause
        for table in weeks
    }


def _build_nearby_weeks_filter(
    batch_df: DataFrame, date_column: str, start_offset: int, end_offset: int
) -> str:
    """Build a partition filter for the weeks within the given day offsets of the batch's dates.

    The collected result is bounded by the number of calendar weeks, not by data volume.
    """
    days_df = project(batch_df, day=f"DATE({date_column})").dropna().distinct()
    first_week, last_week = (
        week_start(f"date_add(day, {offset})") for offset in (start_offset, end_offset)
    )
    weeks_df = project(
        days_df,
        week=f"explode(sequence(unix_date({first_week}), unix_date({last_week}), 7))",
    )
    return one_of(
        "unix_date(week)", (week for (week,) in weeks_df.distinct().collect())
    )
