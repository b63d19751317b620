"""Test reports that have no SQL equivalent against brute-force results and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

import pytest

from parcelproof import Inputs
from parcelproof.queries import QUERIES
from parcelproof.sources.schemas import EDI_INVOICES, PORTAL_INVOICES
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_reference_sql, to_records
from tests.support.shipper import ShipmentDataBuilder


@pytest.fixture(scope="module", params=["messy", "sample"])
def folder(request, messy, data_dir):
    return messy if request.param == "messy" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def lines(folder):
    return to_records(run_reference_sql(folder, "invoice_lines"))


def test_linked_invoice_groups_match_brute_force(spark, folder, lines):
    billed_totals = defaultdict(Decimal)
    first_invoice = {}
    edges = set()
    for line in lines:
        invoice = line["invoice_number"]
        if invoice is not None:
            billed_totals[invoice] += line["billed_total_usd"] or 0
            if line["tracking_id"]:
                edges.add(
                    (first_invoice.setdefault(line["tracking_id"], invoice), invoice)
                )
    expected = [
        (
            invoice,
            min(component),
            len(component),
            sum(billed_totals[node] for node in component),
        )
        for component in brute_force.components(billed_totals, edges)
        for invoice in component
    ]
    actual = QUERIES["linked_invoice_groups"](spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_chain_and_star_invoice_graphs_each_form_one_component(spark, tmp_path):
    builder = ShipmentDataBuilder()
    for i in range(400):
        builder.edi(f"LINK{i}", invoice=f"C{i:03}")
        builder.edi(f"LINK{i}", invoice=f"C{i + 1:03}")
        builder.edi(f"SPOKE{i}", invoice=f"H{i:03}")
        builder.portal(f"SPOKE{i}", invoice="HUB")
    actual = QUERIES["linked_invoice_groups"](spark, builder.write(tmp_path)).collect()
    assert Counter(row[1:3] for row in actual) == {
        ("C000", 401): 401,
        ("H000", 401): 401,
    }
    assert all(row.invoice_number[0] == row.group_id[0] for row in actual)


def test_trimmed_charge_baselines_match_brute_force(spark, folder, lines):
    groups = defaultdict(list)
    for line in lines:
        rate_key = [
            line["carrier_code"],
            line["service_level_billed"],
            line["zone_billed"],
        ]
        weight = line["billed_weight_lbs"]
        rate = line["billed_base_rate_usd"]
        invoice_date = line["invoice_date"]
        if None not in (*rate_key, weight, invoice_date, rate) and rate > 0:
            groups[(*rate_key, ceil(weight), invoice_date.year)].append(int(rate * 100))
    expected = []
    for key, cents in groups.items():
        inliers, iterations = brute_force.reference_trim_outliers(cents)
        mean = (Decimal(sum(inliers)) / len(inliers)).quantize(1, ROUND_HALF_UP)
        amounts = (
            Decimal(amount) / 100 for amount in (mean, min(inliers), max(inliers))
        )
        expected.append((*key, len(cents), len(inliers), iterations, *amounts))
    actual = QUERIES["trimmed_charge_baselines"](spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_recovery_quantile_rank_error_is_within_half_a_percent(spark, folder):
    amounts = defaultdict(list)
    for finding in to_records(run_reference_sql(folder, "fired_codes")):
        for group in (finding["anomaly_code"], "ALL"):
            amounts[group].append(finding["recoverable_usd"])
    actual = QUERIES["approx_recovery_quantiles"](spark, folder).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 3 * len(amounts)
    for group, percentile, group_size, estimate in actual:
        values = sorted(amounts[group])
        assert group_size == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) <= (percentile + 0.5) * group_size
        assert 100 * bisect_right(values, estimate) >= (percentile - 0.5) * group_size


def test_billed_parcel_estimates_are_within_five_percent(spark, folder, lines):
    ids = defaultdict(list)
    for line in lines:
        if line["invoice_date"] and line["tracking_id"]:
            for channel in (line["source_channel"], "ALL"):
                ids[line["invoice_date"].replace(day=1), channel].append(
                    line["tracking_id"]
                )
    actual = QUERIES["approx_billed_parcels"](spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(ids)
    for month, channel, line_count, monthly_estimate, cumulative_estimate in actual:
        cumulative_ids = set().union(
            *(ids[m, c] for m, c in ids if c == channel and m <= month)
        )
        assert line_count == len(ids[month, channel])
        assert monthly_estimate == pytest.approx(
            len(set(ids[month, channel])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )


def test_billed_parcel_estimates_are_independent_of_duplicates_and_partitioning(
    spark, data_dir
):
    inputs = Inputs.from_folder(spark, str(data_dir / "sf0.1"))

    def compute_estimates(transform):
        transformed = inputs.replacing(
            {t: transform(inputs[t]) for t in (EDI_INVOICES, PORTAL_INVOICES)}
        )
        return (
            QUERIES["approx_billed_parcels"](spark, transformed)
            .drop("line_count")
            .toArrow()
        )

    baseline = compute_estimates(lambda df: df.coalesce(1))
    assert_same_rows(compute_estimates(lambda df: df.union(df)), baseline)
    assert_same_rows(compute_estimates(lambda df: df.repartition(13)), baseline)


def assert_heavy_keys(spark, folder, lines):
    columns = ("tracking_id", "invoice_number", "dest_zip")
    counts = Counter(
        (c, line[c]) for line in lines for c in columns if line[c] is not None
    )
    actual = QUERIES["approx_heavy_billing_keys"](spark, folder).collect()
    reported_keys = {row[:2] for row in actual}
    assert len(reported_keys) == len(actual)
    assert reported_keys >= {
        key for key, count in counts.items() if count >= 0.002 * len(lines)
    }
    for column, value, estimate, total in actual:
        assert total == len(lines) and counts[column, value] >= 0.001 * total
        assert abs(estimate - counts[column, value]) <= 0.001 * total


def test_heavy_billing_keys_are_within_error_bounds(spark, folder, lines):
    assert_heavy_keys(spark, folder, lines)


def test_heavy_billing_keys_when_cardinality_exceeds_sketch_capacity(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    keys = run_reference_sql(folder, "invoice_lines").select(
        ["tracking_id", "invoice_number", "dest_zip"]
    )
    assert_heavy_keys(spark, folder, to_records(keys))
