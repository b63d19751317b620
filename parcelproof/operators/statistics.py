"""Exact order statistics and outlier trimming per group.

Both first aggregate each group into a histogram of distinct values. The data per task then depends
on the range of the values rather than on the group's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, stack, summarize
from parcelproof.sources.folders import materialize

_TRIM_PASSES_PER_JOB = 4


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    **aggregates: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value`` per group.

    Each percentile is the smallest value with at least that percentage of rows at or below it.
    ``value`` must not be null. Any extra ``aggregates`` must be additive, such as counts and sums.
    """
    histogram = summarize(rows, [*keys, value], _rows="count(*)", **aggregates)
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative = derive(
        histogram,
        _reached=f"sum(_rows) OVER ({partition_by} ORDER BY {value})",
        _all=f"sum(_rows) OVER ({partition_by})",
    )
    return summarize(
        cumulative,
        keys,
        **{name: f"sum({name})" for name in aggregates},
        **{
            name: f"min(IF(100 * _reached >= {percent} * _all, {value}, NULL))"
            for name, percent in percentiles.items()
        },
    )


def trim_outliers(
    rows: DataFrame, keys: Sequence[str], value: str, max_stddevs: int
) -> DataFrame:
    """Apply iterative sigma clipping to each group's integer values until no outliers remain.

    Returns each group's distinct values with their ``frequency`` and ``dropped_in``, the pass that
    removed them (null if retained). An outlier is strictly more than ``max_stddevs`` population
    standard deviations from the mean of the retained values. Groups exit the loop as they converge.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    histogram = summarize(rows, [*keys, value], frequency="count(*)")
    active = derive(histogram, dropped_in="CAST(NULL AS INT)")
    converged = []
    for last_pass in count(_TRIM_PASSES_PER_JOB, _TRIM_PASSES_PER_JOB):
        for pass_number in range(last_pass - _TRIM_PASSES_PER_JOB + 1, last_pass + 1):
            active = _trim_once(active, window, value, max_stddevs, pass_number)
        trimmed = materialize(
            derive(active, _moving=f"max(dropped_in) {window} <=> {last_pass}")
        )
        converged.append(trimmed.filter("NOT _moving").drop("_moving"))
        active = trimmed.filter("_moving").drop("_moving")
        if active.isEmpty():
            return stack(converged)


def _trim_once(
    histogram: DataFrame, window: str, value: str, max_stddevs: int, pass_number: int
) -> DataFrame:
    """Run one sigma-clipping pass using exact integer arithmetic.

    Intermediate results stay within 38 digits for 10^12 rows of 12-digit values. Given n values
    with sum c*n + r, and q the sum of their squared distances from c, a value at offset d from c is
    more than k standard deviations from the mean if k^2*q + 2*d*r - d^2*n < (k^2 + 1)*r^2 / n.
    """
    retained_count = "CAST(IF(dropped_in IS NULL, frequency, 0) AS DECIMAL(38, 0))"
    sums = derive(
        histogram,
        _n=f"sum({retained_count}) {window}",
        _sum=f"sum({retained_count} * {value}) {window}",
        _squares=f"sum({retained_count} * {value} * {value}) {window}",
    )
    c, r = "(_sum div _n)", "(_sum % _n)"
    d = f"({value} - {c})"
    q = f"(_squares - {c} * (_sum + {r}))"
    k2 = max_stddevs**2
    is_outlier = f"{k2} * {q} + 2 * {r} * {d} - _n * {d} * {d} < ({k2 + 1} * {r} * {r} + _n - 1) div _n"
    other_cols = [column for column in histogram.columns if column != "dropped_in"]
    return project(
        sums,
        *other_cols,
        dropped_in=f"coalesce(dropped_in, IF({is_outlier}, {pass_number}, NULL))",
    )
