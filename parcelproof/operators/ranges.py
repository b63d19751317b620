"""Range joins against lookup tables whose date or weight ranges may overlap.

Overlaps are resolved on the lookup side by splitting its ranges into disjoint intervals, each with
one best match. Every input row then joins to at most one interval, so the large side needs no
shuffle, window or state, and can be a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, summarize
from parcelproof.operators.joins import dimension_join
from parcelproof.operators.skew import estimate_size_bytes

# Dates or weights are hashed into this many bins, which extend the join key so that a row is
# compared with only a few of its key's intervals. An interval is replicated at most once per bin.
_NUM_BINS = 128


class Range(NamedTuple):
    """A date or integer value from the input row, and the lookup table's inclusive bounds."""

    value: str
    low: str
    high: str


def range_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    ranges: Sequence[Range],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` from the lookup rows that match each row's keys and cover its values.

    The columns are expressions over ``matches``, the array of all matching lookup rows, and
    ``best``, the match with the highest lower bounds in the order of ``ranges``. Nulls never match.
    """
    dtypes = dict(lookup.dtypes)

    def to_bigint(expression: str, range_spec: Range) -> str:
        numeric = (
            f"unix_date({expression})"
            if dtypes[range_spec.low] == "date"
            else expression
        )
        return f"CAST({numeric} AS BIGINT)"

    # Convert each range to a half-open integer interval [_from<n>, _to<n>).
    bounds = [(f"_from{n}", f"_to{n}") for n in range(len(ranges))]
    starts = {
        start: to_bigint(spec.low, spec) for (start, _), spec in zip(bounds, ranges)
    }
    ends = {
        end: f"{to_bigint(spec.high, spec)} + 1"
        for (_, end), spec in zip(bounds, ranges)
    }
    values = [to_bigint(spec.value, spec) for spec in ranges]

    intervals = _split_overlapping_ranges(
        derive(lookup, **starts, **ends), keys, bounds
    )
    resolved = project(
        intervals, *keys, *starts, *ends, best="matches[0]", **columns
    ).drop("best")
    start, end = bounds[-1]
    offsets = f"explode(sequence(0L, least({end} - {start}, {_NUM_BINS}) - 1))"
    binned = derive(
        derive(resolved, _offset=offsets), _slot=f"pmod({start} + _offset, {_NUM_BINS})"
    )
    predicates = (
        f"{lo} <= {value} AND {value} < {hi}" for (lo, hi), value in zip(bounds, values)
    )
    joined = dimension_join(
        derive(df, _slot=f"pmod({values[-1]}, {_NUM_BINS})"),
        binned,
        [*keys, "_slot"],
        where=" AND ".join(predicates),
        stored_bytes=estimate_size_bytes(lookup) * _NUM_BINS,
    )
    return joined.drop(*starts, *ends, "_offset", "_slot")


def _split_overlapping_ranges(
    lookup: DataFrame, keys: Sequence[str], bounds: Sequence[tuple[str, str]]
) -> DataFrame:
    """Split each key's ranges into disjoint intervals and collect the rows covering each one."""
    starts = [start for start, _ in bounds]
    fields = starts + [
        column for column in lookup.columns if column not in (*keys, *starts)
    ]
    valid_ranges = lookup.filter(
        " AND ".join(f"{start} < {end}" for start, end in bounds)
    )
    sorted_matches = f"sort_array(collect_list(struct({', '.join(fields)})), false)"
    intervals = summarize(valid_ranges, keys, matches=sorted_matches)

    output_cols = list(keys)
    for start, end in bounds:
        endpoints = f"sort_array(array_union(matches.{start}, matches.{end}))"
        adjacent_pairs = (
            f"inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS ({start}, {end})"
        )
        intervals = derive(intervals, cuts=endpoints).selectExpr("*", adjacent_pairs)
        output_cols += [start, end]
        covering_rows = (
            f"filter(matches, m -> m.{start} <= {start} AND {start} < m.{end})"
        )
        intervals = project(intervals, *output_cols, matches=covering_rows).filter(
            "size(matches) > 0"
        )
    return intervals
