"""Row numbering and top-N selection within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from parcelproof.functions import derive, project, summarize
from parcelproof.operators.joins import key_join
from parcelproof.operators.skew import find_hot_keys, with_row_id
from parcelproof.sources.folders import materialize


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by the ``order`` expression.

    Non-skewed groups use a regular window. Skewed groups, or the whole table if there are no keys,
    are range-partitioned and numbered in parallel.
    """
    if not keys:
        return _add_row_number_distributed(df, keys, order, name)
    row_number_col = {name: f"CAST({_row_number(keys, order)} AS BIGINT)"}
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return derive(df, **row_number_col)
    non_skewed = derive(df.filter(f"NOT {hot_keys.condition}"), **row_number_col)
    return non_skewed.unionByName(
        _add_row_number_distributed(df.filter(hot_keys.condition), keys, order, name)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    count: int,
    name: str,
    **aggregates: str,
) -> DataFrame:
    """Return each group's first ``count`` rows, with rank ``name`` and whole-group aggregates.

    Spark applies the rank limit in every task before the shuffle, so a large group shuffles only
    ``count`` rows per task. Aggregates are computed separately because a window over the whole
    group would prevent that pushdown. Above Spark's pushdown threshold, this falls back to
    ``add_row_number``.
    """
    df = materialize(df)
    pushdown_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= pushdown_limit:
        ranked = derive(df, _rank=_row_number(keys, order))
    else:
        ranked = add_row_number(df, keys, order, "_rank")
    top_n = project(
        ranked.filter(f"_rank <= {count}"), *df.columns, **{name: "CAST(_rank AS INT)"}
    )
    return key_join(
        top_n, summarize(df, keys, **aggregates), keys, "inner", nulls_match=True
    )


def _row_number(keys: Sequence[str], order: str) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"


def _add_row_number_distributed(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Range-partition and sort the rows, then add a per-partition offset to each row's position."""
    sort_cols = [*keys, expr(order), "_serial"]
    ordered = (
        with_row_id(df).repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    # Range boundaries vary between executions, so materialize the result before reading it twice.
    position_cols = {
        "_slice": "spark_partition_id()",
        "_place": "monotonically_increasing_id()",
    }
    partitioned = materialize(project(ordered, *df.columns, **position_cols))

    offset_keys = [*keys, "_slice"]
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = project(
        summarize(partitioned, offset_keys, _size="count(*)", _last="max(_place)"),
        *offset_keys,
        _shift=f"sum(_size) OVER ({partition_by} ORDER BY _slice) - _last",
    )
    # Safe to broadcast: the offset count is at most partitions plus hot keys, for any input size.
    joined = key_join(partitioned, broadcast(offsets), offset_keys, nulls_match=True)
    return project(joined, *df.columns, **{name: "_place + _shift"})
