"""Column expressions shared by all jobs.

Expressions are Spark SQL strings, so each is sent to the JVM in a single Py4J call. A ``Column``
tree takes several calls per node, which adds seconds of overhead across the audit's columns.
"""

from parcelproof.functions.amounts import (
    from_cents,
    money,
    sum_money,
    to_cents,
    zero_sum,
)
from parcelproof.functions.clock import month_start, seconds_between, week_start
from parcelproof.functions.columns import (
    case,
    derive,
    flag,
    keep,
    literal,
    nulls_last,
    one_of,
    project,
    stack,
    summarize,
)
from parcelproof.functions.text import (
    LIST_SEPARATOR,
    fill_template,
    join_list,
    normalize_code,
    normalize_tracking_id,
    split_list,
)

__all__ = [
    "LIST_SEPARATOR",
    "case",
    "derive",
    "fill_template",
    "flag",
    "from_cents",
    "join_list",
    "keep",
    "literal",
    "money",
    "month_start",
    "normalize_code",
    "normalize_tracking_id",
    "nulls_last",
    "one_of",
    "project",
    "seconds_between",
    "split_list",
    "stack",
    "sum_money",
    "summarize",
    "to_cents",
    "week_start",
    "zero_sum",
]
