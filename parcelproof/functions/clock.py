"""Wall-clock arithmetic that is independent of daylight saving time and the session time zone.

``timestampdiff`` and ``date_trunc`` convert ``TIMESTAMP_NTZ`` values using the session time zone,
so the audit avoids both.
"""


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in seconds for ``TIMESTAMP_NTZ`` values, exact to the microsecond."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def week_start(date_expr: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({date_expr}, 'week')"


def month_start(date_expr: str) -> str:
    """Truncate a date or ``TIMESTAMP_NTZ`` value to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"
