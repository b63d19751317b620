"""SQL expressions for ID and code normalization, delimited lists and string templates."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import Formatter

from parcelproof.functions.columns import literal

LIST_SEPARATOR = " | "


def normalize_tracking_id(expression: str) -> str:
    """Uppercase a tracking ID and remove spaces to form the join key for scans, invoices and fees.

    The result is non-nullable, so joins do not evaluate it again for an inferred null filter.
    """
    return f"coalesce(upper(replace({expression}, ' ')), '')"


def normalize_code(expression: str) -> str:
    """Trim and uppercase a code or invoice number."""
    return f"upper(trim({expression}))"


def join_list(items: Iterable[str]) -> str:
    """Join non-null values and array elements into a delimited string, empty if there are none."""
    return f"concat_ws({literal(LIST_SEPARATOR)}, {', '.join(items)})"


def split_list(expression: str) -> str:
    """Split a delimited string into an array. Null or empty input gives an empty array."""
    return f"IF({expression} != '', split({expression}, {literal(re.escape(LIST_SEPARATOR))}), array())"


def fill_template(template: str) -> str:
    """Interpolate each ``{expression}`` in a template. The result is null if any value is null."""
    parts = []
    for literal_text, expression, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if expression:
            parts.append(f"CAST({expression} AS STRING)")
    return f"concat({', '.join(parts)})"
