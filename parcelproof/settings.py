"""Settings for an audit run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from decimal import Decimal, InvalidOperation


@dataclass(frozen=True)
class Settings:
    """Audit tolerances and the default carrier code.

    A gate flags only variances strictly greater than its tolerance. Numeric settings are converted
    to ``Decimal`` so that comparisons are exact to the cent. ``audit_carrier_code`` is the default
    for a missing carrier and identifies the sender of the electronic feed; it is not a filter.
    """

    weight_variance_tolerance_lbs: Decimal = Decimal("1.00")
    base_rate_variance_tolerance_usd: Decimal = Decimal("0.05")
    fuel_variance_tolerance_usd: Decimal = Decimal("0.25")
    sla_grace_minutes: Decimal = Decimal("15")
    audit_carrier_code: str = "UPS"

    def __post_init__(self) -> None:
        for setting in fields(self):
            parse = (
                _parse_tolerance
                if isinstance(setting.default, Decimal)
                else _normalize_code
            )
            object.__setattr__(
                self, setting.name, parse(setting.name, getattr(self, setting.name))
            )

    @classmethod
    def from_overrides(cls, overrides: Mapping[str, object]) -> Settings:
        """Apply overrides to the defaults, raising ``ValueError`` for unknown setting names."""
        known = [setting.name for setting in fields(cls)]
        unknown = sorted(set(overrides) - set(known))
        if unknown:
            raise ValueError(
                f"unknown setting {', '.join(unknown)}; known are {', '.join(known)}"
            )
        return cls(**overrides)


def _parse_tolerance(name: str, value: object) -> Decimal:
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        raise ValueError(f"{name} must be a number, not {value!r}") from None
    if not number.is_finite() or number < 0:
        raise ValueError(f"{name} must be zero or more, not {value!r}")
    return number


def _normalize_code(name: str, value: object) -> str:
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} must be a carrier code, not {value!r}")
    return value.strip().upper()


DEFAULTS = Settings()
