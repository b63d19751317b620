"""SQL expressions for dollar amounts. Arithmetic is exact, and casts round half away from zero."""


def money(amount: str) -> str:
    """Round an amount to cents as ``DECIMAL(18, 2)``, the type of all derived dollar columns."""
    return f"CAST({amount} AS DECIMAL(18, 2))"


def zero_sum(*amounts: str) -> str:
    """Sum amounts within a row, treating nulls as zero."""
    return money(" + ".join(f"coalesce({amount}, 0)" for amount in amounts))


def sum_money(amount: str, where: str | None = None) -> str:
    """Sum an amount over a group, optionally filtered by ``where``, defaulting to zero."""
    amount_expr = f"IF({where}, {amount}, NULL)" if where else amount
    return money(f"coalesce(sum({amount_expr}), 0)")


def to_cents(amount: str) -> str:
    """Convert dollars to integer cents, which Spark sums much faster than wide decimals."""
    return f"CAST(({amount}) * 100 AS BIGINT)"


def from_cents(cents: str) -> str:
    return money(f"({cents}) * 0.01")
