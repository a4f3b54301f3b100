"""Numeric expressions that preserve nulls and avoid division by zero."""


def nan_to_null(value: str) -> str:
    """Convert NaN to null. Spark sorts NaN above every number and propagates it through a mean."""
    return f"nanvl({value}, NULL)"


def clip(value: str, low: int, high: int) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"


def minutes(milliseconds: str) -> str:
    """Convert milliseconds to minutes, rounded half-even to two decimal places.

    In hundredths of a minute, ties are exactly representable, so ``rint`` rounds them correctly
    without the per-row decimal arithmetic of ``bround``.
    """
    return f"rint({milliseconds} / 600) / 100"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def unit_bin(value: str, num_bins: int) -> str:
    """Return a value's zero-based index among equal-width bins over 0..1; the last includes 1."""
    return clip(f"int({value} * {num_bins})", 0, num_bins - 1)


def page_number(position: str, page_size: int) -> str:
    """Return the one-based page number for a one-based position."""
    return f"({position} - 1) DIV {page_size} + 1"
