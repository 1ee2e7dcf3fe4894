"""SQL expressions for parsing, validating and rounding doubles."""

import math

NUMERIC_CHARACTERS = "0123456789. +-eE"
EPSILON = 1e-9


def double(value: float) -> str:
    """Format a value as a double literal. Spark SQL would parse a bare `0.05` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def parse_number(text: str) -> str:
    """Parse a number in plain decimal or scientific notation, returning null for anything else.

    A cast alone would also accept `3d`, `0x1p4`, `NaN` and text padded with tabs.
    """
    return f"if(btrim({text}, '{NUMERIC_CHARACTERS}') = '', try_cast({text} AS DOUBLE), NULL)"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def is_finite_positive(value: str) -> str:
    """Check that a value is finite and greater than zero."""
    return f"({value} > 0 AND {value} < double('inf'))"


def round_half_even(value: str, places: int) -> str:
    """Round the exact value of a double to `places` decimals, with ties to even and no negative zero.

    Spark's `round` and `bround` use the decimal string representation, so they round 2.675, which is stored as
    2.67499..., to 2.68. Scaling can only give a wrong result when the scaled value is an exact tie. Such ties are
    broken by the sign of the scaling error, which is computed exactly by splitting the value at single precision.
    """
    scale = double(10**places)
    scaled = f"(({value}) * {scale})"
    high_part = f"double(float({value}))"
    error = f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) * 0.5D, 0D)"
    )
    return f"if(abs({scaled}) < {double(2**53)}, rint({scaled} + {correction}) / {scale} + 0D, {value})"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage of two counts, rounded half-even to one decimal, or 0.0 if the denominator is zero."""
    return f"coalesce(rint(try_divide(1000D * {numerator}, {denominator})) / 10D, 0D)"


def snap_to_zero(value: str) -> str:
    """Replace values within `EPSILON` of zero with zero to remove floating-point noise."""
    return f"if(abs({value}) < {double(EPSILON)}, 0D, {value})"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp `value` to the range [`low`, `high`]."""
    return f"least(greatest({value}, {low}), {high})"
