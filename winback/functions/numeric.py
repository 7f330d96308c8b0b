"""Rounding and ratio helpers that match how reports print numbers.

Reports round "to nearest, exact binary ties to even": the decimal digits of
the double's exact binary value decide, so 2.675 (stored as 2.67499999...)
rounds to 2.67.  Spark's ``round``/``bround`` go through a decimal built from
the shortest text form and disagree on such values; ``format_number`` uses
``java.text.DecimalFormat`` (HALF_EVEN on the exact value), so the helpers
below are built on it.  All of them stay JVM-side and inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_text(c, digits: int) -> Column:
    """Text with exactly ``digits`` decimals and no thousands separators.

    ``format_number`` with a pattern (``0.00``) instead of a digit count
    leaves out grouping separators.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c).cast("double"), F.lit(pattern))


def py_round(c, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals on its exact binary value.

    Adding 0.0 turns a negative zero into 0.0.  Nulls stay null.
    """
    return fixed_text(c, digits).cast("double") + F.lit(0.0)


def js_round(c) -> Column:
    """``floor(x + 0.5)`` as a long: round half up, as dashboards do."""
    return F.floor(_col(c).cast("double") + F.lit(0.5))


def safe_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` in double, 0.0 when the divisor is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    ratio = num / den if scale == 1.0 else num / den * F.lit(float(scale))
    return F.when(den.isNotNull() & (den != 0), ratio).otherwise(F.lit(0.0))


def whole_amount(c) -> Column:
    """Whole number with thousands separators, e.g. ``34,566``."""
    return F.format_number(_col(c).cast("double"), 0)


def one_decimal(c) -> Column:
    """A percentage-style number with one decimal place, e.g. ``10.0``."""
    return F.format_string("%.1f", _col(c).cast("double"))
