"""Column expressions for the arithmetic of ratios: missing values, division and logs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as a missing figure: turn it into NULL."""
    return F.nanvl(_col(c), null_double())


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that follows floating-point rules without raising.

    ``x / 0`` is +Inf for x > 0 and -Inf for x < 0; ``0 / 0``, ``Inf / Inf``
    and any NULL operand give NULL; ``x / Inf`` is 0.  A NaN result is shown
    as NULL.
    """
    a, b = _col(numerator), _col(denominator)
    quotient = (
        F.when(b != 0, a / b)
        .when(b.isNotNull() & (a > 0), F.lit(POS_INF))
        .when(b.isNotNull() & (a < 0), F.lit(NEG_INF))
    )
    return nan_to_null(quotient)


def safe_log(c: Column | str) -> Column:
    """Natural log; NULL for NULL, zero or negative input, +Inf for +Inf."""
    x = _col(c)
    return F.when(x > 0, F.log(x))


def is_finite(c: Column | str) -> Column:
    """True when the value is present and neither infinite nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF))


def floor_at_zero(c: Column | str) -> Column:
    """max(x, 0) where a missing x gives 0."""
    return F.greatest(_col(c), F.lit(0.0))
