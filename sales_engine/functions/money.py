"""Money arithmetic.

Amounts are doubles on the wire. Summing doubles gives results that depend on
row order, which changes with partitioning, so sums of amounts are taken exactly
in decimal and turned back into a double once. What a decimal cannot hold (NaN,
very large amounts, digits beyond the sixth decimal) is summed beside it as doubles,
so nothing is left out and a NaN amount makes the sum NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact path: micro-euro resolution, values below 10^12 euros.
_EXACT = T.DecimalType(18, 6)


def numeric(amount: Column) -> Column:
    """The amount when it is a number, null when it is null or NaN."""
    return F.when(~F.isnan(amount), amount)


def exact_parts(amount: Column) -> tuple[Column, Column]:
    """The amount as an exact decimal, and what the decimal leaves out.

    The rest is 0 for amounts of up to six decimals, and the whole amount where the decimal
    cannot hold it.
    """
    exact = amount.try_cast(_EXACT)
    return exact, amount - F.coalesce(exact.cast("double"), F.lit(0.0))


def money_sum(amount: Column) -> Column:
    """Sum of a double column (null when every value is null).

    Aggregate expression: use inside ``agg``. Order-independent for amounts of up to six
    decimals below 10^12.
    """
    exact, rest = exact_parts(amount)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def money_sum_over(amount: Column, window) -> Column:
    """``money_sum`` as a window aggregate over ``window``."""
    exact, rest = exact_parts(amount)
    return F.coalesce(F.sum(exact).over(window).cast("double"), F.lit(0.0)) + F.sum(rest).over(window)


def numeric_sum(amount: Column, empty: float | None = 0.0) -> Column:
    """Sum of the numeric values (nulls and NaN skipped); ``empty`` when there are none."""
    total = money_sum(numeric(amount))
    return total if empty is None else F.coalesce(total, F.lit(float(empty)))


def round_half_even_exact(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even.

    ``round``/``bround`` round the shortest decimal text of a double, so 2.675 (stored
    just below 2.675) would go up. Here the scaled value ``x * 10^digits`` is computed
    exactly as the unevaluated sum ``p + e`` of two doubles (Dekker's product), and the
    decision at a tie uses the sign of the error term ``e``.
    """
    scale = float(10**digits)
    x = x.cast("double")
    p = x * F.lit(scale)
    # Veltkamp split of x into 26-bit halves; the scale has few bits, so its own split is exact.
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    e = lo * F.lit(scale) - (p - hi * F.lit(scale))
    f = F.floor(p).cast("double")
    frac = p - f
    even_f = F.when(F.pmod(f, F.lit(2.0)) == 0, f).otherwise(f + 1)
    at_tie = F.when(e > 0, f + 1).when(e < 0, f).otherwise(even_f)
    rounded = F.when(frac == 0.5, at_tie).when(frac > 0.5, f + 1).otherwise(f)
    # From here on the scaled value has no room for a fraction, but x may still have one. It has
    # few bits, so scaling it alone is exact.
    size = F.abs(x)
    whole = F.floor(size).cast("double")
    large = F.signum(x) * (whole + F.bround((size - whole) * F.lit(scale), 0) / F.lit(scale))
    return (
        F.when(x.isNull(), None)
        .when(F.isnan(x) | (size >= 2.0**52), x)
        .when(size >= F.lit(2.0**52 / scale), large)
        .otherwise(rounded / F.lit(scale))
    )


_BIG_LABEL = 2.0**40
_LONG_LIMIT = 2.0**63


def _big_money_text(amount: Column) -> Column:
    """Exact 2-decimal text of |amount| in [2^40, 2^63). The integer part fits a long,
    and for doubles this large the fraction times 100 is exact, so rounding it half to
    even gives the cents of the exact binary value."""
    size = F.abs(amount)
    whole = F.floor(size)
    cents = F.bround((size - whole) * F.lit(100.0), 0).cast("int")
    carry = F.when(cents == 100, F.lit(1)).otherwise(F.lit(0))
    units = whole.cast("bigint") + carry
    text = F.concat(F.format_number(units, 0), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))
    return F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), text)


def money_label(amount: Column) -> Column:
    """Report label such as ``1,234.50 €``: 2 decimals rounded by the exact binary value,
    ties to even, ',' between thousands, a leading '-' for negatives; null for null or NaN.

    ``format_number`` rounds by the exact binary value for ordinary amounts; from 2^40 up,
    where Java's digit generation can stray from the exact value, the text is built from
    the whole part and the cents instead.
    """
    size = F.abs(amount)
    text = F.when((size >= _BIG_LABEL) & (size < _LONG_LIMIT), _big_money_text(amount)).otherwise(
        F.format_number(amount, 2)
    )
    return F.when(amount.isNull() | F.isnan(amount), None).otherwise(F.concat(text, F.lit(" €")))
