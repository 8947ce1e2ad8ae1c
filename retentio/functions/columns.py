"""Column expressions with the project's exact semantics.

Money and rates are decimals. Ratios are computed as decimal divisions and
rounded once, half away from zero, so results do not depend on binary
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)  # money, customer averages and shares
RATE = T.DecimalType(10, 6)  # BI rates and shares
COUNT = T.DecimalType(20, 0)  # counts taking part in exact divisions

MICROS_PER_DAY = 86_400_000_000

# Heavy-or-bulky thresholds: weight in grams, volume in cubic centimetres.
HEAVY_MIN_WEIGHT_G = 5000
BULKY_MIN_VOLUME_CM3 = 45000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ontime_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """1 when both timestamps exist and delivery is no later than the estimate.

    Compared as timestamps, never NULL: undelivered orders count as late.
    """
    d, e = col(delivered), col(estimated)
    return F.when(d.isNotNull() & e.isNotNull() & (d <= e), F.lit(1)).otherwise(F.lit(0))


def heavy_bulky_rule(
    weight: str | Column,
    length: str | Column,
    height: str | Column,
    width: str | Column,
) -> Column:
    """1 if weight >= 5000 g or length x height x width >= 45000 cm3, else 0.

    A NULL measure fails only its own test, so the flag is never NULL.
    """
    w = col(weight)
    vol = col(length) * col(height) * col(width)
    heavy = F.coalesce(w >= F.lit(HEAVY_MIN_WEIGHT_G), F.lit(False))
    bulky = F.coalesce(vol >= F.lit(BULKY_MIN_VOLUME_CM3), F.lit(False))
    return F.when(heavy | bulky, F.lit(1)).otherwise(F.lit(0))


def ratio_rounded(num: Column, den: Column, scale: int = 6, out=MONEY) -> Column:
    """num / den as an exact decimal division rounded half away from zero.

    NULL when the denominator is 0 or NULL.
    """
    q = F.try_divide(col(num).cast(T.DecimalType(38, 6)), col(den).cast(COUNT))
    return F.round(q, scale).cast(out)


def mean_rounded(total: Column, count: Column, scale: int = 6, out=MONEY) -> Column:
    """Mean from a decimal sum and a row count, rounded once; NULL if no rows."""
    return ratio_rounded(total, count, scale, out)


def delivery_days_exact(start: str | Column, end: str | Column) -> Column:
    """Microseconds from start to end, as a whole-number decimal (NULL if either is)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast(COUNT)


def idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative whole numbers."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def fifths(k: Column, n: Column) -> Column:
    """floor(5k / n) for 0 <= k <= n, in integer comparisons only."""
    five_k = k.cast("long") * 5
    steps = [F.when(five_k >= n * j, F.lit(1)).otherwise(F.lit(0)) for j in range(1, 6)]
    total = steps[0]
    for s in steps[1:]:
        total = total + s
    return total


def clamped_score(k: Column, n: Column) -> Column:
    """5 - min(floor(5k / n), 4): scores 1..5 from a tie-inclusive rank k of n; 5 best."""
    return (F.lit(5) - F.least(fifths(k, n), F.lit(4))).cast("int")


def width_bucket_score(k: Column, n: Column) -> Column:
    """5 - floor(5k / n): as the clamped score but the worst tie group scores 0."""
    return (F.lit(5) - fifths(k, n)).cast("int")


def ntile_of_position(pos: Column, n: Column, tiles: int = 5) -> Column:
    """Tile number (1-based) of the 0-based position ``pos`` among ``n`` rows.

    With q, s = divmod(n, tiles) the first s tiles hold q + 1 rows and the
    rest hold q, as SQL's NTILE does.
    """
    q = idiv(n, F.lit(tiles))
    s = n - q * tiles
    big = s * (q + 1)
    return (
        F.when(pos < big, idiv(pos, q + 1) + 1)
        .otherwise(s + idiv(pos - big, q) + 1)
        .cast("int")
    )


def frequency_band(frequency: str | Column) -> Column:
    """Rule-based frequency score: NULL or 1 -> 1, 2 -> 3, 3-4 -> 4, else 5."""
    f = col(frequency)
    return (
        F.when(f.isNull() | (f == 1), F.lit(1))
        .when(f == 2, F.lit(3))
        .when(f.between(3, 4), F.lit(4))
        .otherwise(F.lit(5))
        .cast("int")
    )


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def finite_or_zero(c: Column) -> Column:
    """Cast to double with NULL, NaN and +/- infinity replaced by 0."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (d == float("inf")) | (d == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)
