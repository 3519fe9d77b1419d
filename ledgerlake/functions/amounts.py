"""Column expressions for raw integer amounts and their scaled values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,0)"
# Largest value a decimal(38,0) holds.
MAX_AMOUNT = 10 ** 38 - 1


def scaled(raw: Column, decimals: Column | int) -> Column:
    """``raw / 10^decimals`` as a double; NULL when decimals is NULL."""
    dec = F.lit(decimals) if isinstance(decimals, int) else decimals
    return raw.cast("double") / F.pow(F.lit(10.0), dec.cast("double"))


def exact_diff(a: Column, b: Column) -> Column:
    return F.try_subtract(a, b).cast(AMOUNT_TYPE)


def exact_product(a: Column, b: Column) -> Column:
    return F.try_multiply(a.cast(AMOUNT_TYPE), b.cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def negate(col: Column) -> Column:
    """``-col`` for decimal(38,0), exact at 38 digits.

    Spark's unary minus and ``abs`` on decimals round to 34 significant
    digits (and then overflow near 10^38); binary subtraction is exact.
    """
    return F.try_subtract(F.lit(0).cast(AMOUNT_TYPE), col).cast(AMOUNT_TYPE)


def exact_abs(col: Column) -> Column:
    """``abs(col)`` for decimal(38,0), exact at 38 digits (see ``negate``)."""
    return F.when(col < 0, negate(col)).otherwise(col.cast(AMOUNT_TYPE))


# Base of the limbs used for exact sums past 38 digits.
LIMB_BASE = 10 ** 12


def signed_limbs(value: Column, negative: Column | None = None) -> list[Column]:
    """``value`` (non-negative decimal(38,0)) as three signed base-10^12 limbs.

    The limbs are slices of the zero-padded 38-digit text (14, 12 and 12
    digits) read as longs: about three times cheaper than decimal division.
    Summing limbs separately never overflows for fewer than 10^24 rows, so
    totals of any size stay exact; ``limbs_to_amount`` rebuilds them.
    """
    text = F.lpad(value.cast(AMOUNT_TYPE).cast("string"), 38, "0")
    limbs = [F.substring(text, start, width).cast("bigint").cast(AMOUNT_TYPE)
             for start, width in ((1, 14), (15, 12), (27, 12))]
    if negative is None:
        return limbs
    return [F.when(negative, -x).otherwise(x) for x in limbs]


def limbs_to_amount(high: Column, mid: Column, low: Column) -> Column:
    """Rebuild a total from summed limbs; NULL when it needs more than 38 digits."""
    base = F.lit(LIMB_BASE).cast("decimal(13,0)")
    c = F.pmod(low, base).cast(AMOUNT_TYPE)
    m = (mid + ((low - c) / base).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    b = F.pmod(m, base).cast(AMOUNT_TYPE)
    a = (high + ((m - b) / base).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    rest = (b * F.lit(LIMB_BASE).cast("decimal(13,0)") + c).cast(AMOUNT_TYPE)
    top_unit = F.lit(str(10 ** 24)).cast("decimal(25,0)")
    # For a negative high limb borrow one unit into the rest, so that totals just above -10^38
    # never pass through a product of -10^38 that decimal(38,0) cannot hold.
    negative = a < 0
    a = F.when(negative, a + 1).otherwise(a)
    rest = F.when(negative, rest - top_unit).otherwise(rest).cast(AMOUNT_TYPE)
    return F.try_add(F.try_multiply(a, top_unit), rest).cast(AMOUNT_TYPE)


def limbs_to_text(limbs: Column) -> Column:
    """Decimal text, without leading zeros, of a total held in base-10^12 limbs, lowest first; null if it is negative.

    Limbs may be sums of any sign and size below 10^26. The limbs are walked
    through as an array, which keeps the generated code small.
    """
    def carry(state: Column, limb: Column) -> Column:
        total = state["carry"] + limb
        digits = F.pmod(total, F.lit(LIMB_BASE)).cast("bigint")
        return F.struct(F.call_function("div", total - digits, F.lit(LIMB_BASE)).cast(AMOUNT_TYPE).alias("carry"),
                        F.concat(F.lpad(digits.cast("string"), 12, "0"), state["text"]).alias("text"))

    def finish(state: Column) -> Column:
        return F.when(state["carry"] >= 0, F.regexp_replace(state["text"], "^0+(?=.)", ""))

    start = F.struct(F.lit(0).cast(AMOUNT_TYPE).alias("carry"), F.lit("").alias("text"))
    return F.aggregate(limbs, start, carry, finish)


def exact_sum(col: Column, over=None) -> Column:
    """Exact sum of a signed decimal(38,0) column; NULL only when the total needs more than 38 digits.

    Sums the three base-10^12 limbs separately (they cannot overflow) and
    rebuilds the total, so, unlike ``try_sum``, a sum of mixed signs never
    fails part way when its total fits. ``over`` makes it a window sum.
    """
    v = col.cast(AMOUNT_TYPE)
    limbs = signed_limbs(exact_abs(v), v < 0)
    sums = [F.sum(x) if over is None else F.sum(x).over(over) for x in limbs]
    return F.when(F.count(v).over(over) > 0 if over is not None else F.count(v) > 0,
                  limbs_to_amount(*[x.cast(AMOUNT_TYPE) for x in sums]))
