"""Column expressions over addresses, hashes and call data (all JVM-side)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import LIMB_BASE, limbs_to_text

# The zero address: twenty zero bytes. It marks mints, burns and native currency.
ZERO_ADDRESS = bytes(20)


def zero_address() -> Column:
    return F.lit(bytearray(ZERO_ADDRESS))


def is_zero_address(col: Column) -> Column:
    return col == zero_address()


def hex_lower(col: Column) -> Column:
    """Lower-case hex text of a binary column, without a prefix."""
    return F.lower(F.hex(col))


def from_hex(text: str) -> Column:
    """Binary literal from hex text, accepting an optional 0x prefix."""
    clean = text[2:] if text.lower().startswith("0x") else text
    return F.unhex(F.lit(clean))


def selector(data: Column) -> Column:
    """First four bytes of call data (shorter data gives what it has)."""
    return F.substring(data, 1, 4)


def word(data: Column, index: int, offset: int = 4) -> Column:
    """The ``index``-th (1-based) 32-byte word after ``offset`` bytes of call data."""
    return F.substring(data, offset + 32 * (index - 1) + 1, 32)


def word_address(w: Column) -> Column:
    """An address packed in a 32-byte word: its last 20 bytes."""
    return F.substring(w, 13, 20)


_TWO_64 = "18446744073709551616"


def word_to_amount(w: Column) -> Column:
    """Unsigned 32-byte big-endian word as ``decimal(38,0)``; NULL when it does not fit.

    A value below 10^38 has its upper 128 bits clear, so only the low two
    64-bit limbs are combined, with overflow-checked decimal arithmetic.
    """
    hi_zero = F.substring(w, 1, 16) == F.lit(bytearray(16))
    mid = F.conv(F.hex(F.substring(w, 17, 8)), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.hex(F.substring(w, 25, 8)), 16, 10).cast("decimal(20,0)")
    combined = F.try_add(F.try_multiply(mid, F.lit(_TWO_64).cast("decimal(20,0)")), low)
    return F.when((F.length(w) == 32) & hi_zero, combined.cast("decimal(38,0)"))


def word_to_text(w: Column) -> Column:
    """Unsigned 32-byte big-endian word as decimal text without leading zeros, exact up to 2^256 - 1.

    Each 4-byte part of the word times its power of two is written in limbs of
    twelve decimal digits; the limbs are summed and then carried once.
    """
    base = LIMB_BASE
    parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.hex(w.substr(4 * i + 1, F.lit(4))), 16, 10).cast("decimal(10,0)"))
    worth = lambda i, k: F.lit(2 ** (32 * (7 - i)) // base ** k % base).cast("decimal(12,0)")
    # The outer array of one gives the parts a name, so that they are cut only once.
    limbs = F.transform(F.array(parts), lambda p: F.array(
        *[reduce(Column.__add__, [p[i] * worth(i, k) for i in range(8)]).cast("decimal(38,0)") for k in range(7)]))[0]
    return limbs_to_text(limbs)
