"""Column expressions over ABI-encoded 32-byte words, given as 64 hex digits.

Unsigned and signed integers are turned into decimal text on the JVM.  A
value with at most 31 significant hex digits (124 bits, below 10^38) takes
two 64-bit halves converted with ``conv`` and combined in ``decimal(38,0)``.
Wider values, such as full 256-bit words or negative numbers far from zero,
go through :func:`wide_integer_text`, which works in base-10^18 limbs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_HEX = 64
JVM_MAX_HEX = 31
TWO_POW_64 = "18446744073709551616"


def strip_0x(c: Column) -> Column:
    return F.when(c.startswith("0x") | c.startswith("0X"), c.substr(F.lit(3), F.length(c))).otherwise(c)


def significant(word: Column) -> Column:
    """The word without leading zeros ('' for zero)."""
    return F.regexp_replace(word, "^0+", "")


def _small_decimal(sig: Column) -> Column:
    h = F.lpad(sig, 32, "0")
    hi = F.conv(h.substr(1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(h.substr(17, 16), 16, 10).cast("decimal(38,0)")
    return (hi * F.lit(TWO_POW_64).cast("decimal(20,0)") + lo).cast("decimal(38,0)")


def uint_fits(word: Column) -> Column:
    return F.length(significant(word)) <= JVM_MAX_HEX


def uint_text(word: Column) -> Column:
    """Unsigned decimal text of a word; NULL when it is too wide for the JVM path."""
    sig = significant(word)
    return F.when(sig == "", F.lit("0")).when(F.length(sig) <= JVM_MAX_HEX, _small_decimal(sig).cast("string"))


def _complement(word: Column) -> Column:
    return F.translate(word, "0123456789abcdef", "fedcba9876543210")


def is_negative(word: Column) -> Column:
    return word.substr(1, 1) >= F.lit("8")


def int_fits(word: Column) -> Column:
    return F.when(is_negative(word), uint_fits(_complement(word))).otherwise(uint_fits(word))


def int_text(word: Column) -> Column:
    """Signed decimal text of a two's-complement word; NULL when too wide for the JVM path."""
    comp = significant(_complement(word))
    magnitude = F.when(comp == "", F.lit(1).cast("decimal(38,0)")).otherwise(_small_decimal(comp) + F.lit(1))
    negative = F.when(F.length(comp) <= JVM_MAX_HEX, F.concat(F.lit("-"), magnitude.cast("decimal(38,0)").cast("string")))
    return F.when(is_negative(word), negative).otherwise(uint_text(word))


def small_uint(word: Column) -> Column:
    """A word's value as ``decimal(20,0)`` when it fits in 64 bits, else NULL (used for offsets)."""
    return F.when(word.substr(1, 48).rlike("^0*$") & (F.length(word) == WORD_HEX), F.conv(word.substr(49, 16), 16, 10).cast("decimal(20,0)"))


def address_text(word: Column) -> Column:
    return F.concat(F.lit("0x"), word.substr(25, 40))


def utf8_text(hex_digits: Column) -> Column:
    """UTF-8 text of hex-encoded bytes; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(F.unhex(hex_digits).cast("string"))


BASE_1E18 = str(10**18)


DEC = "decimal(38,0)"


def _times_2_64_plus(digits: Column, limb: Column) -> Column:
    """digits * 2^64 + limb for five base-10^18 digits (least significant first).

    Each product stays below 10^38, so ``decimal(38,0)`` is exact; the carry
    is a lambda variable, so the expression does not grow with the digits.
    """
    two64 = F.lit(TWO_POW_64).cast(DEC)
    base = F.lit(BASE_1E18).cast(DEC)
    start = F.struct(F.array().cast(f"array<{DEC}>").alias("out"), limb.cast(DEC).alias("carry"))

    def step(state: Column, d: Column) -> Column:
        t = (d * two64 + state["carry"]).cast(DEC)
        digit = F.pmod(t, base).cast(DEC)
        return F.struct(
            F.array_append(state["out"], digit).alias("out"), ((t - digit) / base).cast(DEC).alias("carry")
        )

    return F.aggregate(digits, start, step, lambda state: state["out"])


def wide_integer_text(word: Column, signed: Column) -> Column:
    """Decimal text of any 256-bit word, unsigned or two's-complement signed.

    Horner's rule over the word's four 64-bit limbs; a negative signed word is
    converted as its complement plus one.  One expression, evaluated only
    where it is selected.
    """
    dec = "decimal(38,0)"
    negative = F.coalesce(signed & is_negative(word), F.lit(False))
    w = F.when(negative, _complement(word)).otherwise(word)
    limbs = [F.conv(w.substr(16 * k + 1, 16), 16, 10).cast(dec) for k in range(4)]
    limbs[3] = F.when(negative, limbs[3] + F.lit(1)).otherwise(limbs[3]).cast(dec)
    zero = F.lit(0).cast(DEC)
    total = F.aggregate(F.array(*limbs), F.array(*([zero] * 5)), _times_2_64_plus)
    digits = F.concat(*[F.lpad(F.element_at(total, i + 1).cast("string"), 18, "0") for i in reversed(range(5))])
    text = F.regexp_replace(digits, "^0+(?=.)", "")
    return F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)


def with_wide_integers(rows: DataFrame, word: str, signed: Column, wide: Column, out: str) -> DataFrame:
    """Set ``out`` to :func:`wide_integer_text` of ``word`` on rows where ``wide`` holds."""
    return rows.withColumn(out, F.when(wide, wide_integer_text(F.col(word), signed)).otherwise(F.col(out)))
