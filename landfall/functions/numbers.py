"""Column expressions that turn CSV field text into numbers.

Integers accept an optional sign and decimal digits of any script (Unicode
category Nd, each read by its value), within the 32-bit range. Amounts accept an
optional sign, digits with at most one '.', and an optional exponent; the exact
value is rounded half away from zero to two places and must stay below 10^16.
Both are built from ``translate``, ``rlike`` and ``try_cast``, so no Python runs
per row and a bad value gives null instead of an error.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from landfall.records import AMOUNT_TYPE


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, built from the
    Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


ND_DIGITS, ND_ASCII = _decimal_digit_table()

_INT_PATTERN = r"\A[+-]?[0-9]+\z"
_AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_PLAIN_AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_MANTISSA_PATTERN = r"\A[+-]?([0-9]*)(?:\.([0-9]*))?"
_EXPONENT_PATTERN = r"[eE]([+-]?[0-9]+)\z"
# Exponents are cut to this size: far beyond any finite amount, yet safe to add to.
_HUGE_EXPONENT = 10**15


def ascii_digits(text: Column) -> Column:
    """Replace decimal digits of other scripts by their ASCII digit.

    Pure ASCII text (as many bytes as characters) skips the translation.
    """
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.translate(text, ND_DIGITS, ND_ASCII)
    )


def parse_ascii_int32(t: Column) -> Column:
    """``parse_int32`` of text whose digits are already ASCII."""
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_int32(text: Column) -> Column:
    """Integer value of a field, or null when it is not a 32-bit integer."""
    return parse_ascii_int32(ascii_digits(text))


def _amount_parts(t: Column) -> tuple[Column, Column, Column]:
    """Integer digits, fraction digits and exponent of a valid amount text."""
    int_part = F.regexp_extract(t, _MANTISSA_PATTERN, 1)
    frac_part = F.regexp_extract(t, _MANTISSA_PATTERN, 2)
    exp_text = F.regexp_extract(t, _EXPONENT_PATTERN, 1)
    exponent = (
        F.when(exp_text == "", F.lit(0).cast("long"))
        .otherwise(
            F.coalesce(
                F.greatest(F.least(exp_text.try_cast("long"), F.lit(_HUGE_EXPONENT)), F.lit(-_HUGE_EXPONENT)),
                F.when(exp_text.startswith("-"), F.lit(-_HUGE_EXPONENT)).otherwise(
                    F.lit(_HUGE_EXPONENT)
                ),
            )
        )
    )
    return int_part, frac_part, exponent


def parse_amount(text: Column) -> Column:
    """Amount as DECIMAL(18,2), or null when the text is not an accepted decimal."""
    return parse_ascii_amount(ascii_digits(text))


def parse_ascii_amount(t: Column, data_type: DecimalType | None = None) -> Column:
    """``parse_amount`` of text whose digits are already ASCII, for any decimal type.

    Without an exponent the cast is direct. With one, the order of magnitude is
    worked out from the text first, so that values far outside the range are
    rejected, and values far below the last place become zero, without asking the JVM to
    rescale by an enormous power of ten.
    """
    precision, scale = (data_type.precision, data_type.scale) if data_type else (18, 2)
    kind = data_type or AMOUNT_TYPE
    valid = t.rlike(_AMOUNT_PATTERN)
    int_part, frac_part, exponent = _amount_parts(t)
    digits = F.concat(int_part, frac_part)
    significant = F.length(F.ltrim(digits, F.lit("0")))
    leading_zeros = F.length(digits) - significant
    # |value| lies in [10^(magnitude-1), 10^magnitude).
    magnitude = F.length(int_part).cast("long") - leading_zeros + exponent
    zero = F.lit(0).cast(kind)
    return F.when(t.rlike(_PLAIN_AMOUNT_PATTERN), t.try_cast(kind)).when(
        valid,
        F.when(significant == 0, zero)
        .when(magnitude > precision - scale, F.lit(None).cast(kind))
        .when(magnitude < -scale, zero)
        .otherwise(t.try_cast(kind)),
    )


def amount_loses_precision(text: Column) -> Column:
    """True when a valid amount text has a non-zero digit below the hundredths.

    The digit at index i of integer-plus-fraction digits has place value
    10^(len(integer digits) - 1 - i + exponent); digits from index
    len(integer digits) + exponent + 2 on are lost by rounding to two places.
    """
    t = ascii_digits(text)
    int_part, frac_part, exponent = _amount_parts(t)
    digits = F.concat(int_part, frac_part)
    kept = F.length(int_part).cast("long") + exponent + 2
    start = F.greatest(kept, F.lit(0)) + 1
    start_int = F.least(start, F.length(digits).cast("long") + 1).cast("int")
    tail = F.substring(digits, start_int, F.lit(2147483647))
    return tail.rlike("[1-9]")
