"""Column expressions for quantities that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent and optional white space
# around it, such as 12, " -3.50 ", .5 or 1e3. Thousands separators, spreadsheet errors and
# NaN/Infinity words do not match.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space (tabs and carriage returns included)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def number_or_infinity(text: Column) -> Column:
    """As :func:`parse_number`, but numbers too large for a double are infinite."""
    return F.regexp_extract(text, NUMBER_TEXT, 1).try_cast("double")


def parse_number(text: Column) -> Column:
    """The finite number a text holds after trimming white space, else null.

    One regular-expression match per row extracts the number; text that does not match gives
    an empty string, which ``try_cast`` turns into null; numbers too large for a double become null too.
    Never fails, so one bad cell cannot stop a job running with ANSI mode on.
    """
    return F.nullif(F.nullif(number_or_infinity(text), F.lit(float("inf"))), F.lit(float("-inf")))


def cap_above(value: Column, cap: float) -> Column:
    """The value with everything above ``cap`` replaced by ``cap``; null stays null.

    ``least`` would turn a null into the cap, so this uses ``when``.
    """
    return F.when(value > F.lit(float(cap)), F.lit(float(cap))).otherwise(value)


def round_half_up_units(value: Column, digits: int) -> Column:
    """``value`` rounded to ``digits`` decimals, in whole units of ``10**-digits``.

    Halves go up (-2.5 gives -2), as ``floor(x * 10^d + 0.5)`` does. Working in whole units
    keeps later sums exact. The units are doubles, so no value is too large for them.
    """
    raised = value * F.lit(10.0**digits) + F.lit(0.5)
    return F.when(F.abs(raised) < 2.0**52, F.floor(raised).cast("double")).otherwise(raised)


def double_text(value: Column) -> Column:
    """A double as plain decimal text in shortest round-trip form, such as 2620.0 or 0.05.

    Spark's text form of a double already has the shortest digits but switches to scientific
    notation outside 0.001 to 10 million (1.0E7). There the decimal point is moved within the same
    digits. Values from 1e20 on keep the scientific form.
    """
    text = value.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)\z", k)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0\z", ""))
    power = part(4).try_cast("int")
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(F.lit(0), power + 2 - F.length(digits))))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    moved = F.concat(part(1), F.when(power >= 0, large).otherwise(small))
    return F.when(text.contains("E") & (power < 20), moved).otherwise(text)
