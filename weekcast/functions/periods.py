"""Column expressions for ``YYYYWW`` week labels.

A label is six digits: a four-digit year and a two-digit week of that year. No calendar is
consulted; weeks are compared as text or as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIX_DIGITS = r"^[0-9]{6}\z"
ALL_DIGITS = r"^[0-9]+\z"

# Period label forms accepted by the cleaning jobs, after trimming:
#   YYYYWW, YYYYW, YYYY;W, YYYY;WW, YYYYWW followed by W, and YYYY-W followed by two digits.
LABEL_FORMS = r"^[0-9]{4}([0-9]{1,2}|;[0-9]{1,2}|[0-9]{2}W|-W[0-9]{2})\z"
_WEEK_PART = r"^[0-9]{4}(?:;|-W)?([0-9]{1,2})W?\z"


def is_six_digits(label: Column) -> Column:
    """True for a six-digit label, false otherwise (null included)."""
    return F.coalesce(label.rlike(SIX_DIGITS), F.lit(False))


def week_text(label: Column) -> Column:
    """Characters 5-6 of the label, such as ``"05"``."""
    return F.substring(label, 5, 2)


def year_text(label: Column) -> Column:
    """Characters 1-4 of the label."""
    return F.substring(label, 1, 4)


def digits_to_int(text: Column) -> Column:
    """The integer a text of digits spells, else null."""
    return F.when(text.rlike(ALL_DIGITS), text.cast("int"))


def week_number(label: Column) -> Column:
    return digits_to_int(week_text(label))


def year_number(label: Column) -> Column:
    return digits_to_int(year_text(label))


def parse_label(label: Column) -> dict[str, Column]:
    """Year, week, canonical ``YYYYWW`` text and a validity flag for a mixed-form label.

    A label is valid when, trimmed, it has one of the accepted forms and a week from 1 to 53.
    Invalid labels get null year, week and canonical text.
    """
    text = F.trim(label)
    matched = F.coalesce(text.rlike(LABEL_FORMS), F.lit(False))
    year = F.regexp_extract(text, r"^([0-9]{4})", 1).try_cast("int")
    week = F.regexp_extract(text, _WEEK_PART, 1).try_cast("int")
    valid = matched & F.coalesce(week.between(1, 53), F.lit(False))
    return {
        "year": F.when(valid, year),
        "week": F.when(valid, week),
        "canonical": F.when(valid, F.concat(F.lpad(year.cast("string"), 4, "0"),
                                            F.lpad(week.cast("string"), 2, "0"))),
        "valid": valid,
    }
