"""Column expressions shared by the operators: number parsing, capping and week labels."""

from weekcast.functions.numbers import (
    cap_above,
    double_text,
    number_or_infinity,
    parse_number,
    round_half_up_units,
    strip_space,
)
from weekcast.functions.periods import (
    digits_to_int,
    is_six_digits,
    parse_label,
    week_number,
    week_text,
    year_number,
    year_text,
)

__all__ = [
    "cap_above",
    "digits_to_int",
    "double_text",
    "is_six_digits",
    "number_or_infinity",
    "parse_label",
    "parse_number",
    "round_half_up_units",
    "strip_space",
    "week_number",
    "week_text",
    "year_number",
    "year_text",
]
