"""Number tests, rates and shares with the rounding order the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a number: optional sign, digits with an optional decimal
# fraction, an optional exponent; white space around it is allowed.
NUMBER_PATTERN = r"(?U)^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def is_number(text: Column) -> Column:
    """True when the text reads as a number (``1``, `` 1.0``, ``2e3``); ``True``/``yes``/``NA`` do not."""
    return text.rlike(NUMBER_PATTERN)


def flag_value(text: Column) -> Column:
    """The numeric value of a flag answer, NULL when it does not read as a number."""
    return F.when(is_number(text), F.regexp_replace(text, r"(?U)^\s+|\s+$", "").cast("double"))


def rate_pct(selected: Column, answered: Column) -> Column:
    """``round(selected / answered * 100, 1)``: divide first; NULL for a zero or NULL operand."""
    return F.round(F.try_divide(selected.cast("double"), answered.cast("double")) * F.lit(100.0), 1)


def share_pct(part: Column, total: Column) -> Column:
    """``round(100 * part / total, 1)``: multiply first; NULL for a zero or NULL total."""
    return F.round(F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double")), 1)
