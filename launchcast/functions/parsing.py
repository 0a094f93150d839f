"""Text-to-value rules applied to raw chart fields.

Raw measures and dates arrive as free text. Two rules decide what counts as a value:

* the number rule: after trimming spaces, a plain decimal numeral (sign, digits, an
  optional fraction and an optional exponent) is a number; anything else is null;
* the valid-day rule: after trimming spaces and deleting hyphens, exactly eight digits
  that form a real calendar day ``YYYYMMDD``.

Both are built from Spark SQL functions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits, optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A compact calendar day before the calendar check.
DAY_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: str | Column) -> Column:
    """The number rule: trimmed decimal numeral as DOUBLE, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def trimmed_day_text(c: str | Column) -> Column:
    """Text of a day with surrounding spaces and every hyphen removed."""
    return F.replace(F.trim(_col(c)), F.lit("-"), F.lit(""))


def valid_day(c: str | Column) -> Column:
    """The valid-day rule: a real calendar day as DATE, else null."""
    t = trimmed_day_text(c)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyyMMdd"))
