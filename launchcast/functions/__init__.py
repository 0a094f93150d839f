"""Column expressions: the parsing, date and rounding rules every job shares."""

from launchcast.functions.parsing import number, trimmed_day_text, valid_day
from launchcast.functions.rounding import half_even, no_negative_zero

__all__ = ["number", "trimmed_day_text", "valid_day", "half_even", "no_negative_zero"]
