"""Column expressions that parse the catalog's unit and composite text fields.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM. Each takes and returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the catalog's composite fields (Java regular expressions).
# A CPU clock: a number with an optional fraction, optional spaces, then GHz in
# any letter case, e.g. "2.5GHz", "2 GHz", "1.6ghz".
CPU_SPEED_PATTERN = r"\d+\.?\d*\s*(?i:GHz)"
# The first token of a CPU text and the spaces after it, or spaces and a speed.
CPU_NOT_MODEL_PATTERN = r"^\S+\s+|\s+" + CPU_SPEED_PATTERN
# A leading run of word characters (the brand of a CPU or GPU text).
WORD_RUN_PATTERN = r"(\w+)"
LEADING_WORD_PATTERN = r"^(\w+)"
GPU_MODEL_STRIP_PATTERN = r"^\w+\s?"
# Unit numbers after the unit text is removed: whole numbers for RAM, decimals
# for weight.
WHOLE_NUMBER_PATTERN = r"^[0-9]+$"
DECIMAL_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# A screen size token: pixels as WIDTHxHEIGHT.
PIXELS_PATTERN = r"^[0-9]+x[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unit_text(c, unit: str) -> Column:
    """The text with every ``unit`` removed and surrounding spaces trimmed."""
    return F.trim(F.replace(_col(c), F.lit(unit), F.lit("")))


def unit_whole_number(c, unit: str, null_as: int | None = 0) -> Column:
    """Parse ``'<n><unit>'`` into a long; NULL text gives ``null_as``.

    Text that is not a whole number once the unit is removed gives NULL, as do
    numbers too large for a long.
    """
    text = strip_unit_text(c, unit)
    parsed = F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))
    if null_as is None:
        return parsed
    return F.when(_col(c).isNull(), F.lit(null_as).cast("bigint")).otherwise(parsed)


def unit_decimal_number(c, unit: str, null_as: float | None = 0.0) -> Column:
    """Parse ``'<x><unit>'`` into a double; NULL text gives ``null_as``."""
    text = strip_unit_text(c, unit)
    parsed = F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    if null_as is None:
        return parsed
    return F.when(_col(c).isNull(), F.lit(null_as).cast("double")).otherwise(parsed)


def format_with_unit(c, unit: str) -> Column:
    """Append a unit to a number's text (``2.0`` -> ``'2.0kg'``); NULL stays NULL.

    Very small and very large numbers are written out, not with an exponent.
    """
    text = _col(c).cast("string")
    plain = F.regexp_replace(_col(c).cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.concat(F.when(text.contains("E"), plain).otherwise(text), F.lit(unit))


def screen_size(c) -> Column:
    """The last space-separated token of a screen description (the pixels)."""
    return F.element_at(F.split(_col(c), " "), -1)


def display_type(c) -> Column:
    """Everything before the last token, trimmed; ``'Unknown'`` when empty."""
    text = _col(c)
    rest = F.trim(text.substr(F.lit(1), F.length(text) - F.length(screen_size(text)) - 1))
    return F.when(rest == "", F.lit("Unknown")).otherwise(rest)


def cpu_brand(c) -> Column:
    return F.regexp_extract(_col(c), WORD_RUN_PATTERN, 1)


def cpu_speed(c) -> Column:
    """The first clock speed as written, or ``''`` when there is none."""
    return F.regexp_extract(_col(c), "(" + CPU_SPEED_PATTERN + ")", 1)


def cpu_model(c) -> Column:
    """The CPU text without its first token and without any spaces+speed."""
    return F.regexp_replace(_col(c), CPU_NOT_MODEL_PATTERN, "")


def gpu_brand(c) -> Column:
    return F.regexp_extract(_col(c), LEADING_WORD_PATTERN, 1)


def gpu_model(c) -> Column:
    """The GPU text without its leading word and one following space."""
    return F.regexp_replace(_col(c), GPU_MODEL_STRIP_PATTERN, "")


def round_half_up(c, scale: int = 2) -> Column:
    """Round half-up on the number's decimal text (2.675 -> 2.68)."""
    return F.round(_col(c), scale)
