"""Display text of report figures.

Rounding is half away from zero on the decimal value as stored, not on its
binary approximation, so the double is first taken to its exact decimal text.
A negative value that rounds to zero keeps its sign.  NULL or NaN shows as
an em dash.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "—"

_DECIMAL = "decimal(38,18)"


def _rounded_text(value: Column, scale_by: int, places: int, suffix: str) -> Column:
    exact = value.cast(_DECIMAL) * F.lit(scale_by)
    rounded = F.round(F.abs(exact), places)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, rounded.cast("string"), F.lit(suffix))
    return F.when(value.isNull() | F.isnan(value), F.lit(MISSING_TEXT)).otherwise(text)


def percent_text(value: Column) -> Column:
    """``value * 100`` to one decimal with ``%``: 0.569277 gives ``56.9%``."""
    return _rounded_text(value, 100, 1, "%")


def ratio_text(value: Column) -> Column:
    """``value`` to two decimals: 2.298731 gives ``2.30``."""
    return _rounded_text(value, 1, 2, "")
