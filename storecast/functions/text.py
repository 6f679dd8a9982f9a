"""Display text: money, percentages and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_usd(c: Column | str) -> Column:
    """``$`` then the value with two decimals, half up, sign after the symbol.

    ``-1234.5`` prints as ``$-1234.50``; there is no thousands separator.
    Doubles are rounded once, from their shortest decimal form.  Null stays null.
    """
    v = _col(c)
    rounded = F.round(v, 2).cast("decimal(38,2)")
    return F.when(v.isNotNull(), F.concat(F.lit("$"), rounded.cast("string")))


def format_percent(c: Column | str) -> Column:
    """Two decimals and a percent sign, half up; null stays null."""
    v = _col(c)
    rounded = F.round(v, 2).cast("decimal(38,2)")
    return F.when(v.isNotNull(), F.concat(rounded.cast("string"), F.lit("%")))


def label(template: str, c: Column | str) -> Column:
    """Fill a label template such as ``Store %s`` with a column's text."""
    return F.format_string(template, _col(c).cast("string"))
