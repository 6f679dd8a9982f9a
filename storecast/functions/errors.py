"""Per-pair forecast error expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_pct_error(y: Column | str, yhat: Column | str, zeros: str = "skip") -> Column:
    """``|(y - yhat) / y| * 100``.

    ``zeros='skip'``: null when ``y`` is 0, so averages leave the pair out.
    ``zeros='inf'``: +Infinity when ``y`` is 0 and ``yhat`` is not; a pair with
    both 0 is null (skipped), since 0/0 has no meaning as an error.
    """
    y, yhat = _col(y), _col(yhat)
    ratio = F.abs((y - yhat) / y) * F.lit(100.0)
    if zeros == "skip":
        return F.when(y != 0, ratio)
    if zeros == "inf":
        return (F.when(y != 0, ratio)
                .when(yhat != 0, F.lit(float("inf"))))
    raise ValueError(f"zeros must be 'skip' or 'inf', not {zeros!r}")


def squared_error(y: Column | str, yhat: Column | str) -> Column:
    """Squared residual."""
    d = _col(y) - _col(yhat)
    return d * d
