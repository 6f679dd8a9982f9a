"""Ordering platforms shown in the platform promotion view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed platforms with their display rank and chart colour, in display order.
LISTED_PLATFORMS = (("DD", 1, "orange"), ("UE", 2, "green"), ("Inhouse", 3, "red"))


def platform_rank(c: Column | str) -> Column:
    """Display rank of a listed platform (exact text match); null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for name, rank, _colour in LISTED_PLATFORMS:
        pairs += [F.lit(name), F.lit(rank)]
    return F.try_element_at(F.create_map(*pairs), col)


def platform_colour(c: Column | str) -> Column:
    """Chart colour of a listed platform; null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for name, _rank, colour in LISTED_PLATFORMS:
        pairs += [F.lit(name), F.lit(colour)]
    return F.try_element_at(F.create_map(*pairs), col)
