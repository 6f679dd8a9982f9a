"""Integer vectors: cut from float columns, packed into binary blocks, and multiplied exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector and all of its components are present and finite numbers."""
    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, number), F.lit(False))


def to_integers(vector: Column | str, scale: int) -> Column:
    """Each component as ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def pack(values: np.ndarray) -> tuple[bytes, str]:
    """An integer matrix as bytes of the narrowest type that holds it, and that type's name."""
    reach = max(abs(int(values.min())), abs(int(values.max()))) if values.size else 0
    kind = next(k for k in ("int16", "int32", "int64") if reach <= np.iinfo(k).max or k == "int64")
    return values.astype(kind).tobytes(), kind


def unpack(data: bytes, kind: str, rows: int) -> np.ndarray:
    """The matrix that ``pack`` turned into bytes, as 64-bit integers."""
    return np.frombuffer(data, kind).reshape(rows, -1).astype(np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices.

    Floating-point products are exact while no sum passes 2**53; larger ones are
    computed with Python's integers.  A product beyond 64 bits is an error.
    """
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return (a.astype(object) @ b.astype(object).T).astype(np.int64)
