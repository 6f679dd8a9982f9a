"""Column functions over whole texts, run in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts turned into Python strings, and results sent back, at a time, so that
# neither a batch of long texts nor its results are held twice.
TEXTS_AT_ONCE = 128


def over_texts(prepare: Callable[[], Callable[[list], Any]], returns: str, arrow_type: pa.DataType,
               ) -> Callable[[Column | str], Column]:
    """A column function that calls ``prepare()`` once a task and its result on lists of texts.

    The inner function gets up to ``TEXTS_AT_ONCE`` values (None for null) and
    returns as many results, as a list or an Arrow array.  The column is marked
    non-deterministic so that a filter on it doesn't compute it a second time.
    """
    @arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                found = work(batch.slice(start, TEXTS_AT_ONCE).to_pylist())
                yield found if isinstance(found, pa.Array) else pa.array(found, arrow_type)

    return run.asNondeterministic()
