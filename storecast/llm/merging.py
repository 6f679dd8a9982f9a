"""Exact byte-pair merging of one word, for any vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush


def merge_symbols(symbols: Sequence, merged: Callable[[object, object], tuple | None]) -> list:
    """Merge neighbours, best pair first and leftmost among equals, until none can merge.

    ``merged(a, b)`` gives (priority, result) with the lowest priority first, or
    None for a pair that never merges.  Takes n log n steps, also for a word of
    a whole text's length.
    """
    held = list(symbols)
    n = len(held)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = []

    def offer(i: int, j: int, push=None) -> None:
        if i >= 0 and j >= 0 and (m := merged(held[i], held[j])) is not None:
            entry = (m[0], i, j, held[i], held[j], m[1])
            queue.append(entry) if push is None else push(queue, entry)

    for i in range(n - 1):
        offer(i, i + 1)
    heapify(queue)
    while queue:
        _, i, j, a, b, result = heappop(queue)
        if held[i] is not a or held[j] is not b or after[i] != j:
            continue  # one of the two has merged since
        held[i], held[j] = result, None
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i], i, heappush)
        offer(i, after[i], heappush)
    return [x for x in held if x is not None]
