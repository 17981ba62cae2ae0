"""Where pages end within one range of a table, computed inside tasks (shipped to Python workers by value)."""

from __future__ import annotations

import numpy as np


def next_starts(counts: np.ndarray, page_size: int) -> np.ndarray:
    """For a page that starts at each value, the place after the value it ends with; past the last if it does not end here."""
    total = np.cumsum(counts)
    return np.searchsorted(total, total - counts + page_size) + 1


def passages(counts: np.ndarray, page_size: int) -> tuple[list[int], list[int]]:
    """For a page that comes in with 0, 1, ... rows: how many rows the page that goes out has, and how many end on the way.

    ``counts`` are the rows of each value of the range, in order of the values.
    """
    size, total = len(counts), np.cumsum(counts)
    following = next_starts(counts, page_size).tolist()
    going_out, ended = [*(total[-1] - total + counts).tolist(), 0], [0] * (size + 1)
    for i in range(size - 1, -1, -1):  # from its end on, a page's range is that of the next page
        if following[i] <= size:
            going_out[i], ended[i] = going_out[following[i]], ended[following[i]] + 1
    first = np.searchsorted(total, page_size - np.arange(page_size)) + 1
    ways = [(going_out[f], ended[f] + 1) if f <= size else (rows + int(total[-1]), 0) for rows, f in enumerate(first.tolist())]
    return [w[0] for w in ways], [w[1] for w in ways]


def pages(counts: np.ndarray, page_size: int, rows: int, page: int) -> np.ndarray:
    """The page of each value, for a range that page ``page`` enters with ``rows`` rows."""
    following = next_starts(counts, page_size)
    starts, at = [], int(np.searchsorted(np.cumsum(counts), page_size - rows)) + 1
    while at <= len(counts):
        starts.append(at)
        at = int(following[at]) if at < len(counts) else at + 1
    return page + np.searchsorted(starts, np.arange(len(counts)), "right")
