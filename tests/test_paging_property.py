"""Paging adds up to the table, once each, for random ties and page sizes."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tidelog.operators.page_tasks import pages, passages
from tidelog.sources.state import CaptureState


def _brute(values, size):
    vals, pages, after = sorted(values), [], None
    while True:
        rest = [v for v in vals if after is None or v > after]
        if not rest:
            return pages
        b = rest[min(size, len(rest)) - 1]
        pages.append(sorted(v for v in rest if v <= b))
        after = b


@settings(max_examples=300, deadline=None)
@given(counts=st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=30), page_size=st.integers(min_value=1, max_value=12),
       cut=st.integers(min_value=1, max_value=29))
def test_ranges_chain_to_the_same_pages(counts, page_size, cut):
    import numpy as np

    values = [v for v, n in enumerate(counts) for _ in range(n)]
    want = {v: page for page, rows in enumerate(_brute(values, page_size), 1) for v in rows}
    got, rows, page = [], 0, 1
    for part in (counts[:cut], counts[cut:]):
        if part:
            part = np.array(part)
            got.extend(pages(part, page_size, rows, page).tolist())
            out, ended = passages(part, page_size)
            rows, page = out[rows], page + ended[rows]
    assert dict(enumerate(got)) == want
