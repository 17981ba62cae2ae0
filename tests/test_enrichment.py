"""Changes with what the log knew at their time, against plain Python. One key holds a third of the rows."""

import json
import os
import random

from tidelog.operators.enrichment import as_of


def test_as_of_with_a_busy_key_and_ties(spark):
    rng = random.Random(3)
    key = lambda: rng.choice([1, 1, 2, 3, 4, None])
    states = [(key(), rng.randrange(50), i, rng.choice(["a", "b", None])) for i in range(400)]
    asked = [(key(), rng.randrange(-5, 50), i) for i in range(400)]
    got = as_of(spark.createDataFrame(asked, "key int, at int, id int"), spark.createDataFrame(states, "key int, at int, id int, state string"))
    want = {}
    for k, at, i in asked:
        before = [(t, n, s) for sk, t, n, s in states if k is not None and sk == k and t <= at]
        want[i] = max(before, key=lambda b: b[:2])[2] if before else None
    assert {r.id: r.state for r in got.collect()} == want
