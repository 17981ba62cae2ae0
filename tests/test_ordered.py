"""Chunked order scans against brute force, with one key holding a third of the rows."""

import random

from pyspark.sql import functions as F

from tidelog.operators.ordered import ordered_position, running_max_before, with_neighbor


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 0 if i % 3 == 0 else rnd.randint(1, 200)
        out.append((key, i, rnd.randint(0, 500), rnd.choice(["a", "b", None])))
    return out


def test_with_neighbor_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, o int, v int, s string")
    got = {r["o"]: (r["prev_v"], r["prev_s"]) for r in with_neighbor(df, ["k"], ["o"], ["v", "s"], num_chunks=16).collect()}
    nxt = {r["o"]: r["next_v"] for r in with_neighbor(df, ["k"], ["o"], ["v"], prefix="next_", following=True,
                                                       num_chunks=16).collect()}
    by_key = {}
    for k, o, v, s in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v, s))
    for seq in by_key.values():
        for i, (o, v, s) in enumerate(seq):
            assert got[o] == ((seq[i - 1][1], seq[i - 1][2]) if i else (None, None))
            assert nxt[o] == (seq[i + 1][1] if i + 1 < len(seq) else None)


def test_ordered_position_is_dense_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, o int, v int, s string")
    got = ordered_position(df, ["k"], ["v", "o"], out="p", start=10, num_chunks=16)
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r["k"], []).append((r["v"], r["o"], r["p"]))
    for seq in by_key.values():
        seq.sort()
        assert [p for _, _, p in seq] == list(range(11, 11 + len(seq)))


def test_global_position_and_running_max(spark):
    rows = _rows(1000)
    df = spark.createDataFrame(rows, "k int, o int, v int, s string")
    pos = {r["o"]: r["p"] for r in ordered_position(df, None, ["o"], out="p", num_chunks=8).collect()}
    assert pos == {o: o + 1 for _, o, _, _ in rows}
    rm = {r["o"]: r["m"] for r in running_max_before(df, ["k"], ["o"], "v", "m", num_chunks=8).collect()}
    best = {}
    for k, o, v, _ in sorted(rows, key=lambda r: r[1]):
        assert rm[o] == best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int, o int, v int")
    assert with_neighbor(df, ["k"], ["o"], ["v"]).count() == 0
    assert ordered_position(df, None, ["o"]).where(F.col("position") > 0).count() == 0


def test_null_keys_are_a_group(spark):
    rows = [(None if i % 4 == 0 else i % 3, i, i * 7 % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = {r["o"]: r["prev_v"] for r in with_neighbor(df, ["k"], ["o"], ["v"], num_chunks=8).collect()}
    pos = {r["o"]: r["p"] for r in ordered_position(df, ["k"], ["o"], out="p", num_chunks=8).collect()}
    seen = {}
    for k, o, v in rows:
        prev = seen.get(k, [])
        assert got[o] == (prev[-1] if prev else None)
        assert pos[o] == len(prev) + 1
        seen.setdefault(k, []).append(v)
