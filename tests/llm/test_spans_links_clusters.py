"""Personal data, token alignment and clusters against plain versions. The rows, people and numbers are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm.alignment import align_tokens, gallop, overlaps
from tidelog.llm.clusters import CentroidLists, cluster_vectors
from tidelog.llm.personal_data import KINDS, find_personal_data, generalised

DOCS = "doc_id long, text string, id string, key string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in texts], DOCS)


def _found(spark, texts):
    """(kind, text) of every span by id, and the disclosing terms."""
    found = find_personal_data(_docs(spark, texts))
    by_id = {}
    for r in found.spans.collect():
        text = dict(texts)[r.id] or ""
        by_id.setdefault(r.id, []).append([(KINDS[s.kind], text[s.start:s.end]) for s in r.spans])
    return by_id, {r.term for r in found.terms.collect()}


def test_data_of_a_fixed_form(spark):
    texts = [
        (1, "é😀 Mail a.b@c-d.org. or x@y.z_w@v.u, not @a.b or a@b"),
        (2, "at 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.008"),
        (3, "card 4111 1111-1111 1111, wrong 4111 1111 1111 1112, short 42"),
        (4, "call +49 (30) 1234-567 ) or +1 2 3"),
        (5, None), (6, ""), (None, "no id: q@r.st"), (7, "7@" * 3000 + "1" * 50_000 + "." * 50_000 + "a" * 200_000)]
    got, terms = _found(spark, texts)
    assert got[1] == [[("email", "a.b@c-d.org"), ("email", "x@y.z"), ("email", "_w@v.u")]]
    assert got[2] == [[("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.008")]]
    assert got[3] == [[("card", "4111 1111-1111 1111")]] and got[4] == [[("phone", "+49 (30) 1234-567")]]
    assert got[5] == got[6] == got[7] == [[]] and got[None] == [[("email", "q@r.st")]] and not terms


def _passages(rng, n, inside):
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    return [" ".join(rng.sample(words, 30)) + f" {inside} " + " ".join(rng.sample(words, 30)) for _ in range(n)]


def test_a_name_beside_an_address_is_found_wherever_it_stands(spark):
    rng = random.Random(4)
    texts = _passages(rng, 4, "Ask Quillon via q.v@mail.example today") + _passages(rng, 40, "Ask around today") + ["Then Quillon left."]
    got, terms = _found(spark, list(enumerate(texts)))
    assert terms == {"Quillon"} and got[44] == [[("term", "Quillon")]] and got[20] == [[]]
    assert got[0] == [[("term", "Quillon"), ("email", "q.v@mail.example")]]


def test_words_of_copied_passages_disclose_nothing(spark):
    rng = random.Random(5)
    passage = _passages(rng, 1, "Written by Hand at h@mail.example in Spring")[0].split()
    copies = []
    for i in range(50):
        changed = list(passage)
        changed[rng.randrange(25)] = f"x{i}y"
        copies.append((i, " ".join(changed)))
    assert _found(spark, copies)[1] == set()


def test_personal_data_is_generalised(spark):
    row = _docs(spark, [(1, "Quillon: q@v.org, 10.0.0.1, 999.0.0.1")]).select(generalised(F.col("text"), ["Quillon"]).alias("t")).first()
    assert row.t == "[term]: [email], [ip], 999.0.0.1"


def test_repeated_rows_and_empty_tables(spark):
    got, _ = _found(spark, [(1, "a@b.cd"), (1, "a@b.cd")])
    assert got == {1: [[("email", "a@b.cd")]] * 2}
    assert find_personal_data(_docs(spark, [])).spans.isEmpty()


def test_galloping_equals_binary_search_and_overlaps_equal_all_pairs():
    rng = np.random.RandomState(0)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.randint(1, 300, rng.randint(0, 90)), 300)) for _ in range(2))
        assert (gallop(a, b) == np.searchsorted(b, a)).all()
        a_common, b_common, of_a, of_b = overlaps(a, b)
        start_a, start_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b)) if start_a[i] < b[j] and start_b[j] < a[i]]
        assert sorted(zip(of_a.tolist(), of_b.tolist())) == pairs
        assert a[a_common].tolist() == b[b_common].tolist() == np.intersect1d(a, b).tolist()


def test_aligned_tokens_cover_the_text(spark):
    pytest.importorskip("tiktoken"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    texts = [(1, "the cat"), (2, "the cat"), (3, "the 中 dog</s><|endoftext|>"), (4, None), (5, ""), (6, "a ▁ b"), (7, " " * 500 + "x" * 5000)]
    got = {r.id: r for r in align_tokens(_docs(spark, texts), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()}
    assert len(got) == 7 and all(tuple(got[i])[1:] == (0, 0, 0, "", 0, 0, 0) for i in (4, 5, 6))
    assert got[1].count_sum == 5 and got[1].n_best == got[1].n_links == 2  # "the" is in three texts, "cat" in two
    for i in (1, 3, 7):
        a, b = zip(*(group.split("|") for group in got[i].groups.split(";")))
        assert len(",".join(a).split(",")) == got[i].n_a and len(",".join(b).split(",")) == got[i].n_b
        assert got[i].n_links >= max(got[i].n_a, got[i].n_b)


def test_the_outward_walk_finds_the_nearest_centroid():
    rng = np.random.RandomState(1)
    for clusters, size in ((1, 3), (7, 1), (40, 2), (90, 5)):
        centroids, points = rng.randint(-9, 9, (clusters, size)), rng.randint(-12, 12, (500, size))
        own, distance = CentroidLists(centroids).nearest(points)
        every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (own == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.RandomState(2)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 3)).tolist()) for i in range(300)] + [(i, [0.5] * 4) for i in range(300, 400)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0]), (502, [float("nan")] * 4), (503, [1.0]), (504, [1e300] * 4), (505, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    vectors, clusters = cluster_vectors(table, clusters=5, rounds=4, size=4)
    whole = np.array([[int(np.floor(1024 * x)) for x in v] for _, v in rows])
    centroids = whole[_first_by_hash(rows, 5)]
    for _ in range(4):
        own = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([whole[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else centroids[k] for k in range(5)])
    every = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert {r.id: (r.cluster, r.distance) for r in vectors.collect()} == dict(enumerate(zip(every.argmin(axis=1), every.min(axis=1))))
    assert [r.centroid for r in clusters.orderBy("cluster").collect()] == centroids.tolist()
    assert clusters.agg(F.sum("inertia")).first()[0] == every.min(axis=1).sum()
    empty = cluster_vectors(table.where("vec_id > 499"), size=4)
    assert empty[0].isEmpty() and empty[1].isEmpty()


def _first_by_hash(rows, n):
    import hashlib

    return sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:n]
