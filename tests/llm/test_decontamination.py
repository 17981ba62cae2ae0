"""Benchmark questions in documents, in all the ways they may be quoted. Questions and documents are made up for the tests."""

import random
import re

import pytest

from tidelog.llm.decontamination import find_questions

ITEMS = {
    1: "Anna has 12 apples and gives 3 kg of them to her friend before lunch",
    2: "Who wrote Hamlet?",
    3: "What Is The Name Of The First Ship That Sailed Around The World",
    4: "12 + 7 - 3 = 16",
    5: "name the longest river that flows through four capitals of old europe",
}


def _found(spark, docs, items=ITEMS):
    table = spark.createDataFrame([(i, t, "extra") for i, t in docs.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items.items(), (98, None), (99, ""), (97, "Yes")], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_questions(table, bench).collect()}


@pytest.mark.parametrize("change", [str, str.lower, str.upper, lambda t: f"So. {t}! And more.", lambda t: t.replace(" ", ",\n")])
def test_exact_copies_of_every_question(spark, change):
    assert _found(spark, {i: change(t) for i, t in ITEMS.items()}) == {(i, i) for i in ITEMS}


def test_other_numbers_names_and_units(spark):
    item = ITEMS[1]
    docs = {1: item.replace("Anna", "Boris").replace("12", "7").replace("3 kg", "40 lb"), 2: "Yes, Anna has apples", 3: None, 4: "",
            5: "Boris saw Boris and Carl near the mill", 6: "Anna saw Boris and Anna near the mill"}
    assert _found(spark, docs, {1: item, 2: "Dora saw Emil and Dora near the mill"}) == {(1, 1), (6, 2)}


def test_equals_a_search_for_equal_words(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "klmn"]
    items = {i: " ".join(rng.choices(words, k=20)) for i in range(30)}
    docs = {}
    for i in range(200):
        text = rng.choices(words, k=120)
        if i % 3 == 0:
            n, at = rng.randrange(5, 12), rng.randrange(8)
            text[50:50] = items[rng.randrange(30)].split()[at:at + n]
        docs[i] = " ".join(text)
    docs[500] = "x" * 100_000 + " 1" * 50_000 + " " + items[3]
    windows = lambda t: {tuple(w[i:i + 8]) for w in [re.findall(r"\w+", t)] for i in range(len(w) - 7)}
    asked = {i: windows(t) for i, t in items.items()}
    want = {(d, i) for d, t in docs.items() for held in [windows(t)] for i in items if asked[i] & held}
    assert _found(spark, docs, items) == want and len(want) > 20
