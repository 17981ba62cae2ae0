"""The text operators on small tables made up for the tests, with nulls, empty texts, ties and repeats."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelog.llm.decontamination import find_questions
from tidelog.llm.language_model import score_texts, train_pairs
from tidelog.llm.main_text import extract_main_text, main_text, outline, parse
from tidelog.llm.near_duplicates import near_duplicates, shingle_sets
from tidelog.llm.nearest import top_inner_products
from tidelog.llm.pieces import PieceModel
from tidelog.llm.sharding import shard_documents
from tidelog.llm.url_rules import judge_urls
from tidelog.llm.words import word_hashes

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (None, "no id at all")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = list(ODD)
    for base in range(12):
        own = [rng.choice(words) for _ in range(rng.choice([30, 80, 300]))]
        for copy in range(5):
            changed = list(own)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "new"
            rows.append((100 + base * 10 + copy, " ".join(changed)))
    return rows


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, id string")


def test_words_are_split_and_lowered():
    hashes, begins = word_hashes(pa.array(["A b", None, "a b", "B"]))
    assert begins.tolist() == [0, 2, 2, 3, 4] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


def test_near_duplicates_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), width=2).collect()}
    rows = [(i, s) for (i, _), s in zip(texts, shingle_sets(pa.array([t for _, t in texts]), 2)) if i is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:  # labels spread until they settle
        for i, a in rows:
            for j, b in rows:
                both = len(np.intersect1d(a, b))
                if both and 100 * both >= 80 * (len(a) + len(b) - both):
                    group[i] = group[j] = min(group[i], group[j])
        if all(got[i].component_id == group[i] for i in group):
            break
    assert {i: got[i].component_id for i in group} == group
    assert all(got[i].kept == (group[i] == i) for i in group) and not got[None].kept


def test_shortened_copies_of_shortened_copies_join_the_group(spark):
    rng = random.Random(8)
    first = [f"w{i}" for i in range(300)]
    copies = [rng.sample(first, 267) for _ in range(400)]
    again = [rng.sample(words, 231) for words in copies[:100]]  # 0.77 of the first text, 0.87 of their own source
    rows = [(i, " ".join(words)) for i, words in enumerate([first, *copies, *again])]
    got = near_duplicates(_docs(spark, rows), width=1).collect()
    assert len(got) == 501 and {r.component_id for r in got} == {0}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block"), ("a.org/xy/", "allow")], "rule string, verdict string")
    urls = ["http://A.org/x1?q", "http://b.a.org/xy/z", "http://ba.org/x", "http://a.org", None, "junk", "http://a.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("a.org", "a.org/x", "block"), 1: ("b.a.org", "a.org/xy/", "allow"), 2: ("ba.org", "org/", "allow"),
                   3: ("a.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("a.net", None, "allow")}


def test_language_model_prefers_seen_pairs(spark):
    train = _docs(spark, [(i, "the cat sat on the mat") for i in range(20)] + [(50, "a dog ran")] + ODD)
    model = train_pairs(train)
    asked = _docs(spark, [(1, "the cat sat"), (2, "cat the sat"), (3, "unseen"), (4, None)])
    got = {r.id: r for r in score_texts(asked, model).collect()}
    assert got[1].score > got[2].score and abs(got[1].base_score - got[2].base_score) < 1e-9
    assert (got[3].n_tokens, got[3].n_known) == (2, 1) and got[4].n_tokens == 1 and got[4].score < 0


def test_pieces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    for text in ["", " ", " " * 37, "a" * 99, *("".join(rng.choice("aabcehit nS ,\n\té中▁1") for _ in range(25)) for _ in range(500))]:
        assert model.encode(text) == library.encode(text)
        assert model.decode(model.encode(text)) == library.decode(library.encode(text))


def test_top_inner_products_with_ties(spark):
    rng = np.random.RandomState(1)
    vectors = [(i, rng.uniform(-1, 1, 4).tolist()) for i in range(60)] + [(i, [0.5] * 4) for i in range(60, 100)]
    rows = vectors + [(200, None), (220, [1.0, None, 0.0, 0.0]), (240, [float("nan")] * 4)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=7).collect()
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, -s) for s, i in best]
    assert len(got) == 35


def test_questions_with_other_numbers_and_names(spark):
    item = "Each day Anna buys 12 apples and gives Anna's friend 3 kg of the sweet fruit before lunch"
    docs = _docs(spark, [(1, "So. " + item.replace("Anna", "Boris").replace("12", "7")), (2, "Anna buys apples"), (3, None)])
    bench = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_questions(docs, bench).collect()] == [(1, 9)]


def test_long_lists_of_siblings_are_compared_like_short_ones():
    def page(n, who, first=""):
        return "<body>" + first + "".join(f"<div><p>Story {who} {i}</p><div>Notice {i}</div></div>" for i in range(n)) + "</body>"

    for n in (5, 250):  # the other page has one more block in front
        other = outline(parse(page(n, "two", "<div><p>Extra</p></div>")))
        assert main_text(page(n, "one"), other) == " ".join(f"Story one {i}" for i in range(n))


def test_main_text_drops_the_template(spark):
    page = "<title>x</title><div>Site name</div><div><h2>T{0}</h2><p>one &amp; {0}<p>two <b>b</b>{0}</div><footer>f</footer>"
    rows = [(i, "http://h.org/", page.format(i)) for i in range(3)] + [(9, None, None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i} one & {i} two b{i}" for i in range(3)} | {9: ""}


def test_each_layout_of_a_host_has_its_template(spark):
    layouts = ["<div>Old menu</div><div><p>text {0}</div>", "<section><div>New menu</div></section><section><p>text {0}</section>"]
    rows = [(i, "http://h.org/", layouts[i % 2].format(i)) for i in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {i}" for i in range(8)}


def test_named_wrappers_keep_their_article():
    around = "<div class='related'><article>Other</article></div><div id='comments'>Reply</div>"
    for body in ("<article>Body text</article>", "<main><p>Body text of some length</main>", "<p>Body text of some length"):
        page = f"<div class='layout has-sidebar'><div id='page-with-nav'>{body}</div><div class='sidebar'>Side</div></div>"
        assert main_text(page, None).startswith("Body text") and "Side" not in main_text(page, None)
    assert main_text(f"<div class='has-sidebar'><article>Body</article>{around}</div>", None) == "Body"
    assert main_text(f"<main><article>Body</article>{around}</main>", None) == "Body"


def test_marked_articles_are_whole_and_without_notices():
    page = "<main><h1>Title</h1><p>Lead {0}</p><article><p>Body of {0}</p><div>Join us</div></article><article>More {0}</article></main>"
    assert main_text(page.format("one"), outline(parse(page.format("two")))) == "Title Lead one Body of one More one"


def test_a_form_around_the_page_keeps_the_article():
    login = "<form><label>Name</label><input name='n'></form>"
    assert main_text(f"<body><form id='aspnet'>{login}<article><p>Body text</p></article></form></body>", None) == "Body text"
    assert main_text(f"<article><p>Body text that is long</p>{login}</article>", None) == "Body text that is long"
    assert main_text(f"<body><form><div><p>Body text that is long</p></div>{login}</form></body>", None) == "Body text that is long"


@pytest.mark.parametrize("n", [180, 240])
def test_long_and_deep_menus_are_found_by_comparison(n):
    def page(name, more=""):
        menu = [f"<div><b>Item {i % 100}</b></div>" for i in range(n)]
        menu.insert(n // 2, more)
        deep = "<section>" * 90 + "<div>Imprint</div>" + "</section>" * 90
        return f"<body>{''.join(menu)}<div><p>All about {name}</p></div>{deep}</body>"

    assert main_text(page("lions", "<div>New: <p>lions today</p></div>"), outline(parse(page("bears")))) == "New: lions today All about lions"


def test_shards_keep_equal_texts_together(spark, texts):
    rows = texts + [(1000 + i, "the same text") for i in range(40)]
    got = shard_documents(_docs(spark, rows), shards=4).collect()
    assert len(got) == len(rows) and len({r.shard for r in got if r.doc_id and r.doc_id >= 1000}) == 1
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables(spark):
    docs = _docs(spark, [])
    assert near_duplicates(docs).isEmpty() and shard_documents(docs).isEmpty()
    assert train_pairs(docs) is None and score_texts(docs, None).isEmpty()
