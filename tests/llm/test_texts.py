"""Tokenization, language model, page text, benchmark leaks, personal data and the pipeline."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from kalaplan.llm import bpe, contamination, html, jobs, language_model, personal_data
from kalaplan.llm.boosting import BoostedTrees
from kalaplan.llm.storage import map_texts

from llm.conftest import prose


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.load_automaton(jobs.vocabulary()))


def test_encoding_equals_the_public_library(encoder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    parts = ["the", "ing", "a", "B", "é", "é", " ", "\n", "\x1c", "'s", "1", "漢", "😀", "!", "...", "<|endoftext|>", "Σ", " "]
    rng = np.random.default_rng(1)
    texts = ["", " ", "a" * 3000, "haha" * 500 + "!" * 700, prose(9, 200)]
    texts += ["".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        mine = encoder(text)
        assert np.frombuffer(mine, "<u4").tolist() == ids
        assert encoder.decode(mine) == library.decode(ids, skip_special_tokens=False)


def test_forward_recursion_is_exact():
    model = language_model.Model.initial(np.array([3.0, 2.0, 1.0]), 2, seed=1)
    texts = [np.array(t, np.uint16) for t in ([0], [1, 2, 0], [2, 2, 1, 1, 0], [1, 0])]
    for text, found in zip(texts, model.log10_probability(texts)):
        total = sum(model.start[z[0]] * math.prod(model.emit[x, k] for x, k in zip(text, z))
                    * math.prod(model.move[a, b] for a, b in zip(z, z[1:])) for z in itertools.product(range(2), repeat=len(text)))
        assert found == pytest.approx(math.log10(total))


def test_expected_counts_equal_summed_paths():
    model = language_model.Model.initial(np.array([3.0, 2.0, 1.0]), 2, seed=1)
    texts = [np.array([1, 2, 0]), np.array([2, 1])]
    want = np.zeros(2 + 4 + 6)
    for text in texts:
        paths = {z: model.start[z[0]] * math.prod(model.emit[x, k] for x, k in zip(text, z))
                 * math.prod(model.move[a, b] for a, b in zip(z, z[1:])) for z in itertools.product(range(2), repeat=len(text))}
        for z, p in paths.items():
            share = p / sum(paths.values())
            want[z[0]] += share
            for a, b in zip(z, z[1:]):
                want[2 + 2 * a + b] += share
            for x, k in zip(text, z):
                want[6 + 2 * x + k] += share
    assert model.expected_counts(*language_model.segments(texts)) == pytest.approx(want)


def test_scores(odd_docs, no_docs, spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    learn = F.coalesce(odd_docs["doc_id"] != 6, F.lit(True))
    found = language_model.scored(odd_docs, learn, rounds=2).collect()
    counts = Counter(w for r in found if r["learnt"] for w in language_model.words(r["row"]["text"] or ""))
    total = sum(counts.values()) + len(counts) + 1
    for r in found:
        words = language_model.words(r["row"]["text"] or "")
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert -math.inf < r["score"] < 0
    assert language_model.scored(no_docs, F.lit(True)).count() == 0


def test_held_out_texts_are_more_probable_than_by_single_words(spark, root):
    held = jobs.document_scores(spark, root).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="ad">Buy now</div>
<article><h1>The &amp; title</h1><p>First   <b>long</b>
paragraph of the article, with many words in it.<p>Short.<div class="comments"><p>A reader comment that is rather long too.</div>
<form><label>Mail</label></form><p>Last &eacute; paragraph<br>ends.</article><aside>Side notes</aside><footer>&copy; Site</footer>"""


def test_page_text(spark):
    want = "The & title\nFirst long paragraph of the article, with many words in it.\nShort.\nLast é paragraph ends."
    assert html.main_text(PAGE) == want
    assert html.main_text(PAGE.replace("<article>", "<div id=post>").replace("</article>", "</div>")) == want
    assert html.main_text("plain text") == "plain text" and html.main_text("<p></p>") == ""
    pages = spark.createDataFrame([(1, None, "t"), (None, "", "t"), (3, PAGE, None)], "page_id long, html string, text string")
    assert [r.text for r in html.page_texts(pages).collect()] == ["", "", want]
    assert html.page_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "comments-open", "with-footer", "header-fixed"])
def test_names_on_the_wrapper_of_a_page_do_not_empty_it(name):
    wrapped = PAGE.replace("<article>", f'<div class="{name}"><article>').replace("</article>", "</article></div>")
    assert html.main_text(wrapped) == html.main_text(PAGE)


def test_title_in_the_header_of_an_article():
    text = prose(7, 60)
    page = (f"<body><header><h1>Site</h1></header><article><header><h1>The <b>title</b></h1><p>By someone</p></header>"
            f'<p>{text}</p><div class="comments"><h2>Replies</h2><p>{prose(8, 20)}</p></div></article></body>')
    assert html.main_text(page) == f"The title\n{text}"


def test_page_text_from_several_regions():
    def part(tag, seed, n):
        texts = [prose(seed + i, 60) for i in range(n)]
        return f"<{tag}>" + "".join(f"<p>{t}</p>" for t in texts) + f"</{tag}>", texts

    links = "<div><ul>" + "".join(f'<li><a href="/{i}"><b>go</b></a></li>' for i in range(30)) + "</ul></div>"
    (intro, a), (body, b), (last, c) = part("div", 100, 1), part("div", 110, 12), part("section", 130, 1)
    assert html.main_text(f"<body>{links}{intro}{body}{last}{links}</body>").split("\n") == a + b + c
    assert html.main_text(f"<body><p>{a[0]}</p>{body}{links}</body>").split("\n") == a + b
    (one, a), (two, b) = part("article", 140, 3), part("article", 150, 5)
    assert html.main_text(f"<body>{one}{two}</body>").split("\n") == a + b
    (teaser, a), (body, b) = part("article", 160, 1), part("div", 170, 9)
    assert html.main_text(f"<body>{teaser}{body}</body>").split("\n") == a + b


def test_benchmark_leaks(odd_docs, no_docs, spark):
    items = [(1, prose(40, 30)), (2, prose(41, 50)), (3, None), (None, "a b c d"), (4, "One, two!"), (5, "two one"),
             (2, prose(41, 50))]
    edited = prose(41, 50).split()
    edited[7::9] = ["changed"] * len(edited[7::9])
    rows = [(60, prose(50, 300) + " " + prose(40, 30).upper() + ", " + prose(51, 300)), (61, prose(52, 90) + " " + " ".join(edited)),
            (62, prose(53, 400)), (63, prose(50, 40) + " ".join(prose(40, 30).split()[:5]))]
    docs = odd_docs.unionByName(spark.createDataFrame([(*r, "a", "", 0, 0) for r in rows], odd_docs.schema))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["row"]["doc_id"]: {m["item_id"]: m for m in r["matches"]} for r in contamination.contaminated(docs, benchmark).collect()
             if r["matches"]}
    assert {k: set(v) for k, v in found.items()} == {60: {1}, 61: {2}, 9: {4}}
    assert (found[60][1]["score"], found[60][1]["first_word"], found[60][1]["last_word"]) == (1.0, 300, 329)
    assert contamination.without_benchmark(docs, benchmark).count() == docs.count() - 2
    assert contamination.contaminated(no_docs, benchmark).count() == 0
    assert contamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_heavily_edited_copies_are_found(spark):
    # An item with a made-up word after every third word: two thirds of its sequences are broken.
    item = prose(42, 40).split()
    edited = " ".join(w + " added" * (i % 3 == 2) for i, w in enumerate(item))
    rows = [(1, prose(54, 100) + " " + edited + " " + prose(55, 100)), (2, " ".join(item)), (3, " ".join(item)), (4, prose(56, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["row"]["doc_id"]: [(m["score"], m["first_word"]) for m in r["matches"]]
             for r in contamination.contaminated(docs, benchmark).collect()}
    assert found == {1: [(0.675, 100)], 2: [(1.0, 0)], 3: [(1.0, 0)], 4: []}


def test_blocks_of_items_find_the_same(spark, root, monkeypatch):
    whole = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, root).collect()}
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 4_000)
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, root).collect()} == whole


def test_personal_data(odd_docs, no_docs, spark, root):
    # The addresses and numbers are made up for the test.
    text = "Mail a.b@mail.example.com or +1 (212) 555-0100; card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.30."
    assert [(k, text[s:e]) for k, s, e in personal_data.certain_spans(text)] == [
        (0, "a.b@mail.example.com"), (1, "10.0.0.30"), (2, "4111 1111 1111 1111"), (3, "+1 (212) 555-0100")]
    docs = odd_docs.unionByName(spark.createDataFrame([(70, text, "a", "", 0, 0)], odd_docs.schema))
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[70] == "Mail [email] or [phone]; card [card], host 10.0.0.300 and [ip]."
    assert clean[3] is None and clean[4] == ""
    assert personal_data.personal_data(no_docs).count() == 0


def test_few_texts_are_searched_like_many(spark):
    # made-up numbers, among them an address part of more digits than Python converts
    texts = ["Call +1 (212) 555-0100 4111111111111111 now", "1.2.3." + "9" * 5000, "1.2.3." + "0" * 5000 + "4"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r["row"].doc_id: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in personal_data.personal_data(docs).collect()}
    assert spans == {0: [("card", 23, 39), ("phone", 5, 22)], 1: [], 2: [("ip", 0, 5007)]}


def test_selector_learns_from_all_candidates(spark):
    # made-up addresses and numbers: two candidates a text, more of them than a small sample would hold
    docs = spark.range(15_000).selectExpr("id doc_id", "concat('write to u', id, '@example.com from 10.0.0.', id % 256) text")
    found = map_texts(docs, lambda: lambda texts: list(zip(*map(personal_data.candidates, texts))), [
        T.StructField("sure", T.BinaryType()), T.StructField("proposed", T.BinaryType())])
    rows = [(np.frombuffer(r.candidate), r.n) for r in personal_data.labelled_counts(found).collect()]
    assert sum(n for x, n in rows if x[0] == 1) == 30_000
    assert len(rows) < 500


def test_thresholds_and_trees_use_every_candidate(monkeypatch):
    learnt = []

    class Trees(BoostedTrees):
        def fit(self, x, y, count):
            learnt.append(count)
            return super().fit(x, y, count)

    monkeypatch.setattr(personal_data, "BoostedTrees", Trees)
    n = np.array([1, 2, 3, 4, 5, 50, 1, 1, 2, 70])
    rows = np.zeros((len(n), personal_data.WIDTH - 3))
    rows[:, 0] = rows[:, 2] = np.arange(len(n)) >= 5
    selector = personal_data.Selector(np.repeat(rows, 5, axis=0), np.repeat(n, 5))
    whole, *parts = learnt
    assert (whole == np.repeat(n, 5)).all()
    assert (sum(whole - part for part in parts) == whole).all()
    assert 0.5 <= selector.least[0] < 1


def test_counted_rows_teach_like_repeated_ones():
    rng = np.random.default_rng(1)
    x, n = rng.integers(0, 9, (60, 3)).astype(float), rng.integers(1, 9, 60)
    y = (x[:, 0] + x[:, 1] > 8).astype(float)
    counted = BoostedTrees().fit(x, y, n).predict(x)
    assert np.allclose(counted, BoostedTrees().fit(x.repeat(n, axis=0), y.repeat(n)).predict(x))


def test_trained_selector_finds_joined_numbers(spark, data_dir):
    # A phone number directly followed by a card number, both made up, matches neither pattern.
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, "Call +1 (212) 555-0100 4111111111111111 now")], docs.schema))
    spans = personal_data.personal_data(docs, keep=["doc_id"]).where("row.doc_id = -1").first()["spans"]
    assert [(s["kind"], s["start"], s["end"], s["certain"]) for s in spans] == [("card", 23, 39, False), ("phone", 5, 22, False)]


def test_pipeline(spark, root, odd_docs):
    result = corpus_pipeline.run(spark, root)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    encoder = bpe.Encoder(bpe.load_automaton(jobs.vocabulary()))
    some = result.limit(50).collect()
    assert some and all(r.decoded == encoder.decode(encoder(r.text)) for r in some)
    kept = result.count()
    assert 0.6 < kept / jobs.table(spark, root, "documents").count() < 1
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, root)
            assert out.columns == docs.columns and out.count() <= docs.count(), name
