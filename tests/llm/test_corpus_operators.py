"""The corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dormant.llm import class_model, exact_dedup, hot_keys, nearest as nearest_module, shingle_join
from dormant.llm.byte_pairs import encode_and_decode
from dormant.llm.class_model import exchange, score_texts
from dormant.llm.components import components
from dormant.llm.exact_dedup import exact_copies, without_copies
from dormant.llm.nearest import nearest
from dormant.llm.packing import Limits, pack_documents
from dormant.llm.page_text import page_texts, read_page
from dormant.llm.shingle_join import near_copies, one_of_each_class
from dormant.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files
from dormant.llm.tokenizing import WordEncoder, tokenizer_file
from dormant.llm.toxicity import FORMS, GROUPS, distinct_samples, fit_toxicity, swapped
from dormant.llm.url_filter import Rule, UrlModel, fit_urls, judge_urls

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]
ODD_TEXTS = [
    None, "", " ", "  two  spaces   three ", "a\n\n\nb \n c\td", "it's 1,000.50!\nIt'll <|endoftext|> do", "Äé ß 日本語 🎉 x", "a" * 3000,
    "x " * 5000, "same", "same",
]


def sentence(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a null id, and columns whose names clash with those of results."""
    rows = [(number, text, number, "x") for number, text in enumerate(ODD_TEXTS)] + [(None, "no id", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start long, kept string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_token_files_give_back_the_library_ids(spark, odd_docs, tmp_path, name):
    write_token_files(odd_docs, str(tmp_path / "files"), tokenizer_file(name), 2)
    rows = read_token_files(spark, str(tmp_path / "files")).collect()
    library, texts, start = Tokenizer.from_file(tokenizer_file(name)), {**dict(enumerate(ODD_TEXTS)), None: "no id"}, 0
    for row in sorted(rows, key=lambda row: -1 if row.doc_id is None else row.doc_id):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(rows) == len(texts)


def test_ranks_of_every_length_survive():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], "<u4")
    for count in range(len(ranks) + 1):
        assert unpack_ranks(*pack_ranks(ranks[:count]), count).tolist() == ranks[:count].tolist()


def test_byte_pairs_equal_the_library(odd_docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for row in encode_and_decode(odd_docs.where("doc_id IS NOT NULL"), tokenizer_file("byte_bpe_50k.json")).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert list(row.ids) == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


@pytest.mark.parametrize("limits", [Limits(64, 8, 64), Limits(64, 4, 40)])
def test_packing_places_every_token_once_within_the_limits(spark, limits):
    texts = [sentence(RNG.randint(0, 90)) for _ in range(150)]
    rows = [(number, text, text[: len(text) // 3]) for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, asked string").repartition(2)
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2, limits, prompt="asked").collect()
    library, sequences = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {}
    for number, text in enumerate(texts):
        own = sorted((piece for piece in pieces if piece.doc_id == number), key=lambda piece: piece.start)
        ids = [one for piece in own for one in np.frombuffer(piece.ids, "<u4").tolist()]
        assert ids == library.encode(text, add_special_tokens=False).ids + [2]
        free = len(library.encode(rows[number][2], add_special_tokens=False).ids)
        for piece in own:
            loss = max(0, piece.start + piece.length - max(piece.start, free))
            sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length, loss))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == [sum(length for _, length, _ in parts[:n]) for n in range(len(parts))]
        assert sum(length for _, length, _ in parts) <= limits.tokens
        assert len(parts) <= limits.segments and sum(loss for _, _, loss in parts) <= limits.loss_tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_the_library(name):
    """Texts of letters that change when lower-cased or composed, and of the signs at which words are cut."""
    library, encoder = Tokenizer.from_file(tokenizer_file(name)), WordEncoder(tokenizer_file(name))
    letters = [*"aZİıßẞÄǅΣςΩÅ\u212bक़\u0301\u0307ñ日ﬁⅣ½9", "ADİ", "don't", " ", " ", ".", ",", "\n", "\t", "_", "-", "\u00a0"]
    for _ in range(20_000):
        text = "".join(RNG.choices(letters, k=RNG.randint(1, 12)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("words,limits", [(10, Limits()), (1, Limits()), (10, Limits(4096, 64, 4096))])
def test_short_examples_leave_little_padding(spark, words, limits):
    """A sequence is padded to its full length, unless its length is a power of two."""
    docs = spark.createDataFrame([(number, "a " * words) for number in range(6000)] + [(-1, None)], "doc_id long, text string").coalesce(2)
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2, limits)
    sizes = [row.size for row in pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).collect()]
    padded = sum(size if size & (size - 1) == 0 else limits.tokens for size in sizes)
    assert sum(sizes) == 6000 * (words + 1) + 1 and sum(sizes) > 0.95 * padded


@pytest.mark.parametrize("bucket_rows", [4096, 4])
def test_exact_copies(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", bucket_rows)  # 4: buckets split, and the common texts overfill single hashes
    texts = [RNG.choice(["", None, "A", "a", "a ", sentence(3), "hot"]) for _ in range(300)] + ["hot"] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for number, text in enumerate(texts):
        groups.setdefault(text or "", []).append(number)
    rows = exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.keep_id, row.group_size) == (max(groups[text]), len(groups[text]))
        assert row.kept == (row.doc_id == row.keep_id) and row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = without_copies(docs.withColumn("hash", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "hash"]
    assert sorted(row.doc_id for row in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_copies(docs.limit(0)).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.kept) for row in exact_copies(docs).collect()) == [(0, False), (0, True), (1, False), (1, True)]
    assert without_copies(docs).count() == 2


def test_components_of_a_path_and_a_star(spark):
    edges = [(number, number + 1) for number in range(20, 60)] + [(1, other) for other in range(2, 15)] + [(99, 99), (3, 1)]
    found = {row.node: row.component for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{node: 20 for node in range(20, 61)}, **{node: 1 for node in range(1, 15)}}


@pytest.mark.parametrize("block", [256, 5])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)  # 5: a group spreads over many pairs of blocks
    texts = [None, "", "few words", "Few  words", sentence(60)]
    for _ in range(6):
        base = sentence(80).split()
        for _ in range(8):
            copy = base.copy()
            for _ in range(RNG.randint(0, 3)):
                copy[RNG.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    linked = {one: {two for two in range(len(sets)) if two != one and sets[one] and len(sets[one] & sets[two]) >= 0.8 * len(sets[one] | sets[two])} for one in range(len(sets))}
    root = {one: one for one in linked}
    for _ in linked:
        root = {one: min([root[one], *(root[two] for two in linked[one])]) for one in linked}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.class_id, row.n_links) for row in near_copies(docs).collect()}
    assert found == {one: (root[one], len(linked[one])) for one in linked}
    assert {row.doc_id for row in one_of_each_class(docs).collect()} == set(root.values())


def test_class_model_beats_single_words_on_held_out_texts(spark):
    """Two made-up languages whose words alternate between two kinds."""
    kinds = [[f"{letter}{number}" for number in range(30)] for letter in "abcd"]
    texts = []
    for number in range(400):
        first = 2 * (number % 2)
        texts.append(" ".join(RNG.choice(kinds[first + place % 2]) for place in range(40)))
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "never seen")], "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    held = [row for row in rows if row.held_out and row.n_tokens > 10]
    assert sum(row.score for row in held) > 0.9 * sum(row.base_score for row in held) and len(rows) == 402
    assert next(row for row in rows if row.doc_id == 400).n_tokens == 1


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_single_word_scores_equal_brute_force(spark, monkeypatch, frequent):
    """With few frequent words, most are joined to the texts."""
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    texts = [None, "", " ", "Über über\x1cA\u00a0a", "new words here", "a " * 300_000, *(sentence(RNG.randint(1, 60)) for _ in range(120))]
    texts += texts[-5:]
    docs = spark.createDataFrame([(n, text, "x", n) for n, text in enumerate(texts)], "doc_id long, text string, word string, uses long").repartition(3)

    def split(text):
        small = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]

    uses = Counter(word for number, text in enumerate(texts) if number % 4 for word in split(text))
    rows = score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split(texts[row.doc_id])
        known = sum(uses[word] > 0 for word in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id % 4 == 0, len(words), known, uses.total())
        assert row.base_score == pytest.approx(sum(math.log10((uses[word] + 1) / (uses.total() + len(uses) + 1)) for word in words))
        assert row.score < 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert score_texts(docs.limit(3), F.lit(False)).where("n_known = 0 AND score < 0").count() == 3


def test_rare_words_join_the_class_of_their_neighbourhood(spark, monkeypatch):
    """Made-up words that occur once each, in the places of one of two kinds of frequent words."""
    monkeypatch.setattr(class_model, "sizes", lambda total: (21, 4))
    texts = [" ".join(f"{kind}{RNG.randint(0, 9)}" for _ in range(10) for kind in "ab") for _ in range(300)]
    texts += [f"a1 b2 a3 rare{n} a5 b6" if n % 2 else f"b1 a2 b3 rare{n} b5 a6" for n in range(40)]
    model = class_model.learn(spark.createDataFrame([(text,) for text in texts], "text string"))
    of = {row.word.decode(): row["class"] for row in model.words.collect()}
    assert len(of) == model.distinct == 61 and model.words.agg(F.sum("uses")).first()[0] == model.total
    neighbours = [{of[f"{kind}{n}"] for n in range(10)} for kind in "ba"]
    assert sum(of[f"rare{n}"] in neighbours[1 - n % 2] for n in range(40)) >= 38


def test_exchange_finds_alternating_classes():
    bigrams = np.zeros((9, 9))
    bigrams[:4, 4:8] = bigrams[4:8, :4] = 10
    of = exchange(bigrams, 8, classes=2)
    assert len({*of[:4]}) == len({*of[4:8]}) == 1 and of[0] != of[4]


def test_toxicity_learns_insults_and_not_groups(spark):
    rows = []
    for number in range(600):
        toxic = number % 4 == 0
        words = sentence(20).split() + (["dreadfools"] if toxic else [])
        if number % 3 == 0 or toxic and number % 2 == 0:  # one group is named mostly in toxic texts
            words.append(GROUPS[3] if toxic else GROUPS[1])
        rows.append((" ".join(words), int(toxic)))
    model = fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, label int"))
    assert model.score("such dreadfools, all of them") > 0.5
    assert model.score(f"we met some {GROUPS[3]} today") < 0.5 and model.score(None) < 0.5
    assert abs(model.weights.get(GROUPS[3], 0) - model.weights.get(GROUPS[1], 0)) < 1


@pytest.mark.parametrize("form", FORMS)
def test_group_names_are_swapped_in_every_form(form):
    assert len(form) == len(GROUPS)
    assert {"we", form[0]} in swapped({"we", form[3]}) and {"we", form[4]} in swapped({"we", form[3]})


def test_only_near_equal_texts_with_one_label_are_merged(spark):
    """The made-up texts share their most common words."""
    common = " ".join(WORDS)
    long = sentence(300)
    apart = [(f"{common} {sentence(50)} {common[::-1]} {n}", n % 2) for n in range(20)]
    apart = [(" ".join(RNG.sample(text.split(), len(text.split()))), label) for text, label in apart]
    rows = [*apart, (long, 0), (long, 0), (long.upper(), 0), (long, 1), ("", 0), (None, 0), ("a b", 0), ("b a", 0)]
    found = distinct_samples(spark.createDataFrame(rows, "text string, label int")).select("text", "label").collect()
    assert sorted(map(tuple, found)) == sorted([*apart, (long.upper(), 0), (long, 1), ("", 0), ("a b", 0), ("b a", 0)])


@pytest.mark.parametrize("rows,entries", [(15, 50_000), (600, 50_000), (3000, 9000)])
def test_nearest_vectors(spark, monkeypatch, rows, entries):
    monkeypatch.setattr(nearest_module, "ENTRIES", entries)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(rows, 12))
    vectors[5:9] = vectors[4]  # ties
    bad = [(rows, None), (rows + 1, [0.0] * 12), (rows + 2, [float("nan")] * 12), (rows + 3, [None] * 12)]
    table = spark.createDataFrame([*((n, v.tolist()) for n, v in enumerate(vectors)), *bad], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = total = 0
    for query in range(0, rows, 20):
        scores = vectors @ vectors[query]
        best = [int(n) for n in np.lexsort((np.arange(rows), -scores.round(12))) if n != query][:20]
        hits, total = hits + len({*best} & {*found[query]}), total + len(best)
    assert hits / total >= (1 if entries > 8 * rows else 0.9)


def test_nearest_vectors_are_found_among_many(spark, monkeypatch):
    """The depth follows from the vectors: a fixed one of 25 entries a table finds 62 % of the neighbours here."""
    monkeypatch.setattr(nearest_module, "ENTRIES", 200)
    depths, measure = [], nearest_module.probing_depth
    monkeypatch.setattr(nearest_module, "probing_depth", lambda *given: depths.append(measure(*given)) or depths[-1])
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(500, 64)), 40, axis=0) + rng.normal(size=(20_000, 64))
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in nearest(table, "vec_id % 50 = 0").collect()}
    scores = vectors[::50] @ vectors.T
    scores[np.arange(400), np.arange(0, 20_000, 50)] = -np.inf
    true = {(50 * query, int(n)) for query, row in enumerate(scores) for n in np.argsort(-row)[:20]}
    assert len(found & true) >= 0.9 * len(true)
    assert 25 < depths[0] < 0.05 * len(vectors)


PAGE = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>One
 two<br><p>Three <i>f</i>our</p><div class="comments"><p>Nice!</p></div><form>Name</form></article><footer>&copy;</footer>"""


def test_page_text_of_an_article(spark):
    rows = [(1, "http://a.example/x", PAGE), (2, None, None), (3, "x", "plain  text")]
    found = {row.page_id: row.text for row in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two\nThree four", 2: "", 3: "plain text"}


def test_repeated_branches_are_dropped_without_an_article(spark):
    """Nothing declares the template's line; only its repetition on the host gives it away."""
    html = "<body><div class=top><p>All rights kept here</p></div><div class=body><p>{}</p><p>{}</p></div></body>"
    rows = [(n, "http://b.example/", html.format(sentence(9), sentence(5))) for n in range(12)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all("rights" not in row.text and row.text.count("\n") == 1 for row in found)
    assert read_page("<p>a<p>b") == [("/p", "a"), ("/p", "b")]


def test_wrappers_of_the_main_text_stay(spark):
    """Class names that mention something beside the article, and an article element that isn't the main text."""
    story = [sentence(30), sentence(40)]
    text = "".join(f"<p>{one}</p>" for one in story)
    pages = [
        f'<div class="layout has-sidebar">{text}<div class="sidebar">Other news</div></div>',
        f'<div id="search-results"><article>{text}</article></div>',
        f"<form><nav>Home</nav><div>{text}</div></form>",
        f"<div>{text}</div><article>A teaser</article>",
    ]
    rows = [(n, f"http://{n}.example/", html) for n, html in enumerate(pages)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [row.text.split("\n") for row in found] == [story, story, story, [*story, "A teaser"]]


def test_asides_longer_than_the_article_go(spark):
    story, others = sentence(8), "".join(f"<p>{sentence(20)}</p>" for _ in range(6))
    pages = [
        f'<article><h1>News</h1><p>{story}</p><section class="comments">{others}</section></article>',
        f'<h1>News</h1><p>{story}</p><div id="comments"><article class="comment">{others}</article></div>',
        f"<nav>{others}</nav><h1>News</h1><p>{story}</p><footer>{others}</footer>",
        f'<body class="has-sidebar"><div class="with-sidebar"><h1>News</h1><p>{story}</p><aside>{others}</aside></div>',
    ]
    rows = [(n, f"http://{n}.example/", html, "x") for n, html in enumerate([*pages, f"<nav>{others}</nav>"])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [row.text for row in page_texts(table).orderBy("page_id").collect()] == [*[f"News\n{story}"] * 4, ""]


def test_broken_markup_is_read():
    assert read_page("<p>a<![foo[b]]>c<![if !IE]>d<![endif]><![[>e</p><![") == [("/p", "acde")]
    parts = ["<", "<!", "<![", "<![foo[", "]]>", ">", "<p", "</p>", "<!--", "-->", "--!>", "&#x110000;", "&#0;", "&amp", "<div class", '="', "a", " ", "<script>", "</", "<?", "<!doctype", "\0"]
    for _ in range(5000):
        read_page("".join(RNG.choices(parts, k=RNG.randint(1, 15))))


def test_menus_go_and_articles_served_many_times_stay(spark):
    menu = "".join(f"<li>{name}</li>" for name in ("Home", "News", "Sport", "Weather", "Contact"))
    story = [sentence(12) for _ in range(5)]
    page = "<div class=top>{}</div><div class=body>{}</div>"
    text = lambda parts: "".join(f"<p>{part}</p>" for part in parts)
    rows = [("http://few.example/", page.format(menu, text([sentence(9)]))) for _ in range(20)]
    rows += [("http://many.example/", page.format(menu, text([sentence(9)]))) for _ in range(250)]
    rows += [("http://copies.example/", page.format("", text(story)))] * 1000
    table = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "page_id long, url string, html string")
    for row in page_texts(table).collect():
        if "copies" in row.url:
            assert row.text.split("\n") == story
        else:
            assert "Sport" not in row.text and len(row.text.split()) == 9


def test_url_rules_and_model(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = ["http://A.Example.NET/en/1", "https://example.net/de", "http://notexample.net/en/", "http://net?x=/", "x", None, "http://x.org/a?b#c"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, UrlModel(None, None, 0.0)).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de", "net/", "block"),
        ("notexample.net", "/en/", "net/", "block"),
        ("net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("x.org", "/a", None, "allow"),
    ]


def test_url_trees_learn_from_labels(spark):
    urls = [(f"http://{word}.example/{n}" + "?a=1&b=2&c=3" * (n % 2), n % 2 == 1) for n, word in enumerate(WORDS[:200])]
    model = fit_urls(spark.createDataFrame(urls, "url string, blocked boolean"), rounds=2)
    new = spark.createDataFrame([(1, "http://new.example/7?a=1&b=2&c=3"), (2, "http://new.example/8")], "page_id long, url string")
    assert [row.verdict for row in judge_urls(new, [], model).orderBy("page_id").collect()] == ["block", "allow"]


def test_every_domain_keeps_its_labels(spark):
    """Made-up domains, of which about half are blocked throughout; nothing else tells them apart."""
    names = [f"{first}{second}.example" for first in WORDS[:40] for second in WORDS[40:80]]
    bad = dict(zip(dict.fromkeys(names), RNG.choices([True, False], k=len(names))))
    urls = [(f"http://{name}/{page}", blocked) for name, blocked in bad.items() for page in "abcd"]
    model = fit_urls(spark.createDataFrame(urls, "url string, blocked boolean"), rounds=2)
    new = spark.createDataFrame([(n, f"http://{name}/e") for n, name in enumerate(bad)], "page_id long, url string")
    assert len(bad) > 1200
    assert {row.host: row.verdict == "block" for row in judge_urls(new, [], model).collect()} == bad


@pytest.mark.parametrize("share", [1000, 3])
def test_hot_keys_join_like_others(spark, monkeypatch, share):
    monkeypatch.setattr(hot_keys, "SHARE", share)  # 3: one key is hot, the others are shuffled
    rows = spark.createDataFrame([(0 if number % 2 else number, number) for number in range(40)], "key long, place long")
    per_key = rows.where("key != 4").groupBy("key").agg(F.count("place").alias("n"), F.max("place").alias("last"))
    found = sorted(map(tuple, hot_keys.join_keys(rows, per_key, ["key"], 40).collect()))
    assert found == sorted((0, n, 39) if n % 2 or not n else (n, n, n) for n in range(40) if n != 4)


def test_owner_tasks_read_their_buckets_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 4)
    monkeypatch.setattr(exact_dedup, "OWNER_BYTES", 200)
    index = exact_dedup.hash_index(spark.createDataFrame([(n, f"text {n % 70}") for n in range(140)], "doc_id long, text string"))
    numbered = index.spread.withColumn("place", F.row_number().over(index.chain()))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    assert numbered.where("place = 1").count() == 70 and not [t for t in spark.catalog.listTables() if t.name.startswith("hash_index")]
