"""Toxicity on held-out rows, and main text of made-up pages."""

from __future__ import annotations

import random

from llm.texts import ODD, documents, prose

from scorekit.llm import page_wrappers, toxicity
from scorekit.llm.page_wrappers import main_text


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    insults = ["grumblewort", "snotface", "vilemuck"]  # invented for this test
    rows, labels = [], []
    for i in range(600):
        words = prose(60, i).split(" ")
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(insults).upper() + "!"
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, rows)
    train = spark.createDataFrame([x for x in labels if x[0] % 5] + [(9999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, train)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, label in labels)
    assert {r.doc_id for r in toxicity.keep_clean(docs, model).collect()} == {i for i, label in labels if not label}
    odd = toxicity.score(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.5 for r in odd)


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["one", "two"])
    model = toxicity.train(docs, spark.createDataFrame([(0, 0)], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.0}


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li>menu<li>more</ul></nav><header>site</header>
<div class="cookie-notice">ok?</div><article><h1>A &amp; B</h1><script>var t="</p>";</script>{body}<form>mail</form></article>
<div id="comments"><article><p>first!</article></div><aside>side</aside><footer>&copy;</footer>"""


def test_article_text_along_host_wrappers(spark):
    bodies = ["<p><b>one<br>two</b>  three<p>four", "<ul><li>x</li><li>y</li></ul><p>z</p><!-- <p>no</p> -->", "", "<p>1 &lt; 2<div>in</div>"]
    rows = [(i, f"https://a.example/{i}", PAGE.format(body=b)) for i, b in enumerate(bodies)]
    rows += [(10, "https://b.example/", "<p>plain<p class=ad>buy"), (11, None, "text only"), (12, "https://a.example/", None), (13, "x", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A & B\n\none two three\n\nfour", 1: "A & B\n\nx\n\ny\n\nz", 2: "A & B", 3: "A & B\n\n1 < 2\n\nin", 10: "plain",
                   11: "text only", 12: "", 13: ""}


def texts_of(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_pages_without_article_keep_their_text(spark):
    article, plain = "<nav>menu</nav><article><p>{}</article>", "<nav>menu</nav><div class=content><p>{}</div><footer>end</footer>"
    urls = ["https://a.example/", None, "b.example/x"]
    rows = [(2 * i + j, url, page.format(f"text {i} {j}")) for i, url in enumerate(urls) for j, page in enumerate((article, plain))]
    assert texts_of(spark, rows) == {2 * i + j: f"text {i} {j}" for i in range(3) for j in range(2)}


def test_deeply_nested_pages_are_whole(spark):
    inner = "<div>" * 130 + "deep" + "</div>" * 130
    rows = [(0, "https://a.example/", f"<div><article><p>first</p>{inner}<p>last</article></div>"),
            (1, "https://a.example/", "<nav>menu</nav>" + "<div>" * 5000 + "<article><p>text</article>")]
    assert texts_of(spark, rows) == {0: "first\n\ndeep\n\nlast", 1: "text"}


def test_slots_tell_articles_from_template(spark):
    page = """<div class="has-sidebar"><div class="text"><h2 class="section-header">Heading {0}</h2><p>A text of its own, number {0}</div>
    <div class="box">The same on every page</div><div class="sidebar">side {0}</div></div>"""
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(5)]
    rows += [(i, f"https://b.example/{i}", f"<article><p>One text at several addresses<p>{i}</article>") for i in range(5, 9)]
    rows += [(9, None, page.format(9).replace('"text"', '"main"'))]
    got = texts_of(spark, rows)
    assert [got[i] for i in range(5)] == [f"Heading {i}\n\nA text of its own, number {i}" for i in range(5)]
    assert [got[i] for i in range(5, 9)] == [f"One text at several addresses\n\n{i}" for i in range(5, 9)]
    assert got[9].startswith("Heading 9\n\nA text of its own, number 9")


def test_shapes_of_a_host_are_merged_in_small_groups(spark, monkeypatch):
    merge = page_wrappers.merge

    def merge_few(shapes):
        assert len(shapes) <= 30
        return merge(shapes)

    monkeypatch.setattr(page_wrappers, "GROUP", 4, raising=False)
    monkeypatch.setattr(page_wrappers, "merge", merge_few)
    names = [a + b for a in "abcdefghijklmn" for b in "abcdefghijklmn"]
    pages = spark.createDataFrame([("https://a.example/", f"<div class={n}>text</div>") for n in names], "url string, html string")
    (wrapper,) = page_wrappers.infer_wrappers(pages).collect()
    assert all(f'"div {n}"' in wrapper.shape for n in names)


def test_nothing_inside_an_article_is_lost(spark):
    recipe = "<nav>menu</nav><article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>salt<li>thing {0}</ul><h2>Method</h2><p>Serve warm.</article>"
    parts = """<article><section id="related-work"><p>Earlier work</section><div class="search-algorithms">Trees</div><p>a<svg class="icon"/>b
    <p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<section id=discussion>It works</section><div class="related-posts">more</div>
    <div class="share buttons">send</div></article>"""
    rows = [(i, f"https://a.example/{i}", recipe.format(i)) for i in range(6)] + [(9, "https://b.example/", parts)]
    got = texts_of(spark, rows)
    assert all(got[i] == f"Dish {i}\n\nIngredients\n\nsalt\n\nthing {i}\n\nMethod\n\nServe warm." for i in range(6))
    assert got[9] == "Earlier work\n\nTrees\n\nab\n\nso x=2 holds\n\nIt works"
    # A page gives the same text alone as among others.
    assert texts_of(spark, rows[:1]) == {0: got[0]}
    assert texts_of(spark, [(i, f"https://a.example/{i}", recipe.format(0)) for i in range(4)]) == dict.fromkeys(range(4), got[0])


def test_pages_of_very_many_blocks_and_none(spark):
    pages = ["<article>" + "".join(f"<{tag}>{i}</{tag}>" for i in range(20_000) for tag in tags) + "</article>" for tags in (["h2", "p"], ["p", "pre"])]
    rows = [(i, "https://a.example/", page, "x") for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text(table).collect()}
    assert got == dict.fromkeys(range(2), "\n\n".join(str(i // 2) for i in range(40_000)))
    assert main_text(table.limit(0)).count() == 0


def test_sequences_of_any_length_are_aligned_in_full():
    def longest(one, other):
        table = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i in reversed(range(len(one))):
            for j in reversed(range(len(other))):
                table[i][j] = 1 + table[i + 1][j + 1] if one[i] == other[j] else max(table[i + 1][j], table[i][j + 1])
        return table[0][0]

    draw = random.Random(5)
    for size in (0, 1, 2, 7, 40, 1100):
        one, other = ([draw.choice("abcdefgh") for _ in range(n)] for n in (size, size + size // 9))
        found = list(page_wrappers._matches(one, other))
        assert all(one[i] == other[j] for i, j in found)
        assert found == sorted(found) and len({i for i, _ in found}) == len({j for _, j in found}) == len(found) == longest(one, other)
