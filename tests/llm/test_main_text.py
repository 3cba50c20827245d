import itertools
import math
import os
import re
import time
from html import unescape

import pytest

from tierwell.llm import main_text as m

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="top">Site name</header><nav><ul><li><a href="/a">One</a><li><a href='/b>c'>Two</a></ul></nav>
<div class="cookie-notice">We use cookies</div>
<%s><h1>Head&shy;line &amp; more</h1><p>First  <b>bold</b>
text<br>goes on with quite a few words in it.<p>Second text &lt;tag&gt; also has some words for the reader.
<div class="ad">Buy now</div><form><label>Mail</label><input><button>Go</button></form><p>Last words of the story for today.</p>
<div id="comments"><p>I disagree with everything that was said here.</p></div></%s>
<aside>Other <a href="x">stories</a></aside><footer>&copy; 2020</footer><!-- <p>no</p> --></body></html>"""
MAIN = ("Head\xadline & more\n\nFirst bold text goes on with quite a few words in it.\n\n"
        "Second text <tag> also has some words for the reader.\n\nLast words of the story for today.")


@pytest.fixture(scope="module")
def model(spark, sf001):
    return m.train(spark.read.parquet(os.path.join(sf001, "pages.parquet")))


def test_messages_give_exact_marginals(model):
    page = m.parse("<div><p>one two three</p><ul><li><a>x</a></li></ul></div><footer>end</footer>")
    weights = [0.0] * len(page.nodes)
    total = 0.0
    for states in itertools.product((0, 1), repeat=len(page.nodes)):
        log = sum(model.features[f][s] for n, s in zip(page.nodes, states) for f in n.features if f in model.features)
        log += sum(model.pairs[states[n.parent]][s] for n, s in zip(page.nodes, states) if n.parent >= 0)
        total += math.exp(log)
        for i, s in enumerate(states):
            weights[i] += s * math.exp(log)
    assert model.marginals(page) == pytest.approx([w / total for w in weights], abs=1e-9)


@pytest.mark.parametrize("tag", ["article", "main", "div class='post-content'"])
def test_boilerplate_goes(model, tag):
    assert model.extract(PAGE % (tag, tag.split()[0])) == MAIN


@pytest.mark.parametrize("start, end", [
    ('<main class="content has-sidebar">', "</main>"), ('<article class="post comments-open category-cookies">', "</article>"),
    ('<div id="content" class="with-sidebar">', "</div>"), ('<form id="aspnetForm"><article>', "</article></form>"),
    ('<div class="page-header-fixed"><article>', "</article></div>"), ("<main id=content title=it's><div class=post-body>", "</div></main>")])
def test_names_of_state_and_wrappers_keep_the_article(model, start, end):
    assert model.extract((PAGE % ("article", "article")).replace("<article>", start).replace("</article>", end)) == MAIN


def test_form_around_the_whole_page(model):
    page = (PAGE % ("article", "article")).replace("<body>", "<body><form id='all'>").replace("</body>", "</form></body>")
    assert model.extract(page) == MAIN


def test_comments_in_articles_of_their_own_go(model):
    page = (PAGE % ("article", "article")).replace("<aside>", "<div id=comments><article class=comment-body><p>" + "I think so too. " * 9 + "</p></article></div><aside>")
    assert model.extract(page) == MAIN


@pytest.mark.parametrize("tail", ["<a" + ' b="c>" d' * 50_000, "<a " * 100_000, "<!" * 100_000, "<a b='" * 50_000, "<a b=\"" + "x=" * 100_000])
def test_time_grows_with_the_page(model, tail):
    start = time.process_time()
    assert model.extract("<article><p>Some words to keep here.</p></article>" + tail) == "Some words to keep here."
    assert time.process_time() - start < 2


@pytest.mark.parametrize("gone", ["</head>", "</head><body>"])
def test_head_without_end_tag(model, gone):
    page = PAGE % ("article", "article")
    assert gone in page and model.extract(page.replace(gone, "")) == MAIN


def test_text_ends_an_open_head():
    page = m.parse("<head><title>T</title><template><p>no</p></template>Words <b>without</b> a body")
    assert "".join(words for block in page.blocks for _, words in block) == "Words without a body"


def test_stored_articles(spark, sf001):
    """The stored pages keep their main text in one article element of plain blocks."""
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    rows = m.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for row in rows:
        inner = re.search(r"(?s)<article>(.*?)</article>", pages[row.page_id] or "<article></article>")[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert row.text == "\n\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


def test_odd_pages(spark, model):
    rows = [(1, None, "x"), (2, "", None), (3, "no markup at all", None), (4, "<" * 5000, None), (5, "<div>" * 3000 + "deep", None),
            (6, "<script>never closed", None), (7, "</p></div>", None), (None, "<p>" + "long text " * 50_000, None)]
    found = m.extract(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == texts[6] == texts[7] == "" and len(found) == len(rows)
    none = spark.createDataFrame([], "page_id long, html string")
    assert m.extract(none, m.train(none)).count() == 0
