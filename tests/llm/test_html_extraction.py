"""Leaf blocks of odd markup, and the field's accuracy on pages held out from training."""

import itertools
import re
import time
from html import unescape

from spotflow.llm.html_extraction import Field, default_field, extract_text, features, labelled_pages, leaf_blocks, main_text


def test_leaf_blocks():
    html = """<title>t</title><script>var t="</p>";</script><!-- <p>c</p> --><p>a&amp;b &lt;\n c<b>d</b><p title="x>y">e<br>f
    <ul><li>g<li>h</ul>i<style>p{}</style><p clas"""
    assert [b.text for b in leaf_blocks(html)] == ["a&b < cd", "e f", "g", "h", "i"]
    assert leaf_blocks("") == [] == leaf_blocks("<p>") == leaf_blocks("<script>x")


def test_hidden_elements_end():
    texts = lambda html: [b.text for b in leaf_blocks(html)]
    article = "<article><p>one</p><p>two <svg><title>t</title><path/></svg>words</p></article>"
    shown = ["one", "two words"]
    assert texts(f'<svg class="x"/>{article}<svg><text>t</text></svg>') == shown
    assert texts(f"<button>Menu{article}") == shown
    assert texts(f"<div><button>Menu</div>{article}<button>More</button>") == shown
    assert texts(f"<select><option>a<option>b{article}") == shown
    assert texts(f"<object><object><p>a</p></object><p>b</p></object>{article}") == shown
    assert texts(f"<noscript><div><p>a</div></noscript>{article}<iframe src='x'>") == shown
    assert texts("<p>a <button>b</p>c</button>") == ["a", "c"]
    for empty in ("<title/>", "<style/>", "<script href='x'/>", "<title>t"):
        assert texts(f"<svg>{empty}<path/></svg>{article}<style>p{{}}</style>") == shown
    assert texts(f"<svg>{article}<script>'<!--'</script><button>a</button><p>b</p>") == [*shown, "b"]


def test_held_out_accuracy():
    right = total = 0
    for html, labels in labelled_pages(200, seed=99):
        blocks = leaf_blocks(html)
        assert len(blocks) == len(labels)
        found = default_field().decode([default_field().score(features(b)) for b in blocks])
        right += sum(map(int.__eq__, found, labels))
        total += len(labels)
    assert right / total > 0.97


def test_decoding_finds_the_best_labels():
    field, scores = Field(), [0.3, -1.0, 0.4, 2.0, -0.2]
    field.steps = [[0.5, -0.7], [-0.1, 0.6]]
    value = lambda labels: sum(s * x for s, x in zip(scores, labels)) + sum(field.steps[a][b] for a, b in itertools.pairwise(labels))
    assert tuple(field.decode(scores)) == max(itertools.product((0, 1), repeat=5), key=value)


def test_article_only(spark):
    html = """<body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now, it is cheap.</div><article><h1>Title</h1>
    <p><b>Title<br><p>A text of some words &amp; more.</p><p>Be.</p></article><section class="comments"><p>I don't agree with this at all.</p></section>
    <footer>&copy; a &middot; Some words.</footer>"""
    rows = [(1, "u", html, "x"), (2, None, None, "x"), (2, None, "", "x"), (3, "u", "plain words only, without any markup.", "x")]
    found = {r.page_id: tuple(r) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    text = "Title\n\nTitle\n\nA text of some words & more.\n\nBe."
    assert found[1] == (1, "u", text, len(text))
    assert found[2] == (2, None, "", 0)
    assert main_text("", default_field()) == ""


def test_long_pages_of_unclosed_tags_take_seconds():
    began = time.monotonic()
    for tag in ("<div class='a{}'>", "<b>", "<p><i>", "<li>"):
        one = f"{tag.format('x')}word "
        html = "".join(f"{tag.format(chr(97 + i % 26) * (i % 9))}word " for i in range(1_000_000 // len(one)))
        assert main_text(html, default_field()).count("word") <= 1_000_000 // len(one)
    assert time.monotonic() - began < 60


def test_comments_end_where_browsers_end_them():
    for comment in ("<!-->", "<!--->", "<!-- a --!>", "<!-- > -->", "<!---->"):
        assert [b.text for b in leaf_blocks(f"<p>one</p>{comment}<p>two</p>")] == ["one", "two"]


#: Hand-written pages, made up for the test, in layouts that the training pages don't have. Lines
#: that start with "+" are the article; each holds one block.
PAGES = {
    "news": """
<div class="page"><div class="masthead"><a href="/">The Daily Example</a><a href="/in">Sign in</a></div>
<div class="cols"><article itemscope>
+<h1>Bridge reopens after two years</h1>
+<p class="byline">By A. Writer</p>
+<p>The old bridge over the river opened to traffic on Monday, two years after it was closed.</p>
+<div class="quote">We never thought that it would take this long, said a neighbour.</div>
+<h3>Related</h3>
+<p>A second bridge further north is related to the same plan and should be ready next spring.</p>
</article><div class="col-side"><h4>Most read</h4><ul><li><a href="/1">Ten walks by the sea</a></li><li><a href="/2">Rain again</a></li></ul><p>Get our best stories every week.</p></div></div>
<footer><p>All content belongs to The Daily Example.</p></footer></div>""",
    "blog": """
<div id="wrapper"><header class="site-header"><p class="site-title"><a href="/">My garden</a></p><p>Notes on plants</p></header>
<div id="primary"><main><article class="hentry"><div class="entry-content">
+<h2>How to grow beans</h2>
+<p>Beans like the sun. Plant them in May, when the nights are no longer cold.</p>
+<ol><li>Dig a small hole for every seed.</li>
+<li>Water them well.</li></ol>
+<h3>Soil</h3>
+<p>Any soil will do, <em>but</em> add some <a href="/compost">compost</a> if it is poor.</p>
</div></article><div id="comments" class="comments-area"><h3>Two thoughts</h3><ol class="comment-list"><li><p>Mine died within a week, sadly.</p></li></ol></div></main></div>
<div id="secondary" class="widget-area"><div class="widget"><h3>Archives</h3><ul><li><a href="/05">May</a></li><li><a href="/06">June</a></li></ul></div></div></div>""",
    "manual": """
<body><nav class="toc"><a href="#a">Install</a> <a href="#b">Run</a></nav><main><section id="a">
+<h1>Install</h1>
+<p>Unpack the archive into a folder of your choice, then open a terminal there.</p>
+<pre>tar xf tool.tar</pre>
+<dl><dt>prefix</dt>
+<dd>The folder that programs are copied to.</dd></dl>
</section><section id="b">
+<h2>Run</h2>
+<p>Start the tool by its name. It prints a short help text when no file is given.</p>
</section></main><form><p>Was this page helpful to you?</p><button>Yes</button></form></body>""",
    "table layout": """
<body bgcolor="white"><table width="100%"><tr><td class="left-column"><a href="/">Home</a><br><a href="/trips">Trips</a><br><a href="/mail">Write to me</a></td><td class="main">
+<h1>A trip to the lakes</h1>
+<p>We left early, before the sun was up, and reached the first lake at nine.</p>
+<p>The water was cold. Nobody swam.</p>
+<h4>Day two</h4>
+<p>Rain all day; we played cards &amp; slept.</p>
</td></tr></table><div class="copyright">&copy; 1999 the author</div></body>""",
    "shop guide": """
<div id="app"><div class="topbar"><a href="/cart">Cart</a> <a href="/me">Account</a></div><div class="cookie-notice"><p>We use cookies to make this site work.</p></div>
<div class="layout"><div class="post-body">
+<h1>Choosing a tent</h1>
+<div class="summary">Three questions decide which tent suits you.</div>
+<h2>How many people?</h2>
+<p>Take a tent for one person more than you are, so that the bags fit in too.</p>
+<blockquote>Nobody ever wished for a smaller tent.</blockquote>
</div><aside class="rail"><div class="ad-slot"><p>Tents from 49, only this week!</p></div></aside></div>
<div class="recommended"><h3>You may also like</h3><a href="/a">Sleeping bags</a><a href="/b">Stoves</a></div></div>""",
}


def test_hand_written_pages_keep_the_article_and_nothing_else():
    for name, page in PAGES.items():
        lines = page.splitlines()
        article = [" ".join(unescape(re.sub("<[^>]+>", "", line[1:])).split()) for line in lines if line.startswith("+")]
        html = "\n".join(line.removeprefix("+") for line in lines)
        assert main_text(html, default_field()).split("\n\n") == article, name
