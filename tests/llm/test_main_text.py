"""Test main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.main_text import find_dense_runs, main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text

HEADLINE = "A headline"
PARAGRAPHS = [
    " ".join(generate_text(n, num_words).split())
    for n, num_words in enumerate([70, 2, 90, 50, 3])
]
ARTICLE = "\n\n".join([HEADLINE, *PARAGRAPHS])

MENU = "<ul>" + '<li><a href="/x?a>b">Section</a>' * 6 + "</ul>"
BLURB = generate_text("blurb", 25)


def make_article_html(paragraph_template="<p>{}</p>", interruption=""):
    blocks = [paragraph_template.format(text) for text in PARAGRAPHS]
    return "".join([f"<h1>{HEADLINE}</h1>", *blocks[:3], interruption, *blocks[3:]])


PAGES = {
    "marked by elements": f"""<header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><p>{BLURB}
        <main><article>{make_article_html(interruption=f"<aside>{BLURB}</aside><form>{BLURB}</form>")}
        <footer>{BLURB}</footer></article><section>{BLURB}</section></main>""",
    "marked by names": f"""<div id=cookieNotice>{BLURB}</div><div class="post has-sidebar">
        {make_article_html(interruption=f'<div class="ad-slot"><div><div>{BLURB}</div></div></div>')}
        <div class='comments'>{f"<article><p>{BLURB}</p></article>" * 20}</div></div>""",
    "marked by roles": f"""<div><h1>Site</h1><p>{BLURB * 20}</div><div role="main">{make_article_html()}</div>
        <p>{BLURB}</p>""",
    "with a header of its own": f"""<div class="site-header"><h1>Site</h1></div><div><header
        class="entry-header"><h1>{HEADLINE}</h1></header><p>{"<p>".join(PARAGRAPHS)}</div>""",
    "not marked": f"""<div><div>{MENU}</div><div><p>{BLURB}</p></div></div>
        <div><div>{make_article_html()}</div></div><div><div><p>{BLURB}</p></div><div>{MENU}</div></div>""",
    "blocks side by side": f"""<div>{MENU}</div><div>{BLURB}</div><div>{make_article_html()}</div>
        <div>{BLURB}</div><div>(c) Nobody</div>""",
    "with long unmarked comments": f"""<div>{MENU}</div><div>{make_article_html()}</div>
        <div>{f"<div><p>A reader</p><p>{BLURB * 12}</p></div>" * 5}</div>""",
    "headline set apart": f"""<div>{MENU}</div><div><div><h1>{HEADLINE}</h1></div>
        <div><p>{"<p>".join(PARAGRAPHS)}</div></div>""",
    "beside marked teasers": f"<div>{make_article_html()}</div>"
    + f"<article>{BLURB}</article>" * 3,
    "with nested replies": f"<article>{make_article_html()}{f'<article>{BLURB}</article>' * 3}</article>",
    "in sections": f"<section>{make_article_html(interruption='</section><section>')}</section>",
    "in a table": f"<table><tr><td>{MENU}<td>{make_article_html()}<td>{MENU}</table>",
    "paragraphs as boxes": f"<div>{MENU}</div><div>{make_article_html('<div>{}</div>')}</div>",
    "parted by breaks": f"<div>{make_article_html('{}<br> <BR/>')}</div>",
    "never closed": f"<NAV>{MENU}</NAV></div><ARTICLE>{make_article_html('<p><b>{}<br>')}<p hidden>{BLURB}",
    "inside a form": f'<form><div class="sidebar-left">{make_article_html()}<nav>{BLURB}</nav></div></form>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><title>A <p> title</title><script>s = "</p><p>x"</script><!-- <p>y -->'
    assert main_text(f"{head}<style>p > a {{}}</style>{PAGES[layout]}") == ARTICLE


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p>\n a &lt;b&gt;\t&amp;amp;&nbsp; caf&#233;<i>s</i> 1 < 2<br><a href=x>link</a> </p>"
    assert main_text(page) == "a <b> &amp; cafés 1 < 2 link"


def test_dense_run_spans_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 90, 0, 0, 70, 4, 0, 0, 0, 30]
    assert list(find_dense_runs(lengths, window_lines=3, surge_chars=80)) == [(2, 10)]


def test_handles_edge_case_pages(spark, make_corpus):
    long_page = "<div>" * 20_000 + "<p>word" * 50_000
    pages = [None, "", "<nav>Home</nav>", "bare 🙂", "<p>cut <a href='", long_page]
    texts = ["", "", "", "bare 🙂", "cut", "\n\n".join(["word"] * 50_000)]
    rows = [{"page_id": n or None, "html": page} for n, page in enumerate(pages)] * 2
    expected = [(n or None, None, text, len(text)) for n, text in enumerate(texts)] * 2
    assert_same_rows(queries.page_texts(spark, make_corpus(pages=rows)), expected)


TAG_SOUP = '<p> </p> <div> </div> <article> </article> <nav> <a> <li> <br> <!-- <script> < " x &#x'


@settings(deadline=None)
@given(st.lists(st.sampled_from([*TAG_SOUP.split(), " ", "9" * 5_000, "&#"])))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )
