"""Test article extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pathcredit.llm import jobs, page_blocks
from pathcredit.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from pathcredit.llm.tables import read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

PRIOR = list(PRIOR_WEIGHTS.values())
FIRST, SECOND, OTHER = (generate_text(seed, 60) + "." for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
ARTICLE = "\n\n".join(["Title", FIRST, "Part", "one", "two", SECOND, "End."])
LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a></ul>"
HTML_FRAGMENTS = (
    '< > </ <! <![ <!-- &# ; p li a td tr svg x " = / ] <h1> <form> <article>'.split()
)
HTML_FRAGMENTS += ["7" * 5000, "&#" + "7" * 5000, " class=ad>"]

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav>
        <main><article>{BODY}<aside>{OTHER}</aside><form><p>{OTHER}</form></article>
        <section id=comments><article><p>{OTHER * 9}</article></section></main><footer>{OTHER}""",
    "classes": f"""<body class=has-sidebar><div class=cookieNotice>{OTHER}</div>
        <div class="page with-sidebar"><div>{BODY}<div class=ad-slot>{OTHER}</div></div></div>
        <div class=user_comments><p>{OTHER}</div>""",
    "bare": f"""<div>{LINKS_HTML}</div><div>We use cookies. Accept them?</div><div>{BODY}</div>
        <div><h3>3 replies</h3>{f"<div><b>Ann</b><p>{OTHER}</div>" * 3}</div><div>© Site</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY}<td>Buy now<br>{LINKS_HTML}<tr><td>Imprint</table>",
    "in a form": f"<form><nav>{LINKS_HTML}</nav><div>{BODY}</div><button>Send</button></form>",
    "blog": f"""<article class="post tag-cookies has-comments"><div class=entry-header>
        {BODY.replace("</h1>", "</h1><p>Posted on Monday</p></div>")}</article>
        <ol class=comment-list><li>{OTHER * 9}</ol>""",
    "sections": f"""<div>{LINKS_HTML}</div>
        <div><section>{BODY.replace("<h2>", "</section><section><h2>")}</section></div>""",
    "long thread": f"<div>{BODY}</div><div>{f'<div><b>Ann</b><p>{OTHER}</div>' * 40}</div>",
    "cut off": f"<nav>{LINKS_HTML}</nav><article>{BODY}{'<a hr' * 50_000}",
    "teasers": f"""<article>{BODY}</article><div><article><h3><a href=/c>Next story</a></h3>
        </article></div><div><div><article><p>Nice post, thanks.</article></div></div>""",
    **{
        wrapper: f"<{wrapper}><article>{BODY.replace('h1', 'h2')}</article><div>{LINKS_HTML}</div>"
        for wrapper in ("form id=aspnetForm", "div class=content-sidebar-wrap")
    },
    **{
        name: f"<article>{BODY.replace('<h2>', f'<section id={name}><h2>')}</section></article>"
        for name in ("discussion", "related-work", "side-effects")
    },
    "lead": f"<article><header>{BODY.replace('<h2>', '</header><h2>')}</article>",
    "code": f"<article>{BODY.replace('<p>End.', '<pre><span class="token comment">End.')}",
    "inline advert": f"<article>{BODY}<span class=ad> Buy <b>now</b></span>",
    "comments inside": f"<article>{BODY}<section id=comments><h2>Comments</h2><p>{OTHER * 9}",
}


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    return train_block_classifier(read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learned):
    assert learned != PRIOR
    assert extract_page_text(LAYOUTS[layout], PRIOR) == ARTICLE
    assert extract_page_text(LAYOUTS[layout], learned) == ARTICLE


@pytest.mark.parametrize(
    "wrapper",
    ["<div class='layout {0}-right'><article>", "<article class={0}>", "<div id={0}>"],
)
def test_keeps_article_with_boilerplate_class_or_id(wrapper):
    for word in page_blocks._BOILERPLATE_WORDS | page_blocks._AMBIGUOUS_WORDS:
        prefix = f"<nav>{LINKS_HTML}</nav><div><div>Weather: fair</div></div><div>{wrapper.format(word)}"
        assert extract_page_text(prefix + BODY.replace("h1", "h2"), PRIOR) == ARTICLE
        assert extract_page_text(prefix + FIRST, PRIOR) == FIRST


def test_drops_isolated_link_but_keeps_link_between_paragraphs():
    link = "<p><a href=/source>the source</a></p>"
    assert extract_page_text(f"<div>{link}</div>", PRIOR) == ""
    page = f"<div><p>{FIRST}</p>{link}<p>{SECOND}</p></div>"
    assert extract_page_text(page, PRIOR) == f"{FIRST}\n\nthe source\n\n{SECOND}"


def test_decodes_entities_and_collapses_whitespace():
    page = """<article><p> a &amp;lt; <b>b</b>c&#233;&nbsp;\n<br>d<!-- e --><script>"</p>"</script>
        <span hidden>f</span> 1 < 2</p><p> </p><div style="display: none">g</div>h &amp"""
    assert extract_page_text(page, PRIOR) == "a &lt; bcé d 1 < 2\n\nh &"
    char_refs = f"&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};"
    assert (
        extract_page_text(f"<article title='{char_refs}'>{char_refs}", PRIOR)
        == "\ufffd A \ufffd"
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments), PRIOR), str)


def test_handles_edge_case_pages(spark):
    long_html = "<article>" + "<div>" * 3000 + "<p>Again.</p>" * 20_000
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{LINKS_HTML}"),
        (4, "u", long_html),
    ]
    pages += [(None, "u", "Just words.")] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "page_id bigint, url string, html string")
    )
    texts = ["", "", "", "\n\n".join(["Again."] * 20_000), "Just words.", "Just words."]
    assert_same_rows(
        extract_main_text(pages_df),
        [(*page[:2], text) for page, text in zip(pages, texts)],
    )


def test_extracts_article_from_every_sample_page(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_tuples(read_table(spark, medium_dir, "pages")):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.main_text(spark, medium_dir), expected)
