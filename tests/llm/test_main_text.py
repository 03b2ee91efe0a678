"""Test that extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re
import time

import pytest

from lotline.llm import jobs
from lotline.llm.main_text import extract_article_text
from tests.llm.samples import sort_rows, generate_text, read_rows
from tests.support.datasets import sorted_values

A, B, C, NOISE = (generate_text(seed, 40).replace(" ", ", ", 4) for seed in range(4))
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split())
    + "</ul>"
)
BOILERPLATE = f"""
    <header><h1>Site</h1>{LINKS}</header><div id="cookieNotice"><p>{NOISE}</p></div>
    <div class="left-sidebar"><div class="content"><p>{NOISE}<p>{NOISE}</div></div>
    <aside><p>{NOISE}</p></aside><div>{LINKS}</div><form><p>{NOISE}</p><button>Go</button></form>
    <section id="comments">{f"<article><p>{NOISE}</p></article>" * 9}</section>
    <footer><p>{NOISE}</p></footer>"""

TITLE = "<h1>Title</h1>"
BODY = f"<p>{A}<p>{B}<p>{C}</p>"
STORY = TITLE + BODY
REMARKS = f"<div><a href=/me>me</a><p>{NOISE}</div>" * 9
NESTED_DIVS = "".join(f"<div><div><p>{text}</div></div>" for text in (A, B, C))

LAYOUTS = {
    "article": f"<article><header><h1>Title</h1></header><p>{A}<p>{B}<p>{C}</article>",
    "named": f"<div class='post'><h1>Title</h1><div class=post-body><p>{A}<p>{B}<p>{C}</div></div>",
    "nameless": f"<div><div><h2>Title</h2><p>{A}</p><p>{B}</p><p>{C}</p></div></div>",
    "breaks": f"<table><tr><td>{LINKS}<td>Title<br>{A}<br/><br>{B}<hr>{C}</table>",
    "siblings": f"<div><h1>Title</h1><div class=x><p>{A}<p>{B}</div><div class=x>{C}</div></div>",
    "sections": f"<main><h1>Title</h1><section><p>{A}<p>{B}</section><ul><li>{C}</ul></main>",
    "wrapped": f"<form><div class='has-sidebar'><main>Title<p>{A}<p>{B}<p>{C}</main></div></form>",
    "state names": f"<div class=ad-free><article class=comments-open>{STORY}</article></div>",
    "misnamed wrapper": f"<div class=social-site><main>{STORY}</main></div>",
    "page in a form": f"<form><div>{STORY}</div><div class=footer>{NOISE}</div></form>",
    "sidebar layout": f"<div class=sidebar-right><div>{STORY}</div><div class=side>x</div></div>",
    "nameless comments": f"<div><div>{STORY}</div><div><h3>Comments</h3>{REMARKS}</div></div>",
    "comments within": f"<main>{STORY}<section><h3>9 Comments</h3>{REMARKS}</section></main>",
    "title apart": f"<div><div class=title>{TITLE}</div><div class=entry>{BODY}</div></div>",
    "post header": f"<div class=post-header>{TITLE}</div><div class=post-body>{BODY}</div>",
    "main header": f"<main><div class=site-header>Site</div><header>{TITLE}</header>{BODY}</main>",
    "headed links": f"<div id=content><div>{STORY}</div><div><h4>More</h4>{LINKS}</div></div>",
    "boxed parts": f"<div>{TITLE}{NESTED_DIVS}</div>",
    "interrupted": f"""<article><h1 id="related">Title</h1><p>{A}</p><div class="ad-slot">{NOISE}
        </div><p>{B}<span class="share">Share</span></p>{LINKS}<p hidden>x</p><script>if (a<b)
        write("</p><p>x")</SCRIPT ><!-- <p>x</p> --><p title="a>b">{C}</p></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    body = BOILERPLATE + LAYOUTS[layout] + BOILERPLATE
    page = f"<!DOCTYPE html><head><title>x</title></head><body>{body}"
    assert extract_article_text(page) == f"Title {A} {B} {C}"


@pytest.mark.parametrize(
    "page, text",
    [
        (f"{BOILERPLATE}<article><p>Of.</p></article>", "Of."),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>,\n\t then</p><p>next",
            "unbroken link, then next",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy &bogus; 1 < 2",
            "<b> &amp; éé © &bogus; 1 < 2",
        ),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("</div></b>stray<p>tags</span></p><!-- never closed <p>x", "stray tags"),
        ("<nav>menu</nav><footer>notice</footer>", ""),
        (f"<header><h1>Site</h1><p>{NOISE}</header>{BOILERPLATE}", ""),
        (f"<header><h1>Site</h1></header><div><p>{A}</div>", A),
        (
            f"<main><p>{A}<section><h2>Comments</h2><p>{B}</section></main>",
            f"{A} Comments {B}",
        ),
    ],
)
def test_handles_short_and_malformed_pages(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>x ", "<b>x </i>", "<a href='", "<!--", "<script>", "<", "<li>x"]
)
def test_parses_adversarial_pages_in_linear_time(unit):
    start = time.process_time()
    assert extract_article_text(unit * 30_000).count("x") == unit.count("x") * 30_000
    assert time.process_time() - start < 10


def test_page_texts_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted_values(jobs.page_texts(spark, sample_dir)) == sort_rows(expected)


def test_page_texts_preserves_edge_case_rows(spark, odd_corpus, empty_corpus):
    pages_df = jobs.page_texts(spark, odd_corpus)
    texts = [text for _, text in sorted_values(pages_df, "page_id", "text")]
    assert texts == ["<", "", "", "plain text", "twice", "twice", "", "a b", "&"]
    assert jobs.page_texts(spark, empty_corpus).collect() == []
