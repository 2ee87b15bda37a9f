import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import random_text, read_parquet_rows, make_partitioned_df
from tillhouse.llm import queries
from tillhouse.llm.extraction import (
    cluster_threshold,
    extract_pages,
    extract_main_text,
    gaussian_smooth,
)

# All pages in this file are synthetic test data.
ONE = random_text(60, 1)
TWO = random_text(45, 2)
OTHER = random_text(12, 3)
BODY = f"<p>{ONE}</p><h2>Part</h2><p>Short.</p><ul><li>a<li>b</ul><p>{TWO} <a href=x>link</a></p><p>End.</p>"
TEXT = f"Title {ONE} Part Short. a b {TWO} link End."
LINKS = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 6 + "</ul>"
MENU = " | ".join(["<a href='/'>Section</a>"] * 6)
COMMENTS = f"<div><b>Reader</b><p>{random_text(300, 4)}</p></div>" * 3
HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a='</p>'</script></head>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<aside>{OTHER}</aside><div class="adSlot">{OTHER}</div>
        <footer>{OTHER}</footer><article>{COMMENTS}</article></article><div>{COMMENTS}</div></main>""",
    "named boxes": f"""<div id="cookie-bar"><p>{OTHER}</p><button>OK</button></div><div class="layout has-sidebar">
        <div class="post"><h1>Title</h1>{BODY}</div><div class="sidebar"><p>{OTHER}</p></div>
        <div id="comments">{COMMENTS}</div></div><form><label>{OTHER}</label><input></form>""",
    "unnamed boxes": f"""<div>{LINKS}</div><div>{OTHER}</div><div><h1>Title</h1>{BODY}</div>
        <div><h3>More</h3>{LINKS}<p>{OTHER}</p></div><div><p>{OTHER}</p></div>""",
    "layout table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>{OTHER}<tr><td>{OTHER}</table>""",
    "title apart": f"""<div><h1>Title</h1><div class="x1">{BODY}</div></div><div class="x2">{OTHER}</div>""",
    "inside a form": f"""<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}<p hidden>{OTHER}</p></div></form>""",
    "flat": f"""<nav>{LINKS}</nav><h1>Title</h1>{BODY}<div>{OTHER}</div>""",
    "sections": f"""<div><h1>Title</h1><section><p>{ONE}</p><h2>Part</h2></section>
        <section><p>Short.</p>a<br>b<p>{TWO} link</p><p>End.</p></section></div><div>{OTHER}</div>""",
    "run-together names": f"""<div class="topnav">{OTHER}</div><article><h1>Title</h1>{BODY}
        <div class="adbox">{OTHER}</div><ol class="commentlist"><li>{COMMENTS}</ol></article>""",
    "harmless names": f"""<div class="thread commentary"><h1>Title</h1><div class="lead navy">{BODY}</div></div>""",
    "marked for machines": f"""<article><h1>Title</h1>{BODY}<div itemprop="comment">{OTHER}</div>
        <div role="alertdialog">{OTHER}</div></article>""",
    "comments under a heading": f"""<article><h1>Title</h1>{BODY}<h2>3 Comments</h2>{COMMENTS}</article>""",
    "announced boxes": f"""<div><h1>Title</h1><div><h4>Advertisement</h4><p>{OTHER}</p></div>{BODY}</div>
        <div><h3>Reader comments (1):</h3><p>{random_text(900, 5)}</p></div>""",
    "teasers between parts": f"""<article><h1>Title</h1><p>{ONE}</p><h2>Related articles</h2><h3>{OTHER}</h3>
        <p>{OTHER}</p><h2>Part</h2><p>Short. a b {TWO} link End.</p></article>""",
    "second-level title": f"""<div><h1>Site</h1></div><div>{MENU}</div><div><h2>Title</h2><div>{BODY}</div></div>""",
    "site name above": f"""<header><h1>Site</h1></header><div><h2>Title</h2><div>{BODY}</div></div>""",
    "closing table": f"""<div><h1>Title</h1><p>{ONE}</p><p>Part Short.</p>
        <table><tr><td>a<td>b {TWO}<tr><td>link<td>End.</table></div><table><tr><td>{OTHER}</table>""",
    "breaks": f"<div>{LINKS}</div><div>Title<br>{ONE}<br>Part Short. a b<br><br>{TWO} link<br>End.</div><p>{OTHER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(f"{HEAD}<body>{LAYOUTS[layout]}</body></html>") == TEXT


@pytest.mark.parametrize(
    "comment",
    [
        "<p><b>Reader</b> {}</p>",
        "<li><div>Reader</div><div>2 May</div><p>{}</p><a href='#'>Answer</a></li>",
        "<div><span>Reader</span><p>{}</p></div>",
    ],
)
@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<h2>Title</h2>"])
def test_prefers_short_article_over_long_unlabeled_comment_thread(title, comment):
    thread = comment.format(random_text(200, 4)) * 6
    assert (
        extract_main_text(
            f"<body><div>{title}<p>{TWO}</p></div><div>{thread}</div></body>"
        )
        == f"Title {TWO}"
    )


def test_prefers_article_in_inline_markup_over_notice():
    page = f"<div><p>{OTHER}</p><p>OK</p></div><div><p><span>{ONE}</span></p><p><font>{TWO}</font></p></div>"
    assert extract_main_text(page) == f"{ONE} {TWO}"


def test_handles_html_entities_inline_tags_and_whitespace():
    page = "<p> a&amp;lt;b &#233;&copy;\n\t un<b>bro</b>ken<!-- no --></p><pre>x\n  y</pre><p>open"
    assert extract_main_text(page) == "a&lt;b é© unbroken x y open"


def test_smoothing_assigns_short_line_between_long_lines_to_high_cluster():
    smoothed = gaussian_smooth(
        np.array([0, 1, 0, 0, 0, 90, 2, 90, 90, 0, 0, 0, 2.0]), sigma=1
    )
    assert np.flatnonzero(smoothed > cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
        9,
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <tr> <h1> <header> <article> </article> <section> "
            "</section> <button> </button> <nav> <form> <br/> <![x]> <!-- &#x110000; < word word word".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_extracts_every_article(spark, data_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, data_dir).collect()) == sorted(expected)


def test_edge_case_pages(spark):
    long_text = random_text(200_000, 0)
    schema = "page_id long, url string, html string"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{ONE}</nav>"),
    ]
    rows += [(3, "u", "😀"), (4, "u", "<div>" * 5_000 + long_text)]
    expected_texts = ["", "", "", "", "😀", long_text]
    expected = [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, expected_texts)
    ]
    assert Counter(
        extract_pages(make_partitioned_df(spark, rows, schema)).collect()
    ) == Counter(expected)
    assert extract_pages(make_partitioned_df(spark, [], schema)).collect() == []
