"""Tests for article extraction on synthetic pages with and without semantic markup."""

import html
import re

import pytest

from postlytics.llm import plans
from postlytics.llm.main_text import (
    BlockRules,
    BlockLabel,
    extract_article_text,
    extract_pages,
    resolve_labels_by_context,
)
from tests.llm.corpus import sort_rows
from tests.support import read_stored_rows

FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night, and the people of the town went to the hills."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["It was not until the end of the week that they were able to go home."] * 4
)
READER_COMMENT = " ".join(
    ["This is a remark that has been written by one of the readers of this site."] * 3
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nNobody was hurt.\nAfter\n{SECOND_PARAGRAPH}"
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>All the news of the day</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}"
    f"<footer>{READER_COMMENT}</footer></article><section><article><p>{READER_COMMENT}</p></article></section></main>"
    f"<aside><p>{READER_COMMENT}</p></aside><form><label>Mail</label><textarea>{READER_COMMENT}</textarea></form>",
    "class names": f"<div class='cookie-notice'>{READER_COMMENT}</div><div class='post has-sidebar'>{BODY}"
    f"<div class=adSlot>{READER_COMMENT}</div></div><div id='comments'><p>{READER_COMMENT}</p></div>",
    "no hints": f"<div>{LINKS}</div><div>Buy now</div><div>{BODY}</div><div>{LINKS}</div>"
    "<div>&copy; 2024 The Daily Example</div>",
    "unmarked comments": f"<div>{LINKS}</div><div>{BODY}</div><div><h3>2 comments</h3>"
    f"<div><b>ann</b><p>{READER_COMMENT}</p></div><div><b>bo</b><p>{READER_COMMENT}</p></div></div>",
    "unmarked notice": f"<div><p>{READER_COMMENT}</p><button>OK</button></div><div>{LINKS}</div>"
    f"<div><div>{BODY}</div><div>{LINKS}<p>{READER_COMMENT}</p></div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href='/i'>Imprint</a></table>",
    "page in a form": f"<form><div class='menu'>{LINKS}</div><div class='sidebar-layout'>{BODY}",
    "title in a header": "<article><header><h1>Flood</h1><p>By A. Writer</p></header>"
    + BODY.removeprefix("<h1>Flood</h1>"),
    "hidden": f"<title>{READER_COMMENT}</title><script>x = '</p>{READER_COMMENT}'</script><!-- <p>{READER_COMMENT} -->{BODY}"
    f"<p hidden>{READER_COMMENT}<div style='display: none'>{READER_COMMENT}</div><noscript>{READER_COMMENT}</noscript>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}", BlockRules()
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;<b>bo</b>ld </article>",
            "a&b <p> é bold",
        ),
        ("<article>a<br>b<br> <br>c<p><b>d<p>e</i></div></article>", "a b\nc\nd\ne"),
        ("<article><ul><li>a<li>b</ul><pre>c\n  d</pre>1 < 2", "a\nb\nc d\n1 < 2"),
        ("<article><p>a</p><p><a href=x>Read more</a></p><p>b <a href='cut", "a\nb"),
        ("<article><![odd]><p>a<svg><path/><text>no</text></svg>b &amp", "ab &"),
        (f"<nav>{LINKS}</nav><div class=cookies>{READER_COMMENT}</div>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        ("<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000, FIRST_PARAGRAPH),
    ],
    ids=[
        "references",
        "breaks",
        "lists",
        "cut off",
        "odd tags",
        "no article",
        "bare",
        "deep",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page, BlockRules()) == text


def test_decodes_numeric_character_references_of_any_length():
    page = f"<article>&#{'0' * 5000}65; &#{'9' * 5000};"
    assert extract_article_text(page, BlockRules()) == "A \ufffd"


def test_resolves_ambiguous_blocks_from_nearest_classified_neighbours():
    labels = {
        "+": BlockLabel.GOOD,
        "-": BlockLabel.BAD,
        "L": BlockLabel.LIKELY,
        "s": BlockLabel.SHORT,
    }
    keep_mask = resolve_labels_by_context(
        [labels[symbol] for symbol in "s+ss+s-L-sLs+L"]
    )
    assert "".join("+" if is_good else "-" for is_good in keep_mask) == "-++++-----++++"


def test_extracts_exact_article_text_from_stored_pages(spark, small_dir):
    expected = []
    for page in read_stored_rows(small_dir, "pages"):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            html.unescape(re.sub("<[^>]*>", "", p))
            for p in re.split("</?p>|</h1>", inner_html)
        )
        text = "\n".join(filter(None, (" ".join(part.split()) for part in parts)))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(plans.page_texts(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_preserves_rows_for_null_duplicate_and_long_pages(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, BODY, ""),
        (2, BODY, ""),
        (3, BODY * 3000, ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    texts = ["", "", ARTICLE, ARTICLE, "\n".join([ARTICLE] * 3000)]
    expected = [
        (row[0], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert list(map(tuple, extract_pages(pages).collect())) == expected
    assert extract_pages(pages.filter("page_id < 0")).collect() == []
