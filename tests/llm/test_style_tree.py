"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.markup import parse_page
from playmart.llm.style_tree import extract_main_texts
from tests.llm.support import generate_text, with_conflicting_columns

# {title}, {one} and {two} are the article; {fixed} and {few} are repeated boilerplate; {own} is page-specific noise.
LAYOUTS = {
    "semantic": "<header><h1>{fixed}</h1><nav><a href=/>{few}</a></nav></header><main><article><header>"
    "<h1>{title}</h1></header><p>{one}<div class=ad-slot>{own}</div><p>{two}<footer>{own}</footer></article>"
    "<section><article><p>{own} {own} {own} {own}</article></section></main><aside>{own}</aside>",
    "named": '<div class="page has-sidebar"><div id=cookieBanner>{few}</div><h1 class=entry-title>{title}</h1>'
    "<div class=entry><p>{one}</p><p>{two}</p></div><div id=comments><p>{own} {own} {own} {own}</p></div>"
    "<form><label>{own}</label></form></div>",
    "meaningless": "<div class=q1>{fixed}</div><div class=zx><h2>{title}</h2><p>{one}</p><p class=k>{fixed}</p>"
    "<p>{two}</p></div><div class=w>{few}</div><div class=v><a href=x>{own}</a></div><div>{fixed} 20{n}</div>",
    "flat": "<h1>{title}</h1><div class=m>{few}</div><div class=t><p>{one}<p>{two}</div><div class=n>{fixed}</div>",
    "untitled": "<div class=r>{own}</div><div class=s>{title}<br>{one}<br>{two}</div><div class=u>{own}</div>",
    "table": "<table><tr><td>{fixed}<tr><td><a href=1>{few}</a><td><h1>{title}</h1>{one}<br><br>{two}"
    "<tr><td>{fixed}</table>",
    "in_a_form": "<form><div>{fixed}</div><div><h1>{title}</h1><div>{one}</div><div>{two}</div></div></form>",
    "unmarked_comments": "<div class=a>{fixed}</div><div class=b><h1>{title}</h1><p>{one}</p><p>{two}</p></div>"
    "<div class=c><h3>{fixed}</h3><div class=d><p>{own}</p></div><div class=d><p>{own} {own} {own}</p></div></div>",
    "misleading_names": "<div class=sidebarLeft><div class=c3ad9><h1>{title}</h1><p>{one}<p>{two}"
    "<div class=sponsoredBox>{own} {own}</div></div></div><div id=ad2>{own} {own} {own}</div>",
    "anchored": "<div class=a>{fixed}</div><div><h1>{title}</h1><h2 id=related-work>{one}</h2><p>{two}</div>",
    "recurring_line": "<div><h1>{title}</h1><p>{one}</p><p>{fixed}</p><p>{two}</p></div>",
}


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted = extract_main_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    ).collect()
    return [row.text for row in sorted(extracted)]


def extract_blocks(page):
    return [
        text
        for _, text in sorted(
            item for node in parse_page(page) for item in node.blocks.items()
        )
    ]


def test_extracts_articles_from_sample(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in jobs.page_texts(spark, sample).collect()
    } == expected


def test_extracts_articles_across_layouts(spark):
    pages = []
    expected = []
    word_counts = {"title": 5, "one": 40, "two": 25}
    for name, layout in LAYOUTS.items():
        for n in range(30):
            article = {
                part: generate_text(f"{name} {n} {part}", n_words)
                for part, n_words in word_counts.items()
            }
            boilerplate = {
                "fixed": generate_text(name, 30),
                "few": generate_text(n % 2, 20),
                "own": generate_text(f"own {name} {n}", 25),
            }
            pages.append(
                (
                    f"https://{name}.example/{n}",
                    layout.format(n=n, **article, **boilerplate),
                )
            )
            expected.append("\n".join(article.values()))
    failed_hosts = {
        url.split("/")[2]
        for (url, _), a, b in zip(pages, extract_texts(spark, pages), expected)
        if a != b
    }
    assert not failed_hosts


def test_boilerplate_detection_is_per_host_and_ignores_duplicate_pages(spark):
    def make_page(n):
        return (
            f"<div>Served daily since long ago</div><div>{generate_text(n, 30)}</div>"
        )

    pages = [(f"HTTP://user@Many.example:80/{n}", make_page(n)) for n in range(3)] + [
        ("http://many.example", make_page(3))
    ]
    pages += [("http://one.example/", make_page(4)), (None, make_page(5))] + [
        ("http://copies.example/", make_page(6))
    ] * 9
    with_boilerplate = [
        f"Served daily since long ago\n{generate_text(n, 30)}" for n in (4, 5, *[6] * 9)
    ]
    assert (
        extract_texts(spark, pages)
        == [generate_text(n, 30) for n in range(4)] + with_boilerplate
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a  <b>b</b>c\n&amp;lt; &#233;&nbsp;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        (
            '<title>t</title><SCRIPT>"</p>"</script><!-- <p>x --><p title="a>b">1 < 2<style>s',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>d<svg/>e<p", ["a", "b", "c", "de"]),
        (
            "<p>a <span hidden><span>x</span>y</span><A class='big adSlot' href=z>buy</A>b",
            ["a b"],
        ),
        (
            "<p>a <button><div>Click</div></button> b<ins class=adsbygoogle>buy</ins> <ins>c</ins>",
            ["a b c"],
        ),
        (
            "<p><span class='address no-ads'>a</span> <span style='display: none'>b<p>c",
            ["a b", "c"],
        ),
        (
            "<svg><svg></svg><text>x</text></svg>a<template><template></template><p>y</template>",
            ["a"],
        ),
        ('<script src=/a/>x = 1</script>a<script src="b"/>b', ["ab"]),
    ],
)
def test_blocks_are_decoded_and_trimmed(page, blocks):
    assert extract_blocks(page) == blocks


FRAGMENTS = [
    "<div",
    "</p>",
    "<td>",
    "<li ",
    "<!--",
    "<script>",
    "</body>",
    "<b hidden>",
    "</b>",
    "<svg>",
    "</svg>",
]


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"<>/=\"' a&", *FRAGMENTS])))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert all(node.parent < i for i, node in enumerate(nodes))


def test_handles_edge_cases(spark):
    long_text, nested_html = (
        generate_text(0, 100_000),
        "<div>" * 20_000 + "deep &#" + "9" * 5000,
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", nested_html),
        (4, "u", long_text),
        (4, "u", long_text),
        (None, "v", "<nav>x"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    actual = sorted(
        (row.page_id or 0, row.text) for row in extract_main_texts(pages).collect()
    )
    assert actual == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, "deep \ufffd"),
        (4, long_text),
        (4, long_text),
    ]
    assert extract_main_texts(pages.limit(0)).collect() == []
