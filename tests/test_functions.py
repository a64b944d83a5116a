"""Tests for column expressions. The malicious markup is synthetic test data."""

import re
from datetime import datetime, timedelta
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.functions.rich_text import ALLOWED_ATTRIBUTES, clean_html
from playmart.functions.text import ALLOWED_TAGS, fold, is_filled, sanitize
from playmart.functions.values import parse_user_id
from playmart.jobs import cleaning

FRAGMENTS = (
    [
        "<",
        ">",
        "&",
        ";",
        "#",
        "x",
        "1",
        "amp",
        " ",
        "\n",
        "é",
        '"',
        "'",
        "/",
        "<!--",
        "-->",
    ]
    + [
        "<b>",
        "</b>",
        "<B>",
        "<i>",
        "</i>",
        "<ul>",
        "</ul>",
        "<li>",
        "</li>",
        "</a>",
        "<script>",
    ]
    + ["<a href=", "<abbr title=", "javascript:", "https://example.org", " onclick="]
)
MARKUP = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_sanitize_escapes_all_but_entities_and_plain_allowed_tags(spark):
    cases = {
        None: None,
        "": "",
        "plain 'words' \"stay\"": "plain 'words' \"stay\"",
        "<script>run()</script>": "&lt;script&gt;run()&lt;/script&gt;",
        "R&B &amp; &#233; &#xE9; &a1;": "R&amp;B &amp; &#233; &#xE9; &a1;",
        "&; &#; &#xZ; &1a; &é;": "&amp;; &amp;#; &amp;#xZ; &amp;1a; &amp;é;",
        "<b>x</i><blockquote>": "<b>x</i><blockquote>",
        "<B><b ><a href=x><br>": "&lt;B&gt;&lt;b &gt;&lt;a href=x&gt;&lt;br&gt;",
        "<<b>>&lt;b>": "&lt;<b>&gt;&lt;b&gt;",
        "a<!-- x\ny -->b<!-- -->c-->": "abc--&gt;",
        "<!-->": "&lt;!--&gt;",
        "<!-- -->" + "<!--$1" * 100_000: "&lt;!--$1" * 100_000,
        "<!<!-- -->-- x -->": "&lt;!-- x --&gt;",
        "<<!-- -->b>&am<!-- -->p;": "<b>&amp;",
    }
    assert apply(spark, sanitize, cases) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(MARKUP, min_size=100, max_size=100))
def test_sanitize_is_idempotent(spark, texts):
    sanitized = apply(spark, sanitize, texts)
    assert apply(spark, sanitize, sanitized) == sanitized
    allowed_tag_pattern = re.compile(f"</?(?:{'|'.join(ALLOWED_TAGS)})>")
    assert not any(
        set("<>") & set(allowed_tag_pattern.sub("", text)) for text in sanitized
    )


def test_fold_normalizes_only_case_and_ascii_whitespace(spark):
    assert apply(spark, fold, ["\t Zoë \r\n ÉCLAIR ", "a b"]) == ["zoë éclair", "a b"]


def test_is_filled_accepts_space_but_not_empty_string_or_null(spark):
    assert apply(spark, is_filled, [" ", "", None]) == [True, False, False]


def test_user_ids_are_one_to_eighteen_ascii_digits(spark):
    assert apply(spark, parse_user_id, ["007", "0", "9" * 18]) == [7, 0, 10**18 - 1]
    malformed = ["", None, "9" * 19, "7\n", " 7", "+7", "-7", "7.0", "٧"]
    assert apply(spark, parse_user_id, malformed) == [None] * len(malformed)


def test_from_epoch_millis_supports_years_1_to_9999(spark):
    millis = [
        times.MIN_EPOCH_MILLIS - 1,
        times.MIN_EPOCH_MILLIS,
        -1,
        times.MAX_EPOCH_MILLIS,
        times.MAX_EPOCH_MILLIS + 1,
    ]
    assert apply(spark, times.from_epoch_millis, millis, "bigint") == [
        None,
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_match_python_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2018, 12, 31, 23, 59, 59, 999_000),
        datetime(2019, 3, 10, 2, 30),
        datetime(2021, 1, 3, 0, 0, 0, 1000),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]

    def extract_time_fields(timestamp):
        elapsed = times.seconds_between(times.time_literal(times.EPOCH), timestamp)
        fields = times.calendar_fields(timestamp).values()
        bucket = times.time_bucket(timestamp, 1800)
        return F.struct(
            *fields,
            times.hour_start(timestamp),
            times.week_start(timestamp),
            bucket,
            elapsed,
        )

    assert apply(spark, extract_time_fields, timestamps, "timestamp_ntz") == [
        (ts.hour, ts.day, ts.isocalendar().week, ts.month, ts.year, ts.weekday())
        + (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(ts.weekday()),
        )
        + (
            (ts - datetime.min) // timedelta(minutes=30),
            (ts - times.EPOCH).total_seconds(),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "document, expected",
    [
        ("a & b < c", "a &amp; b &lt; c"),
        ("&eacute; &#233; &unknown;", "&eacute; &#233; &amp;unknown;"),
        ("<!DOCTYPE html><!-- <b> -->x<!-- open", "x"),
        ('<div class="x">y</div>', '&lt;div class="x"&gt;y&lt;/div&gt;'),
        ("<B onclick=run()>x", "<b>x</b>"),
        ("x</b></ul>", "x"),
        ("<b><i>x</b>y</i>z", "<b><i>x</i></b><i>y</i>z"),
        (
            "<ul><li>a<li>b<ol><li>c</ul>",
            "<ul><li>a</li><li>b<ol><li>c</li></ol></li></ul>",
        ),
        ("<a href=/a>a<a href='#b'>b", '<a href="/a">a</a><a href="#b">b</a>'),
        (
            '<a href="https://example.org/?a=1&b=2">',
            '<a href="https://example.org/?a=1&amp;b=2"></a>',
        ),
        (
            """<abbr title='a "b" > c' href=/x>""",
            '<abbr title="a &quot;b&quot; &gt; c"></abbr>',
        ),
        ('<a href=" JaVa\tScript:run()" title=t>', '<a title="t"></a>'),
        ('<a href="&#106;avascript&colon;run()">', "<a></a>"),
        ('<a href="data:text/html,x" href="/second">', "<a></a>"),
        (f'<a href="&#{"0" * 5000}106;avascript:run()">', "<a></a>"),
    ],
    ids=lambda value: value[:30],
)
def test_clean_html(document, expected):
    assert clean_html(document) == expected


class SafeHtmlValidator(HTMLParser):
    """Parse HTML with an independent parser and assert that all tags are allowed and properly nested."""

    def __init__(self, document):
        super().__init__()
        self.stack = []
        self.feed(document)
        self.close()
        assert not self.stack

    def handle_starttag(self, tag, attributes):
        assert tag in ALLOWED_TAGS
        for name, value in attributes:
            assert name in ALLOWED_ATTRIBUTES[tag]
            assert name != "href" or not value.strip().lower().startswith("javascript:")
        self.stack.append(tag)

    def handle_endtag(self, tag):
        assert self.stack.pop() == tag

    def handle_comment(self, data):
        raise AssertionError("A comment survived.")


@settings(max_examples=1500, deadline=None, database=None)
@given(document=MARKUP)
def test_clean_html_is_safe_balanced_and_idempotent(document):
    cleaned = clean_html(document)
    SafeHtmlValidator(cleaned)
    assert clean_html(cleaned) == cleaned


def test_sanitize_rich_text_cleans_pages_and_preserves_links(spark, data_root):
    folder = data_root / "sf0.001"
    originals = {
        row.page_id: row.html
        for row in spark.read.parquet(f"{folder}/pages.parquet").collect()
    }
    pages = cleaning.sanitize_rich_text(spark, str(folder)).collect()
    assert len(pages) == len(originals)
    for page in pages:
        SafeHtmlValidator(page.html)
        assert page.html.count("<a href=") == originals[page.page_id].count("<a href=")
