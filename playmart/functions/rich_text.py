"""Sanitize full HTML documents, preserving safe links and balancing tags.

Balancing tags requires a stack, which no built-in expression offers, so this is the library's only
scalar Python UDF. For short plain values, use :func:`playmart.functions.text.sanitize`.
"""

import html
import html.entities
import re
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.text import ALLOWED_TAGS

# Allowlists of attributes per tag and of URL schemes for links.
ALLOWED_ATTRIBUTES = {"a": ("href", "title"), "abbr": ("title",), "acronym": ("title",)}
ALLOWED_SCHEMES = ("http", "https", "mailto")

# Tags that a browser reopens after an outer tag implicitly closes them.
_FORMATTING_TAGS = ("a", "b", "code", "em", "i", "strong")
_BLOCK_TAGS = ("blockquote", "li", "ol", "ul")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!doctype[^<>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'<>])*+)>""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_AMPERSAND = re.compile(
    r"&(?!#[0-9]{1,7};|#[xX][0-9A-Fa-f]{1,6};)(?P<entity>(?:[A-Za-z0-9]+;)?)"
)
_IGNORED_IN_URL = re.compile(r"[\x00-\x20\x7f-\xa0\s]")
_SCHEME = re.compile(r"((?:&#|[^/?#:])*+):")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sanitize_html(document: Column) -> Column:
    """Apply :func:`clean_html` to a column in Arrow batches, preserving nulls."""
    return F.pandas_udf(_clean_batch, "string")(document)


def _clean_batch(documents: pd.Series) -> pd.Series:
    return documents.map(clean_html, na_action="ignore")


def clean_html(document: str) -> str:
    """Balance allowed tags, strip unsafe attributes and comments, and escape everything else."""
    builder = _BalancedHtmlBuilder()
    offset = 0
    for match in _MARKUP.finditer(document):
        builder.text(document[offset : match.start()])
        offset = match.end()
        name = (match["name"] or "").lower()
        if name in ALLOWED_TAGS and match["end"]:
            builder.close(name)
        elif name in ALLOWED_TAGS:
            builder.open(
                name, f"<{name}{_sanitize_attributes(name, match['attributes'])}>"
            )
        elif name:
            builder.text(match[0])
    builder.text(document[offset:])
    return builder.finish()


def _escape_html(text: str) -> str:
    def escape_unknown_entity(match: re.Match) -> str:
        return (
            match[0]
            if match["entity"] in html.entities.html5
            else "&amp;" + match["entity"]
        )

    return (
        _AMPERSAND.sub(escape_unknown_entity, text)
        .replace("<", "&lt;")
        .replace(">", "&gt;")
    )


def _is_safe_link(url: str) -> bool:
    scheme = _SCHEME.match(_IGNORED_IN_URL.sub("", html.unescape(url)))
    return scheme is None or scheme[1].lower() in ALLOWED_SCHEMES


def _sanitize_attributes(tag: str, attributes: str) -> str:
    values: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        values.setdefault(
            name.lower(), _escape_html("".join(value_groups)).replace('"', "&quot;")
        )
    return "".join(
        f' {name}="{value}"'
        for name, value in values.items()
        if name in ALLOWED_ATTRIBUTES.get(tag, ())
        and (name != "href" or _is_safe_link(value))
    )


class _BalancedHtmlBuilder:
    """Build HTML in which every tag is closed and correctly nested."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._open: list[tuple[str, str]] = []
        self._depth: Counter[str] = Counter()
        self._blocks: list[str] = []
        self._interrupted: dict[str, str] = {}

    def text(self, text: str) -> None:
        if text:
            self._resume_formatting()
            self._parts.append(_escape_html(text))

    def open(self, name: str, start_tag: str) -> None:
        if name == "a" or (name == "li" and self._blocks[-1:] == ["li"]):
            self.close(name)
        if name in _BLOCK_TAGS:
            self._blocks.append(name)
        else:
            self._resume_formatting()
        self._push(name, start_tag)

    def close(self, name: str) -> None:
        if self._interrupted.pop(name, None) or not self._depth[name]:
            return
        while (inner_tag := self._pop())[0] != name:
            if inner_tag[0] in _FORMATTING_TAGS:
                self._interrupted[inner_tag[0]] = inner_tag[1]

    def finish(self) -> str:
        while self._open:
            self._pop()
        return "".join(self._parts)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._push(*self._interrupted.popitem())

    def _push(self, name: str, start_tag: str) -> None:
        self._open.append((name, start_tag))
        self._depth[name] += 1
        self._parts.append(start_tag)

    def _pop(self) -> tuple[str, str]:
        name, start_tag = self._open.pop()
        self._depth[name] -= 1
        if name in _BLOCK_TAGS:
            self._blocks.pop()
        self._parts.append(f"</{name}>")
        return name, start_tag
