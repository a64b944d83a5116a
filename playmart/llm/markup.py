"""Parse an HTML page into a tree of containers, each with its own text blocks.

Paragraphs, headings and list items without a class or id do not become nodes; their text belongs to
the enclosing container. Malformed markup is parsed on a best-effort basis, in linear time.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

# Layout elements, followed by elements that only start a new text block.
_CONTAINERS = set(
    "address article aside center details dialog div dl fieldset figure footer form header"
    " main menu nav ol section table td th ul".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "blockquote caption dd dt figcaption legend li p pre summary tr".split()
)
_BREAKS = {"br", "hr", "body"}
# Inline elements: embedded ones never contribute body text, while the others usually do.
_EMBEDDED = {"button", "object", "svg", "template"}
_INLINE = _EMBEDDED | set("a b em font i ins label small span strong sub sup".split())
# Elements with optional end tags, mapped to the open elements that their start tag closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

_TAG_BODY = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+"""
_TOKEN = re.compile(
    r"(?P<text>[^<]+)"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(?P<unseen>script|style|title|noscript|textarea|select|iframe|video|audio|canvas)"
    rf"""(?=[\s>]){_TAG_BODY}(?<![\s"']/)>.*?(?:</(?P=unseen)\s*>|\Z)"""
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY})>?"
    r"|<[!?/][^>]*+>?"
    r"|(?P<bare><)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# These character references are not valid code points and can exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(
    r"(?<!\S)(?:ads?|adsbygoogle|advert[a-z]*|sponsored)(?![a-z0-9])"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")


@dataclass(slots=True)
class Node:
    """A container element in the page tree.

    ``names`` holds its class, id and role. ``blocks`` holds its direct text blocks, keyed by position
    in the page, and ``layout`` lists the tags of those blocks and of its child nodes.
    """

    parent: int
    tag: str
    names: str = ""
    hidden: bool = False
    has_title: bool = False
    n_linked: int = 0
    blocks: dict[int, str] = field(default_factory=dict)
    layout: list[str] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Return the page's container nodes, with the root first and parents before their children."""
    nodes = [Node(-1, "body")]
    stack = [("body", 0)]
    open_counts = Counter()
    text_buffer, in_link = [], False

    def flush_block(position: int) -> None:
        if block := " ".join("".join(text_buffer).split()):
            tag, node_index = stack[-1]
            nodes[node_index].blocks[position] = block
            nodes[node_index].layout.append(tag)
            nodes[node_index].has_title |= tag == "h1"
        text_buffer.clear()

    def close_element() -> str:
        tag, _ = stack.pop()
        open_counts[tag] -= 1
        return tag

    tokens = _extract_visible_tokens(html.removeprefix("\ufeff"))
    for position, (text, end, tag, attributes) in enumerate(tokens):
        if text:
            text_buffer.append(
                unescape(_OVERSIZED_CHAR_REF.sub("&#0", text) if "&#" in text else text)
            )
            nodes[stack[-1][1]].n_linked += in_link and len(text_buffer[-1].strip())
        elif tag == "a":
            in_link = not end and "href" in attributes.lower()
        elif tag in _BREAKS:
            flush_block(position)
        elif tag in _BLOCKS or tag in _CONTAINERS:
            flush_block(position)
            if end:
                in_link = False
                while open_counts[tag] and close_element() != tag:
                    pass
                continue
            while stack[-1][0] == "p" or stack[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ()
            ):
                close_element()
            node_index = stack[-1][1]
            node = (
                _create_node(node_index, tag, attributes)
                if attributes or tag in _CONTAINERS
                else None
            )
            if node and (tag in _CONTAINERS or node.names or node.hidden):
                nodes[node_index].layout.append(tag)
                nodes.append(node)
                node_index = len(nodes) - 1
            stack.append((tag, node_index))
            open_counts[tag] += 1
    flush_block(len(tokens))
    return nodes


def _extract_visible_tokens(html: str) -> list[tuple[str, str, str, str]]:
    """Return ``(text, end, tag, attributes)`` tokens, excluding inline controls, ads and hidden elements.

    An element is dropped only at its end tag, so an unclosed one cannot remove the rest of the page.
    """
    tokens, open_tags = [], defaultdict(list)
    for text, _, end, tag, attributes, bare in _TOKEN.findall(html):
        tag = tag.lower()
        tokens.append((text or bare, end, tag, attributes))
        if tag in _INLINE and not end:
            open_tags[tag].append(
                (len(tokens) - 1, tag in _EMBEDDED or _is_hidden_or_advert(attributes))
            )
        elif end and open_tags.get(tag):
            start, should_drop = open_tags[tag].pop()
            if should_drop:
                del tokens[start:]
    return tokens


def _create_node(parent: int, tag: str, attributes: str) -> Node:
    parsed_attrs = _parse_attributes(attributes)
    if tag in _HEADINGS:
        # A heading's id is an anchor slug of its text (e.g. "related-work") and does not indicate a role.
        parsed_attrs.pop("id", None)
    names = " ".join(
        parsed_attrs[name]
        for name in ("class", "id", "role", "itemprop")
        if parsed_attrs.get(name)
    )
    return Node(
        parent,
        tag,
        _CAMEL_CASE_BOUNDARY.sub("-", names).lower(),
        _is_hidden(parsed_attrs),
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(parsed_attrs: dict[str, str]) -> bool:
    return "hidden" in parsed_attrs or bool(
        _HIDDEN_STYLE.search(parsed_attrs.get("style", ""))
    )


def _is_hidden_or_advert(attributes: str) -> bool:
    parsed_attrs = _parse_attributes(attributes)
    return _is_hidden(parsed_attrs) or bool(
        _ADVERT_CLASS.search(parsed_attrs.get("class", ""))
    )
