"""Cleaning and comparing text, in built-in expressions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML tags that are harmless enough to stay in stored text.
ALLOWED_TAGS = "a abbr acronym b blockquote code em i li ol strong ul".split()

_TAG = "/?(?:" + "|".join(ALLOWED_TAGS) + ")"
_ENTITY = "(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]++|#[xX][0-9A-Fa-f]++);"
_SANITIZING_STEPS = (
    # An unclosed comment is matched and put back, or every further "<!--" would search to the end.
    ("(?s)<!--.*?-->|(<!--.*)", "$1"),
    (f"&(?!{_ENTITY})", "&amp;"),
    (f"<(?!{_TAG}>)", "&lt;"),
    (f">(?<!<{_TAG}>)", "&gt;"),
)


def has_markup(text: Column) -> Column:
    """Whether the text holds one of the three characters that mean something in HTML."""
    return text.contains("<") | text.contains(">") | text.contains("&")


def sanitize(text: Column) -> Column:
    """Neutralize HTML: drop comments and escape ``&``, ``<`` and ``>``.

    Entities and allowed tags without attributes stay, so sanitizing twice changes nothing.
    Text without markup, which is nearly all of it, never reaches a regular expression.
    """
    cleaned = text
    for pattern, replacement in _SANITIZING_STEPS:
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    return F.when(has_markup(text), cleaned).otherwise(text)


def fold(text: Column) -> Column:
    """A form for loose comparison: lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def is_blank(text: Column) -> Column:
    """Whether the text is empty or only ASCII white space."""
    # White space sorts before "!", so most text is settled by its first byte.
    return (text < "!") & ~text.rlike(r"\S")


def is_filled(value: Column) -> Column:
    """Whether the value is neither null nor empty text. A single space counts as filled."""
    return value.isNotNull() & (value.cast("string") != "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
