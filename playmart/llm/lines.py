"""Removing passages that were seen before, found as repeated windows of consecutive lines.

Only built-in functions are used. Windows travel as hashes; the texts are shuffled once, by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import Workspace, select_id_and_text, text_or_empty
from playmart.operators.joins import lookup_join

_PADDING = " \t\r\x0b\x0c"
# Two 64-bit hashes: among a trillion windows, one alone would collide thousands of times.
_WINDOW_KEY = ["hash", "check"]
_DOCUMENT_KEY = ["doc_id", "version"]


def find_repeated_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """``(doc_id, version, spans)`` of each document that repeats a window of lines.

    Lines end at a line feed and are compared without the white space around them. Blank lines
    belong to no window. A window's first occurrence is that with the smallest ``doc_id`` and line;
    every other one is a repeat, also within the same document. Repeats that overlap or touch are
    merged into spans of ``first`` to ``last`` line, counted from 0. ``version`` is a hash of the
    text, which tells apart different texts that carry the same id.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows = Workspace(docs.sparkSession).save(_build_line_windows(docs, window_lines))
    occurrence = F.struct(*_DOCUMENT_KEY, "first")
    repeated = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(occurrence).alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    repeats = lookup_join(windows, repeated, _WINDOW_KEY, "inner").filter(
        occurrence > F.col("original")
    )
    covered = F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered")
    return (
        repeats.groupBy(*_DOCUMENT_KEY)
        .agg(covered)
        .select(*_DOCUMENT_KEY, _merge_spans(F.col("covered")).alias("spans"))
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """The documents without the lines of their :func:`repeated_spans`.

    Adds, or replaces, the columns ``n_lines``, ``n_removed`` and ``removed_spans``. A document that
    loses every line stays, with an empty text. One with too few lines for a window is unchanged,
    a null text too. Repeated rows are the same occurrence, and all come back alike.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("version"),
        F.struct("*").alias("row"),
    )
    spans = F.coalesce("spans", F.array())
    marked = rows.join(
        find_repeated_spans(docs, window_lines), _DOCUMENT_KEY, "left"
    ).select(
        "row",
        spans.alias("spans"),
        F.split(text_or_empty("row.text"), "\n").alias("lines"),
        F.flatten(
            F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
        ).alias("removed"),
    )
    remaining = F.array_except(_array_indices(F.col("lines")), "removed")
    shortened = F.array_join(
        F.transform(remaining, lambda place: F.col("lines")[place]), "\n"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.when(F.size("removed") > 0, shortened).otherwise(F.col("row.text")),
        "n_lines": F.size("lines"),
        "n_removed": F.size("removed"),
        "removed_spans": F.col("spans"),
    }
    return marked.select([value.alias(name) for name, value in columns.items()])


def _array_indices(items: Column) -> Column:
    """The indexes of an array that is not empty."""
    return F.sequence(F.lit(0), F.size(items) - 1)


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, place: F.struct(
            place.alias("place"), F.btrim(line, F.lit(_PADDING)).alias("body")
        ),
    )
    filled = F.filter(numbered, lambda line: line["body"] != "")
    # A generator's output is computed once; a plain column could be inlined into each use.
    split = select_id_and_text(docs).select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.explode(F.array(filled)).alias("lines"),
    )

    def window(opening: Column, start: Column) -> Column:
        members = F.slice("lines", start + 1, window_lines)
        return F.struct(
            F.xxhash64(members["body"]).alias("hash"),
            F.xxhash64(F.lit("check"), members["body"]).alias("check"),
            opening["place"].alias("first"),
            F.element_at(members, -1)["place"].alias("last"),
        )

    openings = F.slice(
        "lines", 1, F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    )
    return split.select(*_DOCUMENT_KEY, F.inline(F.transform(openings, window)))


def _merge_spans(covered: Column) -> Column:
    """Merge spans whose firsts and lasts both rise, where they overlap or touch."""

    def is_gap(before: Column, after: Column) -> Column:
        return F.coalesce(after["first"] > before["last"] + 1, F.lit(True))

    firsts = F.filter(
        covered, lambda span, place: is_gap(F.get(covered, place - 1), span)
    )["first"]
    lasts = F.filter(
        covered, lambda span, place: is_gap(span, F.get(covered, place + 1))
    )["last"]
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
