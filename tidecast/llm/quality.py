"""Line-first cleaning: judge every line, drop the failing ones, then reject texts that lost too much.

A line fails if it reads like navigation (separators between short entries),
boilerplate (licence, rights and cookie notices), shouting or symbol noise
(punctuation rules), or repeats an earlier line of its text. Every rule measures
its marks or phrases against the line's length, so a long line of prose may hold
some of them. A text is rejected when the
failed lines held more than ``max_lost`` of its word characters, or when it
fails the basic rules: fewer than 50 words, or more than half of its words in
three-word windows that occur again in the text.

Everything is a column expression: one pass, no shuffle and no Python. Null
and empty texts have no words and fail the basic rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import text_or_empty, unused_name

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.5

# Phrases of notices that sites put on every page.
BOILERPLATE = [
    "licensed under", "released under the", "all rights reserved", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "accept cookies", "uses cookies", "sign up for our newsletter",
    "subscribe to our", "click here to",
]
NOTICE_CHARS = 300  # word characters of a notice for each phrase in it, at most
# Marks between the entries of a menu line; some also close or open quotations, beside their counterparts.
SEPARATOR = r"[|»›•·]"
COUNTERPARTS = "«‹"
ENTRY_CHARS = 40  # word characters of a menu line for each mark, at most


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, " \t\n\x0b\f\r", ""))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal windows are neighbours once sorted; a position is kept if either neighbour equals it.
        return bind(ordered, lambda s: spans(F.sort_array(F.filter(
            F.transform(s, lambda x, k: F.when(
                ((k > 0) & (s[F.greatest(k - 1, F.lit(0))]["h"] == x["h"]))
                | ((k < F.size(s) - 1) & (s[F.least(k + 1, F.size(s) - 1)]["h"] == x["h"])), x["i"])),
            lambda i: i.isNotNull()))))

    def spans(starts: Column) -> Column:
        # Windows cover three words each; a window that starts within the last one adds only the gap.
        first = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, first, lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n")))["n"]

    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))).otherwise(F.array().cast("array<bigint>"))
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(covered(h)))


def line_fails(line: Column) -> Column:
    """The punctuation, navigation and boilerplate rules for one line."""

    def fails(lower: Column, chars: Column) -> Column:
        marks = F.size(F.split(line, SEPARATOR)) - 1
        # Most lines have few marks and no phrase, so the costlier conditions come second.
        menu = (marks > 2) & (marks - count_of(line, COUNTERPARTS) > 2) & (marks * ENTRY_CHARS >= chars)
        symbols = count_of(line, SYMBOLS) * 10 > chars
        shouting = count_of(line, "!?") * 10 > chars + 20
        phrases = [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE]
        notice = reduce(or_, phrases) & (sum(found.cast("int") for found in phrases) * NOTICE_CHARS >= chars)
        return menu | symbols | shouting | notice

    measured = F.struct(F.lower(line).alias("lower"), word_chars(line).alias("chars"))
    return bind(measured, lambda m: fails(m["lower"], m["chars"]))


def quality_signals(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with the counts, ``cleaned_text``, ``lost_chars``, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their code points,
    ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in repeated
    three-word windows. Columns of ``docs`` with these names are replaced.
    """
    text = text_or_empty(text_col)
    words = F.filter(F.split(text, SPACE + "+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: word_chars(line) > 0)
    kept_lines = F.filter(F.array_distinct(lines), lambda line: ~line_fails(line))
    counts = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    both = unused_name(docs, "word_counts")
    found = docs.withColumn(both, counts).withColumns({
        "n_words": F.col(both)["n_words"],
        "word_chars": word_chars(text).cast("long"),
        "n_symbols": count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col(both)["n_repeat_words"],
        "cleaned_text": F.array_join(kept_lines, "\n"),
    }).drop(both)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("lost_chars", F.col("word_chars") - word_chars(F.col("cleaned_text"))).withColumns({
        "base_failed": base,
        "kept": ~base & (F.col("lost_chars") <= max_lost * F.col("word_chars")),
    })
