"""Column expressions for document text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of characters other than ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into the words that :data:`WORD_PATTERN` matches.

    Splitting on a single literal character is much faster than extracting each regex match.
    """
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst may inline a named column into a lambda, which then re-evaluates it for every element.
    Lambda arguments are never inlined.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
