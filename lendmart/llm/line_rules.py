"""Line-first quality rules. Built-in functions only, and nothing is shuffled.

Each line is judged by itself, failing lines are removed, and a document that loses too much of its
text in this way is rejected. Two rules on the whole document come first: enough words, and not too
many repeated ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.frames import with_struct_fields
from lendmart.llm.text import (
    bind_once,
    has_word,
    split_lines,
    sanitized_text,
    word_count,
    split_words,
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SEPARATOR_PATTERN = r"[|»›·•]| [>/] "
_NOISE_PATTERN = r"[!?]{2,}|[#*$%&<>=~^]{2,}"
# Every match of those three patterns holds one of these, so most lines need only this one search.
_PUNCTUATION_PATTERN = r"[#*$%&|<>»›·•/!?=~^]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class LineRules:
    """The limits of :func:`clean_lines`. Shares of a line are counts divided by its words."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_separator_share: float = 0.15
    max_noise_share: float = 0.25
    max_lost_share: float = 0.5
    # A line that has no more than ``max_notice_chars`` and one of these phrases is a site notice.
    notices: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of use",
        "uses cookies",
    )
    max_notice_chars: int = 200


def _evaluate_line(line: Column, rules: LineRules) -> Column:
    """The ``line`` with its ``chars``, its ``symbols`` and the first rule that it fails, if any."""
    notice = "(?iu)" + (
        "|".join(rf"\Q{phrase}\E" for phrase in rules.notices) or "(?!)"
    )

    def judge(seen: Column) -> Column:
        def count(pattern: str) -> Column:
            return F.when(
                seen["marked"], F.regexp_count(line, F.lit(pattern))
            ).otherwise(0)

        def exceeds(pattern: str, share: float) -> Column:
            return seen["marked"] & (count(pattern) > share * word_count(line))

        fault = (
            F.when(~has_word(line), None)
            .when(exceeds(_SEPARATOR_PATTERN, rules.max_separator_share), "navigation")
            .when(
                (seen["chars"] <= rules.max_notice_chars) & line.rlike(notice),
                "boilerplate",
            )
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN)
                | exceeds(_NOISE_PATTERN, rules.max_noise_share),
                "punctuation",
            )
        )
        return F.struct(
            line.alias("line"),
            seen["chars"],
            count(_SYMBOL_PATTERN).alias("symbols"),
            fault.alias("fault"),
        )

    return bind_once(
        F.struct(
            F.length(line).alias("chars"),
            line.rlike(_PUNCTUATION_PATTERN).alias("marked"),
        ),
        judge,
    )


def _find_duplicate_items(items: Column, value: Callable[[Column], Column]) -> Column:
    """The items whose ``value``, by which they sort first, another item has too."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return value(item).isin(
                value(F.get(ordered, place - 1)), value(F.get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return bind_once(F.sort_array(items), twins)


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice.

    Numbers sort quicker than phrases. So each window first becomes a hash in the high half of a long and
    its start in the low half, and only the windows that share a hash are compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [all_words[start + step] for step in range(_REPEAT_WINDOW)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    last = F.size(all_words) - _REPEAT_WINDOW
    numbers = F.transform(
        F.sequence(F.lit(0), last),
        lambda at: F.shiftleft(F.xxhash64(*window(at)), 32) + at,
    )
    suspects = F.transform(
        _find_duplicate_items(numbers, lambda number: F.shiftright(number, 32)), spelled
    )
    starts = _find_duplicate_items(suspects, lambda suspect: suspect["phrase"])["start"]
    covered = F.flatten(
        F.transform(
            starts, lambda at: F.array(*[at + step for step in range(_REPEAT_WINDOW)])
        )
    )
    return F.when(last < 0, 0).otherwise(F.size(F.array_distinct(covered)))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, more: total + more)


def _compute_text_metrics(text: Column, judged: Column) -> Column:
    def measure(all_words: Column) -> Column:
        worded = F.filter(judged["line"], has_word)
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": _array_sum(judged["symbols"]),
            "n_dup_lines": bind_once(
                worded, lambda found: F.size(found) - F.size(F.array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind_once(split_words(text), measure)


def _evaluate_document(measures: Column, judged: Column, rules: LineRules) -> Column:
    def failing(fault: str) -> Column:
        return F.size(F.filter(judged["fault"], lambda found: found == fault)).cast(
            "long"
        )

    passed = F.filter(judged, lambda line: line["fault"].isNull())
    lost = F.coalesce(
        1 - F.try_divide(_array_sum(passed["chars"]), _array_sum(judged["chars"])),
        F.lit(0.0),
    )
    n_words = measures["n_words"]
    base_failed = (n_words < rules.min_words) | (
        measures["n_repeat_words"] > rules.max_repeat_share * n_words
    )
    fields = {
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.max_lost_share),
        **{f"n_{fault}_lines": failing(fault) for fault in LINE_REJECT_REASONS},
        "lost_share": lost,
        "text": F.array_join(passed["line"], "\n"),
    }
    for name, value in fields.items():
        measures = measures.withField(name, value)
    return measures


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove the failing lines from ``text``, and say in ``kept`` whether the document is worth keeping.

    A line fails as *navigation* if it is full of menu separators, as *boilerplate* if it is a site
    notice, and on *punctuation* if no sentence ends in it or it is full of runs like ``!!`` or ``###``.
    ``n_<fault>_lines`` count those lines, and ``lost_share`` is their share of the characters.

    These describe the text as it came: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in three-word windows that
    occur twice or more) and ``base_failed`` (too few words, or too many repeated ones).

    A null or empty text has counts of 0 and is not kept. A text of n words takes O(n log n) steps.
    Rows are judged one by one, so nulls and repeats in other columns play no part.
    """

    def report(text: Column, judged: Column) -> Column:
        return bind_once(
            _compute_text_metrics(text, judged),
            lambda measures: _evaluate_document(measures, judged, rules),
        )

    def examine(text: Column) -> Column:
        return bind_once(
            F.transform(split_lines(text), lambda line: _evaluate_line(line, rules)),
            partial(report, text),
        )

    return with_struct_fields(documents, bind_once(sanitized_text(), examine))
