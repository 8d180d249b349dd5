"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions.

Only line hashes are shuffled for counting. Each page is then joined to a small lookup map of its
site's boilerplate hashes and filtered within the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.frames import (
    null_safe_group_key,
    temp_column_name,
    with_struct_fields,
)
from lendmart.llm.text import bind_once, has_word, split_lines, sanitized_text
from lendmart.operators.joins import join_dimension, build_lookup_table

# Array and map lookups in Spark are linear scans, so each site's hashes are split into this many buckets.
_SLOTS = 256


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _slot(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_SLOTS))


def _find_boilerplate_lines(
    documents: DataFrame, site_hash: Column, ratio: float, min_pages: int
) -> DataFrame:
    """Return the (``site``, ``line``) hash pairs that qualify as boilerplate."""
    line_hashes = F.array_distinct(
        F.transform(F.filter(split_lines(sanitized_text()), has_word), _line_hash)
    )
    repeated_lines_df = (
        documents.select(site_hash.alias("site"), F.explode(line_hashes).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    page_counts_df = build_lookup_table(
        documents.select(site_hash.alias("site")),
        ["site"],
        F.count("*").alias("site_pages"),
    )
    return repeated_lines_df.join(page_counts_df, "site").where(
        F.col("pages") / F.col("site_pages") > ratio
    )


def drop_boilerplate(
    documents: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of their host's pages.

    Adds ``n_lines`` and ``n_dropped_lines``, which count only lines containing a word. A line must also
    appear on at least ``min_pages`` pages, so that small sites do not lose all their text. Lines are trimmed
    for comparison and counted once per page. Blank lines are kept, and retained lines keep their order and bytes.

    Null hosts are grouped as one site. Every row counts as a page, including duplicates and rows without
    text. Null text and pages containing only boilerplate become empty strings. A site's boilerplate line
    count is below its mean lines per page divided by ``ratio``, regardless of its page count.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must be above 0 and at most 1, not {ratio}")
    site_hash = F.xxhash64(null_safe_group_key(host))
    join_key = temp_column_name()
    buckets_col = temp_column_name()
    lookup_df = (
        _find_boilerplate_lines(documents, site_hash, ratio, min_pages)
        .groupBy("site", _slot(F.col("line")).alias("slot"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy(F.col("site").alias(join_key))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "lines"))).alias(
                buckets_col
            )
        )
    )

    def should_keep_line(line: Column) -> Column:
        is_boilerplate = bind_once(
            _line_hash(line),
            lambda line_hash: F.array_contains(
                F.col(buckets_col)[_slot(line_hash)], line_hash
            ),
        )
        return ~is_boilerplate.eqNullSafe(True)

    def build_result(lines: Column, retained_lines: Column) -> Column:
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(F.filter(lines, has_word)).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(retained_lines))
            .cast("long")
            .alias("n_dropped_lines"),
        )

    joined_df = join_dimension(
        documents.withColumn(join_key, site_hash), lookup_df, [join_key], "left"
    )
    result = bind_once(
        split_lines(sanitized_text()),
        lambda lines: bind_once(
            F.filter(lines, should_keep_line),
            lambda retained_lines: build_result(lines, retained_lines),
        ),
    )
    return with_struct_fields(joined_df, result).drop(join_key, buckets_col)
