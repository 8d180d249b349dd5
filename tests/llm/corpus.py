"""Helpers and edge-case texts for building and checking small test corpora."""

import random

import duckdb
import pyarrow as pa

from tests.support import to_multiset

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  we'll\tI'D 12 3.5e7 \n\n\n  trailing  ",
    "Ünï CODE İ ß 中文 字符 😀 👩‍👩‍👧 é ٣٤ Ⅷ",
    "no break    wide　 \u0085 next\x1c \x1f  sep\x00nul",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|><|endoftext|>\n<|endof",
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    records = [
        (*row, "site")[:3] if isinstance(row, tuple) else (i, row, "site")
        for i, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 500) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    words = [
        "".join("bakelimuto"[int(digit)] for digit in str(word_id * 37))
        for word_id in word_ids
    ]
    return " ".join(
        word + "." * (i % 12 == 11 or i == n_words - 1) for i, word in enumerate(words)
    )


def collect_by_doc_id(df, *columns) -> dict:
    """Collect a dict mapping ``doc_id`` to a column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    return {
        row["doc_id"]: tuple(map(row.get, columns)) if columns[1:] else row[columns[0]]
        for row in rows
    }


def assert_equals_sql(result_df, source_df, sql: str) -> None:
    """Assert that ``result_df`` matches the DuckDB result of ``sql`` with ``source_df`` as ``documents``."""
    reference = duckdb.connect().register("documents", source_df.toArrow()).sql(sql)
    actual = to_multiset(result_df, *reference.columns)
    expected = to_multiset(reference.fetchall())
    assert actual == expected, (
        list(actual - expected)[:3],
        list(expected - actual)[:3],
    )
