"""Byte-level BPE encoding and decoding in SQL, using an in-memory DuckDB database in each Spark task.

The distinct words in a batch are expanded to one row per token position. A recursive query joins these
rows to the merge table and merges each word's leftmost lowest-rank pair until no mergeable pairs
remain. An ordered aggregation decodes token ids back to bytes. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import lengths_to_offsets, batch_slices, expand_run_indices
from lendmart.llm.frames import with_struct_fields
from lendmart.llm.splitting import WordSplitter
from lendmart.llm.text import sanitized_text
from lendmart.llm.token_counts import merge_pairs
from lendmart.llm.vocabulary import SPLIT_PATTERN, ranks_to_merges, read_ranks

# The query rewrites the whole word on every merge, which is quadratic in the word's length.
# Words longer than this many bytes fall back to an equivalent heap-based merge.
MAX_SQL_WORD_LENGTH = 256
_ROWS_PER_QUERY = 200_000

# Each row holds the token spanning bytes [start, stop) of a word, plus the next token. A merge drops the
# pair's left row, extends its right row and updates the preceding row. Rank, start and stop are packed into
# one integer whose minimum per word is the leftmost lowest-rank pair. A merged token's id is its rank.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM symbols
    UNION ALL
    SELECT
        t.word,
        CASE WHEN t.start = pair.stop THEN pair.start ELSE t.start END,
        t.stop,
        CASE WHEN t.start = pair.stop THEN pair.rank ELSE t.token END,
        CASE WHEN t.stop = pair.start THEN pair.rank ELSE t.following END,
        pair.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, (best >> 32)::INT AS rank, ((best >> 16) & 65535)::INT AS start, (best & 65535)::INT AS stop
        FROM (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS best
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        )
    ) pair ON pair.word = t.word
    WHERE NOT t.settled AND t.start IS DISTINCT FROM pair.start
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

BPE_DECODE_SQL = """
SELECT document, count(*) AS known, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes
FROM ids JOIN vocabulary USING (token)
GROUP BY document
"""


class _BytePairCodec:
    """Per-task BPE codec backed by a DuckDB database that holds the merge table and vocabulary.

    Results for a batch are yielded in consecutive chunks, since token ids use several times the memory of text.
    """

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], pattern: str
    ) -> None:
        self._database = database
        self._ranks = ranks
        self._splitter = WordSplitter(pattern)
        self._merges = ranks_to_merges(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rows = np.array(
            [(*pair, rank) for pair, (rank, _) in self._merges.items()], np.int32
        ).reshape(-1, 3)
        database.from_arrow(
            pa.table(list(merge_rows.T), ["token", "following", "rank"])
        ).create("merges")
        vocab_columns = {
            "token": pa.array(ranks.values(), pa.int32()),
            "spelling": list(map(bytes.hex, ranks)),
        }
        database.from_arrow(pa.table(vocab_columns)).create("vocabulary")

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words = self._splitter.split_batch(texts)
        chunks = batch_slices(
            pc.binary_length(words.distinct).to_numpy(), _ROWS_PER_QUERY
        )
        encoded_chunks = [
            self._encode_words(words.distinct[chunk].to_pylist()) for chunk in chunks
        ]
        return words.join(
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32())).combine_chunks()
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.BinaryArray]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return (
            self._decode_lists(id_lists[chunk], lengths[chunk])
            for chunk in batch_slices(lengths, _ROWS_PER_QUERY)
        )

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        for id_lists in self.encode(texts):
            flat_ids = id_lists.values.to_numpy().astype("<i4", copy=False)
            spans = itertools.pairwise(id_lists.offsets.to_pylist())
            digests = pa.array(
                [
                    hashlib.sha256(flat_ids[start:stop]).hexdigest()
                    for start, stop in spans
                ]
            )
            decoded = pa.concat_arrays(list(self.decode(id_lists)))
            yield pa.StructArray.from_arrays(
                [id_lists, digests, decoded], ["token_ids", "ids_sha256", "decoded"]
            )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        offsets = lengths_to_offsets(lengths)
        # A word in the vocabulary encodes to its own token, even if no sequence of merges would produce it.
        for i, word in enumerate(words):
            if word in self._ranks or len(word) > MAX_SQL_WORD_LENGTH:
                word_tokens = (
                    [self._ranks[word]]
                    if word in self._ranks
                    else self._merge_on_heap(word)
                )
                tokens[offsets[i] : offsets[i + 1]] = word_tokens + [-1] * (
                    len(word) - len(word_tokens)
                )
                lengths[i] = len(word_tokens)
        tokens = tokens[tokens >= 0]
        word_indices, positions = expand_run_indices(lengths)
        next_tokens = np.where(
            positions + 1 < lengths[word_indices], np.roll(tokens, -1), -1
        )
        self._show(
            "symbols",
            word=word_indices,
            start=positions,
            token=tokens,
            following=next_tokens,
        )
        merged = self._database.sql(BPE_MERGE_SQL).fetchnumpy()
        token_counts = np.bincount(merged["word"], minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), merged["token"]
        )

    def _merge_on_heap(self, word: bytes) -> list[int]:
        symbols = self._byte_tokens[np.frombuffer(word, np.uint8)].tolist()
        merge_pairs(symbols, self._merges)
        return [token for token in symbols if token is not None]

    def _decode_lists(
        self, id_lists: pa.ListArray, lengths: np.ndarray
    ) -> pa.BinaryArray:
        doc_indices, positions = expand_run_indices(lengths)
        self._show(
            "ids",
            document=doc_indices,
            place=positions,
            token=id_lists.flatten().fill_null(-1).to_numpy(),
        )
        decoded = [None if length else b"" for length in lengths]
        for doc_index, matched_count, data in self._database.sql(
            BPE_DECODE_SQL
        ).fetchall():
            decoded[doc_index] = data if matched_count == lengths[doc_index] else None
        return pa.array(decoded, pa.binary())

    def _show(self, view_name: str, **columns: np.ndarray) -> None:
        self._database.register(
            view_name,
            pa.table(
                {name: column.astype(np.int32) for name, column in columns.items()}
            ),
        )


def _apply_codec(
    df: DataFrame,
    method: Callable[[_BytePairCodec, pa.Array], Iterator[pa.Array]],
    column: Column,
    result_type: str,
    ranks_path: str | Path,
    pattern: str,
) -> Column:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf(result_type)
    def byte_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = _BytePairCodec(database, broadcast_ranks.value, pattern)
            for batch in batches:
                yield from method(codec, batch)

    return byte_pairs(column)


def encode(
    documents: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by pre-tokenizing the text with ``pattern`` and merging by the ``.tiktoken`` ranks.

    Special tokens are encoded as ordinary text. Null or empty text yields an empty list. Texts and words
    may be any length. Rows are encoded independently, so nulls and duplicates in other columns have no effect.
    """
    token_ids = _apply_codec(
        documents,
        _BytePairCodec.encode,
        sanitized_text(),
        "array<int>",
        ranks_path,
        pattern,
    )
    return documents.withColumn("token_ids", token_ids)


def decode(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, which may end in a partial character.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    decoded = _apply_codec(
        df,
        _BytePairCodec.decode,
        F.col("token_ids"),
        "binary",
        ranks_path,
        SPLIT_PATTERN,
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    documents: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single Python UDF pass.

    Also adds ``ids_sha256``, the checksum of the token ids as little-endian 32-bit integers.
    """
    schema = "token_ids array<int>, ids_sha256 string, decoded binary"
    return with_struct_fields(
        documents,
        _apply_codec(
            documents,
            _BytePairCodec.round_trip,
            sanitized_text(),
            schema,
            ranks_path,
            pattern,
        ),
    )
