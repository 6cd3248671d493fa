"""Helpers for processing text in size-bounded Arrow chunks and splitting it into words."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import list_sizes, row_indices, chunk_slices

# Intermediate arrays use tens of bytes per byte of text, so limit how much a task handles at once.
CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 128

_NON_WORD_PATTERN = r"[^\pL\pN\pM\s]+"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD and preserving nulls."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(column.cast("string"))


def make_text_udf(
    chunk_fn: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `chunk_fn(texts, *other_cols)` on chunks of whole rows.

    Only the UDF arguments are serialized to Python; the remaining columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_slices(batch.field(0), chunk_bytes):
                yield chunk_fn(*batch[chunk].flatten())

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it for filters.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text, *other_cols: udf(F.struct(to_valid_utf8(text), *other_cols))


def map_chunks(
    df: DataFrame, chunk_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each chunk of `df` to any number of output rows. Requires a `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                yield chunk_fn(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `chunk_bytes` each. A longer text is never split."""
    return chunk_slices(byte_sizes(texts) + _BYTES_PER_ROW, chunk_bytes)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_bytes(texts: pa.Array) -> pa.Buffer:
    """Concatenate the texts into one byte buffer. The input must not contain nulls."""
    parts = texts.cast(pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")[
        0
    ].as_buffer()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and their count per text. Texts must be non-null."""
    encoded = str(concat_bytes(texts), "utf-8").encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), pc.utf8_length(texts).to_numpy()


class Words(NamedTuple):
    """Dictionary-encoded words of several texts, in reading order.

    `spellings` is the vocabulary, so each distinct word is processed only once per chunk.
    """

    spellings: pa.Array
    codes: np.ndarray  # Index into `spellings` for each word
    rows: np.ndarray  # Source text index for each word
    counts: np.ndarray  # Word count for each text

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        vocabulary = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.spelling_hashes()[self.codes]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values` (one per vocabulary entry) over the words of each text."""
        return np.bincount(self.rows, vocab_values[self.codes], len(self.counts))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = byte_sizes(tokens) > 0
    rows = row_indices(list_sizes(token_lists))[is_word]
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.bincount(rows, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation.

    In scripts written without spaces, each character counts as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_WORD_PATTERN, " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
