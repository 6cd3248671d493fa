"""Text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Null text is treated as empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import (
    list_sizes,
    mix64,
    row_indices,
    to_list_array,
    to_struct_array,
    rolling_hashes,
)
from gridtally.llm.text import (
    Words,
    byte_sizes,
    code_points,
    split_words,
    make_text_udf,
)
from gridtally.storage.workspace import stage_to_parquet

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_NAMES = (
    "symbol_characters",
    "non_letter_characters",
    "capital_characters",
    "words_with_symbols",
    "words_without_small_letters",
    "words_in_repeated_windows",
    "words_equal_to_the_last",
    "words_seen_before",
    "duplicate_lines",
    "words_per_character",
)

# Smoothing terms for the ratio denominators, so one comma cannot make a short text an outlier.
_PLAIN_LINES = 4
_PLAIN_WORDS = 8
_PLAIN_CHARACTERS = 40

_STATISTICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in COUNT_NAMES), "features array<double>"]
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `COUNT_NAMES` fields and `features`, the ratios in `FEATURE_NAMES`.

    * `word_chars`: code points in words; `n_symbols`: those that are in `SYMBOLS`
    * `n_dup_lines`: non-blank lines that duplicate an earlier line
    * `n_repeat_words`: words covered by a repeated word 5-gram, including its first occurrence
    """
    return make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)(text)


def compute_document_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Stage each row's `id` and `text_statistics` fields to Parquet, scanning the texts once."""
    stats_df = docs.select(
        F.col(id_col).alias("id"), text_statistics(text_col).alias("of_text")
    )
    return stage_to_parquet(stats_df.select("id", "of_text.*"))


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of `features` to a matrix with one row per text."""
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lengths, symbol_counts, letter_counts, upper_counts = _count_characters(
        words.spellings
    )
    n_lines, n_dup_lines = _count_lines(texts)
    n_chars = words.total(lengths)
    n_symbols = words.total(symbol_counts)
    n_repeats = _count_repeated_words(words)
    equals_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )

    smoothed_chars = n_chars + _PLAIN_CHARACTERS
    smoothed_words = words.counts + _PLAIN_WORDS
    ratios = [
        n_symbols / smoothed_chars,
        words.total(lengths - letter_counts) / smoothed_chars,
        words.total(upper_counts) / smoothed_chars,
        words.total(symbol_counts > 0) / smoothed_words,
        words.total(letter_counts <= upper_counts) / smoothed_words,
        n_repeats / smoothed_words,
        np.bincount(words.rows[1:][equals_previous], minlength=len(texts))
        / smoothed_words,
        (words.counts - _count_distinct_per_row(words.rows, words.codes, len(texts)))
        / smoothed_words,
        n_dup_lines / (n_lines + _PLAIN_LINES),
        smoothed_words / smoothed_chars,
    ]
    counts = np.array(
        [words.counts, n_chars, n_symbols, n_dup_lines, n_repeats], dtype=np.int64
    )
    features = to_list_array(
        np.column_stack(ratios).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )
    return to_struct_array(
        **dict(zip(COUNT_NAMES, counts, strict=True)), features=features
    )


def _count_characters(unique_words: pa.Array) -> list[np.ndarray]:
    """Count the code points, symbols, letters and uppercase characters in each distinct word."""
    codepoints, lengths = code_points(unique_words)
    encoded = pa.array(codepoints).dictionary_encode()
    alphabet = list(map(chr, encoded.dictionary.to_pylist()))
    word_indices = row_indices(lengths)
    char_indices = encoded.indices.to_numpy()
    masks = [
        np.array(list(map(predicate, alphabet)), dtype=bool)
        for predicate in (SYMBOLS.__contains__, str.isalpha, str.isupper)
    ]
    return [
        lengths,
        *(
            np.bincount(word_indices[mask[char_indices]], minlength=len(lengths))
            for mask in masks
        ),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = byte_sizes(pc.ascii_trim_whitespace(lines)) > 0
    rows = row_indices(list_sizes(line_lists))[has_word]
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(rows, minlength=len(texts))
    return n_lines, n_lines - _count_distinct_per_row(rows, codes, len(texts))


def _count_distinct_per_row(
    rows: np.ndarray, codes: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.bincount(pc.unique(rows << 32 | codes).to_numpy() >> 32, minlength=n_rows)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated word n-gram."""
    window_hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.rows[: len(window_hashes)] == words.rows[REPEAT_WINDOW - 1 :]
    )
    row_salted_hashes = window_hashes[starts] ^ mix64(
        words.rows[starts].astype(np.uint64)
    )
    codes = pa.array(row_salted_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(words.rows), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))
