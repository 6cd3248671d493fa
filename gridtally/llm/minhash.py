"""Shingling and MinHash sketches using one-permutation hashing with optimal densification.

Each shingle is hashed once, rather than a hundred or more times as in classic MinHash. The hash
range is split into bins, and each bin keeps its minimum (Li et al., NIPS 2012). Each empty bin
copies from the first non-empty bin in its own random probe order (Shrivastava, ICML 2017), so the
probability that two sketches agree in a given bin equals the Jaccard similarity of their sets.

Shingles are represented by 64-bit hashes. Text is ASCII-lowercased and split into words on ASCII
whitespace (space and U+0009 to U+000D). A text shorter than the shingle size produces one shingle
of all its words. A text that is null or has no words produces none.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from gridtally.llm import arrays
from gridtally.llm.text import split_words, make_text_udf


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingle hashes of a text."""

    def shingle_chunk(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, shingle_words)
        return arrays.to_list_array(shingles.view(np.int64), sizes)

    return make_text_udf(shingle_chunk, "array<long>")(text)


def sketch(
    text: Column | str, shingle_words: int, bands: int, band_bins: int
) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `digest` and per-band LSH `buckets`."""
    sketch_chunk = partial(_compute_sketches, shingle_words, bands, band_bins)
    return make_text_udf(sketch_chunk, "size long, digest binary, buckets array<long>")(
        text
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of all texts as one flat array, and the size of each set."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still fill a shingle.
    offsets = arrays.offsets_of(words.counts + shingle_words - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = arrays.rolling_hashes(padded, shingle_words)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    for start, end in pairwise(arrays.offsets_of(counts).tolist()):
        shingles[start:end].sort()
    rows = arrays.row_indices(counts)
    is_first_occurrence = arrays.is_run_start(rows, shingles)
    return shingles[is_first_occurrence], np.bincount(
        rows[is_first_occurrence], minlength=len(texts)
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` hashes per sorted set. Empty sets get all zeros."""
    shift = np.uint64(32)
    bins = (((shingles >> shift) * np.uint64(n_bins)) >> shift).view(np.int64)
    flat_indices = arrays.row_indices(sizes) * n_bins + bins
    is_bin_min = arrays.is_run_start(flat_indices)
    signatures = np.zeros((len(sizes), n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, dtype=bool)
    signatures.put(flat_indices[is_bin_min], shingles[is_bin_min])
    is_filled.put(flat_indices[is_bin_min], True)

    random_keys = arrays.mix64(
        np.arange(1, n_bins**2 + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe_bins in random_keys.reshape(n_bins, n_bins).argsort(axis=0):
        source_bins = probe_bins[empty_bins]
        can_copy = is_filled[rows, source_bins]
        signatures[rows[can_copy], empty_bins[can_copy]] = signatures[
            rows[can_copy], source_bins[can_copy]
        ]
        rows = rows[~can_copy]
        empty_bins = empty_bins[~can_copy]
    return signatures


def _compute_sketches(
    shingle_words: int, bands: int, band_bins: int, texts: pa.Array
) -> pa.StructArray:
    shingles, sizes = shingle_sets(texts, shingle_words)
    banded = compute_signatures(shingles, sizes, bands * band_bins).reshape(
        len(sizes), band_bins, bands
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for bin_index in range(band_bins):
        buckets = arrays.mix64(buckets + banded[:, bin_index])
    bounds = pairwise(arrays.offsets_of(sizes).tolist())
    return arrays.to_struct_array(
        size=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in bounds]
        ),
        buckets=arrays.to_list_array(
            buckets.ravel().view(np.int64), np.full(len(sizes), bands)
        ),
    )
