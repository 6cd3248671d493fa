"""Deterministic sampling and decoding of SentencePiece segmentations (Kudo, ACL 2018).

The pieces that match substrings of a text form a lattice. Forward filtering sums the path weights
up to each position, and backward sampling then draws one path from the end. Each random number is
a hash of the row key and the position, so task retries and repartitioning produce the same pieces.

No piece crosses the start of a word, so the lattice is built and filtered once per distinct word
in a chunk, and only sampling runs per occurrence. Long texts are split into sections at boundaries
that no piece crosses, which bounds memory without changing the result. A long run with no such
boundary, such as a line of dashes, is filtered block by block.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm import arrays
from gridtally.llm.text import (
    CHUNK_BYTES,
    byte_sizes,
    code_points,
    concat_bytes,
    make_text_udf,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_CODE_POINT_BITS = 21
# The lowest code points that take two, three and four bytes of UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)
# Sentinel piece ids: a character that needs byte fallback, and a missing lattice edge.
_IN_BYTES, _NO_PIECE = -2, -1
# Runs over this many bytes are sampled separately, in blocks of this many characters.
_LONG_RUN_BYTES, _RUN_BLOCK = 512, 2**13


class _Lattice(NamedTuple):
    """Segmentation lattice. Matrix entry [k, i] describes the piece of length k + 1 ending at i."""

    pieces: np.ndarray
    shares_so_far: np.ndarray  # CDF over the length of the last piece
    stretch_starts: (
        np.ndarray
    )  # span starts: positions where every path begins a new piece
    stretch_sizes: np.ndarray


class PieceCodec:
    """Encoder and decoder for a SentencePiece model with byte fallback.

    Segmentations are sampled in proportion to their probability raised to the power `alpha`:
    0 samples uniformly, and large values select only the most likely one. Unigram models provide
    piece probabilities. BPE models provide only ranks, so probabilities are estimated by Zipf's law.

    Texts are not normalised, so decoding is lossless, even with a literal U+2581. The model is
    loaded on the driver and serialised with the tasks. A lattice covers about `section_bytes` of
    text and uses roughly 60 times that much memory; this setting does not affect the result.
    """

    def __init__(
        self, model_path: str, alpha: float = 0.5, section_bytes: int = 2**18
    ) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.spellings = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ")
            for piece in range(len(model))
            if not any(is_special(piece) for is_special in special_checks)
        }
        if any(" " in piece_text.lstrip(" ") for piece_text in self.spellings.values()):
            raise ValueError("models whose pieces reach across words are not supported")
        self._prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        weights = alpha * _log_probabilities(
            np.array(list(map(model.get_score, self.spellings)))
        )
        self.log_weights = np.full(len(model) + 2, -np.inf)
        self.log_weights[list(self.spellings)] = weights
        self.log_weights[_IN_BYTES] = 2 * weights.min()
        self._steps, self._piece_at = _build_trie(self.spellings)
        self._longest = max(map(len, self.spellings.values()))
        self._section_bytes = section_bytes
        self._is_inseparable = _inseparable_byte_pairs(self.spellings)

        piece_bytes = {
            piece: piece_text.encode() for piece, piece_text in self.spellings.items()
        }
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self._unknown = model.unk_id()
        piece_bytes[self._unknown] = _REPLACEMENT_BYTES
        self._surfaces = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(len(model))]
        )

    def encode(self, text: Column | str, key: Column | str, seed: int = 0) -> Column:
        """Return the piece ids of a sampled segmentation, determined only by text, key and `seed`.

        Empty text returns an empty array, and null text returns null. Null keys are valid.
        """
        return make_text_udf(self._encode, "array<int>")(
            text, F.xxhash64(F.lit(seed), key)
        )

    def round_trip(
        self, text: Column | str, key: Column | str, seed: int = 0
    ) -> Column:
        """Return a struct of the `piece_ids` from `encode` and whether decoding is `lossless`.

        Uses a single UDF, as chaining two would cost a second Python worker and its memory per task.
        """

        def encode_and_verify(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            ids = self._encode(texts, seeds)
            is_lossless = pc.equal(
                self._decode(ids), texts.cast(pa.binary())
            ).fill_null(True)
            return arrays.to_struct_array(piece_ids=ids, lossless=is_lossless)

        round_trip_udf = make_text_udf(
            encode_and_verify, "piece_ids array<int>, lossless boolean"
        )
        return round_trip_udf(text, F.xxhash64(F.lit(seed), key))

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode an array of piece ids to text, returning null for a null array.

        Control pieces are dropped. Unknown ids, null ids and invalid UTF-8 bytes become U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in arrays.chunk_slices(arrays.list_sizes(batch), CHUNK_BYTES):
                    yield self._decode(batch[chunk])

        return F.make_valid_utf8(
            F.arrow_udf(decode_batches, "binary")(piece_ids).cast("string")
        )

    def _encode(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        sections, section_offsets, is_run = self._sections(
            pc.if_else(byte_sizes(texts) > 0, prefixed, "")
        )
        # Advance each section's RNG state to its character offset within the text.
        row_indices = arrays.row_indices(np.diff(section_offsets))
        starts = arrays.offsets_of(pc.utf8_length(sections).to_numpy())
        char_offsets = starts[:-1] - starts[section_offsets[row_indices]]
        rng_states = seeds.to_numpy().view(np.uint64)[row_indices] + _rng_state_offsets(
            char_offsets
        )

        run_ids = np.where(is_run, np.arange(len(sections)), -1)
        batch_ids = arrays.offsets_of(byte_sizes(sections))[:-1] // self._section_bytes
        group_bounds = [
            *np.flatnonzero(arrays.is_run_start(run_ids, batch_ids)),
            len(sections),
        ]
        parts = []
        for start, end in pairwise(group_bounds):
            sample = self._sample_run if is_run[start] else self._sample
            parts.append(sample(sections[start:end], rng_states[start:end]))
        sampled = pa.concat_arrays(parts)
        offsets = sampled.offsets.take(section_offsets)
        return pa.ListArray.from_arrays(offsets, sampled.values, mask=texts.is_null())

    def _sections(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts and return the sections, each text's section offset, and a long-run mask."""
        content = concat_bytes(texts)
        text_starts = arrays.offsets_of(byte_sizes(texts))
        byte_values = np.frombuffer(content, np.uint8)
        is_inseparable = np.zeros(len(content) + 1, dtype=bool)
        is_inseparable[1:-1] = self._is_inseparable[byte_values[:-1], byte_values[1:]]
        is_inseparable[text_starts] = False
        no_split_mask = is_inseparable.tobytes()

        runs = list(_find_long_runs(no_split_mask))
        size_splits = (
            no_split_mask.find(0, offset)
            for offset in range(0, len(content), self._section_bytes)
        )
        splits = np.setdiff1d(
            np.fromiter(chain(size_splits, *runs), np.int64), text_starts
        )
        bounds = np.sort(np.append(text_starts, splits)).astype(np.int32)
        sections = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), content
        )
        is_run = np.isin(bounds[:-1], [start for start, _ in runs]) & (
            np.diff(bounds) > 0
        )
        return (
            sections,
            np.arange(len(text_starts)) + np.searchsorted(splits, text_starts),
            is_run,
        )

    def _sample(self, texts: pa.Array, rng_states: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text, starting from its RNG state."""
        unique_words, word_ids, row_indices = _split_words_with_spaces(texts)
        codepoints, sizes = code_points(unique_words)
        word_starts = arrays.offsets_of(sizes)
        lattice = self._filter_forward(self._fitting_pieces(codepoints, word_starts))

        # For each span of each word, compute the shift from lattice position to chunk position.
        span_offsets = np.searchsorted(lattice.stretch_starts, word_starts)
        n_spans = np.diff(span_offsets)[word_ids]
        spans = arrays.concat_ranges(span_offsets[word_ids], n_spans)
        shifts = np.repeat(
            arrays.offsets_of(sizes[word_ids])[:-1] - word_starts[word_ids], n_spans
        )
        text_starts = arrays.offsets_of(pc.utf8_length(texts).to_numpy())
        rng_states = rng_states - _rng_state_offsets(text_starts[:-1])
        rng_states = np.repeat(rng_states[row_indices], n_spans) + _rng_state_offsets(
            shifts
        )

        piece_by_end = np.full(text_starts[-1], _NO_PIECE, np.int32)
        codepoint_by_end = np.zeros(text_starts[-1], "<u4")
        for active, positions, pieces in _sample_backward(lattice, spans, rng_states):
            chunk_positions = positions + shifts[active]
            piece_by_end[chunk_positions], codepoint_by_end[chunk_positions] = (
                pieces,
                codepoints[positions],
            )
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        ids, n_ids = self._spell_out(piece_by_end[ends], codepoint_by_end[ends])
        offsets = arrays.offsets_of(n_ids)[np.searchsorted(ends, text_starts)]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _sample_run(self, run: pa.Array, rng_state: np.ndarray) -> pa.ListArray:
        """Sample one long run like `_sample`, holding only one lattice block in memory at a time.

        The sample at a position does not depend on the path after it. The piece ending at each
        position is therefore sampled in the forward pass, and the backward pass only backtracks.
        """
        codepoints, _ = code_points(run)
        lengths = np.zeros(len(codepoints), np.uint16)
        piece_by_end = np.zeros(len(codepoints), np.int32)
        log_masses = [0.0] * self._longest
        for start in range(0, len(codepoints), _RUN_BLOCK):
            overlap = min(start, self._longest - 1)
            block = codepoints[start - overlap : start + _RUN_BLOCK]
            pieces = self._fitting_pieces(block, np.array([0, len(block)]))[:, overlap:]
            path_scores, log_masses = _forward_filter_block(
                self.log_weights[pieces], log_masses
            )
            cumulative_mass = np.exp(path_scores - path_scores.max(axis=0)).cumsum(
                axis=0
            )
            positions = np.arange(pieces.shape[1])
            choices = (
                _draw_uniform(rng_state, start + positions)
                >= cumulative_mass / cumulative_mass[-1]
            ).sum(axis=0)
            lengths[start + positions], piece_by_end[start + positions] = (
                choices + 1,
                pieces[choices, positions],
            )

        is_end = np.zeros(len(codepoints), dtype=bool)
        end = len(codepoints) - 1
        while end >= 0:
            is_end[end] = True
            end -= lengths.item(end)
        ids, _ = self._spell_out(piece_by_end[is_end], codepoints[is_end])
        return arrays.to_list_array(ids, [len(ids)])

    def _fitting_pieces(
        self, codepoints: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Match pieces by traversing the trie from all positions at once, one character per step."""
        is_word_end = np.zeros(len(codepoints), dtype=bool)
        is_word_end[word_starts[1:] - 1] = True
        positions = np.arange(len(codepoints))
        nodes = np.zeros(len(codepoints), np.int64)
        pieces_by_length = []
        while len(positions) or not pieces_by_length:
            nodes = (
                self._steps.get_indexer(
                    nodes << _CODE_POINT_BITS | codepoints[positions]
                )
                + 1
            )
            pieces_by_length.append(np.full(len(codepoints), _NO_PIECE, np.int32))
            pieces_by_length[-1][positions] = self._piece_at[nodes]
            unfinished = np.flatnonzero((nodes > 0) & ~is_word_end[positions])
            positions = positions[unfinished] + 1
            nodes = nodes[unfinished]
        pieces_by_length[0][pieces_by_length[0] == _NO_PIECE] = _IN_BYTES
        return np.array(pieces_by_length)

    def _filter_forward(self, pieces: np.ndarray) -> _Lattice:
        """Run forward filtering on all spans at once, in one step per character of the longest."""
        starts = _find_common_boundaries(pieces)
        sizes = np.diff(starts, append=pieces.shape[1])
        length_cdf = np.ones(pieces.shape, np.float32)
        log_mass_before = np.zeros(pieces.shape[1])
        positions, remaining = starts, sizes
        for step in range(sizes.max(initial=0)):
            max_length = min(step + 1, len(pieces))
            path_scores = self.log_weights[pieces[:max_length].take(positions, axis=1)]
            path_scores += log_mass_before[positions - np.arange(max_length)[:, None]]
            max_score = path_scores.max(axis=0)
            cumulative_mass = np.exp(
                (path_scores - max_score).astype(np.float32)
            ).cumsum(axis=0)
            length_cdf[:max_length, positions] = cumulative_mass / cumulative_mass[-1]
            unfinished = np.flatnonzero(remaining > 1)
            positions = positions[unfinished] + 1
            remaining = remaining[unfinished] - 1
            log_mass_before[positions] = (max_score + np.log(cumulative_mass[-1]))[
                unfinished
            ]
        return _Lattice(pieces, length_cdf, starts, sizes)

    def _spell_out(
        self, pieces: np.ndarray, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, returning the expanded ids and the number of ids per input piece."""
        needs_fallback = pieces == _IN_BYTES
        n_ids = np.ones(len(pieces), np.int64)
        n_ids[needs_fallback] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, codepoints[needs_fallback], side="right"
        )
        encoded = codepoints[needs_fallback].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, n_ids)
        ids[ids == _IN_BYTES] = self._byte_ids[np.frombuffer(encoded, np.uint8)]
        return ids, n_ids

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        piece_bytes = arrays.to_list_array(
            self._surfaces.take(ids), arrays.list_sizes(id_lists)
        )
        texts = pc.binary_join(piece_bytes, b"")
        stripped = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        texts = pc.if_else(pc.starts_with(texts, self._prefix), stripped, texts)
        return pc.if_else(id_lists.is_valid(), texts, None)


def encode_pieces(
    docs: DataFrame,
    codec: PieceCodec,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add or replace the `piece_ids` column with a sampled segmentation of each text.

    Duplicate rows get the same pieces. Use a different `seed` for each training epoch.
    """
    return docs.withColumn("piece_ids", codec.encode(text_col, key_col, seed))


def decode_pieces(
    df: DataFrame,
    codec: PieceCodec,
    *,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `text_col` with the text decoded from `ids_col`."""
    return df.withColumn(text_col, codec.decode(ids_col))


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores as is, or Zipf log probabilities for integer ranks (in id order)."""
    if (scores != scores.round()).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())


def _build_trie(vocab: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Return the (node, character) edges and each node's piece id. Edge i leads to node i + 1."""
    edges: dict[int, int] = {}
    terminal_nodes = []
    for piece_text in vocab.values():
        node = 0
        for character in piece_text:
            node = edges.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(edges) + 1
            )
        terminal_nodes.append(node)
    piece_by_node = np.full(len(edges) + 1, _NO_PIECE, np.int32)
    piece_by_node[terminal_nodes] = list(vocab)
    return pd.Index(list(edges)), piece_by_node


def _inseparable_byte_pairs(vocab: dict[int, str]) -> np.ndarray:
    """Build a lookup table of byte pairs that can be adjacent within a piece or a character."""
    is_inseparable = np.zeros((256, 256), dtype=bool)
    is_inseparable[:, _UTF8_CONTINUATIONS] = True
    for pair in {
        pair for piece_text in vocab.values() for pair in pairwise(piece_text.encode())
    }:
        is_inseparable[pair] = True
    return is_inseparable


def _find_long_runs(ties: bytes) -> Iterator[tuple[int, int]]:
    """Yield each long run's (start, end). `ties` is 1 for bytes inseparable from the previous one."""
    pattern, end = b"\0" + b"\1" * _LONG_RUN_BYTES, 0
    while (start := ties.find(pattern, end)) >= 0:
        end = ties.find(0, start + 1)
        yield start, end


def _forward_filter_block(
    log_weights: np.ndarray, before: list[float]
) -> tuple[np.ndarray, list[float]]:
    """Return the log weight of all paths ending in each piece, and `before` for the next block.

    `before` holds the log masses at the last boundaries up to the block's start. Each step handles
    a single position, so Python floats are much faster than arrays.
    """
    log_masses = list(before)
    for weights in log_weights.T.tolist():
        path_scores = list(map(add, weights, reversed(log_masses)))
        max_score = max(path_scores)
        log_masses.append(
            max_score
            + math.log(sum([math.exp(score - max_score) for score in path_scores]))
        )
    length_indices, ends = np.indices(log_weights.shape, sparse=True)
    return (
        log_weights + np.take(log_masses, len(before) - 1 + ends - length_indices),
        log_masses[-len(before) :],
    )


def _split_words_with_spaces(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, with leading spaces, and each occurrence's word id and row index."""
    content = concat_bytes(texts)
    text_starts = arrays.offsets_of(byte_sizes(texts))
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), content)
    encoded = words.dictionary_encode()
    row_indices = arrays.row_indices(np.diff(np.searchsorted(bounds, text_starts)))
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices


def _find_common_boundaries(pieces: np.ndarray) -> np.ndarray:
    """Return the positions where every segmentation starts a new piece."""
    positions = np.arange(pieces.shape[1])
    max_lookback = np.zeros(len(positions), np.int16)
    for length_index, piece_ids in enumerate(pieces):
        max_lookback[piece_ids != _NO_PIECE] = length_index
    earliest_start = np.minimum.accumulate((positions - max_lookback)[::-1])[::-1]
    return np.flatnonzero(earliest_start == positions)


def _rng_state_offsets(positions: np.ndarray) -> np.ndarray:
    """Return the increments that advance an RNG state by the given numbers of positions."""
    return positions.view(np.uint64) * arrays.GOLDEN_GAMMA


def _draw_uniform(rng_states: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return deterministic uniform samples in [0, 1) for the given RNG states and positions."""
    return (
        arrays.mix64(rng_states + _rng_state_offsets(positions)) >> np.uint64(11)
    ) * 2.0**-53


def _sample_backward(
    lattice: _Lattice, spans: np.ndarray, rng_states: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sample one piece per active span at each step, yielding (indices, end positions, pieces)."""
    active = np.arange(len(spans))
    starts = lattice.stretch_starts[spans]
    positions = starts + lattice.stretch_sizes[spans] - 1
    while len(active):
        draws = _draw_uniform(rng_states[active], positions)
        length_indices = np.zeros(len(active), np.int64)
        pending = np.flatnonzero(draws >= lattice.shares_so_far[0][positions])
        length_index = 1
        while len(pending):
            length_indices[pending] = length_index
            pending = pending[
                draws[pending]
                >= lattice.shares_so_far[length_index][positions[pending]]
            ]
            length_index += 1
        yield active, positions, lattice.pieces[length_indices, positions]
        positions = positions - length_indices - 1
        unfinished = np.flatnonzero(positions >= starts[active])
        active = active[unfinished]
        positions = positions[unfinished]
