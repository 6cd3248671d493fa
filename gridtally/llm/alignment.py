"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Per-word match reward, mismatch (substitution) penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its word span [`start`, `end`) in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment of `item` and `passage`."""
    score, item_end, passage_end = _find_best_cell(item, passage)
    span_length = _find_best_cell(item[:item_end][::-1], passage[:passage_end][::-1])[2]
    return Alignment(score, passage_end - span_length, passage_end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the first top-scoring cell, keeping only one row in memory."""
    # Adding these offsets reduces scoring consecutive gaps within a row to a cumulative maximum.
    gap_offsets = GAP * np.arange(len(passage))
    scores = np.zeros(len(passage) + 1, np.int64)
    best = 0, 0, 0
    for row, word in enumerate(item, start=1):
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        partial_scores = np.maximum(np.maximum(diagonal_scores, scores[1:] - GAP), 0)
        scores[1:] = np.maximum.accumulate(partial_scores + gap_offsets) - gap_offsets
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = int(scores[column]), row, column
    return best
