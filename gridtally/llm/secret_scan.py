"""Secret detection and redaction using regex patterns and entropy.

Three patterns match well-known secret formats. In addition, every long run of a character class is
scanned with a sliding window. A window is flagged if its Shannon entropy is close to that of random
characters from the class, unless the run matches the allow list.

Each text is scanned independently and in full, so no shuffle is needed. Offsets are in code points
and end offsets are exclusive. Null text is treated as empty. All rows, including duplicates, are
returned with their other columns. Empty input returns no rows.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.text import make_text_udf

MIN_RUN_LENGTH = 20


class SecretPattern(NamedTuple):
    """A regex whose last capture group is a secret if it has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A character set used in secrets, with its window size and entropy threshold.

    A run that fully matches `narrower` is skipped and left to the class for that smaller set.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    narrower: str = ""

    @property
    def run(self) -> str:
        """The regex that matches a candidate run of these characters."""
        return f"[{self.characters}]{{{min(self.window, MIN_RUN_LENGTH)},}}"

    def fitted(self, length: int) -> "CharacterClass":
        """Shrink the window to fit a shorter run, scaling the threshold by maximum entropy."""
        if length >= self.window:
            return self
        return self._replace(
            window=length, min_bits=self.min_bits * math.log(length, self.window)
        )


class SecretSpan(NamedTuple):
    """The kind and offsets of a secret within a text."""

    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{12,})", 16),
    SecretPattern("hex", "([0-9a-f]{32,})", 32),
)

# Each threshold is two to three standard deviations below the mean entropy of random windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.0),
    CharacterClass("entropy_base36", "A-Z0-9", 20, 3.5),
    CharacterClass("entropy_base36_lower", "a-z0-9", 20, 3.4, narrower="[0-9a-f]+"),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 3.95),
)

# Candidates containing a match for any of these patterns are ignored.
ALLOW_LIST = (
    # Identifiers, paths and numbers: only words, digits and separators. Excludes lowercase strings
    # with several digit groups and no separator, since many random keys look like that.
    r"^(?![a-z]*+(?:[0-9]++[a-z]*+){2,}+$)"
    r"(?:[A-Za-z][a-z]{2,}|(?<![A-Za-z0-9])(?:[A-Z]+(?![a-z])|[A-Za-z]{1,2})|[0-9+/_-])++$",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|dummy|abcdefgh|01234567|12345678)",
    # UUIDs and package integrity hashes.
    r"^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$",
    r"^sha(?:1|256|384|512)-",
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The allow list applies to entropy matches only.

    By default, a pattern's span covers only the secret. With `whole_matches` it covers the full
    match, such as an assignment including its keyword.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column | str) -> Column:
        """Return an array of (`kind`, `start`, `end`), sorted by start, then configured kind order.

        Spans of the same kind never overlap; spans of different kinds may.
        """

        def scan_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._scan, self._suspects(texts)), _SPANS_TYPE)

        return make_text_udf(
            scan_chunk, "array<struct<kind:string,start:int,end:int>>"
        )(text)

    def redacted(self, text: Column | str, marker: str = "[SECRET]") -> Column:
        """Replace each group of overlapping or adjacent spans with `marker`. Preserve nulls."""

        def redact_chunk(texts: pa.Array) -> pa.Array:
            redacted_texts = [
                text and self._blank(text, marker) for text in self._suspects(texts)
            ]
            return pa.array(redacted_texts, pa.string())

        text = F.col(text) if isinstance(text, str) else text
        return F.coalesce(
            make_text_udf(redact_chunk, "string")(text), text.cast("string")
        )

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        """Prefilter in one fast regex pass, replacing texts that have no candidate with None."""
        patterns = [secret_pattern.pattern for secret_pattern in self.shapes]
        patterns += [char_class.run for char_class in self.character_classes]
        match_mask = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()
        return [
            texts[row].as_py() if matched else None
            for row, matched in enumerate(match_mask)
        ]

    def _scan(self, text: str | None) -> list[SecretSpan]:
        spans = [*self._shaped(text), *self._random_looking(text)] if text else []
        return sorted(spans, key=lambda span: span.start)

    def _shaped(self, text: str) -> Iterator[SecretSpan]:
        for kind, pattern, min_length in self.shapes:
            for match in re.finditer(pattern, text, re.ASCII):
                secret_group = match.re.groups
                if match.end(secret_group) - match.start(secret_group) >= min_length:
                    yield SecretSpan(
                        kind, *match.span(0 if self.whole_matches else secret_group)
                    )

    def _random_looking(self, text: str) -> Iterator[SecretSpan]:
        for char_class in self.character_classes:
            for run in re.finditer(char_class.run, text):
                if re.fullmatch(char_class.narrower, run[0]):
                    continue
                if not any(re.search(pattern, run[0]) for pattern in self.allow_list):
                    for start, end in _find_high_entropy_spans(
                        run[0], char_class.fitted(len(run[0]))
                    ):
                        yield SecretSpan(
                            char_class.kind, run.start() + start, run.start() + end
                        )

    def _blank(self, text: str, marker: str) -> str:
        clean_parts, cursor = [], 0
        for _, start, end in self._scan(text):
            if start > cursor or not clean_parts:
                clean_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*clean_parts, text[cursor:]])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace a `secrets` column containing the detected spans."""
    return docs.withColumn("secrets", (scanner or SecretScanner()).spans(text_col))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Redact secrets in `text_col`, preserving all rows and other columns."""
    return docs.withColumn(text_col, (scanner or SecretScanner()).redacted(text_col))


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits, of each sliding window of `window_size` characters.

    Entropy is log2(window_size) - sum(c * log2(c)) / window_size over the character counts c.
    Each step only updates the terms for the outgoing and incoming characters.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(text):
        if position >= window_size:
            outgoing = text[position - window_size]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _find_high_entropy_spans(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Merge high-entropy windows, including any prefix or suffix too short to score on its own."""
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(run, char_class.window)):
        if entropy >= char_class.min_bits:
            end = start + char_class.window
            if not spans or start > spans[-1][1]:
                spans.append([start if start >= char_class.window else 0, end])
            spans[-1][1] = end if len(run) - end >= char_class.window else len(run)
    return spans
