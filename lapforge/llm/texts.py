"""Store a batch of texts as one code point array for vectorised tokenisation and hashing."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

UPPER, LOWER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(8)
LINE_FEED = ord("\n")

_CLASS_OF_CATEGORY = {
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "C": OTHER,
}
# Unicode has no letters or digits at or above this code point.
_TABLE_SIZE = 0x40000


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty spans in a batch. The slice ``bounds[i]:bounds[i + 1]`` selects the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each span in code points."""
        return self.ends - self.starts

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def neighbours(
        self, values: np.ndarray, offset: int, fill_value: int = 0
    ) -> np.ndarray:
        """Return the value ``offset`` spans ahead of each span, or ``fill_value`` if that is outside its text."""
        shifted = np.roll(values, -offset)
        for step in range(abs(offset)):
            has_span = self.counts > step
            edge_idx = (
                self.bounds[1:][has_span] - 1 - step
                if offset > 0
                else self.bounds[:-1][has_span] + step
            )
            shifted[edge_idx] = fill_value
        return shifted


class Texts:
    """Concatenated texts, each followed by a line feed. Nulls become empty strings and are flagged in ``is_null``."""

    def __init__(self, strings: Sequence[str | None]):
        self.is_null = np.array([string is None for string in strings], bool)
        self.strings = [string or "" for string in strings]
        self.lengths = np.fromiter(map(len, self.strings), np.int64, len(strings))
        self.bounds = lengths_to_bounds(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def codes(self) -> np.ndarray:
        """All code points in the batch."""
        return code_points("\n".join([*self.strings, ""]))

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class of each code point. Uncased letters count as ``LOWER``."""
        return _class_table().take(self.codes, mode="clip")

    @cached_property
    def lower_case(self) -> np.ndarray:
        """The code points with letters of every script lowercased."""
        return _lower_case_table()[self.codes]

    @cached_property
    def ascii_lower_case(self) -> np.ndarray:
        """The code points with only A to Z lowercased."""
        return self.codes + (self.codes - np.uint32(ord("A")) < 26) * np.uint32(32)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the code points that match any of the given ASCII characters."""
        table = np.zeros(129, bool)
        table[code_points(characters)] = True
        return table.take(self.codes, mode="clip")

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from start and end offsets into ``codes``."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return a span for each run of true values in ``mask``, which must be false at line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[0::2].copy(), edges[1::2].copy())


def code_points(string: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(string.encode("utf-32-le"), np.uint32)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each consecutive segment. The segments must cover all of ``values``, and empty ones sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a deterministic pseudo-random permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span by summing the hashes of its (position, code point) pairs."""
    bounds = lengths_to_bounds(lengths)
    positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    packed_codes = positions << 21 | codes[np.repeat(starts, lengths) + positions]
    return sum_segments(mix64(packed_codes), bounds, np.uint64)


def hash_sequences(spans: Spans, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` spans starting at each span, truncated at the end of its text."""
    combined = mix64(hashes)
    for offset in range(1, ngram_size):
        combined = mix64(combined + spans.neighbours(hashes, offset))
    return combined


@cache
def _class_table() -> np.ndarray:
    categories = [unicodedata.category(chr(code)) for code in range(_TABLE_SIZE)]
    table = np.array(
        [
            UPPER if name in ("Lu", "Lt") else _CLASS_OF_CATEGORY[name[0]]
            for name in categories
        ],
        np.uint8,
    )
    table[code_points("\t\n\v\f\r")] = SPACE
    return table


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(_class_table() == UPPER):
        table[code] = ord(chr(code).lower()[0])
    return table
