"""A prefix code that uniquely encodes a ranked vocabulary of any size with a fixed set of tokens.

The most frequent words get one token each. The next tier is grouped into classes of ``radix`` words, encoded as a class
token and one digit, then classes of ``radix ** 2`` words with two digits, and so on. A network that reads and predicts
these tokens can therefore distinguish every word, using a hierarchical softmax with as many levels as needed.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lapforge.llm.gru import END
from lapforge.llm.texts import lengths_to_bounds

UNKNOWN = END + 1


@dataclass(frozen=True)
class WordCode:
    """A prefix code for word ranks from 0 to ``words - 1``.

    Ranks from ``-radix`` to -1 represent out-of-vocabulary words and form the ``UNKNOWN`` class. Tokens that can
    start a word are numbered first, followed by the digit tokens.
    """

    words: int
    own_tokens: int
    radix: int

    @cached_property
    def first_digit(self) -> int:
        """The token ID of the digit 0."""
        return int(self._classes(np.array([self.words - 1]))[0][0]) + 1

    def spell(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode word ranks, returning a flat token array and the word boundary offsets into it."""
        class_tokens, class_offsets, num_digits = self._classes(ranks)
        bounds = lengths_to_bounds(num_digits + 1)
        tokens = np.empty(bounds[-1], np.uint16)
        tokens[bounds[:-1]] = class_tokens
        for pos in range(num_digits.max(initial=0)):
            idx = np.flatnonzero(num_digits > pos)
            tokens[bounds[idx + 1] - 1 - pos] = (
                self.first_digit + class_offsets[idx] // self.radix**pos % self.radix
            )
        return tokens, bounds

    def _classes(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rank's class token, its offset in the class, and the number of digits encoding that offset."""
        first_ranks, first_tokens, num_digits = self._tiers
        tier = np.searchsorted(first_ranks, ranks, "right") - 1
        class_idx, class_offsets = np.divmod(
            ranks - first_ranks[tier], (self.radix**num_digits)[tier]
        )
        return first_tokens[tier] + class_idx, class_offsets, num_digits[tier]

    @cached_property
    def _tiers(self) -> np.ndarray:
        tiers = [(-self.radix, UNKNOWN, 1), (0, UNKNOWN + 1, 0)]
        num_classes = self.own_tokens
        while tiers[-1][0] < self.words:
            rank, token, num_digits = tiers[-1]
            tiers.append(
                (
                    rank + num_classes * self.radix**num_digits,
                    token + num_classes,
                    num_digits + 1,
                )
            )
            num_classes = self.radix
        return np.array(tiers).T.copy()
