"""Test secret scanning. All credentials in this module are fake and grant no access."""

import random
import string
from itertools import product, takewhile

import numpy as np
import pytest

from lapforge.llm import crf
from tests.llm.support import documents

EXAMPLE_SCHEMA = "text string, spans array<struct<start:int,end:int>>"
HEX = "0123456789abcdef01234567"


def make_fake_key(length: int, seed: int = 0) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def compute_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    scores = {}
    for path in product(range(3), repeat=len(emissions)):
        tag_pairs = list(zip((crf.OUTSIDE, *path), path))
        if (crf.OUTSIDE, crf.INSIDE) not in tag_pairs:
            scores[path] = sum(
                transitions[pair] + emission[pair[1]]
                for pair, emission in zip(tag_pairs, emissions)
            )
    return scores


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 5, 5, 6, 10])
    tags, (marginals, transition_counts) = crf.viterbi(
        emissions, transitions, bounds
    ), crf.marginals(emissions, transitions, bounds)
    expected_counts = np.zeros((3, 3))
    for sequence in (slice(0, 5), slice(5, 6), slice(6, 10)):
        scores = compute_path_scores(emissions[sequence], transitions)
        assert tuple(tags[sequence]) == max(scores, key=scores.get)
        path_probs = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
        assert marginals[sequence] == pytest.approx(
            np.tensordot(path_probs, np.eye(3)[list(scores)], 1)
        )
        for path, prob in zip(scores, path_probs):
            np.add.at(expected_counts, ((crf.OUTSIDE, *path[:-1]), path), prob)
    assert transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("seed", range(20))
def test_skipping_unambiguous_tokens_preserves_viterbi_path(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(3, 60)) * rng.choice([1, 4, 30], 60)
    weights[crf.OUTSIDE] += rng.choice([0, 5, 60], 60)
    model = crf.LinearChainCRF(weights, 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 60, (1, 3000))
    bounds = np.arange(0, 3001, 30)
    assert (
        model.decode(features, bounds)
        == crf.viterbi(model.emissions(features), model.transitions, bounds)
    ).all()


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans matching the three secret patterns by scanning characters instead of using a regex."""

    def skip(pos: int, allowed: str, max_chars: int | None = None) -> int:
        return pos + len(list(takewhile(allowed.__contains__, text[pos:][:max_chars])))

    def match_assignment(pos: int) -> tuple[int, int]:
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            word = text[pos : pos + len(keyword)]
            if word.isascii() and word.lower() == keyword:
                operator_pos = skip(skip(pos + len(keyword), "\"'", 1), " ")
                if skip(operator_pos, ":=", 1) > operator_pos:
                    start = skip(skip(operator_pos + 1, " "), "\"'", 1)
                    return start, skip(
                        start, string.ascii_letters + string.digits + "+/_.=-"
                    )
        return pos, pos

    def match_access_key(pos: int) -> tuple[int, int]:
        return pos, (
            skip(pos, string.ascii_uppercase + string.digits)
            if text.startswith("AKIA", pos)
            else pos
        )

    def match_hex(pos: int) -> tuple[int, int]:
        return pos, skip(pos, "0123456789abcdef")

    spans = []
    for kind, matcher, min_length in [
        ("assign", match_assignment, 6),
        ("access", match_access_key, 20),
        ("hex", match_hex, 24),
    ]:
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            if end - start >= min_length:
                spans.append((kind, pos, end))
            pos = end if end > start else pos + 1
    return sorted(spans, key=lambda span: span[1])
