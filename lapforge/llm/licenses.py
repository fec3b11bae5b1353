"""Detect license notices using ordered signature rules.

Text is normalized to its words, so case, punctuation, comment markers and line breaks are ignored. A vectorized keyword
lookup acts as a prefilter: a rule runs only on texts that contain one of its keywords. When matches overlap, a match
contained in a longer one is suppressed; otherwise the higher-priority rule wins.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lapforge.llm.frames import with_text_fields
from lapforge.llm.license_rules import KEY_PHRASES, NAME, RULES, Rule
from lapforge.llm.texts import Spans, Texts, lengths_to_bounds, hash_spans

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_SCHEMA = """n_words long, phrases array<struct<label:string,word:int>>,
    licenses array<struct<label:string,start:int,end:int,confidence:double>>, score double"""


class Match(NamedTuple):
    """A match of the rule at index ``order``, spanning words ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    priority: int
    order: int


def find_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    key_phrases: Mapping[str, str] = KEY_PHRASES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``phrases``, ``licenses`` and ``score``, replacing any existing columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``phrases`` lists the
    ``label`` and zero-based starting ``word`` index of every key phrase occurrence; these are never suppressed.
    ``licenses`` lists the matches of ``rules`` left after overlap resolution, in text order, each with its ``label``,
    its ``start`` and ``end`` in code points, and its rule's ``confidence``. ``score`` is the highest confidence, or 0.
    Each row's full text is scanned independently; null text is treated as empty.
    """
    return with_text_fields(
        docs, _LicenseScanner(rules, key_phrases).scan, _SCHEMA, text_col
    )


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Return a non-overlapping subset of the matches, in text order.

    Matches contained in a longer match are dropped first. The rest are selected greedily by priority, then length,
    then rule order, skipping any that overlap an already selected match.
    """
    outermost: list[Match] = []
    for match in sorted(matches, key=lambda match: (match.first, -match.end)):
        if (
            not outermost
            or match.end > outermost[-1].end
            or match[:2] == outermost[-1][:2]
        ):
            outermost.append(match)
    covered_indices, selected = set(), []
    for match in sorted(
        outermost,
        key=lambda match: (-match.priority, match.first - match.end, match.order),
    ):
        if covered_indices.isdisjoint(word_indices := range(match.first, match.end)):
            covered_indices.update(word_indices)
            selected.append(match)
    return sorted(selected)


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule], key_phrases: Mapping[str, str]):
        self._rules = list(rules)
        self._gated: dict[str, list[int]] = defaultdict(list)
        self._phrases = [
            (max(phrase.split(), key=len), phrase, label)
            for phrase, label in key_phrases.items()
        ]
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                self._gated[keyword].append(rule_index)
        self._keywords = sorted(
            {*self._gated, *(keyword for keyword, _, _ in self._phrases)}
        )

    @cached_property
    def _keyword_index(self) -> pd.Index:
        keywords = Texts(self._keywords)
        return pd.Index(
            hash_spans(keywords.codes, keywords.bounds[:-1], keywords.lengths)
        )

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        return [re.compile(f" (?:{rule.pattern})(?= )") for rule in self._rules]

    def scan(self, texts: Texts) -> tuple:
        words = texts.runs(~texts.among(_SEPARATORS))
        keyword_ids = self._keyword_index.get_indexer(
            hash_spans(texts.ascii_lower_case, words.starts, words.lengths)
        )
        keywords_by_text = defaultdict(set)
        for text_index, keyword_id in zip(
            words.owners[keyword_ids >= 0].tolist(),
            keyword_ids[keyword_ids >= 0].tolist(),
        ):
            keywords_by_text[text_index].add(self._keywords[keyword_id])
        phrases = [[]] * len(texts)
        licenses = [[]] * len(texts)
        scores = np.zeros(len(texts))
        for text_index, keywords in keywords_by_text.items():
            phrases[text_index], licenses[text_index] = self._scan_text(
                texts, words, text_index, keywords
            )
            scores[text_index] = max(
                [
                    NAME / 100 * bool(phrases[text_index]),
                    *(match[-1] for match in licenses[text_index]),
                ]
            )
        return words.counts, phrases, licenses, scores

    def _scan_text(
        self, texts: Texts, words: Spans, text_index: int, keywords: set[str]
    ) -> tuple[list, list]:
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        starts, lengths = words.starts[word_slice], words.lengths[word_slice]
        # Rules match against normalized text, with one space before each word and one trailing space.
        space_offsets = lengths_to_bounds(lengths + 1)
        codes = texts.ascii_lower_case[
            np.repeat(starts - 1 - space_offsets[:-1], lengths + 1)
            + np.arange(space_offsets[-1])
        ]
        codes[space_offsets[:-1]] = ord(" ")
        normalized_text = codes.tobytes().decode("utf-32-le") + " "

        phrase_matches = [
            (int(space_offsets.searchsorted(match.start())), label)
            for keyword, phrase, label in self._phrases
            if keyword in keywords
            for match in re.finditer(f" (?={re.escape(phrase)} )", normalized_text)
        ]
        rule_matches = [
            Match(
                *space_offsets.searchsorted(match.span()).tolist(),
                self._rules[rule_index].priority,
                rule_index,
            )
            for rule_index in {
                rule_index
                for keyword in keywords
                for rule_index in self._gated.get(keyword, ())
            }
            for match in self._patterns[rule_index].finditer(normalized_text)
        ]
        starts = starts - texts.bounds[text_index]
        licenses = [
            (
                self._rules[rule_index].label,
                int(starts[first]),
                int(starts[end - 1] + lengths[end - 1]),
                priority / 100,
            )
            for first, end, priority, rule_index in resolve_overlaps(rule_matches)
        ]
        return [
            (label, word_index) for word_index, label in sorted(phrase_matches)
        ], licenses
