"""Tests for language identification, using synthetic languages."""

import random
import re

import numpy as np
import pytest

from lapforge.llm.language import (
    LanguageCode,
    fit_language_code,
    identify_language,
    keep_identified,
    make_codewords,
)
from lapforge.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

SYLLABLES = {
    "aa": "ta ne ri so mu ka",
    "ab": "ta ne ri zo vu ga",
    "ba": "sch ein ung ber lich ü",
    "ca": "eau oi ment qu é ç",
    "cy": "ни ка по ст ов я",
    "de": "कि ता रे मु न से",
    "ha": "日 本 語 の 山 川",
}
SCHEMA = "doc_id long, text string, lang string"


def make_corpus(spark, languages, seed: int, n_words: int):
    rng = random.Random(seed)
    # The first language is ten times as common as the others.
    labels = [*languages, *[languages[0]] * 9] * 15
    return make_df(
        spark,
        SCHEMA,
        [
            (doc_id, generate_text(rng, n_words, SYLLABLES[lang]), lang)
            for doc_id, lang in enumerate(labels)
        ],
    )


@pytest.fixture(scope="module")
def code(spark) -> LanguageCode:
    return fit_language_code(make_corpus(spark, list(SYLLABLES), 1, 60))


def test_identifies_similar_and_rare_languages_in_short_unseen_texts(spark, code):
    predictions_df = identify_language(make_corpus(spark, list(SYLLABLES), 2, 12), code)
    assert predictions_df.filter(
        "lang_pred != lang OR ambiguous OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(count):
    codewords = make_codewords(count)
    dot_products = codewords @ codewords.T
    assert (dot_products[~np.eye(count, dtype=bool)] <= 0).all()
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decode_corrects_single_bit_errors_and_weights_bits_by_accuracy():
    codewords = make_codewords(4)
    model = LanguageCode(list("abcd"), codewords, np.empty(0), np.ones(codewords.shape))
    single_bit_errors = 3 * codewords[2] * (1 - 2 * np.eye(7))
    assert model.decode(single_bit_errors).argmax(axis=1).tolist() == [2] * 7

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    tied_margins = 3 * codewords[:1].copy()
    tied_margins[0, differing_bits[:2]] *= -1
    assert model.decode(tied_margins)[0, 0] == pytest.approx(
        model.decode(tied_margins)[0, 1]
    )
    model.accuracy[0, differing_bits[:2]] = 0.5
    assert model.decode(tied_margins)[0, 0] > 2 * model.decode(tied_margins)[0, 1]


def test_margins_use_full_text_and_are_independent_of_batching(code):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 500, SYLLABLES["aa"])
        + generate_text(rng, 50_000, SYLLABLES["ca"]),
        *EDGE_CASE_TEXTS,
        "tane",
        "schein",
    ]
    batch_margins = code.margins(Texts(texts))
    assert batch_margins == pytest.approx(
        np.vstack([code.margins(Texts([text])) for text in texts])
    )
    assert code.languages[code.decode(batch_margins)[0].argmax()] == "ca"


def test_texts_without_letters_are_undetermined_and_near_ties_are_ambiguous(
    spark, code
):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "ta", "somu kaso"]), "SCORE lang_pred"
    )
    rows = collect_by_id(identify_language(docs_df, code, min_lead=0.9))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            (rows[doc_id].lang_pred != "und") == has_letter == (rows[doc_id].score > 0)
        )
    # "ta" occurs in two languages, while "somu kaso" occurs in only one.
    assert [rows[len(EDGE_CASE_TEXTS) + offset].ambiguous for offset in (0, 1)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0, True)), ("aa", ("aa", 1.0, False))]
)
def test_fit_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = make_df(
        spark, SCHEMA, [(1, "tane", lang), (2, None, "ba"), (3, "42", "ca")]
    )
    predictions_df = identify_language(
        docs_df.filter("doc_id = 1"), fit_language_code(docs_df)
    )
    assert_rows(predictions_df.select("lang_pred", "score", "ambiguous"), [expected])


def test_filter_preserves_schema_and_fills_missing_languages(spark, code):
    rows = [
        (1, "schein lichung", None),
        (1, "schein lichung", "xx"),
        (2, "42", "aa"),
        (None, None, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "row score ambiguous"
    )
    filtered_df = keep_identified(docs_df, code)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "lang", "score"),
        [(1, "ba", "extra"), (1, "xx", "extra")],
    )


def test_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    docs_df = make_df(
        spark, SCHEMA, [(1, "tane", None), (2, "42", None), (3, None, None)]
    )
    assert_rows(
        keep_identified(docs_df, fit_language_code(docs_df)), [(1, "tane", None)]
    )


def test_fit_scales_to_hundreds_of_languages_with_short_codewords(spark):
    rng = random.Random(4)
    alphabets = [
        " ".join(chr(0x4E00 + offset) for offset in rng.sample(range(900), 4))
        for _ in range(300)
    ]

    def generate_rows() -> list[tuple]:
        return [
            (i, generate_text(rng, 60, alphabet), f"l{i}")
            for i, alphabet in enumerate(alphabets)
        ]

    model = fit_language_code(make_df(spark, SCHEMA, generate_rows() + generate_rows()))
    assert model.codewords.shape == (300, 90)
    assert (
        identify_language(make_df(spark, SCHEMA, generate_rows()), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def reference_ngram_hashes(text: str) -> list[int]:
    """Hash the character n-grams ending at each letter and end-of-word marker, without vectorization."""
    hashes = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for end in range(1, len(word) + 2):
            for length in range(1, 5):
                ngram_hash = 0x5BD1E995 if length <= end else 0
                for char in f"{word}\0"[max(end - length, 0) : end]:
                    ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
                    ngram_hash ^= ngram_hash >> 15
                hashes.append(ngram_hash * 0x85EBCA6B % 2**32 >> 16)
    return hashes


def test_fitting_and_scoring_match_reference_implementation(spark):
    languages = ["aa", "ab", "ba"]
    codewords = make_codewords(3)
    train_df = make_corpus(spark, languages, 5, 2)
    texts_by_lang = {
        lang: [row.text for row in train_df.collect() if row.lang == lang]
        for lang in languages
    }
    counts = np.array(
        [
            np.bincount(reference_ngram_hashes(" ".join(texts)), minlength=2**16)
            for texts in texts_by_lang.values()
        ]
    )
    freqs = counts / counts.sum(axis=1, keepdims=True)
    weights = []
    for is_positive in codewords.T > 0:
        log_odds = np.log(
            (0.99 * freqs[is_positive].mean(0) + 0.01 / 2**16)
            / (0.99 * freqs[~is_positive].mean(0) + 0.01 / 2**16)
        )
        weights.append(
            log_odds
            - (min(freqs[is_positive] @ log_odds) + max(freqs[~is_positive] @ log_odds))
            / 2
        )

    def compute_margins(text: str) -> np.ndarray:
        return (
            np.array(
                [
                    bit_weights[reference_ngram_hashes(text)].sum()
                    for bit_weights in weights
                ]
            )
            / (1 + len(reference_ngram_hashes(text))) ** 0.5
        )

    def compute_likelihood(text: str, lang: str) -> float:
        codeword = codewords[languages.index(lang)]
        accuracy = (
            sum(
                compute_margins(sample) * codeword > 0 for sample in texts_by_lang[lang]
            )
            + 1
        ) / (len(texts_by_lang[lang]) + 2)
        return np.exp(
            -np.log1p(np.exp(-codeword * compute_margins(text)))
            @ accuracy
            / accuracy.mean()
        )

    test_df = documents(spark, ["Ta", "zovu, ne", "Ber-lich ta 7", "somu gaga"])
    for row in identify_language(test_df, fit_language_code(train_df)).collect():
        likelihoods = {lang: compute_likelihood(row.text, lang) for lang in languages}
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-4
        )
