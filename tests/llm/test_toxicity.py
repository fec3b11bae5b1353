"""Test the toxicity classifier on synthetic texts, using nonsense words as placeholders for insults."""

import math
import random
import re
from string import ascii_lowercase

import numpy as np
import pytest

from lapforge.llm.texts import code_points, hash_spans
from lapforge.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df

SCHEMA = "text string, label int"
INSULTS = ["grax", "zub", "vorkel", "vorkish", "vorkum"]


def example(rng: random.Random) -> tuple[str, str | None]:
    """Return a random text and its single toxic sentence (None if the text is clean)."""
    sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 20))]
    if rng.random() < 0.8:
        return " ".join(sentences), None
    index = rng.randrange(len(sentences))
    sentences[index] = sentences[index].replace(" ", f" {rng.choice(INSULTS)} ", 1)
    return " ".join(sentences), sentences[index].removesuffix(".")


def make_near_duplicates(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Build texts of eight-word sentences from `words`, replacing one random word in each text."""
    texts = []
    for replacement in random_words(rng, count):
        variant = words.copy()
        variant[rng.randrange(len(variant))] = replacement
        texts.append(
            " ".join(
                " ".join(variant[start : start + 8]) + "."
                for start in range(0, len(variant), 8)
            )
        )
    return texts


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    rows = [
        (text, int(bool(toxic_sentence) or rng.random() < 0.01))
        for text, toxic_sentence in (example(rng) for _ in range(600))
    ]
    # A third of the rows are duplicates of one toxic text, whose benign words must not be learned as toxic.
    rows += [("Plain filler grax wording.", 1)] * 300 + [
        (None, 1),
        ("", 0),
        ("zub", None),
    ]
    return fit_toxicity_model(make_df(spark, SCHEMA, rows).repartition(3))


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(2)
    examples = [example(rng) for _ in range(300)] + [("Plain filler wording.", None)]
    rows = collect_by_id(
        score_toxicity(documents(spark, [text for text, _ in examples]), model)
    )
    for doc_id, (text, toxic_sentence) in enumerate(examples):
        assert (rows[doc_id].score >= 0.5) == bool(toxic_sentence)
        assert [text[span.start : span.end] for span in rows[doc_id].offending] == (
            [toxic_sentence] if toxic_sentence else []
        )


def test_learns_insult_stem_from_two_documents_and_ignores_shared_benign_word(spark):
    rng = random.Random(4)

    def make_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 7)[:-1]} vork{suffix}."
            for suffix in random_words(rng, 5)
        )

    rows = [(generate_text(rng, 40), 0) for _ in range(60)] + [
        (f"{make_toxic_text()} Quill, quill, quill.", 1) for _ in range(2)
    ]
    model = fit_toxicity_model(make_df(spark, SCHEMA, rows))
    scored = collect_by_id(
        score_toxicity(
            documents(spark, [make_toxic_text(), "Quill, quill, quill."]), model
        )
    )
    assert scored[0].score > 0.5 > scored[1].score


@pytest.mark.parametrize(("count", "uses"), [(1500, 10), (5000, 3)])
def test_learns_large_insult_vocabulary_without_flagging_clean_text(spark, count, uses):
    rng = random.Random(5)
    insults = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]
    rows = [
        (f"{generate_text(rng, 3)[:-1]} {insult}.", 1)
        for insult in insults
        for _ in range(uses)
    ]
    rows += [(generate_text(rng, 400), 0) for _ in range(1000)]
    model = fit_toxicity_model(make_df(spark, SCHEMA, rows))
    assert (
        score_toxicity(documents(spark, insults), model).filter("score < 0.5").count()
        == 0
    )
    assert (
        score_toxicity(documents(spark, [generate_text(rng, 400)]), model).first().score
        < 0.5
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_insult_features(spark):
    rng = random.Random(6)
    rows = [
        (text, int(bool(toxic_sentence)))
        for text, toxic_sentence in (example(rng) for _ in range(1500))
    ]
    rows += [
        (f"{text} You grax.", 1)
        for text in make_near_duplicates(rng, random_words(rng, 2000), 100)
    ]
    model = fit_toxicity_model(make_df(spark, SCHEMA, rows))
    examples = [example(rng) for _ in range(200)]
    scored = collect_by_id(
        score_toxicity(documents(spark, [text for text, _ in examples]), model)
    )
    assert [scored[doc_id].score >= 0.5 for doc_id in range(200)] == [
        bool(toxic_sentence) for _, toxic_sentence in examples
    ]


def test_near_duplicates_are_downweighted_and_do_not_mask_insults_with_noisy_labels(
    spark,
):
    rng = random.Random(7)
    rows = [(generate_text(rng, 40), 0) for _ in range(300)]
    rows += [(f"{generate_text(rng, 7)[:-1]} zub.", int(i < 40)) for i in range(50)]
    rows += [(f"{generate_text(rng, 7)[:-1]} grax.", 1) for _ in range(40)]
    benign_words = random_words(rng, 300)
    rows += [
        (f"{text} You grax.", 1)
        for text in make_near_duplicates(rng, benign_words, 300)
    ]
    model = fit_toxicity_model(make_df(spark, SCHEMA, rows))
    scored = collect_by_id(
        score_toxicity(
            documents(
                spark,
                [
                    "Tane zub.",
                    "Tane grax.",
                    *make_near_duplicates(rng, benign_words, 1),
                ],
            ),
            model,
        )
    )
    assert [scored[doc_id].score >= 0.5 for doc_id in range(3)] == [True, True, False]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    [row] = score_toxicity(
        documents(spark, ["😀 Tane GRAX! Riso?\nzub。Kalo pe"]), model, threshold=0
    ).collect()
    assert [(span.start, span.end) for span in row.offending] == [
        (2, 11),
        (13, 17),
        (19, 22),
        (23, 30),
    ]
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in row.offending])
    )


def test_scores_and_offending_sentences_match_reference(spark, model):
    weights = dict(zip(model.cues.tolist(), model.weights))
    rng = random.Random(8)

    def hash_token(token: str) -> int:
        return (
            hash_spans(code_points(token), np.array([0]), np.array([len(token)]))
            .view(np.int64)
            .item()
        )

    def score_sentence(sentence: str) -> float:
        words = set(re.findall(r"\w+", sentence.lower()))
        features = [
            *map(hash_token, words),
            *(
                ~hash_token(word[:size])
                for word in words
                for size in (4, 5, 7)
                if len(word) >= size
            ),
        ]
        weight = sum(weights.get(feature, 0) for feature in features)
        return 1 / (1 + math.exp(-model.bias - weight if weight else -model.plain_bias))

    texts = [
        *(example(rng)[0] for _ in range(40)),
        "Zub, zub ZUB! Vorkelen vorkum?\nfine",
        "Vorka. " * 40,
    ]
    for row in score_toxicity(documents(spark, texts), model).collect():
        span_probs = {
            match.span(): score_sentence(match[0])
            for match in re.finditer(r"\w(?:[^.!?\n]*\w)?", row.text)
        }
        score = 1 - math.prod(1 - prob for prob in span_probs.values())
        threshold = min(max(span_probs.values()), 0.5) if score >= 0.5 else 0.5
        assert row.score == pytest.approx(score, abs=1e-9)
        assert [span[:2] for span in row.offending] == [
            span for span, prob in span_probs.items() if prob >= threshold
        ]


def test_detects_insult_at_end_of_long_text_without_flagging_long_clean_text(
    spark, model
):
    long_text = generate_text(random.Random(3), 40_000)
    docs_df = with_conflicting_columns(
        documents(spark, [long_text + " You vorkel", long_text, *EDGE_CASE_TEXTS]),
        "score offending",
    )
    rows = collect_by_id(score_toxicity(docs_df, model))
    assert [(span.start, span.end) for span in rows[0].offending] == [
        (len(long_text) + 1, len(long_text) + 11)
    ]
    assert all(0 <= rows[doc_id].score < 0.5 for doc_id in range(1, len(rows)))
    assert rows[2].score == rows[3].score == 0


@pytest.mark.parametrize(
    ("rows", "is_toxic"), [([], False), ([("a b", 0)], False), ([("a b", 1)], True)]
)
def test_handles_empty_or_single_class_training_data(spark, rows, is_toxic):
    [row] = score_toxicity(
        documents(spark, ["a b"]), fit_toxicity_model(make_df(spark, SCHEMA, rows))
    ).collect()
    assert 0 <= row.score <= 1
    assert (row.score >= 0.5) == is_toxic
