"""Tests for the recurrent language model, using loop-based reference implementations and synthetic texts."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from lapforge.llm.gru import END, Network
from lapforge.llm.language_model import (
    LanguageModel,
    Settings,
    build_lexicon,
    fit_language_model,
    score_documents,
)
from lapforge.llm.numerics import sigmoid, softmax
from lapforge.llm.texts import lengths_to_bounds
from lapforge.llm.word_code import WordCode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

# Small enough that words encode to between one and four tokens, and most words must be looked up with a join.
SMALL_SETTINGS = Settings(
    own_tokens=12,
    radix=3,
    classes=4,
    listed_words=20,
    shard_tokens=1500,
    lanes=2,
    rate=0.02,
)
WORD_CYCLE = "one two three four five six seven eight nine ten".split()


def counting(rng: random.Random) -> str:
    start = rng.randrange(10)
    return " ".join(
        [
            *(
                WORD_CYCLE[(start + offset) % 10]
                for offset in range(rng.randint(5, 25))
            ),
            f"Rare{rng.randrange(40)}",
        ]
    )


TRAINING_TEXTS = [*map(counting, [random.Random(1)] * 300), *EDGE_CASE_TEXTS, "W" * 100]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(documents(spark, TRAINING_TEXTS), SMALL_SETTINGS)


@pytest.fixture(params=[[], [4]])
def network(request) -> Network:
    base_network = Network(np.array([0, 1, 4, 6, 9]), 3, section_starts=request.param)
    return base_network.with_parameters(
        np.random.default_rng(1).normal(size=len(base_network.parameters))
    )


def reference_sequence_score(network: Network, tokens: list[int]) -> float:
    state = np.zeros(network.width)
    log_likelihood = 0.0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = np.split(
            network.from_input @ np.append(network.embedding[prev_token], 1), 3
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        update_gate = sigmoid(input_proj[0] + hidden_proj[0])
        reset_gate = sigmoid(input_proj[1] + hidden_proj[1])
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, token, "right") - 1
        start, end = network.class_bounds[class_id : class_id + 2]
        sections = np.searchsorted(
            network.section_starts, network.class_bounds[:-1], "right"
        )
        class_logits = np.where(
            sections == sections[class_id],
            network.to_class @ np.append(state, 1),
            -np.inf,
        )
        log_likelihood += np.log(softmax(class_logits)[class_id])
        log_likelihood += np.log(
            softmax(network.to_token[start:end] @ np.append(state, 1))[token - start]
        )
    return log_likelihood


@pytest.mark.parametrize("window", [2, 7, 8192])
def test_hidden_state_is_preserved_across_windows(network, window):
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 9, length), END] for length in (0, 3, 700, 20, 0)]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_bounds(list(map(len, sequences))), window
    )
    assert actual == pytest.approx(
        [reference_sequence_score(network, tokens) for tokens in sequences]
    )


def test_log_likelihood_is_numerically_stable_for_large_logits(network):
    shifted_network = network.with_parameters(network.parameters.astype(np.float32))
    tokens = [3, 8, 5, END]
    shifted_network.to_token[:, -1] += 500
    [score] = shifted_network.log_likelihoods(np.array(tokens), np.array([0, 4]))
    assert score == pytest.approx(reference_sequence_score(network, tokens), rel=1e-3)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    batch = (
        rng.integers(0, 9, (6, 4)),
        rng.integers(0, 9, (6, 4)),
        rng.normal(size=(3, 4)),
    )

    def compute_loss(delta: np.ndarray) -> float:
        return network.with_parameters(network.parameters + delta).loss_and_gradient(
            *batch
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.loss_and_gradient(*batch)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_token_counts_and_scores_match_reference_implementation(spark, model):
    counts = Counter(word for text in TRAINING_TEXTS for word in spaced_words(text))
    total_tokens = counts.total() + len(TRAINING_TEXTS)
    distinct_tokens = len(counts) + 1
    assert (model.lexicon.total_tokens, model.lexicon.distinct_tokens) == (
        total_tokens,
        distinct_tokens,
    )
    ranked_words = sorted(
        counts,
        key=lambda word: (-math.floor(2 * math.log2(counts[word])), word.encode()),
    )
    oov_ranks_df = spark.sql(
        "SELECT word, -1 - pmod(xxhash64(binary(word)), 3) FROM VALUES 'never', 'seen' AS new(word)"
    )
    ranks = {word: rank for rank, word in enumerate(ranked_words)} | dict(
        oov_ranks_df.collect()
    )
    n_singletons = list(counts.values()).count(1)

    texts = [
        *TRAINING_TEXTS[-14:],
        "never SEEN one rare1 rare2 rare39",
        "two three rare7 " * 20_000,
    ]
    rows = collect_by_id(
        score_documents(
            with_conflicting_columns(documents(spark, texts), "row score word"), model
        )
    )
    for doc_id, words in enumerate(map(spaced_words, texts)):
        train_counts = [*(counts[word] for word in words), len(TRAINING_TEXTS)]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + distinct_tokens + 1))
            for count in train_counts
        )
        tokens, _ = model.lexicon.code.spell(
            np.array([ranks[word] for word in words], int)
        )
        gru_score = reference_sequence_score(model.network, [*tokens, END]) / math.log(
            10
        ) - train_counts.count(0) * math.log10(n_singletons / 3)
        assert rows[doc_id][1:4] == (
            len(train_counts),
            sum(map(bool, train_counts)),
            pytest.approx(unigram_score, rel=1e-12),
        )
        assert rows[doc_id].score == pytest.approx(gru_score, rel=1e-4)


def test_model_uses_word_order_and_beats_unigram_baseline_on_unseen_text(spark, model):
    text = counting(random.Random(99))
    rows = collect_by_id(
        score_documents(
            documents(spark, [text, " ".join(reversed(text.split()))]), model
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert 0 > rows[0].score > rows[0].base_score / 2 > rows[1].score


@pytest.mark.parametrize("words", [0, 1, 5, 6, 14, 15, 700])
def test_word_encodings_are_unique_and_prefix_free(words):
    code = WordCode(words, own_tokens=5, radix=3)
    tokens, bounds = code.spell(np.arange(-3, words))
    encodings = sorted(tuple(tokens[start:end]) for start, end in pairwise(bounds))
    assert not any(
        current[: len(previous)] == previous
        for previous, current in pairwise(encodings)
    )
    assert {first_token for first_token, *_ in encodings} == set(
        range(END + 1, code.first_digit)
    )
    assert {
        digit - code.first_digit for _, *digits in encodings for digit in digits
    } == {0, 1, 2}


def test_swapping_rare_words_with_same_prefix_changes_score(spark, model):
    rows = collect_by_id(
        score_documents(
            documents(spark, ["one rare31 five rare32", "one rare32 five rare31"]),
            model,
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score != pytest.approx(rows[1].score)


def test_ranks_are_unique_when_tied_words_exceed_listed_words_limit(spark):
    texts_df = (
        spark.range(300_000)
        .groupBy(expr("id % 50"))
        .agg(expr("array_join(collect_list(id), ' ') AS text"))
    )
    lexicon = build_lexicon(texts_df.union(texts_df))
    assert len(lexicon.listed) == Settings().listed_words
    assert_rows(
        lexicon.table.agg(count_distinct("rank"), F.min("rank"), F.max("rank")),
        [(300_000, 0, 299_999)],
    )


def test_fit_is_independent_of_partitioning_and_listed_words_limit(spark, model):
    refitted_model = fit_language_model(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(5),
        replace(SMALL_SETTINGS, listed_words=3),
    )
    assert refitted_model.network.parameters == pytest.approx(
        model.network.parameters, abs=1e-5
    )


def test_model_fit_on_empty_corpus_has_no_known_words_and_scores_rows_independently(
    spark,
):
    model = fit_language_model(documents(spark, []))
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (1, None), (None, "c")],
    )
    scored_df = score_documents(docs_df, model).selectExpr(
        "doc_id", "n_tokens", "n_known", "base_score", "score < 0"
    )
    assert_rows(
        scored_df,
        [
            (1, 3, 0, 0.0, True),
            (1, 3, 0, 0.0, True),
            (1, 1, 0, 0.0, True),
            (None, 2, 0, 0.0, True),
        ],
    )
