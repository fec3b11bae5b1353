"""Tests for subword sampling against exhaustive lattice enumeration, and for lossless encode/decode round trips."""

import math
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lapforge.llm.pieces import MODEL_FILE, Vocabulary, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, settings


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def enumerate_segmentations(text: str, vocabulary: Vocabulary) -> dict[tuple, float]:
    """Map every possible segmentation of the text to its log probability."""
    piece_to_id = {
        vocabulary.surfaces[piece_id].decode(): piece_id
        for piece_id in vocabulary.text_ids
    }

    def enumerate_paths(suffix: str) -> list[tuple]:
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in enumerate_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    return {
        path: vocabulary.log_probabilities[list(path)].sum()
        for path in enumerate_paths(" " + text)
    }


def test_round_trip_is_lossless_and_decoding_matches_sentencepiece(spark, vocabulary):
    rng = random.Random(1)
    alphabet = " \n\t\0▁<>s/ae0xé́ﬁ日𝔘😀�\U0010ffff"
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "  two  spaces  ",
        "<s> </s> <0x41> <unk>",
        "a" * 1_000_000,
        generate_text(rng, 250_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(300)]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts), "piece_ids decoded"),
        vocabulary,
    )
    rows = collect_by_id(decode(encoded_df, vocabulary))
    assert [rows[doc_id].decoded for doc_id in range(len(texts))] == texts
    assert (rows[0].piece_ids, rows[1].piece_ids) == (None, [])
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    assert [
        processor.decode(rows[doc_id].piece_ids) for doc_id in range(2, len(texts))
    ] == texts[2:]


@pytest.mark.parametrize(("text", "smoothing"), [("the cat", 0.0), ("unto her", 0.15)])
def test_segmentations_are_sampled_in_proportion_to_their_weight(
    spark, vocabulary, text, smoothing
):
    n_samples = 30_000
    weights = {
        path: math.exp(smoothing * score)
        for path, score in enumerate_segmentations(text, vocabulary).items()
    }
    encoded_df = encode(documents(spark, [text] * n_samples), vocabulary, smoothing)
    observed_counts = Counter(map(tuple, encoded_df.toArrow()["piece_ids"].to_pylist()))
    assert set(observed_counts) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed_counts[path] - expected) < 4.5 * math.sqrt(expected) + 2


def test_boundary_frequencies_in_long_word_match_forward_backward_marginals(
    spark, vocabulary
):
    text = " " + "".join(
        random.Random(3).choices(["the", "inter", "ation", "ness"], k=1100)
    )
    n_samples = 300
    log_weights = {
        vocabulary.surfaces[piece_id].decode(): vocabulary.log_probabilities[piece_id]
        / 2
        for piece_id in vocabulary.text_ids
    }
    arcs = [
        (start, end)
        for start in range(len(text))
        for end in range(start + 1, min(start + 17, len(text) + 1))
    ]
    arcs = [
        (start, end, log_weights[text[start:end]])
        for start, end in arcs
        if text[start:end] in log_weights
    ]
    forward, backward = np.full((2, len(text) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, log_weight in arcs:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_weight)
    for start, end, log_weight in reversed(arcs):
        backward[start] = np.logaddexp(backward[start], backward[end] + log_weight)
    marginals = np.minimum(np.exp(forward + backward - forward[-1]), 1)[1:]

    samples = (
        encode(documents(spark, [text[1:]] * n_samples), vocabulary, 0.5)
        .toArrow()["piece_ids"]
        .to_pylist()
    )
    boundaries = [
        end
        for sample in samples
        for end in accumulate(len(vocabulary.surfaces[piece_id]) for piece_id in sample)
    ]
    assert (
        abs(np.bincount(boundaries)[1:] - n_samples * marginals)
        < 5 * np.sqrt(n_samples * marginals * (1 - marginals)) + 3
    ).all()


def test_large_smoothing_value_selects_most_probable_segmentation(spark, vocabulary):
    scores = enumerate_segmentations("untokenizable", vocabulary)
    [row] = encode(
        documents(spark, ["untokenizable"]), vocabulary, smoothing=1e4
    ).collect()
    assert tuple(row.piece_ids) == max(scores, key=scores.get)


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning_or_batch_size(
    spark, vocabulary
):
    rng = random.Random(2)
    texts = [generate_text(rng, 60) for _ in range(20)]
    docs_df = make_df(
        spark, "doc_id long, text string", [*enumerate(texts * 2), (None, texts[0])]
    )
    baseline = collect_by_id(encode(docs_df.coalesce(1), vocabulary))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert (
            collect_by_id(encode(docs_df.union(docs_df).repartition(4), vocabulary))
            == baseline
        )
    reseeded = collect_by_id(encode(docs_df, vocabulary, seed=1))
    assert all(
        baseline[key].piece_ids
        not in (baseline[key + 20].piece_ids, reseeded[key].piece_ids)
        for key in range(20)
    )


def test_decode_skips_control_tokens_and_replaces_undecodable_ids(spark, vocabulary):
    letter_id = int(vocabulary.byte_ids[ord("A")])
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    encoded_df = make_df(
        spark,
        "piece_ids array<int>",
        [([1, letter_id, 2],), ([0, None, -1, 10**6, utf8_lead_byte_id],)],
    )
    assert_rows(decode(encoded_df, vocabulary).select("decoded"), [("A",), ("�" * 5,)])
