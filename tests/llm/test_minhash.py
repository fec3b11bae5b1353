"""Tests for MinHash deduplication on synthetic texts, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lapforge.llm import frames, minhash
from lapforge.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from lapforge.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_words,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in map(spaced_words, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(texts)), links)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    words = words.copy()
    for position in rng.sample(range(len(words)), n_edits):
        [words[position]] = random_words(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    base, chain, passage, borderline, long_doc = (
        random_words(rng, count) for count in (120, 200, 60, 45, 30_000)
    )
    corpus = [
        *(apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(60)),
        *(" ".join(chain[start : start + 80]) for start in range(0, 120, 8)),
        *(" ".join(passage + random_words(rng, rng.randint(4, 30))) for _ in range(40)),
        # Sharing 30 of 40 shingles meets the Jaccard threshold exactly; 29 of 39 falls just below it.
        *(
            " ".join(words[:count])
            for words, counts in ((borderline, (34, 44)), (borderline[::-1], (33, 43)))
            for count in counts
        ),
        *(apply_random_edits(rng, long_doc, n_edits) for n_edits in (0, 300, 3000)),
        *[
            "One two THREE",
            "one\ttwo\nthree ",
            "one two",
            "É a",
            "é a",
            "la " * 9,
            "la " * 5,
            "la " * 4,
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(corpus)
    return corpus


def test_connected_components_match_brute_force(spark, texts):
    assert_rows(
        find_near_duplicates(documents(spark, texts).repartition(3)),
        brute_force_deduplicate(texts),
    )


def test_skewed_buckets_match_brute_force_with_broadcast_disabled(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(minhash, "PAIRS_PER_SALT", 4)
    monkeypatch.setattr(minhash, "CROWD", 0)
    short_texts = [text for text in texts if len(spaced_words(text)) in range(20, 200)]
    # With only two possible hash values, all of these texts fall into the same bucket.
    single_bucket_hasher = CirculantMinHash(bands=1, rows_per_band=1, universe_bits=1)
    assert_rows(
        find_near_duplicates(documents(spark, short_texts), single_bucket_hasher),
        brute_force_deduplicate(short_texts),
    )


def test_verified_pair_count_is_linear_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_verify = minhash._verify
    passage = random_words(rng, 150)
    # Texts that only quote the passage come first and hash to the same buckets as its near duplicates.
    corpus = [" ".join(passage + random_words(rng, 60)) for _ in range(600)]
    corpus += [apply_random_edits(rng, passage, 1) for _ in range(600)]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(minhash, "_verify", verify_spy)
    assert find_near_duplicates(documents(spark, corpus)).filter("kept").count() == 601
    assert sum(pair_counts) < 10 * len(corpus)


@pytest.mark.parametrize("has_bridge", [False, True])
def test_large_clusters_just_below_threshold_skip_pairwise_comparison_and_merge_if_bridged(
    spark, monkeypatch, has_bridge
):
    rng = random.Random(4)
    pair_counts = []
    original_verify = minhash._verify
    (body_a, body_b), suffixes = (random_words(rng, 250) for _ in range(2)), [
        random_words(rng, 50) for _ in range(2)
    ]
    word_lists = [
        body + suffix
        for body, size in ((body_a, 150), (body_b, 300))
        for suffix in suffixes
        for _ in range(size)
    ]
    # Each of the two bridge documents matches one cluster and the other bridge document.
    word_lists += [
        body_a + suffix[:40] + body_b[:40] for suffix in suffixes
    ] * has_bridge
    corpus = [" ".join(words + random_words(rng, 1)) for words in word_lists]
    monkeypatch.setattr(
        minhash,
        "_verify",
        lambda df, *args: pair_counts.append(df.count()) or original_verify(df, *args),
    )
    assert (
        find_near_duplicates(documents(spark, corpus)).filter("kept").count()
        == 4 - has_bridge
    )
    assert sum(pair_counts) < 10 * len(corpus)


def test_salting_splits_hot_key_into_bounded_groups_without_losing_pairs(spark):
    n_hot_pairs = 5 * minhash.PAIRS_PER_SALT
    shingles_df = spark.range(n_hot_pairs + 3).selectExpr(
        "id AS doc_id", "array(id) AS set"
    )
    pairs_df = spark.range(2, n_hot_pairs + 3).selectExpr(
        "bigint(id = 2) AS a", "id AS b"
    )
    rows = minhash._with_shingle_sets(pairs_df, shingles_df).collect()
    assert sorted((*row.set_a, *row.set_b) for row in rows) == sorted(
        map(tuple, pairs_df.collect())
    )
    salted_key_counts = Counter((row.a, row.salt) for row in rows)
    assert len(salted_key_counts) == 5 + 1
    assert max(salted_key_counts.values()) < 1.2 * minhash.PAIRS_PER_SALT


def test_signature_is_minimum_hash_under_each_circular_shift():
    hasher = CirculantMinHash(bands=4, rows_per_band=5, universe_bits=6)
    initial_perm, shifted_perms = minhash._generate_permutations(6, 20, 0)
    circulant_perm = shifted_perms[:, 0]
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(64))
    [shingles] = hasher.shingle_sets(Texts(["a b c d e f g h i j k"]))
    positions = initial_perm[shingles >> np.uint64(58)]
    assert hasher.signature(shingles).tolist() == [
        np.roll(circulant_perm, -shift)[positions].min() for shift in range(20)
    ]


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    rng, hasher = random.Random(3), CirculantMinHash()
    word_lists = [random_words(rng, 204) for _ in range(300)]
    shingle_sets = hasher.shingle_sets(
        Texts([" ".join(words[:count]) for words in word_lists for count in (154, 204)])
    )
    signatures = np.array([hasher.signature(shingles) for shingles in shingle_sets])
    buckets = hasher.buckets(signatures)
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert (buckets[0::2] == buckets[1::2]).mean() == pytest.approx(0.75**5, abs=0.015)


def test_removes_duplicate_rows_and_preserves_rows_with_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (9, "A b c"),
        (None, "a b c"),
        (None, "a b c"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "key int, body string", rows),
        "id kept row count component_id text",
    )
    deduplicated_df = drop_near_duplicates(docs_df, id_col="key", text_col="body")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("key", "body"),
        [(5, "a b c"), (None, "a b c"), (None, "a b c"), (3, None), (4, None)],
    )
