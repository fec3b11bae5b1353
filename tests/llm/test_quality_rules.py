"""Test quality rules against Python reference implementations and exact arithmetic. All texts are synthetic."""

import math
import random
import re
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, expr

from lapforge.llm import queries, sql
from lapforge.llm.quality_rules import (
    COUNTS,
    MARGINS,
    MIN_SPREAD,
    RULES,
    Guarantee,
    apply_rules,
    calibrate_cutoffs,
    measure_texts,
)
from lapforge.llm.risk_control import (
    binomial_tail,
    choose_threshold,
    error_per_test,
    clopper_pearson_upper_bound,
)
from lapforge.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string, label int"


def reference_text_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def exact_binomial_cdf(max_successes: int, trials: int, rate: Fraction) -> float:
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(max_successes + 1)
        )
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "a",
        "A",
        "b#",
        "é|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\x1c",
        "\N{NO-BREAK SPACE}",
        "\x85",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c a b",
        "c",
        "a a a a",
        "x\n \nx\n \nx ",
        generate_text(rng, 150_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    metrics_df = measure_texts(
        with_conflicting_columns(documents(spark, texts), "N_WORDS text_hash")
    )
    assert metrics_df.columns == ["doc_id", "text", "odd.name", *COUNTS, "text_hash"]
    assert_rows(
        metrics_df.select("doc_id", *COUNTS[:5]),
        [(doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert collect_sorted_rows(
        measure_texts(documents(spark, ["Éa 1!\n\nB"])), *COUNTS[5:]
    ) == [(2, 3, 2)]


def test_binomial_tail_and_clopper_pearson_bound_are_exact():
    for k, trials in [
        (0, 1),
        (0, 59),
        (3, 200),
        (20, 200),
        (199, 200),
        (200, 200),
        (30, 900),
    ]:
        assert binomial_tail(k, trials, 0.05) == pytest.approx(
            exact_binomial_cdf(k, trials, Fraction(1, 20))
        )
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert exact_binomial_cdf(
        3, 200, Fraction(clopper_pearson_upper_bound(3, 200, 0.01))
    ) == pytest.approx(0.01)
    assert binomial_tail(5 * 10**7, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_choose_threshold_keeps_violation_rate_within_error_budget():
    rng = np.random.default_rng(2)
    rates = np.linspace(0, 0.2, 41) + 0.001
    violations = 0
    # Stricter thresholds always score better here, so the strictest certified threshold is selected.
    bad_rejected = np.arange(len(rates)) * 1000
    for _ in range(1000):
        good_rejected = np.searchsorted(np.sort(rng.random(400)), rates).tolist()
        violations += (
            rates[choose_threshold(good_rejected, bad_rejected, 400, 0.05, 0.1)] > 0.05
        )
    assert 20 < violations < 110
    assert choose_threshold([0, 0], [0, 9], 58, 0.05, 0.05) is None
    assert choose_threshold([0, 0, 0, 0, 1], [0, 9, 9, 9, 20], 59, 0.05, 0.05) == 2


def test_error_per_test_uses_smallest_valid_bonferroni_divisor():
    rng = random.Random(4)
    for count in range(60):
        sizes = rng.choices(range(150), k=count)
        testable = {
            divisor: sum(0.95**size <= 0.05 / divisor for size in sizes)
            for divisor in range(1, count + 2)
        }
        min_divisor = min(
            divisor for divisor in testable if testable[divisor] <= divisor
        )
        assert error_per_test(Counter(sizes), 0.05, 0.05) == 0.05 / min_divisor


@pytest.fixture(scope="module")
def labelled(spark):
    """Labelled text metrics. Symbols signal low quality in "aa" but are normal for null lang; "rare" has few labels."""
    rng = random.Random(3)

    def make_text(symbol_rate: float) -> str:
        return " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in generate_text(rng, 80).split()
        )

    rows = [(make_text(0.02), "aa", 1) for _ in range(300)] + [
        (make_text(0.9), "aa", 0) for _ in range(40)
    ]
    rows += [(make_text(0.9), None, 1) for _ in range(300)] + [
        (make_text(0.9).upper(), None, 0) for _ in range(40)
    ]
    rows += [(make_text(0), "rare", 1) for _ in range(20)] + [
        (make_text(0.9), "rare", 0) for _ in range(20)
    ]
    rows += [(make_text(0), "rare", 1)] * 500 + [
        (None, "aa", 1),
        ("Too short.", "aa", 1),
        (make_text(0), "aa", None),
    ]
    return measure_texts(make_df(spark, LABELLED_SCHEMA, rows))


def test_cutoffs_are_calibrated_per_stratum_ignoring_duplicates(labelled):
    cutoffs_df = calibrate_cutoffs(
        with_conflicting_columns(labelled, "stratum key is_good")
    )
    assert collect_sorted_rows(cutoffs_df.selectExpr("stratum", "bound <= 0.05")) == [
        ("aa", True),
        (None, True),
    ]
    result_df = apply_rules(
        with_conflicting_columns(labelled, "KEPT symbols _cutoff_key"), cutoffs_df
    ).filter("label IS NOT NULL")
    assert collect_sorted_rows(result_df.filter("base_failed"), "text", "kept") == [
        ("Too short.", False),
        (None, False),
    ]
    assert_rows(
        result_df.filter("NOT base_failed")
        .selectExpr("lang", "label", "kept", "get(failed_rules, 0)")
        .distinct(),
        [
            ("aa", 1, True, None),
            ("aa", 0, False, "symbols"),
            (None, 1, True, None),
            (None, 0, False, "capitals"),
            ("rare", 1, True, None),
            ("rare", 0, True, None),
        ],
    )


def test_small_strata_do_not_consume_error_budget(spark):
    rng = random.Random(5)
    strata = ["large"] * 130 + [f"tiny {i}" for i in range(150)] * 8
    metrics_df = measure_texts(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(generate_text(rng, 80), stratum, 1) for stratum in strata],
        )
    )
    [actual] = calibrate_cutoffs(metrics_df).collect()
    assert (actual.stratum, actual.rejected) == ("large", 0)
    assert actual.bound == pytest.approx(1 - 0.05 ** (1 / actual.good))
    assert clopper_pearson_upper_bound(0, actual.good, 0.05 / 100) > 0.05


def test_calibration_matches_reference(labelled):
    rule_values = array(*map(expr, RULES.values()))
    stratum_df = labelled.filter(
        "lang = 'aa' AND label IS NOT NULL AND n_words >= 50"
    ).select("label", "text_hash", rule_values)
    rows = stratum_df.collect()
    train_values = list(
        zip(
            *(
                values
                for label, text_hash, values in rows
                if label and text_hash % 4 == 0
            )
        )
    )
    rule_stats = [
        (statistics.mean(values), max(statistics.stdev(values), MIN_SPREAD))
        for values in train_values
    ]
    holdout = [(label, values) for label, text_hash, values in rows if text_hash % 4]
    good_count = sum(label for label, _ in holdout)
    candidates = []
    for margin in MARGINS:
        cutoffs = [mean + margin * stddev for mean, stddev in rule_stats]
        rejected = Counter(
            label
            for label, values in holdout
            if any(map(float.__gt__, values, cutoffs))
        )
        # Only two of the three strata are large enough to be certified, so they split the error budget.
        if exact_binomial_cdf(rejected[1], good_count, Fraction(1, 10)) <= 0.01 / 2:
            candidates.append(
                (rejected[1] - rejected[0], [*cutoffs, good_count, rejected[1]])
            )
    best = [row for loss, row in candidates if loss == min(candidates)[0]]
    [actual] = (
        calibrate_cutoffs(labelled, Guarantee(0.1, 0.99))
        .filter("stratum = 'aa'")
        .collect()
    )
    assert list(actual[1:-1]) == pytest.approx(best[(len(best) - 1) // 2], rel=1e-5)


def test_only_base_rules_apply_without_labels(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    metrics_df = measure_texts(
        make_df(
            spark, LABELLED_SCHEMA, [(" ".join(tokens), None, None) for tokens in texts]
        )
    )
    result_df = apply_rules(metrics_df, calibrate_cutoffs(metrics_df)).select(
        "n_words", "n_repeat_words", "kept"
    )
    assert_rows(
        result_df, [(49, 0, False), (50, 0, True), (100, 50, True), (100, 52, False)]
    )


def test_rule_verdicts_match_sql_and_separate_quality_classes(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    result_df = queries.document_rule_verdicts(spark, input_dir)
    assert_rows(
        result_df.drop("kept", "failed_rules"),
        run_duckdb_query(sql.DOCUMENT_RULE_COUNTS, input_dir),
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_corpus_table(spark, input_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.1
