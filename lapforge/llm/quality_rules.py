"""Quality rules with per-stratum cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The cutoffs for ``RULES`` are calibrated on labelled documents that pass the base rules. A
quarter of them is used to estimate each rule's mean and standard deviation per stratum, and a *margin* places every
cutoff the same number of standard deviations above its mean. The other three quarters form the holdout set used to
test each margin. The bound therefore holds jointly for all rules, and the error budget is split across the strata
with enough samples to be certified.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    stddev,
    when,
    xxhash64,
)

from lapforge.llm.frames import (
    column,
    columns_except,
    prepare_join_side,
    with_fields,
    with_text_fields,
)
from lapforge.llm.risk_control import (
    choose_threshold,
    error_per_test,
    trials_needed,
    clopper_pearson_upper_bound,
)
from lapforge.llm.texts import MARK, UPPER, Texts, sum_segments
from lapforge.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
]

# SQL expression for each rule's metric. A document fails a rule if the metric exceeds the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "non_letters": "1 - try_divide(n_letters, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

# Candidate margins, in standard deviations above the mean, ordered from lenient to strict.
MARGINS = [2 ** (step / 4) for step in range(32, -1, -1)]
MIN_SPREAD = 0.01

_WINDOW = 3
_FOLDS = 4


@dataclass(frozen=True)
class Guarantee:
    """With probability ``confidence``, the false rejection rate is at most ``false_rejection`` in every stratum.

    Applies to distinct texts that pass the base rules and come from the same distribution as the labelled data.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "Both the rate and the confidence must lie strictly between 0 and 1."
            )


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``COUNTS`` columns and ``text_hash``, overwriting any with the same names. Does not shuffle.

    Words are split on ASCII whitespace and are case-sensitive. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. All counts are zero for null or
    empty text. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    counts_df = with_text_fields(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNTS),
        text_col,
    )
    return counts_df.select(
        *columns_except(counts_df, ["text_hash"]),
        xxhash64(column(text_col)).alias("text_hash"),
    )


def fails_base_rules() -> Column:
    """Return a predicate matching measured texts that are too short or consist mostly of repeated phrases."""
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    guarantee: Guarantee = Guarantee(),
    label_col: str = "label",
    stratum_col: str = "lang",
) -> DataFrame:
    """Calibrate the rule cutoffs and return one row per ``stratum``.

    Each row also has the count of ``good`` holdout texts, how many were ``rejected``, and that rate's upper ``bound``.

    Label 1 is good and 0 is bad; other rows are ignored. Texts are deduplicated per stratum and take their majority
    label, with ties counted as good. Null is treated as its own stratum. Strata with too few good texts to meet the
    guarantee are omitted, and empty input gives empty output.
    """
    label = column(label_col).try_cast("double")
    examples = materialize(
        metrics_df.filter(label.isin(0, 1) & ~fails_base_rules())
        .groupBy(column(stratum_col).cast("string").alias("stratum"), "text_hash")
        .agg(
            (avg(label) >= 0.5).alias("is_good"),
            *(F.max(expr(rule)).alias(name) for name, rule in RULES.items()),
        )
        .withColumns(
            {
                "key": xxhash64("stratum"),
                "is_held_out": pmod("text_hash", lit(_FOLDS)) > 0,
            }
        )
    )
    stratum_stats = (
        examples.filter("is_good AND NOT is_held_out")
        .groupBy("key")
        .agg(
            *(F.round(avg(name), 9).alias(f"{name}_usual") for name in RULES),
            *(
                greatest(F.round(stddev(name), 9), lit(MIN_SPREAD)).alias(
                    f"{name}_spread"
                )
                for name in RULES
            ),
        )
    )
    stratum_stats = prepare_join_side(stratum_stats)

    max_z_score = greatest(
        *(expr(f"({name} - {name}_usual) / {name}_spread") for name in RULES)
    )
    holdout = (
        examples.filter("is_held_out")
        .join(stratum_stats, "key")
        .withColumn("excess", max_z_score)
    )

    def count_rejections(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("excess") > margin)) for margin in MARGINS)
        )

    outcomes = materialize(
        holdout.groupBy("key", "stratum").agg(
            count_rejections(col("is_good")).alias("good_rejected"),
            count_rejections(~col("is_good")).alias("bad_rejected"),
            count_if("is_good").alias("good"),
        )
    )
    certify = partial(
        _certify_cutoffs,
        guarantee.false_rejection,
        _error_per_stratum(outcomes, guarantee),
    )
    input_cols = map(col, ["good_rejected", "bad_rejected", "good"])
    margins_df = with_fields(
        outcomes, certify, "margin double, rejected bigint, bound double", *input_cols
    )
    cutoff_exprs = (
        f"{name}_usual + margin * {name}_spread AS {name}" for name in RULES
    )
    certified_df = margins_df.filter("margin IS NOT NULL").join(stratum_stats, "key")
    return materialize(
        certified_df.selectExpr("stratum", *cutoff_exprs, "good", "rejected", "bound")
    )


def apply_rules(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, the ``failed_rules`` array and ``kept``, overwriting any columns with the same names.

    A value equal to its cutoff passes. Only the base rules apply to strata without cutoffs.
    """
    cutoff_cols = [f"_cutoff_{name}" for name in ("key", *RULES)]
    cutoff_lookup = prepare_join_side(
        cutoffs.select(xxhash64("stratum"), *RULES).toDF(*cutoff_cols)
    )
    df = metrics_df.select(
        *columns_except(
            metrics_df, [*cutoff_cols, "base_failed", "failed_rules", "kept"]
        )
    )
    failures = (
        when(expr(rule) > col(f"_cutoff_{name}"), name) for name, rule in RULES.items()
    )
    return (
        df.join(
            cutoff_lookup,
            xxhash64(column(stratum_col).cast("string")) == col("_cutoff_key"),
            "left",
        )
        .withColumns(
            {
                "base_failed": fails_base_rules(),
                "failed_rules": array_compact(array(*failures)),
            }
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop(*cutoff_cols)
    )


def _error_per_stratum(outcomes: DataFrame, guarantee: Guarantee) -> float:
    """Return the significance level for each stratum's test.

    Sample counts are capped at a size sufficient for any split of the error budget, so only a small histogram is
    collected to the driver.
    """
    rate = guarantee.false_rejection
    error = 1 - guarantee.confidence
    sample_cap = trials_needed(rate, error / max(outcomes.count(), 1))
    return error_per_test(
        dict(outcomes.groupBy(least("good", lit(sample_cap))).count().collect()),
        rate,
        error,
    )


def _certify_cutoffs(max_rate: float, error: float, *outcomes: pa.Array) -> list[tuple]:
    results = []
    for good_rejected, bad_rejected, n_good in zip(
        *(values.to_pylist() for values in outcomes)
    ):
        best = choose_threshold(good_rejected, bad_rejected, n_good, max_rate, error)
        if best is None:
            results.append((None, None, None))
        else:
            results.append(
                (
                    MARGINS[best],
                    good_rejected[best],
                    clopper_pearson_upper_bound(good_rejected[best], n_good, error),
                )
            )
    return list(zip(*results))


def _compute_text_counts(texts: Texts) -> list[np.ndarray]:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, texts.bounds, np.int64)

    strings = pa.array(texts.strings, pa.large_string())
    word_text_ids, word_codes = _dictionary_encode_segments(
        pc.ascii_split_whitespace(strings)
    )
    line_text_ids, line_codes = _dictionary_encode_segments(
        pc.split_pattern(strings, "\n")
    )
    n_distinct_lines = count_per_text(
        line_text_ids[np.unique(line_codes, return_index=True)[1]]
    )
    return [
        count_per_text(word_text_ids),
        count_chars(~texts.among(" \t\n\v\f\r")),
        count_chars(texts.among(SYMBOLS)),
        count_per_text(line_text_ids) - n_distinct_lines,
        count_per_text(word_text_ids[_in_repeated_window(word_codes)]),
        count_per_text(line_text_ids),
        count_chars(texts.classes <= MARK),
        count_chars(texts.classes == UPPER),
    ]


def _dictionary_encode_segments(
    segment_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank segment's text index and a dictionary code unique to its (text index, value) pair."""
    segments = segment_lists.flatten()
    non_blank = pc.and_not(pc.not_equal(segments, ""), pc.ascii_is_space(segments))
    text_ids = pc.list_parent_indices(segment_lists).filter(non_blank).to_numpy()
    return text_ids, _dictionary_encode_pairs(
        text_ids, segments.filter(non_blank).dictionary_encode().indices.to_numpy()
    )


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    Word codes are not shared between texts, so an n-gram that crosses a text boundary never counts as repeated.
    """
    ngram_codes = word_codes
    for offset in range(1, _WINDOW):
        ngram_codes = _dictionary_encode_pairs(ngram_codes[:-1], word_codes[offset:])
    starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW)] = True
    return is_covered
