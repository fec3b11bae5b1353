"""Calibrated quality scoring from document statistics, using kernel ridge regression on random Fourier features.

Inner products of cosines of random projections approximate a Gaussian kernel (Rahimi and Recht, 2007), so a linear
fit on these features acts as a kernel fit. The normal equations are sums over rows: each partition computes a partial
sum, and one small system is solved regardless of training set size. Isotonic regression then calibrates the scores to
probabilities. It is fitted on ridge regression's closed-form leave-one-out scores, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop

from lapforge.llm.frames import (
    iter_chunks,
    to_list_array,
    sum_vectors,
    with_text_fields,
)
from lapforge.llm.texts import (
    DIGIT,
    LINE_FEED,
    LOWER,
    MARK,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Spans,
    Texts,
    hash_sequences,
    hash_spans,
    sum_segments,
)
from lapforge.runtime import materialize

FEATURE_COUNT = 512
RIDGE = 0.03
CALIBRATION_BINS = 1000
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "letters",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "doubled_signs",
    "words_without_letters",
    "short_words",
    "sentence_ends",
    "repeated_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_five_words",
)

_CHUNK_SIZE = 100_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel over standardized statistics."""

    mean: np.ndarray
    projections: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: np.ndarray, bandwidth: float, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-d² / (2 bandwidth²))``, where ``d`` is the standardized distance."""
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((len(mean), count)) / (
            bandwidth * std[:, None]
        )
        return cls(mean, projections, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.mean) @ self.projections + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` fitted on mean-centered labels, with a calibration curve (``knots``, ``probabilities``)."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return np.interp(
            self.mean_label + self.features(statistics) @ self.weights,
            self.knots,
            self.probabilities,
        )


def fit_quality_model(
    labelled: DataFrame,
    feature_count: int = FEATURE_COUNT,
    bandwidth: float = len(STATISTICS) ** 0.5,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` and ``label`` columns, using every row labelled 0 or 1 and ignoring the rest.

    A null text is treated as empty. If all labels are equal, the model always predicts that label; with no valid
    labels, it predicts 0.5.
    """

    def compute_stats(texts: Texts) -> tuple:
        return (
            to_list_array(
                np.arange(len(texts) + 1) * len(STATISTICS),
                compute_document_statistics(texts).ravel(),
            ),
        )

    train_df = with_text_fields(
        labelled.filter("label IN (0, 1)"),
        compute_stats,
        "statistics array<double>",
        "text",
    )
    train_df = materialize(train_df.select("statistics", col("label").cast("double")))
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    summary = train_df.agg(
        avg("label"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    mean_label = 0.5 if summary[0] is None else summary[0]
    mean, std = np.nan_to_num(np.array(summary[1:], float))
    # Statistics are ratios and logarithms. Floor the standard deviation to avoid amplifying near-constant ones' noise.
    features = FourierFeatures.draw(
        mean, np.maximum(std, 0.05), bandwidth, feature_count, seed
    )

    gram, moments = _build_normal_equations(train_df, features, mean_label)
    # An LU inverse can hang indefinitely in OpenBLAS 0.3.30 after a fork, and the process forks to start the JVM.
    inverse = np.linalg.pinv(
        gram + ridge * np.eye(feature_count), rcond=0, hermitian=True
    )
    weights = inverse @ moments
    counts, scores, positives = _compute_leave_one_out_histogram(
        train_df, features, mean_label, weights, inverse
    )
    knots, probabilities = (
        fit_isotonic_curve(counts, scores, positives)
        if counts.any()
        else ([0.0], [mean_label])
    )
    return QualityModel(
        features, mean_label, weights, np.array(knots), np.array(probabilities)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the text has label 1.

    Each row is scored independently on its full text. A null text is scored as empty, with all statistics equal to 0.
    """
    return with_text_fields(
        docs,
        lambda texts: (model.score(compute_document_statistics(texts)),),
        "score double",
        text_col,
    )


def compute_document_statistics(texts: Texts) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: three log-scaled values, then character and word ratios."""
    classes, codes = texts.classes, texts.codes
    words = texts.runs(classes != SPACE)
    hashes = hash_spans(texts.lower_case, words.starts, words.lengths)
    word_count = np.maximum(words.counts, 1)
    has_letter = np.logical_or.reduceat(classes <= LOWER, words.starts)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, texts.bounds, np.int32)

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        return count_chars(mask) / np.maximum(texts.lengths, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.bounds) / word_count

    statistics = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_over_words(words.lengths)),
        "log_line_length": np.log1p(words.counts / count_chars(codes == LINE_FEED)),
        "letters": char_ratio(classes <= MARK),
        "upper_case": char_ratio(classes == UPPER),
        "digits": char_ratio(classes == DIGIT),
        "punctuation": char_ratio(classes == PUNCTUATION),
        "symbols": char_ratio(classes >= SYMBOL),
        "doubled_signs": char_ratio(
            (classes >= PUNCTUATION) & (codes == np.roll(codes, 1))
        ),
        "words_without_letters": mean_over_words(~has_letter),
        "short_words": mean_over_words(has_letter & (words.lengths <= 3)),
        "sentence_ends": mean_over_words(texts.among(".!?")[words.ends - 1]),
        "repeated_words": _count_duplicate_hashes(words, hashes) / word_count,
        "stuttered_words": mean_over_words(hashes == words.neighbours(hashes, -1)),
        "repeated_word_pairs": _count_duplicate_hashes(
            words, hash_sequences(words, hashes, 2)
        )
        / word_count,
        "repeated_five_words": _count_duplicate_hashes(
            words, hash_sequences(words, hashes, 5)
        )
        / word_count,
    }
    return np.stack([statistics[name] for name in STATISTICS], axis=1)


def fit_isotonic_curve(
    counts: np.ndarray, scores: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators; return each non-empty bin's mean score and fitted value.

    The inputs hold each bin's row count, score sum and label sum, with bins in ascending score order.
    """
    counts, scores, positives = (
        values[counts > 0] for values in (counts, scores, positives)
    )
    pools: list[np.ndarray] = []
    for pool in np.stack([positives, counts, np.ones(len(counts))], axis=1):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, bins_per_pool = np.array(pools).T
    return scores / counts, np.repeat(
        pooled_positives / pooled_counts, bins_per_pool.astype(int)
    )


def _count_duplicate_hashes(words: Spans, hashes: np.ndarray) -> np.ndarray:
    """Count the hashes in each text that repeat an earlier one. Sorting by (text, hash) preserves the text bounds."""
    text_index_bits = np.uint64(len(words.counts).bit_length())
    keys = np.sort(
        words.owners.astype(np.uint64) << (np.uint64(64) - text_index_bits)
        | hashes >> text_index_bits
    )
    return sum_segments(keys == words.neighbours(keys, -1), words.bounds)


def _iter_labelled_features(
    batch: pa.RecordBatch, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_chunks(batch["statistics"], _CHUNK_SIZE):
        statistics = (
            batch["statistics"][chunk].flatten().to_numpy().reshape(-1, len(STATISTICS))
        )
        yield features(statistics), batch["label"][chunk].to_numpy()


def _build_normal_equations(
    df: DataFrame, features: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    feature_count = len(features.phases)

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        system = total.reshape(feature_count + 1, feature_count)
        for feature_matrix, labels in _iter_labelled_features(batch, features):
            system[:feature_count] += feature_matrix.T @ feature_matrix
            system[feature_count] += (labels - mean_label) @ feature_matrix

    system = sum_vectors(df, accumulate, (feature_count + 1) * feature_count).reshape(
        feature_count + 1, feature_count
    )
    return system[:feature_count], system[feature_count]


def _compute_leave_one_out_histogram(
    df: DataFrame,
    features: FourierFeatures,
    mean_label: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Bin rows by leave-one-out score and return each bin's row count, score sum and label sum."""

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for feature_matrix, labels in _iter_labelled_features(batch, features):
            leverage = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
            scores = labels - (labels - mean_label - feature_matrix @ weights) / (
                1 - leverage
            )
            # The bins cover -0.5 to 1.5; out-of-range scores go into the first or last bin.
            bins = np.clip(
                (scores + 0.5) / 2 * CALIBRATION_BINS, 0, CALIBRATION_BINS - 1
            ).astype(int)
            total += np.concatenate(
                [
                    np.bincount(bins, values, CALIBRATION_BINS)
                    for values in (None, scores, labels)
                ]
            )

    return sum_vectors(df, accumulate, 3 * CALIBRATION_BINS).reshape(
        3, CALIBRATION_BINS
    )
