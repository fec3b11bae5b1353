"""Language identification using error-correcting output codes.

Each language has a binary codeword. For each bit, a naive Bayes classifier over character n-grams separates the
languages with that bit set from the rest (Dietterich and Bakiri, 1995). The predicted language is the one whose
codeword is nearest to the classifiers' margins. The distance is a logistic loss with each bit weighted by its
classifier's accuracy on that language (Escalera, Pujol and Radeva, 2008), so decoding tolerates a few bit errors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lapforge.llm.frames import (
    iter_chunks,
    column,
    prepare_workers,
    read_texts,
    sum_vectors,
    with_text_fields,
)
from lapforge.llm.numerics import softmax
from lapforge.llm.texts import (
    LOWER,
    MARK,
    Texts,
    lengths_to_bounds,
    mix64,
    sum_segments,
)
from lapforge.runtime import materialize

UNDETERMINED = "und"
LONGEST_GRAM = 4
SLOT_BITS = 16
ACCURACY_ROWS_PER_LANGUAGE = 2000
MIN_MARGIN = 0.1

_SLOTS = 1 << SLOT_BITS
# Fraction of each language's n-gram probability mass that is spread uniformly over all hash buckets.
_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_LANGUAGES = 5
_MAX_HADAMARD_LANGUAGES = 64
_RANDOM_BITS_PER_DOUBLING = 10
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageCode:
    """A fitted classifier: -1/+1 ``codewords`` for ``languages``, plus each bit's ``weights`` and ``accuracy``."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray

    def margins(self, texts: Texts) -> np.ndarray:
        """Return each text's margin per bit, normalized by the square root of the n-gram count as n-grams overlap."""
        buckets, bounds = _hash_ngrams(texts)
        sums = [
            sum_segments(bit_weights.take(buckets).sum(axis=0), bounds)
            for bit_weights in self.weights
        ]
        return (
            np.stack(sums, axis=1)
            / np.sqrt(1 + LONGEST_GRAM * np.diff(bounds))[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax over its negative codeword distances."""
        loss_weights = self.accuracy / self.accuracy.mean(axis=1, keepdims=True)
        distances = np.logaddexp(0, -margins) @ (loss_weights * (self.codewords > 0)).T
        distances += np.logaddexp(0, margins) @ (loss_weights * (self.codewords < 0)).T
        return softmax(-distances)


def fit_language_code(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    accuracy_rows_per_language: int = ACCURACY_ROWS_PER_LANGUAGE,
) -> LanguageCode:
    """Fit a classifier for any number of languages on all rows with a language label and at least one letter.

    N-gram counts are aggregated over all of those rows into a DataFrame. Only classifier accuracy is estimated on a
    sample, of about ``accuracy_rows_per_language`` rows per language. Only the model is collected to the driver. If
    the input is empty or has no usable rows, the model has no learned languages.
    """
    labelled_df = docs.select(
        column(text_col).cast("string").alias("text"),
        column(lang_col).cast("string").alias("lang"),
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().collect())
    languages = sorted(doc_counts) or [UNDETERMINED]
    if len(languages) == 1:
        return LanguageCode(
            languages,
            np.ones((1, 1)),
            np.zeros((1, _SLOTS), np.float32),
            np.ones((1, 1)),
        )

    labelled_df = labelled_df.select(
        "text",
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("row"),
    )
    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(_count_ngrams(labelled_df), codewords)
    model = LanguageCode(languages, codewords, weights, np.ones(codewords.shape))
    sample_moduli = lit(
        [
            -(-doc_counts[language] // accuracy_rows_per_language)
            for language in languages
        ]
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("text"), get(sample_moduli, "row")) == 0
    )
    return replace(model, accuracy=_compute_bit_accuracy(sample_df, model))


def identify_language(
    docs: DataFrame,
    model: LanguageCode,
    text_col: str = "text",
    min_lead: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, replacing existing columns of the same name.

    A prediction is ambiguous if the top two scores differ by less than ``min_lead``. Ties resolve to the language that
    sorts first. If the text is null or has no letters, or the model has no learned languages, the result is ``und``
    with score 0, flagged as ambiguous. Each row is classified independently on its full text.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: Texts) -> tuple:
        probs = np.pad(model.decode(model.margins(texts)), ((0, 0), (0, 1)))
        has_letter = sum_segments(texts.classes <= LOWER, texts.bounds, np.int64) > 0
        language = labels[np.where(has_letter, probs.argmax(axis=1), -1)]
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T * (
            language != UNDETERMINED
        )
        return (
            language,
            top_score,
            (top_score - second_score < min_lead) | (language == UNDETERMINED),
        )

    return with_text_fields(
        docs, predict, "lang_pred string, score double, ambiguous boolean", text_col
    )


def keep_identified(
    docs: DataFrame, model: LanguageCode, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Drop rows whose language is ambiguous and fill a null ``lang_col`` with the prediction. No columns are added.

    A model with no learned languages cannot classify any text, so all rows containing a letter are returned unchanged.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(column(text_col).rlike(_LETTER))
    nested_df = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    identified_df = identify_language(nested_df, model).filter("NOT ambiguous")
    fields = {name: col("row")[name] for name in docs.columns}
    if lang_col in fields:
        fields[lang_col] = coalesce(fields[lang_col], "lang_pred")
    return identified_df.select(*(value.alias(name) for name, value in fields.items()))


def make_codewords(num_languages: int) -> np.ndarray:
    """Generate codewords with large pairwise Hamming distances.

    Up to 5 languages use an exhaustive code and up to 64 a Hadamard code; in both, codewords differ in at least half
    their bits. Larger sets use a dense random code (Allwein, Schapire and Singer, 2000) of logarithmic length.
    """
    lang_ids = np.arange(num_languages)[:, None]
    index_bits = (num_languages - 1).bit_length()
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << (num_languages - 1)) >> lang_ids & 1
    elif num_languages <= _MAX_HADAMARD_LANGUAGES:
        bits = np.bitwise_count(np.arange(1, 1 << index_bits) & lang_ids) & 1
    else:
        hashes = mix64(
            lang_ids << 16 | np.arange(_RANDOM_BITS_PER_DOUBLING * index_bits)
        )
        bits = hashes > np.median(hashes, axis=0)
    return np.where(bits, 1.0, -1.0)


def _hash_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets, with one row per n-gram length, and each text's bounds.

    N-grams end at each letter and word end. They include start and end markers but never cross word boundaries.
    """
    in_word = texts.classes <= MARK
    is_ngram_end = in_word | np.roll(in_word, 1)
    symbols = (texts.lower_case * in_word)[is_ngram_end]
    continues_word = np.roll(symbols, 1) != 0
    buckets = np.empty((LONGEST_GRAM, len(symbols)), np.intp)
    prefix_hashes = np.uint32(0x5BD1E995)
    for row in buckets:
        hashes = (prefix_hashes + symbols) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        row[:] = (hashes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
        prefix_hashes = np.roll(hashes, 1) * continues_word
    return buckets, lengths_to_bounds(
        sum_segments(is_ngram_end, texts.bounds, np.int64)
    )


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Count n-grams by language index (``row``) and hash bucket (``slot``)."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = batch["row"].to_numpy()
            for lang_id in np.unique(lang_ids):
                texts = batch["text"].filter(lang_ids == lang_id)
                counts = np.zeros(_SLOTS, np.int64)
                for chunk in iter_chunks(texts):
                    counts += np.bincount(
                        _hash_ngrams(read_texts(texts[chunk]))[0].ravel(),
                        minlength=_SLOTS,
                    )
                buckets = np.flatnonzero(counts).astype(np.int32)
                yield pa.record_batch(
                    {
                        "row": np.full(len(buckets), lang_id),
                        "slot": buckets,
                        "count": counts[buckets],
                    }
                )

    prepare_workers(labelled_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        count_buckets, "row int, slot int, count long"
    )
    return materialize(
        partial_counts_df.groupBy("row", "slot").agg(F.sum("count").alias("count"))
    )


def _fit_bit_classifiers(counts_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Fit n-gram log odds between each bit's positive and negative classes, weighting all languages equally.

    The decision threshold, midway between the closest languages of the two classes, is subtracted from the weights.
    """
    has_bit = codewords.T > 0
    lang_totals = (
        counts_df.groupBy("row")
        .agg(F.sum("count"))
        .toArrow()
        .sort_by("row")[1]
        .to_numpy()
    )

    def extract_frequencies(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lang_ids = batch["row"].to_numpy()
        return (
            lang_ids,
            batch["slot"].to_numpy(),
            batch["count"].to_numpy() / lang_totals[lang_ids],
        )

    def accumulate_class_frequencies(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        lang_ids, buckets, freqs = extract_frequencies(batch)
        for is_positive, class_freqs in zip(has_bit, acc.reshape(len(has_bit), -1)):
            class_freqs += np.bincount(
                is_positive[lang_ids] * _SLOTS + buckets, freqs, 2 * _SLOTS
            )

    sums = sum_vectors(
        counts_df, accumulate_class_frequencies, len(has_bit) * 2 * _SLOTS
    ).reshape(len(has_bit), 2, _SLOTS)
    class_sizes = np.stack([~has_bit, has_bit], axis=1).sum(axis=2, keepdims=True)
    smoothed = (1 - _SMOOTHING) * sums / class_sizes + _SMOOTHING / _SLOTS
    log_odds = np.log(smoothed[:, 1] / smoothed[:, 0]).astype(np.float32)

    def accumulate_language_scores(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        lang_ids, buckets, freqs = extract_frequencies(batch)
        acc += np.concatenate(
            [
                np.bincount(lang_ids, freqs * weights[buckets], len(lang_totals))
                for weights in log_odds
            ]
        )

    mean_scores = sum_vectors(
        counts_df, accumulate_language_scores, has_bit.size
    ).reshape(has_bit.shape)
    boundary_sums = np.where(has_bit, mean_scores, np.inf).min(axis=1) + np.where(
        has_bit, -np.inf, mean_scores
    ).max(axis=1)
    return log_odds - (boundary_sums / 2).astype(np.float32)[:, None]


def _compute_bit_accuracy(sample_df: DataFrame, model: LanguageCode) -> np.ndarray:
    """Compute each bit classifier's accuracy per language, with Laplace (add-one) smoothing."""
    shape = (2, *model.codewords.shape)

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        correct, total = acc.reshape(shape)
        for chunk in iter_chunks(batch["text"]):
            lang_ids = batch["row"][chunk].to_numpy()
            np.add.at(
                correct,
                lang_ids,
                model.margins(read_texts(batch["text"][chunk]))
                * model.codewords[lang_ids]
                > 0,
            )
            np.add.at(total, lang_ids, 1)

    correct, total = sum_vectors(
        sample_df, accumulate, 2 * model.codewords.size
    ).reshape(shape)
    return (correct + 1) / (total + 2)
