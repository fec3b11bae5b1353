"""Detect toxic sentences from document-level labels using multiple-instance learning.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its word and stem features,
and the document's score is their noisy-or, ``1 - prod(1 - p)`` (Viola, Platt and Zhang, 2005). Fitting this to the
document labels attributes toxicity to individual sentences without needing sentence-level labels.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    log,
    octet_length,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapforge.llm.frames import (
    bounded_sample,
    iter_chunks,
    prepare_join_side,
    to_list_array,
    prepare_workers,
    read_texts,
    with_text_fields,
)
from lapforge.llm.minhash import find_near_duplicates
from lapforge.llm.numerics import Adam, sigmoid
from lapforge.llm.texts import (
    DIGIT,
    Spans,
    Texts,
    lengths_to_bounds,
    code_points,
    hash_spans,
    sum_segments,
)
from lapforge.runtime import create_literal_df, materialize

STEM_LENGTHS = (4, 5, 7)
MAX_TRAINING_EXAMPLES = 50_000
MAX_EXAMPLE_FEATURES = 1_000_000
TRAINING_STEPS = 300
RIDGE = 10.0
MIN_LIFT = 2.0
MIN_EVIDENCE = 3.0

_MIN_PENALTY = 0.01
# Noisy-or leak: the approximate fraction of documents that may be labelled toxic with no evidence in their text.
_LEAK = 0.01
_MIN_BIAS = -20.0
_BISECTIONS = 30
_COUNT_BYTES = 4 * 1024 * 1024
_UNICODE_SENTENCE_TERMINATORS = code_points("。！？।؟")


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model whose features (``cues``) are hashes of words and stems.

    A sentence's log odds are ``bias`` plus the ``weights`` of its features, or ``plain_bias`` if it has none.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    plain_bias: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.cues)

    def find_cues(self, texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the sentence spans, plus the sentence index and feature index of each matched feature, in order.

        Repeated words count once per sentence.
        """
        sentences, sentence_idx, features = _extract_sentence_features(
            texts, lambda hashes: self._index.get_indexer(hashes) >= 0
        )
        return sentences, sentence_idx, self._index.get_indexer(features)


def fit_toxicity_model(
    labelled: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    max_example_features: int = MAX_EXAMPLE_FEATURES,
    ridge: float = RIDGE,
    min_lift: float = MIN_LIFT,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (1 for toxic, 0 for clean), ignoring rows with any other label.

    Words and stems are counted over all distinct rows. Any that is at least ``min_lift`` times as frequent in toxic
    text, with a log likelihood ratio of at least ``min_evidence``, becomes a feature; there is no vocabulary limit.
    Weights are fitted on a sample of at most ``max_examples`` documents and ``max_example_features`` feature
    occurrences in total. They are non-negative, so benign words cannot offset toxic ones, and each has an L2 penalty
    of ``ridge`` divided by its feature's squared log likelihood ratio. Duplicate rows count once, and near-duplicates
    with the same label share a sample weight of 1. No features are selected unless both classes are present.
    """
    labelled = labelled.where("label IN (0, 1)").select(
        col("text").cast("string"), col("label").cast("int")
    )
    labelled = _with_sample_weights(
        materialize(labelled.distinct().withColumn("doc_id", xxhash64("text", "label")))
    )
    # Priority sampling (Duffield, Lund and Thorup, 2007): a near-duplicate group is sampled as often as one document.
    labelled = labelled.withColumn(
        "draw", (col("doc_id") / 2.0**64 + 0.5) / col("mass")
    ).drop("doc_id")
    bags = _build_feature_bags(
        _select_sample_candidates(labelled, max_examples),
        _select_toxic_features(labelled, min_lift, min_evidence),
    )
    sample = bounded_sample(
        bags, col("draw"), F.size("cue"), max_examples, max_example_features
    )
    features, first_idx, feature_idx = np.unique(
        pc.list_flatten(sample["cue"]).to_numpy(),
        return_index=True,
        return_inverse=True,
    )
    evidence = pc.list_flatten(sample["evidence"]).to_numpy()[first_idx]
    weights, *biases = _fit_noisy_or(
        sample, feature_idx, _MIN_PENALTY + ridge / evidence**2
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], *biases)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences, replacing any columns with those names.

    A sentence is flagged if its score reaches ``threshold``, or if it has the top score (including ties) in a document
    that does. Each entry has ``start`` and ``end`` offsets in code points, and a ``score``. Rows are scored
    independently and without truncation, so empty input gives empty output. Null texts and texts without words score 0.
    """

    def score_batch(texts: Texts) -> tuple:
        sentences, sentence_idx, feature_idx = model.find_cues(texts)
        weight_sums = np.bincount(
            sentence_idx, model.weights[feature_idx], len(sentences)
        )
        log_odds = np.where(weight_sums > 0, model.bias + weight_sums, model.plain_bias)
        doc_scores = -np.expm1(
            -sum_segments(np.logaddexp(0, log_odds), sentences.bounds)
        )
        sentence_scores = sigmoid(log_odds)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.owners, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[sentences.owners])
        offsets = texts.bounds[sentences.owners[flagged]]
        positions = [
            (edges[flagged] - offsets).astype(np.int32)
            for edges in (sentences.starts, sentences.ends)
        ]
        offending = pa.StructArray.from_arrays(
            [*positions, sentence_scores[flagged]], ["start", "end", "score"]
        )
        return np.abs(doc_scores), to_list_array(
            np.searchsorted(flagged, sentences.bounds), offending
        )

    schema = "score double, offending array<struct<start:int,end:int,score:double>>"
    return with_text_fields(docs, score_batch, schema, text_col)


def _hash_words_and_stems(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the word spans and one row per word: its hash, then its stem hashes (0 if the word is too short)."""
    words = texts.runs(texts.classes <= DIGIT)
    hashes = np.zeros((len(words), 1 + len(STEM_LENGTHS)), np.uint64)
    hashes[:, 0] = hash_spans(texts.lower_case, words.starts, words.lengths)
    for col_idx, length in enumerate(STEM_LENGTHS, 1):
        long_enough = np.flatnonzero(words.lengths >= length)
        stem_hashes = hash_spans(
            texts.lower_case,
            words.starts[long_enough],
            np.full(len(long_enough), length),
        )
        hashes[long_enough, col_idx] = ~stem_hashes
    return words, hashes.view(np.int64)


def _split_sentences(texts: Texts, words: Spans) -> tuple[Spans, np.ndarray]:
    """Split on sentence terminators and line feeds. Return the sentence spans and each word's sentence index."""
    terminators = np.flatnonzero(
        texts.among(".!?\n") | np.isin(texts.codes, _UNICODE_SENTENCE_TERMINATORS)
    )
    segment_idx = np.searchsorted(terminators, words.starts)
    is_first = np.diff(segment_idx, prepend=-1) != 0
    is_last = np.diff(segment_idx, append=-1) != 0
    return (
        texts.spans(words.starts[is_first], words.ends[is_last]),
        np.cumsum(is_first) - 1,
    )


def _extract_sentence_features(
    texts: Texts, predicate: Callable[[np.ndarray], np.ndarray]
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the sentence spans and each matching feature's sentence index and hash. Words count once per sentence."""
    words, hashes = _hash_words_and_stems(texts)
    sentences, word_to_sentence = _split_sentences(texts, words)
    matches = np.flatnonzero(predicate(hashes.ravel()))
    word_idx, col_idx = np.divmod(matches, hashes.shape[1])
    sentence_idx = word_to_sentence[word_idx]
    is_first = ~pd.Index(
        hashes[word_idx, 0] ^ (sentence_idx * hashes.shape[1] + col_idx)
    ).duplicated()
    return sentences, sentence_idx[is_first], hashes.ravel()[matches[is_first]]


def _with_sample_weights(labelled: DataFrame) -> DataFrame:
    """Add the sample weight column ``mass``. Near-duplicates with the same label split a weight of 1 evenly."""
    members = find_near_duplicates(labelled).join(
        labelled.select("doc_id", "label"), "doc_id"
    )
    groups = members.groupBy("component_id", "label").count().where("count > 1")
    weights = members.join(
        prepare_join_side(groups), ["component_id", "label"]
    ).selectExpr("doc_id", "1 / count AS mass")
    return labelled.join(prepare_join_side(weights), "doc_id", "left").fillna(
        {"mass": 1.0}
    )


def _select_toxic_features(
    labelled: DataFrame, min_lift: float, min_evidence: float
) -> DataFrame:
    """Return the hash (``cue``) and log likelihood ratio (``evidence``) of each feature associated with toxicity."""
    prepare_workers(labelled.sparkSession)
    # Longer texts contain more words by chance, so the baseline is the toxic share of bytes, not of documents.
    size = octet_length("text") * col("mass")
    base_rate = labelled.agg(
        try_divide(F.sum(size * col("label")), F.sum(size))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return create_literal_df(labelled.sparkSession, "cue long, evidence double")
    counts = labelled.select("text", "label", "mass").mapInArrow(
        _count_features, "cue long, toxic double, total double"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic = col("toxic")
    clean = col("total") - col("toxic")
    rate = col("toxic") / col("total")
    evidence = toxic * log(rate / base_rate) + clean * coalesce(
        log((1 - rate) / (1 - base_rate)), lit(0)
    )
    has_lift = toxic * (1 - base_rate) >= min_lift * base_rate * clean
    return counts.where(has_lift & (evidence >= min_evidence)).select(
        "cue", evidence.alias("evidence")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sample-weighted counts of each word and stem, in toxic documents and overall.

    Words are deduplicated per document, so repetition adds no evidence. Each distinct word form still counts towards
    its stem, which separates the stem from rare words that a few toxic documents share by chance.
    """
    for batch in batches:
        for rows in iter_chunks(batch["text"], _COUNT_BYTES):
            sub_batch = batch[rows]
            features = pa.concat_tables(
                _extract_distinct_word_features(sub_batch[chunk])
                for chunk in iter_chunks(sub_batch["text"])
            )
            counts = features.group_by("cue", use_threads=False).aggregate(
                [("toxic", "sum"), ("total", "sum")]
            )
            columns = {
                "cue": counts["cue"],
                "toxic": counts["toxic_sum"],
                "total": counts["total_sum"],
            }
            yield from pa.table(columns).to_batches()


def _extract_distinct_word_features(batch: pa.RecordBatch) -> pa.Table:
    words, hashes = _hash_words_and_stems(read_texts(batch["text"]))
    is_first = ~pd.Index(hashes[:, 0] ^ words.owners).duplicated()
    features = hashes[is_first].ravel()
    doc_idx = np.repeat(words.owners[is_first], hashes.shape[1])
    labels = batch["label"].to_numpy()
    weights = batch["mass"].to_numpy()
    return pa.table(
        {
            "cue": features,
            "toxic": (labels * weights)[doc_idx],
            "total": weights[doc_idx],
        }
    ).filter(features != 0)


def _select_sample_candidates(labelled: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` documents by ``draw`` that contain a word. Only these can end up in the sample."""
    docs_with_words = labelled.where(col("text").rlike(r"[\p{L}\p{M}\p{N}]"))
    draws = (
        docs_with_words.select("draw").orderBy("draw").limit(limit).toArrow()["draw"]
    )
    return docs_with_words.where(col("draw") <= lit(pc.max(draws).as_py()))


def _build_feature_bags(examples: DataFrame, features: DataFrame) -> DataFrame:
    """Replace each text with a ``sentences`` count and per-feature ``sentence``, ``cue`` and ``evidence`` arrays.

    Features are matched with a join, so the feature table need not fit in the memory of one process.
    """

    def tokenize(texts: Texts) -> tuple:
        sentences, sentence_idx, term_hashes = _extract_sentence_features(
            texts, lambda hashes: hashes != 0
        )
        local_sentence_idx = (
            sentence_idx - sentences.bounds[sentences.owners[sentence_idx]]
        )
        terms = pa.StructArray.from_arrays(
            [local_sentence_idx, term_hashes], ["sentence", "cue"]
        )
        return sentences.counts, to_list_array(
            np.searchsorted(sentence_idx, sentences.bounds), terms
        )

    docs = with_text_fields(
        examples,
        tokenize,
        "sentences long, forms array<struct<sentence:long,cue:long>>",
        "text",
    )
    keys = docs.drop("text", "forms").columns
    terms = docs.select(*keys, posexplode("forms")).select(*keys, "pos", "col.*")
    # Always keep the first word so that documents with no matching features are not dropped.
    matched = terms.join(prepare_join_side(features), "cue", "left").where(
        "evidence IS NOT NULL OR pos = 0"
    )
    entry = when(col("evidence").isNotNull(), struct("sentence", "cue", "evidence"))
    bags = matched.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("found"))
    return materialize(
        bags.select(*keys, "found.sentence", "found.cue", "found.evidence")
    )


def _fit_noisy_or(
    bags: pa.Table, feature_idx: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights and both biases by penalised maximum likelihood.

    ``feature_idx`` maps each feature occurrence in ``bags``, in order, to its index in ``penalties``. Featureless
    sentences are tracked only as counts. Regularisation shifts some of the effect of rare features into the bias, so
    the bias for featureless sentences is refitted separately to avoid inflating their scores.
    """
    labels = bags["label"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    feature_to_bag = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cue"]).to_numpy()
    )
    sentence_ids = (
        lengths_to_bounds(sentence_counts)[feature_to_bag]
        + pc.list_flatten(bags["sentence"]).to_numpy()
    )
    _, first_idx, sentence_idx = np.unique(
        sentence_ids, return_index=True, return_inverse=True
    )
    bag_idx = feature_to_bag[first_idx]
    featureless_counts = sentence_counts - np.bincount(bag_idx, minlength=len(bags))
    # Upweight sampled near-duplicates to account for the unsampled members of their group.
    sample_weights = np.maximum(
        bags["mass"].to_numpy(), 1 / bags["draw"].to_numpy().max(initial=1)
    )

    def compute_hazard_grad(
        log_odds: np.ndarray, featureless_bias: float
    ) -> np.ndarray:
        """Return the gradient of each document's loss with respect to its hazard, where ``P(clean) = exp(-hazard)``."""
        hazard = np.bincount(
            bag_idx, np.logaddexp(0, log_odds), len(bags)
        ) + featureless_counts * np.logaddexp(0, featureless_bias)
        return sample_weights * np.where(
            labels == 1, np.exp(-hazard - _LEAK) / np.expm1(-hazard - _LEAK), 1
        )

    parameters = np.append(
        np.zeros(len(penalties)),
        np.log(
            (sample_weights @ labels + 1e-9) / (sample_weights @ sentence_counts + 1)
        ),
    )
    weights = parameters[:-1]
    optimizer = Adam(parameters, momentum=0.8, memory=0.9)
    for step in range(TRAINING_STEPS):
        bias = parameters[-1]
        log_odds = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        hazard_grad = compute_hazard_grad(log_odds, bias)
        log_odds_grad = hazard_grad[bag_idx] * sigmoid(log_odds)
        bias_grad = log_odds_grad.sum() + hazard_grad @ featureless_counts * sigmoid(
            bias
        )
        weight_grad = (
            np.bincount(feature_idx, log_odds_grad[sentence_idx], len(weights))
            + penalties * weights
        )
        optimizer.step(
            np.append(weight_grad, bias_grad), 0.3 * (1 - step / TRAINING_STEPS)
        )
        np.maximum(weights, 0, out=weights)

    bias = float(parameters[-1])
    weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
    zero_weight_counts = featureless_counts + np.bincount(
        bag_idx, weight_sums == 0, len(bags)
    )
    low, high = min(_MIN_BIAS, bias), bias
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        is_too_high = (
            compute_hazard_grad(np.where(weight_sums > 0, bias + weight_sums, mid), mid)
            @ zero_weight_counts
            > 0
        )
        low, high = (low, mid) if is_too_high else (mid, high)
    return weights, bias, high
