"""Queries that run the corpus operators. Each takes a SparkSession and a directory of input tables.

Models are fitted on a training split and applied to all documents. ``held_out`` flags the documents excluded from
training, which can be used for unbiased evaluation.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from lapforge.llm.clustering import cluster_vectors
from lapforge.llm.conversations import repair_conversations
from lapforge.llm.decontamination import find_contamination
from lapforge.llm.embeddings import find_near_duplicate_vectors
from lapforge.llm.labels import resolve_majority_labels, join_text_labels
from lapforge.llm.language import fit_language_code, identify_language
from lapforge.llm.language_model import (
    build_lexicon,
    score_encoded,
    encode_documents,
    train_on_encoded,
)
from lapforge.llm.licenses import find_licenses
from lapforge.llm.minhash import find_near_duplicates
from lapforge.llm.pieces import Vocabulary, decode, encode
from lapforge.llm.quality import fit_quality_model, score_quality
from lapforge.llm.quality_rules import apply_rules, calibrate_cutoffs, measure_texts
from lapforge.llm.tables import is_held_out, read_corpus_table
from lapforge.llm.toxicity import fit_toxicity_model, score_toxicity
from lapforge.runtime import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(3, 1)
    )
    predictions = identify_language(
        docs, fit_language_code(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, count their links and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    docs, train_df = _load_documents_and_examples(spark, data_dir, "quality")
    scored_df = score_quality(docs, fit_quality_model(train_df))
    return scored_df.select(
        "doc_id", "held_out", "score", _predict_label(QUALITY_THRESHOLD)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic sentence spans, training on 80% of the labels."""
    docs, train_df = _load_documents_and_examples(spark, data_dir, "toxic")
    scored_df = score_toxicity(
        docs, fit_toxicity_model(train_df), threshold=TOXICITY_THRESHOLD
    )
    spans = array_join(
        transform("offending", lambda span: concat_ws(":", span["start"], span["end"])),
        ",",
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        spans.alias("offending"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the first and last match positions of the three key phrases."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return find_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").cast("long").alias("first_word"),
        array_max("phrases.word").cast("long").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "licenses.label")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under recurrent and unigram models trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(7, 2)
    lexicon = build_lexicon(docs.filter(~held_out))
    encoded_df = encode_documents(docs, lexicon)
    return score_encoded(
        encoded_df, train_on_encoded(encoded_df.filter(~held_out), lexicon)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(lexicon.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a subword tokenization of each document and check that it decodes to the original text."""
    vocabulary = Vocabulary.load(model_path)
    encoded_df = encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode(encoded_df, vocabulary).select(
        "doc_id",
        "piece_ids",
        coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost edits that make its roles alternate."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).turns


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using cutoffs certified per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metrics_df = materialize(
        measure_texts(docs.select("doc_id", "lang", "text")).drop("text")
    )
    cutoffs = calibrate_cutoffs(
        metrics_df.join(resolve_majority_labels(labels, "quality"), "doc_id")
    )
    return apply_rules(metrics_df, cutoffs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster (k=8), squared distance, cluster and total inertia, and centroid digest."""
    assignments, centroids, inertias = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        return get(lit(list(map(str, values))).cast("array<string>"), "cluster")

    return assignments.select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def _load_documents_and_examples(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5, 0)
    )
    return docs, join_text_labels(
        docs.filter("NOT held_out"), read_corpus_table(spark, data_dir, "labels"), label
    )


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
