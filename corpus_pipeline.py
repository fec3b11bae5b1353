"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve
the input columns. Every stage handles empty input, nulls, duplicate rows and extra columns.

    spark-submit corpus_pipeline.py --input DATA_FOLDER --output TOKENS_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from lapforge.llm.decontamination import drop_contaminated
from lapforge.llm.language import fit_language_code, keep_identified
from lapforge.llm.minhash import drop_near_duplicates
from lapforge.llm.pieces import Vocabulary, encode
from lapforge.llm.secrets import bootstrap_secret_tagger, redact_secrets
from lapforge.llm.tables import read_corpus_table
from lapforge.runtime import IterationCheckpointer, build_session, scratch_space
from lapforge.sources.tables import write_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents whose language cannot be identified.

    Drops texts that are null, contain no letters or are ambiguous, and fills in missing ``lang`` values. If there are
    no labelled documents to train on, every text containing a letter is kept.
    """
    return keep_identified(docs, fit_language_code(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder, keeping all rows. Documents with no secrets or no text are unchanged."""
    return redact_secrets(docs, bootstrap_secret_tagger(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding sampled ``piece_ids`` and their count, ``n_pieces``. Null text yields null and 0."""
    encoded_df = encode(docs, Vocabulary.load())
    return encoded_df.withColumn(
        "n_pieces", coalesce(array_size("piece_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("language_id", identify_languages),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet to shared storage, so losing an executor recomputes at most part of
    one stage. A stage's intermediate data is released once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_space(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the output as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="where to save the encoded documents as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        write_parquet(run(spark, args.input), args.output)


if __name__ == "__main__":
    main()
