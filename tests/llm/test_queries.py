"""Test the corpus queries and pipeline on the sample tables and small synthetic tables."""

import hashlib
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr

import corpus_pipeline
from lapforge.llm import queries, sql
from lapforge.llm.__main__ import main
from lapforge.llm.pieces import Vocabulary, decode
from lapforge.llm.tables import read_corpus_table
from lapforge.runtime import run_concurrently
from tests.llm.support import (
    collect_by_id,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, output_dir, rows: list[tuple]) -> str:
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    make_df(spark, DOCUMENT_SCHEMA, full_rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "document_duplicates",
        "embedding_duplicates",
        "benchmark_contamination",
        "embedding_clusters",
    ],
)
def test_exact_queries_match_sql(spark, data_dir, name):
    assert_rows(
        getattr(queries, name)(spark, data_dir),
        run_duckdb_query(getattr(sql, name.upper()), data_dir),
    )


def test_language_detection_excludes_held_out_fold_from_training(spark, tmp_path):
    rng = random.Random(1)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(-5, 40)
    }
    labels = {doc_id: ["ta ne ri", "ош ку ля"][doc_id % 2] for doc_id in held_out}
    rows = [
        (doc_id, generate_text(rng, 30, lang), "wrong" if held_out[doc_id] else lang)
        for doc_id, lang in labels.items()
    ]
    result_df = queries.document_languages(
        spark, write_documents(spark, tmp_path, rows)
    )
    assert_rows(
        result_df.select("doc_id", "held_out", "lang_pred"),
        [(key, held_out[key], labels[key]) for key in labels],
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, data_root, query, label
):
    input_dir = f"{data_root}/sf0.1"
    scored_df = (
        query(spark, input_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, input_dir, "labels"), "doc_id")
    )
    recalls = dict(
        scored_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert min(recalls.values()) > 0.75
    assert max(recalls.values()) > 0.98


def test_recurrent_model_outperforms_unigram_model_on_held_out_documents(
    spark, data_dir
):
    scored_df = queries.document_likelihoods(spark, data_dir).filter("held_out")
    assert scored_df.agg(expr("avg(int(score > base_score))")).first()[0] > 0.9


def test_cli_tokenization_round_trips_all_sample_documents(spark, data_dir, tmp_path):
    main(["document_pieces", "--input", data_dir, "--output", str(tmp_path)])
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("round_trip").distinct(), [(True,)]
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    languages = {"aa": "ta ne ri so mu ka lo pe", "bb": "sch ein ung ber lich ü ver zu"}
    clean_rows = [
        (doc_id, generate_text(rng, 120, languages[lang]), lang)
        for doc_id, lang in enumerate([*languages] * 10)
    ]
    question = generate_text(rng, 20)
    prefix = generate_text(rng, 50)
    # This is a fake password used only for testing.
    secret_row = (30, f"{prefix} password = hunter2hunter2", None)
    rejected_rows = [
        (40, None, "aa"),
        (41, "12 34", "aa"),
        clean_rows[0],
        (42, clean_rows[1][1] + " Zu.", "bb"),
    ]
    rejected_rows += [(43, f"{generate_text(rng, 80)} {question.upper()}", "aa")]
    input_dir = write_documents(
        spark, tmp_path, [*clean_rows, secret_row, *rejected_rows]
    )
    make_df(spark, "item_id long, text string", [(1, question)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )

    corpus_pipeline.main(["--input", input_dir, "--output", f"{input_dir}/tokens"])
    result_df = decode(spark.read.parquet(f"{input_dir}/tokens"), Vocabulary.load())
    assert_rows(
        result_df.select("doc_id", "decoded", "lang"),
        [*clean_rows, (30, f"{prefix} password = [REDACTED]", "aa")],
    )
    assert all(
        (row.n_chars, row.n_pieces) == (len(row.text), len(row.piece_ids))
        for row in collect_by_id(result_df).values()
    )


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, small_data_dir
):
    rows = [(1, "tane riso", "aa", "web", 9)] * 2 + [
        (None,) * 5,
        (2, "", None, None, 0),
    ]
    rows.append((3, "mu ka " * 20_000, "bb", None, 1))
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "row id score kept words"
    )

    def get_output_schema(stage) -> str:
        result_df = stage(spark, docs_df, small_data_dir)
        assert {1, 3} <= {row.doc_id for row in result_df.collect()}
        return re.sub(",piece_ids.*", ">", result_df.schema.simpleString())

    stages = dict(corpus_pipeline.STAGES).values()
    assert set(run_concurrently(spark, get_output_schema, stages)) == {
        docs_df.schema.simpleString()
    }
