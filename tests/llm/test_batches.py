"""Tests for the shared text batching, chunking, aggregation and sampling utilities."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, xxhash64

from lapforge.llm import frames
from lapforge.llm.labels import join_text_labels
from lapforge.llm.texts import Texts, hash_spans
from tests.llm.support import documents
from tests.support import assert_rows, get_final_plan, make_df, settings


@given(
    st.lists(st.none() | st.text("aAbé😀\0 \n", max_size=12), max_size=6),
    st.integers(-3, 3),
)
def test_word_spans_hashes_and_neighbours_respect_text_boundaries(strings, offset):
    texts = Texts(strings)
    spans = texts.runs(~texts.among(" \n"))
    words = [
        (text_index, word)
        for text_index, text in enumerate(strings)
        for word in re.findall("[^ \n]+", text or "")
    ]
    assert spans.owners.tolist() == [text_index for text_index, _ in words]
    hashes = hash_spans(texts.codes, spans.starts, spans.lengths).tolist()
    tokens = [word for _, word in words]
    assert len(set(zip(hashes, tokens))) == len(set(hashes)) == len(set(tokens))
    expected = [
        (
            index + offset
            if 0 <= index + offset < len(words)
            and words[index + offset][0] == text_index
            else -1
        )
        for index, (text_index, _) in enumerate(words)
    ]
    assert spans.neighbours(np.arange(len(words)), offset, -1).tolist() == expected


def test_chunks_cover_all_rows_and_isolate_oversized_rows():
    values = pa.array(["a", None, "b" * 5000, "c", "d"])
    assert list(frames.iter_chunks(values, 200)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # The invalid byte is synthetic test data.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    decoded_df = frames.with_text_fields(
        invalid_df, lambda texts: (texts.strings,), "text string", "text"
    )
    assert_rows(decoded_df, [("a�b",)])


def test_filter_on_derived_column_evaluates_udf_once(spark):
    lengths_df = frames.with_text_fields(
        documents(spark, ["ab", None]), lambda texts: (texts.lengths,), "n long", "text"
    )
    assert get_final_plan(lengths_df.filter("n > 0")).count("ArrowEvalPython") == 1


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    input_df = spark.range(300).selectExpr(
        "id % 100 AS id", "if(id % 100 = 7, 1000, 10) AS size"
    )

    def sample_ids(df, max_rows, max_size):
        return frames.bounded_sample(
            df, xxhash64("id"), col("size"), max_rows, max_size
        )["id"].to_pylist()

    assert (
        len(set(size_limited_ids := sample_ids(input_df, 50, 205)))
        == len(size_limited_ids)
        == 20
    )
    assert sample_ids(input_df.repartition(5), 12, 205) == size_limited_ids[:12]
    assert sample_ids(input_df.limit(0), 12, 205) == []


@pytest.mark.parametrize(("limit", "is_broadcast"), [(50, True), (49, False)])
def test_join_side_is_broadcast_only_within_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(500).join(frames.prepare_join_side(spark.range(50)), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == is_broadcast


def test_label_join_handles_missing_duplicate_and_conflicting_labels(spark):
    votes = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    labelled = join_text_labels(
        documents(spark, "abcdef"),
        make_df(spark, "doc_id long, toxic int", votes),
        "toxic",
    )
    assert_rows(labelled, [("a", 1), ("b", 1), ("c", 0)])
