"""Detect benchmark contamination in a corpus by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and keeps only the minimum hash in each
sliding window. The selection depends only on the words in the window, so a document and a benchmark item that share
a full window select the same n-gram at the same offset, and no such match is missed. The two sides are joined on
fingerprint, then each candidate match is extended to the full window and verified word by word.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lapforge.llm.frames import column, prepare_join_side
from lapforge.operators.columns import quoted
from lapforge.operators.joins import join_with_null_keys
from lapforge.runtime import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
BITMAP_BITS = 25

_WORD = r"[a-z0-9A-Z\x80-\x{10FFFF}]+"
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_POSITION_MASK = (1 << 31) - 1
_SPAN_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Winnowing:
    """Selects one n-gram of ``gram`` words from each sliding window of ``window`` words."""

    gram: int
    window: int

    def fingerprint(self, words: Column, position: Column) -> Column:
        """Hash the n-gram that starts at the zero-based ``position``."""
        return xxhash64(*(words[position + offset] for offset in range(self.gram)))

    def with_picks(self, df: DataFrame) -> DataFrame:
        """Add ``picks``: the position of the minimum-hash n-gram in each window of ``words``, leftmost on ties."""
        words, ranks = col("words"), col("ranks")

        def compute_rank(position: Column) -> Column:
            return (
                self.fingerprint(words, position)
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(position)
            )

        def find_min_position(start: Column) -> Column:
            candidates = [
                ranks[start + offset] for offset in range(self.window - self.gram + 1)
            ]
            min_rank = least(*candidates) if len(candidates) > 1 else candidates[0]
            return min_rank.bitwiseAND(_POSITION_MASK).cast("int")

        ranked = _with_non_inlined_column(
            df, "ranks", transform(_get_ngram_starts(words, self.gram), compute_rank)
        )
        return ranked.withColumn(
            "picks", transform(_get_ngram_starts(words, self.window), find_min_position)
        ).drop("ranks")


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing A-Z. Null gives an empty array."""
    # Translating characters and splitting on spaces costs half as much as a regular expression.
    from_chars = ascii_uppercase + _SEPARATORS
    to_chars = ascii_lowercase + " " * len(_SEPARATORS)
    return array_remove(
        split(translate(coalesce(text, lit("")), from_chars, to_chars), " "), ""
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_hit``, matched ``spans``, sorted ``item_ids`` and ``contaminated`` flag.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each item is split into sliding windows of ``window_words``
    words; a shorter item forms one window unless it has no words. A document word is matched if it falls within any
    occurrence of a window. Spans are maximal runs of matched words, zero-based and end-exclusive.

    Null text has no words. Each row is evaluated on its own text, even if its id is null or duplicated. Items with a
    null id still match but are omitted from ``item_ids``; duplicate item ids are listed once. Other columns are
    ignored, and empty input produces no rows.
    """
    texts = _select_texts_with_hash(docs, id_col, text_col)
    span = struct("start", (col("start") + col("length")).alias("end"))
    winnowing = Winnowing(min(gram_words, window_words), window_words)
    index = _index(benchmark, winnowing)
    windows = _deduplicate_windows(index)
    item_lookup = index.join(windows, "window").select("item_set", "item_id").distinct()
    matches = (
        _find_window_matches(texts, windows, winnowing)
        .groupBy("doc_id", "text_hash")
        .agg(
            collect_set(span).alias("spans"), collect_set("item_set").alias("item_sets")
        )
        .transform(_with_merged_spans)
        .select("doc_id", "text_hash", "spans", explode("item_sets").alias("item_set"))
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    contaminated = (
        matches.join(item_lookup, "item_set")
        .groupBy("doc_id", "text_hash", "spans")
        .agg(item_ids)
    )
    n_words = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    word_counts = texts.select("doc_id", "text_hash", n_words.alias("n_words"))
    spans = coalesce("spans", array().cast(_SPAN_TYPE))
    return join_with_null_keys(
        word_counts, contaminated, ["doc_id", "text_hash"], "left"
    ).select(
        col("doc_id").alias(id_col),
        "n_words",
        aggregate(
            spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
        ).alias("n_hit"),
        spans.alias("spans"),
        coalesce(
            "item_ids", array().cast(contaminated.schema["item_ids"].dataType)
        ).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, leaving the rest unchanged."""
    winnowing = Winnowing(min(gram_words, window_words), window_words)
    windows = _deduplicate_windows(_index(benchmark, winnowing))
    matches = _find_window_matches(
        _select_texts_with_hash(docs, id_col, text_col), windows, winnowing
    )
    contaminated_keys = prepare_join_side(
        matches.select(xxhash64("doc_id").alias("id_hash"), "text_hash").distinct()
    )
    same_id = xxhash64(docs[quoted(id_col)]) == contaminated_keys["id_hash"]
    same_text = (
        xxhash64(docs[quoted(text_col)].cast("string"))
        == contaminated_keys["text_hash"]
    )
    return docs.join(contaminated_keys, same_id & same_text, "left_anti")


def _select_texts_with_hash(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text, plus a text hash to distinguish rows that share an id."""
    text = column(text_col).cast("string")
    return docs.select(
        column(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def _deduplicate_windows(index: DataFrame) -> DataFrame:
    """Deduplicate the index by window, replacing each window's item ids with a 128-bit digest, ``item_set``.

    This limits join fan-out: a prompt shared by hundreds of items is matched once, and a document joins to them once.
    """
    item_set = struct(
        *(
            bit_xor(xxhash64(lit(half), "item_id")).alias(half)
            for half in ("high", "low")
        )
    )
    return materialize(
        index.groupBy("fingerprint", "gram", "offset", "window").agg(
            item_set.alias("item_set")
        )
    )


def _find_window_matches(
    texts: DataFrame, index: DataFrame, winnowing: Winnowing
) -> DataFrame:
    """Return one row per window occurrence in a document, with its ``start``, ``length`` in words and ``item_set``."""
    window_words = winnowing.window
    short_gram_sizes = sorted(
        index.filter(F.size("window") < window_words)
        .agg(collect_set("gram"))
        .first()[0]
    )
    hits = _apply_bitmap_filter(
        _compute_fingerprints(_with_words(texts), winnowing, short_gram_sizes), index
    )

    # Keep only the words around each hit, since the join may have to shuffle them.
    words_before = least("place", lit(winnowing.window - winnowing.gram))
    context = F.slice(
        "words", col("place") - words_before + 1, words_before + window_words
    )
    hits = hits.select(
        "doc_id",
        "text_hash",
        "fingerprint",
        "place",
        words_before.alias("before"),
        context.alias("context"),
    )
    start_in_context = col("before") - col("offset")
    candidate_window = when(
        start_in_context >= 0,
        F.slice("context", start_in_context + 1, F.size("window")),
    )
    matches = hits.join(index, "fingerprint").filter(candidate_window == col("window"))
    return matches.selectExpr(
        "doc_id",
        "text_hash",
        "item_set",
        "place - offset AS start",
        "size(window) AS length",
    )


def _index(benchmark: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Index every ``window`` of every item by the ``fingerprint`` of the ``gram`` words at ``offset`` within it.

    The winnowing guarantee does not cover items shorter than a window. These are indexed by their longest prefix of
    1, 2, 4, ... words, and documents keep all their n-grams for each prefix length in use.
    """
    items = _with_words(benchmark.select("item_id", col("text").cast("string")))
    words, position = col("words"), col("place")
    selected_grams = winnowing.with_picks(items).select(
        "item_id", words, posexplode("picks").alias("start", "place")
    )
    index_parts = [
        selected_grams.select(
            "item_id",
            winnowing.fingerprint(words, position).alias("fingerprint"),
            lit(winnowing.gram).alias("gram"),
            (position - col("start")).alias("offset"),
            F.slice(words, col("start") + 1, winnowing.window).alias("window"),
        )
    ]
    for gram_size in (
        1 << power for power in range((winnowing.window - 1).bit_length())
    ):
        short_items = items.filter(
            F.size(words).between(gram_size, min(2 * gram_size, winnowing.window) - 1)
        )
        prefix_fingerprint = Winnowing(gram_size, gram_size).fingerprint(words, lit(0))
        index_parts.append(
            short_items.select(
                "item_id", prefix_fingerprint, lit(gram_size), lit(0), words
            )
        )
    return reduce(DataFrame.union, index_parts).distinct()


def _compute_fingerprints(
    docs: DataFrame, winnowing: Winnowing, short_gram_sizes: list[int]
) -> DataFrame:
    """Return one row per selected ``fingerprint`` in each document, with its position (``place``)."""
    words, position = col("words"), col("place")
    positions = [
        array_distinct("picks"),
        *(_get_ngram_starts(words, size) for size in short_gram_sizes),
    ]
    fingerprint = when(col("scheme") == 0, winnowing.fingerprint(words, position))
    for scheme, size in enumerate(short_gram_sizes, 1):
        fingerprint = fingerprint.when(
            col("scheme") == scheme, Winnowing(size, size).fingerprint(words, position)
        )
    doc_cols = ["doc_id", "text_hash", "words"]
    schemes = winnowing.with_picks(docs).select(
        *doc_cols, posexplode(array(*positions)).alias("scheme", "places")
    )
    selected_grams = schemes.select(
        *doc_cols, "scheme", explode("places").alias("place")
    )
    return selected_grams.select(*doc_cols, position, fingerprint.alias("fingerprint"))


def _apply_bitmap_filter(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter fingerprints against the index without shuffling them, with few false positives and no false negatives.

    The broadcast bitmap packs ``2 ** BITMAP_BITS`` bits into 64-bit rows, so its size is bounded for any benchmark.
    """
    bucket = shiftrightunsigned("fingerprint", 64 - BITMAP_BITS + 6)
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = index.groupBy(bucket.alias("cell")).agg(bit_or(bit_mask).alias("bits"))
    is_set = (bucket == col("cell")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return fingerprints.join(broadcast(bitmap), is_set, "left_semi")


def _with_words(df: DataFrame) -> DataFrame:
    return _with_non_inlined_column(df, "words", tokenize_words(col("text"))).drop(
        "text"
    )


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so the optimizer cannot inline it into a lambda and recompute it per element."""
    return df.withColumn(name, explode(array(value)))


def _get_ngram_starts(words: Column, length: int) -> Column:
    """Return the start positions of all n-grams of ``length`` words."""
    last_start = F.size(words) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def _with_merged_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans``.

    Starts and ends are sorted independently; a gap occurs wherever a start is greater than the previous end.
    """
    for field in ("start", "end"):
        df = _with_non_inlined_column(df, f"{field}s", sort_array(col("spans")[field]))
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return df.withColumn("spans", arrays_zip(starts, ends).cast(_SPAN_TYPE)).drop(
        "starts", "ends"
    )
