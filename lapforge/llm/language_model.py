"""Score whole documents with a recurrent language model that is trained on the corpus itself.

Spark counts and ranks every word in the corpus, and ``WordCode`` encodes each rank as a unique token sequence. The
vocabulary is therefore derived from the corpus, and every word is encoded losslessly in the network's input and output.

The network is trained on the deduplicated documents by parameter averaging (McDonald, Hall and Mann, 2010). Documents
are hash-partitioned into fixed-size shards. In each round, every task trains a replica of the network on one shard, and
Spark averages the replicas. The first round uses one shard, and each later round uses eight times as many as all
previous rounds combined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lapforge.llm.frames import (
    VECTOR_SCHEMA,
    iter_chunks,
    collect_sum,
    column,
    prepare_join_side,
    to_list_array,
    prepare_workers,
    sum_vectors,
    to_sparse_table,
    with_fields,
)
from lapforge.llm.gru import END, Network
from lapforge.llm.texts import lengths_to_bounds, mix64, sum_segments
from lapforge.llm.word_code import WordCode
from lapforge.operators.joins import lookup
from lapforge.runtime import IterationCheckpointer

# Large chunks amortize the cost of each time step over more documents.
_CHUNK_BYTES = 16 * 1024 * 1024
_MAX_LISTED_WORD_BYTES = 64
_SORT_KEY_BYTES = 16
# Placeholder for a word whose rank is resolved later by a join.
_PLACEHOLDER_TOKEN = (1 << 16) - 1
_WAVE_GROWTH = 8
_MIN_UPDATES = 600
_MAX_PASSES = 4


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The network has ``width`` units, and its tokens are grouped into ``classes`` classes. ``own_tokens`` words are
    encoded as a single token, and the rest with base-``radix`` digits. Each task trains on about ``shard_tokens``
    tokens, using at most ``lanes`` parallel sequences and windows of ``steps`` time steps. Up to ``listed_words``
    short, frequent words are sent to every task, which avoids a join for those words without affecting results.
    """

    width: int = 16
    own_tokens: int = 2048
    radix: int = 512
    classes: int = 48
    listed_words: int = 262_144
    shard_tokens: int = 1_000_000
    lanes: int = 512
    steps: int = 16
    rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Corpus vocabulary: ``table`` has each ``word``, ``count`` and ``rank``; ``listed`` is its in-memory subset."""

    table: DataFrame
    listed: pa.Table
    code: WordCode
    documents: int
    occurrences: int
    singletons: int
    """Number of words that occur only once. These are ranked last."""

    @property
    def total_tokens(self) -> int:
        """Number of word occurrences in the corpus, plus one end token per document."""
        return self.occurrences + self.documents

    @property
    def distinct_tokens(self) -> int:
        """Number of distinct words, plus the end token if the corpus has any documents."""
        return self.code.words + (self.documents > 0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and the ``lexicon`` that defines its vocabulary."""

    network: Network
    lexicon: Lexicon


def fit_language_model(
    docs: DataFrame, settings: Settings = Settings(), text_col: str = "text"
) -> LanguageModel:
    """Fit a language model on all rows. Text is split on ASCII whitespace, and A to Z are lowercased.

    An end token is appended to every text, even a null or empty one. Duplicate texts contribute to the word counts,
    but are deduplicated for network training. An empty table yields a model with an empty vocabulary. The result does
    not depend on the table's partitioning.
    """
    lexicon = build_lexicon(docs, settings, text_col)
    texts = docs.select(lit(0).alias("doc_id"), column(text_col).alias("text"))
    return train_on_encoded(encode_documents(texts, lexicon), lexicon, settings)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each row.

    ``score`` is the model's log10 probability of the whole text, including its end token. ``base_score`` is the same
    under a unigram model with add-one smoothing and one unknown word. ``n_known`` counts the tokens seen in training.
    Null text is treated as empty. Rows are scored independently, even if their ids are null or duplicated. Other
    columns are ignored.
    """
    encoded = encode_documents(docs, model.lexicon, id_col, text_col)
    return score_encoded(encoded, model).withColumnRenamed("doc_id", id_col)


def build_lexicon(
    docs: DataFrame, settings: Settings = Settings(), text_col: str = "text"
) -> Lexicon:
    """Rank words by descending frequency bucket, then lexicographically, so that similar words share a class."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(column(text_col).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    checkpointer = IterationCheckpointer()
    counts = checkpointer.advance(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    table = _with_rank(counts, checkpointer)
    vocab_size, *totals = table.selectExpr(
        "count(*)", "coalesce(sum(count), 0)", "count_if(count = 1)"
    ).first()
    frequent_words = table.filter(
        f"rank < {settings.listed_words} AND count > 1 AND length(word) <= {_MAX_LISTED_WORD_BYTES}"
    )
    code = WordCode(vocab_size, settings.own_tokens, settings.radix)
    if (
        not settings.own_tokens
        or settings.radix < 2
        or code.first_digit + code.radix > _PLACEHOLDER_TOKEN
    ):
        raise ValueError(
            "The network needs a word of one token, two digits, and fewer than 65,536 tokens in all"
        )
    return Lexicon(
        table, frequent_words.toArrow().combine_chunks(), code, texts.count(), *totals
    )


def encode_documents(
    docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode each row as network tokens, and checkpoint the result so that training and scoring can both reuse it.

    Words in ``lexicon.listed`` are encoded map-side. Ranks for the other words are joined in as ``late_ranks``.
    """
    code = lexicon.code
    listed_words = lexicon.listed["word"].combine_chunks().cast(pa.binary())
    listed_tokens, listed_bounds = code.spell(lexicon.listed["rank"].to_numpy())
    encodings = _pack_tokens(
        np.append(listed_tokens, np.uint16(_PLACEHOLDER_TOKEN)),
        np.append(listed_bounds, len(listed_tokens) + 1),
    )
    log_counts = np.log10(np.append(lexicon.listed["count"].to_numpy(), 0) + 1)

    def encode_batch(texts: pa.Array) -> tuple:
        words, bounds = _words(texts)
        indices = (
            pc.index_in(words, listed_words).fill_null(len(listed_words)).to_numpy()
        )
        unlisted = np.flatnonzero(indices == len(listed_words))
        tokens = pc.binary_join(to_list_array(bounds, encodings.take(indices)), b"")
        return (
            np.diff(bounds),
            sum_segments(log_counts.take(indices), bounds),
            pc.binary_join_element_wise(tokens, np.uint16(END).tobytes(), b""),
            to_list_array(np.searchsorted(unlisted, bounds), words.take(unlisted)),
        )

    texts = docs.select(
        column(id_col).alias("doc_id"), column(text_col).cast("string").alias("text")
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    schema = "n_words long, log_counts double, tokens binary, unlisted array<binary>"
    checkpointer = IterationCheckpointer()
    rows = with_fields(
        texts, encode_batch, schema, col("text"), chunk_size=_CHUNK_BYTES // 4
    ).drop("text")
    # The row ids are stable because they are checkpointed once and never recomputed.
    rows = checkpointer.advance(rows.withColumn("row", monotonically_increasing_id()))

    unlisted = lookup(
        rows.select("row", posexplode("unlisted").alias("place", "word")),
        lexicon.table,
        ["word"],
    )
    rank = coalesce("rank", -1 - pmod(xxhash64("word"), lit(code.radix)))
    unlisted_by_row = (
        unlisted.repartition("row")
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("place", rank.alias("rank"))))["rank"].alias(
                "late_ranks"
            ),
            count_if(isnull("rank")).alias("n_unknown"),
            expr("sum(log10(count + 1)) AS late_counts"),
        )
    )
    totals = [
        "coalesce(n_unknown, 0) AS n_unknown",
        "log_counts + coalesce(late_counts, 0) AS log_counts",
    ]
    output_cols = ["doc_id", "row", "draw", "n_words", *totals, "tokens", "late_ranks"]
    return checkpointer.advance(
        rows.join(unlisted_by_row, "row", "left").selectExpr(*output_cols)
    )


def train_on_encoded(
    encoded: DataFrame, lexicon: Lexicon, settings: Settings = Settings()
) -> LanguageModel:
    """Train a model on the output of ``encode_documents``. This is the last step of ``fit_language_model``."""
    code = lexicon.code
    first_singleton = lexicon.code.words - lexicon.singletons

    def mask_singletons(ranks: np.ndarray) -> np.ndarray:
        """Mask about half of the singletons as unknown, so the model learns where out-of-vocabulary words occur."""
        return np.where(
            (ranks >= first_singleton) & (mix64(ranks) & 1 == 1),
            -1 - ranks % code.radix,
            ranks,
        )

    def add_token_counts(batch: pa.RecordBatch, total: np.ndarray) -> None:
        tokens, bounds = code.spell(mask_singletons(batch["rank"].to_numpy()))
        total += np.bincount(
            tokens, np.repeat(batch["count"].to_numpy(), np.diff(bounds)), len(total)
        )

    def build_token_stream(shard: pa.Table) -> np.ndarray:
        shard = shard.sort_by("draw")
        return _fill_placeholders(
            shard["tokens"],
            mask_singletons(pc.list_flatten(shard["late_ranks"]).to_numpy()),
            code,
        )[0]

    token_counts = 1 + sum_vectors(
        lexicon.table.select("rank", "count"),
        add_token_counts,
        code.first_digit + code.radix,
    )
    token_counts[END] += lexicon.documents
    network = Network.initial(
        token_counts,
        settings.width,
        settings.classes,
        settings.seed,
        [code.first_digit],
    )
    n_shards = math.ceil(token_counts.sum() / settings.shard_tokens)
    shards = _deduplicate_documents(encoded).withColumn(
        "shard", pmod("draw", lit(n_shards))
    )
    untrained, next_shard = network, 0
    while next_shard < n_shards:
        shard_ids = range(next_shard, max(1, next_shard * (1 + _WAVE_GROWTH)))
        round_shards = shards.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        network = _train_and_average(
            network,
            round_shards,
            build_token_stream,
            settings,
            is_first=network is untrained,
        )
        next_shard = shard_ids.stop
    return LanguageModel(network, lexicon)


def score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the output of ``encode_documents``. This is the last step of ``score_documents``.

    Assumes there are as many out-of-vocabulary words as singletons, spread evenly over the unknown-word encodings.
    """
    network = model.network
    lexicon = model.lexicon
    code = model.lexicon.code

    def score_batch(tokens: pa.Array, unlisted_ranks: pa.Array) -> tuple:
        return (
            network.log_likelihoods(
                *_fill_placeholders(tokens, unlisted_ranks.flatten().to_numpy(), code)
            )
            / np.log(10),
        )

    # Batch texts of similar length together, so that few time steps process only the longest text in a batch.
    rows = encoded.sortWithinPartitions(desc("n_words"))
    inputs = (col("tokens"), col("late_ranks"))
    rows = with_fields(
        rows, score_batch, "token_score double", *inputs, chunk_size=_CHUNK_BYTES
    )
    n_tokens = col("n_words") + 1
    log_total = math.log10(lexicon.total_tokens + lexicon.distinct_tokens + 1)
    doc_score = col("token_score") - col("n_unknown") * math.log10(
        max(lexicon.singletons / code.radix, 1)
    )
    return rows.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_words") - col("n_unknown") + int(lexicon.documents > 0)).alias(
            "n_known"
        ),
        (
            col("log_counts") + math.log10(lexicon.documents + 1) - n_tokens * log_total
        ).alias("base_score"),
        doc_score.alias("score"),
        F.pow(10, -doc_score / n_tokens).alias("perplexity"),
    )


def _with_rank(counts: DataFrame, checkpointer: IterationCheckpointer) -> DataFrame:
    """Add each word's global ``rank`` using a range-partitioned sort, collecting only one row per partition."""
    frequency_bucket = unhex(F.hex(255 - floor(2 * log2("count"))))
    sort_key = concat(frequency_bucket, substring("word", 1, _SORT_KEY_BYTES))
    position_cols = spark_partition_id().alias(
        "range"
    ), monotonically_increasing_id().alias("place")
    ordered = counts.withColumn("key", sort_key).orderBy("key", xxhash64("word"))
    ordered = checkpointer.advance(ordered.select("word", "count", *position_cols))
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, size in sorted(
        ordered.groupBy("range").agg(F.min("place"), count("*")).collect()
    ):
        offsets[partition_id], preceding_rows = (
            preceding_rows - first_id,
            preceding_rows + size,
        )
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return ordered.selectExpr(
        "word", "count", f"place + array({offsets_sql})[range] AS rank"
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and each text's bounds within it."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_bounds(
        sum_segments(is_word, parts.offsets.to_numpy(), np.int64)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES):
            words, _ = _words(batch["text"][rows])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _pack_tokens(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * tokens.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(tokens)],
    )


def _fill_placeholders(
    packed: pa.Array, unlisted_ranks: np.ndarray, code: WordCode
) -> tuple[np.ndarray, np.ndarray]:
    """Replace placeholders with the encoded ``unlisted_ranks``, returning the tokens and each document's bounds."""
    tokens = np.frombuffer(b"".join(packed.to_pylist()), np.uint16)
    unlisted_tokens, unlisted_bounds = code.spell(unlisted_ranks)
    tokens = np.insert(
        tokens,
        np.repeat(
            np.flatnonzero(tokens == _PLACEHOLDER_TOKEN), np.diff(unlisted_bounds) - 1
        ),
        _PLACEHOLDER_TOKEN,
    )
    tokens[tokens == _PLACEHOLDER_TOKEN] = unlisted_tokens
    return tokens, np.append(0, np.flatnonzero(tokens == END) + 1)


def _deduplicate_documents(encoded: DataFrame) -> DataFrame:
    """Keep one row per distinct text. Duplicates are detected by hash to avoid shuffling the tokens."""
    rows_by_hash = encoded.groupBy("draw").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    duplicates = prepare_join_side(rows_by_hash.filter("first != last").drop("last"))
    return encoded.join(duplicates, "draw", "left").filter(
        "first IS NULL OR first = row"
    )


def _train_and_average(
    network: Network,
    shards: DataFrame,
    build_token_stream: Callable[[pa.Table], np.ndarray],
    settings: Settings,
    is_first: bool,
) -> Network:
    """Train one replica per shard and average their parameters. The first round makes many small-batch updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        tokens = build_token_stream(shard)
        n_windows = len(tokens) // settings.steps + 1
        if is_first:
            batch_size = min(settings.lanes, 32, n_windows)
            epochs = min(_MAX_PASSES, 1 + _MIN_UPDATES * batch_size // n_windows)
            trained = network.trained(
                tokens, batch_size, settings.steps, settings.rate, epochs
            )
        else:
            trained = network.trained(
                tokens,
                min(settings.lanes, n_windows),
                settings.steps,
                settings.rate / 2,
            )
        return to_sparse_table(np.append(trained.parameters, 1))

    replicas = (
        shards.select("shard", "draw", "tokens", "late_ranks")
        .groupBy("shard")
        .applyInArrow(train_shard, VECTOR_SCHEMA)
    )
    sums = collect_sum(replicas, len(network.parameters) + 1)
    return (
        network.with_parameters((sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else network
    )
