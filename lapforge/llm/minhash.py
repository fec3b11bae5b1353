"""Near-duplicate document detection with circulant MinHash, LSH banding and exact Jaccard verification.

Circulant MinHash (Li and Li, 2022) needs only two permutations, regardless of signature length. The first permutes
the shingles; signature element ``k`` is their minimum under the second, circularly shifted by ``k``.

Buckets are never expanded into all pairs, truncated or collected in a single task:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each bucket member is verified against the bucket's representative: the member whose buckets have the largest
   total size. This is a central document in a cluster of near duplicates, so the cluster is resolved in linear time.
   The join is salted in proportion to the cluster's size to avoid skew.
3. A bucket that still spans several components may contain more matches, though typically its members only share a
   passage. An exact prefix filter on their rarest shingles leaves the few cross-component pairs that can still match.
4. Before a document is paired with many members of one component, it is checked against the union of that
   component's shingles. Two large clusters just below the threshold are therefore also separated in linear time.

The resulting components are the same as if every pair in every bucket had been verified.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lapforge.llm.components import find_connected_components, with_component
from lapforge.llm.frames import (
    column,
    prepare_join_side,
    to_list_array,
    with_text_fields,
)
from lapforge.llm.texts import (
    Texts,
    lengths_to_bounds,
    hash_sequences,
    hash_spans,
    mix64,
)
from lapforge.operators.columns import quoted
from lapforge.operators.joins import lookup
from lapforge.runtime import materialize

WHITE_SPACE = " \t\n\v\f\r"
PAIRS_PER_SALT = 1024
CROWD = 16

_SHINGLES_PER_BLOCK = 1024
_VISIT = ["doc_id", "size", "other_component"]


@dataclass(frozen=True)
class CirculantMinHash:
    """Similarity threshold and LSH candidate generation for near-duplicate detection.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds the 64-bit hashes of its
    distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two sets match if their Jaccard
    similarity is at least ``min_percent`` percent. With the default bands, the probability that a pair shares no
    bucket is 2 in a million at the default threshold, and 5 in a billion at 80 percent similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    universe_bits: int = 21
    seed: int = 0

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = texts.runs(~texts.among(WHITE_SPACE))
        hashes = hash_spans(texts.ascii_lower_case, words.starts, words.lengths)
        shingles = hash_sequences(words, hashes, self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        return [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(words.bounds, counts)
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature. One shingle's values under all shifts form a contiguous slice."""
        length = self.bands * self.rows_per_band
        permutation, shifted = _generate_permutations(
            self.universe_bits, length, self.seed
        )
        indices = permutation[shingles >> np.uint64(64 - self.universe_bits)]
        min_hashes = np.full(length, len(permutation), np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_BLOCK):
            np.minimum(
                min_hashes,
                shifted[indices[start : start + _SHINGLES_PER_BLOCK]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket id."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows_per_band)
        buckets = mix64(np.arange(self.bands))
        for row in range(self.rows_per_band):
            buckets = mix64(buckets + banded[:, :, row])
        return buckets.view(np.int64)

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of the given sizes meet the Jaccard threshold with ``overlap`` shingles in common."""
        return (
            overlap.cast("long") * (100 + self.min_percent)
            >= (size + other_size).cast("long") * self.min_percent
        )


def find_near_duplicates(
    docs: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    ``kept`` flags the document with the smallest id in each component. A null text, or one without words, has no
    shingles and matches nothing. A row with a null id is kept, with a null component. Rows that share an id count as
    one document, which can match on any of their texts. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, method))
    distinct_sets, duplicate_edges = _deduplicate_sketches(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    members = _get_bucket_members(distinct_sets)
    bucket_totals = prepare_join_side(
        members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    )
    shingles = _compute_shingles(
        texts.join(bucket_totals, "doc_id", "left_semi"), method
    )
    edges = _verify(
        _pair_with_representatives(members, bucket_totals), shingles, method
    )
    components = find_connected_components(duplicate_edges.union(edges), "doc_id")

    unresolved = shingles.join(_find_unresolved_docs(members, components), "doc_id")
    extra_edges = _verify(_find_candidate_pairs(unresolved, method), shingles, method)
    if not extra_edges.isEmpty():
        components = find_connected_components(components.union(extra_edges), "doc_id")

    assignments = with_component(sketches, "doc_id", components)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return assignments.select(
        col("doc_id").alias(id_col),
        "n_shingles",
        "component_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster of near duplicates.

    Ties on that id are broken by row content. All rows with a null id are kept.
    """
    decisions = find_near_duplicates(docs, method, id_col, text_col).toDF(
        "id", "n_shingles", "component_id", "kept"
    )
    id_counts = decisions.filter("id IS NOT NULL").groupBy("id", "kept").count()
    affected_ids = prepare_join_side(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    doc_id = docs[quoted(id_col)]
    unaffected = docs.join(affected_ids, doc_id == affected_ids["id"], "left_anti")
    tied_ids = affected_ids.filter("kept")
    if tied_ids.isEmpty():
        return unaffected
    row = struct(*map(column, docs.columns))
    ties = docs.join(tied_ids, doc_id == tied_ids["id"], "left_semi").select(
        doc_id.alias("id"), row.alias("row")
    )
    return unaffected.union(
        ties.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Compute each row's shingle count, a 128-bit ``digest`` of its shingle set, and its LSH ``buckets``."""

    def sketch_batch(batch: Texts) -> tuple:
        sets = method.shingle_sets(batch)
        buckets = method.buckets(
            np.array([method.signature(shingles) for shingles in sets])
        )
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            list(map(len, sets)),
            digests,
            to_list_array(np.arange(len(sets) + 1) * method.bands, buckets.ravel()),
        )

    return with_text_fields(
        texts,
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
        "text",
    ).drop("text")


def _compute_shingles(texts: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Compute full shingle sets. They are larger than the texts, so they are materialized only for candidates."""

    def shingle_batch(batch: Texts) -> tuple:
        sets = method.shingle_sets(batch)
        digests = [
            xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1 for shingles in sets
        ]
        return digests, to_list_array(
            lengths_to_bounds(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    # An id has multiple variants only if its rows have different shingle sets.
    sets = with_text_fields(
        texts, shingle_batch, "variant long, set array<long>", "text"
    ).drop("text")
    return materialize(sets.dropDuplicates(["doc_id", "variant"]))


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest id and the buckets of each distinct shingle set, and edges from that id to its duplicates."""
    distinct_sets = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last"),
            any_value("buckets").alias("buckets"),
        )
    )
    canonical_ids = distinct_sets.filter("doc_id != last").selectExpr(
        "digest", "doc_id AS a"
    )
    edges = lookup(
        sketches.selectExpr("digest", "doc_id AS b"), canonical_ids, ["digest"], "inner"
    ).filter("a != b")
    return distinct_sets.select("doc_id", "buckets"), materialize(
        edges.select("a", "b")
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one member, along with the bucket's ``size``."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return materialize(
        members.join(prepare_join_side(bucket_sizes.filter("size > 1")), "bucket")
    )


def _pair_with_representatives(
    members: DataFrame, bucket_totals: DataFrame
) -> DataFrame:
    representative = min_by("doc_id", struct(-col("company"), "doc_id")).alias("a")
    bucket_reps = (
        members.join(bucket_totals, "doc_id").groupBy("bucket").agg(representative)
    )
    return (
        lookup(members, bucket_reps, ["bucket"], "inner")
        .selectExpr("a", "doc_id AS b")
        .filter("a != b")
        .distinct()
    )


def _verify(
    pairs: DataFrame, shingles: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    joined = _with_shingle_sets(materialize(pairs), shingles)
    edges = joined.filter(
        method.is_enough(
            F.size(array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b")
        )
    )
    return materialize(edges.select("a", "b"))


def _with_shingle_sets(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add ``set_a`` and ``set_b``. The join on ``a`` is salted, with about ``PAIRS_PER_SALT`` pairs per salt."""
    salt_counts = prepare_join_side(
        pairs.groupBy("a").agg(ceil(F.count("*") / PAIRS_PER_SALT).alias("salts"))
    )
    replicated = shingles.selectExpr("doc_id AS a", "set AS set_a").join(
        salt_counts, "a"
    )
    replicated = replicated.selectExpr(
        "a", "set_a", "explode(sequence(0, salts - 1)) AS salt"
    )
    salted_pairs = pairs.join(salt_counts.filter("salts > 1"), "a", "left")
    salted_pairs = salted_pairs.selectExpr(
        "a", "b", "pmod(xxhash64(b), coalesce(salts, 1)) AS salt"
    )
    return salted_pairs.join(
        shingles.selectExpr("doc_id AS b", "set AS set_b"), "b"
    ).join(replicated, ["a", "salt"])


def _find_unresolved_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the id and component of each document in a bucket with unverified cross-component pairs."""
    assignments = with_component(members.filter("size > 2"), "doc_id", components)
    bucket_flags = assignments.groupBy("bucket").agg(
        (F.min("component_id") != F.max("component_id")).alias("is_mixed")
    )
    unresolved = lookup(
        assignments, bucket_flags.filter("is_mixed"), ["bucket"], "left_semi"
    )
    return prepare_join_side(unresolved.select("doc_id", "component_id").distinct())


def _find_candidate_pairs(docs: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Return the cross-component pairs that pass the prefix and positional filters of Xiao et al. (2008).

    With shingles ordered by ascending frequency, the entire intersection of two sets lies at or after their rarest
    shared shingle. For the sets to match, each must have enough shingles ``remaining`` from that position on, so a
    text with substantial unique content is never paired on boilerplate alone. Shingles are joined to components
    before they are joined to documents, so members of the same component are never paired.
    """
    postings = docs.select(
        "doc_id",
        "variant",
        "component_id",
        F.size("set").alias("size"),
        explode("set").alias("shingle"),
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("frequency"), "shingle"
    )
    remaining = col("remaining")
    size = col("size")
    shared_postings = postings.join(prepare_join_side(frequencies), "shingle")
    ranked = shared_postings.withColumn(
        "remaining", row_number().over(frequency_window)
    )
    probe_prefix = materialize(
        ranked.filter(method.is_enough(remaining, size, remaining)).drop(
            "variant", "frequency"
        )
    )
    index_prefix = probe_prefix.filter(
        method.is_enough(remaining, size, size)
    ).selectExpr(
        "shingle",
        "component_id AS other_component",
        "doc_id AS other",
        "size AS other_size",
        "remaining AS other_left",
    )

    join_keys = ["shingle", "other_component"]
    key_stats = index_prefix.groupBy(*join_keys).agg(
        F.min("other_size").alias("least_size"), F.count("*").alias("hosts")
    )
    probes = probe_prefix.join(key_stats, "shingle").filter(
        "component_id != other_component AND least_size <= size"
    )
    probes = materialize(
        probes.filter(method.is_enough(remaining, size, col("least_size")))
    )
    if not probes.filter(col("hosts") > CROWD).isEmpty():
        probes = materialize(
            probes.join(
                _find_prunable_probes(probes, postings, method), _VISIT, "left_anti"
            )
        )

    # Salt the index side to spread hot keys across tasks, and replicate each probe to every salt.
    salts = ceil(col("hosts") / PAIRS_PER_SALT)
    salt_counts = prepare_join_side(
        probes.select(*join_keys, salts.alias("salts")).distinct()
    )
    salted = index_prefix.join(salt_counts, join_keys).withColumn(
        "salt", pmod(xxhash64("other"), "salts")
    )
    pairs = probes.withColumn("salt", explode(sequence(lit(0), salts - 1))).join(
        salted, [*join_keys, "salt"]
    )
    pairs = pairs.filter("(other_size, other) < (size, doc_id)")
    pairs = pairs.filter(
        method.is_enough(least("remaining", "other_left"), size, col("other_size"))
    )
    return pairs.selectExpr(
        "least(doc_id, other) AS a", "greatest(doc_id, other) AS b"
    ).distinct()


def _find_prunable_probes(
    visits: DataFrame, postings: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return the probes whose document overlaps the whole target component too little to match any member.

    Only probes that hit more than ``CROWD`` of the component's postings on a single shingle are checked.
    """
    hot_probes = visits.groupBy(*_VISIT).agg(
        F.min("least_size").alias("least_size"), F.max("hosts").alias("hosts")
    )
    hot_probes = prepare_join_side(
        hot_probes.filter(col("hosts") > CROWD).drop("hosts")
    )
    index = postings.selectExpr("component_id AS other_component", "shingle")
    index = index.join(
        prepare_join_side(hot_probes.select("other_component").distinct()),
        "other_component",
    ).distinct()
    matched = lookup(
        postings.join(hot_probes, ["doc_id", "size"]),
        index,
        ["other_component", "shingle"],
        "left_semi",
    )
    overlaps = matched.groupBy(*_VISIT, "least_size").agg(F.count("*").alias("shared"))
    return overlaps.filter(
        ~method.is_enough(col("shared"), col("size"), col("least_size"))
    ).select(*_VISIT)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


@lru_cache(maxsize=1)
def _generate_permutations(
    bits: int, shifts: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and ``shifts`` circular shifts of the second, identical on every worker."""
    universe = np.arange(1 << bits, dtype=np.uint64)
    first, second = (
        np.argsort(mix64(universe + key)).astype(np.uint32)
        for key in mix64(np.arange(2) + 2 * seed)
    )
    return first, sliding_window_view(
        np.resize(second, len(second) + shifts - 1), shifts
    )
