"""Brute-force DuckDB reference implementations of the exact corpus queries."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

_COMPONENTS = """
reached(node, other) AS (
    SELECT a, b FROM links UNION SELECT node, b FROM reached JOIN links ON other = a),
components AS (SELECT node, least(node, min(other)) AS component_id FROM reached GROUP BY node)"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM postings one JOIN postings other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
{_COMPONENTS}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    doc_id = coalesce(component_id, doc_id) AS kept
FROM sets LEFT JOIN components ON doc_id = node"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END),
{_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(component_id, vec_id) AS component_id, vec_id = coalesce(component_id, vec_id) AS kept
FROM embeddings LEFT JOIN components ON vec_id = node"""

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[place:place + size - 1], ' ')
        FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[at_word:at_word + size - 1], ' ')
            FOR at_word IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

DOCUMENT_RULE_COUNTS = r"""
WITH
docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[at_word:at_word + 2], ' ') FOR at_word IN range(1, len(words) - 1)]) AS phrase
    FROM docs),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS found
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(found, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)"""


def _nearest_centroid_sql(centroids: str) -> str:
    return f"""
    SELECT vec_id, vector, cluster,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM vectors, {centroids} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1"""


def _update_centroids_sql(centroids: str) -> str:
    return f"""
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM {centroids} LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, sum(value) AS total, count(*) AS size
            FROM (SELECT cluster, unnest(range(64)) AS place, unnest(vector) AS value FROM ({_nearest_centroid_sql(centroids)}))
            GROUP BY ALL)
        GROUP BY cluster) USING (cluster)"""


EMBEDDING_CLUSTERS = f"""
WITH
vectors AS MATERIALIZED (
    SELECT vec_id, [TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 8),
{", ".join(f"centroids_{step + 1} AS MATERIALIZED ({_update_centroids_sql(f'centroids_{step}')})" for step in range(10))}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_nearest_centroid_sql("centroids_10")}) JOIN centroids_10 USING (cluster)"""
