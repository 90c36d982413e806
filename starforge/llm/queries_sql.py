"""DuckDB reference queries for the corpus jobs expressible in SQL, intended for small tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_SPLIT_SQL = f"(SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format('text')} AS w FROM documents)"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_windows_sql(length: int) -> str:
    return f"""(
    SELECT doc_id, start, array_to_string(w[start:start + {length - 1}], ' ') AS content
    FROM (SELECT doc_id, w, unnest(range(1, len(w) - {length - 2})) AS start FROM split))"""


def _build_reachability_cte(nodes_table: str) -> str:
    return f"""reached(node, other) AS (
    SELECT node, node FROM {nodes_table}
    UNION SELECT node, b FROM reached JOIN links ON a = other)"""


DEDUPLICATED_WORDS_SQL = f"""
WITH split AS {_SPLIT_SQL},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS gone
    FROM (FROM {_build_windows_sql(20)}
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1)),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS w FROM documents),
shingles AS (
    SELECT doc_id, content FROM {_build_windows_sql(3)}
    UNION SELECT doc_id, array_to_string(w, ' ') FROM split WHERE len(w) IN (1, 2)),
sizes AS (
    SELECT doc_id AS node, count(content) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (content) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes AS one ON one.node = a JOIN sizes AS other ON other.node = b
    WHERE 100 * common >= 90 * (one.size + other.size - common)),
{_build_reachability_cte("sizes")}
SELECT node AS doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (node) GROUP BY node, size"""

COSINE_GROUPS_SQL = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS node, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT one.node AS a, other.node AS b FROM usable AS one JOIN usable AS other USING (label)
    WHERE a <> b AND CASE WHEN len(one.v) = len(other.v)
        THEN list_cosine_similarity(one.v, other.v) >= 0.98 END),
{_build_reachability_cte("vectors")}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links,
    min(other) AS component_id, node = min(other) AS kept
FROM reached GROUP BY node"""
