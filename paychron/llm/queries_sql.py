"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

# Given symmetric edges `links(a, b)`, compute each linked node's degree and connected component,
# identified by its minimum node id.
_COMPONENTS = """
reach(node, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT reach.node, links.b FROM reach JOIN links ON links.a = reach.other
),
components AS (SELECT node, min(other) AS root FROM reach GROUP BY node),
degrees AS (SELECT a AS node, count(*) AS degree FROM links GROUP BY a),
linked AS (SELECT * FROM components JOIN degrees USING (node))
"""


def _build_passage_ctes(text: str, width: int) -> str:
    """Build the CTEs `texts` (word arrays) and `places` (each word and the passage it starts)."""
    return rf"""
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS MATERIALIZED (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, place + {width} <= n_words AS is_full
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place,
            unnest(words) AS word
        FROM texts
    )
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
)"""


_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_JOIN = f"""
WITH RECURSIVE {_build_passage_ctes(_LOWERED, 5)},
shingles AS (SELECT DISTINCT doc_id, passage FROM places WHERE is_full OR place = 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.passage = y.passage AND x.doc_id <> y.doc_id
    GROUP BY a, b
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
),
{_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
    coalesce(degree, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON node = doc_id
"""

SUBSTRING_DEDUP = f"""
WITH {_build_passage_ctes("text", 13)},
repeats AS (
    SELECT doc_id, place AS start FROM places WHERE is_full
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
{_COMPONENTS}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(root, vec_id) AS component_id,
    vec_id = coalesce(root, vec_id) AS kept
FROM embeddings LEFT JOIN linked ON node = vec_id
"""
