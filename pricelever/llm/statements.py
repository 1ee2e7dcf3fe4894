"""DuckDB SQL reference implementations of selected corpus queries, intended for small tables."""

import string


def _length_prefixed_sql(*fields: str) -> str:
    return " || ".join(
        f"coalesce(strlen({field}::VARCHAR) || ':' || {field}::VARCHAR, '-')"
        for field in fields
    )


def _merkle_levels_sql(cte_name: str, leaf_table: str) -> str:
    """Build a recursive CTE of all nodes in the Merkle trees over `leaf_table`, with a fan-out of eight."""
    return f"""{cte_name} AS (
    SELECT tree, 0 AS level, place, width, hash FROM {leaf_table}
    UNION ALL
    SELECT tree, level + 1, place // 8, (width + 7) // 8, sha256(string_agg(hash, '' ORDER BY place))
    FROM {cte_name} WHERE width > 1 GROUP BY ALL
)"""


def _sibling_hashes_sql(nodes_table: str, tree_expr: str, position_expr: str) -> str:
    """Build a query that concatenates the sibling hashes at each level of a leaf's path, with `*` for the path node."""
    return f"""SELECT doc_id, level, string_agg(if(node.place = own, '*', hash), '' ORDER BY node.place) AS run
    FROM (SELECT doc_id, {tree_expr} AS tree, level, {position_expr} >> 3 * level AS own FROM leaves, range(21) AS heights(level))
    JOIN {nodes_table} AS node USING (tree, level)
    WHERE node.place // 8 = own // 8 AND width > 1 GROUP BY ALL"""


_LOWER_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
# Bitwise CRC-32 of a document's decimal ID, using the standard reversed polynomial.
_ID_CRC32_SQL = f"""xor({2**32 - 1}, list_reduce(
    flatten([[(ascii(digit) >> shift) & 1 FOR shift IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * {0xEDB88320}), {2**32 - 1}
))"""

MANIFEST_AUDIT_SQL = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree,
        row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS place, count(*) OVER (PARTITION BY lang) AS width,
        sha256({_length_prefixed_sql("doc_id", "source", "lang", "n_chars", "text")}) AS hash,
        sha256({_length_prefixed_sql("doc_id", "source", "lang", "n_chars", "shown")}) AS presented
    FROM (SELECT *, if({_ID_CRC32_SQL} % 3 = 0, {_LOWER_TEXT_SQL}, text) AS shown FROM documents)
),
{_merkle_levels_sql("sections", "leaves")},
subroots AS (SELECT 0 AS tree, sections.tree AS place, count(*) OVER () AS width, hash FROM sections WHERE width = 1),
{_merkle_levels_sql("crown", "subroots")},
proofs AS (
    SELECT doc_id, list(run ORDER BY tier, level) AS runs FROM (
        SELECT 0 AS tier, * FROM ({_sibling_hashes_sql("sections", "leaves.tree", "leaves.place")})
        UNION ALL
        SELECT 1, * FROM ({_sibling_hashes_sql("crown", "0", "leaves.tree")})
    ) GROUP BY ALL
)
SELECT *, folded_root = root AS verified FROM (
    SELECT doc_id, leaves.hash AS leaf, subroots.hash AS subroot, (SELECT hash FROM crown WHERE width = 1) AS root,
        sha256(replace(coalesce(array_to_string(runs, ''), ''), '*', '')) AS proof_sha256,
        list_reduce(coalesce(runs, []), lambda node, run: sha256(replace(run, '*', node)), presented) AS folded_root
    FROM leaves JOIN subroots ON subroots.place = leaves.tree LEFT JOIN proofs USING (doc_id)
)
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable AS a JOIN usable AS b ON a.vec_id != b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.9e0
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, coalesce(any_value(n), 0) AS n_links, min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS n FROM links GROUP BY ALL) USING (vec_id)
GROUP BY vec_id
"""
