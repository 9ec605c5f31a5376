"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL, for validating results."""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS parts
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT asked.vec_id AS query_id, offered.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.parts, offered.parts)]), 0) AS score
        FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score::BIGINT AS score
    FROM scores
    QUALIFY rank <= 5
"""

MAXIMAL_CHATS_SQL = """
    WITH turns AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations
    ), rendered AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                          ORDER BY turn NULLS LAST, role, text) AS text
        FROM turns
        GROUP BY conv_id
    )
    SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, count(*) AS n_copies, n_turns, text
    FROM rendered AS own
    WHERE NOT EXISTS (FROM rendered AS other WHERE other.n_turns > own.n_turns AND starts_with(other.text, own.text))
    GROUP BY n_turns, text
"""
