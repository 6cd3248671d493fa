"""Reference DuckDB SQL for two of the queries, used by the tests to verify their results."""

CHAT_PERSPECTIVES_SQL = r"""
WITH messages AS (
    SELECT *, (row_number() OVER in_order - 1) AS place,
        bool_and(speaker IS NOT DISTINCT FROM 'system') OVER in_order AS is_opening
    FROM (SELECT DISTINCT conv_id, turn, role AS speaker, coalesce(text, '') AS content
          FROM conversations)
    WINDOW in_order AS (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, speaker NULLS FIRST, content)
), parted AS (
    SELECT *, place // 1000 AS part FROM messages
    UNION ALL
    SELECT m.*, head.place // 1000
    FROM messages m JOIN messages head ON m.conv_id IS NOT DISTINCT FROM head.conv_id
    WHERE m.is_opening AND head.place % 1000 = 0 AND m.place < head.place
), participants AS (
    SELECT DISTINCT conv_id, speaker AS perspective FROM messages WHERE speaker <> 'system'
), recast AS (
    SELECT m.conv_id, perspective, part, place, turn,
        CASE speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system' ELSE 'user' END
            AS role,
        CASE role WHEN 'user' THEN regexp_replace(coalesce(speaker, 'unknown'), '\s', '_', 'g') END
            AS name,
        content || '<|im_end|>' AS body,
        concat('<|im_start|>', role, ' name=' || name, chr(10), body, chr(10)) AS block
    FROM parted m JOIN participants p ON m.conv_id IS NOT DISTINCT FROM p.conv_id
), placed AS (
    SELECT *, (sum(length(block)) OVER in_part - 1)::INTEGER AS stop,
        (stop - length(body))::INTEGER AS start
    FROM recast
    WINDOW in_part AS (PARTITION BY conv_id, perspective, part ORDER BY place)
)
SELECT conv_id, perspective, part, string_agg(block, '' ORDER BY place) AS text,
    list({turn: turn, role: role, name: name, start: start, 'end': stop,
          learned: role = 'assistant'} ORDER BY place) AS messages,
    coalesce(list({start: start, 'end': stop} ORDER BY place) FILTER (role = 'assistant'), [])
        AS loss_mask
FROM placed
GROUP BY conv_id, perspective, part
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text,
        lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other FROM pairs
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""
