"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(ifnull(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY ifnull(text, ''))
"""

# Texts are hex-encoded (two digits per byte) so they can be sliced by byte offset.
REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(ifnull(text, '')) AS digits, strlen(ifnull(text, '')) AS n_bytes FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, start, substring(digits, 2 * start + 1, 200) AS content
        FROM (SELECT *, unnest(range(n_bytes - 99)) AS start FROM texts)
    )
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS resumes, start AS stops
    FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY resumes IS NULL OR resumes < stops
), kept AS (
    SELECT *, substring(digits, 2 * ifnull(resumes, 0) + 1, 2 * (stops - ifnull(resumes, 0))) AS part
    FROM gaps JOIN texts USING (doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(strlen(part)) // 2)::BIGINT AS n_removed,
    count(*) FILTER (stops < n_bytes) AS n_spans, sha256(unhex(string_agg(part, '' ORDER BY stops))) AS kept_sha256
FROM kept GROUP BY doc_id, n_bytes
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]) AS shingle
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS i
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n_common >= 75 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

# The columns of the language-model scores that do not depend on the trained model.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, list_contains($held_out, doc_id) AS held_out, unnest(list_append({_WORDS_SQL}, '')) AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts) AS train_tokens,
    sum(log10((ifnull(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out
"""
