"""DuckDB SQL reference implementations of the term queries, used to verify results in tests."""

_DOCUMENT_TERMS = r"""(
WITH documents AS (SELECT row_number() OVER () AS document, post_id, fetched_at,
                          regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens FROM posts),
kept AS (SELECT * FROM (SELECT document, post_id, fetched_at, unnest(tokens) AS token,
                               generate_subscripts(tokens, 1) AS place FROM documents)
         ANTI JOIN stopwords USING (token)),
paired AS (SELECT *, token || ' ' || lead(token) OVER (PARTITION BY document ORDER BY place) AS pair FROM kept)
SELECT post_id, fetched_at, term, term_words, count(*) AS occurrences
FROM (SELECT document, post_id, fetched_at, unnest([token, pair]) AS term, unnest([1, 2]) AS term_words FROM paired)
WHERE term IS NOT NULL GROUP BY document, post_id, fetched_at, term, term_words)"""

POST_TERMS = f"SELECT post_id, term, term_words, occurrences FROM {_DOCUMENT_TERMS}"

BUILD_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_count, total AS occurrences
FROM (SELECT term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total FROM {_DOCUMENT_TERMS} GROUP BY term
      HAVING doc_count >= 5 AND doc_count <= 0.85 * (SELECT count(*) FROM posts)
      ORDER BY total DESC, term LIMIT 1500)
"""

DOCUMENT_TERM_MATRIX = f"""
SELECT post_id, fetched_at, term_index, term, occurrences
FROM {_DOCUMENT_TERMS} JOIN (SELECT term, term_index FROM ({BUILD_VOCABULARY})) USING (term)
"""
