"""DuckDB equivalents of the corpus queries, limited to the queries and columns that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORDS_LEFT_AFTER_SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS digest
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, place, 1 AS hit FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)),
kept AS (
    SELECT doc_id, place, word FROM placed LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(hit) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
),
rests AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

QUALITY_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BYTES_LEFT_AFTER_SUFFIX_DEDUP = """
WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, length(digits) // 2 AS n_bytes FROM documents),
stretches AS (
    SELECT doc_id, start, substr(digits, 2 * start + 1, 2 * (200 + 49)) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 200)) AS start FROM texts)
),
repeats AS (
    SELECT doc_id, start + step AS place FROM (SELECT *, unnest(range(length(digits) // 2 - 49)) AS step FROM stretches)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY md5_number(substr(digits, 2 * step + 1, 2 * 50)))
),
gaps AS (
    SELECT *, lag(place + 50) OVER (PARTITION BY doc_id ORDER BY place) AS covered
    FROM (SELECT *, true AS is_repeat FROM repeats UNION ALL SELECT doc_id, n_bytes, false FROM texts)
    QUALIFY covered IS NULL OR covered < place OR NOT is_repeat
),
rests AS (
    SELECT doc_id, n_bytes, count(*) FILTER (is_repeat) AS n_spans,
        unhex(string_agg(digits[2 * coalesce(covered, 0) + 1 : 2 * place], '' ORDER BY place)) AS rest
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM rests
"""


def trie_nodes(turns_table: str, conversations_table: str) -> str:
    """Build the trie report SQL for all conversations in ``conversations_table``. Turn order must have no ties."""
    return f"""
WITH steps AS (
    SELECT conv_id, turn, md5(to_json([coalesce(role, ''), coalesce(text, '')])) AS step, len({_WORDS_SQL}) AS words
    FROM {turns_table}
),
paths AS (
    SELECT conv_id, coalesce(string_agg(step, '' ORDER BY turn), '') AS path, list(words ORDER BY turn) AS words
    FROM (SELECT DISTINCT conv_id FROM {conversations_table}) LEFT JOIN steps USING (conv_id) GROUP BY conv_id
),
nodes AS (
    SELECT left(path, 32 * depth) AS node, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * coalesce(min(words[depth]), 0) AS saved, if(depth > 0, left(node, -32), NULL) AS parent,
        coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (length(path) = 32 * depth), '') AS ends
    FROM (SELECT *, unnest(range(length(path) // 32 + 1)) AS depth FROM paths) GROUP BY node, depth
),
branching AS (
    SELECT *, (SELECT count(*) FROM nodes AS children WHERE children.parent = nodes.node) AS n_children FROM nodes
),
subtrees AS (
    SELECT left(node, 32 * above) AS node, count(*) FILTER (n_children = 0) AS n_leaves, sum(saved) AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM branching) GROUP BY 1
)
SELECT conv_id, depth, (SELECT conv_id FROM nodes WHERE nodes.node = branching.parent) AS parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens::BIGINT AS saved_tokens, sha256(ends) AS ends_sha256
FROM branching JOIN subtrees USING (node)
"""


SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS body
    FROM documents
),
used AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM used GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM texts),
shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
        1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY lang, source, term, q
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(sum(abs(p - theirs)), 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN shares USING (lang, source)
    LEFT JOIN (SELECT lang, source AS item, term, p AS theirs FROM shares) USING (lang, item, term)
    WHERE source <> item GROUP BY lang, source, item
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
