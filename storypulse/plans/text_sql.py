"""DuckDB SQL reference implementations of the text queries, used to verify results in tests.

The queries work at token level with joins and window functions. The shared subqueries return
results per distinct ``body``, which is the text with null replaced by an empty string.
"""

from storypulse.plans.engagement_sql import CURRENT_POSTS, with_tiers

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_SENTENCE_DELIMITER = "chr(1114111)"


def _split_sentences_sql(text: str) -> str:
    return rf"string_split(regexp_replace({text}, '([.!?])[{_WHITESPACE_CHARS}]+', '\1' || {_SENTENCE_DELIMITER}, 'g'), {_SENTENCE_DELIMITER})"


def _is_all_caps_sql(word: str) -> str:
    return rf"(regexp_matches({word}, '\p{{Lu}}') AND NOT regexp_matches({word}, '\p{{Ll}}'))"


_TRIMMED_BODY = (
    f"regexp_replace(body, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)
_SENTENCES = f"[s FOR s IN {_split_sentences_sql(_TRIMMED_BODY)} IF s <> '']"
_WORDS = f"regexp_extract_all(body, '[^{_WHITESPACE_CHARS}]+')"

SENTIMENT_LABEL = """
CASE WHEN vs_compound > 0.05 THEN 'Positive' WHEN vs_compound > -0.05 THEN 'Neutral'
     WHEN vs_compound > -1 THEN 'Negative' END
"""


def with_body(source: str) -> str:
    """Return a subquery that adds ``body`` and its MD5 ``digest``, the join key for the shared subqueries."""
    return f"(SELECT *, coalesce(text, '') AS body, md5(body) AS digest FROM {source})"


def style_features_sql(source: str) -> str:
    """Return a subquery that computes the ten style features."""
    return f"""(
    SELECT digest, len(words)::INT AS word_count, greatest(len(sentences), 1)::INT AS sentence_count,
           word_count / sentence_count AS avg_sentence_length,
           greatest(len([line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^{_WHITESPACE_CHARS}]')]), 1)::INT
               AS paragraph_count,
           (len(string_split(body, '?')) - 1)::INT AS question_count,
           (len(string_split(body, '!')) - 1)::INT AS exclaim_count,
           ((len(string_split(body, '"')) - 1) // 2)::INT AS quote_count,
           len([s FOR s IN sentences IF starts_with(s, '"')]) / sentence_count AS dialogue_ratio,
           len([w FOR w IN words IF lower(w) IN ('i', 'me', 'my', 'mine', 'myself', 'we', 'our', 'us')])
               / greatest(len(words), 1) AS first_person_ratio,
           len([w FOR w IN words IF length(w) > 1 AND {_is_all_caps_sql("w")}]) / greatest(len(words), 1) AS uppercase_ratio
    FROM (SELECT *, {_WORDS} AS words, {_SENTENCES} AS sentences FROM (SELECT DISTINCT digest, body FROM {source})))"""


def _apply_modifier_sql(valence: str, offset: int, weight: float) -> str:
    adjustment = f"sign({valence}) * 0.293::DOUBLE * {weight}"
    return f"""CASE kind_{offset} WHEN 'booster' THEN {valence} + {adjustment} WHEN 'dampener' THEN {valence} - {adjustment}
                               WHEN 'negator' THEN {valence} * -0.74 ELSE {valence} END"""


def sentiment_scores_sql(source: str) -> str:
    """Return a subquery that computes the compound, positive, negative and neutral sentiment scores."""
    return f"""(
    WITH bodies AS (SELECT DISTINCT digest, body FROM {source}),
    words AS (SELECT digest, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT digest, {_WORDS} AS words FROM bodies)),
    tokens AS (SELECT digest, place, regexp_replace(word, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
                      CASE WHEN length(core) < 3 THEN word ELSE core END AS written, lower(written) AS token
               FROM words),
    context AS (
        SELECT digest, place, CASE WHEN kind IS NULL THEN coalesce(valence, 0) ELSE 0 END AS listed,
               {_is_all_caps_sql("written")} AND NOT bool_and({_is_all_caps_sql("written")}) OVER whole AS stressed,
               lag(kind, 1) OVER earlier AS kind_1, lag(kind, 2) OVER earlier AS kind_2,
               lag(kind, 3) OVER earlier AS kind_3, min(place) FILTER (token = 'but') OVER whole AS contrast
        FROM tokens LEFT JOIN lexicon USING (token) LEFT JOIN modifiers USING (token)
        WINDOW whole AS (PARTITION BY digest), earlier AS (PARTITION BY digest ORDER BY place)),
    valences AS (
        SELECT digest, listed + CASE WHEN stressed THEN sign(listed) * 0.733::DOUBLE ELSE 0 END AS v0,
               {_apply_modifier_sql("v0", 1, 1.0)} AS v1, {_apply_modifier_sql("v1", 2, 0.95)} AS v2, {_apply_modifier_sql("v2", 3, 0.9)} AS v3,
               v3 * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS v
        FROM context),
    sums AS (
        SELECT digest, round(coalesce(sum(v), 0), 9) AS total, count(*) FILTER (v = 0) AS zeros,
               round(coalesce(sum(1 + v) FILTER (v > 0), 0), 9) AS up,
               round(coalesce(sum(1 - v) FILTER (v < 0), 0), 9) AS down
        FROM bodies LEFT JOIN valences USING (digest) GROUP BY digest),
    emphasised AS (
        SELECT digest, zeros, len(string_split(body, '?')) - 1 AS questions,
               (least(len(string_split(body, '!')) - 1, 4) * 0.292
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END)::DOUBLE AS e,
               total + sign(total) * e AS s, up + if(up > down, e, 0) AS pos, down + if(down > up, e, 0) AS neg
        FROM sums JOIN bodies USING (digest))
    SELECT digest, round(s / sqrt(s * s + 15), 4) AS vs_compound,
           coalesce(pos / nullif(pos + neg + zeros, 0), 0) AS vs_pos,
           coalesce(neg / nullif(pos + neg + zeros, 0), 0) AS vs_neg,
           coalesce(zeros / nullif(pos + neg + zeros, 0), 0) AS vs_neu
    FROM emphasised)"""


def entity_mentions_sql(source: str, entity_text_expr: str = "body[:1000]") -> str:
    """Return a subquery with one row per entity mention, tokenizing text into runs of letters and non-letters."""
    return rf"""(
    WITH runs AS (
        SELECT digest, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
        FROM (SELECT digest, regexp_extract_all({entity_text_expr}, '\p{{L}}+|\P{{L}}+') AS runs
              FROM (SELECT DISTINCT digest, body FROM {source}))),
    marked AS (SELECT *, regexp_matches(run, '^\p{{Lu}}\p{{L}}') AND run NOT IN ('Dr', 'Mr', 'Mrs', 'Ms') AS is_name
               FROM runs),
    context AS (SELECT *, lag(run, 1, '') OVER earlier AS gap, lag(run, 2, '') OVER earlier AS previous,
                       lag(is_name, 2, false) OVER earlier AS follows_name
                FROM marked WINDOW earlier AS (PARTITION BY digest ORDER BY place)),
    numbered AS (SELECT *, count(*) FILTER (NOT (follows_name AND gap = ' '))
                               OVER (PARTITION BY digest ORDER BY place) AS name_no
                 FROM context WHERE is_name),
    spans AS (SELECT digest, name_no, list(run ORDER BY place) AS words, string_agg(run, ' ' ORDER BY place) AS entity,
                     min_by(gap, place) AS gap, min_by(previous, place) AS previous
              FROM numbered GROUP BY digest, name_no),
    typed AS (
        SELECT digest, name_no, entity,
               CASE WHEN label IS NOT NULL THEN label
                    WHEN gap = '. ' AND previous IN ('Dr', 'Mr', 'Mrs', 'Ms') THEN 'PERSON'
                    WHEN len(words) = 1 AND NOT (gap = ' ' AND previous <> '' OR ends_with(gap, ', ')) THEN NULL
                    WHEN list_contains(words, 'University') THEN 'ORGANIZATION'
                    WHEN list_contains(words, 'River') THEN 'LOCATION'
                    WHEN list_contains(words, 'Bridge') THEN 'FACILITY' ELSE 'PERSON' END AS label
        FROM spans LEFT JOIN gazetteer USING (entity))
    SELECT digest, (row_number() OVER (PARTITION BY digest ORDER BY name_no))::INT AS mention_no, entity, label
    FROM typed WHERE label IS NOT NULL)"""


def text_features_sql(source: str, entity_text_expr: str = "body[:1000]") -> str:
    """Return a subquery that adds style features, sentiment and entity count to the source rows."""
    source_with_body = with_body(source)
    return f"""(
    SELECT * EXCLUDE (mentioned), {SENTIMENT_LABEL} AS sentiment_label, coalesce(mentioned, 0)::INT AS entity_count
    FROM {source_with_body} JOIN {style_features_sql(source_with_body)} USING (digest) JOIN {sentiment_scores_sql(source_with_body)} USING (digest)
    LEFT JOIN (SELECT digest, count(*) AS mentioned FROM {entity_mentions_sql(source_with_body, entity_text_expr)} GROUP BY digest)
    USING (digest))"""


STYLE_COLUMNS = """word_count, sentence_count, avg_sentence_length, paragraph_count, question_count, exclaim_count,
quote_count, dialogue_ratio, first_person_ratio, uppercase_ratio"""
SCORE_COLUMNS = "vs_compound, vs_pos, vs_neg, vs_neu"
_POSTS_WITH_BODY = with_body("posts")

STYLE_FEATURES = f"SELECT post_id, {STYLE_COLUMNS} FROM {_POSTS_WITH_BODY} JOIN {style_features_sql(_POSTS_WITH_BODY)} USING (digest)"

SPLIT_SENTENCES = f"""
SELECT *, starts_with(sentence, '"') AS is_dialogue
FROM (SELECT post_id, generate_subscripts(sentences, 1)::INT AS sentence_no, unnest(sentences) AS sentence
      FROM (SELECT post_id, {_SENTENCES} AS sentences FROM {_POSTS_WITH_BODY}))
"""

SENTIMENT_SCORES = f"SELECT post_id, {SCORE_COLUMNS} FROM {_POSTS_WITH_BODY} JOIN {sentiment_scores_sql(_POSTS_WITH_BODY)} USING (digest)"

_SEGMENT_SCORES = f"""(
WITH segments AS (
    SELECT story, segment, array_to_string(pieces[(segment - 1) * size + 1 : segment * size], ' ') AS body,
           md5(body) AS digest
    FROM (SELECT digest AS story, {_split_sentences_sql("body")} AS pieces, len(pieces) // 5 AS size,
                 unnest([1, 2, 3, 4, 5]) AS segment
          FROM (SELECT DISTINCT digest, body FROM {_POSTS_WITH_BODY}))
    WHERE size > 0)
SELECT story AS digest, segment, vs_compound AS score FROM segments JOIN {sentiment_scores_sql("segments")} USING (digest))"""

SENTIMENT_ARCS = f"""
SELECT post_id, arc[1] AS arc_start, arc[2] AS arc_early, arc[3] AS arc_middle, arc[4] AS arc_late, arc[5] AS arc_end
FROM {_POSTS_WITH_BODY}
LEFT JOIN (SELECT digest, list(score ORDER BY segment) AS arc FROM {_SEGMENT_SCORES} GROUP BY digest) USING (digest)
"""

ARC_BY_TIER = f"""
SELECT tier, segment, ['Start', 'Early', 'Middle', 'Late', 'End'][segment] AS segment_name,
       count(*) AS posts, avg(score) AS mean_compound
FROM {with_tiers(_POSTS_WITH_BODY)} JOIN {_SEGMENT_SCORES} USING (digest) WHERE tier IS NOT NULL GROUP BY tier, segment
"""

WHOLE_STORY_ARCS = f"""
WITH numbered AS (
    SELECT post_id, tier, len(found) AS n, unnest(found) AS sentence, unnest(range(n)) AS place
    FROM (SELECT post_id, tier, {_SENTENCES} AS found FROM {with_body(with_tiers(CURRENT_POSTS))})),
segments AS (
    SELECT post_id, tier, (1 + 5 * place // n)::INT AS segment, count(*)::INT AS sentences,
           string_agg(sentence, ' ' ORDER BY place) AS body, md5(body) AS digest
    FROM numbered WHERE n >= 5 GROUP BY post_id, tier, segment)
SELECT post_id, segment, ['Start', 'Early', 'Middle', 'Late', 'End'][segment] AS segment_name, sentences,
       vs_compound AS compound, tier,
       CASE WHEN tier IS NOT NULL THEN avg(vs_compound) OVER (PARTITION BY tier, segment) END AS tier_mean
FROM segments JOIN {sentiment_scores_sql("segments")} USING (digest)
"""

HASHTAGS = rf"""
SELECT post_id, [lower(tag) FOR tag IN regexp_extract_all(body, '#([\p{{L}}\p{{N}}_]+)', 1)] AS tags,
       len(tags)::INT AS tag_count
FROM {_POSTS_WITH_BODY}
"""

EXTRACT_ENTITIES = f"SELECT post_id, mention_no, entity, label FROM {_POSTS_WITH_BODY} JOIN {entity_mentions_sql(_POSTS_WITH_BODY)} USING (digest)"

WHOLE_TEXT_ENTITIES = f"""
SELECT post_id, mention_no, entity, label FROM {_POSTS_WITH_BODY} JOIN {entity_mentions_sql(_POSTS_WITH_BODY, "body")} USING (digest)
"""

ENTITY_FREQUENCIES = f"SELECT label, entity, count(*) AS mentions FROM ({EXTRACT_ENTITIES}) GROUP BY label, entity"

NAME_STATISTICS = f"""
WITH latest AS {with_body(CURRENT_POSTS)},
held AS (SELECT label, entity, post_id, note_count, count(*) AS times
         FROM latest JOIN {entity_mentions_sql("latest", "body")} USING (digest) GROUP BY ALL)
SELECT label, entity, sum(times)::BIGINT AS mentions, count(*) AS posts, median(note_count)::DOUBLE AS median_notes,
       (row_number() OVER (PARTITION BY label ORDER BY mentions DESC, entity))::INT AS place
FROM held GROUP BY label, entity
"""


def _top_entities_sql(mentions_sql: str) -> str:
    return f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, entity))::INT AS place, entity,
       count(*) AS mentions
FROM ({mentions_sql}) WHERE label IN ('PERSON', 'GPE', 'ORGANIZATION', 'LOCATION', 'FACILITY')
GROUP BY label, entity QUALIFY place <= 10
"""


TOP_ENTITIES = _top_entities_sql(EXTRACT_ENTITIES)
WHOLE_TEXT_TOP_ENTITIES = _top_entities_sql(WHOLE_TEXT_ENTITIES)


def correlation_sql(x: str, y: str) -> str:
    """Return an expression for the Pearson correlation, which is null when undefined."""
    return f"nullif(corr({x}, {y}), 'nan'::DOUBLE)"


def _entity_density_sql(mentions_sql: str) -> str:
    return f"""
SELECT count(*) AS posts, count(mentioned) AS posts_with_entities, avg(coalesce(mentioned, 0)) AS mean_entities,
       {correlation_sql("coalesce(mentioned, 0)", "note_count")} AS r_note_count
FROM {_POSTS_WITH_BODY} LEFT JOIN (SELECT digest, count(*) AS mentioned FROM {mentions_sql} GROUP BY digest) USING (digest)
"""


ENTITY_DENSITY = _entity_density_sql(entity_mentions_sql(_POSTS_WITH_BODY))
WHOLE_TEXT_ENTITY_DENSITY = _entity_density_sql(
    entity_mentions_sql(_POSTS_WITH_BODY, "body")
)


def _feature_correlations_sql(features_sql: str) -> str:
    return f"""
SELECT feature, count(*) AS n, avg(value) AS mean_value, {correlation_sql("value", "note_count")} AS r_note_count,
       {correlation_sql("value", "ln(1 + note_count::DOUBLE)")} AS r_log_notes
FROM (UNPIVOT (SELECT note_count, {STYLE_COLUMNS}, {SCORE_COLUMNS}, entity_count
               FROM {features_sql} WHERE note_count >= 0)
      ON COLUMNS(* EXCLUDE note_count) INTO NAME feature VALUE value)
GROUP BY feature
"""


TEXT_ENGAGEMENT_CORRELATIONS = _feature_correlations_sql(text_features_sql("posts"))
WHOLE_TEXT_ENGAGEMENT_CORRELATIONS = _feature_correlations_sql(
    text_features_sql("posts", "body")
)

WORD_TONES = f"""
WITH words AS (SELECT post_id, unnest({_WORDS}) AS word FROM {with_body(CURRENT_POSTS)}),
tokens AS (SELECT DISTINCT post_id, lower(if(length(core) < 3, word, core)) AS token
           FROM (SELECT *, regexp_replace(word, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core FROM words)),
seeds AS (SELECT * FROM lexicon ANTI JOIN modifiers USING (token) WHERE isfinite(valence)),
rated AS (SELECT * FROM tokens LEFT JOIN seeds USING (token)),
tones AS (SELECT round(sum(valence), 9) AS tone FROM rated GROUP BY post_id),
others AS (SELECT token, valence,
                  round(sum(valence) OVER (PARTITION BY post_id ROWS BETWEEN UNBOUNDED PRECEDING
                                           AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 9) AS tone
           FROM rated),
scored AS (
    SELECT token, valence AS own, count(*) FILTER (tone > 0) AS p, count(*) FILTER (tone < 0) AS n,
           ln((p + 1) * (SELECT count(*) + 1 FROM tones WHERE tones.tone < 0)
              / ((n + 1) * (SELECT count(*) + 1 FROM tones WHERE tones.tone > 0))) AS score
    FROM others ANTI JOIN stopwords USING (token) ANTI JOIN modifiers USING (token)
    GROUP BY token, valence HAVING p + n >= 5)
SELECT token, p AS positive_posts, n AS negative_posts, score,
       CASE WHEN own IS NOT NULL THEN 'seed' WHEN abs(score) >= 3 * sqrt(1 / (p + 1) + 1 / (n + 1)) THEN 'added'
            ELSE 'neutral' END AS status,
       if(status = 'added', greatest(least(score, 4), -4), own) AS valence
FROM scored
"""

CORPUS_SUMMARY_REPORT = f"""
WITH latest AS {with_body(with_tiers(CURRENT_POSTS))},
members AS (SELECT dt, note_count, post_id, unnest(['all', tier, {SENTIMENT_LABEL}]) AS item
            FROM latest JOIN {sentiment_scores_sql("latest")} USING (digest))
SELECT section, item, count(post_id) AS posts,
       100 * count(post_id) / (SELECT nullif(count(*), 0) FROM latest) AS percent,
       median(note_count)::DOUBLE AS median_notes, min(dt)::DATE AS first_date, max(dt)::DATE AS last_date
FROM (VALUES ('corpus', 'all'), ('tier', 'Low'), ('tier', 'Mid'), ('tier', 'High'), ('tier', 'Viral'),
             ('sentiment', 'Negative'), ('sentiment', 'Neutral'), ('sentiment', 'Positive')) AS items(section, item)
LEFT JOIN members USING (item) GROUP BY section, item
"""
