"""DuckDB reference SQL for the preprocessing queries, used as expected results in tests."""

from storypulse.domain import MODEL_INPUTS
from storypulse.plans.engagement_sql import KNOWN_TIERS, TIER_LIST
from storypulse.plans.text_sql import (
    SCORE_COLUMNS,
    STYLE_COLUMNS,
    sentiment_scores_sql,
    style_features_sql,
    with_body,
)

LABEL_ENCODE = """
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY label NULLS LAST) - 1)::INT AS code, label, posts
FROM (SELECT 'sentiment_label' AS feature, sentiment_label AS label, count(*) AS posts FROM post_features GROUP BY ALL
      UNION ALL SELECT 'topic_label', topic_label, count(*) FROM post_features GROUP BY ALL)
"""


def _label_code_sql(feature: str, label_expr: str) -> str:
    return f"(SELECT code FROM ({LABEL_ENCODE}) WHERE feature = '{feature}' AND label IS NOT DISTINCT FROM {label_expr})"


ASSEMBLE_FEATURES = f"""
SELECT * FROM (
    SELECT post_id, {STYLE_COLUMNS}, {SCORE_COLUMNS}, {_label_code_sql("sentiment_label", "f.sentiment_label")} AS sentiment_enc,
           entity_count, dominant_topic, {_label_code_sql("topic_label", "f.topic_label")} AS topic_enc, topic_confidence,
           hour, dayofweek, month, tier_enc, log_notes
    FROM post_features AS f JOIN {TIER_LIST} USING (tier))
WHERE isfinite(COLUMNS(*)::DOUBLE)
"""

STANDARD_SCALE = f"""
SELECT post_id, coalesce((COLUMNS(* EXCLUDE post_id) - avg(COLUMNS(* EXCLUDE post_id)) OVER ())
                         / nullif(stddev_pop(COLUMNS(* EXCLUDE post_id)) OVER (), 0), 0)
FROM (SELECT * EXCLUDE (tier_enc, log_notes) FROM ({ASSEMBLE_FEATURES}))
"""

DETREND_BY_YEAR = """
WITH line AS (SELECT if(min(year) < max(year), regr_slope(log_notes, year), 0) AS slope,
                     avg(log_notes) - slope * avg(year) AS intercept
              FROM post_features WHERE year IS NOT NULL AND isfinite(log_notes))
SELECT post_id, year, trend, if(isfinite(log_notes), log_notes - trend, NULL) AS detrended
FROM (SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * year AS trend FROM post_features)
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT post_id, tier, count(*) OVER (PARTITION BY tier) AS tier_posts,
       count(*) OVER () / (count(DISTINCT tier) OVER () * tier_posts) AS weight
FROM post_features WHERE tier IN {KNOWN_TIERS}
"""

REQUEST_FEATURES = f"""
WITH drafts AS {with_body("(SELECT DISTINCT * FROM scoring_requests)")},
described AS (
    SELECT *, coalesce(sentiment_label, CASE WHEN vs_compound >= 0.05 THEN 'Positive'
                                             WHEN vs_compound <= -0.05 THEN 'Negative' ELSE 'Neutral' END) AS tone,
           coalesce(topic_label, (SELECT topic_label FROM topic_labels WHERE topic = 0)) AS chosen
    FROM drafts JOIN {style_features_sql("drafts")} USING (digest) JOIN {sentiment_scores_sql("drafts")} USING (digest)
    WHERE word_count > 0)
SELECT request_id, tone, {STYLE_COLUMNS}, {SCORE_COLUMNS},
       coalesce({_label_code_sql("sentiment_label", "tone")}, 1) AS sentiment_enc, 0 AS entity_count,
       coalesce((SELECT min(topic) FROM topic_labels WHERE topic_label = chosen), 0)::INT AS dominant_topic,
       coalesce({_label_code_sql("topic_label", "chosen")}, 0) AS topic_enc, 0.85::DOUBLE AS topic_confidence,
       coalesce(hour, 21) AS hour, coalesce(dayofweek, 5) AS dayofweek, coalesce(month, 9) AS month
FROM described
"""

_INPUT_NAMES = list(MODEL_INPUTS)
_INPUT_VALUES = f"[{', '.join(MODEL_INPUTS)}]::DOUBLE[]"

INPUT_DRIFT = f"""
WITH sides AS (SELECT 1 AS post, 0 AS draft, {_INPUT_VALUES} AS inputs FROM ({ASSEMBLE_FEATURES})
               UNION ALL SELECT 0, 1, {_INPUT_VALUES} FROM ({REQUEST_FEATURES})),
cells AS (SELECT post, draft, unnest({_INPUT_NAMES}) AS feature, round(unnest(inputs), 9) AS value FROM sides),
compared AS (
    SELECT *, abs(sum(post) OVER up_to * sum(draft) OVER whole - sum(draft) OVER up_to * sum(post) OVER whole) AS gap,
           value < min(value) FILTER (post = 1) OVER whole OR value > max(value) FILTER (post = 1) OVER whole AS beyond
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (post = 1) AS posts, count(*) FILTER (draft = 1) AS drafts,
       avg(value) FILTER (post = 1) AS post_mean, avg(value) FILTER (draft = 1) AS draft_mean,
       max(gap) / nullif(posts * drafts, 0) AS distance,
       if(posts * drafts > 0, count(*) FILTER (beyond), NULL) AS outside,
       (row_number() OVER (ORDER BY max(gap) DESC, feature))::INT AS place
FROM (SELECT unnest({_INPUT_NAMES}) AS feature) LEFT JOIN compared USING (feature) GROUP BY feature
"""


def _tree_level_sql(depth: int, max_depth: int) -> str:
    """Build the CTEs for one tree level: node statistics, best splits and row assignments to child nodes."""
    return f"""
nodes_{depth} AS MATERIALIZED (
    SELECT node, count(*) AS posts, avg(y) AS mean, var_pop(y) * count(*) AS spread, min(y) < max(y) AS varies
    FROM rows_{depth} GROUP BY node),
splits_{depth} AS MATERIALIZED (
    SELECT node, unnest(min({{'input': input, 'threshold': threshold}})) FROM (
        SELECT *, deviation ** 2 * posts / (n * (posts - n)) AS gain FROM (
            SELECT node, input, posts, spread, (value + lead(value) OVER rising) / 2 AS threshold,
                   sum(count(*)) OVER rising AS n, sum(sum(y - mean)) OVER rising AS deviation
            FROM (SELECT node, y, unnest(x) AS value, generate_subscripts(x, 1) AS input FROM rows_{depth})
            JOIN nodes_{depth} USING (node) WHERE varies AND {depth < max_depth}
            GROUP BY node, input, value, posts, spread WINDOW rising AS (PARTITION BY node, input ORDER BY value))
        WHERE threshold IS NOT NULL QUALIFY gain >= max(gain) OVER (PARTITION BY node) - 1e-9 * spread)
    GROUP BY node),
rows_{depth + 1} AS MATERIALIZED (
    SELECT 2 * node + (x[input] > threshold)::INT AS node, x, y FROM rows_{depth} JOIN splits_{depth} USING (node))"""


def rule_tree_sql(max_depth: int) -> str:
    """Build SQL that fits an exact regression tree for log engagement and returns one row per node."""
    depths = range(max_depth + 1)
    nodes_sql = " UNION ALL ".join(
        f"""SELECT node, {depth} AS depth, posts, mean AS mean_log_notes, {_INPUT_NAMES}[input] AS feature, threshold
            FROM nodes_{depth} LEFT JOIN splits_{depth} USING (node)"""
        for depth in depths
    )
    root_sql = f"SELECT 1::BIGINT AS node, {_INPUT_VALUES} AS x, log_notes AS y FROM ({ASSEMBLE_FEATURES})"
    return f"WITH rows_0 AS ({root_sql}), {', '.join(_tree_level_sql(depth, max_depth) for depth in depths)} {nodes_sql}"


RULE_TREE = rule_tree_sql(6)
