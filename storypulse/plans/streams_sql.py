"""DuckDB reference SQL for the final output of the streaming queries, used as expected results in tests."""

from storypulse.plans.engagement_sql import (
    DATED_POSTS,
    KNOWN_TIERS,
    LATEST_FETCHES,
    TIER_FROM_EDGES,
    tier_edges_x100_sql,
)
from storypulse.plans.text_sql import (
    SCORE_COLUMNS,
    STYLE_COLUMNS,
    sentiment_scores_sql,
    text_features_sql,
    with_body,
)

_ENRICHED_COLUMNS = f"post_id, fetched_at, {STYLE_COLUMNS}, {SCORE_COLUMNS}, sentiment_label, entity_count"
ENRICHED_POSTS = f"SELECT {_ENRICHED_COLUMNS} FROM {text_features_sql('posts')}"
WHOLE_TEXT_ENRICHED_POSTS = (
    f"SELECT {_ENRICHED_COLUMNS} FROM {text_features_sql('posts', 'body')}"
)

CURRENT_TIERS = f"""
SELECT post_id, blog_id, fetched_at, note_count, {TIER_FROM_EDGES} AS tier
FROM (SELECT *, (SELECT edges FROM {tier_edges_x100_sql("post_features")}) AS edges FROM ({LATEST_FETCHES}))
"""

BLOG_SENTIMENT = f"""
SELECT blog_id, year(dt)::INT AS year, count(*) AS posts, avg(vs_pos) AS mean_pos, avg(vs_neg) AS mean_neg,
       avg(vs_neu) AS mean_neu
FROM {with_body(DATED_POSTS)} JOIN {sentiment_scores_sql(with_body("posts"))} USING (digest)
WHERE dt IS NOT NULL GROUP BY ALL
"""

MONTHLY_ACCURACY = f"""
SELECT date_trunc('month', dt)::DATE AS month_start, tier, count(*) AS posts, avg(correct_cls::INT) AS accuracy,
       sqrt(avg((log_notes - pred_log_notes) ** 2) FILTER (isfinite(log_notes) AND isfinite(pred_log_notes))) AS rmse
FROM post_predictions WHERE dt IS NOT NULL AND tier IN {KNOWN_TIERS} GROUP BY ALL
"""
