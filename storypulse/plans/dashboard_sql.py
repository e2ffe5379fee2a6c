"""DuckDB SQL reference implementations of the dashboard queries, used by the tests."""

from storypulse.plans.engagement_sql import KNOWN_TIERS, TIER_LIST

PORTFOLIO_KPIS = """
SELECT count(*) AS total_posts, median(note_count)::DOUBLE AS median_notes,
       count(*) FILTER (tier = 'Viral') AS viral_posts, min(dt)::DATE AS first_date, max(dt)::DATE AS last_date,
       year(min(dt))::INT AS first_year, year(max(dt))::INT AS last_year
FROM post_predictions
"""

ACCURACY_BY_TIER = f"""
SELECT tier, tier_enc, count(post_id) AS posts, count(*) FILTER (correct_cls) AS correct,
       avg(correct_cls::INT) AS accuracy
FROM {TIER_LIST} LEFT JOIN post_predictions USING (tier) GROUP BY tier, tier_enc
"""

YEARLY_MEDIAN_ENGAGEMENT = """
SELECT year(dt)::INT AS year, count(*) AS posts, median(note_count)::DOUBLE AS median_notes
FROM post_predictions WHERE dt IS NOT NULL GROUP BY ALL
"""

PROBABILITY_HISTOGRAMS = f"""
WITH binned AS (
    SELECT tier, p, least(floor(30 * p), 29) AS bin
    FROM (SELECT unnest(['Low', 'Mid', 'High', 'Viral']) AS tier,
                 unnest([prob_low, prob_mid, prob_high, prob_viral]) AS p FROM post_predictions)
    WHERE p BETWEEN 0 AND 1)
SELECT tier, bin::INT AS bin, bin / 30 AS bin_low, (bin + 1) / 30 AS bin_high, count(p) AS posts
FROM (SELECT tier, unnest(range(30)) AS bin FROM {TIER_LIST}) LEFT JOIN binned USING (tier, bin) GROUP BY tier, bin
"""

TIER_CHANCES = """
SELECT post_id, unnest(['Low', 'Mid', 'High', 'Viral']) AS tier,
       100 * unnest([prob_low, prob_mid, prob_high, prob_viral]) AS percent
FROM post_predictions
"""

PREDICTED_VS_ACTUAL = """
SELECT post_id, tier, log_notes AS actual, pred_log_notes AS predicted, actual - predicted AS residual,
       min(log_notes) OVER () AS axis_low, max(log_notes) OVER () AS axis_high
FROM post_predictions WHERE isfinite(log_notes) QUALIFY isfinite(pred_log_notes)
"""

MISCLASSIFICATION_PATHS = """
SELECT (row_number() OVER (ORDER BY posts DESC, path))::INT AS place, path, posts
FROM (SELECT tier || ' → ' || pred_tier AS path, count(*) AS posts
      FROM post_predictions WHERE NOT correct_cls AND tier IS NOT NULL GROUP BY path)
QUALIFY place <= 8
"""


def _build_page_query(condition: str, order_by: str) -> str:
    return f"""(
    SELECT (row_number() OVER (ORDER BY {order_by} NULLS LAST, post_id))::INT AS place, post_id,
           strftime(dt, '%Y-%m-%d %H:%M') AS posted, note_count, tier, pred_tier,
           try_cast(round_even(pred_note_count_approx, 0) AS BIGINT) AS est_notes,
           prob_low, prob_mid, prob_high, prob_viral, correct_cls, count(*) OVER () AS matches
    FROM post_predictions WHERE {condition} QUALIFY place <= 200)"""


POST_EXPLORER = "SELECT * FROM " + _build_page_query(
    f"tier IN {KNOWN_TIERS} AND dt IS NOT NULL", "note_count DESC"
)

_MISSED_HITS = _build_page_query(
    "tier IN ('High', 'Viral') AND year(dt) BETWEEN 2017 AND 2022 AND NOT correct_cls",
    "nullif(pred_note_count_approx, 'nan'::DOUBLE) DESC",
)
_EXPECTED_FLOPS = _build_page_query(
    "tier IN ('Low', 'Mid') AND year(dt) BETWEEN 2015 AND 2020 AND correct_cls",
    "note_count",
)

POST_EXPLORER_FILTERED = f"""
SELECT 'missed_hits' AS page, * FROM {_MISSED_HITS} UNION ALL SELECT 'expected_flops', * FROM {_EXPECTED_FLOPS}
"""

DASHBOARD_HEADLINES = f"""
SELECT 'kpi' AS panel, unnest(['total_posts', 'median_notes', 'viral_posts']) AS item,
       unnest([total_posts, median_notes, viral_posts])::DOUBLE AS value FROM ({PORTFOLIO_KPIS})
UNION ALL SELECT 'tier_posts', tier, posts FROM ({ACCURACY_BY_TIER})
UNION ALL SELECT 'tier_accuracy', tier, accuracy FROM ({ACCURACY_BY_TIER})
UNION ALL SELECT 'yearly_median', year::VARCHAR, median_notes FROM ({YEARLY_MEDIAN_ENGAGEMENT})
UNION ALL SELECT 'confusion', tier || '>' || pred_tier,
                 count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY tier), 0)
          FROM (SELECT tier, unnest(['Low', 'Mid', 'High', 'Viral']) AS pred_tier FROM {TIER_LIST})
          LEFT JOIN post_predictions USING (tier, pred_tier) GROUP BY tier, pred_tier
"""
