"""DuckDB reference SQL for the exploratory analysis queries, used as expected results in tests."""

from storypulse.plans.engagement_sql import KNOWN_TIERS, TIER_LIST

_NUMERIC_VALUES = """(
SELECT * FROM (SELECT post_id, tier, COLUMNS(* EXCLUDE (post_id, dt, sentiment_label, topic_label, tier))::DOUBLE
               FROM post_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (post_id, tier)))))"""
_FINITE_VALUES = f"(SELECT * FROM {_NUMERIC_VALUES} WHERE isfinite(value))"
_LINGUISTIC_FEATURES = """['word_count', 'sentence_count', 'avg_sentence_length', 'question_count', 'exclaim_count',
'first_person_ratio', 'dialogue_ratio', 'vs_compound', 'entity_count', 'topic_confidence']"""

VALIDATE_FEATURE_TABLE = f"""
SELECT feature, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS not_finite,
       count(*) FILTER (isfinite(value) AND NOT CASE
           WHEN feature = 'month' THEN value BETWEEN 1 AND 12
           WHEN feature = 'dayofweek' THEN value BETWEEN 0 AND 6
           WHEN feature = 'hour' THEN value BETWEEN 0 AND 23
           WHEN feature = 'dominant_topic' THEN value BETWEEN 0 AND 7
           WHEN feature = 'vs_compound' THEN value BETWEEN -1 AND 1
           WHEN regexp_matches(feature, '^vs_|_ratio$|_confidence$') THEN value BETWEEN 0 AND 1
           WHEN feature IN ('sentence_count', 'paragraph_count') THEN value >= 1
           ELSE value >= 0 END) AS out_of_range,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM {_NUMERIC_VALUES} GROUP BY feature
"""

TIER_DISTRIBUTION = f"""
SELECT tier, count(post_id) AS posts FROM {TIER_LIST} LEFT JOIN post_features USING (tier) GROUP BY tier
"""

SENTIMENT_DISTRIBUTION = """
SELECT sentiment_label, count(post_id) AS posts,
       100 * count(post_id) / (SELECT nullif(count(*), 0) FROM post_features) AS percent
FROM (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS sentiment_label)
LEFT JOIN post_features USING (sentiment_label) GROUP BY sentiment_label
"""


def histogram_sql(relation: str) -> str:
    """Build SQL for a 40-bin histogram of column ``x`` in ``relation``, grouped by ``grp``."""
    return f"""(
    WITH ends AS (SELECT grp, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
                  FROM {relation} GROUP BY grp),
    binned AS (SELECT grp, x, least(floor(40 * (x - lo) / (hi - lo)), 39) AS bin FROM {relation} JOIN ends USING (grp))
    SELECT grp, bin::INT AS bin, lo + bin * (hi - lo) / 40 AS bin_low, lo + (bin + 1) * (hi - lo) / 40 AS bin_high,
           count(x) AS posts
    FROM (SELECT *, unnest(range(40)) AS bin FROM ends) LEFT JOIN binned USING (grp, bin) GROUP BY grp, bin, lo, hi)"""


_COMPOUND_SCORES = (
    "(SELECT 0 AS grp, vs_compound AS x FROM post_features WHERE isfinite(vs_compound))"
)

COMPOUND_HISTOGRAM = f"""
SELECT * EXCLUDE (grp), (SELECT median(x) FROM {_COMPOUND_SCORES}) AS median_compound FROM {histogram_sql(_COMPOUND_SCORES)}
"""

TIER_SENTIMENT_PIVOT = f"""
SELECT tier, (median(note_count) FILTER (sentiment_label = 'Negative'))::DOUBLE AS median_negative,
       (median(note_count) FILTER (sentiment_label = 'Neutral'))::DOUBLE AS median_neutral,
       (median(note_count) FILTER (sentiment_label = 'Positive'))::DOUBLE AS median_positive
FROM {TIER_LIST} LEFT JOIN post_features USING (tier) GROUP BY tier
"""

YEARLY_SENTIMENT = """
SELECT year, count(*) AS posts, avg(vs_pos) FILTER (isfinite(vs_pos)) AS mean_pos,
       avg(vs_neg) FILTER (isfinite(vs_neg)) AS mean_neg, avg(vs_neu) FILTER (isfinite(vs_neu)) AS mean_neu
FROM post_features WHERE year IS NOT NULL GROUP BY year
"""

TOPIC_ENGAGEMENT = """
SELECT *, (row_number() OVER (ORDER BY median_notes DESC NULLS LAST, topic_label))::INT AS place
FROM (SELECT topic_label, count(*) AS posts, median(note_count)::DOUBLE AS median_notes
      FROM post_features GROUP BY topic_label)
"""

_VALUES_WITH_IQR_FENCES = f"""(
WITH cells AS (SELECT * FROM {_FINITE_VALUES} WHERE tier IN {KNOWN_TIERS} AND list_contains({_LINGUISTIC_FEATURES}, feature))
SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
               WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM cells JOIN (SELECT tier, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
                        quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY tier, feature) USING (tier, feature))"""

FEATURE_BOX_STATS = f"""
SELECT tier, feature, count(value) AS n, q1, q2, q3, least(min(value) FILTER (side IS NULL), q1) AS whisker_low,
       greatest(max(value) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS outliers
FROM (SELECT tier, unnest({_LINGUISTIC_FEATURES}) AS feature FROM {TIER_LIST}) LEFT JOIN {_VALUES_WITH_IQR_FENCES} USING (tier, feature)
GROUP BY tier, feature, q1, q2, q3
"""

FEATURE_OUTLIERS = f"SELECT post_id, feature, tier, value, side FROM {_VALUES_WITH_IQR_FENCES} WHERE side IS NOT NULL"

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT post_id, feature, if(isfinite(value), value, NULL) AS value FROM {_NUMERIC_VALUES}),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, if(b.value IS NULL, NULL, a.value) AS x,
                 if(a.value IS NULL, NULL, b.value) AS y
          FROM cells AS a JOIN cells AS b ON a.post_id = b.post_id AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs GROUP BY feature_a, feature_b
"""
